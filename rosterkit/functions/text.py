"""Column expressions over text: edge stripping, case folding, recoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space at the edges of a value: the Unicode
# White_Space set plus the information separators U+001C to U+001F, which is
# what Python's str.strip() removes. The class is written so that both Java
# regular expressions (Spark) and RE2 (DuckDB) read it the same way.
EDGE_SPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
EDGE_SPACE_PATTERN = f"^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$"


# The same characters as a plain set, for trimming without a regular expression.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_edges(col: Column) -> Column:
    """Remove edge white space; inner spaces, case and null are kept."""
    return F.btrim(col, F.lit(EDGE_SPACE_CHARS))


def normalize_category(col: Column) -> Column:
    """Strip edge white space, then lower-case; null stays null."""
    return F.lower(strip_edges(col))


def null_if_token(col: Column, tokens: Iterable[str]) -> Column:
    """Null when the whole value is one of ``tokens`` (compared exactly)."""
    return F.when(~col.isin(list(tokens)) | col.isNull(), col)


def recode(col: Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value recoding; values not in ``mapping`` and null pass through."""
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(lookup[col], col)
