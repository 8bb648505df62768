"""Row-by-row repair operators. Each is a narrow projection: no shuffle, and
each output row depends only on its input row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.functions import (
    clamp_lower as clamp_lower_expr,
)
from rosterkit.functions import (
    normalize_category,
    null_outside,
    parse_date_strict,
    parse_decimal_text,
    recode,
    strip_edges,
)


def normalize_categories(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip edge white space and lower-case each of ``cols``."""
    return df.withColumns({c: normalize_category(F.col(c)) for c in cols})


def map_synonyms(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Whole-value recoding per column; unmapped values and null pass."""
    return df.withColumns({c: recode(F.col(c), m) for c, m in mappings.items()})


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace null by a constant in each named column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def strip_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip edge white space from text columns (all string columns by default)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: strip_edges(F.col(c)) for c in cols})


def parse_currency(df: DataFrame, col: str, symbols: str = "$,") -> DataFrame:
    """Money text to double; unparseable text becomes null."""
    return df.withColumn(col, parse_decimal_text(F.col(col), symbols))


def null_out_of_range(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Null values outside inclusive ``(lower, upper)`` bounds, keeping rows."""
    return df.withColumns({c: null_outside(F.col(c), lo, hi) for c, (lo, hi) in bounds.items()})


def clamp_lower(df: DataFrame, col: str, lower: float = 0.0) -> DataFrame:
    """Values below ``lower`` and nulls become ``lower``."""
    return df.withColumn(col, clamp_lower_expr(F.col(col), lower))


def parse_dates(df: DataFrame, cols: Iterable[str], fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse date text; bad present text fails the query."""
    return df.withColumns({c: parse_date_strict(F.col(c), fmt, name=c) for c in cols})
