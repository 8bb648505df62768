"""Column expressions over numbers: parsing, range repair and safe arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.text import strip_edges

# A plain decimal number: optional sign, digits with at most one decimal point
# and at least one digit, then an optional exponent.
DECIMAL_NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    return F.when(~F.isnan(col), col)


def parse_decimal_text(col: Column, delete_chars: str = "$,") -> Column:
    """Parse money-like text into a double.

    Every character of ``delete_chars`` is removed anywhere in the text, edge
    white space is stripped, and what remains is read only if it is a plain
    decimal number. Anything else (words, ``inf``, ``12d``, hex floats) is null.
    """
    cleaned = col
    if delete_chars:
        char_class = "[" + "".join("\\" + ch for ch in delete_chars) + "]"
        cleaned = F.regexp_replace(cleaned, char_class, "")
    cleaned = strip_edges(cleaned)
    return F.when(cleaned.rlike(DECIMAL_NUMBER_PATTERN), cleaned.try_cast("double"))


def null_outside(col: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Null the values outside the inclusive bounds; either bound may be None."""
    out_of_range = F.lit(False)
    if lower is not None:
        out_of_range = out_of_range | (col < F.lit(lower))
    if upper is not None:
        out_of_range = out_of_range | (col > F.lit(upper))
    return F.when(~out_of_range, col)


def clamp_lower(col: Column, lower: float = 0.0) -> Column:
    """Values below ``lower`` and nulls become ``lower``."""
    return F.when(col.isNull() | (col < F.lit(lower)), F.lit(float(lower))).otherwise(col)


def safe_share(part: Column, rest: Column) -> Column:
    """``part / (part + rest)`` when that total is positive, otherwise 0.0.

    The division sits inside the ``when`` so a zero total never divides.
    """
    total = rest + part
    return F.when(total > 0, part / total).otherwise(F.lit(0.0))


def floor_decimals(col: Column, digits: int = 2) -> Column:
    """Round down to ``digits`` decimal places in double arithmetic."""
    scale = float(10**digits)
    return F.floor(col * F.lit(scale)) / F.lit(scale)


def bin_values(col: Column, bands: Sequence[tuple[float, float, str]]) -> Column:
    """Label from left-closed bands ``[lower, upper)``; outside all bands, null."""
    out = None
    for lower, upper, label in bands:
        cond = (col >= F.lit(lower)) & (col < F.lit(upper))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def row_sum(cols: Sequence[Column]) -> Column:
    """Left-to-right sum that skips nulls; all null gives 0.0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    return total


def null_count(cols: Sequence[Column]) -> Column:
    """Number of null cells among ``cols`` as a bigint."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + c.isNull().cast("bigint")
    return total
