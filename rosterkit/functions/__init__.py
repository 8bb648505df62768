"""Column-level building blocks: Spark built-ins only, no Python UDFs."""

from rosterkit.functions.dates import elapsed_years, mean_date_ntz, parse_date_strict
from rosterkit.functions.numeric import (
    bin_values,
    clamp_lower,
    floor_decimals,
    nan_to_null,
    null_count,
    null_outside,
    parse_decimal_text,
    row_sum,
    safe_share,
)
from rosterkit.functions.text import (
    EDGE_SPACE_CLASS,
    EDGE_SPACE_PATTERN,
    normalize_category,
    null_if_token,
    recode,
    strip_edges,
)

__all__ = [
    "EDGE_SPACE_CLASS",
    "EDGE_SPACE_PATTERN",
    "bin_values",
    "clamp_lower",
    "elapsed_years",
    "floor_decimals",
    "mean_date_ntz",
    "nan_to_null",
    "normalize_category",
    "null_count",
    "null_if_token",
    "null_outside",
    "parse_date_strict",
    "parse_decimal_text",
    "recode",
    "row_sum",
    "safe_share",
    "strip_edges",
]
