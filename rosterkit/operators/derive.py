"""Row-local derived columns as DataFrame operators.

Each adds one column computed from the same row; chained with
``DataFrame.transform`` they collapse into a single projection, so deriving
features never shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions import bin_values as bin_expr
from rosterkit.functions import elapsed_years as elapsed_expr
from rosterkit.functions import floor_decimals as floor_expr
from rosterkit.functions import null_count
from rosterkit.functions import row_sum as sum_expr
from rosterkit.functions import safe_share as share_expr


def null_flag(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` is true where ``col`` is null."""
    return df.withColumn(out, F.col(col).isNull())


def row_null_count(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """``out``: how many of ``cols`` are null in the row."""
    return df.withColumn(out, null_count([F.col(c) for c in cols]))


def elapsed_years(df: DataFrame, col: str, as_of: dt.date, out: str) -> DataFrame:
    """``out``: floor(days from ``col`` to ``as_of`` / 365.25)."""
    return df.withColumn(out, elapsed_expr(F.col(col), as_of))


def elapsed_years_fallback(df: DataFrame, cols: Sequence[str], as_of: dt.date, out: str) -> DataFrame:
    """Like :func:`elapsed_years` from the first non-null of ``cols``."""
    return df.withColumn(out, elapsed_expr(F.coalesce(*[F.col(c) for c in cols]), as_of))


def safe_share(df: DataFrame, part: str, rest: str, out: str) -> DataFrame:
    """``out``: part / (rest + part) when that total is positive, else 0."""
    return df.withColumn(out, share_expr(F.col(part), F.col(rest)))


def floor_decimals(df: DataFrame, col: str, digits: int = 2) -> DataFrame:
    """Round ``col`` down to ``digits`` decimal places."""
    return df.withColumn(col, floor_expr(F.col(col), digits))


def bin_values(df: DataFrame, col: str, bands: Sequence[tuple[float, float, str]], out: str) -> DataFrame:
    """``out``: the label of the left-closed band holding ``col``, else null."""
    return df.withColumn(out, bin_expr(F.col(col), bands))


def row_sum(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """``out``: sum of the non-null ``cols``, 0.0 when all are null."""
    return df.withColumn(out, sum_expr([F.col(c) for c in cols]))
