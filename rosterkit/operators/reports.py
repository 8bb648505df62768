"""Grouped and cohort aggregates.

Grouped aggregates skip the null group and combine partially before the
shuffle, so skewed department sizes cost one partial row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions import mean_date_ntz


def cohort_select(df: DataFrame, match: Mapping[str, object], cols: Sequence[str]) -> DataFrame:
    """Rows equal to every value in ``match``, projected to ``cols``."""
    cond = F.lit(True)
    for c, v in match.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond).select(*cols)


def cohort_excluding(df: DataFrame, match: Mapping[str, object], key: str, value: object) -> DataFrame:
    """A cohort minus one member; a null key counts as not that member."""
    cond = F.lit(True)
    for c, v in match.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond & ~F.col(key).eqNullSafe(F.lit(value)))


def point_lookup(df: DataFrame, key: str, value: object, cols: Sequence[str]) -> DataFrame:
    """The row whose ``key`` equals ``value`` exactly, projected to ``cols``."""
    return df.where(F.col(key) == F.lit(value)).select(*cols)


def group_agg(df: DataFrame, by: str, aggs: Sequence[Column]) -> DataFrame:
    """``aggs`` per non-null ``by`` value."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)


def group_mean(df: DataFrame, by: str, col: str, out: str) -> DataFrame:
    """Mean of the non-null ``col`` values per non-null group."""
    return group_agg(df, by, [F.avg(col).alias(out)])


def group_count_where(df: DataFrame, by: str, predicate: Column, out: str) -> DataFrame:
    """Rows matching ``predicate`` per group; groups with none are absent."""
    return df.where(predicate & F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias(out))


def group_mean_date(df: DataFrame, by: str, col: str, out: str) -> DataFrame:
    """Mean date per group as a timestamp, latest first, then by group."""
    means = group_agg(df, by, [mean_date_ntz(F.col(col)).alias(out)])
    return means.orderBy(F.col(out).desc_nulls_last(), F.col(by).asc())


def spread(col: str, prefix: str) -> list[Column]:
    """Count, mean and sample standard deviation (n - 1) of the non-null
    values, as ``<prefix>_count``, ``<prefix>_mean`` and ``<prefix>_stddev``.
    The deviation is null below two values whatever the session's legacy
    statistics setting."""
    return [
        F.count(col).alias(f"{prefix}_count"),
        F.avg(col).alias(f"{prefix}_mean"),
        F.when(F.count(col) >= 2, F.stddev_samp(col)).alias(f"{prefix}_stddev"),
    ]


def cohort_spread(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """One row: count, mean and sample standard deviation of ``col``."""
    return df.agg(*spread(col, prefix))


def group_summary(df: DataFrame, by: str, **named_aggs: Column) -> DataFrame:
    """Named aggregates per non-null ``by`` value, e.g.
    ``group_summary(df, "Department", avg_salary=F.avg("Salary"))``."""
    return group_agg(df, by, [agg.alias(name) for name, agg in named_aggs.items()])


def approx_group_medians(
    df: DataFrame, by: str, cols: Sequence[str], outs: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Per group, a value of each column whose rank is within ``1/accuracy`` of
    the middle (never interpolated), from a mergeable quantile sketch."""
    return group_agg(
        df,
        by,
        [F.percentile_approx(F.col(c), 0.5, accuracy).alias(o) for c, o in zip(cols, outs, strict=True)],
    )


def cohort_means(df: DataFrame, cols: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """One row of means of the non-null values of each column."""
    return df.agg(*[F.avg(F.col(c).cast("double")).alias(o) for c, o in zip(cols, outs, strict=True)])
