"""Exact per-group medians and median imputation.

The median is found from a value histogram instead of collecting each group's
values: ``groupBy(group, measure, value).count()`` aggregates map-side, so a
department holding a third of all rows still ships only its distinct values,
and the running counts that locate the middle are computed over that
histogram, never over row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small


def value_histogram(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Counts of each non-null value per (group, measure): columns ``g``
    (group), ``m`` (position of the column in ``cols``), ``v`` and ``n``.

    Histograms of disjoint row sets add up, so they can be kept per batch and
    summed later.
    """
    measures = F.array(*[F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)])
    return (
        df.where(F.col(by).isNotNull())
        .select(F.col(by).alias("g"), F.inline(measures))
        .where(F.col("v").isNotNull())
        .groupBy("g", "m", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def medians_from_histogram(histogram: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Exact medians per group from (possibly several, unioned) histograms."""
    merged = histogram.groupBy("g", "m", "v").agg(F.sum("n").alias("n"))
    by_value = Window.partitionBy("g", "m").orderBy("v")
    whole = Window.partitionBy("g", "m")
    ranked = merged.select(
        "g",
        "m",
        "v",
        F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        "n",
        F.sum("n").over(whole).alias("total"),
    )
    lo_rank = F.floor((F.col("total") + 1) / 2)
    hi_rank = F.floor(F.col("total") / 2) + 1
    first = F.col("upto") - F.col("n") + 1

    def covers(rank):
        return (first <= rank) & (F.col("upto") >= rank)

    middles = ranked.groupBy("g", "m").agg(
        F.max(F.when(covers(lo_rank), F.col("v"))).alias("lo"),
        F.max(F.when(covers(hi_rank), F.col("v"))).alias("hi"),
    )
    medians = middles.select("g", "m", ((F.col("lo") + F.col("hi")) / 2).alias("median"))
    return medians.groupBy(F.col("g").alias(by)).agg(
        *[F.max(F.when(F.col("m") == i, F.col("median"))).alias(c) for i, c in enumerate(cols)]
    )


def group_medians(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """One row per non-null ``by`` value with the exact median of each column.

    The median is the middle non-null value, or the mean of the two middle
    values for an even count; a column with no value in the group is null,
    and a group with no value in any column has no row.
    """
    cols = list(cols)
    return medians_from_histogram(value_histogram(df, by, cols), by, cols)


def impute_group_median(
    df: DataFrame,
    by: str,
    cols: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in ``cols`` with the exact median of the row's ``by`` group.

    Present values never change, a group with no values keeps its nulls and
    rows with a null group are left as they are. ``medians`` (as returned by
    :func:`group_medians`) may be given when they are already known.
    """
    cols = list(cols)
    if medians is None:
        medians = group_medians(df, by, cols)
    medians = medians.select(
        F.col(by).alias("__group"), *[F.col(c).alias(f"__median_{i}") for i, c in enumerate(cols)]
    )
    medians = broadcast_if_small(medians, max_broadcast_rows)
    joined = df.join(medians, df[by] == medians["__group"], "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"__median_{i}")) for i, c in enumerate(cols)}
    return joined.withColumns(filled).select(*df.columns)
