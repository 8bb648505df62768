"""Exact medians of values that are nearly unique, such as pay.

A histogram of such values is as large as the table, and finding its middle would put
a group's distinct values into one task. Instead the middle is closed in on: a few
approximate quantiles serve as probes, the values between them are counted exactly over
all partitions, and only the stretch that holds the middle is searched again. Every
round leaves about an eighth of a group; once at most ``keep`` values are left, they are
ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.operators.joins import join_by_key
from rosterkit.session import stage

PROBES = 16


def _closer(values: DataFrame, state: DataFrame) -> DataFrame:
    """The state of each group after one round of counting."""
    state = state.withColumnRenamed("n", "searched").drop("settled")
    inside = join_by_key(values, state, "g", "inner").where("v between low and high")
    shares = [i / PROBES for i in range(PROBES + 1)]
    probes = inside.groupBy("g").agg(F.array_distinct(F.percentile_approx("v", shares, 1000)).alias("probes"))
    # A probe's own value is a stretch of its own, so a value that many rows have is
    # found at once.
    stretch = 2 * F.size(F.filter("probes", lambda p: p < F.col("v"))) + F.array_contains("probes", F.col("v")).cast("int")
    counts = join_by_key(inside, probes, "g", "inner").groupBy("g", stretch.alias("stretch")).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"),
        *(F.first(c).alias(c) for c in ("below", "first", "last")), F.first("searched").alias("searched"),
    )
    before = Window.partitionBy("g").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(before), F.lit(0)))
    middle = ranked.where("below < last and below + n >= first")
    return middle.groupBy("g").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("below").alias("below"),
        F.first("first").alias("first"), F.first("last").alias("last"),
        # If nothing is ruled out, the middle lies between the only two values left.
        (F.sum("n") == F.first("searched")).alias("settled"),
    )


def select_medians(df: DataFrame, by: str, col: str, keep: int = 100_000) -> DataFrame:
    """``by`` and ``col``: the exact median of each group's non-null values, the mean of
    the middle two if their number is even. Groups without values have no row, nor has
    a null group."""
    values = df.select(F.col(by).alias("g"), F.col(col).cast("double").alias("v")).where("g is not null and v is not null")
    state = values.groupBy("g").agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).select(
        "*", F.lit(0).cast("bigint").alias("below"),
        F.floor((F.col("n") + 1) / 2).alias("first"), (F.floor(F.col("n") / 2) + 1).alias("last"),
        F.lit(False).alias("settled"),
    )
    state = stage(state, "medians")
    large = F.expr(f"n > {keep} and low < high and not settled")
    while not state.where(large).isEmpty():
        state = stage(state.where(~large).unionByName(_closer(values, state.where(large))), "medians")
    # Groups whose middle is a single value need no ranking.
    found = state.where("low = high").select("g", F.col("low").alias("median"))
    counts = join_by_key(values, state.where("low < high"), "g", "inner").where("v between low and high")
    counts = counts.groupBy("g", "v", "below", "first", "last").agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("g").orderBy("v"))
    ranked = counts.withColumn("upto", upto)
    middle = lambda rank: F.min(F.when(F.col("upto") >= F.col(rank), F.col("v")))
    ranked = ranked.groupBy("g").agg(((middle("first") + middle("last")) / 2).alias("median"))
    return found.unionByName(ranked).select(F.col("g").alias(by), F.col("median").alias(col))
