"""Spreading narrow inputs over the available cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_narrow_input(df: DataFrame, by: str | None = None) -> DataFrame:
    """Spread ``df`` over the session's cores when it arrives in fewer
    partitions than that (an unsplittable file: one Parquet row group, a
    compressed CSV), so row-level work runs in parallel. Inputs that already
    split into enough partitions are returned as they are, with no shuffle.

    With ``by``, a nearly unique column, rows are hash-partitioned on it,
    which is deterministic without the sort a round-robin spread needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, by) if by else df.repartition(cores)
