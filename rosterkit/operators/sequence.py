"""Gap-free numbering of rows in a total order, without a one-task window.

A global ``row_number()`` moves every row into a single task. Instead the rows
are range-partitioned and sorted on the order, each row is tagged with its
partition and position in the partition, the per-partition counts (one row per
partition, so a proven-small table) give running offsets, and the number is
offset + position. The tagged rows are staged in the shared checkpoint folder
first, so the counts and the numbers come from the same materialised
rows even if an executor is lost and work is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import stage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: consecutive numbers from ``start`` following ``order``.

    ``order`` must be a total order (unique over the rows) for the numbers to
    be deterministic.
    """
    order = list(order)
    # Without a fixed count, adaptive execution may merge neighbouring ranges;
    # merged partitions still follow the order, so the numbering holds.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranked = ranged.sortWithinPartitions(*order).withColumn("__row_tag", F.monotonically_increasing_id())
    tagged = stage(ranked, "numbered")
    tagged = tagged.withColumns(
        {
            "__part": F.shiftright(F.col("__row_tag"), _ROW_BITS),
            "__pos": F.col("__row_tag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: a global window here touches only that small table.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(out, F.col("__offset") + F.col("__pos") + F.lit(start)).drop(
        "__row_tag", "__part", "__pos", "__offset"
    )
