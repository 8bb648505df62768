"""Shards of nearly equal bytes by histogram sort.

Documents are sorted by a key and cut into shards at *splitters*: the keys with
equal shares of all bytes between them. They are found by counting, not by
sampling. Each round lays evenly spaced probes into the interval that holds a
splitter and counts exactly how many bytes and rows lie between them, over all
partitions; the interval shrinks until a probe is within ``tolerance`` of the
wanted share. Only then do documents move, once, to the range they belong to.

The key has the text's hash in its upper and the document ID's in its lower
bits. Equal texts are therefore neighbours and stay in one shard, unless they
are so many that ranges would become uneven: then the cut goes between them.

A shard consists of as many ranges of about ``range_bytes`` as its size needs, each
sorted by a task of its own, so tasks stay small however large shards are. The exact
counts say how many rows come before a range, which makes the positions in a shard
gapless.

Defined results: a null text counts as empty; rows that agree in text and ID are
interchangeable and stay together; shards can stay empty if there are fewer
documents than shards; input columns keep their names and values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.columns import as_row, unused
from rosterkit.session import stage

KEY_BITS = 63
ID_BITS = 23
PROBES_PER_ROUND = 1 << 13
RANGE_BYTES = 1 << 29


def shard_key(text: Column, doc_id: Column) -> Column:
    """A non-negative key that keeps equal texts next to each other."""
    text_part = F.xxhash64(text).bitwiseAND(F.lit((1 << (KEY_BITS - ID_BITS)) - 1))
    id_part = F.xxhash64(doc_id).bitwiseAND(F.lit((1 << ID_BITS) - 1))
    return F.shiftleft(text_part, ID_BITS).bitwiseOR(id_part)


def _table(values: Iterable[int]) -> Column:
    """A constant array. It enters the plan as one text, which Spark evaluates once,
    so that hundreds of thousands of values are planned as fast as a few."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast("array<bigint>")


def interval_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    table, state = _table(bounds), lambda lo, hi: F.struct(lo.alias("lo"), hi.alias("hi"))

    def halve(at: Column, _: Column) -> Column:
        middle = F.shiftright(at["lo"] + at["hi"], 1)
        below = F.get(table, middle) <= key
        halves = F.when(below, state(middle + 1, at["hi"])).otherwise(state(at["lo"], middle))
        return F.when(at["lo"] < at["hi"], halves).otherwise(at)

    steps = F.sequence(F.lit(0), F.lit(len(bounds).bit_length()))
    return F.aggregate(steps, state(F.lit(0), F.lit(len(bounds))), halve, lambda at: at["lo"])


def find_splitters(
    keys: DataFrame, parts: int, tolerance: float = 0.01, split_copies: float = 0.05
) -> list[tuple[int, int]]:
    """``parts - 1`` splitters, as (key, rows below it), for equal ``size`` sums.

    ``keys`` has ``key`` and ``size``. All open intervals are equally wide, so
    the bits of a key above that width name its interval. A round returns about
    ``PROBES_PER_ROUND`` counts (or two for each splitter, if that is more),
    however many rows there are. Copies of one text are cut apart only if they
    exceed ``split_copies`` of a part.
    """
    share = (keys.agg(F.sum("size")).first()[0] or 0) / parts
    found: dict[int, tuple[int, int]] = {}
    # The interval of each open splitter, with the bytes and rows below it.
    open_at = {j: (0, 0, 0) for j in range(1, parts)} if share else {}
    bits = KEY_BITS
    while open_at:
        intervals = {at for at, _, _ in open_at.values()}
        finer = bits - max(1, (PROBES_PER_ROUND // len(intervals)).bit_length() - 1)
        finer = max(finer, ID_BITS if bits > ID_BITS else 0)
        inside = keys
        if bits < KEY_BITS:  # one row for each open interval, of which there are fewer than parts
            wanted_cells = keys.sparkSession.range(1).select(F.explode(_table(intervals)).alias("interval"))
            inside = keys.join(F.broadcast(wanted_cells), F.shiftright("key", bits) == F.col("interval"), "left_semi")
        counted = inside.groupBy(F.shiftright("key", finer).alias("cell")).agg(F.sum("size"), F.count(F.lit(1)))
        cells: dict[int, list[tuple[int, int, int]]] = {at: [] for at in intervals}
        for cell, size, rows in sorted(map(tuple, counted.collect())):
            cells[cell >> (bits - finer)].append((cell, size, rows))
        still_open = {}
        for j, (at, size_below, rows_below) in open_at.items():
            wanted = share * j
            for cell, size, rows in cells[at]:
                if size_below + size >= wanted:
                    break
                size_below, rows_below = size_below + size, rows_below + rows
            before, after = wanted - size_below, size_below + size - wanted
            whole = finer == 0 or finer == ID_BITS and size <= split_copies * share
            if min(before, after) <= tolerance * share or whole:
                upper = after < before
                found[j] = ((cell + upper) << finer, rows_below + rows * upper)
            else:
                still_open[j] = (cell, size_below, rows_below)
        open_at, bits = still_open, finer
    return sorted(found.get(j, (0, 0)) for j in range(1, parts))


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text: str = "text",
    range_bytes: int = RANGE_BYTES,
    tolerance: float = 0.01,
) -> DataFrame:
    """Every document as ``row`` with its ``size`` (UTF-8 bytes and one for the
    separator), ``shard`` and ``slot``, its position in the shard."""
    text_col = F.coalesce(docs[text], F.lit(""))
    size = (F.octet_length(text_col) + 1).cast("bigint")
    key = shard_key(text_col, docs[id_col])
    keys = stage(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges_per_shard = max(1, -(-total // (shards * range_bytes)))
    splitters = find_splitters(keys, shards * ranges_per_shard, tolerance)
    rows_before = [0, *(rows for _, rows in splitters)]
    # Rows before each range within its shard.
    offsets = [n - rows_before[i - i % ranges_per_shard] for i, n in enumerate(rows_before)]

    placed = docs.select(as_row(docs), key.alias("key"), size.alias("size"))
    placed = placed.withColumn("range", interval_of(F.col("key"), [k for k, _ in splitters]))
    order = Window.partitionBy("range").orderBy("key", F.col("row")[id_col])
    return placed.select(
        "row",
        "size",
        F.floor(F.col("range") / ranges_per_shard).cast("int").alias("shard"),
        (F.get(_table(offsets), F.col("range")) + F.row_number().over(order) - 1).alias("slot"),
    )


def write_order(docs: DataFrame, shards: int) -> DataFrame:
    """The columns of ``docs`` and each row's ``shard`` and ``slot`` (with
    underscores in front if ``docs`` has such a column)."""
    placed = shard_by_bytes(docs, shards)
    return placed.select(
        "row.*", *(F.col(name).alias(unused(name, docs.columns)) for name in ("shard", "slot"))
    )


def shard_report(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and position of every document, for shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    placed = shard_by_bytes(docs.withColumn("crc", F.crc32(F.coalesce("text", F.lit("")))), shards)
    return placed.select(
        "row.doc_id",
        "size",
        F.col("row.crc").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
