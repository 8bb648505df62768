"""Mix sources to target weights, with exact quotas for every output shard.

Each source's documents are dealt into blocks by a hash of their ID. A source's
target says how often its words are to be taken: every block is taken as many
whole times as fit, and the rest of the target is filled with whole blocks. Blocks
that hold a notable share of their source, as one with a very long document does,
are tried first and the others in hashed, that is permuted, order; each is taken if
it still fits, and in the end the one that comes nearest to what is missing. A
splitting tree then divides the block copies of all sources among the output
shards: at each node a multivariate
hypergeometric draw decides how many of each source go left, so the quotas add
up exactly and every shard is a fair sample of the mix. Shards draw disjoint
runs of each source's permuted block copies, and rows are shuffled within a
shard as it is written.

The driver handles one row per source and numbers per source and shard; the
work on documents is one aggregate and one join with the table of blocks.

Defined results: a null text has no words; a null source is a source of its
own, the last in order; documents without words follow their block; repeated
rows are taken alike; the result depends only on the rows and ``seed``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.columns import as_row, null_safe_key, word_count
from rosterkit.session import stage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Blocks of a source: its target is met to a small part of one.
BLOCKS = 1024
# From this share of their source on, blocks are tried before others.
LARGE_SHARE = 0.01


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Shares of the summed sizes by weight, none above ``max_repeats`` times
    its source's size; what is cut off goes to the others by weight."""
    targets = [0.0] * len(sizes)
    free, rest = set(range(len(sizes))), float(sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if rest * weights[i] / weight > max_repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(max_repeats * sizes[i]) if full else rest * weights[i] / weight
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def splitting_tree(counts: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Quotas, one row per shard and one column per source, that add up to
    ``counts``. Shards get equal totals, to one."""
    rng = np.random.default_rng(seed)
    quotas = np.zeros((shards, len(counts)), dtype=np.int64)

    def split(left: int, right: int, have: np.ndarray) -> None:
        if right - left == 1:
            quotas[left] = have
            return
        middle = (left + right) // 2
        wanted = int(have.sum()) * (middle - left) // (right - left)
        drawn = rng.multivariate_hypergeometric(have, wanted, method="marginals")
        split(left, middle, drawn)
        split(middle, right, have - drawn)

    split(0, shards, np.asarray(counts, dtype=np.int64))
    return quotas


def fill_target(blocks: pd.DataFrame) -> pd.DataFrame:
    """How many ``copies`` of each block of one source its target takes.

    A source has ``BLOCKS`` blocks at most, however many documents it has."""
    size, source_size, target = blocks["size"], int(blocks["source_size"].iloc[0]), blocks["target"].iloc[0]
    passes = int(target // source_size) if source_size else 1
    missing = target - passes * source_size
    large = size.where(size >= LARGE_SHARE * source_size, 0)
    blocks = blocks.assign(large=-large, copies=passes).sort_values(["large", "block"], ignore_index=True)
    if missing > 0:
        more = np.zeros(len(blocks), dtype=bool)
        for i, words in enumerate(blocks["size"]):
            if words <= missing:
                more[i], missing = True, missing - words
        off = (blocks["size"] - missing).abs().where(~more, np.inf)
        if off.min() < missing:
            more[off.argmin()] = True
        blocks["copies"] += more
    return blocks[["source_no", "key", "block", "copies"]]


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    shards: int = 16,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Every document as ``row`` with its ``size`` in words, ``source_size``,
    ``target`` and ``shards``, the output shard of each copy that is taken.

    ``weights`` belong to the sources in order of code points, repeating.
    """
    spark = docs.sparkSession
    rows = docs.select(
        as_row(docs, carry),
        docs[source].alias("name"),
        null_safe_key(docs[source]).alias("key"),
        F.pmod(F.xxhash64(F.lit(seed), docs[id_col]), F.lit(BLOCKS)).cast("int").alias("block"),
        word_count(docs[text]).alias("size"),
    )
    blocks = rows.groupBy("key", "name", "block").agg(F.sum("size").alias("size")).persist()
    found = blocks.groupBy("key", "name").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["name"] is None, str(r["name"])))
    sizes = [r["size"] for r in found]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(found))])
    sources = spark.createDataFrame(
        [(i, r["key"], r["size"], t) for i, (r, t) in enumerate(zip(found, targets))],
        "source_no int, key string, source_size bigint, target double",
    )

    taken = (
        blocks.join(F.broadcast(sources), "key")
        .groupBy("source_no")
        .applyInPandas(fill_target, "source_no int, key string, block int, copies int")
        .where("copies > 0")
        .persist()
    )
    counts = dict(map(tuple, taken.groupBy("source_no").agg(F.sum("copies")).collect()))
    quotas = splitting_tree([counts.get(i, 0) for i in range(len(found))], shards, seed) if found else None
    shares = spark.createDataFrame(
        [(i, np.cumsum(quotas[:, i]).tolist()) for i in range(len(found))], "source_no int, up_to array<bigint>"
    )

    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block", "copy"), "block")
    drawn = (
        taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("rank", F.row_number().over(permuted))
        .join(F.broadcast(shares), "source_no")
        .withColumn("shard", F.size(F.filter("up_to", lambda n: n < F.col("rank"))))
        .groupBy("key", "block")
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    # Once written, the table of blocks has a known size, so Spark broadcasts it
    # and documents aren't exchanged by block.
    drawn = stage(drawn, "mix-blocks")
    taken.unpersist()
    blocks.unpersist()
    planned = rows.join(drawn, ["key", "block"], "left").join(F.broadcast(sources), "key")
    none = F.array().cast("array<int>")
    return planned.select("row", "size", "source_size", "target", F.coalesce("shards", none).alias("shards"))


def mixed_documents(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """The rows of the mix, repeated as often as they are taken, grouped by
    output shard and shuffled within it. Same columns as ``docs``.

    A shard is dealt into several lots, together some times the number of shuffle
    partitions, so the session's setting decides how much a task holds."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files_per_shard = 4 * -(-partitions // shards)
    copies = plan_mix(docs, shards=shards, seed=seed).select("row", F.posexplode("shards").alias("copy", "shard"))
    lot = F.xxhash64(F.lit(seed), "copy", F.col("row.doc_id"))
    dealt = copies.withColumn("lot", lot).withColumn("file", F.pmod("lot", F.lit(files_per_shard)))
    return dealt.repartition("shard", "file").sortWithinPartitions("shard", "lot").select("row.*")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mix(docs, carry=["doc_id"]).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.size("shards") * F.col("size")).alias("taken"),
        F.size("shards").alias("copies"),
        "shards",
    )
