"""Link documents whose word shingles overlap by a given Jaccard similarity, exactly.

1. In a *parity sketch*, each shingle flips the bit that its hash names. A shingle that
   two documents share flips the same bit in both, so their sketches differ in no more
   bits than their sets in shingles: the Hamming distance is a lower bound.
2. Documents fall into bands by set size. Linked documents of a band differ in at most
   ``d`` shingles. So of the ``2 * d + 1`` blocks that the band's sketches are cut into,
   at least ``d + 1`` are equal (the pigeonhole principle), and documents that enter the
   lists of just their ``d + 1`` rarest blocks still meet. What many pages of a template
   share makes no long lists this way. A document that may be linked with smaller ones
   enters the band below as well.
3. Pairs that meet are dropped if short sketches of 1,024 bits are too far apart. The
   rest is verified on whole shingle sets.

Blocks are as wide as hashes allow and nearly empty, so a block travels as the XOR of
the codes of its set bits. Equal sets are one document up to the last step. No link is
missed, at any size and however many documents have a block.

Defined results: letters A-Z count as lower case; a document with fewer words than a
shingle has one shingle, all its words; one without words has none and is linked with
nothing; rows with the same ID are one document; a null ID stays alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.columns import limit_batches
from rosterkit.llm.near_duplicates import Linker, if_small, link_lists, shingle_sets
from rosterkit.llm.words import mix, pieces
from rosterkit.session import remove_staged, stage

SHORT_BITS = 1024
# The largest set of a band is at most this many times its smallest.
BAND = 1.5


def most_apart(n: int, percent: int) -> int:
    """How many shingles a set of ``n`` and a linked set that isn't smaller differ in,
    at most."""
    return (100 - percent) * n // percent


@lru_cache(maxsize=8)
def bands(percent: int) -> np.ndarray:
    """The least set size of each band. Smaller sets are linked with equal ones only."""
    least = [-(-percent // (100 - percent))]
    while least[-1] < 1 << 40:
        least.append(int(least[-1] * BAND) + 1)
    return np.array(least)


def block_keys(values: np.ndarray, band: int, percent: int) -> np.ndarray:
    """A key for each block of the parity sketch that a band gives a set."""
    blocks = 2 * most_apart(int(bands(percent)[band + 1]) - 1, percent) + 1
    block = ((values >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    flipped = np.zeros(blocks, np.uint64)
    filled, first = np.unique(block[order], return_index=True)
    if len(filled):
        flipped[filled] = np.bitwise_xor.reduceat(mix(values)[order], first)
    place = np.arange(blocks, dtype=np.uint64) + np.uint64((band + 1) << 40)
    return mix(flipped ^ mix(place))


def short_sketch(values: np.ndarray) -> np.ndarray:
    """The parity sketch of ``SHORT_BITS`` bits, as 64-bit numbers."""
    flips = np.bincount((values % np.uint64(SHORT_BITS)).astype(np.int64), minlength=SHORT_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _sketch(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = bands(percent)
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), size)
            rows = {name: [] for name in ("set_a", "set_b", "bits", "own", "below")}
            for values in sets:
                n = len(values)
                band = int(np.searchsorted(least, n, side="right")) - 1
                # The band of the smallest set that this one can be linked with.
                lowest = int(np.searchsorted(least, -(-percent * n // 100), side="right")) - 1
                rows["set_a"].append(int(mix(values).sum(dtype=np.uint64).view(np.int64)))
                rows["set_b"].append(int(mix(values ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).view(np.int64)))
                rows["bits"].append(short_sketch(values))
                rows["own"].append(block_keys(values, band, percent).view(np.int64) if band >= 0 else [])
                rows["below"].append(block_keys(values, lowest, percent).view(np.int64) if 0 <= lowest < band else [])
            kinds = {"set_a": pa.int64(), "set_b": pa.int64()}
            arrays = [pa.array(v, kinds.get(k, pa.list_(pa.int64()))) for k, v in rows.items()]
            n = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), n, *arrays], ["id", "n", *rows])

    return run


def rarest_blocks(sketches: DataFrame) -> DataFrame:
    """``value`` and ``member``: every document under its rarest blocks, in each band."""
    sides = F.array(*(F.struct(F.lit(i).alias("side"), F.col(c).alias("keys")) for i, c in enumerate(("own", "below"))))
    entries = sketches.select(F.col("id").alias("member"), F.inline(sides))
    entries = entries.select("member", "side", F.size("keys").alias("blocks"), F.explode("keys").alias("value"))
    shared = entries.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    band = Window.partitionBy("member", "side")
    # Blocks that no other document has count as the rarest.
    alone = F.col("blocks") - F.count(F.lit(1)).over(band)
    rank = F.row_number().over(band.orderBy("members", "value")) + alone
    return entries.join(shared, "value").withColumn("rank", rank).where("2 * rank <= blocks + 1").select("value", "member")


class ParityLinker(Linker):
    """Rules out pairs of documents by the Hamming distance of their short sketches."""

    def sketches(self, name: str) -> DataFrame:
        return self.classes.select(F.col("member").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))

    def near(self, a: str, b: str) -> Column:
        """Whether sizes and sketches allow a link. Two linked sets differ in at most
        (1 - similarity) / (1 + similarity) of their sizes' sum."""
        flips = F.zip_with(f"bits_{a}", f"bits_{b}", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        distance = F.aggregate(flips, F.lit(0), lambda total, n: total + n)
        sizes = F.col(f"n_{a}"), F.col(f"n_{b}")
        alike = 100 * F.least(*sizes) >= self.percent * F.greatest(*sizes)
        return alike & ((100 + self.percent) * distance <= (100 - self.percent) * (sizes[0] + sizes[1]))

    def possible(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.sketches("a"), "a").join(self.sketches("b"), "b").where(self.near("a", "b")).select("a", "b")

    def meet(self, others: DataFrame, members: DataFrame) -> DataFrame:
        """As in any linker, but sketches are compared as documents meet, so the many
        pairs that copies of a template make are never written."""
        others, members = others.join(self.sketches("x"), "x"), members.join(self.sketches("member"), "member")
        apart = F.col("x_component") != F.col("component")
        return others.join(members, (others["value"] == members["value"]) & apart & self.near("x", "member")).select("x", "member")


def shingle_links(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, similarity: float = 0.8
) -> DataFrame:
    """``id``, ``n_shingles`` (its set's size) and ``component_id`` (the smallest ID that
    links lead to, its own included) of every document."""
    limit_batches(docs.sparkSession)
    percent = round(100 * similarity)
    if not 50 <= percent < 100:
        raise ValueError("similarity must be at least 0.5 and below 1")
    docs = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    lists = "bits array<bigint>, own array<bigint>, below array<bigint>"
    schema = f"id {kind}, n bigint, set_a bigint, set_b bigint, {lists}"
    sketches = stage(docs.mapInArrow(_sketch(size, percent), schema), "parity-sketches")
    same_set = ["set_a", "set_b", "n"]
    named = sketches.where("n > 0 and id is not null")
    copies = named.groupBy(*same_set).agg(F.min("id").alias("member"), F.count(F.lit(1)).alias("copies"))
    copies = stage(copies.where("copies > 1"), "copies")
    extra = stage(named.select("id", *same_set).join(if_small(copies), same_set).where("id != member").select("id"), "extra")
    single = named.join(if_small(extra), "id", "left_anti")

    lists = stage(rarest_blocks(single), "lists")
    classes = single.select(F.col("id").alias("member"), "n", "bits")
    groups = link_lists(ParityLinker(docs, classes, size, similarity), lists)
    groups = stage(groups.where("node != component"), "groups")
    found = sketches.select("id", "n", "set_a", "set_b").join(if_small(copies.drop("copies")), same_set, "left")
    found = found.withColumn("member", F.when(F.col("id").isNotNull(), F.coalesce("member", "id")))
    return found.join(if_small(groups), F.col("member") == F.col("node"), "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "member").alias("component_id")
    )


def shingle_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a similarity of 0.9 or more on shingles of three words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shingle_links(docs, size=3, similarity=0.9).withColumnRenamed("id", "doc_id")
