"""Near-duplicate documents by bottom-k sketches from one hash function.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least ``similarity``; a group is everything connected by links.

1. Each document is reduced to its ``KEEP`` smallest shingle hashes, its sketch,
   and to a fingerprint of the whole set. Equal sets become one *class*, so later
   steps don't depend on how many exact copies there are.
2. Sketches of linked documents share at least ``SHARED`` values (the chance of
   fewer is below 1 in a million at a similarity of 0.8). So two linked documents
   always meet in an inverted list if each enters only the lists of its rarest
   values, all but ``SHARED - 1`` of them. Values that no other sketch has count as
   the rarest, so most documents enter no list, and boilerplate makes no long ones.
3. In each list, all members are compared with one of them. Pairs whose merged
   sketches rule out a link are dropped, the rest is verified on the whole shingle
   sets. That connects most lists completely.
4. In the other lists, members outside the largest group are compared with all
   members of other groups, so no link is lost: pair by pair in short lists, and
   in blocks in long ones.

Defined results: letters A-Z count as lower case; a document with fewer words than
a shingle has one shingle, all its words; one without words has none and is linked
with nothing; rows with the same ID are one document; a null ID stays alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.columns import limit_batches
from rosterkit.llm.words import Words, mix, pieces, sequence_hashes, window_hashes
from rosterkit.operators.components import connected_components
from rosterkit.operators.joins import MAX_BROADCAST_ROWS
from rosterkit.session import remove_staged, stage

KEEP = 64
SHARED = 35
# Longer lists are compared in blocks of about this many members.
LONG_LIST = 256
BLOCK = 1024


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    hashes, left = words.hashes(), words.left()
    at, found = window_hashes(hashes, left, size)
    ends = np.searchsorted(at, words.first)
    sets = [np.unique(found[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    for short in range(1, size):
        docs = np.flatnonzero(words.counts == short)
        for doc, value in zip(docs, sequence_hashes(hashes, words.first[docs], short)):
            sets[doc] = np.array([value])
    return sets


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch.column("text"), size)
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            values = np.concatenate([np.zeros(0, np.uint64), *sets])
            sums = []
            for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                total = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(mix(values ^ np.uint64(salt)), out=total[1:])
                sums.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
            # Halved, so that Spark's signed numbers have the same order.
            sketches = pa.array([(s[:KEEP] >> np.uint64(1)).view(np.int64) for s in sets], pa.list_(pa.int64()))
            arrays = [batch.column("id"), pa.array(np.diff(ends), pa.int64()), *sums, sketches]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "set_a", "set_b", "sketch"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_of_a"), batch.column("set_of_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        own = table.column("other").to_numpy()
        ids = table.column("member").combine_chunks()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles").combine_chunks()]
        x, y = np.flatnonzero(own), np.flatnonzero(~own)
        # Only values on both sides can be common; a slice of them at a time.
        values = np.intersect1d(np.concatenate([sets[i] for i in x]), np.concatenate([sets[i] for i in y]))
        both = np.zeros((len(x), len(y)), np.float32)
        for at in range(0, len(values), 2048):
            both += _has(sets, x, values[at : at + 2048]) @ _has(sets, y, values[at : at + 2048]).T
        n = np.array([len(s) for s in sets])
        union = n[x][:, None] + n[y][None] - both
        a, b = np.nonzero(100 * both >= percent * union)
        return pa.table({"a": ids.take(pa.array(x[a])), "b": ids.take(pa.array(y[b]))})

    return run


def _has(sets: list[np.ndarray], rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the sorted ``values`` each set has, as a matrix of 0 and 1."""
    found = np.zeros((len(rows), len(values)), np.float32)
    for i, row in enumerate(rows):
        found[i, np.searchsorted(values, np.intersect1d(sets[row], values, assume_unique=True))] = 1
    return found


def if_small(table: DataFrame) -> DataFrame:
    """A staged table, marked for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def inverted_lists(classes: DataFrame, similarity: float) -> DataFrame:
    """``value`` and ``member``: every class under its rarest shared values."""
    entries = classes.select("member", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    own = Window.partitionBy("member")
    # Values that a linked document's sketch must share with this one.
    common = F.when(F.col("n") <= KEEP * similarity, F.ceil(F.col("n") * similarity)).otherwise(SHARED)
    alone = F.col("kept") - F.count(F.lit(1)).over(own)
    rarest = F.row_number().over(own.orderBy("members", "value"))
    listed = entries.join(shared, "value").withColumns({"rank": rarest + alone, "common": common})
    return listed.where("rank <= kept - common + 1").select("value", "member")


class Linker:
    """Verifies candidate pairs of classes and keeps track of the groups."""

    def __init__(self, docs: DataFrame, classes: DataFrame, size: int, similarity: float):
        self.docs, self.classes, self.size, self.percent = docs, classes, size, round(100 * similarity)
        self.links: list[DataFrame] = []

    def possible(self, pairs: DataFrame) -> DataFrame:
        """Pairs that their sketches don't rule out. The smallest values of both
        sketches together are a sample of the union of the sets."""
        sketch = self.classes.select("member", "sketch")
        a, b = sketch.toDF("a", "sketch_a"), sketch.toDF("b", "sketch_b")
        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, KEEP)
        both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), "sample"))
        # A sample shorter than KEEP is the whole union, and the count exact.
        enough = F.when(F.size("sample") < KEEP, 100 * both >= self.percent * F.size("sample")).otherwise(both >= SHARED)
        return pairs.join(a, "a").join(b, "b").withColumn("sample", union).where(enough).select("a", "b")

    def meet(self, others: DataFrame, members: DataFrame) -> DataFrame:
        """Pairs of ``x`` and ``member`` that have a list but no group in common."""
        return others.join(members, "value").where("x_component != component")

    def link(self, pairs: DataFrame) -> None:
        """Verify ``a`` and ``b`` of each pair on their whole shingle sets."""
        pairs = stage(self.possible(pairs.distinct()), "pairs")
        sets = self.sets_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        kind = self.docs.schema["id"].dataType.simpleString()
        both = pairs.join(sets.toDF("a", "set_of_a"), "a").join(sets.toDF("b", "set_of_b"), "b")
        self.links.append(stage(both.mapInArrow(_verify(self.percent), f"a {kind}, b {kind}"), "links"))
        remove_staged(pairs, sets)

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """``id`` and ``shingles``, the whole shingle set, of some documents."""
        ids = stage(ids, "members")
        texts = self.docs.join(if_small(ids), "id", "left_semi").dropDuplicates(["id"])
        kind = self.docs.schema["id"].dataType.simpleString()
        sets = stage(texts.mapInArrow(_sets(self.size), f"id {kind}, shingles binary"), "shingle-sets")
        remove_staged(ids)
        return sets

    def link_blocks(self, lists: DataFrame) -> None:
        """Compare each list's members outside its largest group with all members.

        Many long lists have nearly the same members. So the members to compare
        form blocks, a block meets everything in its lists once, and a task
        compares a block with a part of that.
        """
        others = lists.where("component != largest").select("value", "member")
        chunks = F.ceil(F.max("all") / BLOCK).cast("int")
        blocks = lists.where("component != largest").groupBy("member").agg(F.min("value").alias("first"), chunks.alias("chunks"))
        lot = F.pmod(F.xxhash64("member"), F.col("chunks"))
        blocks = stage(blocks.select("member", "chunks", F.struct("first", lot.alias("lot")).alias("block")), "blocks")
        met = others.join(blocks, "member").select("block", "value", "chunks").distinct().join(lists, "value")
        met = met.select("block", "member", F.pmod(F.xxhash64("member"), F.col("chunks")).cast("int").alias("part")).distinct()
        parts = blocks.groupBy("block").agg(F.max("chunks").alias("parts"))
        own = blocks.join(parts, "block").select(
            "block", "member", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        rows = own.withColumn("other", F.lit(True)).union(
            met.select("block", "member", "part", F.lit(False))
        )
        sets = self.sets_of(lists.select(F.col("member").alias("id")).distinct())
        compared = rows.join(sets, rows["member"] == sets["id"]).groupBy("block", "part")
        kind = self.docs.schema["id"].dataType.simpleString()
        self.links.append(stage(compared.applyInArrow(_compare(self.percent), f"a {kind}, b {kind}"), "links"))
        remove_staged(blocks, sets)

    def groups(self) -> DataFrame:
        links = self.links[0]
        for more in self.links[1:]:
            links = links.union(more)
        return connected_components(links)


def link_lists(linker: Linker, lists: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every class linked with another. Linked ones have
    at least one ``value`` of the staged ``lists`` in common."""
    pivots = lists.groupBy("value").agg(F.min("member").alias("pivot"))
    pairs = lists.join(pivots, "value").where("member != pivot")
    linker.link(pairs.select(F.col("pivot").alias("a"), F.col("member").alias("b")))

    # Lists whose members are still in several groups, and the largest group in each.
    groups = linker.groups()
    grouped = lists.join(groups, F.col("member") == F.col("node"), "left").select(
        "value", "member", F.coalesce("component", "member").alias("component")
    )
    counts = grouped.groupBy("value", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("value").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.sum("n").alias("all"),
        F.max("n").alias("most"),
    )
    open_lists = stage(grouped.join(largest.where("all > most"), "value"), "open-lists")
    remove_staged(lists, groups)

    short, long = open_lists.where(F.col("all") <= LONG_LIST), open_lists.where(F.col("all") > LONG_LIST)
    others = short.where("component != largest")
    others = others.select("value", F.col("member").alias("x"), F.col("component").alias("x_component"))
    linker.link(linker.meet(others, short).select(F.least("x", "member").alias("a"), F.greatest("x", "member").alias("b")))
    if not long.isEmpty():
        linker.link_blocks(long)
    groups = linker.groups()
    remove_staged(open_lists, *linker.links)
    return groups


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, similarity: float = 0.8
) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` (the smallest ID of the document's
    group) and ``kept`` (whether that is its own) of every document."""
    limit_batches(docs.sparkSession)
    docs = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n bigint, set_a bigint, set_b bigint, sketch array<bigint>"
    sketches = stage(docs.mapInArrow(_sketch(size), schema), "sketches")
    same_set = ["set_a", "set_b", "n"]
    classes = stage(
        sketches.where("n > 0 and id is not null")
        .groupBy(*same_set)
        .agg(F.min("id").alias("member"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies")),
        "classes",
    )
    lists = stage(inverted_lists(classes, similarity), "lists")
    groups = link_lists(Linker(docs, classes, size, similarity), lists)
    found = classes.join(groups, classes["member"] == groups["node"], "left").select(
        *same_set, "copies", F.coalesce("component", "member").alias("component"), "member"
    )
    # Only these have another ID than their own to learn.
    found = found.where("copies > 1 or component != member").drop("copies", "member")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.drop("sketch").join(found, same_set, "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one document of each group."""
    extra = stage(near_duplicate_groups(docs, id_col, text).where("not kept").select("id"), "near-duplicates")
    return docs.join(extra, docs[id_col] == extra["id"], "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4)
    return groups.withColumnRenamed("id", "doc_id")
