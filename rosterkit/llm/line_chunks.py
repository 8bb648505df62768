"""Remove chunks of several lines that other documents already have.

Lines are grouped into chunks at places that depend on the lines alone: where a
rolling hash over ``ROLL`` line hashes is lower than at both neighbouring lines. An
inserted or deleted line therefore moves only the boundaries next to it, and a copied
stretch of lines has the same chunks wherever it stands. Two such places never adjoin,
so a chunk has two lines at least, and three on average.

Spark finds the hashes that recur and where each occurs first, by document ID and
then position. Only recurring chunks are exchanged with their text; each is compared
with the first one byte by byte and removed if it is equal.

Defined results: lines end at ``\\n``; white space at the ends of a line counts; documents
of one line, and chunks without a word, stay; null stays null; rows with the same ID
are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.columns import limit_batches
from rosterkit.llm.words import byte_hashes, mix, pieces, sequence_hashes, text_bytes
from rosterkit.session import remove_staged, stage

ROLL = 2


class Chunks:
    """The chunks of a piece: first and last byte, lines, document and hash."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        # A line ends before each line feed and at the end of each document.
        ends = np.flatnonzero(self.data == 10)
        owner = np.searchsorted(offsets, ends, side="right") - 1
        lasts = offsets[1:]
        docs = np.concatenate([owner, np.arange(len(lasts))])
        ends = np.concatenate([ends, lasts])
        order = np.lexsort((ends, docs))
        docs, ends = docs[order], ends[order]
        is_first = np.ones(len(docs), bool)
        is_first[1:] = docs[1:] != docs[:-1]
        is_last = np.append(is_first[1:], True)
        starts = np.where(is_first, offsets[docs], np.append(0, ends[:-1] + 1))
        hashes = byte_hashes(self.data, starts, ends)

        number = np.arange(len(docs)) - np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        full = np.flatnonzero(number >= ROLL - 1)
        # The first line is never lowest, and the last always is: neither is cut off alone.
        rolling = np.full(len(docs), np.iinfo(np.uint64).max)
        rolling[full] = mix(sequence_hashes(hashes, full - (ROLL - 1), ROLL))
        rolling[is_last] = 0
        cut = is_last.copy()
        cut[1:-1] |= (rolling[1:-1] < rolling[:-2]) & (rolling[1:-1] <= rolling[2:])
        last = np.flatnonzero(cut)
        first = np.append(0, last[:-1] + 1)
        self.doc, self.lines = docs[last], last - first + 1
        self.start, self.end = starts[first], ends[last]
        self.hash = byte_hashes(self.data, self.start, self.end).view(np.int64)
        self.first = np.searchsorted(self.doc, np.arange(len(texts) + 1))

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode()


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        chunks = Chunks(batch.column("text"))
        at = np.flatnonzero(chunks.lines > 1)
        position = at - chunks.first[chunks.doc[at]]
        ids = batch.column("id").take(pa.array(chunks.doc[at]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(position), pa.array(chunks.hash[at])], ["id", "chunk", "hash"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        chunks = Chunks(batch.column("text"))
        doc = [i for i, wanted in enumerate(batch.column("chunks").to_pylist()) for _ in wanted]
        position = [c for wanted in batch.column("chunks").to_pylist() for c in wanted]
        at = [int(chunks.first[d]) + c for d, c in zip(doc, position)]
        arrays = [pa.array(position, pa.int64()), pa.array(chunks.hash[at] if at else [], pa.int64())]
        texts = pa.array([chunks.text(i) for i in at], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(doc, pa.int64())), *arrays, texts], ["id", "chunk", "hash", "text"]
        )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        chunks, removed, texts = Chunks(batch.column("text")), [], []
        for i, gone in enumerate(batch.column("chunks").to_pylist()):
            own, gone = range(chunks.first[i], chunks.first[i + 1]), {int(chunks.first[i]) + c for c in gone or ()}
            removed.append(int(sum(chunks.lines[c] for c in gone)))
            texts.append("\n".join(chunks.text(c) for c in own if c not in gone))
        lines = np.add.reduceat(chunks.lines, chunks.first[:-1])
        arrays = [pa.array(lines), pa.array(removed, pa.int64()), pa.array(texts, pa.string(), mask=np.asarray(batch.column("text").is_null()))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "n_lines", "n_removed", "text"])


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_lines``, ``n_removed`` (lines) and the remaining ``text`` of every
    document."""
    limit_batches(docs.sparkSession)
    docs = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    chunks = stage(docs.where("id is not null").mapInArrow(_hashes, f"id {kind}, chunk bigint, hash bigint"), "chunks")
    place = F.struct("id", "chunk")
    firsts = chunks.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = stage(firsts.drop("n"), "first-chunks")

    recurring = chunks.join(firsts, "hash").groupBy("id").agg(F.collect_set("chunk").alias("chunks"))
    texts = docs.join(recurring, "id").mapInArrow(_texts, f"id {kind}, chunk bigint, hash bigint, text string")
    texts = stage(texts.join(firsts, "hash").withColumn("is_first", place == F.col("first")), "chunk-texts")
    original = texts.where("is_first").select("hash", F.col("text").alias("original")).dropDuplicates(["hash"])
    copies = texts.where("not is_first").join(original, "hash").where("text = original and text rlike '[^ \\t-\\r]'")
    gone = stage(copies.groupBy("id").agg(F.collect_set("chunk").alias("chunks")), "copied-chunks")
    remove_staged(chunks, firsts, texts)
    cleaned = docs.join(gone, "id", "left")
    return cleaned.mapInArrow(_without, f"id {kind}, n_lines bigint, n_removed bigint, text string")


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without chunks of lines that stand elsewhere before it."""
    cleaned = drop_repeated_chunks(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.withColumnRenamed("id", "doc_id")
