"""Find benchmark passages in training documents, also with words replaced.

Spaced seeds are fixed masks over ``SPAN`` consecutive words of which only some are
compared. Two texts that agree at a mask's positions get the same hash, whatever the
other words are, so an overlap with a replaced word is still hit by the masks that
skip it.

The benchmark is a stated, limited set. It is hashed in parts of at most
``PART_WORDS`` words; a part is shared with all executors and joined with the hashes
of every document as it is read. Around each hit, document and benchmark item are laid
side by side and the best run of equal words is taken, in which a replaced word costs
as much as ``MISMATCH`` equal ones gain. It counts as an overlap from
``min_words`` equal words on, or if it has nearly all words of a shorter item. So that
a word replaced near an end doesn't hide a short item, equal words may also be spread
over the item if they are at least ``WHOLE_PERCENT`` of it.

Items with fewer than ``SPAN`` words are too short for masks and are found where all
their words stand in a row. Under ``PHRASE_WORDS`` words that can be chance, as with
an answer like "yes"; such an item is found only in a document that has no other words.

Defined results: letters A-Z count as lower case; null and empty texts match nothing;
repeated benchmark rows give one result; an empty benchmark gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.columns import as_row, limit_batches, word_count
from rosterkit.llm.words import Words, mix, pieces, sequence_hashes
from rosterkit.session import stage

# Compared positions of each mask. No single replaced word breaks all of them.
MASKS = ("1111101", "11011011", "101101011", "1101100101")
SPAN = max(map(len, MASKS))
PHRASE_WORDS = 5
PART_WORDS = 200_000
MISMATCH = 4
MIN_WORDS = 13
WHOLE_PERCENT = 80
FILTER_BITS = 24


def seed_hashes(hashes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, where it fits into a text and the hash of what it compares."""
    for number, mask in enumerate(MASKS):
        at = np.flatnonzero(left >= len(mask))
        total = np.full(len(at), number, np.uint64)
        for offset in (i for i, used in enumerate(mask) if used == "1"):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + offset]
        yield at, mix(total)


def equal_pairs(hashes: np.ndarray, known: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a position in ``hashes`` and an entry of ``at`` with an equal
    hash in ``known``, which is sorted."""
    low = np.searchsorted(known, hashes, side="left")
    n = np.searchsorted(known, hashes, side="right") - low
    ranks = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(hashes)), n), at[np.repeat(low, n) + ranks]


class Items:
    """The seeds of a part of the benchmark, sorted for lookup."""

    def __init__(self, ids: list, texts: list[str]):
        words = Words(pa.array(texts, pa.string()), lower=True)
        self.ids, self.first, self.hashes = ids, words.first, words.hashes()
        left = np.where(np.repeat(words.counts, words.counts) >= SPAN, words.left(), 0)
        found = [np.stack([h, at.astype(np.uint64)]) for at, h in seed_hashes(self.hashes, left)]
        seeds = np.concatenate(found, axis=1)
        order = np.argsort(seeds[0], kind="stable")
        self.seeds, self.at = seeds[0][order], seeds[1][order].astype(np.int64)
        self.item = words.documents()
        # Short items by length: the sorted hashes of their words, and where they start.
        self.short = {}
        for n in range(1, SPAN):
            at = words.first[:-1][words.counts == n]
            if len(at):
                whole = sequence_hashes(self.hashes, at, n)
                order = np.argsort(whole, kind="stable")
                self.short[n] = whole[order], at[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a position in ``hashes`` and a benchmark word with that seed."""
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        which, at = equal_pairs(hashes[likely], self.seeds, self.at)
        return likely[which], at

    def short_hits(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word in a text and the first word of a short item found there."""
        for n, (known, starts) in self.short.items():
            if n < PHRASE_WORDS:
                at = words.first[:-1][words.counts == n]
            else:
                at = np.flatnonzero(words.left() >= n)
            which, item_at = equal_pairs(sequence_hashes(hashes, at, n), known, starts)
            yield at[which], item_at


def best_run(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the run with the best score."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    gain = score - np.minimum.accumulate(score)
    end = int(gain.argmax())
    start = int(score[: end + 1].argmin()) if end else 0
    return start, end, int(equal[start:end].sum())


def overlap(equal: np.ndarray, item_words: int, min_words: int) -> tuple[int, int, int] | None:
    """Start, end and equal words of what an item and a text have in common, if it
    is enough."""
    needed = min(min_words, -(-9 * item_words // 10))
    run = best_run(equal)
    if run[2] >= needed:
        return run
    at = np.flatnonzero(equal)
    if len(at) >= needed and 100 * len(at) >= WHOLE_PERCENT * item_words:
        return int(at[0]), int(at[-1]) + 1, len(at)
    return None


def _overlaps(items: Items, texts: pa.Array, min_words: int) -> dict[int, list[dict]]:
    words = Words(texts, lower=True)
    hashes, owner = words.hashes(), words.documents()
    lines = []
    for at, seeds in seed_hashes(hashes, words.left()):
        which, item_at = items.hits(seeds)
        lines.append(np.stack([owner[at[which]], items.item[item_at], at[which] - item_at]))
    for at, item_at in items.short_hits(words, hashes):
        lines.append(np.stack([owner[at], items.item[item_at], at - item_at]))
    found: dict[int, list[dict]] = {}
    for doc, item, shift in np.unique(np.concatenate(lines, axis=1), axis=1).T:
        first, last = words.first[doc], words.first[doc + 1]
        a, b = items.first[item], items.first[item + 1]
        low, high = max(a, first - shift), min(b, last - shift)
        common = overlap(items.hashes[low:high] == hashes[low + shift : high + shift], b - a, min_words)
        if common:
            start, end, equal = common
            found.setdefault(int(doc), []).append(
                {
                    "item": items.ids[item], "doc_start": int(low + start + shift - first),
                    "item_start": int(low + start - a), "n_words": end - start, "n_equal": equal,
                }
            )
    return found


def _parts(benchmark: DataFrame, id_col: str, text: str) -> Iterator[Items]:
    rows = benchmark.select(benchmark[id_col].alias("id"), benchmark[text].alias("text")).where("text is not null")
    rows = rows.distinct()
    total = rows.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    parts = total // PART_WORDS + 1
    for part in range(parts if total else 0):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        yield Items([r["id"] for r in own], [r["text"] for r in own])


def find_overlaps(
    docs: DataFrame, items: Items, item_type: str, text: str = "text", carry: list[str] | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Every document as ``row`` with ``overlaps``: item, first word in document and
    item, length and equal words of each."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kind = f"array<struct<item:{item_type},doc_start:int,item_start:int,n_words:int,n_equal:int>>"
    rows = docs.select(as_row(docs, carry), docs[text].alias("text"))
    schema = rows.select("row", F.lit(None).cast(kind).alias("overlaps")).schema
    arrow = docs.sparkSession.createDataFrame([], f"overlaps {kind}").toArrow().schema.field("overlaps").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = _overlaps(shared.value, batch.column("text"), min_words)
            overlaps = pa.array([found.get(i, []) for i in range(batch.num_rows)], arrow)
            yield pa.RecordBatch.from_arrays([batch.column("row"), overlaps], ["row", "overlaps"])

    return rows.mapInArrow(run, schema)


def _without_overlaps(docs: DataFrame, items: Items, text: str, min_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            clean = np.ones(batch.num_rows, bool)
            clean[list(_overlaps(shared.value, batch.column(text), min_words))] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item."""
    limit_batches(docs.sparkSession)
    clean = docs
    for items in _parts(benchmark, item_id, text):
        if clean is not docs:  # one part of the benchmark in memory at a time
            clean = stage(clean, "clean")
        clean = _without_overlaps(clean, items, text, min_words)
    return clean


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {kind}, "
                                  "doc_start int, item_start int, n_words int, n_equal int")
    for items in _parts(benchmark, "item_id", "text"):
        overlaps = find_overlaps(docs, items, kind, carry=["doc_id"]).select("row.doc_id", F.inline("overlaps"))
        found = found.union(overlaps)
    return found
