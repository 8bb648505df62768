"""Remove passages that occur more than once in the corpus.

A *window* is a run of ``WINDOW`` consecutive words. Every word in a window whose
word sequence also starts anywhere else, in any document or the same, is removed.

1. Of the eight-word phrases in each window, the one with the least hash stands for
   the window, so equal windows have equal phrases, and there is about one phrase
   for 14 words. Spark counts them; those that occur once rule their windows out.
2. Documents are dealt into blocks of a few megabytes. Each block gets the recurring
   phrases that it contains, compiles them into an Aho-Corasick automaton of its own
   and streams its documents through it, which finds every occurrence by its text.
   So automata stay small, and every document passes only one, however many
   phrases the corpus has.
3. The windows around the phrases found are counted by 96-bit hashes over all blocks,
   and each block removes the words of those that recur.

A phrase or window of which a third of all documents have a copy is one entry per
block in these counts.

Defined results: a null text has no words; windows are judged on the input, not on
what is left; white space between words isn't compared; kept words are joined by one
space; repeated rows are documents that repeat each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.columns import limit_batches
from rosterkit.llm.words import Words, mix, pieces, sequence_hashes
from rosterkit.session import stage

WINDOW = 35
PHRASE = 8
BLOCK_BYTES = 8 << 20
# Blocks whose windows are counted in one task, about.
BLOCKS_PER_BUCKET = 4


def _running(values: np.ndarray, size: int, pick: Callable) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each run of ``size`` values."""
    width, whole = 1, len(values) - size + 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:whole], values[size - width :][:whole])


class Windows:
    """The windows of a piece and the phrases that stand for them.

    ``starts`` are the words at which windows start and ``phrase`` the hash of
    each one's phrase. ``at`` are the words at which those phrases start.
    """

    def __init__(self, words: Words):
        self.words, self.hashes = words, words.hashes()
        left, span = words.left(), WINDOW - PHRASE + 1
        self.starts = np.flatnonzero(left >= WINDOW)
        phrases = np.full(len(words) + span, np.iinfo(np.uint64).max, np.uint64)
        inside = np.flatnonzero(left >= PHRASE)
        phrases[inside] = sequence_hashes(self.hashes, inside, PHRASE)
        self.phrase = _running(phrases, span, np.minimum)[self.starts]
        # A phrase is chosen if it is the least in any window that it lies in.
        least = np.zeros(len(words) + span - 1, np.uint64)
        least[self.starts + span - 1] = self.phrase
        self.at = np.flatnonzero(_running(least, span, np.maximum) == phrases[: len(words)])
        self.found = phrases[self.at]

    def keys(self, which: np.ndarray) -> np.ndarray:
        """The hashes of some windows, 64 and 32 bits in two columns."""
        at = self.starts[which]
        more = sequence_hashes(mix(self.hashes), at, WINDOW) >> np.uint64(32)
        return np.stack([sequence_hashes(self.hashes, at, WINDOW), more], axis=1)


def _count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        windows = Windows(Words(batch.column("text")))
        block = np.asarray(batch.column("block"))[windows.words.documents()[windows.at]]
        order = np.lexsort((block, windows.found))
        found, block = windows.found[order], block[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (block[1:] != block[:-1])
        counts = np.diff(np.append(np.flatnonzero(new), len(found)))
        arrays = [pa.array(found[new].view(np.int64)), pa.array(block[new]), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, ["phrase", "block", "n"])


def _locate(windows: Windows, recurring: np.ndarray) -> np.ndarray:
    """The words at which recurring phrases start, found by an automaton."""
    words, automaton = windows.words, ahocorasick.Automaton()
    # Latin-1 gives each byte a character of its own, so positions are bytes.
    text = words.data.tobytes().decode("latin-1")
    starts, ends = words.starts, words.ends
    for at in windows.at[np.isin(windows.found, recurring)]:
        phrase = text[starts[at] : ends[at + PHRASE - 1]]
        automaton.add_word(phrase, len(phrase) - 1)
    if not len(automaton):
        return np.zeros(0, np.int64)
    automaton.make_automaton()
    found = np.array([end - before for end, before in automaton.iter(text)], np.int64)
    at = np.searchsorted(starts, found)
    # Not within a word, and not across the end of a document.
    whole = (at < len(starts)) & (starts[np.minimum(at, len(starts) - 1)] == found)
    return at[whole][words.left()[at[whole]] >= PHRASE]


def _single_spaces(texts: pa.Array) -> pa.Array:
    """Words joined by one space, and a space at the end."""
    joined = [b" ".join([*text.as_buffer().to_pybytes().split(), b""]) for text in texts.fill_null("").cast(pa.binary())]
    return pa.array(joined, pa.binary()).cast(pa.string())


PARTS = "id {}, n_words bigint, text string, kept string, block int, bucket int, windows binary"


def _find(schema: pa.Schema, finish: Callable[[str], str], buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Documents without recurring phrases are finished; of the others come the
    text and, packed by bucket, the hashes of the windows around such phrases."""

    def run(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        recurring = phrases.column("phrase").to_numpy().view(np.uint64)
        rows, keys = [], [np.zeros((0, 2), np.uint64)]
        for batch in pieces(iter(docs.to_batches())):
            texts = _single_spaces(batch.column("text"))
            windows = Windows(Words(texts))
            located = np.zeros(len(windows.words) + 1, np.int64)
            located[_locate(windows, recurring) + 1] = 1
            total = np.cumsum(located)
            near = total[windows.starts + WINDOW - PHRASE + 1] > total[windows.starts]
            near &= np.isin(windows.phrase, recurring)
            keys.append(windows.keys(near))
            hit = np.zeros(len(texts), bool)
            hit[windows.words.documents()[windows.starts[near]]] = True
            for row_id, n, text, is_open in zip(batch.column("id").to_pylist(), windows.words.counts, texts.to_pylist(), hit):
                rows.append({"id": row_id, "n_words": int(n), "text": text if is_open else None, "kept": None if is_open else finish(text[:-1])})
        block = docs.column("block")[0].as_py() if len(docs) else None
        for row in rows:
            row["block"] = block
        # A window that the block has more than once is sent twice.
        keys = np.concatenate(keys)
        keys = keys[np.argsort(keys[:, 0], kind="stable")]
        third = np.zeros(len(keys), bool)
        third[2:] = (keys[2:] == keys[:-2]).all(axis=1)
        keys = keys[~third]
        bucket = (keys[:, 0] % np.uint64(buckets)).astype(np.int64)
        for b in np.unique(bucket):
            packed = keys[bucket == b]
            packed = packed[:, 0].tobytes() + packed[:, 1].astype(np.uint32).tobytes()
            rows.append({"block": block, "bucket": int(b), "windows": packed})
        return pa.Table.from_pylist(rows, schema)

    return run


def _recurring(table: pa.Table) -> pa.Table:
    """Of each block's windows in this bucket, those that occur twice or more."""
    packs = [np.frombuffer(w.as_buffer(), np.uint8) for w in table.column("windows").combine_chunks()]
    first = np.concatenate([p[: len(p) // 12 * 8].view(np.uint64) for p in packs])
    second = np.concatenate([p[len(p) // 12 * 8 :].view(np.uint32) for p in packs])
    pack = np.repeat(np.arange(len(packs)), [len(p) // 12 for p in packs])
    order = np.argsort(first, kind="stable")
    first, second, pack = first[order], second[order], pack[order]
    same = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    first, pack = first[twice], pack[twice]
    order = np.argsort(pack, kind="stable")
    ends = np.searchsorted(pack[order], np.arange(len(packs) + 1))
    found = [np.unique(first[order[a:b]]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.table({"block": table.column("block"), "found": pa.array(found, pa.binary())})


def _remove(schema: pa.Schema, finish: Callable[[str], str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(docs: pa.Table, windows: pa.Table) -> pa.Table:
        packs = [np.frombuffer(w.as_buffer(), np.uint64) for w in windows.column("found").combine_chunks()]
        recurring, rows = np.concatenate([np.zeros(0, np.uint64), *packs]), []
        for batch in pieces(iter(docs.to_batches())):
            words = Words(batch.column("text"))
            hashes, starts = words.hashes(), np.flatnonzero(words.left() >= WINDOW)
            starts = starts[np.isin(sequence_hashes(hashes, starts, WINDOW), recurring)]
            change = np.zeros(len(words) + 1, np.int64)
            change[starts] += 1
            np.subtract.at(change, starts + WINDOW, 1)
            gone = np.cumsum(change)[:-1] > 0
            for i, (row_id, text) in enumerate(zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())):
                own = gone[words.first[i] : words.first[i + 1]]
                kept = " ".join([w for w, g in zip(text.split(" "), own) if not g])
                rows.append({"id": row_id, "n_words": len(own), "n_removed": int(own.sum()), "kept": finish(kept)})
        return pa.Table.from_pylist(rows, schema)

    return run


def same_text(text: str) -> str:
    return text


def text_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", finish: Callable[[str], str] = same_text
) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept``, the remaining text, of
    every document. ``finish`` turns that text into what is returned."""
    limit_batches(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    buckets = blocks // BLOCKS_PER_BUCKET + 1
    kind = docs.schema[id_col].dataType.simpleString()
    block = F.pmod(F.xxhash64(docs[id_col], F.octet_length(docs[text])), F.lit(blocks)).cast("int")
    dealt = docs.select(docs[id_col].alias("id"), docs[text].alias("text"), block.alias("block"))

    counts = dealt.select("text", "block").mapInArrow(_count_phrases, "phrase bigint, block int, n bigint")
    counts = counts.groupBy("phrase", "block").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("phrase"))
    phrases = counts.withColumn("total", total).where("total > 1").select("block", "phrase")

    parts_schema = PARTS.format(kind)
    arrow = dealt.limit(0).select(*(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in parts_schema.split(", ")))
    located = dealt.groupBy("block").cogroup(phrases.groupBy("block"))
    parts = stage(located.applyInArrow(_find(arrow.toArrow().schema, finish, buckets), parts_schema), "passages")

    recurring = parts.where("bucket is not null").select("bucket", "block", "windows").groupBy("bucket")
    recurring = recurring.applyInArrow(_recurring, "block int, found binary")
    result_schema = f"id {kind}, n_words bigint, n_removed bigint, kept string"
    arrow = arrow.select("id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept")
    open_docs = parts.where("text is not null").select("id", "text", "block").groupBy("block")
    cleaned = open_docs.cogroup(recurring.groupBy("block")).applyInArrow(
        _remove(arrow.toArrow().schema, finish), result_schema
    )
    whole = parts.where("kept is not null").select("id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept")
    return whole.union(cleaned)


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are repeated passages, and the SHA-256
    of what remains."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, finish=text_digest).toDF("doc_id", "n_words", "n_removed", "kept_sha256")
