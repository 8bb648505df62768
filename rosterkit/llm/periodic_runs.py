"""Find every stretch of a text that repeats with a period.

A *run* is a stretch of words with smallest period ``q`` (words ``q`` apart are equal)
that is at least ``MIN_LENGTH`` words and two periods long and can't be extended.

A run of period ``q`` has, in its first ``q`` words, an aligned block of ``2**k`` words,
about half as long as the period at most, and that block occurs again ``q`` words later.
So each block asks where it occurs next in the window that its level's periods span:

1. Sorting by prefixes of doubled length gives a suffix array, the names of all blocks
   of ``2**k`` words and the range of the array where each block's occurrences lie.
2. A wavelet tree over the array finds the next position in a range (range successor).
3. Occurrences close to each other form an arithmetic progression, whose end follows
   from how far the text goes on with its difference, so it is taken as a whole.
4. The distances of a progression are candidate periods; if the block lies in the same
   stretch, the difference is the only one. Comparing names from the longest to the
   shortest tells how far a period holds in both directions.

Documents are independent and never split; a piece of a batch is searched at once. Time
is about n log n in the words, whatever repeats. A run's smallest period is the least
candidate with the same ends.

Defined results: null and blank texts have no runs; words are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.columns import limit_batches
from rosterkit.llm.words import Words, mix, pieces

MIN_LENGTH = 12

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixArray:
    """Positions in the order of what follows them, and names of blocks.

    ``names[k][i]`` is the first place in the array of the positions that the same
    ``2**k`` values follow as ``i``, ``counts[k]`` their number by that place.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.order = np.argsort(values, kind="stable")
        self.names, self.counts = [], []
        names, counts = np.zeros(n + 1, np.int64), np.ones(n + 1, np.int64)
        names[n] = n
        open_places, keys = np.arange(n), values[self.order]
        while True:
            # Places in the array whose positions were not told apart before.
            at = self.order[open_places]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            first = np.flatnonzero(new)
            sizes = np.diff(np.append(first, len(keys)))
            names, counts = names.copy(), counts.copy()
            names[at] = np.repeat(open_places[first], sizes)
            counts[open_places] = 1
            counts[open_places[first]] = sizes
            self.names.append(names)
            self.counts.append(counts)
            open_places = open_places[np.repeat(sizes, sizes) > 1]
            if not len(open_places):
                break
            at = self.order[open_places]
            keys = names[at] * (n + 1) + names[np.minimum(at + (1 << (len(self.names) - 1)), n)]
            sort = np.argsort(keys, kind="stable")
            self.order[open_places], keys = at[sort], keys[sort]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many values are equal from positions ``i`` and ``j`` on."""
        start, end = i, len(self.order)
        for k in reversed(range(len(self.names))):
            same = self.names[k][np.minimum(i, end)] == self.names[k][np.minimum(j, end)]
            i, j = i + (same << k), j + (same << k)
        return i - start

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many values are equal before positions ``i`` and ``j``."""
        start = i
        for k in reversed(range(len(self.names))):
            fits = (i >= 1 << k) & (j >= 1 << k)
            a, b = np.where(fits, i - (1 << k), 0), np.where(fits, j - (1 << k), 0)
            same = fits & (self.names[k][a] == self.names[k][b])
            i, j = i - (same << k), j - (same << k)
        return start - i


class WaveletTree:
    """Answers which value of ``values[a:b]`` is the least from a bound on."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            one = (values >> bit) & 1
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(1 - one, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[one == 0], values[one == 1]])

    def successor(self, a: np.ndarray, b: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least value in each range that is ``bound`` or more; -1 if none is."""
        bound = np.minimum(bound, self.levels[0][1].size - 1)
        left, right, below = a, b, np.zeros_like(a)
        for bit, zeros in self.levels:
            x, y = zeros[left], zeros[right]
            one = (bound >> bit) & 1 == 1
            below += np.where(one, y - x, 0)
            left, right = np.where(one, zeros[-1] + left - x, x), np.where(one, zeros[-1] + right - y, y)
        rank, found, none = below, np.zeros_like(a), below >= b - a
        left, right = a, b
        for bit, zeros in self.levels:
            x, y = zeros[left], zeros[right]
            one = rank >= y - x
            rank, found = np.where(one, rank - (y - x), rank), found | (one.astype(np.int64) << bit)
            left, right = np.where(one, zeros[-1] + left - x, x), np.where(one, zeros[-1] + right - y, y)
        return np.where(none, -1, found)


def windows(longest: int) -> Iterator[tuple[int, int, int]]:
    """``k``, least and greatest period: the levels at which periods are looked for.

    A run goes on for at least ``reach`` words before its last period. An aligned block
    of ``2**k`` words lies in every stretch of ``2**(k + 1) - 1``.
    """
    period = 1
    while 2 * period <= longest:
        def level(q: int) -> int:
            reach = max(q, MIN_LENGTH - q)
            return (reach + 1).bit_length() - 2

        k, last = level(period), period
        while level(last + 1) == k and last < 1 << (k + 3):
            last += 1
        yield k, period, last
        period = last + 1


def find_runs(values: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in ``values``, by start, then period.
    ``longest`` is the length that no run exceeds."""
    array = SuffixArray(values)
    blocks = []
    for k, least, most in windows(longest):
        if k >= len(array.names):
            break
        at = np.arange(0, len(values), 1 << k)
        name = array.names[k][at]
        count = array.counts[k][name]
        again = count > 1
        at, name, count = at[again], name[again], count[again]
        blocks.append(np.stack([at, np.full(len(at), 1 << k), name, name + count, at + least, at + most]))
    blocks = np.concatenate(blocks, axis=1) if blocks else np.zeros((6, 0), np.int64)
    tree = WaveletTree(array.order) if blocks.size else None
    found = [np.zeros((2, 0), np.int64)]
    while blocks.size:
        at, size, a, b, bound, last = blocks
        next_at = tree.successor(a, b, bound)
        near = (next_at >= 0) & (next_at <= last)
        blocks, next_at = blocks[:, near], next_at[near]
        at, size, a, b, bound, last = blocks
        after = tree.successor(a, b, next_at + 1)
        step = after - next_at
        dense = (after >= 0) & (2 * step <= size)
        step = np.where(dense, step, 1)
        # Where the stretch with this difference ends; its last occurrence fits in.
        end = next_at + step + array.common(next_at, next_at + step)
        more = np.where(dense, (np.minimum(end - size, last) - next_at) // step, 0)
        own_end = at + step + array.common(at, at + step)
        apart = ~dense | (own_end < next_at + size)
        times = np.where(apart, more + 1, 1)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        distance = np.repeat(np.where(apart, next_at - at, step), times) + nth * np.repeat(step, times)
        found.append(np.stack([np.repeat(at, times), distance]))
        blocks = np.stack([at, size, a, b, next_at + more * step + 1, last])
    at, period = np.concatenate(found, axis=1)
    start = at - array.common_before(at, at + period)
    length = at + period + array.common(at, at + period) - start
    good = length >= np.maximum(MIN_LENGTH, 2 * period)
    start, length, period = start[good], length[good], period[good]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _join(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one space."""
    at = np.flatnonzero(kept)
    sizes = words.ends[at] - words.starts[at] + 1
    ends = np.cumsum(sizes)
    # Each word and the byte after it, which becomes a space; the last one may have none.
    source = np.repeat(words.starts[at] - (ends - sizes), sizes) + np.arange(sizes.sum())
    data = np.append(words.data, np.uint8(32))[source]
    data[ends - 1] = 32
    # No space after the last word of a document.
    before = np.concatenate([[0], np.cumsum(kept)])[words.first]
    bounds = np.concatenate([[0], ends])[before]
    text = data.tobytes()
    return pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def _search(run_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(batch.column("text"))
            # Words of different documents never count as equal.
            own = mix(words.documents().astype(np.uint64) + np.uint64(1))
            start, length, period = find_runs(mix(words.hashes() ^ own), int(words.counts.max(initial=0)))
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            bounds = np.searchsorted(start, words.first)
            base = np.repeat(words.first[:-1], np.diff(bounds))
            runs = pa.StructArray.from_arrays([pa.array(start - base), pa.array(length), pa.array(period)], fields=list(run_type))
            arrays = [
                batch.column("id"), pa.array(words.counts.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs),
                _join(words, np.cumsum(depth[:-1]) == 0),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n_words", "runs", "collapsed"])

    return run


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``runs`` (an array of ``start``, in words from 0, ``length``
    and ``period``) and ``collapsed``, the text with one period of each run left and
    its words joined by one space."""
    limit_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
    rows = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(_search(pa.struct(fields)), f"id {kind}, n_words bigint, runs array<{RUN}>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """``find_periodic_runs`` in figures: ``n_runs``; the longest run's (of equals, the
    first's) ``start``, ``length``, ``period`` and ``exponent_milli``, its length in
    thousandths of a period; and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("s"), r["period"].alias("p"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "id", F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.s").alias("start"), (-F.col("longest.n")).alias("length"), F.col("longest.p").alias("period"),
        F.floor(-1000 * F.col("longest.n") / F.col("longest.p")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
