"""Hashed character n-grams of whole Arrow batches, and linear models on them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FACTORS = [np.uint64(f) for f in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
    0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
)]


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by ID, that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def training_sample(docs: DataFrame, doc_id: Column, rows: int, tasks: int) -> DataFrame:
    """At most ``rows`` documents, the same ones on every run, over a few tasks."""
    lot = F.xxhash64(F.lit("sample"), doc_id)
    return docs.withColumn("lot", lot).orderBy("lot").limit(rows).drop("lot").repartition(tasks)


class CharGrams:
    """Bucket numbers of all n-grams of a batch of texts, one size at a time.

    Texts are lower-cased, white space and control characters count as spaces,
    and each text has spaces around it, so no n-gram spans two texts.
    """

    def __init__(self, texts: pa.Array, sizes: Sequence[int], bits: int):
        texts = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
        self.sizes, self.bits, self.rows = sizes, bits, len(texts)
        gap = " " * max(sizes)
        joined = gap + gap.join(texts.to_pylist()) + gap
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        codes[codes < 33] = 32
        self.codes = codes
        lengths = np.asarray(pc.utf8_length(texts), dtype=np.int64) + len(gap)
        # An n-gram belongs to the text that begins at most one place after it.
        self.starts = np.concatenate([[0], np.cumsum(lengths)]) + len(gap) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        """For each size, the bucket of the n-gram at every position."""
        total = self.codes * _FACTORS[0]
        for n in range(1, max(self.sizes) + 1):
            if n > 1:
                total = total[:-1] + self.codes[n - 1 :] * _FACTORS[n - 1]
            if n in self.sizes:
                yield (total >> np.uint64(64 - self.bits)).astype(np.int64)

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """The text each position belongs to."""
        return np.clip(np.searchsorted(self.starts, positions, side="right") - 1, 0, max(0, self.rows - 1))


def fit_logistic(
    apply, transpose, targets: np.ndarray, features: int, penalty: float, steps: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of L2-penalised logistic regressions.

    ``apply(w)`` multiplies the data matrix with ``w``, ``transpose(g)`` its
    transpose with ``g``; ``targets`` (0 or 1) has a column for each model.
    Accelerated gradient steps, with the step size from a power iteration.
    """
    rows, models = targets.shape
    probe = np.ones((features, 1)) / max(1, features) ** 0.5
    largest = 1.0
    for _ in range(12):
        probe = transpose(apply(probe))
        largest = max(float(np.linalg.norm(probe)), 1e-12)
        probe /= largest
    rate = 1.0 / (0.25 * (1.2 * largest / rows + 1.0) + penalty)
    w, b = np.zeros((features, models)), np.zeros((1, models))
    ahead_w, ahead_b = w, b
    for k in range(steps):
        wrong = sigmoid(apply(ahead_w) + ahead_b) - targets
        next_w = ahead_w - rate * (transpose(wrong) / rows + penalty * ahead_w)
        next_b = ahead_b - rate * wrong.mean(axis=0, keepdims=True)
        push = k / (k + 3)
        ahead_w, ahead_b = next_w + push * (next_w - w), next_b + push * (next_b - b)
        w, b = next_w, next_b
    return w, b


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))
