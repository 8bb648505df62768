"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier over
character n-grams predicts whether a text's language has it set, so a few wrong
bits still leave the right codeword nearest. Decoding adds up each bit's
logistic loss against every codeword, weighted by how reliable the bit's
classifier is, and takes the codeword with the least loss; a text whose two best
codewords are close is marked ambiguous.

Up to five languages all distinct divisions into two groups become bits; for more,
the best of several random codes is taken.

The classifiers are fitted on at most ``max_training_rows`` labelled documents,
which Spark reduces to n-gram counts of fixed length. Predictions use whole texts.

Defined results: a text that is null or has no letter is ``und`` with score 0;
without labelled documents every text is; with a single language in the labels
every text with a letter gets it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.columns import as_row, limit_batches
from rosterkit.llm.ngrams import CharGrams, fit_logistic, held_out, training_sample
from rosterkit.llm.words import pieces

SIZES = (1, 2, 3, 4)
BITS = 12
MAX_TRAINING_ROWS = 4_000
SAMPLE_TASKS = 8
PENALTY = 1e-5
AMBIGUOUS = 0.8
UNKNOWN = "und"


def profiles(texts: pa.Array) -> np.ndarray:
    """A unit vector of n-gram frequencies for each text; square roots keep
    frequent n-grams from outweighing all others."""
    grams = CharGrams(texts, SIZES, BITS)
    counts = np.zeros(len(texts) << BITS, np.float32)
    doc = grams.texts_of(np.arange(len(grams.codes))) << BITS
    for buckets in grams:
        counts += np.bincount(doc[: len(buckets)] + buckets, minlength=len(counts))
    found = np.sqrt(counts.reshape(len(texts), -1))
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A matrix of -1 and 1 with a row per language and a column per bit."""
    if languages <= 5:
        others = range(1, languages)
        groups = [g for size in range(1, languages) for g in combinations(others, size)]
        return np.array([[1 if i in g else -1 for g in groups] for i in range(languages)])
    bits, rng, best = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(seed), (-1, None)
    for _ in range(200):
        code = rng.choice([-1, 1], size=(languages, bits))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = (code[:, None] != code[None]).sum(axis=2) + languages * bits * np.eye(languages, dtype=int)
        best = max(best, (int(apart.min()), code), key=lambda found: found[0])
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray

    def shares(self, found: np.ndarray) -> np.ndarray:
        """For each profile, how well every language's codeword fits; rows add up to 1."""
        if len(self.languages) == 1:
            return np.ones((len(found), 1))
        margins = found @ self.weights + self.intercepts
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.reliability
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return fit / fit.sum(axis=1, keepdims=True)


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = [row.astype(np.float16).tobytes() for row in profiles(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "profile": pa.array(found, pa.binary())})


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """The model for ``text`` and ``lang`` of a bounded number of rows."""
    limit_batches(labelled.sparkSession)
    rows = labelled.mapInArrow(_profile_rows, "lang string, profile binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["profile"]))
    languages = sorted({r["lang"] for r in rows})
    codes = codewords(len(languages)) if len(languages) > 1 else np.zeros((1, 0))
    found = np.stack([np.frombuffer(r["profile"], np.float16) for r in rows]).astype(np.float32)
    number = {name: i for i, name in enumerate(languages)}
    targets = (codes[[number[r["lang"]] for r in rows]] + 1) / 2
    if len(languages) == 1:
        return LanguageModel(languages, codes, np.zeros((found.shape[1], 0)), np.zeros((1, 0)), np.zeros(0))
    # A fifth of the rows judges the bits; all of them fit the final weights.
    judge = np.arange(len(rows)) % 5 == 4

    def fit(data: np.ndarray, wanted: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        return fit_logistic(
            lambda w: data @ w.astype(np.float32), lambda g: data.T @ g.astype(np.float32),
            wanted, data.shape[1], PENALTY, steps,
        )

    w, b = fit(found[~judge], targets[~judge], 60)
    right = ((found[judge] @ w + b > 0) == (targets[judge] > 0.5)).mean(axis=0) if judge.any() else np.ones(len(b[0]))
    w, b = fit(found, targets, 200)
    reliability = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel(languages, codes, w.astype(np.float32), b, reliability)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Every document as ``row`` (all columns but the text) with ``lang_pred``,
    ``score`` (0 to 1) and ``ambiguous``."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches):
            texts = batch.column("text").fill_null("")
            known = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
            if model is None:
                names, score, close = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), known
            else:
                share = model.shares(profiles(texts))
                best = share.argmax(axis=1)
                names = np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN)
                score = np.where(known, share.max(axis=1), 0.0)
                close = known & (score < AMBIGUOUS)
            arrays = [batch.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(close)]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "lang_pred", "score", "ambiguous"])

    kept = [c for c in docs.columns if c != text]
    rows = docs.select(as_row(docs, kept), docs[text].alias("text"))
    empty = [F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous")]
    return rows.mapInArrow(run, rows.select("row", *empty).schema)


def language_report(spark: SparkSession, tables_dir: str, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    out = held_out(F.col("doc_id"))
    seen = docs.where(~out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    ids = training_sample(seen.select("doc_id"), F.col("doc_id"), max_training_rows, SAMPLE_TASKS)
    model = fit_languages(seen.join(F.broadcast(ids), "doc_id").select("text", "lang").repartition(SAMPLE_TASKS))
    found = identify_languages(docs.select("doc_id", "text", out.alias("held_out")), model)
    return found.select("row.*", "lang_pred", "score", "ambiguous")
