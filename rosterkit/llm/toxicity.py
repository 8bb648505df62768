"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A feature is the presence of a hashed character n-gram in a document. Its value
is the log ratio of how often toxic and other documents have it, so that the
logistic regression fitted on top needs little weight to follow an n-gram that
one class alone uses. Only the ``FEATURES`` n-grams that tell the classes apart
best are kept.

The model is fitted on at most ``max_training_rows`` labelled documents, which
Spark reduces to counts and to short lists of features; the driver fits the
weights. Scores are computed from whole texts, in batches.

Defined results: a null or empty text gets the score of a text without
features; without labelled documents of both classes every score is the share of
toxic ones (0 if there are none); documents labelled twice count twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.columns import as_row, limit_batches
from rosterkit.llm.ngrams import CharGrams, fit_logistic, held_out, sigmoid, training_sample
from rosterkit.llm.words import pieces

SIZES = (3, 4, 5, 6)
BITS = 19
FEATURES = 4096
MAX_TRAINING_ROWS = 12_000
SAMPLE_TASKS = 8
PENALTY = 1e-5
THRESHOLD = 0.7


def present_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs, as two arrays; only buckets that
    ``wanted`` marks, if it is given."""
    grams, found = CharGrams(texts, SIZES, BITS), []
    for buckets in grams:
        at = np.flatnonzero(wanted[buckets]) if wanted is not None else np.arange(len(buckets))
        found.append((grams.texts_of(at) << BITS) | buckets[at])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class, how many documents of this task have each n-gram."""
    counts, rows = np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
    for batch in pieces(batches):
        toxic = np.asarray(batch.column("toxic")).astype(np.int64)
        doc, bucket = present_features(batch.column("text"))
        for label in (0, 1):
            counts[label] += np.bincount(bucket[toxic[doc] == label], minlength=1 << BITS).astype(np.int32)
            rows[label] += int((toxic == label).sum())
    if rows.sum():
        yield pa.RecordBatch.from_pydict(
            {"clean": [int(rows[0])], "toxic": [int(rows[1])], "counts": [counts.tobytes()]}
        )


def _list_features(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            doc, bucket = present_features(batch.column("text"), wanted)
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            lists = [bucket[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").cast(pa.int32()), "found": lists})

    return run


def fit_toxicity(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """The weight of every bucket and the intercept. ``labelled`` has ``text``
    and ``toxic`` (0 or 1) and a bounded number of rows."""
    limit_batches(labelled.sparkSession)
    weights = np.zeros(1 << BITS, np.float32)
    parts = labelled.mapInArrow(_count_classes, "clean bigint, toxic bigint, counts binary").collect()
    rows = np.array([sum(p["clean"] for p in parts), sum(p["toxic"] for p in parts)], dtype=np.float64)
    if not rows.all():
        return weights, 50.0 if rows[1] else -50.0
    counts = sum(np.frombuffer(p["counts"], np.int32).reshape(2, -1).astype(np.float64) for p in parts)
    share = (counts + 0.5) / (rows[:, None] + 1.0)
    ratio = np.log(share[1] / share[0])
    both = counts.sum(axis=0) / rows.sum()
    surprise = np.abs(counts[1] / rows[1] - counts[0] / rows[0]) / np.sqrt(both * (1 - both) + 1 / rows.sum())
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])

    wanted = np.zeros(1 << BITS, bool)
    wanted[chosen] = True
    lists = labelled.mapInArrow(_list_features(wanted), "toxic int, found binary").collect()
    lists.sort(key=lambda r: (r["found"], r["toxic"]))
    found = [np.searchsorted(chosen, np.frombuffer(r["found"], np.int32)) for r in lists]
    doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
    feature = np.concatenate(found).astype(np.int32)
    value = ratio[chosen].astype(np.float32)[feature]
    targets = np.array([[r["toxic"]] for r in lists], dtype=np.float64)
    w, b = fit_logistic(
        lambda w: np.bincount(doc, value * w[feature, 0], len(found))[:, None],
        lambda g: np.bincount(feature, value * g[doc, 0], len(chosen))[:, None],
        targets,
        len(chosen),
        PENALTY,
    )
    weights[chosen] = ratio[chosen] * w[:, 0]
    return weights, float(b[0, 0])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Every document as ``row`` (all columns but the text) with its ``score``."""
    limit_batches(docs.sparkSession)
    weights, intercept = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value != 0
        for batch in pieces(batches):
            doc, bucket = present_features(batch.column("text"), wanted)
            total = np.bincount(doc, shared.value[bucket], batch.num_rows) + intercept
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sigmoid(total))], ["row", "score"])

    kept = [c for c in docs.columns if c != text]
    rows = docs.select(as_row(docs, kept), docs[text].alias("text"))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema)


def toxicity_report(spark: SparkSession, tables_dir: str, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Toxicity of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic in (0, 1)").select("doc_id", "toxic")
    seen = labels.where(~held_out(F.col("doc_id")))
    sample = training_sample(seen, F.col("doc_id"), max_training_rows, SAMPLE_TASKS)
    model = fit_toxicity(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic").repartition(SAMPLE_TASKS))
    scored = score_toxicity(docs.withColumn("held_out", held_out(F.col("doc_id"))), model)
    return scored.select("row.*", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
