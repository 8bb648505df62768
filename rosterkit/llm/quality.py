"""Quality rules whose cutoffs are certified on labelled documents.

Each document gets a few measures (symbols, capitals, exclamation marks,
repeated lines, repeated word sequences). One scale of strictness sets a cutoff
for every measure at once, from lenient to strict; a document's *severity* is
the most lenient step that rejects it. For every stratum, such as a language,
labelled documents show how many good ones each step would reject. A step may
be used only if an exact binomial test rules out that its true rate of false
rejection exceeds ``max_false_rejection``; the tests of all steps and strata
share the error probability ``error``. Of the certified steps, the one that
rejects the most bad labelled documents is taken, the most lenient among
equals. A stratum without a certified step rejects by the base rules alone.

Everything runs on Spark's built-in functions. Documents are measured once; the
labelled counts come from a join of narrow rows, and the chosen steps are one
row per stratum.

Defined results: a null text has no words and fails the base rules; a null
stratum is a stratum of its own; a document labelled twice counts twice; an
empty table gives an empty result; input columns keep their names and values,
whatever they are called.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.columns import EDGES, SPACE, as_row, null_safe_key
from rosterkit.session import stage

WINDOW = 8

# Measures that grow with worse text: the cutoffs at the first (most lenient)
# and the last (strictest) step; those between follow a geometric scale.
RULES = {
    "symbol_share": (0.60, 0.03),
    "capital_share": (0.90, 0.30),
    "exclamation_share": (1.00, 0.20),
    "repeated_line_share": (0.90, 0.40),
    "repeated_word_share": (0.30, 0.15),
}
STEPS = 16


def split_words(text: Column) -> Column:
    """The words of a text as an array: runs without ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(EDGES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))


def _repeated_window_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of eight words that the
    text holds at least twice. Windows are compared by a 64-bit hash."""
    n = F.size("words")
    windows = F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    df = df.withColumn("windows", F.when(n >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ranked))
    same = lambda x, i: F.coalesce(x["h"] == F.get("ranked", i)["h"], F.lit(False))
    repeated = F.filter("ranked", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")
        ),
        lambda seen: seen["words"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("windows", "ranked")


def measure(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (a struct of the ``carry`` columns, all by
    default), the counts, ``base_failed`` and ``severity``."""
    whole = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select(as_row(docs, carry), docs[text].alias("text"))
    df = df.withColumn("words", split_words(F.col("text")))
    df = df.withColumn("lines", F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(EDGES)) != ""))
    df = _repeated_window_words(df).select(
        "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").alias("n_lines"),
        F.regexp_count(whole, F.lit("\\p{Lu}")).alias("n_capitals"),
        F.regexp_count(whole, F.lit("!")).alias("n_exclamations"),
    )
    share = lambda part, of: F.when(F.col(of) > 0, F.col(part) / F.col(of)).otherwise(0.0)
    shares = {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "exclamation_share": share("n_exclamations", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }
    few_or_repeated = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return df.withColumn("base_failed", few_or_repeated).withColumn(
        "severity", F.least(*(_first_step(shares[name], *RULES[name]) for name in RULES))
    )


def _first_step(value: Column, lenient: float, strict: float) -> Column:
    """The first step whose cutoff ``value`` reaches; ``STEPS`` if none does."""
    width = math.log(lenient / strict) / (STEPS - 1)
    step = F.ceil(F.log(F.lit(lenient) / value) / width - 1e-9).cast("int")
    return F.when(value >= strict, F.greatest(F.lit(0), F.least(F.lit(STEPS - 1), step))).otherwise(STEPS)


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series eight places up."""
    x = n.cast("double") + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
    for power, divisor in ((1, 12), (3, -360), (5, 1260), (7, -1680)):
        series = series + 1 / (divisor * F.pow(x, F.lit(power)))
    for k in range(1, 9):
        series = series - F.log(n + F.lit(float(k)))
    return series


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), and 1 where ``k`` is not below the
    mean. The sum starts at ``k`` and goes down until terms vanish."""
    top = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    steps = F.least(k, F.ceil(40 * F.sqrt(n * rate)) + 50).cast("int")
    odds = (1 - rate) / rate
    total = F.aggregate(
        F.sequence(F.lit(0), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, j: F.struct(
            (acc["term"] * ((k - j) / (n - k + j + 1)) * odds).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return F.when(k >= n * rate, 1.0).otherwise(F.least(F.lit(1.0), F.exp(top) * total))


def certified_steps(labelled: DataFrame, max_false_rejection: float, error: float) -> DataFrame:
    """``stratum`` and ``step``, the step to use, for strata that have one.

    ``labelled`` has ``stratum``, ``severity`` and ``good`` of each labelled
    document that passed the base rules. It is counted per stratum and severity
    before anything else, so no later table depends on the number of documents.
    """
    counts = labelled.groupBy("stratum", "severity").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    rejected = counts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1)))).groupBy(
        "stratum", "step"
    )
    hit = F.col("severity") <= F.col("step")
    table = rejected.agg(
        F.sum("good").alias("n"),
        F.coalesce(F.sum(F.when(hit, F.col("good"))), F.lit(0)).alias("k"),
        F.coalesce(F.sum(F.when(hit, F.col("bad"))), F.lit(0)).alias("caught"),
    )
    strata = table.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("strata"))
    tests = F.col("strata") * STEPS
    passed = table.crossJoin(strata).where(
        (F.col("caught") > 0) & (binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= error / tests)
    )
    best = F.max(F.struct(F.col("caught"), -F.col("step")))
    return passed.groupBy("stratum").agg((-best["col2"]).alias("step"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    label: str = "quality",
    carry: Sequence[str] | None = None,
    max_false_rejection: float = 0.01,
    error: float = 0.05,
) -> DataFrame:
    """The measures of every document and ``kept``: false if it fails the base
    rules or reaches its stratum's certified cutoffs. ``label`` is 1 for good
    and 0 for bad documents; a null label is none."""
    key, value = labels[id_col].alias("id"), labels[label].alias("label")
    columns = list(dict.fromkeys([*(carry or docs.columns), id_col, stratum]))
    group = null_safe_key(F.col("row")[stratum])
    measured = stage(measure(docs, text, columns).withColumn("stratum", group), "quality")
    judged = measured.where(~F.col("base_failed")).select(F.col("row")[id_col].alias("id"), "stratum", "severity")
    labelled = judged.join(labels.select(key, value).where(value.isNotNull()), "id")
    steps = certified_steps(
        labelled.select("stratum", "severity", (F.col("label") == 1).alias("good")), max_false_rejection, error
    )
    # Once written, the few steps have a known size, so Spark broadcasts them and
    # documents aren't exchanged by stratum.
    steps = stage(steps, "quality-steps")
    rejected = F.coalesce(F.col("severity") <= F.col("step"), F.lit(False))
    return measured.join(steps, "stratum", "left").withColumn("kept", ~(F.col("base_failed") | rejected))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, judged by the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = judge_quality(docs, labels, carry=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "severity")
