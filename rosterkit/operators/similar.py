"""Find texts that are one slip apart: a character added, missing or replaced, or two
neighbours swapped. Characters are code points.

Texts one slip apart share a text that a single deletion makes of each (or one of them
itself), so they meet in an equi-join on hashes of those, and only texts that meet are
compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import stage


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether two texts differ by exactly one slip."""
    distance, size = F.levenshtein(a, b), F.length(a)
    without = lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size)
    )
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: without(i) == b)
    return (distance == 1) | ((distance == 2) & (size == F.length(b)) & swapped)


def _deletions(text: Column) -> Column:
    """Hashes of a text and of all that one deletion makes of it."""
    size = F.length(text)
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.xxhash64(cut(i))))


def similar_pairs(texts: DataFrame, within: str, text: str) -> DataFrame:
    """``within``, ``a`` and ``b``: the distinct texts of a group that are one slip apart,
    each pair once. Null and empty texts have no pairs.

    Only hashes are shuffled for every text. Most meet no other and go there; the texts
    themselves are fetched for those that meet."""
    named = texts.select(within, F.col(text).alias("a")).where((F.col("a") != "") & F.col(within).isNotNull()).distinct()
    named = named.withColumn("id", F.xxhash64(within, "a"))
    cuts = named.select("id", F.explode(_deletions(F.col("a"))).alias("cut"), within)
    keyed = cuts.select("id", F.xxhash64(within, "cut").alias("key"))
    shared = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    shared = stage(shared.select("id", "key"), "shared-deletions")
    met = shared.join(shared.select(F.col("id").alias("other"), "key"), "key").where("id < other").select("id", "other").distinct()
    others = named.select(F.col(within).alias("__within"), F.col("a").alias("b"), F.col("id").alias("other"))
    pairs = met.join(named, "id").join(others, "other").where((F.col(within) == F.col("__within")) & one_slip_apart(F.col("a"), F.col("b")))
    return pairs.select(within, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
