"""What the cleaning stream remembers, so that a batch costs what it changes.

An employee's record depends on the rows of the same ID and, where a measure is
missing, on the median of the department. So the state keeps, in buckets of IDs:

- ``rows``: every row landed, standardized;
- ``resolved``: what cleaning made of them, with the decision for each row (kept,
  dropped, or to get a new ID);
- ``gaps``: IDs with missing measures, by department;
- ``histograms``: value counts of the measures, whose sums give exact medians.

A batch cleans again only IDs that it has rows of, and IDs with a gap that a changed
median fills. Buckets without any of these are neither read nor written. New IDs are
numbered at the end, from the re-keyed rows alone.

Every batch writes folders of its own, named by its number, and a list of the folders
that hold each bucket now. A replayed batch starts from the list of the batch before it
and writes the same folders again, so nothing is lost or counted twice. Folders of this
run that no list needs any more are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit import schema as S
from rosterkit.operators.identity import DuplicateKeyError, key_suffix, resolve_keys
from rosterkit.operators.joins import join_by_key
from rosterkit.plans import cleaning
from rosterkit.session import remove_path, remove_staged, stage

# Fit for some ten million employees. More buckets make small batches touch less.
BUCKETS = 16
# Files per bucket and batch, so that an ID with very many rows isn't one task's work.
PARTS = 2

_RECORD = [T.StructField(S.ORDER, T.LongType()), *S.CLEAN_SCHEMA.fields]
_KEYS = [T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())]
_DECISION = [T.StructField("null_count", T.LongType()), T.StructField("first_order", T.LongType()), T.StructField("action", T.StringType())]
_GAPS = [f"gap_{i}" for i in range(len(S.IMPUTED_COLUMNS))]
SCHEMAS = {
    "rows": T.StructType(_RECORD + _KEYS),
    "resolved": T.StructType(_RECORD + _DECISION + _KEYS),
    "gaps": T.StructType(
        [T.StructField(S.KEY, T.StringType()), T.StructField(S.IMPUTE_BY, T.StringType())]
        + [T.StructField(g, T.BooleanType()) for g in _GAPS] + _KEYS
    ),
}


class CleaningState:
    """The state of one cleaning stream, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.made: dict[tuple[int, int], str] = {}
        self.cleaned_again = 0

    def _write(self, table: DataFrame, name: str, batch: int, deal: bool = True) -> None:
        bucket = F.pmod(F.xxhash64(S.KEY), F.lit(self.buckets)).cast("int")
        dealt = table.withColumn("bucket", bucket)
        if deal:
            dealt = dealt.repartition("bucket", F.pmod(F.xxhash64(*table.columns[:2]), F.lit(PARTS)))
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{name}/batch={batch}")

    def _read(self, name: str, batch: int) -> DataFrame:
        """Everything written under a name up to a batch."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.path}/{name}").where(F.col("batch") <= batch)

    def rows(self, batch: int) -> DataFrame:
        """Every row landed up to a batch, standardized."""
        return self._read("rows", batch)

    def _held(self, before: int) -> tuple[dict[int, int], int | None]:
        """The batch that wrote each bucket last, and the largest ID number, before a batch."""
        if before == 0:
            return {}, None
        lists = self.spark.read.schema("bucket int, written int, largest long, batch long").parquet(f"{self.path}/buckets")
        lists = lists.where(F.col("batch") == before - 1).collect()  # one row per bucket
        return {r.bucket: r.written for r in lists if r.bucket is not None}, max((r.largest for r in lists if r.largest is not None), default=None)

    def _resolved(self, held: dict[int, int], buckets: list[int] | None = None) -> DataFrame:
        paths = [f"{self.path}/resolved/batch={n}/bucket={b}" for b, n in held.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS["resolved"])
        return self.spark.read.schema(SCHEMAS["resolved"]).option("basePath", f"{self.path}/resolved").parquet(*paths)

    def _medians(self, batch: int) -> DataFrame:
        counts = self.spark.read.schema("g string, m int, v double, n long, batch long").parquet(f"{self.path}/histograms")
        return cleaning.medians_from_histograms(counts.where(F.col("batch") <= batch).drop("batch"))

    def _refilled(self, medians: DataFrame, batch: int) -> DataFrame:
        """IDs with a gap that a median changed by this batch fills."""
        before = self._medians(batch - 1).select(S.IMPUTE_BY, *(F.col(c).alias(f"old_{c}") for c in S.IMPUTED_COLUMNS))
        changed = medians.join(before, S.IMPUTE_BY, "left").select(
            S.IMPUTE_BY, *(~F.col(c).eqNullSafe(F.col(f"old_{c}")).alias(f"new_{c}") for c in S.IMPUTED_COLUMNS)
        )
        changed = changed.toDF(S.IMPUTE_BY, *(f"new_{i}" for i in range(len(_GAPS))))
        any_filled = F.greatest(*(F.col(g) & F.col(f"new_{i}") for i, g in enumerate(_GAPS)))
        return self._read("gaps", batch - 1).join(F.broadcast(changed), S.IMPUTE_BY).where(any_filled).select(S.KEY)

    def add(self, standardized: DataFrame, batch: int, deal: bool = True) -> None:
        """Take in a batch of standardized rows and clean again what it touches.

        Without ``deal``, each partition of the batch writes files of its own to every
        bucket. That saves a shuffle of all rows if the partitions are large."""
        held, largest = self._held(batch)
        # The batch before is complete now, so what it replaced is needed no more.
        for (bucket, written), folder in list(self.made.items()):
            if held.get(bucket, written) > written:
                remove_path(self.spark, folder)
                del self.made[bucket, written]
        self._write(standardized, "rows", batch, deal)
        landed = self.rows(batch).where(F.col("batch") == batch).drop("batch", "bucket")
        found = landed.agg(F.max(key_suffix(F.col(S.KEY), S.KEY_PREFIX)), F.count_if(F.col(S.KEY).isNull())).first()
        if found[1]:
            raise DuplicateKeyError(f"{found[1]} rows have a null {S.KEY}")
        largest = max((n for n in (largest, found[0]) if n is not None), default=None)
        gaps = landed.select(S.KEY, S.IMPUTE_BY, *(F.col(c).isNull().alias(g) for g, c in zip(_GAPS, S.IMPUTED_COLUMNS)))
        self._write(gaps.where(F.greatest(*_GAPS) & F.col(S.IMPUTE_BY).isNotNull()).distinct(), "gaps", batch)
        cleaning.department_histogram(landed).write.mode("overwrite").parquet(f"{self.path}/histograms/batch={batch}")

        medians = stage(self._medians(batch), "medians")
        columns = [f.name for f in SCHEMAS["resolved"].fields[:-2]]
        touched = landed.select(S.KEY)
        if held:
            touched = touched.union(self._refilled(medians, batch))
            touched = stage(touched.distinct(), "touched")
        bucket = F.pmod(F.xxhash64(S.KEY), F.lit(self.buckets)).cast("int")
        buckets = sorted(r[0] for r in touched.select(bucket).distinct().collect())  # at most self.buckets
        again, others = landed, None
        if held:
            rows = self.rows(batch).where(F.col("bucket").isin(buckets)).drop("batch", "bucket")
            again = join_by_key(rows, touched, S.KEY, "left_semi").select(S.ORDER, *S.RECORD_COLUMNS)
            again = stage(again, "touched-rows")
            others = join_by_key(self._resolved(held, buckets), touched, S.KEY, "left_anti").select(*columns)
        resolved = cleaning.classify(cleaning.impute_departments(again, medians)).select(*columns)
        if held:
            resolved = stage(resolved, "cleaned-again")
            self._write(resolved.unionByName(others), "resolved", batch)
            self.cleaned_again = resolved.count()
            remove_staged(touched, again, resolved)
        else:
            self._write(resolved, "resolved", batch)
            self.cleaned_again = self._read("resolved", batch).where(F.col("batch") == batch).count()
        remove_staged(medians)

        held |= dict.fromkeys(buckets, batch)
        self.made |= {(b, batch): f"{self.path}/resolved/batch={batch}/bucket={b}" for b in buckets}
        listed = [(b, n, largest) for b, n in held.items()] or [(None, None, largest)]
        listed = self.spark.createDataFrame(listed, "bucket int, written int, largest long").coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.path}/buckets/batch={batch}")

    def cleaned(self, batch: int) -> DataFrame:
        """The cleaned table after a batch, with the 19 record columns."""
        held, largest = self._held(batch + 1)
        decided = self._resolved(held).drop("batch", "bucket")
        return resolve_keys(decided, S.KEY, S.ORDER, S.KEY_PREFIX, largest).select(*S.RECORD_COLUMNS)
