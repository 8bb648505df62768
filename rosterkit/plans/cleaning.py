"""The cleaning job: raw export to one row per employee ID.

Order of steps is part of the meaning:

1. standardize every row (categories, text, salary, ranges, overtime, dates);
2. impute department medians, over all rows, copies included;
3. drop exact copies, keeping the earliest in feed order;
4. resolve repeated IDs: one row per re-entered person (the most complete),
   new IDs for the later rows of an ID shared by different people;
5. check that IDs are unique and present, then write.

Plan shape at scale: one scan of the raw table, which stages the standardized rows
as Parquet under the shared checkpoint folder. That copy is read for the median table
(one row per department, broadcast), for the facts of each repeated ID (a hash
aggregate of a few columns) and for one full pass that shuffles whole rows once.
That shuffle both joins the facts and drops exact copies. If the table of
repeated IDs is small enough it is broadcast and rows are shuffled by their
value; otherwise they are shuffled by ID, except for IDs holding many rows, whose
facts are broadcast. Shuffles by value combine map-side, so even a huge group of
copies costs one row per partition. The result is staged as well. Only the re-keyed
rows are sorted, to number their new IDs. The uniqueness check and the final write
read the staged copy instead of recomputing the pipeline. An input that arrives in
fewer partitions than cores is spread first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit import schema as S
from rosterkit.operators.derive import row_null_count
from rosterkit.operators.identity import (
    DROP,
    KEEP,
    REKEY,
    assign_new_keys,
    check_unique,
    classify_key_conflicts,
    classify_rows,
    drop_exact_duplicates,
    duplicate_keys,
    keep_most_complete,
    max_key_suffix,
    order_fits_packing,
    raise_unless_unique,
    resolve_keys,
)
from rosterkit.operators.impute import group_medians, impute_group_median, medians_from_histogram, value_histogram
from rosterkit.operators.joins import cache_scope
from rosterkit.operators.partitioning import spread_narrow_input
from rosterkit.operators.standardize import (
    clamp_lower,
    fill_constant,
    map_synonyms,
    normalize_categories,
    null_out_of_range,
    parse_currency,
    parse_dates,
    strip_strings,
)
from rosterkit.session import remove_staged, stage
from rosterkit.sources.csv_io import read_table, write_table
from rosterkit.sources.raw_export import number_source_order, read_raw_csv, read_raw_export

ORDER = S.ORDER


def standardize_columns(df: DataFrame) -> DataFrame:
    """Row-by-row cleaning of the record columns; other columns pass through."""
    return (
        df.transform(normalize_categories, S.CATEGORY_COLUMNS)
        .transform(map_synonyms, S.SYNONYMS)
        .transform(fill_constant, {"Resigned": S.RESIGNED_DEFAULT})
        # The category columns are already stripped (lower-casing and recoding
        # to canonical values add no edge white space), so only the others are.
        .transform(strip_strings, [c for c in S.RAW_TEXT_COLUMNS if c not in S.CATEGORY_COLUMNS])
        .transform(parse_currency, S.SALARY_COLUMN)
        .transform(null_out_of_range, S.RANGE_BOUNDS)
        .transform(clamp_lower, S.OVERTIME_COLUMN, 0.0)
        .transform(parse_dates, S.DATE_COLUMNS, S.DATE_FORMAT)
    )


def standardize_raw(raw: DataFrame) -> DataFrame:
    """All row-by-row cleaning in one projection: ``line_no`` and 19 columns."""
    return standardize_columns(raw).select(ORDER, *S.RECORD_COLUMNS)


def impute_departments(standardized: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Fill the five measures with their exact department medians."""
    return impute_group_median(standardized, S.IMPUTE_BY, S.IMPUTED_COLUMNS, medians=medians)


def department_histogram(standardized: DataFrame) -> DataFrame:
    """Value counts of the five measures per department, which add up across
    disjoint batches of rows."""
    return value_histogram(standardized, S.IMPUTE_BY, S.IMPUTED_COLUMNS)


def medians_from_histograms(histograms: DataFrame) -> DataFrame:
    """Exact department medians from summed histograms."""
    return medians_from_histogram(histograms, S.IMPUTE_BY, S.IMPUTED_COLUMNS)


def department_medians(standardized: DataFrame) -> DataFrame:
    """The exact department medians used for imputation."""
    return group_medians(standardized, S.IMPUTE_BY, S.IMPUTED_COLUMNS)


def with_null_count(df: DataFrame, out: str = "null_count") -> DataFrame:
    """Missing cells among the 19 record columns of each row."""
    return row_null_count(df, S.RECORD_COLUMNS, out)


def deduplicate(imputed: DataFrame) -> DataFrame:
    """Exact copies over the 19 record columns dropped, earliest kept, with
    each kept row's ``null_count``."""
    return with_null_count(drop_exact_duplicates(imputed, S.RECORD_COLUMNS, ORDER))


def classify(imputed: DataFrame, packable: bool | None = None) -> DataFrame:
    """The rows of :func:`deduplicate` with the decision on each, see
    :func:`~rosterkit.operators.identity.classify_rows`."""
    rows, copies_by = with_null_count(imputed), [*S.RECORD_COLUMNS, "null_count"]
    return classify_rows(rows, S.KEY, S.IDENTITY, ORDER, "null_count", packable=packable, copies_by=copies_by)


class CleaningRun:
    """The stages of one cleaning run over a raw export.

    Stages are DataFrames built on first use. The median table is computed
    once and broadcast behind a size check. Two tables that several later steps
    read are staged once as Parquet under the shared checkpoint folder: the
    standardized rows (:meth:`stage_standardized`) and the de-duplicated rows with
    the decision on each (``classified``). The largest ID number, the re-keying and
    the uniqueness check then read the latter, column-pruned, instead of re-running
    the scan, the imputation and the shuffle.
    """

    def __init__(self, raw: DataFrame, medians: DataFrame | None = None):
        self.raw = spread_narrow_input(raw, ORDER)
        self.medians = medians
        self.spark = raw.sparkSession
        self._standardized = None
        self._imputed = None
        self._deduplicated = None
        self._staged: list[DataFrame] = []
        self._classified = None
        self._renamed = None
        self._max_suffix = None
        self._max_suffix_known = False

    @property
    def standardized(self) -> DataFrame:
        if self._standardized is None:
            self._standardized = standardize_raw(self.raw)
        return self._standardized

    def stage_standardized(self) -> None:
        """Write the standardized rows once. Passes that begin after this read that
        copy instead of scanning and standardizing the raw export again. Rows ordered
        by their places in files are numbered in that order from then on."""
        rows = stage(self.standardized, "standardized")
        self._staged.append(rows)
        if isinstance(rows.schema[ORDER].dataType, T.StructType):
            rows = number_source_order(rows, ORDER)
        self._standardized, self._imputed = rows, None

    @property
    def imputed(self) -> DataFrame:
        if self._imputed is None:
            self._imputed = impute_departments(self.standardized, self.medians)
        return self._imputed

    @property
    def deduplicated(self) -> DataFrame:
        """Exact copies dropped, with ``null_count`` (lazy, not staged)."""
        if self._deduplicated is None:
            self._deduplicated = deduplicate(self.imputed)
        return self._deduplicated

    @property
    def classified(self) -> DataFrame:
        """De-duplicated rows with ``first_order`` of their key and their
        ``action``, written once and read back."""
        if self._classified is None:
            self.stage_standardized()
            low, high = self.standardized.agg(F.min(ORDER), F.max(ORDER)).first()
            packable = order_fits_packing(dict(self.standardized.dtypes)[ORDER], low, high, len(S.RECORD_COLUMNS))
            self._classified = stage(classify(self.imputed, packable), "classified")
            self._staged.append(self._classified)
        return self._classified

    def max_suffix(self) -> int | None:
        """Largest number after ``EMP`` among the stripped IDs of all raw rows
        (copies share their IDs, so the de-duplicated rows hold the same set)."""
        if not self._max_suffix_known:
            rows = self.standardized if self._classified is None else self._classified
            self._max_suffix = max_key_suffix(rows.select(S.KEY), S.KEY, S.KEY_PREFIX).first()["max_suffix"]
            self._max_suffix_known = True
        return self._max_suffix

    def duplicate_ids(self) -> DataFrame:
        return duplicate_keys(self.deduplicated, S.KEY, ORDER)

    def id_conflicts(self) -> DataFrame:
        return classify_key_conflicts(self.deduplicated, S.KEY, S.IDENTITY, ORDER)

    def kept_reentries(self) -> DataFrame:
        return keep_most_complete(self.deduplicated, S.KEY, S.IDENTITY, ORDER, "null_count")

    def rekeyed(self) -> DataFrame:
        """``line_no``, ``old_id``, ``new_id`` of every re-keyed row."""
        renamed = self._renamed
        if renamed is None:
            renamed = self._with_new_ids(self.classified.select(ORDER, S.KEY, "first_order", "action"))
        return renamed.select(ORDER, F.col("old_key").alias("old_id"), F.col(S.KEY).alias("new_id"))

    def _with_new_ids(self, classified: DataFrame) -> DataFrame:
        rows = classified.where(F.col("action") == REKEY)
        return assign_new_keys(rows, S.KEY, ORDER, "first_order", S.KEY_PREFIX, self.max_suffix())

    def resolved(self) -> DataFrame:
        """``line_no`` and the 19 record columns of every surviving row."""
        if self._renamed is None:
            self._renamed = self._with_new_ids(self.classified)
        return resolve_keys(self.classified, S.KEY, ORDER, S.KEY_PREFIX, self.max_suffix(), self._renamed).select(
            ORDER, *S.RECORD_COLUMNS
        )

    def reconciliation(self) -> DataFrame:
        """One row accounting for every raw row, computed in one pass."""
        tally = self.raw.select(F.lit(1).alias("__raw"), F.lit(None).cast("string").alias("action")).unionByName(
            self.classified.select(F.lit(0).alias("__raw"), "action")
        )
        raw_rows = F.coalesce(F.sum("__raw"), F.lit(0)).cast("bigint")
        kept_rows = F.count_if(F.col("__raw") == 0).cast("bigint")
        return tally.agg(
            raw_rows.alias("raw_rows"),
            (raw_rows - kept_rows).alias("copies_dropped"),
            F.count_if(F.col("action") == DROP).cast("bigint").alias("reentries_dropped"),
            F.count_if(F.col("action") == REKEY).cast("bigint").alias("rekeyed_rows"),
            F.count_if(F.col("action").isin(KEEP, REKEY)).cast("bigint").alias("cleaned_rows"),
        )

    def remove_staged(self) -> None:
        """Delete the staged copies this run wrote, which ends the run."""
        remove_staged(*self._staged)


def clean_to_path(
    spark: SparkSession, raw: DataFrame, out_path: str, fmt: str = "parquet", medians: DataFrame | None = None
) -> DataFrame:
    """Clean ``raw`` and write the 19-column table to ``out_path``, replacing
    earlier output. Fails, writing nothing, on a bad date or a repeated or
    null ID. Returns the written table read back. ``medians`` may carry the
    department medians of ``raw`` when they are already known."""
    with cache_scope():
        run = CleaningRun(raw, medians)
        try:
            write_table(checked_rows(run), out_path, fmt)
        finally:
            run.remove_staged()
    return read_cleaned(spark, out_path, fmt)


def read_cleaned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A cleaned table written by :func:`clean_to_path`."""
    return read_table(spark, path, S.CLEAN_SCHEMA, fmt)


def clean_employees(spark: SparkSession, raw_path: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw export at ``raw_path``, clean it and write it to ``out_path``."""
    return clean_to_path(spark, read_raw_export(spark, raw_path), out_path, fmt)


def clean_csv_export(
    spark: SparkSession, csv_path: str, out_path: str, fmt: str = "parquet", line_breaks: bool = False
) -> DataFrame:
    """Clean a headed CSV export of the 19 record columns; "first" follows
    the rows' position in the files. ``line_breaks``: see :func:`read_raw_csv`."""
    return clean_to_path(spark, read_raw_csv(spark, csv_path, ORDER, line_breaks), out_path, fmt)


def checked_rows(run: CleaningRun) -> DataFrame:
    """The cleaned rows of a run, after the check that IDs are unique."""
    cleaned = run.resolved().select(*S.RECORD_COLUMNS)
    raise_unless_unique(check_unique(cleaned, S.KEY).first(), S.KEY)
    return cleaned


def department_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct raw department text (missing values together as null),
    the department it cleans to and how many rows carry it.

    Rows are counted per raw value first (combining map-side); the cleaning
    expressions then run once per distinct spelling.
    """
    counts = raw.groupBy(F.col(S.IMPUTE_BY).alias("raw_department")).agg(F.count(F.lit(1)).alias("row_count"))
    cleaned = (
        counts.withColumn(S.IMPUTE_BY, F.col("raw_department"))
        .transform(normalize_categories, [S.IMPUTE_BY])
        .transform(map_synonyms, {S.IMPUTE_BY: S.DEPARTMENT_SYNONYMS})
        .transform(strip_strings, [S.IMPUTE_BY])
    )
    return cleaned.select("raw_department", F.col(S.IMPUTE_BY).alias("department"), "row_count")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per record column: cells missing on arrival, nulled by cleaning and
    filled by cleaning, counted over every raw row in one aggregate."""
    cols = S.RECORD_COLUMNS
    raw_null = {f"__raw_null_{i}": F.col(c).isNull() for i, c in enumerate(cols)}
    standardized = standardize_columns(spread_narrow_input(raw, ORDER).withColumns(raw_null))
    std_null = {f"__std_null_{i}": F.col(c).isNull() for i, c in enumerate(cols)}
    final = impute_departments(standardized.withColumns(std_null))
    aggs = []
    for i, c in enumerate(cols):
        was_raw_null = F.col(f"__raw_null_{i}")
        was_std_null = F.col(f"__std_null_{i}")
        aggs += [
            F.count_if(was_raw_null).alias(f"__missing_{i}"),
            F.count_if(~was_raw_null & was_std_null).alias(f"__nulled_{i}"),
            F.count_if((was_raw_null | was_std_null) & F.col(c).isNotNull()).alias(f"__filled_{i}"),
        ]
    totals = final.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__missing_{i}").cast("bigint").alias("missing_raw"),
            F.col(f"__nulled_{i}").cast("bigint").alias("nulled"),
            F.col(f"__filled_{i}").cast("bigint").alias("filled"),
        )
        for i, c in enumerate(cols)
    ]
    return totals.select(F.inline(F.array(*entries)))
