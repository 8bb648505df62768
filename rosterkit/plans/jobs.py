"""Runnable jobs over a folder of employee tables.

Each job takes a SparkSession and the folder holding ``staff_raw.parquet``,
``staff_clean.parquet`` and ``peer_subjects.parquet`` and returns a
DataFrame. Jobs that publish tables write them under :func:`output_root` (in
``rosterkit.output.dir`` when set), in place of those of an earlier run over the same
folder, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit import schema as S
from rosterkit.functions import strip_edges
from rosterkit.operators.identity import check_unique, max_key_suffix, raise_unless_unique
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
from rosterkit.plans import cleaning, features, merging, reports, review
from rosterkit.session import input_version, output_root
from rosterkit.sources.csv_io import read_table, write_table
from rosterkit.sources.versions import current_version, new_version, version_number
from rosterkit.sources.raw_export import read_peer_requests, read_raw_export, read_staff_clean

ORDER = S.ORDER
NOTE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def raw_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/staff_raw.parquet"


def clean_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/staff_clean.parquet"


def requests_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/peer_subjects.parquet"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_export(spark, raw_path(tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staff_clean(spark, clean_path(tables_dir))


# --- reading and row-by-row cleaning of the raw export ----------------------


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export, declared schema, missing tokens and NaN as null."""
    return _raw(spark, tables_dir).select(*S.RAW_SCHEMA.fieldNames())


def standardized_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row after all row-by-row cleaning."""
    return cleaning.standardize_raw(_raw(spark, tables_dir))


def normalized_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department, gender and resignation text stripped and lower-cased."""
    df = _raw(spark, tables_dir).transform(normalize_categories, S.CATEGORY_COLUMNS)
    return df.select(ORDER, *S.CATEGORY_COLUMNS)


def recoded_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized categories with abbreviations recoded to canonical values."""
    df = _raw(spark, tables_dir).transform(normalize_categories, S.CATEGORY_COLUMNS).transform(map_synonyms, S.SYNONYMS)
    return df.select(ORDER, *S.CATEGORY_COLUMNS)


def filled_resigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resignation flag after recoding, a missing flag filled with ``no``."""
    df = (
        _raw(spark, tables_dir)
        .transform(normalize_categories, ["Resigned"])
        .transform(map_synonyms, {"Resigned": S.RESIGNED_SYNONYMS})
        .transform(fill_constant, {"Resigned": S.RESIGNED_DEFAULT})
    )
    return df.select(ORDER, "Resigned")


def stripped_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine text record columns with edge white space removed."""
    df = _raw(spark, tables_dir).transform(strip_strings, S.RAW_TEXT_COLUMNS)
    return df.select(ORDER, *S.RAW_TEXT_COLUMNS)


def parsed_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text parsed into a number, unparseable text null."""
    return _raw(spark, tables_dir).transform(parse_currency, S.SALARY_COLUMN).select(ORDER, S.SALARY_COLUMN)


def range_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impossible ages, absences and negative hours nulled."""
    cols = list(S.RANGE_BOUNDS)
    return _raw(spark, tables_dir).transform(null_out_of_range, S.RANGE_BOUNDS).select(ORDER, *cols)


def clamped_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative or missing overtime set to zero."""
    return _raw(spark, tables_dir).transform(clamp_lower, S.OVERTIME_COLUMN, 0.0).select(ORDER, S.OVERTIME_COLUMN)


def parsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire and promotion dates parsed; bad date text fails the job."""
    df = _raw(spark, tables_dir).transform(parse_dates, S.DATE_COLUMNS, S.DATE_FORMAT)
    return df.select(ORDER, *S.DATE_COLUMNS)


def department_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw department spellings, what each cleans to, and their row counts."""
    return cleaning.department_spellings(_raw(spark, tables_dir))


# --- imputation and duplicates ----------------------------------------------


def imputed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five measures after exact department-median imputation."""
    run = cleaning.CleaningRun(_raw(spark, tables_dir))
    return run.imputed.select(ORDER, S.IMPUTE_BY, *S.IMPUTED_COLUMNS)


def imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact department medians that fill gaps in the five measures."""
    return cleaning.department_medians(cleaning.standardize_raw(_raw(spark, tables_dir)))


def row_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per row after standardization and imputation."""
    run = cleaning.CleaningRun(_raw(spark, tables_dir))
    return cleaning.with_null_count(run.imputed).select(ORDER, "null_count")


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_no and ID of each row kept after exact copies are dropped."""
    run = cleaning.CleaningRun(_raw(spark, tables_dir))
    return run.deduplicated.select(ORDER, S.KEY)


def repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs still held by two or more rows after exact copies are dropped."""
    return cleaning.CleaningRun(_raw(spark, tables_dir)).duplicate_ids()


def id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeated ID: one person entered again, or a collision."""
    return cleaning.CleaningRun(_raw(spark, tables_dir)).id_conflicts()


def largest_id_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number after ``EMP`` in any stripped raw ID."""
    ids = _raw(spark, tables_dir).select(strip_edges(F.col(S.KEY)).alias(S.KEY))
    return max_key_suffix(ids, S.KEY, S.KEY_PREFIX)


def most_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per re-entered person, the line_no of the most complete row."""
    return cleaning.CleaningRun(_raw(spark, tables_dir)).kept_reentries()


def new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_no, old and new ID of every row re-keyed off a shared ID."""
    return cleaning.CleaningRun(_raw(spark, tables_dir)).rekeyed()


def resolved_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_no and final ID of every row surviving ID resolution."""
    return cleaning.CleaningRun(_raw(spark, tables_dir)).resolved().select(ORDER, S.KEY)


def unique_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts proving one row per ID in the cleaned table; raises otherwise."""
    counts = check_unique(_clean(spark, tables_dir), S.KEY).cache()
    raise_unless_unique(counts.first(), S.KEY)
    return counts


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every raw row went: copies, dropped re-entries, re-keyed, kept."""
    return cleaning.CleaningRun(_raw(spark, tables_dir)).reconciliation()


def audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: missing on arrival, nulled and filled by cleaning."""
    return cleaning.cleaning_audit(_raw(spark, tables_dir))


# --- publishing jobs ---------------------------------------------------------


def clean_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw export and write the cleaned table."""
    out = output_root(spark, tables_dir) + "/staff_clean"
    return cleaning.clean_to_path(spark, _raw(spark, tables_dir), out)


# The export of this time and later ones are merged into what was published before.
MERGE_CUT = "2026-07-01 00:00:00"


def merge_new_export(spark: SparkSession, tables_dir: str, cut: str = MERGE_CUT) -> DataFrame:
    """Publish the cleaned rows exported before ``cut``, then merge the later ones in
    without changing an ID published before."""
    out = output_root(spark, tables_dir) + "/staff_merged"
    new = F.col("exported_at") >= F.lit(cut).cast("timestamp_ntz")
    cleaning.clean_to_path(spark, _raw(spark, tables_dir).where(~new), out)
    return merging.merge_new_export(spark, out, _raw(spark, tables_dir).where(new))


def trace_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every raw line, the cleaned record that stands for it."""
    return merging.trace_raw_rows(_raw(spark, tables_dir))


def write_features(spark: SparkSession, clean: DataFrame, out_path: str) -> DataFrame:
    """Write the 25-column feature table and read it back."""
    write_table(features.derive_features(clean), out_path)
    return read_table(spark, out_path, S.FEATURE_SCHEMA)


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the six features to the cleaned table and write the feature table."""
    out = output_root(spark, tables_dir) + "/staff_features"
    return write_features(spark, _clean(spark, tables_dir), out)


def clean_then_derive(
    spark: SparkSession, raw_export: str, cleaned_path: str, features_path: str, resume: bool = True
) -> DataFrame:
    """Clean the raw export into ``cleaned_path``, then derive the feature
    table into ``features_path`` from the written cleaned table.

    With ``resume``, a run that stopped during the feature step restarts from
    the cleaned table instead of cleaning again. A note beside that table says
    which version of the raw export it came from; it is not reused for another.
    """
    note_path, version = cleaned_path.rstrip("/") + "_input", input_version(spark, raw_export)
    # The note names the version of the cleaned table too, which other jobs may replace.
    described = lambda: f"{version} {version_number(spark, cleaned_path)}"
    if resume and current_version(spark, note_path) and (
        read_table(spark, note_path, NOTE_SCHEMA).first()["value"] == described()
    ):
        cleaned = cleaning.read_cleaned(spark, cleaned_path)
    else:
        cleaned = cleaning.clean_to_path(spark, read_raw_export(spark, raw_export), cleaned_path)
        write_table(spark.createDataFrame([(described(),)], NOTE_SCHEMA).coalesce(1), note_path)
    return write_features(spark, cleaned, features_path)


def clean_and_derive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, write the cleaned table, then derive and write features from the
    written table, so the second step can restart from it."""
    root = output_root(spark, tables_dir)
    return clean_then_derive(spark, raw_path(tables_dir), root + "/staff_clean", root + "/staff_clean_features")


def write_cleaned_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as a headed CSV folder and read it back."""
    out = output_root(spark, tables_dir) + "/staff_clean_csv"
    write_table(_clean(spark, tables_dir).select(*S.RECORD_COLUMNS), out, "csv")
    return read_table(spark, out, S.CLEAN_SCHEMA, "csv")


def raw_department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department summary of the raw export after full cleaning."""
    run = cleaning.CleaningRun(_raw(spark, tables_dir))
    return reports.department_summary(cleaning.checked_rows(run))


# --- features and reports over the cleaned table ----------------------------


def _feature(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    col = features.feature_columns()[name]
    return _clean(spark, tables_dir).select(S.KEY, col.alias(name))


def tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature(spark, tables_dir, "Tenure_Years")


def never_promoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature(spark, tables_dir, "Never_Promoted")


def promotion_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature(spark, tables_dir, "Promotion_Waiting_Time")


def overtime_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature(spark, tables_dir, "Overtime_Percentage")


def age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature(spark, tables_dir, "Age_Group")


def total_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature(spark, tables_dir, "Total_Workload")


def resignation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers against stayers by department and age band, with all subtotals."""
    return reports.resignation_report(features.derive_features(_clean(spark, tables_dir)))


def age_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_group_counts(_clean(spark, tables_dir))


def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.department_summary(_clean(spark, tables_dir))


def mean_wait_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_wait_by_department(_clean(spark, tables_dir))


def never_promoted_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.never_promoted_by_department(_clean(spark, tables_dir))


def mean_hire_date_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_hire_date_by_department(_clean(spark, tables_dir))


def cohort_promotion_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_promotion_waits(_clean(spark, tables_dir))


def cohort_wait_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_wait_spread(_clean(spark, tables_dir))


def wait_spread_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wait_spread_by_department(_clean(spark, tables_dir))


def peers_excluding_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peers_excluding_subject(_clean(spark, tables_dir))


def subject_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subject_lookup(_clean(spark, tables_dir))


def cohort_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_means_report(_clean(spark, tables_dir))


def approx_department_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_department_medians(_clean(spark, tables_dir))


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peer_comparison(_clean(spark, tables_dir))


def pay_outlier_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid far above or below their department's median, beside their peers."""
    return reports.pay_outlier_review(_clean(spark, tables_dir))


def peer_comparison_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_peer_requests(spark, requests_path(tables_dir))
    return reports.peer_comparison_batch(_clean(spark, tables_dir), requests)


# --- lists to review ----------------------------------------------------------


def people_with_several_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who still hold several IDs in the cleaned table."""
    return review.people_with_several_ids(clean_employees(spark, tables_dir))


def propose_synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What category texts without a synonym may stand for."""
    return review.propose_synonyms(_raw(spark, tables_dir))


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's record with the time in which it held."""
    return review.employee_history(_raw(spark, tables_dir))


def correction_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable raw cells, written as one list per exporting system."""
    found = review.correction_list(_raw(spark, tables_dir))
    path = output_root(spark, tables_dir) + "/corrections"
    with new_version(spark, path) as folder:
        found.write.mode("overwrite").partitionBy("source").parquet(folder)
    return read_table(spark, path, found.schema).select(*found.columns)


def pay_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pay gap between women and men in the company and per department."""
    return review.pay_gap_report(_clean(spark, tables_dir))
