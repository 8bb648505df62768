"""Every job against its DuckDB reference SQL on the shared test tables."""

import os

import pytest
from sql_compare import assert_same

from rosterkit.plans import jobs
from rosterkit.plans import reference_sql as sql
from rosterkit.streaming import clean_stream

CASES = [
    (jobs.read_raw, sql.READ_RAW_EXPORT_SQL),
    (jobs.standardized_rows, sql.STANDARDIZED_ROWS_SQL),
    (jobs.normalized_categories, sql.NORMALIZED_CATEGORIES_SQL),
    (jobs.recoded_categories, sql.RECODED_CATEGORIES_SQL),
    (jobs.filled_resigned, sql.FILLED_RESIGNED_SQL),
    (jobs.stripped_text, sql.STRIPPED_TEXT_SQL),
    (jobs.parsed_salary, sql.PARSED_SALARY_SQL),
    (jobs.range_repaired, sql.RANGE_REPAIRED_SQL),
    (jobs.clamped_overtime, sql.CLAMPED_OVERTIME_SQL),
    (jobs.parsed_dates, sql.PARSED_DATES_SQL),
    (jobs.department_spellings, sql.DEPARTMENT_SPELLINGS_SQL),
    (jobs.imputed_measures, sql.IMPUTED_MEASURES_SQL),
    (jobs.imputation_medians, sql.IMPUTATION_MEDIANS_SQL),
    (jobs.row_null_counts, sql.ROW_NULL_COUNTS_SQL),
    (jobs.distinct_rows, sql.DISTINCT_ROWS_SQL),
    (jobs.repeated_ids, sql.REPEATED_IDS_SQL),
    (jobs.id_conflicts, sql.ID_CONFLICTS_SQL),
    (jobs.largest_id_number, sql.LARGEST_ID_NUMBER_SQL),
    (jobs.most_complete_rows, sql.MOST_COMPLETE_ROWS_SQL),
    (jobs.new_ids, sql.NEW_IDS_SQL),
    (jobs.resolved_ids, sql.RESOLVED_IDS_SQL),
    (jobs.unique_id_check, sql.UNIQUE_ID_CHECK_SQL),
    (jobs.reconciliation, sql.RECONCILIATION_SQL),
    (jobs.audit, sql.CLEANING_AUDIT_SQL),
    (jobs.clean_employees, sql.CLEANED_TABLE_SQL),
    (jobs.merge_new_export, sql.MERGED_TABLE_SQL),
    (jobs.trace_raw_rows, sql.TRACED_ROWS_SQL),
    (jobs.raw_department_summary, sql.RAW_DEPARTMENT_SUMMARY_SQL),
    (jobs.clean_and_derive, sql.CLEAN_AND_DERIVE_SQL),
    (jobs.derive_features, sql.FEATURES_SQL),
    (jobs.write_cleaned_csv, sql.WRITE_CLEANED_CSV_SQL),
    (jobs.tenure, sql.TENURE_SQL),
    (jobs.never_promoted, sql.NEVER_PROMOTED_SQL),
    (jobs.promotion_wait, sql.PROMOTION_WAIT_SQL),
    (jobs.overtime_share, sql.OVERTIME_SHARE_SQL),
    (jobs.age_groups, sql.AGE_GROUPS_SQL),
    (jobs.total_workload, sql.TOTAL_WORKLOAD_SQL),
    (jobs.age_group_counts, sql.AGE_GROUP_COUNTS_SQL),
    (jobs.department_summary, sql.DEPARTMENT_SUMMARY_SQL),
    (jobs.mean_wait_by_department, sql.MEAN_WAIT_BY_DEPARTMENT_SQL),
    (jobs.never_promoted_by_department, sql.NEVER_PROMOTED_BY_DEPARTMENT_SQL),
    (jobs.cohort_promotion_waits, sql.COHORT_PROMOTION_WAITS_SQL),
    (jobs.cohort_wait_spread, sql.COHORT_WAIT_SPREAD_SQL),
    (jobs.wait_spread_by_department, sql.WAIT_SPREAD_BY_DEPARTMENT_SQL),
    (jobs.peers_excluding_subject, sql.PEERS_EXCLUDING_SUBJECT_SQL),
    (jobs.subject_lookup, sql.SUBJECT_LOOKUP_SQL),
    (jobs.cohort_means, sql.COHORT_MEANS_SQL),
    (jobs.peer_comparison, sql.PEER_COMPARISON_SQL),
    (jobs.peer_comparison_batch, sql.PEER_COMPARISON_BATCH_SQL),
    (clean_stream.stream_cleaned_table, sql.CLEANED_TABLE_SQL),
    (clean_stream.stream_department_summary, sql.RAW_DEPARTMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_root, job, reference):
    tables = os.path.join(tables_root, "sf0.001")
    assert_same(job(spark, tables), tables, reference)


def test_mean_hire_date_order(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    assert_same(jobs.mean_hire_date_by_department(spark, tables), tables, sql.MEAN_HIRE_DATE_BY_DEPARTMENT_SQL, True)


def test_cleaning_on_tables_with_nulls_and_repeated_keys(spark, tables_root):
    odd = os.path.join(os.path.dirname(tables_root.rstrip("/")), "odd")
    if not os.path.exists(os.path.join(odd, "staff_raw.parquet")):
        odd = os.path.join(tables_root, "odd")
    if not os.path.exists(os.path.join(odd, "staff_raw.parquet")):
        pytest.skip("no table copy with odd rows")
    assert_same(jobs.clean_employees(spark, odd), odd, sql.CLEANED_TABLE_SQL)
    assert_same(jobs.peer_comparison_batch(spark, odd), odd, sql.PEER_COMPARISON_BATCH_SQL)


def test_approx_medians_are_within_rank_error(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    got = {r.Department: r for r in jobs.approx_department_medians(spark, tables).collect()}
    clean = spark.read.parquet(os.path.join(tables, "staff_clean.parquet")).collect()
    names = dict(
        zip(
            ["median_satisfaction", "median_performance", "median_training_hours", "median_working_hours", "median_absence_days"],
            ["Satisfaction_Score", "Performance_Score", "Training_Hours", "Working_Hours", "Absence_Days"],
            strict=True,
        )
    )
    for dept, row in got.items():
        for out, col in names.items():
            values = [r[col] for r in clean if r.Department == dept and r[col] is not None]
            v = row[out]
            if not values:
                assert v is None
                continue
            n = len(values)
            assert v in values
            assert sum(x < v for x in values) <= 0.51 * n
            assert sum(x > v for x in values) <= 0.51 * n
