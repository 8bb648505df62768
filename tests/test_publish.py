import os

import pytest
from conftest import raw_rows

from rosterkit.plans import cleaning, features
from rosterkit.plans.jobs import write_features
from rosterkit.sources.raw_export import mark_raw_missing


def test_bad_date_fails_and_writes_nothing(spark, scratch):
    raw = mark_raw_missing(raw_rows(spark, [{}, {"Employee_ID": "EMP2", "Hire_Date": "2020-13-01"}]))
    out = f"{scratch}/clean"
    with pytest.raises(Exception, match="invalid Hire_Date"):
        cleaning.clean_to_path(spark, raw, out)
    assert not os.path.exists(out)


def test_null_id_fails_the_uniqueness_check_and_writes_nothing(spark, scratch):
    raw = mark_raw_missing(raw_rows(spark, [{}, {"Employee_ID": "NA", "Name": "Bo"}]))
    out = f"{scratch}/clean"
    with pytest.raises(Exception, match="null Employee_ID"):
        cleaning.clean_to_path(spark, raw, out)
    assert not os.path.exists(out)


def test_rerun_replaces_output_and_features_restart_from_it(spark, scratch):
    out = f"{scratch}/clean"
    first = mark_raw_missing(raw_rows(spark, [{}, {"Employee_ID": "EMP2"}, {"Employee_ID": "EMP3"}]))
    cleaning.clean_to_path(spark, first, out)
    second = mark_raw_missing(raw_rows(spark, [{}, {"Employee_ID": "EMP2"}]))
    cleaned = cleaning.clean_to_path(spark, second, out)
    assert cleaned.count() == 2
    feats = sorted(map(tuple, write_features(spark, cleaned, f"{scratch}/features").collect()))
    again = write_features(spark, cleaning.read_cleaned(spark, out), f"{scratch}/features")
    assert feats == sorted(map(tuple, again.collect()))
    assert again.columns[-6:] == ["Tenure_Years", "Never_Promoted", "Promotion_Waiting_Time",
                                  "Overtime_Percentage", "Age_Group", "Total_Workload"]
    assert features.derive_features(cleaned).count() == 2


def test_clean_then_derive_resumes_from_a_written_cleaned_table(spark, scratch, tables_root):
    from rosterkit.plans.jobs import clean_then_derive, raw_path

    tables = os.path.join(tables_root, "sf0.001")
    cleaned, feats = f"{scratch}/clean", f"{scratch}/features"
    first = sorted(map(tuple, clean_then_derive(spark, raw_path(tables), cleaned, feats).collect()))
    # A stop after the cleaned table was written: the rerun leaves it as it is.
    written = sorted(os.listdir(cleaned))
    again = clean_then_derive(spark, raw_path(tables), cleaned, f"{scratch}/features2")
    assert sorted(map(tuple, again.collect())) == first
    assert sorted(os.listdir(cleaned)) == written


def test_a_changed_export_is_cleaned_again(spark, scratch):
    from rosterkit.plans.jobs import clean_then_derive

    cleaned, feats, export = f"{scratch}/clean", f"{scratch}/features", f"{scratch}/export"
    raw_rows(spark, [{}, {"Employee_ID": "EMP2"}, {"Employee_ID": "EMP3"}]).write.parquet(export)
    assert clean_then_derive(spark, export, cleaned, feats).count() == 3
    raw_rows(spark, [{}, {"Employee_ID": "EMP2"}]).write.mode("overwrite").parquet(export)
    assert clean_then_derive(spark, export, cleaned, feats).count() == 2


def test_empty_export_and_missing_departments(spark, scratch):
    from rosterkit.plans import reports

    empty = mark_raw_missing(raw_rows(spark, [{}]).limit(0))
    assert cleaning.clean_to_path(spark, empty, f"{scratch}/empty").count() == 0
    no_dept = mark_raw_missing(
        raw_rows(spark, [{"Department": None, "Working_Hours": None}, {"Employee_ID": "EMP2", "Department": "NA"}])
    )
    cleaned = cleaning.clean_to_path(spark, no_dept, f"{scratch}/no_dept")
    rows = {r.Employee_ID: r for r in cleaned.collect()}
    assert rows["EMP1001"].Working_Hours is None and rows["EMP2"].Department is None
    assert reports.department_summary(cleaned).count() == 0
