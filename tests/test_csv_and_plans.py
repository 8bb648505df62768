import datetime as dt
import re

from rosterkit.plans import cleaning, features, reports
from rosterkit.schema import CLEAN_SCHEMA, RECORD_COLUMNS
from rosterkit.sources.csv_io import read_table, write_table
from rosterkit.sources.raw_export import mark_raw_missing, read_raw_export
from test_features_reports import clean_rows
from conftest import raw_rows


def test_csv_folder_reads_back_exactly(spark, scratch):
    tricky = [
        {"Name": "", "Job_Title": None},
        {"Name": '  say "hi", then\tgo  ', "Job_Title": "line one\nline two"},
        {"Name": "Zoé Ça Ñandú 東京", "Job_Title": "x" * 5000},
        {"Name": ",", "Job_Title": '"'},
        {"Salary": 0.1 + 0.2, "Age": None, "Hire_Date": dt.date(1999, 12, 31), "Last_Promotion_Date": None},
    ]
    df = clean_rows(spark, tricky)
    path = f"{scratch}/csv"
    write_table(df, path, "csv")
    back = read_table(spark, path, CLEAN_SCHEMA, "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    write_table(df.limit(1), path, "csv")
    assert read_table(spark, path, CLEAN_SCHEMA, "csv").count() == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_run_without_a_shuffle(spark):
    plan = _plan(features.derive_features(clean_rows(spark, [{}, {}])))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_plan_has_no_python_and_no_unpartitioned_row_window(spark):
    run = cleaning.CleaningRun(mark_raw_missing(raw_rows(spark, [{}, {"Employee_ID": "EMP1002"}])))
    imputed = _plan(run.imputed)
    windows = [line for line in imputed.splitlines() if "Window [" in line]
    assert windows, "the median histogram is ranked with partitioned windows"
    assert all(not re.search(r"\], \[\](, |$)", line) for line in windows)
    classified = _plan(run.classified)
    assert "Window [" not in classified
    for plan in (imputed, classified, _plan(run.resolved())):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    run.remove_staged()


def test_the_raw_export_is_read_once_to_decide_on_its_rows(spark, scratch):
    raw_rows(spark, [{}, {"Employee_ID": "EMP1002"}]).write.parquet(f"{scratch}/raw")
    run = cleaning.CleaningRun(read_raw_export(spark, f"{scratch}/raw"))
    assert run.classified.count() == 2
    assert not any(f"{scratch}/raw" in file for file in run.imputed.inputFiles())
    run.remove_staged()


def test_cohort_filters_reach_the_scan(spark, scratch):
    path = f"{scratch}/clean"
    write_table(clean_rows(spark, [{"Department": "x"}, {}]), path)
    df = reports.cohort_promotion_waits(read_table(spark, path, CLEAN_SCHEMA), "x")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Department), EqualTo(Department,x)]" in plan
    assert "ReadSchema: struct<Employee_ID:string,Department:string,Hire_Date:date,Last_Promotion_Date:date>" in plan
    assert [c for c in RECORD_COLUMNS if c == "Department"]


def test_spread_only_touches_narrow_inputs(spark):
    from rosterkit.operators.partitioning import spread_narrow_input

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    spread = spread_narrow_input(narrow)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    wide = spark.range(100).repartition(cores * 2)
    assert spread_narrow_input(wide) is wide
