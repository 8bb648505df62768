"""Results with values worked out by hand."""

import os

import pytest
from conftest import RAW_FIELDS, raw_rows

from rosterkit.operators.identity import max_key_suffix
from rosterkit.plans import cleaning, reports
from rosterkit.schema import RECORD_COLUMNS
from rosterkit.sources.csv_io import read_table, write_table
from rosterkit.sources.raw_export import mark_raw_missing


@pytest.mark.parametrize(
    ("ids", "largest"),
    [(["EMP7", "EMP" + "0" * 40 + "12", "EMPx", "TMP99"], 12), (["EMP9223372036854775807"], 2**63 - 1), (["x"], None)],
)
def test_largest_id_number_ignores_leading_zeros(spark, ids, largest):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert max_key_suffix(df, "id", "EMP").first()[0] == largest


@pytest.mark.parametrize("digits", ["9" * 20, "1" + "0" * 39])
def test_an_id_number_beyond_bigint_is_named(spark, digits):
    df = spark.createDataFrame([("EMP" + digits,)], "id string")
    with pytest.raises(Exception, match="EMP" + digits):
        max_key_suffix(df, "id", "EMP").collect()


def test_csv_keeps_a_text_that_is_one_nul_character(spark, scratch):
    df = spark.createDataFrame([("\0", ""), ("a", None)], "x string, y string")
    write_table(df, f"{scratch}/nul", "csv")
    assert sorted(map(tuple, read_table(spark, f"{scratch}/nul", df.schema, "csv").collect())) == [("\0", ""), ("a", None)]


def test_reconciliation_of_an_empty_and_a_small_export(spark):
    empty = mark_raw_missing(raw_rows(spark, [{}]).limit(0))
    assert tuple(cleaning.CleaningRun(empty).reconciliation().first()) == (0, 0, 0, 0, 0)
    # A copy, a re-entry of the same person with a gap, and another person under the same ID.
    rows = [{}, {}, {"Employee_ID": "EMP5"}, {"Employee_ID": "EMP5", "Age": None},
            {"Employee_ID": "EMP9", "Name": "Bo"}, {"Employee_ID": "EMP9", "Name": "Cy"}]
    run = cleaning.CleaningRun(mark_raw_missing(raw_rows(spark, rows)))
    assert tuple(run.reconciliation().first()) == (6, 1, 1, 1, 4)


def _write_csv(path, header, rows):
    os.makedirs(path)
    with open(f"{path}/export.csv", "w", encoding="utf-8") as out:
        out.write("\n".join([",".join(header), *rows]) + "\n")


def _line(spark, order, **values):
    row = dict(zip(RAW_FIELDS, raw_rows(spark, [values]).first()))
    return ",".join("" if row[c] is None else str(row[c]) for c in order)


def test_csv_columns_are_found_by_name(spark, scratch):
    order = ["Name", "Employee_ID", *(c for c in RECORD_COLUMNS if c not in ("Name", "Employee_ID"))]
    _write_csv(f"{scratch}/in", order, [_line(spark, order), _line(spark, order, Employee_ID="EMP2", Name='"Bo\nChen"')])
    rows = cleaning.clean_csv_export(spark, f"{scratch}/in", f"{scratch}/out", line_breaks=True).collect()
    assert {r.Employee_ID: r.Name for r in rows} == {"EMP1001": "Ada Lane", "EMP2": "Bo\nChen"}


def test_csv_with_a_missing_column_or_an_extra_field_fails(spark, scratch):
    short = [c for c in RECORD_COLUMNS if c != "Salary"]
    _write_csv(f"{scratch}/short", short, [_line(spark, short)])
    with pytest.raises(ValueError, match="Salary"):
        cleaning.clean_csv_export(spark, f"{scratch}/short", f"{scratch}/out")
    _write_csv(f"{scratch}/long", RECORD_COLUMNS, [_line(spark, RECORD_COLUMNS) + ",more"])
    with pytest.raises(Exception, match="(?i)malformed"):
        cleaning.clean_csv_export(spark, f"{scratch}/long", f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_resignation_report_has_all_levels(spark):
    columns = "Department string, Age_Group string, Resigned string, Satisfaction_Score double, " \
              "Promotion_Waiting_Time bigint, Overtime_Percentage double"
    rows = [("it", "20s", "yes", 1.0, 2, 0.1), ("it", "20s", "no", 3.0, 4, 0.3), ("it", None, "", 5.0, None, 0.5),
            (None, "20s", "yes", None, 6, 0.2)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.resignation_report(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        ("total", None, None): (4, 2, 0.5, 1.0, 4.0, 4.0, 4.0, pytest.approx(0.15), 0.4),
        ("department", "it", None): (3, 1, pytest.approx(1 / 3), 1.0, 4.0, 2.0, 4.0, 0.1, 0.4),
        ("age_group", None, "20s"): (3, 2, pytest.approx(2 / 3), 1.0, 3.0, 4.0, 4.0, pytest.approx(0.15), 0.3),
        ("department_age_group", "it", "20s"): (2, 1, 0.5, 1.0, 3.0, 2.0, 4.0, 0.1, 0.3),
    }
