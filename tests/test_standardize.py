import math

import pytest
from conftest import raw_rows

from rosterkit.plans.cleaning import standardize_raw
from rosterkit.sources.raw_export import mark_raw_missing


def std(spark, overrides):
    df = standardize_raw(mark_raw_missing(raw_rows(spark, overrides)))
    return [r.asDict() for r in df.orderBy("line_no").collect()]


def test_missing_tokens_become_null_but_padded_tokens_stay(spark):
    df = mark_raw_missing(
        raw_rows(
            spark,
            [{"Gender": "NA"}, {"Gender": " NA"}, {"Gender": ""}, {"Gender": "#N/A"}, {"Age": math.nan}],
        )
    )
    rows = df.orderBy("line_no").collect()
    assert [r.Gender for r in rows] == [None, " NA", None, None, "F"]
    assert rows[4].Age is None


def test_categories_are_stripped_lowercased_and_recoded(spark):
    rows = std(
        spark,
        [
            {"Department": "\tFIN "},
            {"Department": "hr"},
            {"Department": "fin ops"},
            {"Department": " Sales"},
            {"Department": "Customer  Support"},
            {"Department": "Support "},
            {"Department": None},
        ],
    )
    assert [r["Department"] for r in rows] == [
        "finance",
        "hr",
        "fin ops",
        "sales",
        "customer  support",
        "customer support",
        None,
    ]


def test_gender_and_resigned_spellings(spark):
    rows = std(
        spark,
        [
            {"Gender": " M", "Resigned": "Y"},
            {"Gender": "FEMALE", "Resigned": "0"},
            {"Gender": "X", "Resigned": "   "},
            {"Gender": None, "Resigned": None},
            {"Gender": "f", "Resigned": "null"},
            {"Gender": "m", "Resigned": "Maybe"},
        ],
    )
    assert [r["Gender"] for r in rows] == ["male", "female", "x", None, "female", "male"]
    assert [r["Resigned"] for r in rows] == ["yes", "no", "", "no", "no", "maybe"]


@pytest.mark.parametrize(
    "text,value",
    [
        ("$1,000,000", 1_000_000.0),
        ("-$5", -5.0),
        ("1e3", 1000.0),
        ("abc", None),
        ("12d", None),
        ("inf", None),
        ("0x1p3", None),
        ("72.800,00", 72.8),
        ("$ 4,200", 4200.0),
        (" 63400.0 ", 63400.0),
        (".5", 0.5),
        ("TBD", None),
        (None, None),
    ],
)
def test_salary_parsing(spark, text, value):
    assert std(spark, [{"Salary": text}])[0]["Salary"] == value


def test_ranges_are_inclusive_and_rows_kept(spark):
    rows = std(
        spark,
        [
            {"Age": 18.0, "Absence_Days": -1.0, "Working_Hours": -1.0, "Training_Hours": 0.0},
            {"Age": 65.0, "Absence_Days": 365.0, "Working_Hours": 0.0, "Training_Hours": -2.0},
            {"Age": 66.0, "Absence_Days": 366.0, "Working_Hours": None, "Training_Hours": None},
            {"Age": 17.0, "Absence_Days": None},
        ],
    )
    assert [r["Age"] for r in rows] == [18.0, 65.0, None, None]
    assert [r["Absence_Days"] for r in rows] == [-1.0, 365.0, None, None]
    assert [r["Working_Hours"] for r in rows] == [None, 0.0, None, 40.0]
    assert [r["Training_Hours"] for r in rows] == [0.0, None, None, 10.0]


def test_overtime_is_clamped_at_zero(spark):
    rows = std(spark, [{"Overtime_Hours": -5.0}, {"Overtime_Hours": None}, {"Overtime_Hours": math.nan}, {}])
    assert [r["Overtime_Hours"] for r in rows] == [0.0, 0.0, 0.0, 2.0]


def test_dates_parse_after_stripping(spark):
    rows = std(spark, [{"Hire_Date": " 2014-01-20", "Last_Promotion_Date": "NaN"}])
    assert str(rows[0]["Hire_Date"]) == "2014-01-20"
    assert rows[0]["Last_Promotion_Date"] is None


@pytest.mark.parametrize("bad", ["2020-13-01", "2020-02-30", "2020/01/01", "20-01-01x"])
def test_bad_date_fails_the_query(spark, bad):
    with pytest.raises(Exception, match="invalid Hire_Date"):
        std(spark, [{"Hire_Date": bad}])


def test_text_keeps_case_and_inner_spaces(spark):
    decomposed = "Zoé Lane"
    rows = std(spark, [{"Name": "\t Ana  Lopez 　", "Employee_ID": " EMP7", "Job_Title": "Lead  Dev  "}])
    assert rows[0]["Name"] == "Ana  Lopez"
    assert rows[0]["Employee_ID"] == "EMP7"
    assert rows[0]["Job_Title"] == "Lead  Dev"
    assert std(spark, [{"Name": decomposed}])[0]["Name"] == decomposed
