"""Lists for review and small reports with their rows stated. All records are made up."""

import datetime as dt

from conftest import raw_rows

from rosterkit.operators.derive import row_null_count
from rosterkit.operators.identity import duplicate_keys
from rosterkit.operators.reports import cohort_select, cohort_spread, point_lookup
from rosterkit.plans import review
from rosterkit.schema import CLEAN_SCHEMA
from rosterkit.sources.raw_export import mark_raw_missing


def clean_rows(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in CLEAN_SCHEMA.fieldNames()) for r in rows], CLEAN_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_people_are_found_by_names_one_slip_apart(spark):
    day, other = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    names = [
        ("E5", "Ada Lane", day), ("E4", "ada  LANE ", day), ("E3", "Ada Lnae", day),  # white space and case; swapped
        ("E2", "Ada Lnaes", day),  # linked by a chain
        ("E6", "Ada Lane", other), ("E7", "Ada Lane", None),  # hired on another day, or unknown
        ("F1", "Zoë Ray", day), ("F2", "Zoë Ray", day),  # composed and decomposed
        ("G1", "Abcd", day), ("G2", "Bcda", day), ("H1", None, day), ("H2", None, day), ("H3", " ", day), ("H4", "", day),
    ]
    clean = clean_rows(spark, [{"Employee_ID": i, "Name": n, "Hire_Date": d} for i, n, d in names])
    found = {r.Employee_ID: (r.person_id, r.id_count) for r in review.people_with_several_ids(clean).collect()}
    assert found == {**{f"E{i}": ("E2", 4) for i in (2, 3, 4, 5)}, "F1": ("F1", 2), "F2": ("F1", 2)}
    assert review.people_with_several_ids(clean.limit(0)).count() == 0


def test_synonyms_are_proposed_for_slips_and_abbreviations(spark):
    spellings = ["human resources"] * 4 + ["HR"] * 2 + ["hunan resources", "customer  support"] + ["Customer Support"] * 3
    spellings += ["it"] * 2 + ["ti", "", "law", "sales"]
    raw = mark_raw_missing(raw_rows(spark, [{"Department": d} for d in spellings]))
    assert rows(review.propose_synonyms(raw)) == [
        ("Department", "customer  support", "customer support", 1, 3),
        ("Department", "hr", "human resources", 2, 4),
        ("Department", "hunan resources", "human resources", 1, 4),
    ]


def test_history_has_one_interval_per_state(spark):
    t = [dt.datetime(2026, 1, d) for d in range(1, 7)]
    pay = [(1, t[0], "10"), (2, t[1], "10"), (3, t[2], "20"), (3, t[2], "20"), (9, t[3], "10"), (8, t[3], "99"), (4, t[5], None)]
    raw = [{"line_no": n, "exported_at": at, "Salary": p} for n, at, p in pay]
    raw += [{"Name": None, "exported_at": t[4]}, {"Name": "Bo", "exported_at": t[4]}]
    found = review.employee_history(mark_raw_missing(raw_rows(spark, raw)))
    assert rows(found.select("Name", "Salary", "valid_from", "valid_to")) == sorted([
        ("Ada Lane", 10.0, t[0], t[2]), ("Ada Lane", 20.0, t[2], t[3]), ("Ada Lane", 10.0, t[3], t[5]),
        ("Ada Lane", None, t[5], None), (None, 50000.0, t[4], None), ("Bo", 50000.0, t[4], None),
    ], key=str)


def test_unusable_cells_are_listed_as_delivered(spark):
    raw = [{}, {"line_no": 5, "Salary": " 12d", "Hire_Date": "2020-02-30", "Age": 17.0, "Overtime_Hours": -1.0}]
    raw += [raw[1], {"Salary": "NA", "Last_Promotion_Date": " 2020-01-01", "Age": None, "Absence_Days": -1.0}]
    assert rows(review.correction_list(mark_raw_missing(raw_rows(spark, raw)))) == [
        (5, "Age", "hris", "EMP1001", "out_of_range", None, 17.0),
        (5, "Hire_Date", "hris", "EMP1001", "unreadable", "2020-02-30", None),
        (5, "Overtime_Hours", "hris", "EMP1001", "out_of_range", None, -1.0),
        (5, "Salary", "hris", "EMP1001", "unreadable", " 12d", None),
    ]


def test_pay_gaps_overall_and_within_jobs(spark):
    people = [("it", "dev", "female", 90), ("it", "dev", "male", 100), ("it", "ops", "female", 60), ("it", "ops", "female", 40)]
    people += [("it", "ops", "male", 100), (None, "dev", "male", 10), ("law", None, "female", 5), ("it", "dev", "x", 1), ("it", "dev", "male", None)]
    clean = clean_rows(spark, [
        {"Employee_ID": str(i), "Department": d, "Job_Title": j, "Gender": g, "Salary": p and float(p)} for i, (d, j, g, p) in enumerate(people)
    ])
    found = {r.Department: tuple(r)[1:] for r in review.pay_gap_report(clean).collect()}
    same_job = (0.1 * 1 + 0.5 * 2) / 3
    assert found == {
        None: (4, 3, 50.0, 100.0, 0.5, same_job), "it": (3, 2, 60.0, 100.0, 0.4, same_job), "law": (1, 0, 5.0, None, None, None),
    }


def test_small_operators_give_the_rows_stated_here(spark):
    df = spark.createDataFrame(
        [(3, "a", "x", 1.0), (1, "a", None, 2.0), (2, "b", None, None), (4, None, "x", 4.0)], "pos long, id string, team string, wait double"
    )
    assert rows(row_null_count(df, ["id", "team", "wait"], "nulls").select("pos", "nulls")) == [(1, 1), (2, 2), (3, 0), (4, 1)]
    assert rows(cohort_select(df, {"team": "x"}, ["pos", "wait"])) == [(3, 1.0), (4, 4.0)]
    assert rows(point_lookup(df, "id", "b", ["id", "wait"])) == [("b", None)]
    assert rows(duplicate_keys(df, "id", "pos")) == [("a", 2, 1)]
    count, mean, deviation = cohort_spread(df.where("team = 'x'"), "wait", "wait").first()
    assert (count, mean, round(deviation, 9)) == (2, 2.5, 2.121320344)


def test_texts_are_compared_only_if_they_meet(spark):
    from rosterkit.operators.similar import similar_pairs

    texts = spark.createDataFrame([(1, "anna"), (1, "anan"), (1, "ann"), (2, "anna"), (1, "otto"), (1, None)], "day int, name string")
    pairs = similar_pairs(texts, "day", "name")
    assert "Generate" not in pairs._jdf.queryExecution().executedPlan().toString(), "deletions are made once, not for each use"
    assert sorted(map(tuple, pairs.collect())) == [(1, "anan", "ann"), (1, "anan", "anna"), (1, "ann", "anna")]
