import datetime as dt

from rosterkit.plans import features, reports
from rosterkit.schema import CLEAN_SCHEMA, RECORD_COLUMNS

AS_OF = dt.date(2026, 8, 1)

BASE_CLEAN = {
    "Employee_ID": "EMP1",
    "Name": "Ada Lane",
    "Age": 30.0,
    "Gender": "female",
    "Department": "finance",
    "Job_Title": "Accountant",
    "Years_Experience": 5,
    "Salary": 50000.0,
    "Performance_Score": 3.0,
    "Satisfaction_Score": 3.0,
    "Working_Hours": 40.0,
    "Overtime_Hours": 2.0,
    "Projects_Completed": 4,
    "Hire_Date": dt.date(2020, 1, 1),
    "Last_Promotion_Date": dt.date(2022, 1, 1),
    "Remote_Work_Days": 2,
    "Training_Hours": 10.0,
    "Absence_Days": 3.0,
    "Resigned": "no",
}


def clean_rows(spark, overrides):
    rows = []
    for i, o in enumerate(overrides):
        row = dict(BASE_CLEAN, Employee_ID=f"EMP{i + 1}")
        row.update(o)
        rows.append(tuple(row[c] for c in RECORD_COLUMNS))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def feature_rows(spark, overrides):
    df = features.derive_features(clean_rows(spark, overrides))
    return {r.Employee_ID: r for r in df.collect()}


def test_tenure_is_floor_of_days_over_365_25(spark):
    rows = feature_rows(
        spark,
        [
            {"Hire_Date": AS_OF - dt.timedelta(days=365)},
            {"Hire_Date": AS_OF - dt.timedelta(days=366)},
            {"Hire_Date": AS_OF + dt.timedelta(days=1)},
            {"Hire_Date": None},
        ],
    )
    assert [rows[f"EMP{i}"].Tenure_Years for i in range(1, 5)] == [0, 1, -1, None]


def test_promotion_wait_falls_back_to_hire_date(spark):
    rows = feature_rows(
        spark,
        [
            {"Last_Promotion_Date": None, "Hire_Date": dt.date(2010, 8, 1)},
            {"Last_Promotion_Date": None, "Hire_Date": None},
            {"Last_Promotion_Date": dt.date(2001, 1, 1), "Hire_Date": dt.date(2010, 1, 1)},
        ],
    )
    assert [rows[f"EMP{i}"].Promotion_Waiting_Time for i in range(1, 4)] == [16, None, 25]
    assert [rows[f"EMP{i}"].Never_Promoted for i in range(1, 4)] == [True, True, False]


def test_overtime_share_floors_in_double_arithmetic(spark):
    rows = feature_rows(
        spark,
        [
            {"Working_Hours": 0.0, "Overtime_Hours": 0.0},
            {"Working_Hours": None, "Overtime_Hours": 5.0},
            {"Working_Hours": 71.0, "Overtime_Hours": 29.0},
            {"Working_Hours": 37.0, "Overtime_Hours": 11.5},
        ],
    )
    got = [rows[f"EMP{i}"].Overtime_Percentage for i in range(1, 5)]
    assert got == [0.0, 0.0, 0.28, 0.23]


def test_age_bands_are_left_closed(spark):
    ages = [18.0, 19.9, 20.0, 29.0, 64.0, 65.0, None]
    rows = feature_rows(spark, [{"Age": a} for a in ages])
    assert [rows[f"EMP{i + 1}"].Age_Group for i in range(len(ages))] == ["<20", "<20", "20s", "20s", "50s+", None, None]


def test_workload_skips_nulls(spark):
    rows = feature_rows(
        spark,
        [
            {"Working_Hours": None, "Overtime_Hours": 0.0, "Training_Hours": None},
            {"Working_Hours": 42.8, "Overtime_Hours": 6.4, "Training_Hours": 26.0},
        ],
    )
    assert rows["EMP1"].Total_Workload == 0.0
    assert abs(rows["EMP2"].Total_Workload - 75.2) < 1e-9


def test_department_reports(spark):
    df = clean_rows(
        spark,
        [
            {"Department": "sales", "Last_Promotion_Date": None, "Salary": None},
            {"Department": "sales", "Salary": 10.0},
            {"Department": "it"},
            {"Department": None, "Last_Promotion_Date": None},
        ],
    )
    never = {r.Department: r.never_promoted for r in reports.never_promoted_by_department(df).collect()}
    assert never == {"sales": 1}
    summary = {r.Department: (r.avg_salary, r.employee_count) for r in reports.department_summary(df).collect()}
    assert summary == {"sales": (10.0, 2), "it": (50000.0, 1)}
    spread = {r.Department: (r.wait_count, r.wait_stddev) for r in reports.wait_spread_by_department(df).collect()}
    assert spread["it"] == (1, None)


def test_mean_hire_date_is_ordered_latest_first(spark):
    df = clean_rows(
        spark,
        [
            {"Department": "b", "Hire_Date": dt.date(2020, 1, 1)},
            {"Department": "b", "Hire_Date": dt.date(2020, 1, 2)},
            {"Department": "a", "Hire_Date": dt.date(2021, 1, 1)},
            {"Department": "c", "Hire_Date": None},
            {"Department": "d", "Hire_Date": dt.date(2020, 1, 1)},
            {"Department": "d", "Hire_Date": dt.date(2020, 1, 2)},
        ],
    )
    rows = [tuple(r) for r in reports.mean_hire_date_by_department(df).collect()]
    assert rows == [
        ("a", dt.datetime(2021, 1, 1)),
        ("b", dt.datetime(2020, 1, 1, 12)),
        ("d", dt.datetime(2020, 1, 1, 12)),
        ("c", None),
    ]


def brute_force_peer_means(rows, subject, metric):
    subj = next(r for r in rows if r["Employee_ID"] == subject)
    peers = [
        r[metric]
        for r in rows
        if subj["Department"] is not None
        and r["Department"] == subj["Department"]
        and r["Employee_ID"] != subject
        and r[metric] is not None
    ]
    return (sum(peers) / len(peers) if peers else None), len(peers)


def test_peer_comparison_matches_a_brute_force(spark):
    overrides = [
        {"Department": "support", "Salary": 1_000_000.0, "Working_Hours": None},
        {"Department": "support", "Salary": 40000.0},
        {"Department": "support", "Salary": None, "Working_Hours": 35.5},
        {"Department": "it", "Salary": 70000.0},
        {"Department": None},
    ]
    df = clean_rows(spark, overrides)
    plain = [r.asDict() for r in df.collect()]
    for subject in ["EMP1", "EMP2", "EMP4", "EMP5"]:
        got = {r.metric: r for r in reports.peer_comparison(df, subject).collect()}
        assert len(got) == 8
        for metric in ["Salary", "Working_Hours", "Years_Experience"]:
            mean, count = brute_force_peer_means(plain, subject, metric)
            assert got[metric].peer_count == count
            if mean is None:
                assert got[metric].peer_mean is None
            else:
                assert abs(got[metric].peer_mean - mean) <= 1e-9 * abs(mean)
    assert reports.peer_comparison(df, "emp1").count() == 0


def test_peer_batch_repeats_identical_rows_per_request(spark):
    df = clean_rows(spark, [{"Department": "x"}, {"Department": "x", "Salary": 1.0}])
    requests = spark.createDataFrame(
        [(1, "EMP1", None), (2, "EMP1", None), (3, "EMP9", None), (4, "EMP1 ", None)],
        "request_id long, Employee_ID string, requested_at timestamp_ntz",
    )
    out = reports.peer_comparison_batch(df, requests).collect()
    assert sorted({r.request_id for r in out}) == [1, 2]
    by_request = {}
    for r in out:
        by_request.setdefault(r.request_id, set()).add((r.metric, r.subject_value, r.peer_mean, r.peer_count))
    assert by_request[1] == by_request[2]


def test_peers_exclude_only_the_subject(spark):
    df = clean_rows(spark, [{"Department": "x"}, {"Department": "x"}, {"Department": "x "}])
    ids = sorted(r.Employee_ID for r in reports.peers_excluding_subject(df, "x", "EMP1").collect())
    assert ids == ["EMP2"]


def test_peer_batch_with_a_hot_subject_splits_the_join(spark):
    df = clean_rows(spark, [{"Department": "x"}, {"Department": "x", "Salary": 1.0}, {"Department": "y"}])
    # Most requests ask for the same employee.
    requests = spark.createDataFrame(
        [(i, "EMP1", None) for i in range(30)] + [(100, "EMP2", None), (101, "EMP3", None)],
        "request_id long, Employee_ID string, requested_at timestamp_ntz",
    )
    broadcast = sorted(map(tuple, reports.peer_comparison_batch(df, requests).collect()), key=str)
    split = sorted(map(tuple, reports.peer_comparison_batch(df, requests, max_broadcast_rows=1).collect()), key=str)
    assert split == broadcast
    assert len(broadcast) == 32 * 8


def test_pay_outliers_are_set_beside_their_peers(spark):
    pay = [100.0, 100.0, 100.0, 500.0, 501.0, 20.0, 19.0, None]
    rows = [{"Salary": p} for p in pay] + [
        {"Department": None, "Salary": 9e9},
        {"Department": "it", "Salary": 0.0},
        {"Department": "it", "Salary": 0.0},
        {"Department": "it", "Salary": 7.0},
    ]
    found = reports.pay_outlier_review(clean_rows(spark, rows), as_of=AS_OF).collect()
    # Exactly five times the median, or a fifth of it, is not enough.
    assert {(r.Employee_ID, r.Department, r.pay_ratio) for r in found} == {("EMP5", "finance", 5.01), ("EMP7", "finance", 0.19)}
    assert len(found) == 16
    salary = {r.Employee_ID: tuple(r)[4:] for r in found if r.metric == "Salary"}
    assert salary == {
        "EMP5": (501.0, (3 * 100 + 500 + 20 + 19) / 6, 6),
        "EMP7": (19.0, (3 * 100 + 500 + 501 + 20) / 6, 6),
    }
    assert {r.peer_count for r in found if r.metric == "Working_Hours"} == {7}


def test_a_subject_without_department_has_no_peers(spark):
    clean = clean_rows(spark, [{"Department": None}, {"Department": None}, {}])
    found = reports.peer_comparison(clean, "EMP1", AS_OF).collect()
    assert [(r.peer_mean, r.peer_count) for r in found] == [(None, 0)] * 8


def test_reports_with_values_worked_out_by_hand(spark):
    support = {"Department": "customer support"}
    clean = clean_rows(spark, [
        support | {"Hire_Date": dt.date(2020, 8, 1), "Last_Promotion_Date": dt.date(2024, 7, 1), "Salary": 10.0, "Age": 18.0},
        support | {"Hire_Date": dt.date(2020, 8, 1), "Last_Promotion_Date": dt.date(2022, 7, 1), "Salary": 30.0, "Age": 29.0},
        support | {"Employee_ID": "EMP1076", "Last_Promotion_Date": None, "Hire_Date": dt.date(2018, 7, 1), "Age": 65.0},
        {"Hire_Date": dt.date(2020, 8, 1), "Last_Promotion_Date": None, "Age": None},
    ])
    waits = {r[0]: r[1] for r in reports.mean_wait_by_department(clean, AS_OF).collect()}
    assert waits == {"customer support": 14 / 3, "finance": 5.0}
    means = reports.cohort_means_report(clean, "customer support", "EMP1076", AS_OF).first()
    assert (means.mean_salary, means.mean_tenure_years, means.mean_working_hours) == (20.0, 5.0, 40.0)
