"""Department and cohort reports over cleaned employee records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import schema as S
from rosterkit.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, join_by_key
from rosterkit.operators.reports import (
    approx_group_medians,
    cohort_excluding,
    cohort_means,
    cohort_select,
    cohort_spread,
    group_agg,
    group_count_where,
    group_mean,
    group_mean_date,
    group_summary,
    point_lookup,
    spread,
)
from rosterkit.operators.selection import select_medians
from rosterkit.plans.features import age_group, never_promoted, promotion_wait_years, tenure_years

DEPT = "Department"


def department_summary(clean: DataFrame) -> DataFrame:
    """Per department: mean salary, satisfaction and performance, headcount."""
    return group_summary(
        clean,
        DEPT,
        avg_salary=F.avg("Salary"),
        avg_satisfaction=F.avg("Satisfaction_Score"),
        avg_performance=F.avg("Performance_Score"),
        employee_count=F.count(S.KEY),
    )


def age_group_counts(clean: DataFrame) -> DataFrame:
    """Headcount per age band, the rows without a band counted together."""
    return clean.groupBy(age_group().alias("Age_Group")).agg(F.count(F.lit(1)).alias("employee_count"))


def mean_wait_by_department(clean: DataFrame, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Mean promotion waiting time per department."""
    return group_mean(clean.withColumn("__wait", promotion_wait_years(as_of)), DEPT, "__wait", "avg_wait")


def never_promoted_by_department(clean: DataFrame) -> DataFrame:
    """Never-promoted headcount per department; departments with none absent."""
    return group_count_where(clean, DEPT, never_promoted(), "never_promoted")


def mean_hire_date_by_department(clean: DataFrame) -> DataFrame:
    """Mean hire date per department, latest first."""
    return group_mean_date(clean, DEPT, "Hire_Date", "mean_hire_date")


def cohort_promotion_waits(clean: DataFrame, cohort: str = S.DEFAULT_COHORT, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Employee_ID and promotion waiting time of every member of a department."""
    waits = clean.withColumn("Promotion_Waiting_Time", promotion_wait_years(as_of))
    return cohort_select(waits, {DEPT: cohort}, [S.KEY, "Promotion_Waiting_Time"])


def cohort_wait_spread(clean: DataFrame, cohort: str = S.DEFAULT_COHORT, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Count, mean and sample standard deviation of a department's waits."""
    return cohort_spread(cohort_promotion_waits(clean, cohort, as_of), "Promotion_Waiting_Time", "wait")


def wait_spread_by_department(clean: DataFrame, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Count, mean and sample standard deviation of waits per department."""
    return group_agg(clean.withColumn("__wait", promotion_wait_years(as_of)), DEPT, spread("__wait", "wait"))


def peers_excluding_subject(
    clean: DataFrame, cohort: str = S.DEFAULT_COHORT, subject: str = S.DEFAULT_SUBJECT
) -> DataFrame:
    """Members of a department other than one named employee."""
    return cohort_excluding(clean, {DEPT: cohort}, S.KEY, subject).select(S.KEY, DEPT)


SUBJECT_COLUMNS = [
    "Employee_ID",
    "Tenure_Years",
    "Years_Experience",
    "Performance_Score",
    "Working_Hours",
    "Overtime_Hours",
    "Projects_Completed",
    "Remote_Work_Days",
]


def subject_lookup(clean: DataFrame, subject: str = S.DEFAULT_SUBJECT, as_of: dt.date = S.AS_OF) -> DataFrame:
    """One employee's tenure and six stored work metrics."""
    rows = clean.withColumn("Tenure_Years", tenure_years(as_of))
    return point_lookup(rows, S.KEY, subject, SUBJECT_COLUMNS)


COHORT_MEAN_NAMES = [
    "mean_tenure_years",
    "mean_years_experience",
    "mean_performance_score",
    "mean_working_hours",
    "mean_overtime_hours",
    "mean_projects_completed",
    "mean_remote_work_days",
    "mean_salary",
]


def cohort_means_report(
    clean: DataFrame, cohort: str = S.DEFAULT_COHORT, subject: str = S.DEFAULT_SUBJECT, as_of: dt.date = S.AS_OF
) -> DataFrame:
    """Eight means over the peers of the subject in one aggregate."""
    peers = cohort_excluding(clean.withColumn("Tenure_Years", tenure_years(as_of)), {DEPT: cohort}, S.KEY, subject)
    return cohort_means(peers, S.PEER_METRICS, COHORT_MEAN_NAMES)


APPROX_MEDIAN_NAMES = [
    "median_satisfaction",
    "median_performance",
    "median_training_hours",
    "median_working_hours",
    "median_absence_days",
]


def approx_department_medians(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based medians of the five imputed measures per department."""
    return approx_group_medians(clean, DEPT, S.IMPUTED_COLUMNS, APPROX_MEDIAN_NAMES, accuracy)


# ---------------------------------------------------------------------------
# Employee against department peers.
#
# Peers of a subject are the other members of the subject's department. Instead
# of pairing each subject with every peer, the department totals (sum and count
# of each metric, one row per department) are computed once and the subject's
# own value is taken out of them: the peer mean is
# (department sum - own value) / (department count - own presence).
#
# A sum that holds a value like 1e300 or infinity has lost the others. Such extreme
# values are therefore added up apart, by order of magnitude, and a subject's own value
# is taken out of the sum of its own magnitude alone.
# ---------------------------------------------------------------------------

_MAGNITUDE = 40  # binary digits; larger values are extreme
_NAN, _INFINITE, _MINUS_INFINITE = 1000, 1001, 1002


def _magnitude(value: Column) -> Column:
    """The order of magnitude of an extreme value; null for all others."""
    size = F.abs(value)
    return (
        F.when(F.isnan(value), _NAN).when(value == float("inf"), _INFINITE).when(value == float("-inf"), _MINUS_INFINITE)
        .when(size >= 2.0**_MAGNITUDE, F.floor(F.log2(size) / _MAGNITUDE).cast("int"))
    )


def _extreme_totals(rows: DataFrame) -> DataFrame:
    """Per department, ``extremes``: for each metric and magnitude that has extreme
    values, their sum and number."""
    values = F.array(*(F.struct(F.lit(i).alias("metric"), F.col(m).alias("value")) for i, m in enumerate(S.PEER_METRICS)))
    extreme = F.filter(values, lambda v: _magnitude(v["value"]).isNotNull())
    listed = rows.where(F.col(DEPT).isNotNull()).select(DEPT, F.inline(extreme))
    sums = listed.groupBy(DEPT, "metric", _magnitude(F.col("value")).alias("magnitude")).agg(
        F.sum("value").alias("sum"), F.count(F.lit(1)).alias("n")
    )
    return sums.groupBy(DEPT).agg(F.collect_list(F.struct("metric", "magnitude", "sum", "n")).alias("extremes"))


def _peer_extremes(metric: int, own: Column) -> Column:
    """The sum of the extreme values of a subject's peers."""
    def add(total: Column, part: Column) -> Column:
        is_own = part["magnitude"].eqNullSafe(_magnitude(own))
        others = F.when(part["magnitude"] >= _NAN, part["sum"]).otherwise(part["sum"] - own)
        return total + F.when(~is_own, part["sum"]).when(part["n"] > 1, others).otherwise(0.0)

    return F.aggregate(F.filter("extremes", lambda part: part["metric"] == metric), F.lit(0.0), add)


def _metric_rows(clean: DataFrame, as_of: dt.date) -> DataFrame:
    rows = clean.withColumn("Tenure_Years", tenure_years(as_of))
    return rows.select(S.KEY, DEPT, *[F.col(m).cast("double").alias(m) for m in S.PEER_METRICS])


def department_totals(clean: DataFrame, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Per department, the sum and the count of the non-null values of each metric,
    with extreme values in sums of their own."""
    rows = _metric_rows(clean, as_of)
    aggs = []
    for i, m in enumerate(S.PEER_METRICS):
        usual = F.when(_magnitude(F.col(m)).isNull(), F.col(m))
        aggs += [F.coalesce(F.sum(usual), F.lit(0.0)).alias(f"__sum_{i}"), F.count(m).alias(f"__cnt_{i}")]
    return group_agg(rows, DEPT, aggs).join(_extreme_totals(rows), DEPT, "left")


def _with_comparisons(subject_rows: DataFrame, totals: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The ``carry`` columns of each subject and ``comparisons``, an array of its
    eight (metric, subject_value, peer_mean, peer_count)."""
    entries = []
    for i, m in enumerate(S.PEER_METRICS):
        own = F.col(m)
        department_count = F.col(f"__cnt_{i}")
        count = F.when(department_count.isNotNull(), department_count - own.isNotNull().cast("bigint")).otherwise(
            F.lit(0)
        )
        usual = F.when(_magnitude(own).isNull(), F.coalesce(own, F.lit(0.0))).otherwise(0.0)
        total = F.col(f"__sum_{i}") - usual + F.coalesce(_peer_extremes(i, own), F.lit(0.0))
        mean = F.when(count > 0, total / count)
        entries.append(
            F.struct(
                F.lit(m).alias("metric"),
                own.alias("subject_value"),
                mean.alias("peer_mean"),
                count.cast("bigint").alias("peer_count"),
            )
        )
    return subject_rows.join(totals, DEPT, "left").select(*carry, F.array(*entries).alias("comparisons"))


def compare_subjects(clean: DataFrame, subjects: DataFrame, as_of: dt.date = S.AS_OF) -> DataFrame:
    """For each distinct ID in ``subjects`` found in ``clean``: the ID and
    ``comparisons``, an array of its eight metrics beside its peers' means."""
    subject_rows = _metric_rows(clean, as_of).join(subjects.select(S.KEY).distinct(), S.KEY, "left_semi")
    return _with_comparisons(subject_rows, broadcast_if_small(department_totals(clean, as_of)), [S.KEY])


def peer_comparison(clean: DataFrame, subject: str = S.DEFAULT_SUBJECT, as_of: dt.date = S.AS_OF) -> DataFrame:
    """One employee's eight metrics beside the means of their department peers.
    Only the employee's own department is added up."""
    is_subject = F.col(S.KEY) == F.lit(subject)
    department = broadcast_if_small(clean.where(is_subject).select(DEPT).distinct())
    totals = department_totals(clean.join(department, DEPT, "left_semi"), as_of)
    compared = _with_comparisons(_metric_rows(clean.where(is_subject), as_of), broadcast_if_small(totals), [])
    return compared.select(F.inline("comparisons"))


def peer_comparison_batch(
    clean: DataFrame, requests: DataFrame, as_of: dt.date = S.AS_OF, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """The peer comparison for every request whose ID matches an employee."""
    # The eight metrics travel as an array and are expanded after the join, so a
    # subject asked for again and again is a hot key only of the request side,
    # which the join splits off.
    compared = compare_subjects(clean, requests, as_of)
    joined = join_by_key(requests.select("request_id", S.KEY), compared, S.KEY, "inner", max_broadcast_rows)
    return joined.select("request_id", S.KEY, F.inline("comparisons"))


def pay_outlier_review(clean: DataFrame, factor: float = 5.0, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Employees paid more than ``factor`` times their department's median, or less
    than the median divided by it, each with eight metrics beside their peers'.

    Medians are exact and count the outliers; those not above 0 find nobody.
    Employees without pay or department are never outliers.
    """
    medians = select_medians(clean, DEPT, "Salary").withColumnRenamed("Salary", "median_pay")
    pay, median = F.col("Salary"), F.col("median_pay")
    outliers = (
        _metric_rows(clean, as_of)
        .join(broadcast_if_small(medians.where("median_pay > 0")), DEPT)
        .where((pay > factor * median) | (pay < median / factor))
        .withColumn("pay_ratio", pay / median)
    )
    carry = [S.KEY, DEPT, "pay_ratio"]
    compared = _with_comparisons(outliers, broadcast_if_small(department_totals(clean, as_of)), carry)
    return compared.select(*carry, F.inline("comparisons"))


def resignation_report(employees: DataFrame) -> DataFrame:
    """Headcount, leavers and means of leavers and stayers: in total, by
    department, by age band and by both.

    ``employees`` has the feature columns. A leaver has ``Resigned`` exactly
    ``yes``. A level leaves out employees without a value in its columns. One
    aggregate serves all levels.
    """
    left = F.coalesce(F.col("Resigned") == "yes", F.lit(False))
    means = {
        "satisfaction": "Satisfaction_Score", "promotion_wait": "Promotion_Waiting_Time",
        "overtime_share": "Overtime_Percentage",
    }
    by_department, by_age = F.grouping("Department") == 0, F.grouping("Age_Group") == 0
    level = (
        F.when(by_department & by_age, "department_age_group")
        .when(by_department, "department").when(by_age, "age_group").otherwise("total")
    )
    table = employees.cube("Department", "Age_Group").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("employee_count"),
        F.count_if(left).alias("resigned_count"),
        *(
            F.avg(F.when(left if who == "leaver" else ~left, F.col(column))).alias(f"{who}_{name}")
            for name, column in means.items() for who in ("leaver", "stayer")
        ),
    )
    has_department = F.col("Department").isNotNull() | F.col("level").isin("age_group", "total")
    has_age = F.col("Age_Group").isNotNull() | F.col("level").isin("department", "total")
    share = F.col("resigned_count") / F.col("employee_count")
    return table.where(has_department & has_age & (F.col("employee_count") > 0)).select(
        "level", "Department", "Age_Group", "employee_count", "resigned_count", share.alias("resigned_share"),
        *(f"{who}_{name}" for name in means for who in ("leaver", "stayer")),
    )
