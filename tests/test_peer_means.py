"""Peer means beside extreme pay. All records are made up for the test."""

import math

import pytest

from rosterkit.plans import reports
from rosterkit.schema import CLEAN_SCHEMA


def staff(spark, pay, department="it"):
    rows = [{"Employee_ID": f"E{i}", "Department": department, "Salary": p} for i, p in enumerate(pay)]
    return spark.createDataFrame([tuple(r.get(f) for f in CLEAN_SCHEMA.fieldNames()) for r in rows], CLEAN_SCHEMA)


def peer_pay(rows):
    return {r.Employee_ID if "Employee_ID" in r else None: (r.peer_mean, r.peer_count) for r in rows if r.metric == "Salary"}


INF, NAN = float("inf"), float("nan")


@pytest.mark.parametrize("pay, means", [
    ([1e300, 40000.0, 60000.0], [50000.0, 5e299, 5e299]),
    ([INF, 40000.0, 60000.0, None], [50000.0, INF, INF, INF]),
    ([-INF, INF, 1.0], [INF, -INF, NAN]),
    ([NAN, 40000.0, 60000.0], [50000.0, NAN, NAN]),
    ([INF, INF, 1.0], [INF, INF, INF]),
    ([1e300, 1e300, -1e30, 8.0], [3.333333333333333e299, 3.333333333333333e299, 6.666666666666666e299, 6.666666666666666e299]),
    ([1e300], [None]),
])
def test_peers_of_extreme_earners_keep_their_mean(spark, pay, means):
    clean = staff(spark, pay)
    requests = spark.createDataFrame([(i, f"E{i}") for i in range(len(pay))], "request_id long, Employee_ID string")
    found = peer_pay(reports.peer_comparison_batch(clean, requests).collect())
    for i, mean in enumerate(means):
        got = found[f"E{i}"][0]
        assert got == mean or (got is not None and math.isnan(got) and math.isnan(mean)) or got == pytest.approx(mean, rel=1e-12)
    alone = peer_pay(reports.peer_comparison(clean, "E0").collect())
    assert repr(alone[None]) == repr(found["E0"])


def test_the_pay_review_shows_sound_peer_means(spark):
    review = reports.pay_outlier_review(staff(spark, [1e300, 40000.0, 60000.0, 50000.0])).collect()
    assert peer_pay(review) == {"E0": (50000.0, 3)}
