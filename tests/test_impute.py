import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterkit.operators.impute import group_medians, impute_group_median

SCHEMA = "g string, x double, y double"


def test_even_count_averages_the_middle_pair(spark):
    df = spark.createDataFrame([("a", 2.0, 1.0), ("a", 3.0, None), ("b", 1.0, None)], SCHEMA)
    meds = {r.g: (r.x, r.y) for r in group_medians(df, "g", ["x", "y"]).collect()}
    assert meds == {"a": (2.5, 1.0), "b": (1.0, None)}


def test_fill_keeps_present_values_and_null_groups(spark):
    df = spark.createDataFrame(
        [
            ("a", 1.0, None),
            ("a", None, None),
            ("a", 5.0, 7.0),
            ("b", None, None),
            (None, None, 4.0),
            (None, 10.0, None),
        ],
        SCHEMA,
    )
    out = impute_group_median(df, "g", ["x", "y"]).collect()
    rows = sorted((r.g or "", r.x if r.x is not None else -1, r.y if r.y is not None else -1) for r in out)
    assert rows == sorted(
        [
            ("a", 1.0, 7.0),
            ("a", 3.0, 7.0),
            ("a", 5.0, 7.0),
            ("b", -1, -1),
            ("", -1, 4.0),
            ("", 10.0, -1),
        ]
    )


values = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 60).map(lambda v: v / 2))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.integers(1, 5))
def test_medians_match_a_brute_force_and_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(g, v, None) for g, v in rows], SCHEMA).repartition(parts)
    got = {r.g: r.x for r in group_medians(df, "g", ["x"]).collect()}
    groups = {g for g, _ in rows}
    want = {}
    for g in groups:
        present = [v for h, v in rows if h == g and v is not None]
        want[g] = statistics.median(present) if present else None
    assert {g: v for g, v in got.items() if v is not None} == {g: v for g, v in want.items() if v is not None}
    assert all(got.get(g) is None for g, v in want.items() if v is None)
