import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterkit.operators.identity import (
    COLLISION,
    SAME_PERSON,
    DuplicateKeyError,
    check_unique,
    classify_key_conflicts,
    classify_rows,
    drop_exact_duplicates,
    max_key_suffix,
    raise_unless_unique,
    resolve_keys,
)
from rosterkit.operators.sequence import number_rows

ROWS = "pos long, id string, name string, v double, nulls long"


def resolve(spark, rows, max_suffix):
    df = spark.createDataFrame(rows, ROWS)
    classified = classify_rows(df, "id", "name", "pos", "nulls")
    return {r.pos: r.id for r in resolve_keys(classified, "id", "pos", "EMP", max_suffix).collect()}


def test_exact_duplicates_keep_the_earliest_and_nulls_match(spark):
    df = spark.createDataFrame(
        [(5, "E1", None, 1.0, 0), (2, "E1", None, 1.0, 0), (3, "E1", "A", 1.0, 0)], ROWS
    )
    out = sorted(tuple(r) for r in drop_exact_duplicates(df, ["id", "name", "v"], "pos").collect())
    assert out == [(2, "E1", None, 1.0), (3, "E1", "A", 1.0)]


def test_conflict_kinds(spark):
    df = spark.createDataFrame(
        [
            (1, "E1", "A", 0.0, 0),
            (2, "E1", None, 0.0, 1),
            (3, "E2", None, 0.0, 1),
            (4, "E2", None, 1.0, 1),
            (5, "E3", "A", 0.0, 0),
            (6, "E3", "A", 1.0, 0),
            (7, "E3", "B", 0.0, 0),
            (8, "E4", "A", 0.0, 0),
        ],
        ROWS,
    )
    kinds = {r.id: (r.row_count, r.distinct_names, r.kind) for r in classify_key_conflicts(df, "id", "name", "pos").collect()}
    assert kinds == {"E1": (2, 1, SAME_PERSON), "E2": (2, 0, COLLISION), "E3": (3, 2, COLLISION)}


def test_resolution_rules(spark):
    rows = [
        (10, "EMP5", "A", 1.0, 2),  # same person, less complete
        (11, "EMP5", None, 2.0, 1),  # same person, most complete: kept although later
        (3, "EMP7", None, 1.0, 1),  # names {null, null}: a collision
        (4, "EMP7", None, 2.0, 1),
        (1, "EMP9", "A", 1.0, 0),  # names {A, A, B}: the second A is re-keyed too
        (2, "EMP9", "A", 2.0, 0),
        (20, "EMP9", "B", 3.0, 0),
        (6, "EMP2", "C", 1.0, 0),  # unique key passes
        (30, "EMP8", "D", 1.0, 1),  # tie on completeness: the earliest wins
        (31, "EMP8", "D", 2.0, 1),
    ]
    out = resolve(spark, rows, 9)
    assert out == {
        11: "EMP5",
        3: "EMP7",
        4: "EMP12",
        1: "EMP9",
        2: "EMP10",
        20: "EMP11",
        6: "EMP2",
        30: "EMP8",
    }


def test_max_suffix_reads_only_plain_prefixed_numbers(spark):
    df = spark.createDataFrame(
        [("EMP999",), ("EMP1000",), ("X5000",), ("emp7000",), ("EMP12a",), ("EMP",), ("EMP00123",), (None,)], "id string"
    )
    assert max_key_suffix(df, "id", "EMP").first()["max_suffix"] == 1000
    none = spark.createDataFrame([("TMP5",)], "id string")
    assert max_key_suffix(none, "id", "EMP").first()["max_suffix"] is None


def test_unique_check_counts_and_raises(spark):
    good = spark.createDataFrame([("a",), ("b",)], "id string")
    counts = check_unique(good, "id").first()
    assert tuple(counts) == (2, 2, 0, 0)
    raise_unless_unique(counts, "id")
    bad = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "id string")
    counts = check_unique(bad, "id").first()
    assert tuple(counts) == (5, 2, 1, 2)
    with pytest.raises(DuplicateKeyError, match="occur more than once"):
        raise_unless_unique(counts, "id")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10_000), min_size=0, max_size=60, unique=True), st.integers(1, 6))
def test_numbering_is_gap_free_in_order(spark, positions, parts):
    df = spark.createDataFrame([(p,) for p in positions], "p long").repartition(parts)
    fixed = parts if parts % 2 else None
    got = sorted((r.p, r.n) for r in number_rows(df, ["p"], "n", num_partitions=fixed).collect())
    assert got == [(p, i + 1) for i, p in enumerate(sorted(positions))]


keyed_rows = st.lists(
    st.tuples(st.sampled_from(["EMP1", "EMP2", "EMP3", "EMP1000"]), st.sampled_from(["A", "B", None]), st.integers(0, 2)),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keyed_rows, st.integers(1, 4))
def test_resolved_keys_are_unique_and_new_keys_exceed_the_maximum(spark, rows, parts):
    data = [(i, k, n, float(i), c) for i, (k, n, c) in enumerate(rows)]
    df = spark.createDataFrame(data, ROWS).repartition(parts)
    classified = classify_rows(df, "id", "name", "pos", "nulls")
    out = [r.id for r in resolve_keys(classified, "id", "pos", "EMP", 1000).collect()]
    assert len(out) == len(set(out))
    new = sorted(int(k[3:]) for k in out if int(k[3:]) > 1000)
    assert new == list(range(1001, 1001 + len(new)))


def test_split_join_matches_a_plain_join_with_a_hot_key(spark):
    from rosterkit.operators.joins import join_by_key

    # One key holds most rows; a null key and a key without facts are included.
    keys = ["HOT"] * 40 + [f"K{i}" for i in range(10)] + [None, "NOFACT"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "pos long, k string")
    facts = spark.createDataFrame([("HOT", 1)] + [(f"K{i}", i) for i in range(10)], "k string, f long")
    want = sorted(map(tuple, rows.join(facts, "k", "left").select("pos", "k", "f").collect()), key=str)
    for limit in (1, 3, 100):
        got = join_by_key(rows, facts, "k", "left", max_broadcast_rows=limit).select("pos", "k", "f")
        assert sorted(map(tuple, got.collect()), key=str) == want
    inner = join_by_key(rows, facts, "k", "inner", max_broadcast_rows=2)
    assert inner.count() == 50


def test_resolution_is_the_same_when_the_profile_is_not_broadcast(spark):
    rows = [(i, "EMP1000", f"N{i}", float(i), 0) for i in range(30)] + [
        (100, "EMP5", "A", 1.0, 2),
        (101, "EMP5", "A", 2.0, 1),
        (102, "EMP6", "B", 1.0, 0),
    ]
    df = spark.createDataFrame(rows, ROWS)
    small = classify_rows(df, "id", "name", "pos", "nulls", max_broadcast_rows=1)
    large = classify_rows(df, "id", "name", "pos", "nulls")
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)


def test_packed_and_struct_completeness_paths_agree(spark):
    from rosterkit.operators.identity import key_profile

    rows = [(10, "E1", "A", 1.0, 2), (11, "E1", "A", 2.0, 1), (12, "E1", None, 3.0, 1), (13, "E2", "B", 1.0, 0),
            (14, "E2", "C", 1.0, 0), (15, "E3", "D", 1.0, 0)]
    packed = spark.createDataFrame(rows, ROWS)
    # Negative positions do not fit the packed form, so the struct form is used.
    shifted = spark.createDataFrame([(p - 1000, *rest) for p, *rest in rows], ROWS)
    a = sorted(tuple(r) for r in key_profile(packed, "id", "name", "pos", "nulls").collect())
    b = sorted(tuple(r) for r in key_profile(shifted, "id", "name", "pos", "nulls").collect())
    assert [(k, f + 1000, s, o + 1000, n) for k, f, s, o, n in b] == a
    assert a == [("E1", 10, True, 11, 3), ("E2", 13, False, 13, 2)]


def test_cache_scope_releases_broadcast_tables(spark):
    from rosterkit.operators.joins import broadcast_if_small, cache_scope

    with cache_scope():
        small = broadcast_if_small(spark.range(5))
        assert small.storageLevel.useMemory
    assert not small.storageLevel.useMemory


def test_large_facts_are_computed_once(spark):
    from pyspark.sql import functions as F

    from rosterkit.operators.joins import join_by_key

    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value

    facts = spark.range(50).select(F.col("id").alias("k"), counted("id").alias("f"))
    rows = spark.range(200).select("id", (F.col("id") % 60).alias("k"))
    joined = join_by_key(rows, facts, "k", "left", max_broadcast_rows=5)
    assert joined.where("f = k").count() == 170
    assert computed.value == 50


def test_rows_are_shuffled_once_to_drop_copies_and_decide(spark):
    rows = [(i, "EMP1000", f"N{i % 20}", float(i % 20), 0) for i in range(40)]  # each row has a copy
    rows += [(100 + i, f"EMP{i // 3}", "A" if i % 4 else None, float(i % 2), i % 2) for i in range(60)]
    df, cols = spark.createDataFrame(rows, ROWS), ["id", "name", "v", "nulls"]
    shown = lambda decided: sorted(map(tuple, decided.select("pos", *cols, "action").collect()), key=str)
    want = shown(classify_rows(drop_exact_duplicates(df, cols, "pos"), "id", "name", "pos", "nulls"))
    assert shown(classify_rows(df, "id", "name", "pos", "nulls", copies_by=cols)) == want

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = classify_rows(df, "id", "name", "pos", "nulls", max_broadcast_rows=5, copies_by=cols)
        plan = split._jdf.queryExecution().executedPlan().toString()
        assert shown(split) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The rows of frequent IDs by their value, the others by ID, and the facts of those.
    assert plan.count("Exchange hashpartitioning") == 3
