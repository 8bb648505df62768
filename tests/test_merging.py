"""Merging an export into a published table, tracing lines and replacing tables. All
records are made up for the tests."""

import os

import pytest
from conftest import raw_rows

from rosterkit.operators import sequence
from rosterkit.operators.identity import DuplicateKeyError
from rosterkit.plans import cleaning, merging
from rosterkit.schema import CLEAN_SCHEMA
from rosterkit.session import stage
from rosterkit.sources.csv_io import read_table, write_table
from rosterkit.sources.raw_export import mark_raw_missing
from rosterkit.sources.versions import ConcurrentWriteError, current_version, new_version, version_number

FIRST = [
    {"Employee_ID": "EMP1", "Name": "Ada"},
    {"Employee_ID": "EMP2", "Name": "Bo", "Age": None},
    {"Employee_ID": "EMP2", "Name": "Cy"},  # another person under a taken ID: becomes EMP3
]


def publish(spark, path, rows=FIRST):
    return cleaning.clean_to_path(spark, mark_raw_missing(raw_rows(spark, rows)), path)


def ids(table):
    return {r.Employee_ID: (r.Name, r.Age) for r in table.collect()}


def test_published_ids_stay_and_new_people_get_new_ones(spark, scratch):
    path = f"{scratch}/staff"
    assert ids(publish(spark, path)) == {"EMP1": ("Ada", 30.0), "EMP2": ("Bo", None), "EMP3": ("Cy", 30.0)}
    new = [
        {"line_no": 50, "Employee_ID": "EMP1", "Name": "Ada"},  # known
        {"line_no": 51, "Employee_ID": "EMP2", "Name": "Cy"},  # known under the ID it was given
        {"line_no": 52, "Employee_ID": "EMP2", "Name": "Bo"},  # the same person, more complete: replaces the row
        {"line_no": 53, "Employee_ID": "EMP9", "Name": "Di"},  # new
        {"line_no": 55, "Employee_ID": "EMP1", "Name": "Ed"},  # new people under taken IDs, numbered by line
        {"line_no": 54, "Employee_ID": "EMP3", "Name": "Fay"},
        {"line_no": 54, "Employee_ID": "EMP3", "Name": "Fay"},  # delivered twice
    ]
    merged = merging.merge_new_export(spark, path, mark_raw_missing(raw_rows(spark, new)))
    assert ids(merged) == {
        "EMP1": ("Ada", 30.0), "EMP2": ("Bo", 30.0), "EMP3": ("Cy", 30.0),
        "EMP9": ("Di", 30.0), "EMP10": ("Fay", 30.0), "EMP11": ("Ed", 30.0),
    }
    # The same export again, or an empty one, changes nothing.
    again = merging.merge_new_export(spark, path, mark_raw_missing(raw_rows(spark, new)))
    assert ids(again) == ids(merging.merge_new_export(spark, path, mark_raw_missing(raw_rows(spark, new).limit(0))))
    assert len(ids(again)) == 6


def test_known_rows_are_those_equal_to_any_published_row(spark):
    schema = "line_no long, id string, x string, y string, v double"
    published = spark.createDataFrame([(0, "A", "a", None, 0.0), (0, "B", None, None, None), (0, "C", "c", "c", 1.0)], schema)
    new = [
        (1, "A", "a", None, -0.0),  # equal, null and zero included
        (2, "A", None, "a", 0.0),  # the null stands elsewhere
        (3, "A", None, None, None),  # equal to the row of another ID
        (3, "A", None, None, None),
        (4, "D", "c", "c", 1.0),  # its ID isn't published
        (5, None, "c", "c", 1.0),
        (6, "C", "c", "c", None),
    ]
    new = spark.createDataFrame(new, schema)
    shared = spark.createDataFrame([("A",), ("C",)], "id string")
    for keys in (None, shared):
        known = merging.known_rows(published, new, "id", "line_no", ["x", "y", "v"], keys)
        assert {r.line_no for r in known.collect()} == {1, 3}


def test_only_rows_that_share_an_id_with_new_ones_are_decided_on(spark, scratch, monkeypatch):
    staged = {}

    def counted(df, label):
        table = stage(df, label)
        staged[label] = table.count()
        return table

    monkeypatch.setattr(merging, "stage", counted)
    path = f"{scratch}/staff"
    publish(spark, path, [{"Employee_ID": f"EMP{i}", "Name": f"Ada {i}"} for i in range(1, 21)])
    new = [{"Employee_ID": "EMP3", "Name": "Bo"}, {"Employee_ID": "EMP30", "Name": "Cy"}]
    merged = ids(merging.merge_new_export(spark, path, mark_raw_missing(raw_rows(spark, new))))
    assert len(merged) == 22 and merged["EMP31"] == ("Bo", 30.0)
    assert staged["merged-rows"] == 3


def test_a_failed_merge_leaves_the_published_table(spark, scratch):
    path = f"{scratch}/staff"
    before = ids(publish(spark, path))
    for bad, error in (({"Hire_Date": "soon"}, Exception), ({"Employee_ID": None}, DuplicateKeyError)):
        new = mark_raw_missing(raw_rows(spark, [{"Employee_ID": "EMP7", "Name": "Gil"}, {"Name": "Hu", **bad}]))
        with pytest.raises(error):
            merging.merge_new_export(spark, path, new)
        assert ids(cleaning.read_cleaned(spark, path)) == before


def test_every_line_leads_to_a_cleaned_record(spark):
    rows = [
        {"line_no": 1, "Employee_ID": " EMP1", "Name": "Ada", "Age": None},
        {"line_no": 2, "Employee_ID": "EMP1", "Name": "Ada"},
        {"line_no": 3, "Employee_ID": "EMP1", "Name": "Ada", "Age": None},  # a copy of line 1
        {"line_no": 4, "Employee_ID": "EMP5", "Name": "Bo"},
        {"line_no": 5, "Employee_ID": "EMP5", "Name": "Cy"},
        {"line_no": 6, "Employee_ID": "EMP5", "Name": "Cy", "Department": "FIN "},  # a copy of line 5
        {"line_no": 6, "Employee_ID": "EMP5", "Name": "Cy", "Department": "FIN "},
    ]
    traced = merging.trace_raw_rows(mark_raw_missing(raw_rows(spark, rows)))
    assert sorted(map(tuple, traced.collect())) == [
        (1, "EMP1", "reentry", 2, "EMP1"), (2, "EMP1", "kept", 2, "EMP1"), (3, "EMP1", "copy", 2, "EMP1"),
        (4, "EMP5", "kept", 4, "EMP5"), (5, "EMP5", "rekeyed", 5, "EMP6"), (6, "EMP5", "copy", 5, "EMP6"),
    ]
    assert merging.trace_raw_rows(mark_raw_missing(raw_rows(spark, rows[:1]).limit(0))).count() == 0


def test_equal_rows_have_a_fingerprint_in_common(spark):
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("a", "a", 0.0), ("a", None, None)]
    table = spark.createDataFrame(rows, "x string, y string, v double")
    found = [tuple(r) for r in table.select(*merging.fingerprint(["x", "y", "v"])).collect()]
    assert found[0] == found[1]
    assert len({h for pair in found for h in pair}) == 8


def test_tracing_shuffles_no_whole_rows_to_find_copied_lines(spark):
    rows = [{"line_no": i, "Employee_ID": f"EMP{i // 2}"} for i in range(8)]
    traced = merging.trace_raw_rows(mark_raw_missing(raw_rows(spark, rows)))
    plan = traced._jdf.queryExecution().optimizedPlan().toString()
    read = [line for line in plan.splitlines() if "Relation" in line]
    assert traced.count() == 8
    assert len(read) >= 3 and sum("Job_Title" in line for line in read) <= 1


def test_tracing_numbers_new_ids_once_and_hashes_only_removed_lines(spark, monkeypatch):
    staged = {}

    def counted(df, label):
        table = stage(df, label)
        staged.setdefault(label, []).append(table.count())
        return table

    monkeypatch.setattr(merging, "stage", counted)
    monkeypatch.setattr(sequence, "stage", counted)
    rows = [
        {"line_no": 1, "Name": "Ada", "Job_Title": None},
        {"line_no": 2, "Name": None, "Job_Title": None},
        {"line_no": 3, "Name": None, "Job_Title": None},  # a copy, nulls included
        {"line_no": 4, "Name": "Bo"},
        {"line_no": 5, "Employee_ID": "EMP7", "Name": None},
    ]
    traced = merging.trace_raw_rows(mark_raw_missing(raw_rows(spark, rows)))
    assert sorted(map(tuple, traced.collect())) == [
        (1, "EMP1001", "kept", 1, "EMP1001"), (2, "EMP1001", "rekeyed", 2, "EMP1002"),
        (3, "EMP1001", "copy", 2, "EMP1002"), (4, "EMP1001", "rekeyed", 4, "EMP1003"), (5, "EMP7", "kept", 5, "EMP7"),
    ]
    assert staged == {"numbered": [2], "new-ids": [2], "removed-lines": [1], "copied-lines": [1]}


def test_a_write_that_fails_midway_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    write_table(spark.range(3), path)
    held = spark.read.parquet(current_version(spark, path))
    with pytest.raises(RuntimeError), new_version(spark, path) as folder:
        spark.range(9).write.mode("overwrite").parquet(folder)
        raise RuntimeError("the job stops before the table is complete")
    assert read_table(spark, path, held.schema).count() == 3
    # A table can be replaced by what is computed from it, and held readers go on.
    write_table(held.where("id > 0"), path)
    assert (read_table(spark, path, held.schema).count(), held.count(), version_number(spark, path)) == (2, 3, 2)
    assert sorted(f for f in os.listdir(path) if not f.startswith(".")) == ["_a", "_b", "_current"]


def test_two_jobs_cannot_publish_over_each_other(spark, scratch):
    path = f"{scratch}/table"
    with pytest.raises(ConcurrentWriteError), new_version(spark, path):
        write_table(spark.range(2), path)
    assert read_table(spark, path, spark.range(0).schema).count() == 2


def test_a_plain_folder_is_read_as_it_is(spark, scratch):
    publish(spark, f"{scratch}/staff").write.parquet(f"{scratch}/plain")
    assert read_table(spark, f"{scratch}/plain", CLEAN_SCHEMA).count() == 3
