import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import raw_rows

from rosterkit.plans import cleaning, reports
from rosterkit.schema import CLEAN_SCHEMA
from rosterkit.sources.csv_io import read_table
from rosterkit.sources.raw_export import mark_raw_missing
from rosterkit.streaming import clean_stream
from rosterkit.streaming.clean_stream import start_clean_stream
from rosterkit.streaming.state import CleaningState

T0 = dt.datetime(2026, 3, 1)

# Rows of a made-up export: copies, a re-entered person, two people sharing
# an ID, a placeholder ID and a late row whose export time runs backwards.
OVERRIDES = [
    {"line_no": 10, "Employee_ID": "EMP1001", "Name": "Ada Lane", "exported_at": T0},
    {"line_no": 11, "Employee_ID": "EMP1002", "Name": "Bo Chen", "Department": "Ops", "exported_at": T0},
    {"line_no": 12, "Employee_ID": "EMP1002", "Name": "Cy Diaz", "Department": "IT", "exported_at": T0},
    {"line_no": 13, "Employee_ID": "EMP1000", "Name": "Di Egan", "source": "legacy", "exported_at": T0},
    {"line_no": 14, "Employee_ID": "EMP1000", "Name": "Ed Fox", "source": "legacy", "Performance_Score": None},
    {"line_no": 15, "Employee_ID": "EMP1003", "Name": "Fay Gray", "Working_Hours": None, "exported_at": T0},
    {"line_no": 16, "Employee_ID": "EMP1003", "Name": "Fay Gray", "Hire_Date": None, "exported_at": T0},
    {"line_no": 11, "Employee_ID": "EMP1002", "Name": "Bo Chen", "Department": "Ops", "exported_at": T0},
    {"line_no": 3, "Employee_ID": "EMP1002", "Name": "Al Late", "exported_at": T0 - dt.timedelta(days=50)},
]


def _write_file(spark, path, rows):
    pdf = raw_rows(spark, rows).toPandas()
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)


def _batch_result(spark):
    raw = mark_raw_missing(raw_rows(spark, OVERRIDES))
    run = cleaning.CleaningRun(raw)
    return sorted(map(tuple, run.resolved().drop("line_no").collect()))


def test_stream_restarts_without_losing_or_repeating_rows(spark, scratch):
    source, state = f"{scratch}/incoming", f"{scratch}/state"
    out, summary, ck = f"{scratch}/clean", f"{scratch}/summary", f"{scratch}/checkpoint"
    import os

    os.makedirs(source)
    _write_file(spark, f"{source}/b0.parquet", OVERRIDES[:3])
    _write_file(spark, f"{source}/b1.parquet", OVERRIDES[3:6])
    first = start_clean_stream(spark, source, state, out, ck, summary_path=summary, max_files_per_trigger=1)
    first.awaitTermination()
    assert CleaningState(spark, state).rows(1).count() == 6

    # More rows arrive after the stop, including copies and the late row.
    _write_file(spark, f"{source}/b2.parquet", OVERRIDES[6:])
    second = start_clean_stream(spark, source, state, out, ck, summary_path=summary, max_files_per_trigger=1)
    second.awaitTermination()

    assert CleaningState(spark, state).rows(2).count() == len(OVERRIDES)
    streamed = sorted(map(tuple, read_table(spark, out, CLEAN_SCHEMA).collect()))
    assert streamed == _batch_result(spark)
    ids = [r[0] for r in streamed]
    assert len(ids) == len(set(ids))
    # The late row has the smallest line_no, so it keeps EMP1002.
    assert ("EMP1002", "Al Late") in {(r[0], r[1]) for r in streamed}

    want_summary = reports.department_summary(read_table(spark, out, CLEAN_SCHEMA))
    got = sorted(map(tuple, read_table(spark, summary, want_summary.schema).collect()))
    assert got == sorted(map(tuple, want_summary.collect()))


def _standardized(spark, rows):
    return cleaning.standardize_raw(mark_raw_missing(raw_rows(spark, rows)))


def test_the_table_equals_the_batch_job_after_each_batch(spark, scratch):
    state = CleaningState(spark, f"{scratch}/state", buckets=4)
    batches = [OVERRIDES[6:], [], OVERRIDES[:6]]
    for number, batch in enumerate(batches):
        state.add(_standardized(spark, [*batch, {"line_no": -1}]).where("line_no >= 0"), number)
        rows = [r for b in batches[: number + 1] for r in b]
        want = cleaning.CleaningRun(mark_raw_missing(raw_rows(spark, [*rows, {"line_no": -1}])).where("line_no >= 0"))
        assert sorted(map(tuple, state.cleaned(number).collect()), key=str) == sorted(
            map(tuple, want.resolved().drop("line_no").collect()), key=str
        )
    # A batch that is replayed, as after a crash, changes nothing.
    before = sorted(map(tuple, state.cleaned(2).collect()), key=str)
    state.add(_standardized(spark, batches[2]), 2)
    assert sorted(map(tuple, state.cleaned(2).collect()), key=str) == before


def test_a_batch_written_as_it_lies_gives_the_same_table(spark, scratch):
    tables = []
    for deal in (True, False):
        state = CleaningState(spark, f"{scratch}/{deal}", buckets=4)
        for number, batch in enumerate((OVERRIDES[:5], OVERRIDES[5:])):
            state.add(_standardized(spark, batch), number, deal=deal)
        tables.append(sorted(map(tuple, state.cleaned(1).collect()), key=str))
    assert tables[0] == tables[1]


def test_only_touched_employees_are_cleaned_again(spark, scratch):
    state = CleaningState(spark, f"{scratch}/state")
    hours = [30.0, 40.0, 40.0, 40.0, 50.0]
    rows = [{"line_no": i, "Employee_ID": f"EMP{i}", "Working_Hours": hours[i % 5]} for i in range(100)]
    rows += [{"line_no": 100, "Employee_ID": "EMP100", "Working_Hours": None}]
    state.add(_standardized(spark, rows), 0)
    assert state.cleaned_again == 101
    state.add(_standardized(spark, [{"line_no": 200, "Employee_ID": "EMP7", "Working_Hours": 40.0, "Age": 31.0}]), 1)
    assert state.cleaned_again == 2  # the median is the same, so the gap of EMP100 stays filled
    more = [{"line_no": 300 + i, "Employee_ID": f"EMP{300 + i}", "Working_Hours": 60.0} for i in range(200)]
    state.add(_standardized(spark, more), 2)
    assert state.cleaned_again == 201  # all new ones, and the one with the gap
    assert {r.Employee_ID: r.Working_Hours for r in state.cleaned(2).collect()}["EMP100"] == 60.0


def test_streams_of_several_sources_and_queries_stay_apart(spark, scratch):
    import os

    spark.conf.set("rosterkit.output.dir", f"{scratch}/out")
    try:
        for name, rows in (("one", OVERRIDES[:4]), ("two", OVERRIDES[4:7])):
            os.makedirs(f"{scratch}/{name}")
            _write_file(spark, f"{scratch}/{name}/staff_raw.parquet", rows)
        assert clean_stream.stream_cleaned_table(spark, f"{scratch}/one").count() == 4
        summary = clean_stream.stream_department_summary(spark, f"{scratch}/one")
        assert summary.agg({"employee_count": "sum"}).first()[0] == 4
        two = {r.Name for r in clean_stream.stream_cleaned_table(spark, f"{scratch}/two").collect()}
        assert two == {"Ed Fox", "Fay Gray"}
    finally:
        spark.conf.unset("rosterkit.output.dir")
