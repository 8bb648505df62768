"""Keep the cleaned table and the department summary current as raw export
files keep arriving.

Rows may arrive in any order and in any batches, and late rows count like all others:
there is no watermark. After each batch the published table equals what the batch job
makes of all rows so far. :class:`~rosterkit.streaming.state.CleaningState` remembers
enough to clean again only what the batch changes; the published table is then written
from what is already clean.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterkit import schema as S
from rosterkit.operators.identity import check_unique, raise_unless_unique
from rosterkit.operators.joins import cache_scope
from rosterkit.operators.partitioning import spread_narrow_input
from rosterkit.plans import cleaning, reports
from rosterkit.session import output_root
from rosterkit.sources.csv_io import read_table, write_table
from rosterkit.sources.raw_export import mark_raw_missing
from rosterkit.streaming.state import BUCKETS, CleaningState


def start_clean_stream(
    spark: SparkSession,
    source_path: str,
    state_path: str,
    out_path: str,
    checkpoint_location: str,
    summary_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the stream: after each micro-batch of raw files, publish the cleaned table
    at ``out_path`` and the department summary at ``summary_path``.

    ``state_path`` and ``checkpoint_location`` belong to one source and one query. With
    them, a stopped query goes on where it was."""
    reader = spark.readStream.schema(S.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_path)
    state = CleaningState(spark, state_path, buckets)

    def process(batch: DataFrame, batch_id: int) -> None:
        with cache_scope():
            rows = spread_narrow_input(batch, S.ORDER)
            # A batch that needs no spreading is large enough to be written as it lies.
            state.add(cleaning.standardize_raw(mark_raw_missing(rows)), batch_id, deal=rows is not batch)
            cleaned = state.cleaned(batch_id)
            raise_unless_unique(check_unique(cleaned, S.KEY).first(), S.KEY)
            write_table(cleaned, out_path)
        if summary_path is not None:
            write_table(reports.department_summary(cleaning.read_cleaned(spark, out_path)), summary_path)

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def single_file_source(path: str) -> str:
    """A pattern that a file stream can watch for one named file."""
    parent, name = posixpath.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def _run_to_end(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Run a stream of its own, by source and name, over all files that are new to it."""
    root = f"{output_root(spark, tables_dir)}/{name}"
    source = single_file_source(f"{tables_dir.rstrip('/')}/staff_raw.parquet")
    out, summary = root + "/staff_clean", root + "/department_summary"
    start_clean_stream(spark, source, root + "/state", out, root + "/checkpoint", summary).awaitTermination()
    return out, summary


def stream_cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning stream over every raw file present and return the
    cleaned table it published."""
    out, _ = _run_to_end(spark, tables_dir, "cleaning_stream")
    return read_table(spark, out, S.CLEAN_SCHEMA)


def stream_department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over every raw file present and return the department
    summary it published."""
    _, summary = _run_to_end(spark, tables_dir, "summary_stream")
    return read_table(spark, summary, reports.department_summary(spark.createDataFrame([], S.CLEAN_SCHEMA)).schema)
