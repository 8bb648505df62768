"""Reading employee tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.functions import nan_to_null, null_if_token
from rosterkit.operators.joins import broadcast_if_small
from rosterkit.schema import (
    CLEAN_SCHEMA,
    MISSING_TOKENS,
    PEER_REQUEST_SCHEMA,
    RAW_RECORD_SCHEMA,
    RAW_SCHEMA,
    RECORD_COLUMNS,
)


def mark_missing(
    df: DataFrame,
    text_cols: Iterable[str],
    double_cols: Iterable[str],
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """Turn missing-value tokens (whole text values) and NaN into null.

    Nothing else changes: no trimming, case change or parsing, so `` NA``
    with a space stays text.
    """
    tokens = list(tokens)
    exprs = {c: null_if_token(F.col(c), tokens) for c in text_cols}
    exprs.update({c: nan_to_null(F.col(c)) for c in double_cols})
    return df.withColumns(exprs)


def _typed_columns(schema: T.StructType, kind: type) -> list[str]:
    return [f.name for f in schema.fields if f.name in RECORD_COLUMNS and isinstance(f.dataType, kind)]


def mark_raw_missing(df: DataFrame) -> DataFrame:
    """Missing tokens and NaN as null in the record columns of raw rows."""
    return mark_missing(
        df,
        _typed_columns(RAW_SCHEMA, T.StringType),
        _typed_columns(RAW_SCHEMA, T.DoubleType),
    )


def read_raw_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw export with its declared schema, missing tokens and NaN as null.

    Every row is kept, copies included; ``line_no`` carries the feed order that
    every later "first" refers to.
    """
    return mark_raw_missing(spark.read.schema(RAW_SCHEMA).format(fmt).load(path))


def read_raw_csv(
    spark: SparkSession, path: str, order_col: str = "line_no", line_breaks: bool = False
) -> DataFrame:
    """A headed CSV export of the 19 record columns, with its file order.

    Quoted commas and padding survive; an empty field is null. Every field is
    read as text and numbers are cast afterwards, so a bad number becomes null
    instead of failing the read. ``order_col`` orders rows as they stand in
    the files: by file, by split and by position within the split.

    Columns are found by their names in the header. A missing record column, a
    file with another header and a row with more or fewer fields fail the job.
    Set ``line_breaks`` if quoted values can hold line breaks; each file is then
    read by one task.
    """
    options = {
        "header": "true", "escape": '"', "mode": "FAILFAST", "enforceSchema": "false", "columnPruning": "false",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": str(line_breaks).lower(),
    }
    header = spark.read.options(**options).csv(path).columns
    missing = [c for c in RECORD_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"the CSV export has no column {', '.join(missing)}")
    df = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).options(**options).csv(path)
    tokens = list(MISSING_TOKENS)
    casts = {}
    for f in RAW_RECORD_SCHEMA.fields:
        marked = null_if_token(F.col(f.name), tokens)
        if isinstance(f.dataType, T.StringType):
            casts[f.name] = marked
        elif isinstance(f.dataType, T.DoubleType):
            casts[f.name] = nan_to_null(marked.try_cast("double"))
        else:
            casts[f.name] = marked.try_cast("double").try_cast(f.dataType)
    return source_order(df.withColumns(casts), order_col).select(order_col, *RECORD_COLUMNS)


def source_order(df: DataFrame, out: str) -> DataFrame:
    """``out``: each row's place in its input files, as (file, split start,
    position in the split); ordering by it follows the files' own order.

    Must be applied directly on a file scan, before any shuffle."""
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.withColumn(out, order)


def number_source_order(df: DataFrame, order_col: str) -> DataFrame:
    """The places of :func:`source_order` as numbers that sort the same and need no file
    names. ``df`` is read at once to find its splits, and again by whoever uses the
    result, so it should be staged."""
    place = F.col(order_col)
    split = F.struct(place["file"].alias("file"), place["block"].alias("block"))
    # One row per split of a file, so the global window is over a small table.
    splits = df.select(split.alias("__split")).distinct()
    splits = splits.withColumn("__rank", F.row_number().over(Window.orderBy("__split")).cast("bigint"))
    splits = broadcast_if_small(splits)
    row = place["row"].bitwiseAND(F.lit((1 << 33) - 1))  # the row's index in its partition
    numbered = df.withColumn("__split", split).join(splits, "__split")
    return numbered.withColumn(order_col, F.shiftleft("__rank", 33) + row).select(*df.columns)


def read_staff_clean(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned employee table with its declared schema."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def read_peer_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests for employee-against-peers comparisons."""
    return spark.read.schema(PEER_REQUEST_SCHEMA).parquet(path)
