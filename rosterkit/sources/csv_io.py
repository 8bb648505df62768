"""Writing and reading employee tables as Parquet or headed CSV folders.

The CSV options make a folder read back to exactly the rows written: padding
and tabs are not trimmed, quotes are doubled, null is an empty field and empty
text a quoted empty field, values may span lines, and dates are ISO.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterkit.sources.versions import current_version, new_version

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On reading, an unquoted empty field comes back as ``nullValue`` and a quoted
# empty field as ``emptyValue``. A value that cannot occur in the data marks the
# unquoted case so that only it becomes null and "" stays empty text.
_UNQUOTED_EMPTY = "\u0000no value in this field\u0000"
CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=_UNQUOTED_EMPTY, emptyValue="")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Publish ``df`` at ``path`` in place of earlier output, which stays readable until
    the new table is complete (see :mod:`rosterkit.sources.versions`)."""
    with new_version(df.sparkSession, path) as folder:
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(folder)
        else:
            writer.format(fmt).save(folder)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` with a declared schema. A plain
    folder of files, as other tools write it, is read as it is."""
    path = current_version(spark, path) or path
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).format(fmt).load(path)
