"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space separates words; everything else belongs to them.
SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]+"
EDGES = " \t\n\x0b\f\r"


def as_row(df: DataFrame, carry: Sequence[str] | None = None) -> Column:
    """The ``carry`` columns (all by default) as one struct named ``row``, so
    that an operator's own columns can't clash with them."""
    return F.struct(*(df[f"`{c}`"].alias(c) for c in carry or df.columns)).alias("row")


def unused(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores in front until no column in ``taken`` has it."""
    taken = {c.lower() for c in taken}
    while name.lower() in taken:
        name = "_" + name
    return name


def word_count(text: Column) -> Column:
    """Number of words in a text; none in null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def null_safe_key(column: Column) -> Column:
    """Text that is equal exactly where ``column`` is, null included."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


BATCH_ROWS = 1000


def limit_batches(spark: SparkSession) -> None:
    """Send documents to Python workers ``BATCH_ROWS`` at a time.

    Spark's default of 10,000 rows suits numbers; as many documents can take
    hundreds of megabytes. A smaller setting of the session stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))
