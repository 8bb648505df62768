"""Column expressions over dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.text import strip_edges

DAYS_PER_YEAR = 365.25
_MICROS_PER_DAY = 86_400_000_000


def _iso_shape(fmt: str) -> str | None:
    """A regular expression for the digit layout of simple numeric formats."""
    if fmt == "yyyy-MM-dd":
        return "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    return None


def parse_date_strict(col: Column, fmt: str = "yyyy-MM-dd", name: str = "date") -> Column:
    """Parse edge-stripped text into a date, failing the query on bad text.

    Null stays null. Present text that is not a valid date of ``fmt`` raises,
    whatever the session's ANSI setting, so a bad export never publishes.
    """
    text = strip_edges(col)
    shape = _iso_shape(fmt)
    if shape is None:
        parsed = F.try_to_date(text, fmt)
        valid = parsed.isNotNull()
    else:
        # For text of exactly this digit layout the plain cast is the same
        # calendar check as the pattern, and cheaper.
        parsed = text.try_cast("date")
        valid = text.rlike(shape) & parsed.isNotNull()
    message = F.concat(F.lit(f"invalid {name} text (expected {fmt}): "), text)
    return F.when(valid, parsed).when(col.isNull(), F.lit(None).cast("date")).otherwise(
        F.raise_error(message).cast("date")
    )


def elapsed_years(col: Column, as_of: dt.date) -> Column:
    """Whole years from ``col`` to ``as_of``: floor(days / 365.25) as bigint.

    Null gives null; a date after ``as_of`` gives a negative value.
    """
    return F.floor(F.datediff(F.lit(as_of), col) / F.lit(DAYS_PER_YEAR)).cast("bigint")


def mean_date_ntz(col: Column) -> Column:
    """Aggregate: mean of dates, each at its midnight, as a TIMESTAMP_NTZ.

    Days are summed exactly as integers; the mean is truncated to the
    microsecond. Null when there are no dates.
    """
    days = F.unix_date(col).cast("bigint")
    count = F.count(days).cast("decimal(38,0)")
    total_micros = F.sum(days).cast("decimal(38,0)") * F.lit(_MICROS_PER_DAY).cast("decimal(38,0)")
    # Exact floor division: subtract the remainder so the quotient is whole.
    micros = ((total_micros - F.pmod(total_micros, count)) / count).cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.when(F.count(days) > 0, epoch + F.make_dt_interval(secs=seconds))
