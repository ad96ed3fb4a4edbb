"""Date and time conversions used by the staging models, all built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def day_first_date(text: Column) -> Column:
    """Parse ``D/M/YYYY`` (one- or two-digit day and month) leniently to a date.

    Empty text, any other form (ISO dates, blanks around the value) and impossible dates
    such as 31/02/2019 give NULL instead of failing the job.
    """
    ok = text.rlike(_DAY_FIRST)
    padded = F.concat_ws(
        "/",
        F.lpad(F.regexp_extract(text, _DAY_FIRST, 1), 2, "0"),
        F.lpad(F.regexp_extract(text, _DAY_FIRST, 2), 2, "0"),
        F.regexp_extract(text, _DAY_FIRST, 3),
    )
    return F.when(ok, F.try_to_date(padded, "dd/MM/yyyy"))


def epoch_micros_to_timestamp(micros: Column) -> Column:
    """Epoch microseconds as a zoneless timestamp, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def text_to_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text as a zoneless timestamp; malformed → NULL."""
    return text.try_cast("timestamp_ntz")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (23:59 to 00:01 next day is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")
