"""Zone-free time handling.

Event times are floating local time (``timestamp_ntz``). Nothing here goes through the session time
zone, so results do not change with ``spark.sql.session.timeZone`` or across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: a date, optionally followed by 'T' or a space and hh:mm:ss with an optional
# fraction, then an optional trailing 'Z' or numeric offset, which is dropped without shifting the time.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def parse_timestamp(text: Column) -> Column:
    """Text to ``timestamp_ntz``; NULL for anything outside the accepted grammar or an impossible date."""
    return F.regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def wall_minute(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 on the wall clock (floor), as a long."""
    days = F.unix_date(F.to_date(ts)).cast("long")
    return days * 1440 + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 10:00:59 to 10:01:00 is 1.

    NULL if either side is NULL; negative when ``end`` is before ``start``.
    """
    return wall_minute(end) - wall_minute(start)


def is_overdue(closed: Column, due: Column) -> Column:
    """1 if both times exist and ``closed`` is after ``due``, else 0 (an open item is never overdue)."""
    return F.when(closed.isNotNull() & due.isNotNull() & (closed > due), F.lit(1)).otherwise(F.lit(0))


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock, as a long (zone-free)."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, rounded down (negative if ``end`` is earlier)."""
    return F.floor((wall_micros(end) - wall_micros(start)) / F.lit(60_000_000)).cast("long")
