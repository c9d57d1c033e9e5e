"""Zero-padded text parts of a zoneless timestamp.

Parts come from the timestamp's string form, ``yyyy-MM-dd HH:mm:ss``, so they
are the logged clock time with no zone shift and stay zero-padded text, as the
warehouse stores them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, 1-based start, length) within "yyyy-MM-dd HH:mm:ss".
TIME_PARTS = [
    ("daystr", 1, 10),
    ("timestr", 12, 8),
    ("year", 1, 4),
    ("month", 6, 2),
    ("day", 9, 2),
    ("hour", 12, 2),
    ("min", 15, 2),
]


def clock_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a TIMESTAMP_NTZ value."""
    return F.substring(ts.cast("string"), 1, 19)


def time_parts(ts: Column, names: list[str] | None = None) -> dict[str, Column]:
    text = clock_text(ts)
    wanted = names or [n for n, _, _ in TIME_PARTS]
    return {n: F.substring(text, start, length) for n, start, length in TIME_PARTS if n in wanted}


def day_of(ts: Column) -> Column:
    """The date ``yyyy-MM-dd`` of a timestamp, as text."""
    return F.substring(ts.cast("string"), 1, 10)


def hour_of(ts: Column) -> Column:
    """The start of a timestamp's hour by its own clock, as TIMESTAMP_NTZ."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def with_time_parts(df, ts_col: str = "ts", names: list[str] | None = None):
    """Add ``daystr, timestr, year, month, day, hour, min`` (or a subset)."""
    return df.withColumns(time_parts(F.col(ts_col), names))
