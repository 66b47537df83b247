"""Local-clock arithmetic that does not depend on the session time zone.

The desks keep a fixed offset from UTC. Dates and times of day are computed
from epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _local_micros(ts: Column, offset_seconds: int) -> Column:
    return F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)


def local_date(ts: Column, offset_seconds: int) -> Column:
    """Local calendar date of a UTC timestamp."""
    m = _local_micros(ts, offset_seconds)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_seconds_of_day(ts: Column, offset_seconds: int) -> Column:
    """Whole seconds since local midnight."""
    m = _local_micros(ts, offset_seconds)
    return F.floor(F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")


def hms_text(secs: Column) -> Column:
    """'HH:mm:ss' text for a count of seconds since midnight."""
    h = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    m = F.lpad((F.pmod(secs, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0")
    s = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return F.concat_ws(":", h, m, s)


def local_time_text(ts: Column, offset_seconds: int) -> Column:
    return hms_text(local_seconds_of_day(ts, offset_seconds))


def local_day_start_utc(ts: Column, offset_seconds: int) -> Column:
    """UTC instant of the local midnight that starts the local day of ``ts``."""
    m = _local_micros(ts, offset_seconds)
    day_start_local = m - F.pmod(m, F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(day_start_local - F.lit(offset_seconds * 1_000_000))


def hour_start(ts: Column) -> Column:
    """The whole UTC hour that ``ts`` lies in."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(3_600_000_000)))


def utc_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' text of a timestamp."""
    return F.concat(local_date(ts, 0).cast("string"), F.lit(" "), local_time_text(ts, 0), F.lit(" UTC"))


def local_text_to_utc(text: Column, offset_seconds: int) -> Column:
    """Parse local 'yyyy-MM-dd HH:mm:ss' text (fixed offset) into a UTC timestamp."""
    sign = "+" if offset_seconds >= 0 else "-"
    a = abs(offset_seconds)
    suffix = f"{sign}{a // 3600:02d}:{(a % 3600) // 60:02d}"
    return F.try_to_timestamp(F.concat(F.trim(text), F.lit(suffix)), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
