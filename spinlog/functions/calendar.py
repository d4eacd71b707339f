"""Calendar keys derived from epoch seconds, in UTC whatever the session time zone.

Day and hour come from integer arithmetic on the epoch, so results never
depend on ``spark.sql.session.timeZone``. Formatting is applied to dates,
which Spark formats without a time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))


def utc_hour(epoch: str | Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.floor(F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def clock_hour(epoch: str | Column) -> Column:
    """UTC hour numbered 1-24, with 00:00-00:59 as 24 (the ``k`` pattern letter)."""
    h = utc_hour(epoch)
    return F.when(h == 0, F.lit(24)).otherwise(h)


def month_label(day: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def day_label(day: str | Column) -> Column:
    """'yyyy-MM-dd' of a date."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def hour_label(epoch: str | Column, sep: str = "-") -> Column:
    """'yyyy-MM-dd<sep>HH' of the UTC time of epoch seconds."""
    return F.concat(day_label(utc_day(epoch)), F.lit(sep),
                    F.lpad(utc_hour(epoch).cast("string"), 2, "0"))


def weekday_name(day: str | Column) -> Column:
    """English full weekday name of a date ('Monday' ... 'Sunday')."""
    return F.date_format(_col(day), "EEEE")


def week_start(day: str | Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _col(day)
    return F.date_sub(d, F.weekday(d))


def hour_start(epoch: str | Column) -> Column:
    """Timestamp of epoch seconds truncated to the hour (hours are whole in UTC)."""
    e = _col(epoch).cast("long")
    return F.timestamp_seconds(e - F.pmod(e, F.lit(SECONDS_PER_HOUR)))


def timestamp_of(epoch: str | Column) -> Column:
    return F.timestamp_seconds(_col(epoch).cast("long"))
