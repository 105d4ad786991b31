"""Time keys and labels used by reports and replay.

Calendar expressions follow the session time zone; the jobs in
``loam.plans`` run with the session zone set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loam.functions.scalars import ColumnOrName, col

# Width of the weekday label: the longest English weekday name ("wednesday").
WEEKDAY_WIDTH = 9


def local_time(ts: ColumnOrName, tz: str | None = None) -> Column:
    """Wall-clock time of ``ts`` in ``tz`` (rendered in a UTC session); ``None`` keeps the session zone."""
    return col(ts) if tz is None else F.from_utc_timestamp(col(ts), tz)


def hour_start(ts: ColumnOrName, tz: str | None = None) -> Column:
    """Start of the clock hour of ``ts`` in ``tz``, as an instant.

    Computed by subtracting the local minutes, seconds and microseconds from
    the instant itself, so the two occurrences of a repeated local hour (at a
    daylight-saving change) stay distinct buckets.
    """
    if tz is None:
        return F.date_trunc("hour", col(ts))
    local = local_time(ts, tz)
    into_hour = F.unix_micros(local) - F.unix_micros(F.date_trunc("hour", local))
    return F.timestamp_micros(F.unix_micros(col(ts)) - into_hour)


def local_date(ts: ColumnOrName, tz: str | None = None) -> Column:
    """Calendar date of ``ts`` in ``tz``."""
    return F.to_date(local_time(ts, tz))


def hour_key(ts: ColumnOrName) -> Column:
    """Year, unpadded month, unpadded day, two-digit hour: 2026-03-05 07h -> '20263507'.

    The key is ambiguous (11 Jan and 1 Nov collide), so reports group and sort
    on ``hour_start`` and only display this key.
    """
    t = col(ts)
    return F.concat(
        F.year(t).cast("string"),
        F.month(t).cast("string"),
        F.dayofmonth(t).cast("string"),
        F.lpad(F.hour(t).cast("string"), 2, "0"),
    )


def hour_label(ts: ColumnOrName) -> Column:
    """Twelve-hour label such as '07 AM', '12 PM', '12 AM' for midnight."""
    return F.date_format(col(ts), "hh a")


def day_key(day: ColumnOrName) -> Column:
    """The date as the integer yyyymmdd."""
    return F.date_format(col(day), "yyyyMMdd").cast("int")


def weekday_label(day: ColumnOrName, capitalize: bool = False) -> Column:
    """Lower-case English weekday, right-padded with spaces to nine characters."""
    name = F.lower(F.date_format(col(day), "EEEE"))
    if capitalize:
        name = F.initcap(name)
    return F.rpad(name, WEEKDAY_WIDTH, " ")


def to_epoch_ms(ts: ColumnOrName) -> Column:
    return F.unix_millis(col(ts))


def from_epoch_ms(ms: ColumnOrName) -> Column:
    return F.timestamp_millis(col(ms))


def iso_local_time(ts: ColumnOrName) -> Column:
    """ISO local time text: minutes always, seconds when non-zero, milliseconds when non-zero.

    2026-03-10 00:00:00 -> '2026-03-10T00:00'; 00:00:01.5 -> '2026-03-10T00:00:01.500'.
    """
    t = col(ts)
    ms = F.unix_millis(t) % 1000
    secs = F.second(t)
    return (
        F.when(ms != 0, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSS"))
        .when(secs != 0, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"))
        .otherwise(F.date_format(t, "yyyy-MM-dd'T'HH:mm"))
    )


def replay_line(ts: ColumnOrName, value: ColumnOrName) -> Column:
    """'[<ISO local time>] <value truncated to an integer>'; NULL for a NaN value."""
    v = col(value)
    as_int = F.when(~F.isnan(v), v).try_cast("bigint")
    return F.when(as_int.isNotNull(), F.concat(F.lit("["), iso_local_time(ts), F.lit("] "), as_int.cast("string")))
