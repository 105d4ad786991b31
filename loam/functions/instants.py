"""Literal instants and durations for report parameters."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(t: str | datetime) -> datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]' (read as UTC) or a datetime."""
    if isinstance(t, datetime):
        return t if t.tzinfo else t.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(t.replace("T", " ")).replace(tzinfo=timezone.utc)


def ts_lit(t: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    return F.lit(instant(t)).cast("timestamp")


def seconds(text: str | float | timedelta) -> timedelta:
    """Durations as timedelta; accepts '45 seconds', '12 hours', '8 days' or a number of seconds."""
    if isinstance(text, timedelta):
        return text
    if isinstance(text, (int, float)):
        return timedelta(seconds=float(text))
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    factor = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return timedelta(seconds=float(amount) * factor)
