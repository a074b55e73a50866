"""Instants, UTC days and ISO-8601 parsing, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# Date-time with 'T', optional fraction, and an optional Z or +hh:mm / -hh:mm
# zone; text without a zone is read as UTC.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_utc(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from text ("2026-09-15 12:00:00") or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: str | dt.datetime) -> int:
    delta = to_utc(value) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, whatever the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_instant() -> Column:
    return F.timestamp_micros(F.lit(0))


def utc_day_start(ts: Column) -> Column:
    """UTC midnight starting the day of ``ts``."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / F.lit(DAY_MS)) * F.lit(DAY_MS))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(DAY_MS)).cast("int"))


def add_days(ts: Column, days: int) -> Column:
    return ts + F.expr(f"INTERVAL {int(days)} DAYS")


def iso_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC instant cut to milliseconds; null when invalid.

    Calendar-impossible values (30 February, hour 25) give null.
    """
    with_zone = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    parsed = F.try_to_timestamp(with_zone)
    return F.when(text.rlike(ISO_PATTERN), F.date_trunc("millisecond", parsed))
