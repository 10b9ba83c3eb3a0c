"""The analysis instant ("now") as a UTC value, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetscope.settings import AS_OF_CONF


def to_utc(value) -> dt.datetime:
    """Accept a datetime (naive means UTC), ISO text or None (now); return an aware UTC datetime."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def fixed_as_of(spark: SparkSession, as_of=None) -> dt.datetime | None:
    """The explicit ``as_of``, else the session's ``fleetscope.as_of``, else None: the clock decides."""
    value = as_of if as_of is not None else spark.conf.get(AS_OF_CONF, None)
    return None if value is None else to_utc(value)


def session_as_of(spark: SparkSession, as_of=None) -> dt.datetime:
    """The fixed instant where there is one, else the current time."""
    return fixed_as_of(spark, as_of) or to_utc(None)


def epoch_micros(value) -> int:
    d = to_utc(value)
    delta = d - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for the instant, exact whatever the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def ts_minus(value, seconds: float) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(value) - int(round(seconds * 1_000_000))))


def date_lit(value) -> Column:
    """The UTC calendar date of the instant."""
    return F.lit(to_utc(value).date())


def days_before(value, days: int) -> dt.date:
    return to_utc(value).date() - dt.timedelta(days=days)
