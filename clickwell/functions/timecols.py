"""Time-column helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, functions as F


def utc_hour_start(ts: Column | str) -> Column:
    """The UTC hour that contains ``ts``, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts.cast("timestamp")) / 3600) * 3600)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of ``ts``, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts.cast("timestamp")) / 86400).cast("int"))


def on_utc_day(ts: str, day: datetime.date) -> Column:
    """Whether ``ts`` falls on a UTC day, as a range that a Parquet scan can skip files and row groups by."""
    start = int(datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc).timestamp())
    return (F.col(ts) >= F.timestamp_seconds(F.lit(start))) & (F.col(ts) < F.timestamp_seconds(F.lit(start + 86400)))
