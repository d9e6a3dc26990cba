"""Time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bucket(ts: str | Column, interval_seconds: int, fmt: str, zone: str = "UTC") -> Column:
    """Name of the time bucket holding ``ts``.

    Epoch milliseconds are floored to a multiple of the interval first, and
    only then formatted as wall time in ``zone``; so with a one-day interval
    in UTC+8 every bucket name ends in ``--08``.  Needs a UTC session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    step = interval_seconds * 1000
    floored = F.timestamp_millis(F.floor(F.unix_millis(c) / F.lit(step)) * F.lit(step))
    local = floored if zone == "UTC" else F.from_utc_timestamp(floored, zone)
    return F.date_format(local, fmt)


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Timestamp floored to a whole multiple of ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(us)) * F.lit(us))
