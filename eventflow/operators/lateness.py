"""Event time, watermarks and late data in table form.

The watermark a row meets is the greatest event time among rows that arrived
strictly before it, minus a delay; it advances after every row, so results
are deterministic.  This global running maximum is computed as a blocked scan
with no key (:mod:`eventflow.operators.blocks`): arrival time is cut into
blocks of a second, each block's maximum is taken in parallel, the blocks are
scanned in spans of an hour, and rows only inside their block, so no task gets
more than a second of the input.

A ``(row, window)`` pair is *on time* when there is no watermark yet or the
watermark is before the window's last instant (end minus 1 ms), a *late
update* within ``lateness`` after that, and *dropped* beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.blocks import Prefix, keyed_prefix, time_block
from eventflow.operators.joins import with_window

# Width of the arrival-time blocks used for the running maximum.
WATERMARK_BLOCK_SECONDS = 1
BLOCKS_PER_SPAN = 3600

ON_TIME, LATE_UPDATE, DROPPED = "on_time", "late_update", "dropped"


def _interval_us(seconds: float) -> Column:
    return F.expr(f"INTERVAL {int(round(seconds * 1_000_000))} MICROSECONDS")


def with_watermark(df: DataFrame, order: list[str], ts: str, delay_seconds: float,
                   out: str = "watermark",
                   block_seconds: int = WATERMARK_BLOCK_SECONDS) -> DataFrame:
    """Add the watermark each row met: max ``ts`` of earlier rows minus the delay.

    ``order`` is the global arrival order; its first column must be a
    timestamp (it defines the blocks).  Rows whose ``ts`` is null should be
    removed first: they are rejected and do not move the watermark.
    """
    block = time_block(order[0], block_seconds)
    scanned = keyed_prefix(df, [], order, block, [Prefix("_max_before", F.col(ts), "max", False)],
                           BLOCKS_PER_SPAN)
    return (scanned.withColumn(out, F.col("_max_before") - _interval_us(delay_seconds))
            .drop("_max_before"))


def lateness_class(wm: Column, window_end: Column, lateness_seconds: float) -> Column:
    last = window_end - _interval_us(0.001)
    return (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
            .when(wm < last + _interval_us(lateness_seconds), F.lit(LATE_UPDATE))
            .otherwise(F.lit(DROPPED)))


def window_pairs(df: DataFrame, ts: str, wm: str, size_seconds: int, slide_seconds: int,
                 lateness_seconds: float) -> DataFrame:
    """One row per (row, window holding it) with ``lateness`` set to its class."""
    pairs = with_window(df, ts, f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return pairs.withColumn("lateness", lateness_class(F.col(wm), F.col("window_end"),
                                                       lateness_seconds))


def window_sums_with_lateness(pairs: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key and window: on-time rows, late updates and the sum over kept pairs."""
    kept = pairs.where(F.col("lateness") != DROPPED)
    return (kept.groupBy(*keys, "window_start", "window_end")
            .agg(F.count_if(F.col("lateness") == ON_TIME).alias("on_time_rows"),
                 F.count_if(F.col("lateness") == LATE_UPDATE).alias("late_rows"),
                 F.sum(value).alias("total")))


def too_late_rows(df: DataFrame, ts: str, wm: str, size_seconds: int, slide_seconds: int,
                  lateness_seconds: float) -> DataFrame:
    """Rows too late for every window holding them, that is for the latest-starting one.

    No windows are expanded: the latest window holding ``ts`` starts at ``ts``
    floored to the slide.
    """
    slide_us = slide_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(ts) / slide_us) * slide_us)
    end = start + _interval_us(size_seconds)
    return df.where(lateness_class(F.col(wm), end, lateness_seconds) == DROPPED)
