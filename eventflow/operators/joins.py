"""Joins: window joins, allowlist (temporal semi-join) and as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None,
                prefix: str = "window") -> DataFrame:
    """One row per (row, window) holding it: epoch-aligned, half-open windows."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.withColumn("_w", w)
            .withColumn(f"{prefix}_start", F.col("_w.start"))
            .withColumn(f"{prefix}_end", F.col("_w.end"))
            .drop("_w"))


def window_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
                size: str, slide: str | None = None) -> DataFrame:
    """Inner equi-join of rows of the same keys that share a time window.

    Each pair appears once per window both rows lie in (tumbling: at most
    once; sliding: up to ``ceil(size / slide)`` times).  The window start is a
    join key, so the work is bounded by pairs within one key and window; hot
    keys are split by AQE's skew-join handling.
    """
    lw = with_window(left, left_ts, size, slide)
    rw = with_window(right, right_ts, size, slide).drop("window_end")
    return lw.join(rw, [*keys, "window_start"], "inner")


def allowlist_filter(rows: DataFrame, control: DataFrame, key: str, row_time: str,
                     control_time: str) -> DataFrame:
    """Keep rows whose key appeared on the control stream at or before the row's time.

    Keys are never removed.  The control side is reduced to the first time of
    each key (a grouped aggregate), so repeated control keys never repeat rows;
    null control keys allow nothing.  The join is a left-semi join: AQE turns
    it into a broadcast join when the reduced control side is small.
    """
    first = (control.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.min(control_time).alias("_allowed_from")))
    cond = (rows[key] == first[key]) & (first["_allowed_from"] <= rows[row_time])
    return rows.join(first, cond, "left_semi")


def validity_ranges(right: DataFrame, keys: list[str], order: list[str], start: str,
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Give each versioned row the time range in which it is the latest of its keys."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    return (right.withColumn(valid_from, F.col(start))
            .withColumn(valid_to, F.lead(start).over(w)))


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
              right_order: list[str], right_start: str, right_cols: list[str],
              bucket_seconds: int = 86_400) -> DataFrame:
    """Left rows with the latest right row of the same keys started at or before them.

    "Latest" is the greatest ``right_order``; the right row applies from its
    ``right_start`` until the next one starts.  Unmatched left rows keep null
    right columns plus ``_matched`` false.

    Each closed validity range is repeated in every time bucket it covers, so
    rows meet it by ``(keys, bucket)`` and no key gathers a whole side; the one
    range per key that is still open is joined by key.  Adaptive execution
    broadcasts either when it is small.
    """
    ranges = validity_ranges(right, keys, right_order, right_start, "_from", "_to")
    ranges = ranges.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "_from", "_to",
                           F.struct(*right_cols).alias("_found"))
    usec = bucket_seconds * 1_000_000

    def bucket(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / usec)

    closed = (ranges.where("_to IS NOT NULL AND _from < _to")
              .withColumn("_r_bucket", F.explode(F.sequence(bucket("_from"), bucket("_to")))))
    current = ranges.where("_to IS NULL").withColumnRenamed("_found", "_current").drop("_to")

    def same_keys(r: DataFrame, since: Column) -> Column:
        cond = since
        for k in keys:
            cond = cond & (F.col(k) == r[f"_r_{k}"])
        return cond

    out = left.withColumn("_bucket", bucket(left_time))
    out = out.join(closed, same_keys(closed, (F.col("_bucket") == closed["_r_bucket"])
                                     & (closed["_from"] <= out[left_time]) & (out[left_time] < closed["_to"])), "left")
    out = out.drop(*[f"_r_{k}" for k in keys], "_from", "_to", "_bucket", "_r_bucket")
    out = out.join(current, same_keys(current, current["_from"] <= out[left_time]), "left")
    found = F.coalesce("_found", "_current")
    return out.select(*left.columns, *[found[c].alias(c) for c in right_cols], found.isNotNull().alias("_matched"))
