"""Time-window aggregations: tumbling, sliding and session windows.

Time windows are epoch-aligned and half-open ``[start, end)``; empty windows
produce nothing.  Tumbling and sliding windows are grouping keys, so Spark's
hash aggregate with map-side combine does the work and hot keys cost nothing
extra.  Sessions are computed without gathering a key (see :func:`sessionize`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.blocks import BLOCK

# Width of the time blocks a key's history is split into for session scans.
SESSION_BLOCK_SECONDS = 3600


def window_agg(df: DataFrame, keys: list[str], ts: str, size: str, slide: str | None,
               aggs: list[Column]) -> DataFrame:
    """Aggregate per key and time window; ``slide=None`` gives tumbling windows."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    g = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    agg_cols = [c for c in g.columns if c not in keys and c != "_w"]
    return g.select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), *agg_cols)


def sliding_agg(df: DataFrame, keys: list[str], ts: str, size: str, slide: str,
                aggs: list[Column]) -> DataFrame:
    return window_agg(df, keys, ts, size, slide, aggs)


def tumbling_agg(df: DataFrame, keys: list[str], ts: str, size: str,
                 aggs: list[Column]) -> DataFrame:
    return window_agg(df, keys, ts, size, None, aggs)


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_seconds: float,
               tiebreak: list[str] | None = None,
               block_seconds: int = SESSION_BLOCK_SECONDS) -> DataFrame:
    """Add ``session_no``: sessions per key close after more than ``gap_seconds`` of silence.

    Rows exactly one gap apart stay in one session.  Each key's rows are cut
    into time blocks; the gap test and a running count of session starts run
    inside each ``(key, block)``, and the small per-block table carries the
    last time and the session count across block boundaries.  One shuffle of
    the rows, keyed by ``(key, block)``, so a hot key spreads over its blocks.
    """
    gap = int(round(gap_seconds * 1_000_000))
    block_us = block_seconds * 1_000_000
    b = (df.withColumn("_t", F.unix_micros(ts))
         .withColumn(BLOCK, F.floor(F.col("_t") / F.lit(block_us))))
    w = Window.partitionBy(*keys, BLOCK).orderBy("_t", *(tiebreak or []))
    b = b.withColumn("_inner_new", ((F.col("_t") - F.lag("_t").over(w)) > gap).cast("int"))
    b = b.withColumn("_inner_no", F.coalesce(
        F.sum("_inner_new").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))

    blocks = b.groupBy(*keys, BLOCK).agg(F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"),
                                         F.coalesce(F.sum("_inner_new"), F.lit(0)).alias("_binner"))
    wb = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.max("_bmax").over(wb)
    blocks = blocks.withColumn("_first_new", F.when(prev_max.isNull() | ((F.col("_bmin") - prev_max) > gap), 1)
                               .otherwise(0))
    blocks = blocks.withColumn("_off", F.coalesce(
        F.sum(F.col("_first_new") + F.col("_binner")).over(wb), F.lit(0)))
    blocks = blocks.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(BLOCK).alias("_k_block"),
                           "_first_new", "_off")
    cond = [b[k].eqNullSafe(blocks[f"_k_{k}"]) for k in keys] + [b[BLOCK] == blocks["_k_block"]]
    out = b.join(blocks, cond, "inner")
    out = out.withColumn("session_no", F.col("_off") + F.col("_first_new") + F.col("_inner_no"))
    return out.drop("_t", BLOCK, "_inner_new", "_inner_no", "_first_new", "_off", "_k_block",
                    *[f"_k_{k}" for k in keys])


def session_agg(df: DataFrame, keys: list[str], ts: str, gap_seconds: float, aggs: list[Column],
                tiebreak: list[str] | None = None,
                block_seconds: int = SESSION_BLOCK_SECONDS) -> DataFrame:
    """Aggregate per session: ``session_start`` is the first time, ``session_end`` the last plus the gap."""
    s = sessionize(df, keys, ts, gap_seconds, tiebreak, block_seconds)
    gap = F.expr(f"INTERVAL {int(round(gap_seconds * 1_000_000))} MICROSECONDS")
    return (s.groupBy(*keys, "session_no")
            .agg(F.min(ts).alias("session_start"), (F.max(ts) + gap).alias("session_end"), *aggs)
            .drop("session_no"))
