"""Sequence patterns: every pair "a row matching A, then a later row matching B within T"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def followed_by(df: DataFrame, keys: list[str], ts: str, order: list[str], first: Column,
                then: Column, within_seconds: float, first_cols: list[str],
                then_cols: list[str]) -> DataFrame:
    """Every pair (x, y) of the same keys with ``first`` on x, ``then`` on y, y after x
    in ``order`` and ``0 <= y.ts - x.ts < within``; other rows may lie between them and
    a row may take part in many pairs (skip-till-any-match).

    Both sides are cut into time buckets as wide as ``within``; x is repeated
    into its own and the next bucket, so the join is an equi-join on
    ``(keys, bucket)`` with a range check, never a pair of a whole key.
    """
    width = int(round(within_seconds * 1_000_000))
    bucket = F.floor(F.unix_micros(ts) / F.lit(width))
    x = (df.where(first).withColumn("_b0", bucket)
         .withColumn("_bucket", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1))))
    y = df.where(then).withColumn("_bucket", bucket)
    xs = x.select(*[F.col(k) for k in keys], "_bucket", *[F.col(c).alias(f"x_{c}") for c in first_cols])
    ys = y.select(*[F.col(k).alias(f"_yk_{k}") for k in keys], F.col("_bucket").alias("_yb"),
                  *[F.col(c).alias(f"y_{c}") for c in then_cols])
    cond = [xs[k] == ys[f"_yk_{k}"] for k in keys] + [xs["_bucket"] == ys["_yb"]]
    xo = [f"x_{c}" for c in order]
    yo = [f"y_{c}" for c in order]
    after = None
    for i in reversed(range(len(order))):
        step = ys[yo[i]] > xs[xo[i]]
        after = step if after is None else (step | ((ys[yo[i]] == xs[xo[i]]) & after))
    gap = F.unix_micros(ys[f"y_{ts}"]) - F.unix_micros(xs[f"x_{ts}"])
    cond = cond + [after, gap >= 0, gap < width]
    return xs.join(ys, cond, "inner").drop("_bucket", "_yb", *[f"_yk_{k}" for k in keys])
