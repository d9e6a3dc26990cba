"""Top-N per group and ordered event lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n without gaps.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit``: each task keeps
    only its own top ``n`` per group before the shuffle, so a large group never
    travels whole.  ``order`` must be total for a deterministic result.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def windowed_top_n(df: DataFrame, item: str, ts: str, size: str, slide: str | None, n: int,
                   count_col: str = "count") -> DataFrame:
    """Every ``slide``, the ``n`` most frequent items of the last ``size``.

    Counts per (window, item) with a hash aggregate, then ranks by count
    descending and item ascending.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    counts = (df.groupBy(w.alias("_w"), item).agg(F.count(F.lit(1)).alias(count_col))
              .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      item, count_col))
    ranked = top_n(counts, ["window_start"], [F.col(count_col).desc(), F.col(item).asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                         item, count_col)


def ordered_events(df: DataFrame, group: list[str], sort_keys: list[str],
                   fields: list[str]) -> DataFrame:
    """Per group, ``fields`` as arrays sorted by ``sort_keys`` (earlier keys first).

    One ``sort_array(collect_list(struct))`` per group: the output itself
    holds every event of the group, so the list is the result, not a buffer.
    """
    s = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in sort_keys],
                                             *[F.col(c).alias(f"_f_{c}") for c in fields])))
    g = df.groupBy(*group).agg(s.alias("_sorted"))
    return g.select(*group, *[F.col(f"_sorted._f_{c}").alias(c) for c in fields])
