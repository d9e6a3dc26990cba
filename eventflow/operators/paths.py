"""Purchase-path analysis: cut each user's history into paths ending in a purchase.

A path is the events of one ``(user, channel)`` after its previous purchase,
up to and including the next purchase, in arrival order.  Each row's path
number is the count of purchases strictly before it, computed with a blocked
prefix scan (:mod:`eventflow.operators.blocks`) so a very active user does not
land in one task.  Paths are then plain groups ``(user, channel, path_no)``,
aggregated with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.blocks import Prefix, keyed_prefix, time_block

PATH_NO = "path_no"
IS_END = "_is_end"


def annotate_paths(events: DataFrame, keys: list[str], order: list[str], is_end: Column,
                   block: Column | None) -> DataFrame:
    """Add ``path_no``: the number of path-ending rows of the key strictly before each row."""
    marked = events.withColumn(IS_END, is_end.cast("int"))
    return keyed_prefix(marked, keys, order, block,
                        [Prefix(PATH_NO, F.col(IS_END), "sum", inclusive=False)])


def summarize_paths(annotated: DataFrame, keys: list[str], aggs: list[Column],
                    end_fields: list[str], closed: bool = True) -> DataFrame:
    """One row per path with ``aggs``; ``end`` is the struct of ``end_fields`` on the closing row.

    ``closed=True`` keeps paths that ended; ``closed=False`` keeps the open
    tail of each key (rows after its last end), which never expires.
    """
    # A path has at most one end row, so each end field is the maximum over the
    # path's end rows; fixed-width maxima keep the aggregate a hash aggregate.
    ends = [F.max(F.when(F.col(IS_END) == 1, F.col(c))).alias(f"_end_{c}") for c in end_fields]
    g = (annotated.groupBy(*keys, PATH_NO)
         .agg(*ends, F.max(IS_END).alias("_ended"), *aggs))
    g = g.where(F.col("_ended") == 1) if closed else g.where(F.col("_ended") == 0)
    end = F.struct(*[F.col(f"_end_{c}").alias(c) for c in end_fields])
    return g.withColumn("end", end).drop("_ended", *[f"_end_{c}" for c in end_fields])


def type_counts(type_col: str, types: tuple[str, ...]) -> Column:
    """Map from each type present in the group to its count (int)."""
    entries = F.array(*[F.struct(F.lit(t).alias("key"),
                                 F.count_if(F.col(type_col) == t).cast("int").alias("value"))
                        for t in types])
    return F.map_filter(F.map_from_entries(entries), lambda k, v: v > 0)


__all__ = ["annotate_paths", "summarize_paths", "type_counts", "time_block", "PATH_NO"]
