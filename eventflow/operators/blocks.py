"""Skew-safe running aggregates: prefix scans split into time blocks.

A window ``partitionBy(key).orderBy(order)`` puts every row of a key into one
task; one hot key holding a third of the data would serialize the job.  Here a
key's history is cut into *blocks* by a column that never decreases along the
order (a time bucket of the leading order column).  Then:

1. each ``(key, block)`` is reduced to one partial row (hash aggregate, with
   map-side combine);
2. a prefix over the *block table* (a few rows per key and time bucket) gives
   each block the total of everything before it;
3. rows are scanned only within their ``(key, block)`` and combined with that
   offset.

Shuffles are keyed by ``(key, block)``, so a hot key spreads over as many tasks
as it has blocks.  Sums, counts, minima and maxima combine this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``out = kind(value)`` over rows up to the current one.

    ``kind`` is ``"sum"``, ``"max"`` or ``"min"``.  ``inclusive=False`` stops at
    the row before the current one.
    """
    out: str
    value: Column
    kind: str = "sum"
    inclusive: bool = True


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def time_block(ts: str | Column, seconds: int) -> Column:
    """Block number of a timestamp: whole ``seconds``-long buckets since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on equal ``cols``, where null equals null."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return left.join(r, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def keyed_prefix(df: DataFrame, keys: list[str], order: list[str], block: Column | None,
                 specs: list[Prefix], blocks_per_span: int | None = None) -> DataFrame:
    """Add running aggregates per key in ``order``.

    With ``block`` None this is a plain window per key (fine when keys are
    many and small).  With a block column, the scan is split as described in
    the module docstring; ``block`` must not decrease along ``order`` within a
    key.  ``keys`` may be empty for a global scan (for example a watermark).
    With ``blocks_per_span`` the block table is itself scanned in spans of that
    many block numbers, for scans with many narrow blocks.
    Sum results count a missing value as 0; max/min results are null when no
    value has been seen.
    """
    ordering = [F.col(c) for c in order]
    if block is None:
        w = Window.partitionBy(*keys).orderBy(*ordering)
        out = df
        for s in specs:
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
            v = _AGG[s.kind](s.value).over(frame)
            out = out.withColumn(s.out, F.coalesce(v, F.lit(0)) if s.kind == "sum" else v)
        return out

    vals = {f"_val_{i}": s.value for i, s in enumerate(specs)}
    b = df.withColumn(BLOCK, block)
    for name, v in vals.items():
        b = b.withColumn(name, v)
    part_keys = [*keys, BLOCK]
    # 1. one partial row per (key, block)
    totals = b.groupBy(*part_keys).agg(*[
        _AGG[s.kind](f"_val_{i}").alias(f"_bt_{i}") for i, s in enumerate(specs)])
    # 2. exclusive prefix over blocks of the same key: the small block table
    if blocks_per_span:
        before = [Prefix(f"_before_{i}", F.col(f"_bt_{i}"), s.kind, inclusive=False) for i, s in enumerate(specs)]
        spans = keyed_prefix(totals.withColumnRenamed(BLOCK, "_narrow"), keys, ["_narrow"],
                             F.floor(F.col("_narrow") / F.lit(blocks_per_span)), before)
        offsets = spans.select(*keys, F.col("_narrow").alias(BLOCK),
                               *[F.col(f"_before_{i}").alias(f"_off_{i}") for i in range(len(specs))])
    else:
        wb = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*part_keys, *[
            _AGG[s.kind](f"_bt_{i}").over(wb).alias(f"_off_{i}") for i, s in enumerate(specs)])
    # 3. scan within the block and combine with the offset
    joined = null_safe_join(b, offsets, part_keys)
    w = Window.partitionBy(*part_keys).orderBy(*ordering)
    for i, s in enumerate(specs):
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        within = _AGG[s.kind](F.col(f"_val_{i}")).over(frame)
        joined = joined.withColumn(s.out, _combine(s.kind, F.col(f"_off_{i}"), within))
    return joined.drop(BLOCK, *vals.keys(), *[f"_off_{i}" for i in range(len(specs))])


def previous_value(df: DataFrame, keys: list[str], order: list[str], block: Column | None,
                   value: str, out: str) -> DataFrame:
    """The value of ``value`` on the previous row of the same key (null for the first).

    ``value`` must not decrease along ``order`` (for example the sort timestamp
    itself): the previous row's value is then the running maximum of the rows
    before, which the blocked scan computes without gathering the key.
    """
    return keyed_prefix(df, keys, order, block,
                        [Prefix(out, F.col(value), "max", inclusive=False)])
