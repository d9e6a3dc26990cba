"""Mean and deviation of a key's values over a span of time before every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = ("n", "mean", "variance", "low", "high")


def _stats(value: str) -> list[Column]:
    return [F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value)]


def trailing_stats(df: DataFrame, keys: list[str], ts: str, value: str, seconds: int) -> DataFrame:
    """Add ``samples``, ``mean`` and ``stddev`` of the key's rows that are earlier by at most ``seconds``.

    Rows with the same time are not in each other's history.  Time is cut into
    blocks of that length, so a history is the end of one block and the start
    of the next; both are accumulated row by row, never subtracted, which keeps
    full precision, and a busy key spreads over its blocks.  Rows with a null
    time or value are left out.
    """
    span = seconds * 1_000_000
    rows = (df.where(F.col(ts).isNotNull() & F.col(value).isNotNull()).withColumn("_t", F.unix_micros(ts))
            .withColumn("_block", F.floor(F.col("_t") / span)))
    block = Window.partitionBy(*keys, "_block")
    # the block's rows with an earlier time, and those from this row's time to the block's end
    before = block.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    after = block.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for side, frame in (("a", before), ("b", after)):
        rows = rows.withColumns({f"_{side}_{name}": stat.over(frame) for name, stat in zip(_PARTS, _stats(value))})
    # the end of a block is handed on to the next one, at the latest time that still sees it whole
    ends = F.struct(*[f"_b_{name}" for name in _PARTS])
    handed = rows.select(*keys, (F.col("_t") + span).alias("_t"), (F.col("_block") + 1).alias("_block"), ends.alias("_end")).distinct()
    met = rows.drop(*[f"_b_{name}" for name in _PARTS]).withColumn("_row", F.lit(True)).unionByName(handed, allowMissingColumns=True)
    a = {name: F.col(f"_a_{name}") for name in _PARTS}
    met = met.withColumn("_end", F.last("_end", ignorenulls=True).over(after)).where("_row")
    b = {name: F.col(f"_end._b_{name}") for name in _PARTS}
    n_a, n_b = F.coalesce(a["n"], F.lit(0)), F.coalesce(b["n"], F.lit(0))
    n, apart = n_a + n_b, F.coalesce(b["mean"] - a["mean"], F.lit(0.0))
    low, high = F.least(a["low"], b["low"]), F.greatest(a["high"], b["high"])
    spread = (F.coalesce(a["variance"] * n_a, F.lit(0.0)) + F.coalesce(b["variance"] * n_b, F.lit(0.0))
              + F.try_divide(apart * apart * n_a * n_b, n))
    mean = F.coalesce(a["mean"] + F.try_divide(apart * n_b, n), b["mean"])
    return (met.withColumn("samples", n)
            .withColumn("mean", F.when(low == high, low).otherwise(mean))
            .withColumn("stddev", F.when(n > 1, F.when(low == high, 0.0).otherwise(F.sqrt(F.try_divide(spread, n - 1)))))
            .drop("_t", "_block", "_row", "_end", *[f"_a_{name}" for name in _PARTS]))
