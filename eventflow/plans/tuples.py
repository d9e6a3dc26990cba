"""Jobs over the keyed ``tuples`` stream and its ``allow_keys`` control stream.

Arrival order is ``(arrival_ts, seq)``; keys compare exactly.  Running-state
jobs split each key's history into arrival-time blocks so hot keys spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import running as R
from eventflow.operators.blocks import time_block
from eventflow.operators.joins import allowlist_filter as allowlist_join
from eventflow.operators.lateness import (too_late_rows, window_pairs, window_sums_with_lateness,
                                          with_watermark)
from eventflow.operators.windows import session_agg, window_agg
from eventflow.session import scratch_path
from eventflow.sources.kv import TableStore, latest_writes, version_of, write_kv_hash
from eventflow.sources.tables import read_table

ORDER = ["arrival_ts", "seq"]
KEY = ["key"]
# Arrival-time block width for running scans.
BLOCK_SECONDS = 3600
# Late-data settings: 60 s windows every 20 s, 10 s watermark delay, 5 s allowed lateness.
LATE_SIZE, LATE_SLIDE, LATE_DELAY, LATE_LATENESS = 60, 20, 10, 5


def tuples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tuples")


def _block():
    return time_block("arrival_ts", BLOCK_SECONDS)


def running_sums(spark: SparkSession, base: str) -> DataFrame:
    return R.running_sum(tuples(spark, base), KEY, ORDER, "value", _block()).select(
        "seq", "key", "value", F.col("running_sum").cast("bigint"))


def running_reduce_sums(spark: SparkSession, base: str) -> DataFrame:
    return R.running_reduce(tuples(spark, base), KEY, ORDER, "value", _block(), "sum").select(
        "seq", "key", F.col("reduced").cast("bigint"))


def running_aggregate_sums(spark: SparkSession, base: str) -> DataFrame:
    """Create 0, add each non-null value, merge by addition, result is the accumulator."""
    acc = R.Accumulator(parts={"acc": (F.col("value"), "sum"), "n": (F.lit(1), "sum")},
                        zero={"acc": F.lit(0), "n": F.lit(0)},
                        result=F.struct(F.col("acc"), F.col("n")))
    out = R.running_aggregate(tuples(spark, base), KEY, ORDER, acc, _block(), out="_agg")
    return out.select("seq", "key", F.col("_agg.n").cast("bigint").alias("rows_so_far"),
                      F.col("_agg.acc").cast("bigint").alias("aggregate"))


def running_value_lists(spark: SparkSession, base: str) -> DataFrame:
    return R.running_list(tuples(spark, base), KEY, ORDER, "value", _block()).select(
        "seq", "key", "values_so_far")


def running_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return R.running_frequencies(tuples(spark, base), KEY, ORDER, "value", _block(), keep=["seq", "key"])


def ttl_running_sums(spark: SparkSession, base: str, ttl_seconds: float = 1.0) -> DataFrame:
    return R.expiring_sum(tuples(spark, base), KEY, ORDER, "arrival_ts", "value", ttl_seconds,
                          _block()).select("seq", "key", F.col("ttl_sum").cast("bigint"))


def count_window_sums(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    return R.count_window(tuples(spark, base), KEY, ORDER, "value", size, _block()).select(
        "seq", "key", "window_rows", "window_sum")


def unique_values_running(spark: SparkSession, base: str) -> DataFrame:
    return R.running_distinct(tuples(spark, base), KEY, ORDER, "value", _block()).select(
        "seq", "key", F.col("distinct_so_far").cast("bigint"))


# --- key-value publishing -----------------------------------------------------

def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, name))


def publish_distinct_counts(t: DataFrame, store) -> None:
    """The visitor-count job's store writes: ``SET key <distinct values so far>``.

    The last write per key carries the count over all its rows, so the batch
    is reduced on Spark to one write per key with the key's last position.
    """
    per_key = t.groupBy("key").agg(F.count_distinct("value").alias("n"),
                                   F.max(F.struct(*ORDER)).alias("_last"))
    per_key = per_key.select("key", "n", "_last.arrival_ts", "_last.seq")
    store.apply(latest_writes(per_key, F.col("key"), F.col("n"), version_of(per_key, ORDER)))


def unique_visitors_to_kv(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "unique-visitors-kv")
    publish_distinct_counts(tuples(spark, base), store)
    return store.read().select(F.col("field").alias("kv_key"), F.col("value").alias("kv_value"))


def latest_value_kv(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "latest-value-kv")
    t = tuples(spark, base).where(F.col("value").isNotNull())
    store.apply(latest_writes(t, F.col("key"), F.col("value"), version_of(t, ORDER)))
    return store.read().select(F.col("field").alias("kv_key"), F.col("value").alias("kv_value"))


def hash_field_upsert(spark: SparkSession, base: str, hash_name: str = "tuples_latest") -> DataFrame:
    store = _store(spark, "hash-field-upsert")
    t = tuples(spark, base).where(F.col("value").isNotNull())
    write_kv_hash(t, hash_name, "key", F.col("value"), ORDER, store)
    return store.read().select("hash_name", "field", "value")


# --- windows -----------------------------------------------------------------

def _timed(spark: SparkSession, base: str) -> DataFrame:
    return tuples(spark, base).where(F.col("event_ts").isNotNull())


def sliding_window_sums(spark: SparkSession, base: str) -> DataFrame:
    return window_agg(_timed(spark, base), KEY, "event_ts", "9 seconds", "3 seconds",
                      [F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total")])


def tumbling_window_totals(spark: SparkSession, base: str) -> DataFrame:
    return window_agg(_timed(spark, base), [], "event_ts", "10 seconds", None,
                      [F.count(F.lit(1)).alias("rows"), F.count_distinct("key").alias("keys"),
                       F.sum("value").alias("total"), F.max("value").alias("max_value")])


def session_sums(spark: SparkSession, base: str, gap_seconds: float = 4.0) -> DataFrame:
    return session_agg(_timed(spark, base), KEY, "event_ts", gap_seconds,
                       [F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total")],
                       tiebreak=["seq"]).select("key", "session_start", "session_end", "rows", "total")


# --- watermarks and late data ----------------------------------------------

def tuple_watermarks(spark: SparkSession, base: str, delay_seconds: float = 10.0) -> DataFrame:
    wm = with_watermark(_timed(spark, base), ORDER, "event_ts", delay_seconds)
    return wm.select("seq", "key", "event_ts", "watermark",
                     (F.col("watermark").isNotNull() & (F.col("event_ts") <= F.col("watermark")))
                     .alias("behind"))


def _with_late_watermark(spark: SparkSession, base: str) -> DataFrame:
    return with_watermark(_timed(spark, base), ORDER, "event_ts", LATE_DELAY, out="wm")


def late_pairs(spark: SparkSession, base: str) -> DataFrame:
    return window_pairs(_with_late_watermark(spark, base), "event_ts", "wm", LATE_SIZE, LATE_SLIDE,
                        LATE_LATENESS)


def late_data_window_sums(spark: SparkSession, base: str) -> DataFrame:
    return window_sums_with_lateness(late_pairs(spark, base), KEY, "value").select(
        "key", "window_start", "window_end", "on_time_rows", "late_rows", "total")


def late_rows_side_output(spark: SparkSession, base: str) -> DataFrame:
    late = too_late_rows(_with_late_watermark(spark, base), "event_ts", "wm", LATE_SIZE, LATE_SLIDE,
                         LATE_LATENESS)
    return late.select("seq", "key", "value", "event_ts", "arrival_ts", "wm")


def window_lateness_counts(spark: SparkSession, base: str) -> DataFrame:
    return (late_pairs(spark, base).groupBy(F.col("lateness").alias("class"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("seq").alias("rows")))


# --- allowlist ----------------------------------------------------------------

def allowlist_filter(spark: SparkSession, base: str) -> DataFrame:
    rows = tuples(spark, base)
    control = read_table(spark, base, "allow_keys")
    return allowlist_join(rows, control, "key", "arrival_ts", "ts").select(
        "seq", "key", "value", "event_ts", "arrival_ts")

