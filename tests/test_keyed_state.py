"""Per-key state: null keys, rows that arrive in any order, and state that is removed in time.  All rows are made up."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventflow.operators.windows import session_agg
from eventflow.plans import streams as ST
from eventflow.streaming import state as S
from eventflow.streaming.replay import run_available

AT = dt.datetime(2026, 11, 2)
TUPLES = "seq long, key string, value long, event_ts timestamp, arrival_ts timestamp"


def at(seconds):
    return AT + dt.timedelta(seconds=seconds)


def random_rows(n, seed=4):
    rng = random.Random(seed)
    return [(i, rng.choice([None, "a", "b"]), rng.choice([None, 1, 2, 2**60]), at(i * 600), at(i * 600)) for i in range(n)]


class Feed:
    """A folder that a stream reads, and the job's checkpoint and output beside it."""

    def __init__(self, spark, path):
        S.apply_stream_settings(spark)
        self.spark, self.path = spark, str(path)

    def add(self, rows, query):
        self.spark.createDataFrame(rows, TUPLES).write.mode("append").parquet(f"{self.path}/in")
        run_available(query(self.spark.readStream.schema(TUPLES).parquet(f"{self.path}/in"), f"{self.path}/out", f"{self.path}/state"))


def test_a_late_row_joins_two_sessions(spark, tmp_path):
    feed = Feed(spark, tmp_path)

    def sessions():
        return sorted((r.session_start, r.session_end, r.rows, r.total) for r in ST.current_sessions(spark, f"{tmp_path}/out").collect())

    feed.add([(0, "a", 1, at(0), at(0)), (1, "a", None, at(8), at(8))], ST.sessions_query)
    assert sessions() == [(at(0), at(4), 1, 1), (at(8), at(12), 1, None)]
    feed.add([(2, "a", 5, at(4), at(9))], ST.sessions_query)
    assert sessions() == [(at(0), at(12), 3, 6)]
    feed.add([(3, "a", 7, at(-3), at(10)), (4, None, 2, at(0), at(10))], ST.sessions_query)
    assert sessions() == [(at(-3), at(12), 4, 13), (at(0), at(4), 1, 2)]


def test_sessions_do_not_depend_on_arrival_order_or_batches(spark, tmp_path):
    rng = random.Random(9)
    # long sessions over several hours, short ones, and rows exactly one gap apart
    times = [s * 3.9 for s in range(3000)] + [rng.randrange(40_000, 90_000) / 2 for _ in range(3000)]
    rows = [(i, rng.choice(["a", "a", None]), rng.choice([None, i]), at(t), at(0)) for i, t in enumerate(times)]
    rng.shuffle(rows)
    feed = Feed(spark, tmp_path)
    for first, last in ((0, 10), (10, 2500), (2500, 2501), (2501, 6000)):
        feed.add(rows[first:last], ST.sessions_query)
    want = session_agg(spark.createDataFrame(rows, TUPLES), ["key"], "event_ts", 4.0,
                       [F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total")], tiebreak=["seq"])
    got = ST.current_sessions(spark, f"{tmp_path}/out")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(got.columns).collect()))


def test_expired_state_is_not_read_and_is_removed(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add([(i, "a", i + 1, None, at(t)) for i, t in enumerate([0, 0.5, 1.25, 2.25])] + [(10, "b", 5, None, at(2))], ST.expiring_sums_query)
    # "b" goes on within the second; "a" has expired but is still stored
    feed.add([(11, "b", 5, None, at(2.9)), (12, "a", 9, None, at(3.25))], ST.expiring_sums_query)
    for hours in (2, 4):
        feed.add([(20 + hours, "c", 1, None, at(3600 * hours))], ST.expiring_sums_query)
    sums = {r.seq: r.ttl_sum for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert sums == {0: 1, 1: 3, 2: 6, 3: 4, 10: 5, 11: 10, 12: 9, 22: 1, 24: 1}
    left = spark.read.format("statestore").option("stateVarName", "last").load(f"{tmp_path}/state")
    assert {r.key.key for r in left.collect()} == {"c"}


def test_a_batch_writes_only_the_counts_it_changes(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.add([(i, "a", i, None, at(i)) for i in range(50)], ST.running_frequencies_query)
    feed.add([(50, "a", 7, None, at(50))], ST.running_frequencies_query)
    changes = (spark.read.format("statestore").option("stateVarName", "counts").option("readChangeFeed", True)
               .option("changeStartBatchId", 1).load(f"{tmp_path}/state"))
    assert changes.where("batch_id = 1").count() == 1
    last = spark.read.parquet(f"{tmp_path}/out").where("seq = 50").first()
    assert last.frequencies == {i: 1 + (i == 7) for i in range(50)}


class Stored:
    """The state of one key, kept in memory, for processors that run without a stream."""

    def __init__(self):
        self.entries = {}

    def getMapState(self, *_):
        return self

    def iterator(self):
        return iter([((k[0],), v) for k, v in self.entries.items()])

    def updateValue(self, key, value):
        self.entries[key] = value


def test_streamed_lists_grow_with_the_rows_not_their_square(spark, tmp_path):
    feed, n = Feed(spark, tmp_path), 9000
    for first, last in ((0, 5000), (5000, n)):
        feed.add([(i, "a", None if i % 3 == 0 else i, None, at(i)) for i in range(first, last)], ST.running_lists_query)
    written = spark.read.parquet(f"{tmp_path}/out").agg(F.sum(F.size("values"))).first()[0]
    assert written < 4 * n
    lists = ST.value_lists(spark, f"{tmp_path}/out")
    seen = lists.select("seq", F.size("values_so_far").alias("n"), F.element_at("values_so_far", -1).alias("last")).where("seq > 0").collect()
    assert sorted((r.seq, r.n, r.last) for r in seen) == [(i, i - i // 3, i - (i % 3 == 0)) for i in range(1, n)]
