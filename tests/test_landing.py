"""Landing jobs: counts per batch, and arrival times that a repeated batch keeps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.plans import events, streams
from eventflow.sources import codecs
from eventflow.sources.tables import RECORD_KEY, TOPIC_ORDER, read_table
from eventflow.streaming.replay import run_available


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counts_of_each_batch_follow_from_the_table(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = sorted(streams.landing_batch_counts(spark, base).collect())
    good = {tuple(r) for r in events.decode_user_events(spark, base).select(*RECORD_KEY).collect()}
    order = [tuple(r) for r in read_table(spark, base, "event_msgs").select(*RECORD_KEY, "ingest_ts")
             .groupBy(*RECORD_KEY).agg(F.min("ingest_ts").alias("ingest_ts")).orderBy(*TOPIC_ORDER).select(*RECORD_KEY).collect()]
    done = 0
    assert len(got) == 3
    for r in got:
        assert r.rows_read == r.valid + r.invalid + r.replayed
        part = order[done:done + r.valid + r.invalid]
        assert (r.valid, r.invalid) == (sum(p in good for p in part), sum(p not in good for p in part))
        done += len(part)
    assert done == len(order)
    assert sum(r.rows_read for r in got) == read_table(spark, base, "event_msgs").count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lines_are_landed_whole_with_rising_times(spark, request, folder):
    base = request.getfixturevalue(folder)
    start = dt.datetime.now()
    landed = streams.land_text_lines(spark, base)
    rows = {r.line_id: r for r in landed.collect()}
    source = read_table(spark, base, "text_lines").orderBy("arrival_ts", "line_id").collect()
    assert len(source) == len(rows) == landed.count()
    times = [rows[s.line_id].ingested_at for s in source]
    assert times == sorted(times) and start <= times[0] and times[-1] <= dt.datetime.now() and len(set(times)) == 3
    assert all((s.source, s.line, s.event_ms) == tuple(rows[s.line_id])[1:4] for s in source)


def test_a_repeated_batch_keeps_its_arrival_time(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/in")
    tries = []

    def step(batch, batch_id):
        tries.append([r.ingested_at for r in batch.collect()])
        if len(tries) == 1:
            raise RuntimeError("stopped on purpose")

    def query():
        stream = streams.with_arrival_time(spark.readStream.schema("id long").parquet(f"{tmp_path}/in"))
        return stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{tmp_path}/checkpoint")

    with pytest.raises(Exception, match="stopped on purpose"):
        run_available(query())
    run_available(query())
    assert len(tries) == 2 and tries[0] == tries[1] and len(set(tries[0])) == 1


def test_metric_without_a_time_decodes_back(spark):
    # a made-up message whose time no timestamp can hold
    rows = [(0, i, '{"name":"mem","timeStamp":%s,"fields":{"max":1},"tags":{}}' % t, dt.datetime(2026, 11, 2))
            for i, t in enumerate(["99999999999999999999", "-5", "1793577600001"])]
    first = codecs.valid_metrics(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, payload string, ingest_ts timestamp"))
    again = codecs.valid_metrics(codecs.encode_metrics(first).withColumnRenamed("value", "payload").withColumn("ingest_ts", F.lit(rows[0][3])))
    assert sorted(first.collect()) == sorted(again.collect()) and first.count() == 3


def test_path_tracker_quarantines_invalid_records(spark, odd_dir, tmp_path):
    streams.purchase_path_tracker_stream(spark, odd_dir, slices=2, quarantine=str(tmp_path)).count()
    configs = codecs.decode_configs(read_table(spark, odd_dir, "config_msgs")).where("NOT valid")
    for name, expected in (("events", events.rejected_user_events(spark, odd_dir)), ("configs", configs)):
        got = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/{name}").select(*RECORD_KEY).collect()]
        assert sorted(got) == sorted(tuple(r) for r in expected.select(*RECORD_KEY).collect()) and got


def test_path_tracker_names_the_missing_kafka_setting(spark, small_dir):
    topic = read_table(spark, small_dir, "event_msgs")
    with pytest.raises(ValueError, match="bootstrap"):
        streams.path_tracker_queries(topic, topic, "/none", "paths", "/none", "/none", "kafka")


def test_paths_stay_open_over_many_batches(spark, tmp_path, monkeypatch):
    # made-up events, one batch each: a user who is silent for long, and one who buys again and again
    monkeypatch.setattr(streams, "ALL_PATHS_EVERY", 2)
    log, got = str(tmp_path / "log"), []
    steps = ["a VIEW_PRODUCT", "b PURCHASE", "b VIEW_PRODUCT", "b PURCHASE", "b ADD_TO_CART", "a PURCHASE", "b PURCHASE", "a PURCHASE"]
    for i, step in enumerate(steps):
        user, kind = step.split()
        event = spark.createDataFrame([(0, i, dt.datetime(2026, 11, 2, 0, i), user, "APP", kind)],
                                      "kafka_partition int, kafka_offset long, ingest_ts timestamp, user_id string, channel string, event_type string")
        paths = streams.continued_paths(event, streams.open_paths(spark, log, i)).persist()
        streams.write_batch(paths if i % 2 == 0 else paths.where("changed"), log, i)
        got += [(r.purchase_offset, sum(r[t] for t in codecs.EVENT_TYPES)) for r in paths.where("purchase_offset IS NOT NULL").collect()]
    assert got == [(1, 1), (3, 2), (5, 2), (6, 2), (7, 1)]
