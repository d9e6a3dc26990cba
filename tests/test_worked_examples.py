"""Small hand-written inputs with the rows they must give.  All payloads and values are made up for the tests."""

import datetime as dt

import pytest

from eventflow.operators.joins import asof_join
from eventflow.operators.lateness import with_watermark
from eventflow.plans import streams
from eventflow.sources import codecs
from eventflow.streaming.replay import run_available

EVENT = '{"userId":"u","channel":"APP","eventType":"VIEW_PRODUCT","eventTime":%s,"data":{"productId":1}}'
GOOD = EVENT % '"1793577600000"'
RECORD = "kafka_partition int, kafka_offset long, msg_key string, payload string, ingest_ts timestamp"
AT = dt.datetime(2026, 11, 2)

PAYLOADS = [
    (GOOD, None), (EVENT % "1793577600000", None), ("\n\t " + GOOD + " \n", None),
    (GOOD.replace('"productId":1', '"productId":1,"productId":2'), None),
    (GOOD + " tail", "bad_json"), (GOOD + GOOD, "bad_json"), (GOOD + "," + GOOD, "bad_json"),
    (GOOD.replace('"', "'"), "bad_json"), (GOOD[:-1], "bad_json"), ("[" + GOOD + "]", "bad_json"), ("", "bad_json"),
    (EVENT % "1793577600000.0", "bad_time"), (EVENT % '"1.5"', "bad_time"), (EVENT % "null", "bad_time"),
    (None, "null_payload"),
]


def test_event_payloads_are_checked_strictly(spark):
    rows = [(0, i, None, p, AT) for i, (p, _) in enumerate(PAYLOADS)]
    got = {r.kafka_offset: r.reason for r in codecs.events_with_reason(spark.createDataFrame(rows, RECORD)).collect()}
    assert [got[i] for i in range(len(PAYLOADS))] == [reason for _, reason in PAYLOADS]


@pytest.mark.parametrize("stamp,valid,has_time", [
    ("1793577600000", True, True), ("9100000000000000", True, True), ("99999999999999999999", True, False),
    ("3.0", False, False), ('"1793577600000"', False, False)])
def test_metric_time_may_be_any_integer(spark, stamp, valid, has_time):
    rows = [(0, 0, None, '{"name":"mem","timeStamp":%s,"fields":{"max":1},"tags":{}}' % stamp, AT)]
    row = codecs.decode_metrics(spark.createDataFrame(rows, RECORD)).selectExpr("valid", "ts IS NOT NULL AS has_time").first()
    assert tuple(row) == (valid, has_time)


def test_lookup_takes_the_version_in_force(spark):
    day = dt.timedelta(days=1)
    left = spark.createDataFrame([(i, "a", AT + k * day) for i, k in enumerate([-1, 0, 1, 4, 9])] + [(9, "b", AT), (10, None, AT)],
                                 "id int, key string, ts timestamp")
    right = spark.createDataFrame([("a", AT, 0, "v1"), ("a", AT + day, 0, "v2"), ("a", AT + day, 1, "v3"), ("a", AT + 5 * day, 0, "v4")],
                                  "key string, since timestamp, n int, version string")
    got = asof_join(left, right, ["key"], "ts", ["since", "n"], "since", ["version"]).collect()
    assert {r.id: r.version for r in got} == {0: None, 1: "v1", 2: "v3", 3: "v3", 4: "v4", 9: None, 10: None}
    assert all(r._matched == (r.version is not None) for r in got)


def test_landing_keeps_lagging_partitions_and_drops_replayed_records(spark, tmp_path):
    def land(rows):
        spark.createDataFrame(rows, RECORD).write.mode("append").parquet(f"{tmp_path}/topic")
        topic = spark.readStream.schema(RECORD).parquet(f"{tmp_path}/topic")
        run_available(streams.land_events_query(topic, f"{tmp_path}/table", f"{tmp_path}/bad", f"{tmp_path}/checkpoint"))
        return (sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/table").select("kafka_partition", "kafka_offset").collect()),
                sorted(r.kafka_offset for r in spark.read.parquet(f"{tmp_path}/bad").collect()))

    hours = [AT + dt.timedelta(hours=h) for h in range(6)]
    ahead = [(0, i, None, GOOD, t) for i, t in enumerate(hours)]
    behind = [(1, i, None, GOOD if i else "{", t) for i, t in enumerate(hours)]
    assert land(ahead) == ([(0, i) for i in range(6)], [])
    whole = ([(0, i) for i in range(6)] + [(1, i) for i in range(1, 6)], [0])
    assert land(behind) == whole
    assert land(ahead[2:] + behind[:3]) == whole


@pytest.mark.parametrize("block_seconds", [1, 7, 3600])
def test_watermark_does_not_depend_on_the_block_width(spark, block_seconds):
    minutes = [5, 3, None, 9, 2, 200, 100, 300]
    rows = [(i, AT + dt.timedelta(minutes=25 * (i // 2)), AT + dt.timedelta(minutes=m)) for i, m in enumerate(minutes) if m is not None]
    df = spark.createDataFrame(rows, "seq int, arrival_ts timestamp, event_ts timestamp")
    got = with_watermark(df, ["arrival_ts", "seq"], "event_ts", 60, block_seconds=block_seconds).collect()
    after = {0: None, 1: 4, 3: 4, 4: 8, 5: 8, 6: 199, 7: 199}
    assert {r.seq: r.watermark for r in got} == {i: m and AT + dt.timedelta(minutes=m) for i, m in after.items()}
