"""Streaming forms, fed in arrival-ordered slices with a restart after each,
end with the same rows as the table forms of the same jobs."""

import math

import pytest

from eventflow.plans import events as EV
from eventflow.plans import pairs as PA
from eventflow.plans import streams as ST
from eventflow.plans import text as TX
from eventflow.plans import tuples as TU

CASES = [
    ("running_sums_stream", TU.running_sums),
    ("count_window_sums_stream", TU.count_window_sums),
    ("unique_visitors_stream", TU.unique_values_running),
    ("running_frequencies_stream", TU.running_frequencies),
    ("running_value_lists_stream", TU.running_value_lists),
    ("ttl_running_sums_stream", TU.ttl_running_sums),
    ("session_sums_stream", TU.session_sums),
    ("unique_visitors_stream_store", TU.unique_visitors_to_kv),
    ("allowlist_filter_stream", TU.allowlist_filter),
    ("trending_words_stream", TX.trending_words),
    ("land_user_events", EV.decode_user_events),
    ("hourly_revenue_stream", EV.hourly_channel_revenue),
    ("purchase_path_tracker_stream", EV.purchase_path_tracker),
    ("pattern_pairs_stream", PA.pattern_pairs),
    ("tumbling_window_join_stream", PA.tumbling_window_join),
    ("sliding_window_join_stream", PA.sliding_window_join),
    ("late_data_stream", TU.late_data_window_sums),
    ("late_data_stream_side_output", TU.late_rows_side_output),
]


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else
                         (tuple(sorted(v.items())) if isinstance(v, dict) else v) for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name,table_form", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_matches_table_form(spark, request, folder, name, table_form):
    base = request.getfixturevalue(folder)
    expected = table_form(spark, base)
    got = getattr(ST, name)(spark, base)
    cols = expected.columns
    assert _rows(got, cols) == _rows(expected, cols)


def test_latest_revenue_row_holds_the_whole_window(spark, small_dir):
    rp = ST._replay(spark, small_dir, "revenue-test", {"event_msgs": "ingest_ts"}, 3)
    out = rp.output("windows")
    rp.run(lambda: [ST.hourly_revenue_query(rp.stream("event_msgs"), out, rp.checkpoint("windows"))])
    expected = EV.hourly_channel_revenue(spark, small_dir)
    latest = ST.latest_per_key(out, spark, ["channel", "window_start"])
    assert _rows(latest, expected.columns) == _rows(expected, expected.columns)


def test_relay_copies_every_payload_once_per_position(spark, small_dir):
    from eventflow.sources.tables import read_table
    got = ST.metric_topic_relay(spark, small_dir)
    src = (read_table(spark, small_dir, "metric_msgs").where("payload IS NOT NULL")
           .dropDuplicates(["kafka_partition", "kafka_offset"])
           .selectExpr("kafka_partition AS source_partition", "kafka_offset AS source_offset",
                       "payload AS value"))
    assert _rows(got, src.columns) == _rows(src, src.columns)


def test_streams_that_run_ahead_of_each_other_lose_no_pair(spark, small_dir, tmp_path):
    from eventflow.sources.tables import read_table
    from eventflow.streaming.replay import run_available
    grades, salaries = (read_table(spark, small_dir, t) for t in ("grades", "salaries"))
    # all grades come first, then the salaries from the last to the first
    latest = salaries.agg({"seq": "max"}).first()[0]
    batches = [("grades", grades), ("salaries", salaries.where(f"seq > {latest // 2}")), ("salaries", salaries.where(f"seq <= {latest // 2}"))]
    for name, rows in batches:
        grades.limit(0).write.mode("append").parquet(f"{tmp_path}/grades")
        salaries.limit(0).write.mode("append").parquet(f"{tmp_path}/salaries")
        rows.write.mode("append").parquet(f"{tmp_path}/{name}")
        both = [spark.readStream.schema(df.schema).parquet(f"{tmp_path}/{n}") for n, df in (("grades", grades), ("salaries", salaries))]
        run_available(ST.window_join_query(*both, f"{tmp_path}/pairs", f"{tmp_path}/checkpoint"))
    expected = PA.tumbling_window_join(spark, small_dir)
    assert _rows(spark.read.parquet(f"{tmp_path}/pairs"), expected.columns) == _rows(expected, expected.columns)


def test_relay_refuses_its_own_topic(spark, small_dir):
    stream = spark.readStream.schema("kafka_partition int, kafka_offset bigint, payload string, "
                                     "ingest_ts timestamp").parquet(f"{small_dir}/metric_msgs.parquet")
    with pytest.raises(ValueError):
        ST.relay_query(stream, "metrics", "metrics", "parquet", {}, "/nonexistent")
