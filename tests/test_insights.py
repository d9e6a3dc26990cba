"""Report jobs against their reference SQL, which reads the decoded topics."""

import pytest
from conftest import assert_same, duck

from eventflow.plans import events, insights, metrics
from eventflow.plans import insights_sql as Q

CASES = [
    ("session_conversion", ["channel", "day"]),
    ("late_event_share_by_partition", ["kafka_partition", "hour"]),
    ("abandoned_carts", ["user_id", "product_id"]),
    ("path_limit_what_if", ["channel", "path_limit"]),
    ("host_silences", ["host_ip", "silent_from"]),
    ("related_products", ["product_id", "rank"]),
    ("metric_host_anomalies", ["kafka_partition", "kafka_offset", "field"]),
    ("topic_quality_report", ["topic", "kafka_partition", "day"]),
    ("user_retention", ["cohort_day", "days_later"]),
    ("hourly_peak_sessions", ["hour"]),
    ("cross_channel_purchases", ["channel", "view_channel"]),
    ("common_purchase_routes", ["channel", "rank"]),
    ("cluster_memory_usage", ["cluster", "hour"]),
]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def decoded(spark, request, tmp_path_factory):
    """The folder and a connection that also knows the decoded topics, which have tests of their own."""
    base, out = request.getfixturevalue(request.param), tmp_path_factory.mktemp("decoded")
    con = duck(base)
    place = ["kafka_partition AS part", "kafka_offset AS pos"]
    ev, cfg, met = events.events(spark, base), events.configs(spark, base), metrics.metrics(spark, base)
    valid = [df.selectExpr(f"'{t}' AS topic_name", *place) for t, df in (("event_msgs", ev), ("config_msgs", cfg), ("metric_msgs", met))]
    views = {"ev": ev, "paths": events.purchase_paths(spark, base), "metrics": met.select("host_ip", "ingest_ts"),
             "sessions": events.user_sessions(spark, base), "ordered": events.ordered_path_events(spark, base),
             "memory": met.where("name = 'mem' AND host_ip IS NOT NULL AND cluster IS NOT NULL").selectExpr(
                 "host_ip", "cluster", "ingest_ts", "kafka_partition", "kafka_offset", "fields['used'] AS used", "fields['max'] AS max"
             ).where("used IS NOT NULL AND max IS NOT NULL"),
             "fields": metrics.field_values(met).where("ts IS NOT NULL"),
             "valid": valid[0].union(valid[1]).union(valid[2])}
    for name, df in views.items():
        df.write.parquet(f"{out}/{name}")
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
        for column, kind in con.execute(f"SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = '{name}'").fetchall():
            if kind == "TIMESTAMP WITH TIME ZONE":
                con.execute(f"ALTER TABLE {name} ALTER {column} TYPE TIMESTAMP")
    return base, con


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, decoded, name, key):
    base, con = decoded
    sql = getattr(Q, name.upper())
    columns = ", ".join(getattr(insights, name)(spark, base).columns)
    assert_same(getattr(insights, name)(spark, base), con, f"SELECT {columns} FROM ({sql})", key)


def test_most_open_sessions_of_each_hour(spark):
    import datetime as dt

    from eventflow.operators.overlaps import hourly_peaks
    at = lambda hour, minute=0: dt.datetime(2026, 3, 1, hour, minute)
    spans = [(at(9, 50), at(10, 30)), (at(10, 10), at(10, 40)), (at(10, 30), at(11)), (at(14, 20), at(17)), (at(20), at(20)), (None, at(9))]
    got = hourly_peaks(spark.createDataFrame(spans, "a timestamp, b timestamp"), "a", "b").orderBy("hour").collect()
    assert [tuple(r) for r in got] == [(at(9), 1, 1, at(9, 50)), (at(10), 2, 2, at(10, 10)), (at(14), 1, 1, at(14, 20)),
                                       (at(15), 0, 1, at(15)), (at(16), 0, 1, at(16))]


def test_pairs_of_one_large_group_are_all_counted(spark):
    from eventflow.operators.together import shared_groups
    rows = [(None, i % 1000) for i in range(2000)] + [("b", 5), ("b", 7), ("c", 5), ("c", None)]
    got = shared_groups(spark.createDataFrame(rows, "g string, item int"), ["g"], "item", block_items=64)
    assert got.count() == got.distinct().count() == 1000 * 999 // 2
    assert [tuple(r) for r in got.where("shared > 1 OR a >= b").collect()] == [(5, 7, 2)]


def test_history_before_each_row(spark):
    import datetime as dt
    import random
    import statistics

    from eventflow.operators.history import trailing_stats
    start, rng = dt.datetime(2026, 11, 2), random.Random(3)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    rows = [(0, "a", at(0), 10.0), (1, "a", at(1), 12.0), (2, "a", at(3599), 14.0), (3, "a", at(3600), 18.0), (4, "a", at(3600), 18.5)]
    rows += [(5 + i, rng.choice([None, "b"]), at(rng.randrange(0, 20_000, 40)), 1e9 + rng.choice([0.1, 0.1, 0.3])) for i in range(800)]
    rows += [(900, "c", None, 1.0), (901, "c", at(0), None)]
    got = {r.id: r for r in trailing_stats(spark.createDataFrame(rows, "id int, key string, ts timestamp, value double"), ["key"], "ts", "value", 3600).collect()}
    assert len(got) == 805
    for i, key, ts, _ in rows[:805]:
        past = [v for _, k, t, v in rows[:805] if k == key and dt.timedelta(0) < ts - t <= dt.timedelta(hours=1)]
        assert got[i].samples == len(past)
        assert got[i].mean == (None if not past else past[0] if len(set(past)) == 1 else pytest.approx(statistics.fmean(past), rel=1e-14))
        assert got[i].stddev == (None if len(past) < 2 else pytest.approx(statistics.stdev(past), rel=1e-6, abs=0))
    assert (got[3].mean, got[3].stddev) == (12, 2) == (got[4].mean, got[4].stddev)
