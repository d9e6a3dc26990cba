"""User-event and config jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest
from conftest import assert_same, duck

from eventflow.plans import events as P
from eventflow.plans import events_sql as Q

CASES = [
    ("decode_user_events", ["kafka_partition", "kafka_offset"]),
    ("rejected_user_events", ["kafka_partition", "kafka_offset"]),
    ("dedupe_event_records", ["kafka_partition", "kafka_offset"]),
    ("duplicate_payloads", ["payload"]),
    ("partition_offset_gaps", ["kafka_partition"]),
    ("hourly_channel_revenue", ["channel", "window_start"]),
    ("product_funnel", ["product_id"]),
    ("daily_unique_users", ["channel", "day"]),
    ("skew_safe_user_counts", ["user_id"]),
    ("event_type_sliding_counts", ["event_type", "window_start"]),
    ("user_purchase_totals", ["user_id", "channel"]),
    ("event_ingest_lag", ["channel", "hour"]),
    ("purchase_paths", ["purchase_partition", "purchase_offset"]),
    ("decode_config_msgs", ["kafka_partition", "kafka_offset"]),
    ("purchase_path_tracker", ["purchase_partition", "purchase_offset"]),
    ("unique_visitors_per_product", ["kafka_partition", "kafka_offset"]),
    ("user_sessions", ["user_id", "session_start"]),
    ("top_viewed_products", ["window_start", "rank"]),
    ("user_event_watermarks", ["kafka_partition", "kafka_offset"]),
    ("open_purchase_paths", ["user_id", "channel"]),
    ("events_with_config", ["kafka_partition", "kafka_offset"]),
    ("channel_config_history", ["kafka_partition", "kafka_offset"]),
    ("upsert_channel_configs", ["channel"]),
    ("ordered_path_events", ["purchase_partition", "purchase_offset"]),
    ("purchase_path_length_stats", ["channel", "day"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, key):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), getattr(Q, name.upper()), key, rel=1e-9)
