"""Metric jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest
from conftest import assert_same, duck

from eventflow.plans import metrics as P
from eventflow.plans import metrics_sql as Q

CASES = [
    ("decode_metric_msgs", ["kafka_partition", "kafka_offset"]),
    ("metric_field_values", ["kafka_partition", "kafka_offset", "field"]),
    ("host_metric_gauge", ["name", "host_ip", "field"]),
    ("host_recent_distribution", ["name", "host_ip", "field"]),
    ("metric_sample_counts", ["name", "host_ip"]),
    ("metric_event_rate", ["name", "span_start"]),
    ("metric_minute_rollup", ["name", "host_ip", "field", "window_start"]),
    ("metric_bucket_labels", ["kafka_partition", "kafka_offset"]),
    ("metric_time_buckets", ["bucket"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, key):
    base = request.getfixturevalue(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), getattr(Q, name.upper()), key, rel=1e-9)
