"""Tuple jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest
from conftest import assert_same, duck

from eventflow.plans import tuples as P
from eventflow.plans import tuples_sql as Q

CASES = [
    ("running_sums", ["seq"]),
    ("running_reduce_sums", ["seq"]),
    ("running_aggregate_sums", ["seq"]),
    ("running_value_lists", ["seq"]),
    ("running_frequencies", ["seq"]),
    ("ttl_running_sums", ["seq"]),
    ("count_window_sums", ["seq"]),
    ("unique_values_running", ["seq"]),
    ("unique_visitors_to_kv", ["kv_key"]),
    ("latest_value_kv", ["kv_key"]),
    ("hash_field_upsert", ["field"]),
    ("sliding_window_sums", ["key", "window_start"]),
    ("tumbling_window_totals", ["window_start"]),
    ("session_sums", ["key", "session_start"]),
    ("tuple_watermarks", ["seq"]),
    ("late_data_window_sums", ["key", "window_start"]),
    ("late_rows_side_output", ["seq"]),
    ("window_lateness_counts", ["class"]),
    ("allowlist_filter", ["seq"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_tuple_job_matches_sql(spark, sf_dir, name, key):
    assert_same(getattr(P, name)(spark, sf_dir), duck(sf_dir), getattr(Q, name.upper()), key)


@pytest.mark.parametrize("name,key", CASES)
def test_tuple_job_on_odd_rows(spark, odd_dir, name, key):
    assert_same(getattr(P, name)(spark, odd_dir), duck(odd_dir), getattr(Q, name.upper()), key)
