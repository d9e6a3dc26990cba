"""Jobs without an exact SQL form, checked by their laws: encoders round-trip, and
approximate answers stay within their stated bounds of the exact ones."""

import bisect
import json
from collections import defaultdict

import pytest

from eventflow.plans import events as EV
from eventflow.plans import metrics as M
from eventflow.sources import codecs


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_metric_messages_decode_back_to_their_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    original = M.metrics(spark, base).select("kafka_partition", "kafka_offset", "name", "ts", "fields", "tags")
    encoded = M.encode_metric_msgs(spark, base)
    decoded = codecs.metric_fields(encoded.withColumnRenamed("value", "payload")).select(
        "kafka_partition", "kafka_offset", "valid", "name", "ts", "fields", "tags")
    assert decoded.where("NOT valid").count() == 0
    got = {(r[0], r[1]): (r[3], r[4], dict(r[5]), dict(r[6])) for r in decoded.collect()}
    exp = {(r[0], r[1]): (r[2], r[3], dict(r[4]), dict(r[5])) for r in original.collect()}
    assert got == exp


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_path_results_parse_back_to_reported_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    reported = {(r.purchase_partition, r.purchase_offset): r for r in EV.purchase_path_tracker(spark, base).collect()}
    msgs = EV.encode_path_results(spark, base).collect()
    assert len(msgs) == len(reported)
    for m in msgs:
        r = reported[(m.purchase_partition, m.purchase_offset)]
        body = json.loads(m.value)
        assert m.msg_key == r.user_id
        assert set(body) == {"userId", "channel", "configChannel", "purchasePathLength", "eventTypeCounts"}
        assert (body["userId"], body["channel"], body["configChannel"], body["purchasePathLength"]) == (
            r.user_id, r.channel, r.config_channel, r.purchase_path_length)
        assert body["eventTypeCounts"] == dict(r.event_type_counts)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_unique_users_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {(r.channel, r.day): r.users for r in EV.daily_unique_users(spark, base).collect()}
    approx = {(r.channel, r.day): r.users_estimate for r in EV.approx_daily_unique_users(spark, base).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_quantiles_within_one_percent_of_rank(spark, request, folder):
    base = request.getfixturevalue(folder)
    values = defaultdict(list)
    for r in M.metric_field_values(spark, base).select("name", "host_ip", "field", "value").collect():
        values[(r.name, r.host_ip, r.field)].append(r.value)
    got = {(r.name, r.host_ip, r.field): r for r in M.approx_metric_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for k, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[k]
        assert r.samples == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in vals
            lo, hi = bisect.bisect_left(vals, est) + 1, bisect.bisect_right(vals, est)
            target = q * n
            # some rank held by the returned value lies within 1% of n of q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (k, q, est, lo, hi, n)
