"""Repaired user events: made-up payloads with known results, and the counts of a landed topic."""

import datetime as dt
import json

from eventflow.plans import events, recovery
from eventflow.sources.tables import SCHEMAS

# made-up payloads, some of them damaged on purpose
GOOD = {"userId": "u ", "channel": "web", "eventType": "PURCHASE", "eventTime": 1_700_000_000_000, "data": {"productId": 5, "price": 2.50, "amount": 3}}


def _records(spark, payloads):
    at = dt.datetime(2026, 1, 2)
    return spark.createDataFrame([(0, i, None, p, at) for i, p in enumerate(payloads)],
                                 "kafka_partition int, kafka_offset long, msg_key string, payload string, ingest_ts timestamp"
                                 ).select(*[c for c in SCHEMAS["event_msgs"].names])


def test_only_the_named_repairs_are_made(spark, tmp_path):
    changes = [{}, {"eventType": " Purchase  "}, {"eventType": "\tPURCHASE"}, {"eventType": "click"}, {"eventTime": "2026-02-28 23:59:59"},
               {"eventTime": "2026-02-30 00:00:00"}, {"eventTime": "2026-02-28 23:59:59\n"}, {"eventTime": "2026-2-28 23:59:59"},
               {"eventType": "view_product", "eventTime": "2026-03-01 00:00:00"}, {"eventType": "purchase", "userId": None},
               {"eventType": "purchase", "eventTime": "1700000000001"}, {"eventType": "purcha\u017fe"}]
    payloads = [json.dumps(GOOD | c) for c in changes] + [None, "", '{"eventType": "purchase"', json.dumps([GOOD])]
    table = recovery.event_table(spark, f"{tmp_path}/events")
    for _ in range(2):
        recovery.land_records(table, _records(spark, payloads))
        recovery.recover_events(table)
    rows = table.read().collect()
    assert sorted(r.kafka_offset for r in rows) == list(range(len(payloads)))
    got = {r.kafka_offset: (r.reason, r.event_type, r.event_time) for r in rows if r.landed}
    utc = lambda ms: dt.datetime.fromtimestamp(ms / 1000)
    at = utc(GOOD["eventTime"])
    day = dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=dt.UTC).timestamp() * 1000
    assert got == {0: (None, "PURCHASE", at), 1: ("bad_type", "PURCHASE", at), 4: ("bad_time", "PURCHASE", utc(day)),
                   8: ("bad_type", "VIEW_PRODUCT", utc(day + 1000)), 10: ("bad_type", "PURCHASE", utc(1_700_000_000_001))}
    assert all((r.user_id, r.channel, r.product_id, r.price, r.amount) == ("u ", "web", 5, 2.5, 3) for r in rows if r.landed)
    assert all(r.payload == payloads[r.kafka_offset] for r in rows if not r.landed)


def test_recovered_events_were_rejected_before(spark, small_dir, tmp_path):
    first, again = (recovery.recover_rejected_events(spark, small_dir, f"{tmp_path}/events").collect() for _ in range(2))
    rejected = {(r.kafka_partition, r.kafka_offset): r for r in events.rejected_user_events(spark, small_dir).collect()}
    assert first and sorted(first) == sorted(again)
    for r in first:
        was = rejected[r.kafka_partition, r.kafka_offset]
        sent = json.loads(was.payload)
        assert (r.reason, r.user_id, r.channel) == (was.reason, sent["userId"], sent["channel"])
        assert r.event_type == sent["eventType"].strip(" ").upper()
    fixable = [k for k, r in rejected.items() if r.reason == "bad_type" and isinstance(t := json.loads(r.payload).get("eventType"), str)
               and t.strip(" ").upper() in ("PURCHASE", "VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART")]
    assert len(fixable) >= len([r for r in first if r.reason == "bad_type"])
