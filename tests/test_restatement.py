"""Restated purchase paths and the effect of config changes, against a model that takes one event after the other."""

from collections import Counter, defaultdict

import pytest

from eventflow.plans import events, insights


def judged(rows, configs, order, at):
    """Length and verdict of every purchase's path, by topic position."""
    seen, out = Counter(), {}
    for e in sorted(rows, key=order):
        user = (e.user_id, e.channel)
        seen[user] += 1
        if e.event_type == "PURCHASE":
            known = [c for c in configs[e.channel] if c.ingest_ts <= getattr(e, at)]
            limit, history = (known[-1].max_purchase_path_length, known[-1].history_purchase_times) if known else (3, 0)
            out[e.kafka_partition, e.kafka_offset] = seen[user], seen[user] > limit and history < 10
            seen[user] = 0
    return out


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def topics(spark, request):
    base = request.getfixturevalue(request.param)
    configs = defaultdict(list)
    for c in sorted(events.configs(spark, base).collect(), key=lambda c: (c.ingest_ts, c.kafka_offset)):
        configs[c.channel].append(c)
    rows = events.events(spark, base).collect()
    arrival = lambda e: (e.ingest_ts, e.kafka_partition, e.kafka_offset)
    return base, rows, configs, judged(rows, configs, arrival, "ingest_ts"), arrival


def test_restated_paths(spark, topics):
    base, rows, configs, live, arrival = topics
    restated = judged(rows, configs, lambda e: (e.event_time, arrival(e)), "event_time")
    expected = {k: ("missed" if restated[k][1] else "false_alarm", live[k][0], restated[k][0])
                for k in live if live[k][1] != restated[k][1]}
    got = insights.path_report_restatement(spark, base).collect()
    assert {(r.purchase_partition, r.purchase_offset): (r.verdict, r.live_length, r.restated_length) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_counts_around_config_changes(spark, topics):
    base, rows, configs, live, _ = topics
    expected = {}
    for channel, versions in configs.items():
        old, changes = (3, 0), []
        for c in versions:
            new = (c.max_purchase_path_length, c.history_purchase_times)
            if new != old:
                changes.append((c, old, new))
            old = new
        bought = [e for e in rows if e.channel == channel and e.event_type == "PURCHASE"]
        marks = [None, *[c.ingest_ts for c, _, _ in changes], None]

        def count(start, end):
            inside = [live[e.kafka_partition, e.kafka_offset][1] for e in bought
                      if (start is None or e.ingest_ts >= start) and (end is None or e.ingest_ts < end)]
            return len(inside), sum(inside)

        for i, (c, before, after) in enumerate(changes):
            expected[c.kafka_partition, c.kafka_offset] = (
                channel, c.ingest_ts, before[0], after[0], before[1], after[1],
                *count(marks[i], marks[i + 1]), *count(marks[i + 1], marks[i + 2]))
    got = insights.config_change_impact(spark, base).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected
    assert len(got) == len(expected) > 0
