"""Merging config messages into the current-config table is idempotent and order-proof."""

import tempfile

from eventflow.plans import events as EV


def _rows(df):
    return sorted(tuple(r) for r in df.select("channel", "register_date", "history_purchase_times",
                                              "max_purchase_path_length", "updated_at").collect())


def test_replays_and_late_old_messages_change_nothing(spark, sf_dir):
    cfg = EV.configs(spark, sf_dir)
    table = EV.config_table(spark, f"{tempfile.mkdtemp(prefix='upsert-')}/log")
    EV.merge_configs(table, cfg)
    once = _rows(table.read())
    EV.merge_configs(table, cfg)
    first_half = cfg.orderBy("ingest_ts", "kafka_offset").limit(max(1, cfg.count() // 2))
    EV.merge_configs(table, first_half)
    assert _rows(table.read()) == once
    assert once == _rows(EV.latest_configs(cfg))


def test_compaction_keeps_the_current_content(spark, sf_dir):
    cfg = EV.configs(spark, sf_dir)
    root = tempfile.mkdtemp(prefix="upsert-")
    table = EV.config_table(spark, f"{root}/log")
    EV.merge_configs(table, cfg)
    EV.merge_configs(table, cfg)
    compacted = table.compact(f"{root}/compact")
    assert _rows(compacted.read()) == _rows(table.read())
