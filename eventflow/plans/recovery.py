"""Reprocess quarantined user events: repair what producers spell wrongly, and land what is valid then.

One table holds every record of the topic, either landed or in quarantine.
Recovering a record appends a newer version of it, which moves it from one to
the other in a single commit, so a job that stops halfway or runs again
neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.plans.events import records
from eventflow.session import scratch_path
from eventflow.sources import codecs
from eventflow.sources.tables import RECORD_KEY
from eventflow.sources.upsert import UpsertTable

_FIELDS = ["userId", "channel", "eventType", "eventTime", "data"]
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repaired_payload(payload: str) -> Column:
    """The payload with its type in capitals without outer spaces, and a written-out UTC time in milliseconds.

    Texts that are no JSON object, and all other values, stay as they are.
    """
    v = J.parse_fields(payload, _FIELDS)
    kind, time = (F.when(J.is_string(J.text(v[f])), J.string_value(v[f])) for f in ("eventType", "eventTime"))
    written = F.when(time.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                     F.unix_millis(F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss"))))
    repaired = {"eventType": F.translate(F.trim(kind), _LOWER, _UPPER), "eventTime": written}
    fields = [F.coalesce(repaired[f].cast("variant"), v[f]) if f in repaired else v[f] for f in _FIELDS]
    return F.when(J.is_object(v, payload), F.to_json(F.struct(*[c.alias(f) for c, f in zip(fields, _FIELDS)]))).otherwise(F.col(payload))


def event_table(spark: SparkSession, path: str) -> UpsertTable:
    """Every user-event record: ``landed`` ones with typed fields, the others with payload and ``reason``."""
    return UpsertTable(spark, path, RECORD_KEY, ["attempt"])


def land_records(table: UpsertTable, topic: DataFrame) -> None:
    """Add a topic's records to the table; records that are in it already stay as they are."""
    checked = codecs.events_with_reason(topic, dedupe=True)
    table.apply(checked.select("*", F.col("reason").isNull().alias("landed"), F.lit(0).alias("attempt")))


def recover_events(table: UpsertTable) -> None:
    """Land the quarantined records that are valid once repaired; ``reason`` still tells why each was rejected."""
    rejected = table.read().where("NOT landed").select(*RECORD_KEY, "ingest_ts", F.col("reason").alias("was"), "payload")
    checked = codecs.evaluate_once(codecs.user_event_fields(rejected.withColumn("payload", repaired_payload("payload"))))
    table.apply(checked.where("reason IS NULL").select(
        *RECORD_KEY, "ingest_ts", F.col("was").alias("reason"), F.lit(None).cast("string").alias("payload"),
        *codecs.USER_EVENT_COLUMNS[3:], F.lit(True).alias("landed"), F.lit(1).alias("attempt")))


def recover_rejected_events(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """User events that were rejected only for the spelling of their type or the form of their time."""
    table = event_table(spark, path or scratch_path(spark, "user-events"))
    land_records(table, records(spark, base))
    recover_events(table)
    return table.read().where("landed AND reason IS NOT NULL").select(
        *RECORD_KEY, "ingest_ts", "reason", *codecs.USER_EVENT_COLUMNS[3:])
