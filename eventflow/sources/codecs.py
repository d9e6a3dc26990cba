"""Decode raw topic payloads into typed rows, and encode rows back into JSON.

Decoders never throw on bad input: every record comes out once, either typed
or with the first reason it failed, so invalid records can be quarantined
instead of failing the job.  Parsing uses the VARIANT type (see
:mod:`eventflow.functions.json`) so JSON types are checked exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.sources.tables import RECORD_KEY, dedupe_records

# The four user-event types, matched exactly (case and spaces matter).
EVENT_TYPES = ("VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE")
PURCHASE = "PURCHASE"

# Config used for a channel before any config message for it has arrived.
DEFAULT_CONFIG = {"channel": "APP", "register_date": "2018-01-01",
                  "history_purchase_times": 0, "max_purchase_path_length": 3}

_V = "_v"  # name of the parsed VARIANT column while decoding


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, or null when all pass."""
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def user_event_fields(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) and the typed user-event columns.

    Checks, first failure wins: null payload, not a JSON object, userId not a
    string, channel not a string, eventType not one of :data:`EVENT_TYPES`,
    eventTime neither a JSON integer nor a string of decimal digits.  The
    JSON text of each field is computed once, below the filter on ``reason``.
    """
    j = J.parse_fields("payload", ["userId", "channel", "eventType", "eventTime", "data"])
    parsed = records.withColumn(_V, j)
    v = F.col(_V)
    texts = parsed.select(
        *records.columns, v.alias(_V), J.is_object(v, "payload").alias("_obj"),
        J.text(v["userId"]).alias("_uid"), J.text(v["channel"]).alias("_ch"),
        J.text(v["eventType"]).alias("_et"), J.integer_or_digits(v["eventTime"]).alias("_tm"),
        J.text(v["data"], "$.productId").alias("_pid"), J.text(v["data"], "$.price").alias("_pr"),
        J.text(v["data"], "$.amount").alias("_am"))
    event_time = J.millis_to_ts(F.col("_tm"))
    quoted_types = [f'"{t}"' for t in EVENT_TYPES]
    reason = _first_failure([
        ("null_payload", F.col("payload").isNull()),
        ("bad_json", ~F.col("_obj")),
        ("bad_user", ~J.is_string(F.col("_uid"))),
        ("bad_channel", ~J.is_string(F.col("_ch"))),
        ("bad_type", ~F.coalesce(F.col("_et").isin(*quoted_types), F.lit(False))),
        ("bad_time", event_time.isNull()),
    ])
    return (texts
            .withColumn("reason", reason)
            .withColumn("user_id", J.string_value(v["userId"]))
            .withColumn("channel", J.string_value(v["channel"]))
            .withColumn("event_type", J.string_value(v["eventType"]))
            .withColumn("event_time", event_time)
            .withColumn("product_id", J.number_value(F.col("_pid"), "int"))
            .withColumn("price", J.number_value(F.col("_pr"), "double"))
            .withColumn("amount", J.number_value(F.col("_am"), "int"))
            .drop(_V, "_obj", "_uid", "_ch", "_et", "_tm", "_pid", "_pr", "_am"))


USER_EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "ingest_ts", "user_id", "channel",
                      "event_type", "event_time", "product_id", "price", "amount"]


def events_with_reason(records: DataFrame, dedupe: bool = False) -> DataFrame:
    """Every record with its first failed check, and its typed fields or its payload."""
    f = user_event_fields(records)
    typed = f.select("kafka_partition", "kafka_offset", "ingest_ts", "reason",
                     F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
                     *USER_EVENT_COLUMNS[3:])
    # The reason filter must stay above the projection that parses: pushed
    # below it, a filter evaluates the parse again for every field it names.
    # The de-duplicating aggregate keeps it above; without it, a one-row
    # generator does.
    return dedupe_records(typed) if dedupe else evaluate_once(typed)


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with later filters kept above the projection computing them.

    Catalyst pushes a filter on a computed column below the projection by
    inlining the column's expression, and a filter does not share common
    subexpressions, so an expensive expression (a JSON parse) would run once
    per reference.  Filters are never pushed through a generator's output;
    ``inline`` over a one-element array is such a generator and costs nothing.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_user_events(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed, valid user events: one row per distinct topic position.

    Parsing and projection happen before the de-duplicating shuffle, so only
    typed columns cross the network (payloads only for the few invalid records).
    """
    return valid_events(events_with_reason(records, dedupe))


def valid_events(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*USER_EVENT_COLUMNS)


def rejected_user_events(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """The quarantine: records failing validation, with the first failed check."""
    return invalid_events(events_with_reason(records, dedupe))


def invalid_events(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "ingest_ts", "reason", "payload"))


def config_fields(records: DataFrame) -> DataFrame:
    """Add ``valid`` and the typed config columns (null when invalid).

    Valid: a JSON object whose channel is a string and whose two limits are
    integers, as JSON numbers or as strings of an optional minus sign and digits.
    registerDate becomes a date only in the form yyyy-MM-dd; it never decides validity.
    """
    j = J.parse_fields("payload", ["channel", "registerDate", "historyPurchaseTimes",
                                   "maxPurchasePathLength"])
    parsed = records.withColumn(_V, j)
    v = F.col(_V)
    history = J.integer_or_digits(v["historyPurchaseTimes"], signed=True).try_cast("int")
    limit = J.integer_or_digits(v["maxPurchasePathLength"], signed=True).try_cast("int")
    date_text = F.when(J.is_string(J.text(v["registerDate"])), J.string_value(v["registerDate"]))
    register_date = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                           F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date"))
    valid = (J.is_object(v, "payload") & J.is_string(J.text(v["channel"]))
             & history.isNotNull() & limit.isNotNull())
    valid = F.coalesce(valid, F.lit(False))
    return (parsed
            .withColumn("valid", valid)
            .withColumn("channel", F.when(F.col("valid"), J.string_value(v["channel"])))
            .withColumn("register_date", F.when(F.col("valid"), register_date))
            .withColumn("history_purchase_times", F.when(F.col("valid"), history))
            .withColumn("max_purchase_path_length", F.when(F.col("valid"), limit))
            .drop(_V))


CONFIG_COLUMNS = ["kafka_partition", "kafka_offset", "ingest_ts", "valid", "channel",
                  "register_date", "history_purchase_times", "max_purchase_path_length"]


def decode_configs(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every distinct config record with ``valid`` and its typed fields."""
    out = config_fields(records).select(*CONFIG_COLUMNS)
    return dedupe_records(out) if dedupe else evaluate_once(out)


def rejected_configs(records: DataFrame) -> DataFrame:
    """Config records that cannot serve as a config, with their payload."""
    return evaluate_once(config_fields(records).select(*RECORD_KEY, "ingest_ts", "valid", "payload")).where("NOT valid").drop("valid")


def valid_configs(records: DataFrame) -> DataFrame:
    return decode_configs(records).where("valid").drop("valid")


def metric_fields(records: DataFrame) -> DataFrame:
    """Add ``valid`` and typed metric columns.

    Valid: a JSON object with a string name and an integer timeStamp, read as
    epoch milliseconds; ``ts`` is null where a timestamp cannot hold it.  ``fields`` keeps numeric entries as doubles, ``tags``
    keeps string entries; host_ip and cluster repeat those tags.
    """
    j = J.parse_fields("payload", ["name", "timeStamp", "fields", "tags"])
    parsed = records.withColumn(_V, j)
    v = F.col(_V)
    is_time = J.is_integer(v["timeStamp"])
    ts = J.millis_to_ts(F.when(is_time, J.text(v["timeStamp"]).try_cast("bigint")))
    valid = F.coalesce(J.is_object(v, "payload") & J.is_string(J.text(v["name"])) & is_time, F.lit(False))
    out = (parsed
           .withColumn("valid", valid)
           .withColumn("name", F.when(F.col("valid"), J.string_value(v["name"])))
           .withColumn("ts", F.when(F.col("valid"), ts))
           .withColumn("fields", F.when(F.col("valid"), J.numeric_map(v["fields"])))
           .withColumn("tags", F.when(F.col("valid"), J.string_map(v["tags"]))))
    return (out.withColumn("host_ip", F.try_element_at("tags", F.lit("host_ip")))
            .withColumn("cluster", F.try_element_at("tags", F.lit("cluster")))
            .drop(_V))


METRIC_COLUMNS = ["kafka_partition", "kafka_offset", "ingest_ts", "valid", "name", "ts",
                  "fields", "tags", "host_ip", "cluster"]


def decode_metrics(records: DataFrame, dedupe: bool = True) -> DataFrame:
    out = metric_fields(records).select(*METRIC_COLUMNS)
    return dedupe_records(out) if dedupe else evaluate_once(out)


def valid_metrics(records: DataFrame) -> DataFrame:
    return decode_metrics(records).where("valid").drop("valid")


def encode_json(df: DataFrame, fields: dict[str, Column], key: Column | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Serialize named column expressions into one JSON object per row.

    ``fields`` maps JSON field names to columns (maps become objects).  The
    result has ``keep`` columns, an optional ``msg_key`` and ``value``.
    """
    value = F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]))
    cols = [F.col(c) for c in (keep or [])]
    if key is not None:
        cols.append(key.alias("msg_key"))
    return df.select(*cols, value.alias("value"))


# Milliseconds beyond any timestamp: a message with them is valid and its time decodes to null.
NO_TIME = Decimal(10) ** 20


def encode_metrics(metrics: DataFrame) -> DataFrame:
    """Metric rows back to JSON messages that decode to the same rows, also where ``ts`` is null."""
    return encode_json(metrics, {
        "name": F.col("name"),
        "timeStamp": F.coalesce(F.unix_millis("ts").cast("decimal(21,0)"), F.lit(NO_TIME)),
        "fields": F.col("fields"),
        "tags": F.col("tags"),
    }, keep=["kafka_partition", "kafka_offset"])
