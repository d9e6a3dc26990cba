"""Jobs over the user-event and channel-config topics.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
landed topic tables, and returns a DataFrame; nothing is collected.
Arrival order of a topic is ``(ingest_ts, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.blocks import Prefix, keyed_prefix, time_block
from eventflow.operators.joins import asof_join, validity_ranges
from eventflow.operators.lateness import with_watermark
from eventflow.operators.paths import annotate_paths, summarize_paths, type_counts
from eventflow.operators.ranking import top_n
from eventflow.operators.windows import session_agg, window_agg
from eventflow.session import scratch_path
from eventflow.sources import codecs
from eventflow.sources.codecs import DEFAULT_CONFIG, EVENT_TYPES, PURCHASE
from eventflow.sources.tables import RECORD_KEY, TOPIC_ORDER, dedupe_records, read_table
from eventflow.sources.upsert import UpsertTable

USER = ["user_id", "channel"]
# Width of the time blocks that split one user's history for ordered scans.
PATH_BLOCK_SECONDS = 3600
# Purchases are reported only while the channel's history setting is below this.
HISTORY_LIMIT = 10


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_msgs")


def events(spark: SparkSession, base: str) -> DataFrame:
    """Valid, typed user events, one per distinct topic position."""
    return codecs.decode_user_events(records(spark, base))


def configs(spark: SparkSession, base: str) -> DataFrame:
    """Valid typed configs, one per distinct topic position."""
    return codecs.valid_configs(read_table(spark, base, "config_msgs"))


def _is(t: str) -> Column:
    return F.col("event_type") == t


# --- decoding and landing ---------------------------------------------------

def decode_user_events(spark: SparkSession, base: str) -> DataFrame:
    return events(spark, base)


def rejected_user_events(spark: SparkSession, base: str) -> DataFrame:
    return codecs.rejected_user_events(records(spark, base))


def decode_config_msgs(spark: SparkSession, base: str) -> DataFrame:
    return codecs.decode_configs(read_table(spark, base, "config_msgs"))


def dedupe_event_records(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_records(records(spark, base))


def duplicate_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Payload texts seen at two or more distinct topic positions (producer retries)."""
    distinct = dedupe_records(records(spark, base).where(F.col("payload").isNotNull())
                              .select(*RECORD_KEY, "payload", "ingest_ts"))
    return (distinct.groupBy("payload")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("last_ingest_ts"))
            .where(F.col("copies") >= 2))


def partition_offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Offset coverage per topic partition: present, missing and replayed records."""
    per_offset = (records(spark, base).groupBy(*RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("_copies"), F.min("ingest_ts").alias("_first"),
                       F.max("ingest_ts").alias("_last")))
    return (per_offset.groupBy("kafka_partition")
            .agg(F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("records"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("replayed_rows"),
                 F.min("_first").alias("first_ingest_ts"), F.max("_last").alias("last_ingest_ts"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("kafka_partition", "min_offset", "max_offset", "records", "missing",
                    "replayed_rows", "first_ingest_ts", "last_ingest_ts"))


# --- aggregates over valid events ------------------------------------------

def hourly_channel_revenue(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_window(events(spark, base))


def revenue_by_window(ev: DataFrame, size: str = "1 hour") -> DataFrame:
    priced = F.col("price").isNotNull() & F.col("amount").isNotNull()
    return window_agg(
        ev.where(_is(PURCHASE)), ["channel"], "event_time", size, None,
        [F.count(F.lit(1)).alias("purchases"), F.count_if(priced).alias("priced"),
         F.coalesce(F.sum(F.when(priced, F.col("price") * F.col("amount"))), F.lit(0.0))
         .alias("revenue")])


def product_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per product: events of each type and distinct viewers and buyers.

    Reduced first per (product, user), so distinct users come from a second
    hash aggregate rather than an expanded multi-distinct plan.
    """
    ev = events(spark, base).where(F.col("product_id").isNotNull())
    per_user = ev.groupBy("product_id", "user_id").agg(
        F.count_if(_is("VIEW_PRODUCT")).alias("v"), F.count_if(_is("ADD_TO_CART")).alias("a"),
        F.count_if(_is("REMOVE_FROM_CART")).alias("r"), F.count_if(_is(PURCHASE)).alias("p"))
    return per_user.groupBy("product_id").agg(
        F.sum("v").alias("views"), F.sum("a").alias("adds"), F.sum("r").alias("removes"),
        F.sum("p").alias("purchases"), F.count_if(F.col("v") > 0).alias("viewers"),
        F.count_if(F.col("p") > 0).alias("buyers"))


def daily_unique_users(spark: SparkSession, base: str) -> DataFrame:
    ev = events(spark, base).withColumn("day", F.to_date("event_time"))
    return ev.groupBy("channel", "day").agg(F.count_distinct("user_id").alias("users"),
                                           F.count(F.lit(1)).alias("events"))


def approx_daily_unique_users(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per channel and day (relative sd ``rsd``)."""
    ev = events(spark, base).withColumn("day", F.to_date("event_time"))
    return ev.groupBy("channel", "day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def unique_visitors_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Per event, distinct users seen so far for its product, in arrival order.

    A user counts from their first event of the product: the first arrival per
    (product, user) comes from a grouped minimum (map-side combined), and the
    running count of those first arrivals is a blocked prefix scan per product.
    """
    ev = events(spark, base).where(F.col("product_id").isNotNull())
    order = F.struct(*[F.col(c) for c in TOPIC_ORDER])
    first = (ev.groupBy("product_id", "user_id").agg(F.min(order).alias("_first"))
             .withColumn("_fp", F.col("_first.kafka_partition"))
             .withColumn("_fo", F.col("_first.kafka_offset")).drop("_first"))
    flagged = ev.join(first, ["product_id", "user_id"], "left").withColumn(
        "_new", ((F.col("kafka_partition") == F.col("_fp")) & (F.col("kafka_offset") == F.col("_fo")))
        .cast("int"))
    scanned = keyed_prefix(flagged, ["product_id"], TOPIC_ORDER,
                           time_block("ingest_ts", PATH_BLOCK_SECONDS),
                           [Prefix("visitors_so_far", F.col("_new"), "sum")])
    return scanned.select("kafka_partition", "kafka_offset", "product_id", "user_id",
                          F.col("visitors_so_far").cast("bigint"))


def user_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    ev = events(spark, base)
    return session_agg(ev, ["user_id"], "event_time", gap_minutes * 60,
                       [F.count(F.lit(1)).alias("events"), F.count_if(_is(PURCHASE)).alias("purchases")],
                       tiebreak=["kafka_partition", "kafka_offset"]).select(
        "user_id", "session_start", "session_end", "events", "purchases")


def top_viewed_products(spark: SparkSession, base: str) -> DataFrame:
    views = events(spark, base).where(_is("VIEW_PRODUCT") & F.col("product_id").isNotNull())
    counts = window_agg(views, ["product_id"], "event_time", "1 hour", "15 minutes",
                        [F.count(F.lit(1)).alias("views")])
    ranked = top_n(counts, ["window_start"], [F.col("views").desc(), F.col("product_id").asc()], 10)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "product_id", "views")


def skew_safe_user_counts(spark: SparkSession, base: str, salts: int = 0) -> DataFrame:
    """Exact events and purchases per user, whatever the skew.

    The hash aggregate combines map-side, so a hot user leaves each task as one
    partial row.  ``salts > 1`` adds an explicit first stage keyed by
    ``(user, hash(position) mod salts)`` for engines or settings without it.
    """
    ev = events(spark, base)
    if salts and salts > 1:
        salted = ev.withColumn("_salt", F.pmod(F.xxhash64(*RECORD_KEY), F.lit(salts)))
        part = salted.groupBy("user_id", "_salt").agg(F.count(F.lit(1)).alias("_e"),
                                                     F.count_if(_is(PURCHASE)).alias("_p"))
        return part.groupBy("user_id").agg(F.sum("_e").alias("events"), F.sum("_p").alias("purchases"))
    return ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"),
                                     F.count_if(_is(PURCHASE)).alias("purchases"))


def event_type_sliding_counts(spark: SparkSession, base: str) -> DataFrame:
    return window_agg(events(spark, base), ["event_type"], "event_time", "9 hours", "3 hours",
                      [F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")])


def user_purchase_totals(spark: SparkSession, base: str) -> DataFrame:
    priced = F.col("price").isNotNull() & F.col("amount").isNotNull()
    return (events(spark, base).where(_is(PURCHASE)).groupBy(*USER)
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("items"),
                 F.coalesce(F.sum(F.when(priced, F.col("price") * F.col("amount"))), F.lit(0.0))
                 .alias("spent"),
                 F.min("event_time").alias("first_purchase"), F.max("event_time").alias("last_purchase")))


def event_ingest_lag(spark: SparkSession, base: str) -> DataFrame:
    ev = events(spark, base).withColumn(
        "_lag", (F.unix_micros("ingest_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0))
    return (ev.groupBy("channel", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("_lag").alias("avg_lag_seconds"),
                 F.max("_lag").alias("max_lag_seconds"),
                 F.count_if(F.col("_lag") > 3600).alias("late_1h"),
                 F.count_if(F.col("_lag") > 86400).alias("late_24h")))


def user_event_watermarks(spark: SparkSession, base: str, delay_hours: int = 24) -> DataFrame:
    wm = with_watermark(events(spark, base), TOPIC_ORDER, "event_time", delay_hours * 3600)
    return wm.select("kafka_partition", "kafka_offset", "user_id", "event_time", "watermark",
                     (F.col("watermark").isNotNull() & (F.col("event_time") <= F.col("watermark")))
                     .alias("is_late"))


# --- purchase paths ---------------------------------------------------------

def path_rows(ev: DataFrame, by: str = "ingest_ts") -> DataFrame:
    """Valid events with ``path_no``: purchases of the same (user, channel) before them.

    Events are ordered by the time ``by``, equal times in arrival order.
    """
    order = [by, *[c for c in TOPIC_ORDER if c != by]]
    return annotate_paths(ev, USER, order, _is(PURCHASE), time_block(by, PATH_BLOCK_SECONDS))


def closed_paths(ev: DataFrame, by: str = "ingest_ts") -> DataFrame:
    """One row per purchase: the path it closes in the order of ``by``, with length and counts by type."""
    s = summarize_paths(
        path_rows(ev, by), USER,
        [F.count(F.lit(1)).cast("int").alias("path_length"),
         F.count_if(_is("VIEW_PRODUCT")).cast("int").alias("view_count"),
         F.count_if(_is("ADD_TO_CART")).cast("int").alias("add_count"),
         F.count_if(_is("REMOVE_FROM_CART")).cast("int").alias("remove_count"),
         F.min("ingest_ts").alias("first_arrival"),
         type_counts("event_type", EVENT_TYPES).alias("event_type_counts")],
        end_fields=["kafka_partition", "kafka_offset", "ingest_ts", "event_time"])
    return s.select(F.col("end.kafka_partition").alias("purchase_partition"),
                    F.col("end.kafka_offset").alias("purchase_offset"), *USER,
                    "path_length", "view_count", "add_count", "remove_count", "first_arrival",
                    F.col("end.ingest_ts").alias("purchase_arrival"),
                    F.col("end.event_time").alias("purchase_time"), "event_type_counts")


def purchase_paths(spark: SparkSession, base: str) -> DataFrame:
    return closed_paths(events(spark, base)).select(
        "purchase_partition", "purchase_offset", *USER, "path_length", "view_count", "add_count",
        "remove_count", "first_arrival", "purchase_arrival")


def open_purchase_paths(spark: SparkSession, base: str) -> DataFrame:
    """Events after each (user, channel)'s last purchase: paths that never closed."""
    s = summarize_paths(path_rows(events(spark, base)), USER,
                        [F.count(F.lit(1)).alias("pending_events"),
                         F.min("ingest_ts").alias("first_arrival"),
                         F.max("ingest_ts").alias("last_arrival")],
                        end_fields=["kafka_offset"], closed=False)
    return s.select(*USER, "pending_events", "first_arrival", "last_arrival")


def with_config(df: DataFrame, cfg: DataFrame, time_col: str) -> DataFrame:
    """Attach the channel config in force at ``time_col``, else the default config.

    The config in force is the valid config of the exact channel with the
    greatest ``(ingest_ts, kafka_offset)`` among those that arrived at or
    before the row.
    """
    right = cfg.select("channel", "ingest_ts", "kafka_offset",
                       F.col("register_date").alias("_c_register_date"),
                       F.col("history_purchase_times").alias("_c_history"),
                       F.col("max_purchase_path_length").alias("_c_limit"))
    j = asof_join(df, right, ["channel"], time_col, ["ingest_ts", "kafka_offset"], "ingest_ts",
                  ["_c_register_date", "_c_history", "_c_limit"])
    m = F.col("_matched")
    return (j.withColumn("config_channel", F.when(m, F.col("channel")).otherwise(F.lit(DEFAULT_CONFIG["channel"])))
            .withColumn("register_date", F.when(m, F.col("_c_register_date"))
                        .otherwise(F.lit(DEFAULT_CONFIG["register_date"]).cast("date")))
            .withColumn("history_purchase_times", F.when(m, F.col("_c_history"))
                        .otherwise(F.lit(DEFAULT_CONFIG["history_purchase_times"])))
            .withColumn("max_purchase_path_length", F.when(m, F.col("_c_limit"))
                        .otherwise(F.lit(DEFAULT_CONFIG["max_purchase_path_length"])))
            .withColumn("is_default", ~m)
            .drop("_matched", "_c_register_date", "_c_history", "_c_limit"))


def events_with_config(spark: SparkSession, base: str) -> DataFrame:
    ev = events(spark, base).select("kafka_partition", "kafka_offset", "ingest_ts", *USER, "event_type")
    return with_config(ev, configs(spark, base), "ingest_ts").select(
        "kafka_partition", "kafka_offset", *USER, "event_type", "config_channel", "register_date",
        "history_purchase_times", "max_purchase_path_length", "is_default")


def judge_paths(paths: DataFrame, cfg: DataFrame, at: str = "purchase_arrival") -> DataFrame:
    """Add ``reported``: longer than the limit in force at the time ``at`` (history below 10)."""
    return with_config(paths, cfg, at).withColumn(
        "reported", (F.col("path_length") > F.col("max_purchase_path_length"))
        & (F.col("history_purchase_times") < HISTORY_LIMIT))


def report_long_paths(paths: DataFrame, cfg: DataFrame) -> DataFrame:
    """Closed paths longer than the limit in force at the purchase (history below 10)."""
    return judge_paths(paths, cfg).where("reported").select("purchase_partition", "purchase_offset", *USER, "config_channel",
                           F.col("path_length").alias("purchase_path_length"), "event_type_counts")


def purchase_path_tracker(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: purchases whose path since the previous purchase exceeds the channel limit."""
    return report_long_paths(closed_paths(events(spark, base)), configs(spark, base))


def encode_path_results(spark: SparkSession, base: str) -> DataFrame:
    reported = purchase_path_tracker(spark, base)
    return encode_results(reported)


def encode_results(reported: DataFrame) -> DataFrame:
    """Reported paths as keyed JSON messages for the output topic."""
    return codecs.encode_json(reported, {
        "userId": F.col("user_id"), "channel": F.col("channel"),
        "configChannel": F.col("config_channel"),
        "purchasePathLength": F.col("purchase_path_length"),
        "eventTypeCounts": F.col("event_type_counts"),
    }, key=F.col("user_id"), keep=["purchase_partition", "purchase_offset"])


def ordered_path_events(spark: SparkSession, base: str) -> DataFrame:
    """Each closed path's event types and times, sorted by event time then arrival."""
    sorted_path = F.sort_array(F.collect_list(F.struct(
        "event_time", *TOPIC_ORDER, F.col("event_type").alias("_type"))))
    s = summarize_paths(path_rows(events(spark, base)), USER, [sorted_path.alias("_sorted")],
                        end_fields=["kafka_partition", "kafka_offset"])
    return s.select(F.col("end.kafka_partition").alias("purchase_partition"),
                    F.col("end.kafka_offset").alias("purchase_offset"), *USER,
                    F.col("_sorted._type").alias("event_types"),
                    F.col("_sorted.event_time").alias("event_times"))


def purchase_path_length_stats(spark: SparkSession, base: str) -> DataFrame:
    p = closed_paths(events(spark, base)).withColumn("day", F.to_date("purchase_time"))
    return p.groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("paths"), F.avg("path_length").alias("avg_length"),
        F.max("path_length").alias("max_length"),
        F.count_if(F.col("path_length") > 3).alias("longer_than_3"))


# --- configs ----------------------------------------------------------------

def channel_config_history(spark: SparkSession, base: str) -> DataFrame:
    cfg = configs(spark, base)
    r = validity_ranges(cfg, ["channel"], ["ingest_ts", "kafka_offset"], "ingest_ts")
    return r.select("kafka_partition", "kafka_offset", "channel", "history_purchase_times",
                    "max_purchase_path_length", "register_date", "valid_from", "valid_to")


def latest_configs(cfg: DataFrame) -> DataFrame:
    """The newest config per exact channel, by ``(ingest_ts, kafka_offset)``."""
    order = F.struct("ingest_ts", "kafka_offset")
    latest = F.max_by(F.struct("register_date", "history_purchase_times", "max_purchase_path_length",
                               "ingest_ts", "kafka_offset"), order)
    return (cfg.groupBy("channel").agg(latest.alias("_l"))
            .select("channel", "_l.register_date", "_l.history_purchase_times",
                    "_l.max_purchase_path_length", F.col("_l.ingest_ts").alias("updated_at"),
                    F.col("_l.kafka_offset").alias("updated_offset")))


def merge_configs(table: UpsertTable, cfg: DataFrame) -> None:
    """Merge valid config messages into the current-config table keyed by channel."""
    table.apply(cfg.select("channel", "register_date", "history_purchase_times",
                           "max_purchase_path_length", F.col("ingest_ts").alias("updated_at"),
                           F.col("kafka_offset").alias("updated_offset")))


def config_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["channel"], ["updated_at", "updated_offset"])


def upsert_channel_configs(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Current config per channel after merging every config message; replays change nothing."""
    table = config_table(spark, path or scratch_path(spark, "channel-configs"))
    merge_configs(table, configs(spark, base))
    return table.read().select("channel", "register_date", "history_purchase_times",
                               "max_purchase_path_length", "updated_at")
