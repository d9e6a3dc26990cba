"""Reports that build on the decoded topics: funnels, carts, late producers, path limits, config changes, restated paths,
silent hosts, anomalies, related products, returning users, peaks of open sessions, routes to a purchase, channels that
sell for others and memory of clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.blocks import Prefix, keyed_prefix, time_block
from eventflow.operators.history import trailing_stats
from eventflow.operators.joins import asof_join
from eventflow.operators.overlaps import hourly_peaks
from eventflow.operators.ranking import top_n
from eventflow.operators.together import shared_groups
from eventflow.operators.windows import sessionize
from eventflow.plans import events as E
from eventflow.plans import metrics as M
from eventflow.sources import codecs
from eventflow.sources.tables import RECORD_KEY, TOPIC_ORDER, read_table

CART_TYPES = ["ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE"]


def session_conversion(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Share of sessions that end with a purchase, per channel and day of the session's start."""
    ev = E.events(spark, base).select(*E.USER, "event_type", "event_time", *TOPIC_ORDER)
    s = sessionize(ev, E.USER, "event_time", gap_minutes * 60, TOPIC_ORDER)
    last = F.max(F.struct("event_time", *TOPIC_ORDER, (F.col("event_type") == codecs.PURCHASE).alias("bought")))
    per_session = s.groupBy(*E.USER, "session_no").agg(F.min("event_time").alias("start"), last.alias("last"))
    return (per_session.groupBy("channel", F.to_date("start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("last.bought").alias("converted"))
            .withColumn("conversion", F.col("converted") / F.col("sessions")))


def late_event_share_by_partition(spark: SparkSession, base: str, late_seconds: int = 3600) -> DataFrame:
    """Share of events arriving more than an hour after their event time, to find lagging producers."""
    lag = F.unix_micros("ingest_ts") - F.unix_micros("event_time")
    return (E.events(spark, base).groupBy("kafka_partition", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(lag > late_seconds * 1_000_000).alias("late_events"))
            .withColumn("late_share", F.col("late_events") / F.col("events")))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Products that users put in the cart and neither removed nor bought afterwards.

    The last removal or purchase per user and product is a grouped maximum, so
    no user's history is sorted; what was added after it is still in the cart.
    """
    at = F.struct("event_time", *TOPIC_ORDER)
    ev = (E.events(spark, base).where(F.col("event_type").isin(CART_TYPES) & F.col("product_id").isNotNull())
          .select("user_id", "product_id", "channel", "event_time", at.alias("at"), (F.col("event_type") == "ADD_TO_CART").alias("added")))
    pair = ["user_id", "product_id"]
    emptied = ev.where("NOT added").groupBy(*pair).agg(F.max("at").alias("emptied"))
    return (ev.where("added").join(emptied, pair, "left").where("emptied IS NULL OR at > emptied")
            .groupBy(*pair).agg(F.max_by("channel", "at").alias("channel"), F.count(F.lit(1)).alias("adds"),
                                F.min("event_time").alias("first_added"), F.max("event_time").alias("last_added")))


def path_limit_what_if(spark: SparkSession, base: str) -> DataFrame:
    """How many purchase paths, and of how many users, every possible path limit of a channel would report.

    Paths are counted per length first and a user by the longest path, so the
    sums over longer lengths run over as many rows as there are lengths.
    """
    paths = E.closed_paths(E.events(spark, base)).select(*E.USER, "path_length")
    per_user = paths.groupBy(*E.USER, "path_length").agg(F.count(F.lit(1)).alias("n"))
    longest = F.max("path_length").over(Window.partitionBy(*E.USER))
    lengths = (per_user.withColumn("top", (F.col("path_length") == longest).cast("int"))
               .groupBy("channel", "path_length").agg(F.sum("n").alias("n"), F.sum("top").alias("users")))
    # the limits from one length up to the next are told apart by nothing but their number
    up = Window.partitionBy("channel").orderBy("path_length")
    zero = lengths.select("channel", F.lit(0).alias("path_length"), F.lit(0).alias("n"), F.lit(0).alias("users")).distinct()
    steps = lengths.unionByName(zero)
    after = up.rowsBetween(1, Window.unboundedFollowing)
    steps = steps.select("channel", "path_length", F.lead("path_length").over(up).alias("next"),
                         F.sum("n").over(Window.partitionBy("channel")).alias("paths"),
                         F.coalesce(F.sum("n").over(after), F.lit(0)).alias("reported"),
                         F.coalesce(F.sum("users").over(after), F.lit(0)).alias("users"))
    limits = F.sequence("path_length", F.coalesce(F.col("next") - 1, F.col("path_length")))
    return (steps.select("channel", F.explode(limits).alias("path_limit"), "paths", "reported", "users")
            .withColumn("reported_share", F.col("reported") / F.col("paths")))


def path_report_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Purchases that late events made the live report miss (``missed``) or report wrongly (``false_alarm``).

    Paths are cut twice, in arrival order and in the order of event time; each
    purchase is judged with the config in force when it arrived and when it happened.
    """
    ev, cfg = E.events(spark, base), E.configs(spark, base)
    purchase = ["purchase_partition", "purchase_offset"]
    live = E.judge_paths(E.closed_paths(ev), cfg).select(
        *purchase, *E.USER, F.col("path_length").alias("live_length"), F.col("reported").alias("live"))
    restated = E.judge_paths(E.closed_paths(ev, "event_time"), cfg, "purchase_time").select(
        *purchase, F.col("path_length").alias("restated_length"), F.col("reported").alias("restated"))
    verdict = F.when(F.col("restated"), "missed").otherwise("false_alarm").alias("verdict")
    return (live.join(restated, purchase).where("live != restated")
            .select(*purchase, *E.USER, verdict, "live_length", "restated_length"))


def config_changes(cfg: DataFrame) -> DataFrame:
    """Configs that change their channel's limit or history, numbered from 1; repeated configs are left out."""
    by_arrival = Window.partitionBy("channel").orderBy("ingest_ts", "kafka_offset", "kafka_partition")
    limit, history = "max_purchase_path_length", "history_purchase_times"
    before = [F.lag(c, 1, codecs.DEFAULT_CONFIG[c]).over(by_arrival).alias(f"old_{n}") for n, c in (("limit", limit), ("history", history))]
    steps = cfg.select(*RECORD_KEY, "ingest_ts", "channel", *before, F.col(limit).alias("new_limit"), F.col(history).alias("new_history"))
    return (steps.where("old_limit != new_limit OR old_history != new_history")
            .withColumn("change_no", F.row_number().over(by_arrival)))


def config_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and reported paths of a channel before and after each change of its config.

    Every purchase is counted once, in the period that its arrival falls into;
    a period follows one change and precedes the next.
    """
    cfg = E.configs(spark, base)
    changes = config_changes(cfg)
    paths = E.judge_paths(E.closed_paths(E.events(spark, base)), cfg).select("channel", "purchase_arrival", "reported")
    placed = asof_join(paths, changes, ["channel"], "purchase_arrival", ["change_no"], "ingest_ts", ["change_no"])
    counts = (placed.groupBy("channel", F.coalesce("change_no", F.lit(0)).alias("period"))
              .agg(F.count(F.lit(1)).alias("purchases"), F.count_if("reported").alias("reported")))

    def around(side: str, period: Column) -> DataFrame:
        return counts.select("channel", period.alias("change_no"), F.col("purchases").alias(f"purchases_{side}"),
                             F.col("reported").alias(f"reported_{side}"))

    numbers = ["purchases_before", "reported_before", "purchases_after", "reported_after"]
    return (changes.join(around("before", F.col("period") + 1), ["channel", "change_no"], "left")
            .join(around("after", F.col("period")), ["channel", "change_no"], "left").fillna(0, numbers)
            .select(*RECORD_KEY, "channel", F.col("ingest_ts").alias("changed_at"), "old_limit", "new_limit",
                    "old_history", "new_history", *numbers))


def host_silences(spark: SparkSession, base: str, silent_minutes: int = 10) -> DataFrame:
    """Spans without a message from a host; one that lasts until the newest arrival has no end.

    A host's previous arrival is the greatest one before, taken in time blocks,
    so a busy host's history is spread over many tasks.
    """
    records = M.records(spark, base)
    now = records.agg(F.max("ingest_ts")).scalar()
    seen = (codecs.valid_metrics(records).where(F.col("host_ip").isNotNull())
            .select("host_ip", "ingest_ts").distinct())
    gaps = keyed_prefix(seen, ["host_ip"], ["ingest_ts"], time_block("ingest_ts", 3600),
                        [Prefix("silent_from", F.col("ingest_ts"), "max", inclusive=False)])
    ended = gaps.select("host_ip", "silent_from", F.col("ingest_ts").alias("silent_until"), F.col("ingest_ts").alias("upto"))
    last = seen.groupBy("host_ip").agg(F.max("ingest_ts").alias("silent_from"))
    still = last.select("host_ip", "silent_from", F.lit(None).cast("timestamp").alias("silent_until"), now.alias("upto"))
    seconds = (F.unix_micros("upto") - F.unix_micros("silent_from")) / F.lit(1e6)
    return (ended.unionByName(still).withColumn("seconds", seconds).where(F.col("seconds") > silent_minutes * 60)
            .drop("upto"))


def topic_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Records, replayed copies, empty and invalid messages per topic, partition and day."""
    def checked(topic: str, valid) -> DataFrame:
        """One row per record: how often it lies in the table and whether it can be used."""
        records = read_table(spark, base, topic)
        fields = codecs.evaluate_once(valid(records.select(*RECORD_KEY, "payload", "ingest_ts")))
        return (fields.groupBy(*RECORD_KEY)
                .agg(F.min("ingest_ts").alias("at"), F.count(F.lit(1)).alias("rows"),
                     F.max("empty").alias("empty"), F.max("invalid").alias("invalid"))
                .withColumn("topic", F.lit(topic)))

    empty = F.col("payload").isNull().alias("empty")
    place = [*RECORD_KEY, "ingest_ts", empty]
    parts = [
        checked("event_msgs", lambda r: codecs.user_event_fields(r).select(*place, F.col("reason").isNotNull().alias("invalid"))),
        checked("config_msgs", lambda r: codecs.config_fields(r).select(*place, (~F.col("valid")).alias("invalid"))),
        checked("metric_msgs", lambda r: codecs.metric_fields(r).select(*place, (~F.col("valid")).alias("invalid"))),
    ]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2])
            .groupBy("topic", "kafka_partition", F.to_date("at").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
                 F.count_if("empty").alias("null_payloads"), F.count_if("invalid").alias("invalid"))
            .withColumn("invalid_share", F.col("invalid") / F.col("records")))


def related_products(spark: SparkSession, base: str, gap_minutes: int = 30, most: int = 10) -> DataFrame:
    """For every product, those that most often occur in the same user session, for recommendations."""
    ev = E.events(spark, base).select("user_id", "product_id", "event_time", *TOPIC_ORDER)
    s = sessionize(ev, ["user_id"], "event_time", gap_minutes * 60, TOPIC_ORDER)
    pairs = shared_groups(s, ["user_id", "session_no"], "product_id")
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id"), "shared"),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id"), "shared"))).alias("p"))
    ranked = top_n(both.select("p.*"), ["product_id"], [F.desc("shared"), F.asc("related_id")], most)
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), "related_id", F.col("shared").alias("shared_sessions"))


def metric_host_anomalies(spark: SparkSession, base: str, hours: int = 1, deviations: float = 3.0) -> DataFrame:
    """Samples far from their host's mean over the hour before, per metric field, to alert on."""
    fv = M.field_values(M.metrics(spark, base)).drop("ingest_ts")
    seen = trailing_stats(fv, M.GROUP, "ts", "value", hours * 3600)
    away = F.abs(F.col("value") - F.col("mean"))
    # a difference of a billionth is rounding
    return seen.where((F.col("samples") >= 2) & (away * (1 - 1e-9) > deviations * F.col("stddev"))).select(
        "kafka_partition", "kafka_offset", "field", "name", "host_ip", "ts", "value", "samples", "mean", "stddev")


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of the users first seen on a day who are active again on each later day."""
    days = E.events(spark, base).select("user_id", F.to_date("event_time").alias("day")).distinct()
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = (first.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # on its first day, all of a cohort is active
    users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return (active.withColumn("cohort_users", users)
            .select("cohort_day", "days_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def hourly_peak_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The greatest number of user sessions open at the same moment in every hour, to size the shop for its peaks."""
    return hourly_peaks(E.user_sessions(spark, base), "session_start", "session_end")


def cross_channel_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases by the channel where the user last viewed the product, to see which channels sell for others.

    The last view is a running maximum taken in time blocks, so a user who
    looks at one product all the time does not gather in one task.
    """
    order = ["event_time", *TOPIC_ORDER]
    ev = (E.events(spark, base).where(F.col("event_type").isin("VIEW_PRODUCT", codecs.PURCHASE))
          .select("user_id", "product_id", "channel", "event_type", "price", "amount", *order))
    view = F.when((F.col("event_type") == "VIEW_PRODUCT") & F.col("product_id").isNotNull(), F.struct(*order, "channel"))
    seen = keyed_prefix(ev, ["user_id", "product_id"], order, time_block("event_time", 86_400), [Prefix("seen", view, "max", inclusive=False)])
    bought = seen.where(F.col("event_type") == codecs.PURCHASE).withColumn("view_channel", F.col("seen.channel"))
    per_user = (bought.groupBy("channel", "view_channel", "user_id")
                .agg(F.count(F.lit(1)).alias("purchases"), F.sum(F.col("price") * F.col("amount")).alias("revenue")))
    return (per_user.groupBy("channel", "view_channel")
            .agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def common_purchase_routes(spark: SparkSession, base: str, most: int = 10) -> DataFrame:
    """Per channel, the sequences of steps that most often lead to a purchase."""
    paths = E.ordered_path_events(spark, base).select(*E.USER, F.array_join("event_types", " > ").alias("route"))
    per_user = paths.groupBy("channel", "route", "user_id").agg(F.count(F.lit(1)).alias("paths"))
    routes = per_user.groupBy("channel", "route").agg(F.sum("paths").alias("paths"), F.count(F.lit(1)).alias("users"))
    every = routes.groupBy("channel").agg(F.sum("paths").alias("every"))
    ranked = top_n(routes, ["channel"], [F.desc("paths"), F.asc("route")], most)
    return ranked.join(every, "channel").select("channel", F.col("rank").cast("int").alias("rank"), "route", "paths", "users",
                                                (F.col("paths") / F.col("every")).alias("share"))


def cluster_memory_usage(spark: SparkSession, base: str) -> DataFrame:
    """Memory in use and available per cluster at the end of every hour, from the latest message of each host.

    A host's last message of an hour counts in all hours up to its next one.
    Hours are numbered first, so that those without any message take no room.
    """
    m = M.metrics(spark, base).where("name = 'mem' AND host_ip IS NOT NULL AND cluster IS NOT NULL")
    m = m.select("host_ip", "cluster", *TOPIC_ORDER, F.col("fields")["used"].alias("used"), F.col("fields")["max"].alias("max"))
    last = F.max_by(F.struct("cluster", "used", "max"), F.struct(*TOPIC_ORDER)).alias("m")
    states = m.where("used IS NOT NULL AND max IS NOT NULL").groupBy("host_ip", F.date_trunc("hour", "ingest_ts").alias("hour")).agg(last)
    hours = states.select("hour").distinct().withColumn("no", F.row_number().over(Window.orderBy("hour")))
    until = F.lead("no").over(Window.partitionBy("host_ip").orderBy("no"))
    spans = states.join(hours, "hour").select("m.*", "no", until.alias("next")).join(hours.agg(F.max("no").alias("newest")))
    held = spans.select("cluster", "used", "max", F.explode(F.sequence("no", F.coalesce(F.col("next") - 1, "newest"))).alias("no"))
    sums = held.groupBy("no", "cluster").agg(F.count(F.lit(1)).alias("hosts"), F.sum("used").alias("used"), F.sum("max").alias("max"))
    return sums.join(hours, "no").select("cluster", "hour", "hosts", "used", "max",
                                         F.when(F.col("max") != 0, F.col("used") / F.col("max")).alias("used_share"))
