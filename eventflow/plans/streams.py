"""Continuous forms of the jobs, as Structured Streaming queries.

Every job here is a streaming query with a checkpoint: it can stop at any
time and resume where it left off.  The ``(spark, base)`` functions run a job
over a landed table as a backfill: :class:`~eventflow.streaming.replay.Replay`
appends the table to a stream folder in arrival-ordered slices and restarts
the job after each slice, then the job's output table is returned.  In
production the same ``*_query`` builders read a Kafka topic instead (see
:func:`eventflow.sources.topics.read_topic`).

Outputs that only ever grow go to the file sink, which commits each batch
exactly once.  Outputs that update earlier rows go through ``foreachBatch``
into a folder per batch id, overwritten when a batch re-runs after a restart,
so a re-run batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventflow.operators.joins import allowlist_filter
from eventflow.operators.paths import PATH_NO
from eventflow.operators.ranking import windowed_top_n
from eventflow.operators.running import own_lists
from eventflow.plans.events import USER, encode_results, path_rows, report_long_paths, revenue_by_window
from eventflow.plans.pairs import paired_in_windows
from eventflow.plans.text import tokenize
from eventflow.session import check_settings, scratch_path
from eventflow.sources import codecs
from eventflow.sources.kv import TableStore, latest_writes, version_of
from eventflow.sources.codecs import EVENT_TYPES, PURCHASE
from eventflow.sources.tables import RECORD_KEY, SCHEMAS, read_table
from eventflow.streaming import keyed as K
from eventflow.streaming import state as S
from eventflow.streaming.replay import Replay

ORDER = ["arrival_ts", "seq"]


def _replay(spark: SparkSession, base: str, job: str, tables: dict[str, str],
            slices: int) -> Replay:
    S.apply_stream_settings(spark)
    return Replay(spark, scratch_path(spark, job),
                  {name: (read_table(spark, base, name), ts) for name, ts in tables.items()}, slices)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_per_key(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """The row from the greatest batch id per key, out of a folder of per-batch outputs."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_l"))
            .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols]))


# --- per-key running state ----------------------------------------------------

_TUPLE_STATE_IN = ["seq", "key", "value", "arrival_ts"]


def running_sums_query(tuples: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Per-row cumulative sum per key over a stream of tuples."""
    s = S.split_nulls(tuples.select(*_TUPLE_STATE_IN), "value")
    out_schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
                               T.StructField(S.VAL, T.LongType()), T.StructField(S.HAS, T.BooleanType()),
                               T.StructField("running_sum", T.LongType())])
    state = T.StructType([T.StructField("sum", T.LongType())])
    folded = S.ordered_fold(s, ["key"], ORDER, S.running_sum_fold("running_sum", ["seq", "key", S.VAL, S.HAS]),
                            out_schema, state)
    return (folded.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint))


def running_sums_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "running-sums-stream", {"tuples": "arrival_ts"}, slices)
    out = rp.output("rows")
    rp.run(lambda: [running_sums_query(rp.stream("tuples"), out, rp.checkpoint("rows"))])
    return S.join_nulls(spark.read.parquet(out), "value").select("seq", "key", "value", "running_sum")


def count_window_query(tuples: DataFrame, out: str, checkpoint: str, size: int = 3) -> DataStreamWriter:
    """On every row, the sum of the key's last ``size`` rows; the last rows stay in state."""
    s = S.split_nulls(tuples.select(*_TUPLE_STATE_IN), "value")
    out_schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
                               T.StructField("window_rows", T.IntegerType()),
                               T.StructField("window_sum", T.LongType()),
                               T.StructField("window_has", T.BooleanType())])
    state = T.StructType([T.StructField("values", T.ArrayType(T.LongType())),
                          T.StructField("present", T.ArrayType(T.BooleanType()))])
    folded = S.ordered_fold(s, ["key"], ORDER, S.count_window_fold(size, ["seq", "key"]), out_schema, state)
    return (folded.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint))


def count_window_sums_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "count-window-sums-stream", {"tuples": "arrival_ts"}, slices)
    out = rp.output("rows")
    rp.run(lambda: [count_window_query(rp.stream("tuples"), out, rp.checkpoint("rows"))])
    return spark.read.parquet(out).select(
        "seq", "key", "window_rows", F.when(F.col("window_has"), F.col("window_sum")).alias("window_sum"))


def unique_visitors_query(tuples: DataFrame, out: str, store: TableStore,
                          checkpoint: str) -> DataStreamWriter:
    """Per-row distinct count per key, and ``SET key count`` for each key's last row of a batch.

    Store writes carry the row's arrival position as their version, so a
    re-run batch writes nothing new.
    """
    folded = K.fold_keys(_numbered(tuples), ["key"], K.DistinctCount(ORDER, ["seq", "key", "arrival_ts"]),
                         "seq long, key string, arrival_ts timestamp, distinct_so_far long")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.select("seq", "key", "distinct_so_far"), out, batch_id)
        store.apply(latest_writes(batch, F.col("key"), F.col("distinct_so_far"), version_of(batch, ORDER)))
        batch.unpersist()

    return folded.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)


def unique_visitors_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "unique-visitors-stream", {"tuples": "arrival_ts"}, slices)
    out = rp.output("rows")
    store = TableStore(spark, rp.output("kv"))
    rp.run(lambda: [unique_visitors_query(rp.stream("tuples"), out, store, rp.checkpoint("rows"))])
    return spark.read.parquet(out).select("seq", "key", "distinct_so_far")


def unique_visitors_stream_store(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    """The key-value store left by the streaming visitor count: one ``SET`` per key."""
    rp = _replay(spark, base, "unique-visitors-stream", {"tuples": "arrival_ts"}, slices)
    store = TableStore(spark, rp.output("kv"))
    rp.run(lambda: [unique_visitors_query(rp.stream("tuples"), rp.output("rows"), store,
                                          rp.checkpoint("rows"))])
    return store.read().select(F.col("field").alias("kv_key"), F.col("value").alias("kv_value"))


def _numbered(tuples: DataFrame) -> DataFrame:
    return K.numbered_values(tuples.select(*_TUPLE_STATE_IN), "value")


def _append(rows: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    return rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def running_frequencies_query(tuples: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Per-row counts of each value of the key so far; one state entry per value."""
    return _append(K.fold_keys(_numbered(tuples), ["key"], K.Frequencies(ORDER, ["seq", "key"]),
                               "seq long, key string, frequencies map<long,long>"), out, checkpoint)


def running_frequencies_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "running-frequencies-stream", {"tuples": "arrival_ts"}, slices)
    out = rp.output("rows")
    rp.run(lambda: [running_frequencies_query(rp.stream("tuples"), out, rp.checkpoint("rows"))])
    return spark.read.parquet(out)


def running_lists_query(tuples: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """The list of the key's values so far for every row, to be read with :func:`value_lists`.

    New values are appended to the stored list.  Rows whose lists start alike
    share one, so the output grows with the input, not with its square.
    """
    return _append(K.fold_keys(_numbered(tuples), ["key"], K.ValueList(ORDER, ["key"], "seq"),
                               "key string, seq array<long>, upto array<long>, values array<long>"), out, checkpoint)


def value_lists(spark: SparkSession, out: str) -> DataFrame:
    """``seq, key, values_so_far`` for every row that :func:`running_lists_query` has written to ``out``."""
    rows = F.transform(F.arrays_zip("seq", "upto"), lambda row: F.struct(row["seq"].alias("seq"), F.col("key"), row["upto"].alias("upto")))
    return own_lists(spark.read.parquet(out).select(rows.alias("rows"), "values"), "rows", "values", "upto", "values_so_far")


def running_value_lists_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "running-lists-stream", {"tuples": "arrival_ts"}, slices)
    out = rp.output("rows")
    rp.run(lambda: [running_lists_query(rp.stream("tuples"), out, rp.checkpoint("rows"))])
    return value_lists(spark, out)


def expiring_sums_query(tuples: DataFrame, out: str, checkpoint: str, ttl_seconds: float = 1.0,
                        disorder: str = "1 hour") -> DataStreamWriter:
    """Per-row sum per key that starts anew once the key was silent for ``ttl_seconds`` of arrival time.

    The state of silent keys is removed when the stream has moved on by
    ``disorder``; a row that a later batch delivers further behind is dropped.
    """
    timed = _numbered(tuples).withColumn("arrival_us", F.unix_micros("arrival_ts")).withWatermark("arrival_ts", disorder)
    return _append(K.fold_keys(timed, ["key"], K.ExpiringSum(ORDER, ["seq", "key"], round(ttl_seconds * 1_000_000)),
                               "seq long, key string, ttl_sum long", "EventTime"), out, checkpoint)


def ttl_running_sums_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "expiring-sums-stream", {"tuples": "arrival_ts"}, slices)
    out = rp.output("rows")
    rp.run(lambda: [expiring_sums_query(rp.stream("tuples"), out, rp.checkpoint("rows"))])
    return spark.read.parquet(out)


def sessions_query(tuples: DataFrame, log: str, checkpoint: str, gap_seconds: float = 4.0) -> DataStreamWriter:
    """Write, per batch, the sessions of event time that it opened, changed or joined to others.

    :func:`current_sessions` reads the sessions from that log.
    """
    timed = (K.numbered_values(tuples.where("event_ts IS NOT NULL").select("key", "value", "event_ts"), "value")
             .withColumn("event_us", F.unix_micros("event_ts")).drop("event_ts"))
    changes = K.fold_keys(timed, ["key"], K.Sessions(["key"], round(gap_seconds * 1_000_000)),
                          "key string, start_us long, last_us long, rows long, total long, present long, live boolean")
    return (changes.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, log, batch_id))
            .option("checkpointLocation", checkpoint))


def current_sessions(spark: SparkSession, log: str, gap_seconds: float = 4.0) -> DataFrame:
    """The sessions that stand after the last batch, without those that have become part of others."""
    last = latest_per_key(log, spark, ["key", "start_us"]).where("live")
    return last.select("key", F.timestamp_micros("start_us").alias("session_start"),
                       F.timestamp_micros(F.col("last_us") + round(gap_seconds * 1_000_000)).alias("session_end"),
                       "rows", F.when(F.col("present") > 0, F.col("total")).alias("total"))


def session_sums_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "session-sums-stream", {"tuples": "arrival_ts"}, slices)
    rp.run(lambda: [sessions_query(rp.stream("tuples"), rp.output("log"), rp.checkpoint("log"))])
    return current_sessions(spark, rp.output("log"))


# --- topics -------------------------------------------------------------------

def distinct_records(records: DataFrame) -> DataFrame:
    """Drop replayed copies of a topic record, however late they or the first copy arrive.

    The position of every record stays in state; jobs that write in batches use
    :func:`new_records`, which keeps one offset per partition.
    """
    return records.dropDuplicates(RECORD_KEY)


def new_records(batch: DataFrame, marks: str, batch_id: int) -> DataFrame:
    """The batch's records that no earlier batch held, each once.

    Offsets rise within a partition, so a record is new when it lies above the
    partition's highest offset so far.  The highest offsets are written under
    the batch id: a batch that runs again compares with the same ones.  A
    partition may lag behind others by any time.
    """
    spark, key = batch.sparkSession, "kafka_partition"
    top = F.max("kafka_offset").alias("top")
    seen = spark.createDataFrame([], "kafka_partition int, top long")
    if batch_id:
        seen = spark.read.schema(seen.schema).parquet(f"{marks}/batch_id={batch_id - 1}")
    # the rows of each partition are counted on the way
    held = batch.groupBy(key).agg(top, F.count(F.lit(1)).alias("rows")).unionByName(seen.withColumn("rows", F.lit(0).cast("long")))
    write_batch(held.groupBy(key).agg(F.max("top").alias("top"), F.sum("rows").alias("rows")), marks, batch_id)
    return (batch.dropDuplicates(RECORD_KEY).join(seen, key, "left")
            .where("top IS NULL OR kafka_offset > top").drop("top"))


# Consecutive records of one topic partition that share a file of the landed table.
LANDED_FILE_ROWS = 1_000_000
LANDED_EVENTS = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()), T.StructField("user_id", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("product_id", T.IntegerType()),
    T.StructField("price", T.DoubleType()), T.StructField("amount", T.IntegerType()),
    T.StructField("event_date", T.DateType()),
])


def land_events_query(records: DataFrame, table: str, quarantine: str, checkpoint: str) -> DataStreamWriter:
    """Land valid typed events partitioned by event date, and invalid records in quarantine, in one pass.

    Each batch writes a folder of its own in both tables; a batch that runs
    again replaces its folders.  As it ends, it reports what it read, accepted,
    rejected and skipped (:func:`landing_counts`).
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = codecs.events_with_reason(new_records(batch, f"{checkpoint}/offsets", batch_id)).persist()
        valid = codecs.valid_events(new).withColumn("event_date", F.to_date("event_time"))
        # a live batch lies almost within one day, so a day is split further, by runs of offsets
        run = F.floor(F.col("kafka_offset") / F.lit(LANDED_FILE_ROWS))
        (valid.repartition("event_date", "kafka_partition", run).write.mode("overwrite").partitionBy("event_date")
         .parquet(f"{table}/batch_id={batch_id}"))
        write_batch(codecs.invalid_events(new), quarantine, batch_id)
        new.unpersist()
        # Rows read were counted with the offsets, and written rows stand in the files' footers,
        # so no row is read again and a repeated task counts once.
        read = spark.read.schema("rows long").parquet(f"{checkpoint}/offsets/batch_id={batch_id}")
        good, bad = (spark.read.schema("kafka_offset long").parquet(f"{path}/batch_id={batch_id}").agg(F.count(F.lit(1)).alias(name))
                     for path, name in ((table, "valid"), (quarantine, "invalid")))
        counts = read.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_read")).join(good).join(bad)
        write_batch(counts.withColumn("replayed", F.expr("rows_read - valid - invalid")), f"{checkpoint}/counts", batch_id)

    return records.writeStream.foreachBatch(land).option("checkpointLocation", f"{checkpoint}/events")


def landing_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What each batch of :func:`land_events_query` read, accepted, rejected and skipped as already landed."""
    return spark.read.parquet(f"{checkpoint}/counts").select(
        F.col("batch_id").cast("long").alias("batch_id"), "rows_read", "valid", "invalid", "replayed")


def landing_batch_counts(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    """Land the user-event topic and return the counts of every batch."""
    rp = _replay(spark, base, "landing-counts", {"event_msgs": "ingest_ts"}, slices)
    rp.run(lambda: [land_events_query(rp.stream("event_msgs"), rp.output("user_events"), rp.output("quarantine"),
                                      rp.checkpoint("land"))])
    return landing_counts(spark, rp.checkpoint("land"))


def with_arrival_time(stream: DataFrame, column: str = "ingested_at") -> DataFrame:
    """Stamp each row of a stream with the time at which its batch was taken in.

    Spark stores that time with the batch's offsets, so a batch that runs again
    after a stop keeps it.  The clock is that of the driver.
    """
    return stream.withColumn(column, F.current_timestamp())


def land_lines_query(lines: DataFrame, table: str, checkpoint: str) -> DataStreamWriter:
    """Land text lines with their arrival time; later jobs read the stamps instead of the clock."""
    return land_query(with_arrival_time(lines.select("line_id", "source", "line", "event_ms")), table, checkpoint)


def land_text_lines(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "land-text-lines", {"text_lines": "arrival_ts"}, slices)
    table = rp.output("text_lines")
    rp.run(lambda: [land_lines_query(rp.stream("text_lines"), table, rp.checkpoint("lines"))])
    return spark.read.parquet(table)


def land_user_events(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "land-user-events", {"event_msgs": "ingest_ts"}, slices)
    table, quarantine = rp.output("user_events"), rp.output("quarantine")
    rp.run(lambda: [land_events_query(rp.stream("event_msgs"), table, quarantine, rp.checkpoint("land"))])
    return spark.read.schema(LANDED_EVENTS).parquet(table).select(*[f.name for f in LANDED_EVENTS.fields])


def hourly_revenue_query(records: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Purchase revenue per channel and hour so far, for the windows that each batch changes; no event is late.

    The totals of all windows are written under the batch id, so a batch that
    runs again adds to the same ones.
    """
    keys, sums = ["channel", "window_start", "window_end"], ["purchases", "priced", "revenue"]

    def add(batch: DataFrame, batch_id: int) -> None:
        new = codecs.decode_user_events(new_records(batch, f"{checkpoint}/offsets", batch_id), dedupe=False)
        totals = revenue_by_window(new).withColumn("changed", F.lit(True))
        if batch_id:
            before = new.sparkSession.read.schema(totals.schema).parquet(f"{checkpoint}/totals/batch_id={batch_id - 1}")
            totals = totals.unionByName(before.withColumn("changed", F.lit(False)))
        totals = totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.max("changed").alias("changed"))
        write_batch(totals, f"{checkpoint}/totals", batch_id)
        written = new.sparkSession.read.schema(totals.schema).parquet(f"{checkpoint}/totals/batch_id={batch_id}")
        write_batch(written.where("changed").drop("changed"), out, batch_id)

    return records.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint}/windows")


def hourly_revenue_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "hourly-revenue-stream", {"event_msgs": "ingest_ts"}, slices)
    out = rp.output("windows")
    rp.run(lambda: [hourly_revenue_query(rp.stream("event_msgs"), out, rp.checkpoint("windows"))])
    return latest_per_key(out, spark, ["channel", "window_start", "window_end"])


def relay_query(records: DataFrame, input_topic: str, output_topic: str, sink_format: str,
                options: dict[str, str], checkpoint: str) -> DataStreamWriter:
    """Copy every message to another topic unchanged, at least once.

    Payloads are not parsed.  The output topic must differ from the input
    topic (the same topic would feed its own output back forever).  With
    ``sink_format="kafka"`` the producer retries and fails the batch on a send
    error; the batch then re-runs after restart, so a message may repeat but
    is never lost.
    """
    if input_topic == output_topic:
        raise ValueError(f"relay output topic must differ from its input topic {input_topic!r}")
    msgs = records.where(F.col("payload").isNotNull()).select(
        F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"),
        F.col("payload").alias("value"))
    w = msgs.writeStream.format(sink_format).option("checkpointLocation", checkpoint)
    if sink_format == "kafka":
        w = w.option("topic", output_topic).option("kafka.retries", "3").option("kafka.acks", "all")
    for k, v in options.items():
        w = w.option(k, v)
    return w


def metric_topic_relay(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "metric-topic-relay", {"metric_msgs": "ingest_ts"}, slices)
    topic = rp.output("metric_relay")
    rp.run(lambda: [relay_query(rp.stream("metric_msgs"), rp.input_path("metric_msgs"), topic, "parquet",
                                {"path": topic}, rp.checkpoint("relay"))])
    return spark.read.parquet(topic).dropDuplicates(["source_partition", "source_offset"])


# --- allowlist ----------------------------------------------------------------

def land_query(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream to a table (exactly once), for other queries to read per batch."""
    return stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)


def allowlist_query(rows: DataFrame, control_path: str, out: str, checkpoint: str) -> DataStreamWriter:
    """Keep rows whose key landed on the control table at or before the row's arrival.

    Every batch reads the landed control keys afresh, so a key admits rows
    from the batch after it lands; the control side is reduced to one row per
    key and broadcast by adaptive execution when small.
    """
    spark = rows.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        control = spark.read.schema(SCHEMAS["allow_keys"]).parquet(control_path)
        kept = allowlist_filter(batch, control, "key", "arrival_ts", "ts")
        write_batch(kept.select("seq", "key", "value", "event_ts", "arrival_ts"), out, batch_id)

    return rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)


def allowlist_filter_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "allowlist-filter-stream",
                 {"tuples": "arrival_ts", "allow_keys": "ts"}, slices)
    control, out = rp.output("allow_keys"), rp.output("rows")

    def jobs():
        # The control stream lands first, so each batch of rows sees every key
        # that arrived up to its own slice.
        return [land_query(rp.stream("allow_keys"), control, rp.checkpoint("control")),
                allowlist_query(rp.stream("tuples"), control, out, rp.checkpoint("rows"))]
    rp.run(jobs)
    return spark.read.parquet(out).select("seq", "key", "value", "event_ts", "arrival_ts")


# --- trending words -------------------------------------------------------------

TREND_SIZE, TREND_SLIDE, TREND_N = "30 seconds", "10 seconds", 10


def trending_counts(lines: DataFrame) -> DataFrame:
    t = tokenize(lines, keep=["arrival_ts"]).withColumnRenamed("token", "word")
    return t.withWatermark("arrival_ts", "0 seconds")


def trending_query(lines: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Rank each arrival-time window once, when the watermark closes it.

    Counts per (window, word) are final in append mode; every window closes
    in one batch, so ranking inside the batch sees all its words.
    """
    w = F.window("arrival_ts", TREND_SIZE, TREND_SLIDE)
    counts = (trending_counts(lines).groupBy(w.alias("_w"), "word").agg(F.count(F.lit(1)).alias("count")))

    def step(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                            "word", "count")
        ranked = top_ranked(flat)
        write_batch(ranked, out, batch_id)

    return counts.writeStream.outputMode("append").foreachBatch(step).option("checkpointLocation", checkpoint)


def top_ranked(counts: DataFrame) -> DataFrame:
    from eventflow.operators.ranking import top_n
    r = top_n(counts, ["window_start"], [F.col("count").desc(), F.col("word").asc()], TREND_N)
    return r.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")


def close_open_windows(lines: DataFrame, closed_before: DataFrame) -> DataFrame:
    """At end of input, rank the windows the watermark never closed.

    Those are the windows ending after the last arrival time; only the input's
    last window-length of arrival time can reach them.
    """
    last = lines.agg(F.max("arrival_ts").alias("_last"))
    tail = lines.join(last, F.col("arrival_ts") > F.col("_last") - F.expr(f"INTERVAL {TREND_SIZE}"))
    t = tokenize(tail.drop("_last"), keep=["arrival_ts"]).withColumnRenamed("token", "word")
    ranked = windowed_top_n(t, "word", "arrival_ts", TREND_SIZE, TREND_SLIDE, TREND_N)
    return ranked.join(closed_before.select("window_start").distinct(), "window_start", "left_anti")


def trending_words_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "trending-words-stream", {"text_lines": "arrival_ts"}, slices)
    out = rp.output("rankings")
    rp.run(lambda: [trending_query(rp.stream("text_lines"), out, rp.checkpoint("rankings"))])
    emitted = spark.read.parquet(out).drop("batch_id")
    landed = spark.read.schema(SCHEMAS["text_lines"]).parquet(rp.input_path("text_lines"))
    final = close_open_windows(landed, emitted)
    return emitted.unionByName(final).select("window_start", "window_end", "rank", "word", "count")


# --- purchase paths -------------------------------------------------------------

# Batches after which the open paths of all users are written again, also those of users without new events.
ALL_PATHS_EVERY = 32
PATH_LOG = ("user_id string, channel string, path_no long, changed boolean, purchase_partition int, purchase_offset long, "
            "purchase_arrival timestamp, " + ", ".join(f"{t} long" for t in EVENT_TYPES))


def open_paths(spark: SparkSession, log: str, batch_id: int) -> DataFrame:
    """Event counts of every path that the batches before ``batch_id`` left open, out of the folder ``log``."""
    before = range((batch_id - 1) // ALL_PATHS_EVERY * ALL_PATHS_EVERY, batch_id) if batch_id else []
    rows = (spark.read.schema(f"{PATH_LOG}, batch_id int").option("basePath", log).parquet(*[f"{log}/batch_id={i}" for i in before])
            if before else spark.createDataFrame([], f"{PATH_LOG}, batch_id int"))
    last = rows.groupBy(*USER).agg(F.max_by(F.struct("purchase_offset", *EVENT_TYPES), F.struct("batch_id", PATH_NO)).alias("last"))
    return last.where("last.purchase_offset IS NULL").select(*USER, *[f"last.{t}" for t in EVENT_TYPES])


def continued_paths(events: DataFrame, carried: DataFrame) -> DataFrame:
    """The paths of a batch of valid events, each user's first one continuing the path that was ``carried`` over.

    Paths without a purchase are still open; ``changed`` tells whether the batch holds events of the path.
    """
    ends = {"purchase_partition": "kafka_partition", "purchase_offset": "kafka_offset", "purchase_arrival": "ingest_ts"}
    found = path_rows(events).groupBy(*USER, PATH_NO).agg(
        F.lit(True).alias("changed"), *[F.count_if(F.col("event_type") == t).alias(t) for t in EVENT_TYPES],
        *[F.max(F.when(F.col("event_type") == PURCHASE, F.col(c))).alias(name) for name, c in ends.items()])
    carried = carried.select(*USER, F.lit(0).cast("long").alias(PATH_NO), F.lit(False).alias("changed"), *EVENT_TYPES)
    return found.unionByName(carried, allowMissingColumns=True).groupBy(*USER, PATH_NO).agg(
        F.max("changed").alias("changed"), *[F.max(name).alias(name) for name in ends], *[F.sum(t).alias(t) for t in EVENT_TYPES])


def path_tracker_queries(events: DataFrame, configs: DataFrame, config_path: str, topic: str, quarantine: str,
                         checkpoint: str, sink_format: str = "parquet",
                         options: dict[str, str] | None = None) -> list[DataStreamWriter]:
    """The flagship job: land valid configs, report long paths, quarantine invalid events and configs.

    Each batch of events is parsed once and writes its paths, closed and open,
    under its batch id; the next batch continues the open ones.  Closed paths
    are joined as-of with the landed configs (a config applies from its arrival
    on) and written as JSON messages to the output topic, at least once.
    ``topic`` is a folder, or with ``sink_format="kafka"`` a Kafka topic,
    written with the producer's ``options`` (see
    :func:`eventflow.sources.topics.topic_writer_options`).
    Invalid records go to ``events`` and ``configs`` below ``quarantine``.
    """
    if sink_format == "kafka" and "kafka.bootstrap.servers" not in (options or {}):
        raise ValueError("writing to Kafka needs the option kafka.bootstrap.servers")
    valid_cfg = codecs.decode_configs(configs, dedupe=False).where("valid").drop("valid")
    log = f"{checkpoint}/open-paths"

    def track(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = codecs.events_with_reason(new_records(batch, f"{checkpoint}/offsets", batch_id)).select(
            *RECORD_KEY, "ingest_ts", "reason", "payload", *USER, "event_type").persist()
        write_batch(codecs.invalid_events(new), f"{quarantine}/events", batch_id)
        paths = continued_paths(new.where("reason IS NULL").drop("reason", "payload"), open_paths(spark, log, batch_id))
        write_batch(paths if batch_id % ALL_PATHS_EVERY == 0 else paths.where("changed"), log, batch_id)
        new.unpersist()

        counts = F.map_from_arrays(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.array(*[F.col(t).cast("int") for t in EVENT_TYPES]))
        closed = spark.read.schema(PATH_LOG).parquet(f"{log}/batch_id={batch_id}").where("purchase_offset IS NOT NULL").select(
            "purchase_partition", "purchase_offset", "purchase_arrival", *USER,
            F.expr(" + ".join(EVENT_TYPES)).cast("int").alias("path_length"),
            F.map_filter(counts, lambda k, v: v > 0).alias("event_type_counts"))
        # replayed copies of a config are landed too
        landed = distinct_records(spark.read.schema(valid_cfg.schema).parquet(config_path))
        messages = encode_results(report_long_paths(closed, landed))
        if sink_format == "parquet":
            write_batch(messages, topic, batch_id)
        else:
            (messages.select(F.col("msg_key").alias("key"), "value").write.format(sink_format)
             .options(**{"topic": topic, **(options or {})}).save())

    def reject(batch: DataFrame, batch_id: int) -> None:
        new = new_records(batch, f"{checkpoint}/config-offsets", batch_id)
        write_batch(codecs.rejected_configs(new), f"{quarantine}/configs", batch_id)

    return [land_query(valid_cfg, config_path, f"{checkpoint}/configs"),
            events.writeStream.foreachBatch(track).option("checkpointLocation", f"{checkpoint}/paths"),
            configs.writeStream.foreachBatch(reject).option("checkpointLocation", f"{checkpoint}/rejected-configs")]


def purchase_path_tracker_stream(spark: SparkSession, base: str, slices: int = 3,
                                 quarantine: str | None = None) -> DataFrame:
    check_settings(spark)
    rp = _replay(spark, base, "purchase-path-tracker-stream",
                 {"event_msgs": "ingest_ts", "config_msgs": "ingest_ts"}, slices)
    cfg, topic = rp.output("configs"), rp.output("reported")
    rp.run(lambda: path_tracker_queries(rp.stream("event_msgs"), rp.stream("config_msgs"), cfg, topic,
                                        quarantine or rp.output("quarantine"), rp.checkpoint("tracker")))
    msgs = spark.read.parquet(topic).dropDuplicates(["purchase_partition", "purchase_offset"])
    body = F.from_json("value", "userId string, channel string, configChannel string, "
                                "purchasePathLength int, eventTypeCounts map<string,int>")
    return msgs.select("purchase_partition", "purchase_offset", body.alias("m")).select(
        "purchase_partition", "purchase_offset", F.col("m.userId").alias("user_id"),
        F.col("m.channel").alias("channel"), F.col("m.configChannel").alias("config_channel"),
        F.col("m.purchasePathLength").alias("purchase_path_length"),
        F.col("m.eventTypeCounts").alias("event_type_counts"))


# --- sequence pattern ---------------------------------------------------------------

def pattern_pairs_query(events: DataFrame, out: str, checkpoint: str, first_id: int = 42,
                        then_above: int = 15, within_seconds: int = 3,
                        lateness: str | None = None) -> DataStreamWriter:
    """Every (42, then above 15 within 3 s) pair per name, emitted once when its second row arrives.

    A stream-stream inner join of the two sides on ``(name, time bucket)``
    with the range and arrival-order conditions; each side's rows wait in the
    join state for partners.  Without ``lateness`` no row is ever dropped, so
    the state keeps every candidate; with it, a watermark on event time lets
    Spark evict candidates older than ``lateness`` plus the 3 s range, and
    rows later than that are dropped.
    """
    if lateness:
        events = events.withWatermark("ts", lateness)
    width = within_seconds * 1_000_000
    bucket = F.floor(F.unix_micros("ts") / F.lit(width))
    xs = (events.where(F.col("id") == first_id)
          .select(F.col("name").alias("x_name"), F.col("seq").alias("x_seq"), F.col("ts").alias("x_ts"),
                  F.col("arrival_ts").alias("x_arrival"),
                  F.explode(F.array(bucket, bucket + 1)).alias("x_bucket")))
    ys = (events.where(F.col("id") > then_above)
          .select(F.col("name").alias("y_name"), F.col("seq").alias("y_seq"), F.col("ts").alias("y_ts"),
                  F.col("arrival_ts").alias("y_arrival"), F.col("id").alias("y_id"),
                  bucket.alias("y_bucket")))
    after = (F.col("y_arrival") > F.col("x_arrival")) | (
        (F.col("y_arrival") == F.col("x_arrival")) & (F.col("y_seq") > F.col("x_seq")))
    cond = ((F.col("x_name") == F.col("y_name")) & (F.col("x_bucket") == F.col("y_bucket"))
            & (F.col("y_ts") >= F.col("x_ts"))
            & (F.col("y_ts") < F.col("x_ts") + F.expr(f"INTERVAL {within_seconds} SECONDS")) & after)
    pairs = xs.join(ys, cond, "inner").select(
        F.col("x_seq").alias("first_seq"), F.col("y_seq").alias("then_seq"), F.col("x_name").alias("name"),
        F.col("x_ts").alias("first_ts"), F.col("y_ts").alias("then_ts"), F.col("y_id").alias("then_id"))
    return pairs.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def pattern_pairs_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "pattern-pairs-stream", {"pattern_events": "arrival_ts"}, slices)
    out = rp.output("pairs")
    rp.run(lambda: [pattern_pairs_query(rp.stream("pattern_events"), out, rp.checkpoint("pairs"))])
    return spark.read.parquet(out).select("first_seq", "then_seq", "name", "first_ts", "then_ts", "then_id")


# --- window joins -------------------------------------------------------------------

def window_join_query(grades: DataFrame, salaries: DataFrame, out: str, checkpoint: str, size: str = "2 seconds",
                      slide: str | None = None, lateness: str | None = None) -> DataStreamWriter:
    """Pairs of two streams' rows of the same name, once for each window that holds both, as soon as both are there.

    Rows wait in the join state, keyed by name and window, however far one
    stream runs ahead.  With ``lateness``, windows that lie further back than
    that are removed from the state, and rows that come later are dropped.
    """
    if lateness:
        grades, salaries = (side.withWatermark("ts", lateness) for side in (grades, salaries))
    return _append(paired_in_windows(grades, salaries, size, slide), out, checkpoint)


def _joined_streams(spark: SparkSession, base: str, slices: int, size: str, slide: str | None = None) -> DataFrame:
    rp = _replay(spark, base, "window-join-stream", {"grades": "ts", "salaries": "ts"}, slices)
    out = rp.output("pairs")
    rp.run(lambda: [window_join_query(rp.stream("grades"), rp.stream("salaries"), out, rp.checkpoint("pairs"), size, slide)])
    return spark.read.parquet(out)


def tumbling_window_join_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    return _joined_streams(spark, base, slices, "2 seconds")


def sliding_window_join_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    return _joined_streams(spark, base, slices, "10 seconds", "3 seconds").select(
        "grade_seq", "salary_seq", "window_start", "name", "grade", "salary")


# --- event-time word count under a watermark -------------------------------------------

WC_SIZE, WC_SLIDE, WC_DELAY_MS = "10 seconds", "5 seconds", 1000
_MARKS = T.StructType([T.StructField("max_ms", T.LongType())])


def _carried_max(spark: SparkSession, marks: str, below: int | None = None) -> int | None:
    """Greatest event time (ms) of all batches before ``below`` (all when None); one number."""
    if below == 0:
        return None
    m = spark.read.parquet(marks)
    if below is not None:
        m = m.where(F.col("batch_id") < below)
    return m.agg(F.max("max_ms")).first()[0]


def _closed_windows(partials: DataFrame, lo_ms: int | None, hi_ms: int | None) -> DataFrame:
    """Summed counts of windows whose last instant lies in ``(lo, hi]`` of watermark time.

    The bounds are compared with ``window_end`` itself (last instant plus
    1 ms), so they reach the Parquet scan and skip older batches' files.
    """
    cond = F.lit(True)
    if lo_ms is not None:
        cond = cond & (F.col("window_end") > F.timestamp_millis(F.lit(lo_ms + 1)))
    if hi_ms is not None:
        cond = cond & (F.col("window_end") <= F.timestamp_millis(F.lit(hi_ms + 1)))
    return (partials.where(cond).groupBy("word", "window_start", "window_end")
            .agg(F.sum("count").cast("bigint").alias("count")))


def word_count_query(lines: DataFrame, partials: str, marks: str, closed: str,
                     checkpoint: str) -> DataStreamWriter:
    """Word counts per event-time window where a line's watermark is exact per line.

    Each line meets the greatest event time of all lines before it (earlier
    batches carried as one number per batch, the current batch by a blocked
    prefix scan) minus 1 s; a token counts in a window only while that
    watermark is before the window's last instant.  Every batch adds its
    counted tokens as partial counts and emits, once, the windows its
    watermark closed.  The per-batch maximum is stored under the batch id,
    so a re-run batch sees the same watermark.
    """
    spark = lines.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        from eventflow.operators.lateness import with_watermark
        from eventflow.plans.text import tokenize
        from eventflow.functions.text import ascii_lower
        timed = (batch.where(F.col("event_ms").isNotNull())
                 .withColumn("event_time", F.timestamp_millis("event_ms")))
        before = _carried_max(spark, marks, below=batch_id)
        wm = with_watermark(timed, ["arrival_ts", "line_id"], "event_time", WC_DELAY_MS / 1000.0, out="_wm")
        if before is not None:
            carried = F.timestamp_millis(F.lit(before - WC_DELAY_MS))
            wm = wm.withColumn("_wm", F.greatest(F.col("_wm"), carried))
        win = F.window("event_time", WC_SIZE, WC_SLIDE)
        toks = tokenize(wm, keep=["event_time", "_wm"]).withColumn("word", ascii_lower(F.col("token")))
        counted = (toks.groupBy("word", win.alias("_w"), "_wm").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("_wm").isNull() | (F.col("_wm") < F.col("_w.end") - F.expr("INTERVAL 1 MILLISECOND")))
                   .groupBy("word", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
                   .agg(F.sum("n").cast("bigint").alias("count")))
        write_batch(counted, partials, batch_id)
        mx = timed.agg(F.max("event_ms").alias("max_ms"))
        write_batch(mx, marks, batch_id)
        after = _carried_max(spark, marks, below=batch_id + 1)
        if after is not None:
            p = spark.read.parquet(partials).where(F.col("batch_id") <= batch_id)
            lo = before - WC_DELAY_MS if before is not None else None
            done = _closed_windows(p, lo, after - WC_DELAY_MS)
            write_batch(done, closed, batch_id)

    return lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)


def windowed_word_count_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "windowed-word-count-stream", {"text_lines": "arrival_ts"}, slices)
    partials, marks, closed = rp.output("partials"), rp.output("marks"), rp.output("closed")
    rp.run(lambda: [word_count_query(rp.stream("text_lines"), partials, marks, closed,
                                     rp.checkpoint("counts"))])
    # End of input: the windows no watermark closed are emitted from their partial counts.
    final_ms = _carried_max(spark, marks)
    still_open = _closed_windows(spark.read.parquet(partials),
                                 final_ms - WC_DELAY_MS if final_ms is not None else None, None)
    emitted = spark.read.parquet(closed).drop("batch_id")
    return emitted.unionByName(still_open).where(F.col("count") > 0).select(
        "word", "window_start", "window_end", "count")


# --- late data: window sums with allowed lateness and a side output -----------------------

def late_data_query(tuples: DataFrame, partials: str, marks: str, emitted: str, late: str,
                    checkpoint: str) -> DataStreamWriter:
    """Sliding-window sums under a per-row watermark with allowed lateness.

    Each row meets the greatest event time of all earlier rows minus the
    delay: earlier batches contribute the maximum stored under their batch id
    (so a re-run batch sees the same watermark), the current batch a blocked
    prefix scan.  A batch adds its kept (row, window) pairs as partial sums,
    emits the updated totals of every window it touched, and writes the rows
    too late for all their windows to the side output.
    """
    from eventflow.operators.lateness import too_late_rows, window_pairs, window_sums_with_lateness
    from eventflow.operators.lateness import with_watermark
    from eventflow.plans.tuples import LATE_DELAY, LATE_LATENESS, LATE_SIZE, LATE_SLIDE
    spark = tuples.sparkSession
    keys = ["key", "window_start", "window_end"]

    def step(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("event_ts").isNotNull())
        before = _carried_max(spark, marks, below=batch_id)
        wm = with_watermark(timed, ORDER, "event_ts", LATE_DELAY, out="wm")
        if before is not None:
            carried = F.timestamp_millis(F.lit(before - LATE_DELAY * 1000))
            wm = wm.withColumn("wm", F.greatest(F.col("wm"), carried))
        wm = wm.persist()
        pairs = window_pairs(wm, "event_ts", "wm", LATE_SIZE, LATE_SLIDE, LATE_LATENESS)
        write_batch(window_sums_with_lateness(pairs, ["key"], "value"), partials, batch_id)
        write_batch(too_late_rows(wm, "event_ts", "wm", LATE_SIZE, LATE_SLIDE, LATE_LATENESS)
                    .select("seq", "key", "value", "event_ts", "arrival_ts", "wm"), late, batch_id)
        write_batch(timed.agg(F.max(F.unix_millis("event_ts")).alias("max_ms")), marks, batch_id)
        wm.unpersist()
        p = spark.read.parquet(partials).where(F.col("batch_id") <= batch_id)
        touched = p.where(F.col("batch_id") == batch_id).select(*keys)
        # Only windows this batch touched are re-emitted; their earliest start
        # bounds the read of earlier partials (pushed to the Parquet scan).
        first = touched.agg(F.min("window_start")).first()[0]
        if first is not None:
            p = p.where(F.col("window_start") >= F.lit(first))
        totals = (p.join(touched, keys, "left_semi").groupBy(*keys)
                  .agg(F.sum("on_time_rows").cast("bigint").alias("on_time_rows"),
                       F.sum("late_rows").cast("bigint").alias("late_rows"),
                       F.sum("total").cast("bigint").alias("total")))
        write_batch(totals, emitted, batch_id)

    return tuples.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)


def late_data_stream(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    rp = _replay(spark, base, "late-data-stream", {"tuples": "arrival_ts"}, slices)
    paths = {n: rp.output(n) for n in ("partials", "marks", "emitted", "late")}
    rp.run(lambda: [late_data_query(rp.stream("tuples"), paths["partials"], paths["marks"],
                                    paths["emitted"], paths["late"], rp.checkpoint("windows"))])
    return latest_per_key(paths["emitted"], spark, ["key", "window_start"]).select(
        "key", "window_start", "window_end", "on_time_rows", "late_rows", "total")


def late_data_stream_side_output(spark: SparkSession, base: str, slices: int = 3) -> DataFrame:
    """The side output of :func:`late_data_stream`: rows too late for every window."""
    rp = _replay(spark, base, "late-data-stream", {"tuples": "arrival_ts"}, slices)
    paths = {n: rp.output(n) for n in ("partials", "marks", "emitted", "late")}
    rp.run(lambda: [late_data_query(rp.stream("tuples"), paths["partials"], paths["marks"],
                                    paths["emitted"], paths["late"], rp.checkpoint("windows"))])
    return spark.read.parquet(paths["late"]).drop("batch_id")
