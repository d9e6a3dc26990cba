"""Jobs over the metric topic: decoding, long format, gauges, distributions, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import time_bucket
from eventflow.operators.ranking import top_n
from eventflow.operators.windows import window_agg
from eventflow.session import scratch_path
from eventflow.sources import codecs
from eventflow.sources.buckets import bucket_counts, write_time_buckets
from eventflow.sources.tables import RECORD_KEY, TOPIC_ORDER, dedupe_records, read_table

GROUP = ["name", "host_ip", "field"]


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_msgs")


def metrics(spark: SparkSession, base: str) -> DataFrame:
    """Valid typed metric records, one per distinct topic position."""
    return codecs.valid_metrics(records(spark, base))


def decode_metric_msgs(spark: SparkSession, base: str) -> DataFrame:
    return codecs.decode_metrics(records(spark, base))


def encode_metric_msgs(spark: SparkSession, base: str) -> DataFrame:
    return codecs.encode_metrics(metrics(spark, base))


def field_values(m: DataFrame) -> DataFrame:
    """One row per record and numeric field: the long format of every metric aggregate."""
    return m.select("kafka_partition", "kafka_offset", F.explode("fields").alias("field", "value"),
                    "name", "host_ip", "ts", "ingest_ts")


def metric_field_values(spark: SparkSession, base: str) -> DataFrame:
    return field_values(metrics(spark, base)).select(
        "kafka_partition", "kafka_offset", "field", "name", "host_ip", "value", "ts", "ingest_ts")


def host_metric_gauge(spark: SparkSession, base: str) -> DataFrame:
    """The latest value to arrive per (name, host, field) and its sample time."""
    fv = field_values(metrics(spark, base))
    latest = F.max_by(F.struct("value", "ts"), F.struct(*TOPIC_ORDER))
    return (fv.groupBy(*GROUP).agg(latest.alias("_l"))
            .select(*GROUP, F.col("_l.value").alias("value"), F.col("_l.ts").alias("as_of")))


def host_recent_distribution(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Statistics of the last ``n`` samples to arrive per (name, host, field).

    The last ``n`` rows per group are picked with a window limit that keeps
    each task's own top ``n`` before the shuffle; quantiles interpolate
    linearly between sorted values.
    """
    fv = field_values(metrics(spark, base))
    recent = top_n(fv, GROUP, [F.col(c).desc() for c in TOPIC_ORDER], n)
    return recent.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("int").alias("samples"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.percentile("value", F.lit(0.5)).alias("p50"),
        F.percentile("value", F.lit(0.95)).alias("p95"))


def metric_sample_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics(spark, base).groupBy("name", "host_ip").agg(
        F.count(F.lit(1)).alias("samples"), F.max("ingest_ts").alias("last_ingest_ts"))


def metric_event_rate(spark: SparkSession, base: str, span_seconds: int = 20) -> DataFrame:
    rates = window_agg(metrics(spark, base), ["name"], "ingest_ts", f"{span_seconds} seconds", None,
                       [F.count(F.lit(1)).alias("messages")])
    return rates.select("name", F.col("window_start").alias("span_start"),
                        F.col("window_end").alias("span_end"), "messages",
                        (F.col("messages") / F.lit(float(span_seconds))).alias("per_second"))


def metric_minute_rollup(spark: SparkSession, base: str) -> DataFrame:
    r = window_agg(field_values(metrics(spark, base)), GROUP, "ts", "1 minute", None,
                   [F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg"),
                    F.min("value").alias("min"), F.max("value").alias("max")])
    return r.select(*GROUP, "window_start", "samples", "avg", "min", "max")


def approx_metric_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 per group from a mergeable quantile summary.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``1 / accuracy``) and merges partial summaries across tasks.
    """
    fv = field_values(metrics(spark, base))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (fv.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select(*GROUP, "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


HOUR_BUCKET = (3600, "yyyy-MM-dd--HH", "UTC")
QUARTER_BUCKET = (900, "yyyy-MM-dd--HHmm", "UTC")
DAY_BUCKET_CN = (86400, "yyyy-MM-dd--HH", "Asia/Shanghai")


def metric_bucket_labels(spark: SparkSession, base: str) -> DataFrame:
    m = metrics(spark, base)
    return m.select("kafka_partition", "kafka_offset", "ts",
                    time_bucket("ts", *HOUR_BUCKET).alias("bucket_hour"),
                    time_bucket("ts", *QUARTER_BUCKET).alias("bucket_quarter"),
                    time_bucket("ts", *DAY_BUCKET_CN).alias("bucket_day_cn"))


def metric_time_buckets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each valid record's payload under ``out/bucket=<hour>/``; count rows per bucket."""
    fields = codecs.evaluate_once(codecs.metric_fields(records(spark, base))
                                  .select(*RECORD_KEY, "valid", "ts", "payload"))
    valid = dedupe_records(fields.where("valid").drop("valid"))
    target = out or scratch_path(spark, "metric-buckets")
    write_time_buckets(valid.select("ts", "payload"), target, "ts", *HOUR_BUCKET)
    return bucket_counts(spark, target)
