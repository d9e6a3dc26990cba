"""Explicit schemas and readers for the landed tables.

Topic tables hold Kafka records as rows: ``(kafka_partition, kafka_offset)``
names one record; a replayed batch repeats whole records at the same position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()

EVENT_MSGS = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingest_ts", TS),
])

TOPIC_MSGS = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingest_ts", TS),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("arrival_ts", TS),
])

TUPLES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("event_ts", TS),
    T.StructField("arrival_ts", TS),
])

GRADES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("ts", TS),
])

SALARIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("ts", TS),
])

PATTERN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("ts", TS),
    T.StructField("arrival_ts", TS),
])

ALLOW_KEYS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "event_msgs": EVENT_MSGS,
    "config_msgs": TOPIC_MSGS,
    "metric_msgs": TOPIC_MSGS,
    "text_lines": TEXT_LINES,
    "tuples": TUPLES,
    "grades": GRADES,
    "salaries": SALARIES,
    "pattern_events": PATTERN_EVENTS,
    "allow_keys": ALLOW_KEYS,
}

# Record identity on a topic table, and the arrival order of its records.
RECORD_KEY = ["kafka_partition", "kafka_offset"]
TOPIC_ORDER = ["ingest_ts", "kafka_partition", "kafka_offset"]
# Tables of fewer splits are small enough to be dealt out again before they are parsed.
SPREAD = 16


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """Read one landed table with its explicit schema (no inference).

    With ``spread``, a table stored in fewer than :data:`SPREAD` splits (for
    example one large row group) is dealt round-robin over that many
    partitions, so per-row work such as JSON parsing runs in parallel.  Larger
    tables are returned as scanned, with no shuffle, whatever the cluster.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return spread_input(df) if spread else df


def spread_input(df: DataFrame) -> DataFrame:
    """Repartition round-robin when the input has fewer than :data:`SPREAD` partitions."""
    return df.repartition(SPREAD) if df.rdd.getNumPartitions() < SPREAD else df


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of files holding one table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def dedupe_records(records: DataFrame) -> DataFrame:
    """Keep one row per topic position; replayed copies of a record are identical.

    Equal payloads at different offsets (producer retries) stay separate rows.
    Shuffles on the record key only, which is spread evenly whatever the user skew.
    """
    return records.dropDuplicates(RECORD_KEY)
