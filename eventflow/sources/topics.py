"""Kafka topics as streams with the landed-table schema.

A topic read here has the same columns as a landed topic table
(``kafka_partition``, ``kafka_offset``, ``msg_key``, ``payload``,
``ingest_ts``), so every decoder and job runs unchanged on either.  Needs the
Spark Kafka connector on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Consume ``topic`` from ``starting`` (``earliest``, ``latest`` or offsets JSON).

    After the first run the checkpoint decides where reading resumes.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("ingest_ts"))


def topic_writer_options(servers: str, topic: str) -> dict[str, str]:
    """Producer options for writing a stream's ``key``/``value`` columns to ``topic``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}
