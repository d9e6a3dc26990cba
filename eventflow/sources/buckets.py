"""Time-bucketed file sink: rows go to ``base/bucket=<name>/`` by their own time column.

The bucket comes from a time column of the data, never the wall clock, so a
replay writes the same folders.  Folders are Hive-style partitions, so later
reads prune buckets by a filter on ``bucket``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import time_bucket


def write_time_buckets(df: DataFrame, base: str, ts: str, interval_seconds: int = 3600,
                       fmt: str = "yyyy-MM-dd--HH", zone: str = "UTC", mode: str = "append") -> None:
    """Write ``df`` into one folder per bucket of ``ts``.

    No shuffle: each task sorts its rows by bucket and writes one file per
    bucket it holds, so a busy hour is spread over every task that saw it.
    """
    b = df.withColumn("bucket", time_bucket(ts, interval_seconds, fmt, zone))
    b.write.mode(mode).partitionBy("bucket").parquet(base)


def read_time_buckets(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Read bucket folders back; ``schema`` lists the data columns (bucket is added as text)."""
    return spark.read.schema(f"{schema}, bucket string").parquet(base)


def bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows written per bucket folder (only file metadata and the partition column are read)."""
    return (spark.read.schema("bucket string").parquet(base).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("rows")))
