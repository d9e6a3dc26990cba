"""Cut long plans by writing a step's rows to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the written table.

    Later steps then read the rows instead of computing them again, also when
    executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_ids(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A written table of ids, sent to every executor if it has at most ``most`` rows, so that the other side need not move."""
    return F.broadcast(df) if df.count() <= most else df


class GrowingTable:
    """Rows that several steps add to, in one folder, so that reading all of them stays one scan."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.parts, self.schema = spark, scratch_path(spark, name), 0, None

    def add(self, df: DataFrame) -> DataFrame:
        """Write the rows of ``df`` and return just these."""
        path = f"{self.path}/part={self.parts}"
        df.write.parquet(path)
        self.parts, self.schema = self.parts + 1, df.schema
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/part=*")
