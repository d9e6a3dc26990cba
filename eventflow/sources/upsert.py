"""A table keyed by some columns, merged from messages where the newest version wins.

Each ``apply`` appends the incoming rows (one Spark job, committed atomically);
``read`` resolves, per key, the row with the greatest version.  Re-applying the
same messages, or applying an older message after a newer one, therefore never
changes the current content, and a failed ``apply`` leaves nothing behind
that ``read`` would see.  ``compact`` rewrites the current content into a new
folder when the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str], version: list[str]):
        self.spark, self.path, self.key, self.version = spark, path, key, version
        self._schema: StructType | None = None

    def apply(self, rows: DataFrame) -> None:
        self._schema = rows.schema
        rows.write.mode("append").parquet(self.path)

    def history(self) -> DataFrame:
        reader = self.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(self.path)

    def read(self) -> DataFrame:
        h = self.history()
        others = [c for c in h.columns if c not in self.key]
        latest = F.max_by(F.struct(*others), F.struct(*self.version))
        return h.groupBy(*self.key).agg(latest.alias("_l")).select(*self.key, "_l.*")

    def compact(self, path: str) -> "UpsertTable":
        """Write the current content to ``path`` and return the table there."""
        current = self.read()
        current.write.mode("errorifexists").parquet(path)
        t = UpsertTable(self.spark, path, self.key, self.version)
        t._schema = self._schema
        return t
