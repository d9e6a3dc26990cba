"""Key-value sinks: ``SET key value`` and ``HSET name field value`` semantics.

Writes are reduced on Spark first: only the latest value per key (by an
ordering column such as arrival order) leaves the cluster, so the store sees
one write per key per batch however hot the key is.  Each write carries that
ordering as its *version*, and a store keeps the value with the greatest
version: replaying a batch, or an older batch after a newer one, changes
nothing.

Two stores are provided:

* :class:`TableStore` - an append-only Parquet table of versioned writes in a
  shared folder; reading it resolves the latest version per key with a
  grouped ``max_by``.  Appends commit atomically per Spark job.
* :class:`RedisStore` - pipelined writes from each partition with a
  compare-on-version script, used when the ``redis`` client is installed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_SCHEMA = T.StructType([
    T.StructField("hash_name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.StringType()),
])


def version_of(df: DataFrame, cols: list[str]) -> Column:
    """A string that sorts like the tuple of ``cols`` (timestamps or integers).

    Timestamps become epoch microseconds; every part is shifted to be
    non-negative and zero-padded, so string order equals tuple order.
    """
    shift = F.lit("9223372036854775808").cast("decimal(20,0)")
    parts = []
    for c in cols:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)):
            col = F.unix_micros(col)
        parts.append(F.lpad((col.cast("decimal(20,0)") + shift).cast("string"), 20, "0"))
    return F.concat_ws("|", *parts)


def latest_writes(df: DataFrame, key: Column, value: Column, version: Column,
                  hash_name: str | None = None, hash_col: Column | None = None) -> DataFrame:
    """Reduce a batch of writes to the latest one per key (hash aggregate, map-side combined)."""
    h = hash_col if hash_col is not None else F.lit(hash_name).cast("string")
    w = df.select(h.alias("hash_name"), key.cast("string").alias("field"),
                  value.cast("string").alias("value"), version.alias("version"))
    return (w.groupBy("hash_name", "field")
            .agg(F.max_by(F.struct("value", "version"), F.col("version")).alias("_l"))
            .select("hash_name", "field", "_l.value", "_l.version"))


class TableStore:
    """Versioned key-value table in a folder (one row per applied write)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def apply(self, writes: DataFrame) -> None:
        writes.select(*[f.name for f in WRITE_SCHEMA.fields]).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Current content: the value with the greatest version per (hash, field)."""
        log = self.spark.read.schema(WRITE_SCHEMA).parquet(self.path)
        return latest_writes(log, F.col("field"), F.col("value"), F.col("version"),
                             hash_col=F.col("hash_name"))


class RedisStore:
    """Redis target: SET for plain keys, HSET into a named hash; versions kept alongside."""

    _SCRIPT = """
local cur = redis.call('HGET', KEYS[2], ARGV[1])
if (not cur) or cur < ARGV[3] then
  redis.call('HSET', KEYS[2], ARGV[1], ARGV[3])
  if KEYS[1] == '' then redis.call('SET', ARGV[1], ARGV[2])
  else redis.call('HSET', KEYS[1], ARGV[1], ARGV[2]) end
end
return 1
"""

    def __init__(self, host: str = "localhost", port: int = 6379, version_hash: str = "_versions",
                 batch: int = 500):
        self.host, self.port, self.version_hash, self.batch = host, port, version_hash, batch

    def apply(self, writes: DataFrame) -> None:
        host, port, vh, batch, script = self.host, self.port, self.version_hash, self.batch, self._SCRIPT

        def send(rows):
            import redis  # optional dependency, imported on executors
            client = redis.Redis(host=host, port=port)
            run = client.register_script(script)
            pipe = client.pipeline(transaction=False)
            n = 0
            for r in rows:
                run(keys=[r.hash_name or "", f"{vh}:{r.hash_name or ''}"],
                    args=[r.field, r.value, r.version], client=pipe)
                n += 1
                if n % batch == 0:
                    pipe.execute()
            pipe.execute()

        writes.foreachPartition(send)


def write_kv(df: DataFrame, key: str, value: Column, order: list[str], store) -> None:
    """``SET key value`` for the latest row per key (S6)."""
    store.apply(latest_writes(df, F.col(key), value, version_of(df, order)))


def write_kv_hash(df: DataFrame, hash_name: str, field: str, value: Column, order: list[str],
                  store) -> None:
    """``HSET hash_name field value`` for the latest row per field (S7)."""
    store.apply(latest_writes(df, F.col(field), value, version_of(df, order), hash_name))
