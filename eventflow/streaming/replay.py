"""Run a streaming job over a landed table, slice by slice, with a restart per slice.

A backfill or a reprocessing run feeds a landed topic back through the
streaming form of a job.  :class:`Replay` appends the table to a stream
folder in arrival-ordered slices and, after each slice, starts the job from
its checkpoint with an ``availableNow`` trigger and waits for it to drain:
every slice is one stop and one restart.  Slices are cut at approximate
quantiles of the arrival column (a few numbers reach the driver), and rows
with equal arrival time always share a slice.  Inside a slice the rows are
spread over many files in no particular order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventflow.sources.tables import SCHEMAS


def arrival_cuts(df: DataFrame, ts: str, n: int) -> list[int]:
    """Approximate ``1/n`` quantiles of the arrival column, in epoch microseconds."""
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    t = F.unix_micros(F.col(ts)).alias("_t")
    return sorted({int(c) for c in df.select(t).approxQuantile("_t", probs, 0.001)})


def arrival_slices(df: DataFrame, ts: str, cuts: list[int]) -> list[DataFrame]:
    """Cut ``df`` at the arrival times ``cuts``: ``len(cuts) + 1`` slices in arrival order."""
    t = F.unix_micros(F.col(ts))
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (t < F.lit(int(hi)))
        out.append(df.where(cond))
    return out


def run_available(writer: DataStreamWriter) -> None:
    """Start a query that processes everything available now, and wait for it to stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


class Replay:
    """Feed landed tables to streaming jobs in ``slices`` arrival-ordered steps.

    ``tables`` maps a table name to ``(DataFrame, arrival column)``.  Each
    table's slices go to ``<root>/input/<name>``; :meth:`stream` reads that
    folder as a file stream with the table's explicit schema.  All tables are
    cut at the same arrival times, taken from the first table, so a slice
    holds everything of every table that arrived in its time span.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, str]],
                 slices: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.slices = slices

    def input_path(self, name: str) -> str:
        return f"{self.root}/input/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoint/{job}"

    def output(self, name: str) -> str:
        return f"{self.root}/output/{name}"

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.input_path(name))

    def run(self, start_jobs: Callable[[], list[DataStreamWriter]]) -> None:
        """After each slice lands, build the jobs afresh and drain them in order.

        Building the writers again for every slice is a true restart: state,
        source offsets and sink commits come back from the checkpoints only.
        """
        first_df, first_ts = next(iter(self.tables.values()))
        cuts = arrival_cuts(first_df, first_ts, self.slices)
        sliced = {name: arrival_slices(df, ts, cuts) for name, (df, ts) in self.tables.items()}
        for i in range(len(cuts) + 1):
            for name, parts in sliced.items():
                parts[i].write.mode("append").parquet(self.input_path(name))
            for writer in start_jobs():
                run_available(writer)
