"""Connected components of an edge table, without gathering any component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.store import materialize


def _pull(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest id among them and the node.

    With ``larger_only`` a node hands on its larger neighbours, else its smaller
    ones and itself; alternating both shrinks every component to a star.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        out = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("low"))
        tied = edges.join(least, "u")
        out = (tied.select(F.col("v").alias("u"), F.col("low").alias("v"))
               .unionByName(least.select("u", F.col("low").alias("v"))))
    return out.where("u != v").distinct()


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every id in the task's edges with the smallest id it is connected to."""
    parts = [(batch["u"].to_numpy(), batch["v"].to_numpy()) for batch in batches if len(batch)]
    if not parts:
        return
    ids, at = np.unique(np.concatenate([np.concatenate(ends) for ends in zip(*parts)]), return_inverse=True)
    u, v = at.reshape(2, -1)
    low = np.arange(len(ids))
    while len(u):
        a, b = low[u], low[v]
        # hang the larger of two roots below the smaller, then shorten all paths
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low != low[low]).any():
            low = low[low]
        apart = low[u] != low[v]
        u, v = u[apart], v[apart]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[low])], ["id", "component"])


def connected_components(edges: DataFrame, most_in_task: int = 1 << 20) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (columns ``u``, ``v``); component is the smallest id reachable.

    Ids without an edge to another id are absent.  Repeated edges and loops
    change nothing; an edge with a null end is ignored.  One task closes up to
    ``most_in_task`` edges; more are closed together by all tasks, in rounds.
    """
    edges = edges.where("u != v")
    if edges.count() <= most_in_task:
        return edges.select("u", "v").coalesce(1).mapInArrow(_closed, "id long, component long")
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen = None
    while True:
        edges = materialize(_pull(_pull(edges, larger_only=True), larger_only=False), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        seen = state
