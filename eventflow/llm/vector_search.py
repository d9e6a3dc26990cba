"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

The index is dealt into blocks.  In each block, every tree gives a vector a long
string of hash bits and keeps the strings sorted.  A query descends to its
longest matching prefix in all trees, then ascends bit by bit in all of them
together until they hold enough candidates, which are ranked by their exact
inner product.  Every query visits every block; equal vectors are indexed once,
and the queries of a block are split, so no task grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.store import materialize

TREES, BITS = 64, 20
BLOCK = 1 << 20      # numbers of all vectors of a block
CROWD = 2048         # queries that one task takes through a block


def _first(rows: DataFrame, key: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each key; Spark drops the others before it shuffles."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= k)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def forest_candidates(vectors: np.ndarray, queries: np.ndarray, effort: float, least: int) -> Iterator[np.ndarray]:
    """For each query, the rows of ``vectors`` that share a long enough hash prefix with it in some tree.

    The prefix is the longest for which the trees hold ``effort`` times the
    number of vectors together, and ``least`` different ones (or all there are).
    """
    rng, weights = np.random.default_rng(5), 1 << np.arange(BITS)[::-1]
    sorted_rows = np.empty((TREES, len(vectors)), np.int32)
    # where the vectors under the query's prefix of each length start and end
    low, high = np.empty((2, BITS + 1, len(queries), TREES), np.int32)
    for tree in range(TREES):
        planes = rng.normal(size=(vectors.shape[1], BITS))
        sides = vectors @ planes
        middle = np.median(sides, axis=0)
        strings, asked = (sides > middle) @ weights, (queries @ planes > middle) @ weights
        sorted_rows[tree] = np.argsort(strings, kind="stable")
        strings = strings[sorted_rows[tree]]
        for length in range(BITS + 1):
            rest = BITS - length
            prefix = asked >> rest
            low[length, :, tree] = np.searchsorted(strings, prefix << rest)
            high[length, :, tree] = np.searchsorted(strings, prefix + 1 << rest)
    held = (high - low).sum(axis=2)
    for i, length in enumerate((held >= effort * len(vectors)).sum(axis=0) - 1):
        found = np.zeros(len(vectors), bool)
        for length in range(max(length, 0), -1, -1):
            for rows, a, b in zip(sorted_rows, low[length, i], high[length, i]):
                found[rows[a:b]] = True
            if np.count_nonzero(found) >= min(least, len(vectors)):
                break
        yield np.flatnonzero(found)


def _search_block(k: int, width: int, effort: float, least: int):
    """The ``k`` best candidates of one block for each query."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        asked, known = queries["query"].to_numpy(), vectors["node"].to_numpy()
        out = []
        if len(asked) and len(known):
            q, v = (_matrix(t["vector"].combine_chunks(), width) for t in (queries, vectors))
            for query, one, rows in zip(asked, q, forest_candidates(v, q, effort, least)):
                # summed by itself, one pair gives the same number in every block
                score = (v[rows] * one).sum(axis=1)
                # all down to the k-th, equal ones included, then the smaller ids among them
                cut = min(k, len(rows)) - 1
                near = np.flatnonzero(score >= -np.partition(-score, cut)[cut])
                near = near[np.lexsort([known[rows[near]], -score[near]])[:k]]
                out.append((np.full(len(near), query), known[rows[near]], score[near]))
        a, b, c = (np.concatenate(x) for x in zip(*out)) if out else (asked[:0], known[:0], np.zeros(0))
        return pa.table({"query": a, "node": b, "score": c})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, effort: float = 0.75,
                    least: int = 512) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` to each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``.  A row is no neighbour of the
    query with its own ``vec_id``.  Ties go to the smaller ``vec_id``.  Vectors
    that are null, zero, of another length than most, or hold null or non-finite
    components take no part.  ``effort`` is the number of candidates that the
    trees must hold together, as a share of the index: high for vectors without
    clear neighbourhoods, low for clustered ones.  At least ``least`` different
    candidates are compared in each block.
    """
    spark = vectors.sparkSession
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) \
        & F.exists("embedding", lambda x: x != 0)
    vectors, queries = (t.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").where(sound)
                        for t in (vectors, queries))
    widths = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    vectors, queries = (t.where(F.size("embedding") == width) for t in (vectors, queries))

    # up to k+1 rows stand for each distinct vector: one of them may be the query's own
    kept = _first(vectors.distinct(), ["embedding"], ["vec_id"], k + 1)
    nodes = kept.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("members"))
    asked = queries.distinct()
    asked_nodes = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    nodes, asked_nodes = materialize(nodes, "nodes"), materialize(asked_nodes, "queries")

    def dealt(rows: DataFrame, key: str, part: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in one of ``parts``, and repeated for every part of the other side."""
        return rows.select(F.col(key), F.col("embedding").alias("vector"), F.pmod(F.xxhash64(key), F.lit(parts)).alias(part),
                           F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other))

    blocks = -(-nodes.count() * width // BLOCK) or 1
    crowds = -(-asked_nodes.count() // CROWD) or 1
    cell = ["block", "crowd"]
    near = (dealt(asked_nodes, "query", "crowd", crowds, "block", blocks).groupBy(*cell)
            .cogroup(dealt(nodes, "node", "block", blocks, "crowd", crowds).groupBy(*cell))
            .applyInArrow(_search_block(k + 1, width, effort, least), "query long, node long, score double"))
    near = _first(near, ["query"], [F.desc("score"), "node"], k + 1).select("query", "node", "score")

    found = (near.join(nodes.select("node", "members"), "node").select("query", "score", F.explode("members").alias("vec_id")))
    found = _first(found, ["query"], [F.desc("score"), "vec_id"], k + 1).select("query", "score", "vec_id")
    each = asked.join(asked_nodes, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    return (_first(each.join(found, "query").where("vec_id != query_id"), ["query_id"], [F.desc("score"), "vec_id"], k)
            .select("query_id", "rank", "vec_id", "score"))
