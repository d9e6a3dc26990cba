"""Near-duplicate groups of documents, found with a forest of sorted MinHash signatures.

Documents are linked when the distinct word shingles of their whole texts have
a Jaccard similarity of at least ``min_percent``.  Documents with equal shingle
sets are one node.  Each tree of the forest sorts all nodes by its own sequence
of signature values; the nodes standing next to each other there share the
longest prefixes, so how deep a prefix is compared adapts to how dense its
region is.  Neighbours whose sketches agree enough are candidates; each node's
most promising one is confirmed on the full sets, and links are closed to
groups.  Then the nodes with candidates are sorted again by new sequences, now
looking past members of their own group.  Copies of one text, each edited by
itself, are often close to that text only and not to each other, so every group
has a hub, the node that most links lead to, and a node is compared with the
largest hub among its neighbours' as well as with its best neighbour.  When that
adds few links, all other candidates of the orders are compared too; when none is
added, the groups are complete.  Every order is sorted over
all partitions, so a large group of copies never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm import words
from eventflow.llm.components import connected_components
from eventflow.llm.store import GrowingTable, broadcast_ids, materialize

HASHES = 96        # values in a signature
DEPTH = 6          # signature values in a tree's sort key
SKETCH = HASHES    # signature values of which four bits travel with the sort key
PARITY_WORDS = 16  # 64-bit words in which every shingle of a set turns over one bit
TASK_NODES = 2048  # nodes that are worth a task of their own

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text; texts without shingles get the largest value."""
    out = np.full((len(bounds) - 1, HASHES), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        short = (values >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            out[full, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], bounds[:-1][full])
    return out


def _parities(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of bits per text, each set if an odd number of its shingles fall on it."""
    bits, sizes = PARITY_WORDS * 64, np.diff(bounds)
    out = np.empty((len(sizes), PARITY_WORDS), np.int64)
    for start in range(0, len(sizes), 512):
        some = sizes[start:start + 512]
        at = np.repeat(np.arange(len(some)) * bits, some) + (values[bounds[start]:bounds[start + len(some)]] % np.uint64(bits)).astype(np.int64)
        odd = np.bincount(at, minlength=len(some) * bits).astype(np.uint8) & 1
        out[start:start + 512] = np.packbits(odd).view(np.int64).reshape(-1, PARITY_WORDS)
    return out


def _per_text(size: int, with_sets: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                hashed, bounds = words.hash_words(part["text"])[:2]
                values, bounds = words.distinct_per_text(*words.hash_shingles(hashed, bounds, size))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v)]) for v in (words.mix(values), words.mix(~values))]
                prints = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                if with_sets:
                    sets = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))
                    parity = pa.FixedSizeListArray.from_arrays(pa.array(_parities(values, bounds).ravel()), PARITY_WORDS)
                    yield pa.RecordBatch.from_arrays([*prints, sets.cast(pa.list_(pa.int64())), parity.cast(pa.list_(pa.int64()))],
                                                     ["print_a", "print_b", "shingles", "parity"])
                    continue
                # the low half tells values apart; the high half of a minimum is mostly zeros
                signed = _signatures(values, bounds).astype(np.uint16).astype(">u2")
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(np.diff(bounds)), *prints, pa.array([row.tobytes() for row in signed], pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "print_a", "print_b", "signature"])
    return run


def _node() -> Column:
    """A node's id: documents with equal shingle sets share it, also if one document id stands for several texts."""
    return F.xxhash64("print_a", "print_b")


def _tree_rows(trees: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    orders = [np.random.default_rng(100 + turn * trees + t).permutation(HASHES)[:DEPTH] for t in range(trees)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                ids = part["node"].to_numpy()
                signed = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint8).reshape(len(part), HASHES, 2)
                low = signed[:, :SKETCH, 1] & 15
                sketch = pa.array([row.tobytes() for row in low[:, ::2] << 4 | low[:, 1::2]], pa.binary())
                rest = [name for name in part.schema.names if name != "signature"]
                for t, order in enumerate(orders):
                    # equal prefixes are ordered by a value of the tree's own, so that each tree pairs them anew
                    tie = words.mix(ids.view(np.uint64) + np.uint64((turn * trees + t) << 48)).astype(">u8").view(np.uint8).reshape(-1, 8)
                    keys = np.concatenate([np.full((len(part), 1), t, np.uint8),
                                           signed[:, order].reshape(len(part), -1), tie[:, :4]], axis=1)
                    if t % 2:
                        # nodes look back only, so every other tree is sorted the other way round
                        keys[:, 1:] ^= 0xFF
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.tobytes() for row in keys], pa.binary()), sketch, *(part[name] for name in rest)], ["key", "sketch", *rest])
    return run


def _neighbours(reach: int, least_equal: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pair every row with the last ``reach`` rows of other groups before it, however many of its own lie between.

    Rows without a group are their own group and hub.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not len(batch):
                continue
            node = batch["node"].to_numpy()
            group = [batch[c].to_numpy() for c in ("component", "hub", "links")] if "hub" in batch.schema.names else [node, node, np.zeros(len(node), np.int64)]
            new = [node, *group,
                   np.fromiter((k[0] for k in batch["key"].to_pylist()), np.uint8, len(batch)),
                   np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH // 2)]
            at = np.arange(len(kept[0]) if kept else 0, (len(kept[0]) if kept else 0) + len(batch))
            ids, groups, hubs, links, trees, sketches = kept = [np.concatenate(both) for both in zip(kept, new)] if kept else new
            starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            lengths = np.diff(np.append(starts, len(ids)))
            first = np.repeat(starts, lengths)
            before = at - 1
            for _ in range(reach):
                before = np.where(groups[before] == groups[at], first[before] - 1, before)
                there = (before >= 0) & (trees[before] == trees[at])
                at, before = at[there], before[there]
                differ = sketches[at] ^ sketches[before]
                equal = (differ < 16).sum(axis=1) + (differ & 15 == 0).sum(axis=1)
                close = equal >= least_equal
                a, b = at[close], before[close]
                a, b = np.where(ids[a] > ids[b], a, b), np.where(ids[a] > ids[b], b, a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[a], ids[b], equal[close].astype(np.int32), hubs[a], links[a], hubs[b], links[b])],
                    ["u", "v", "equal", "u_hub", "u_links", "v_hub", "v_links"])
                there = before > 0
                at, before = at[there], before[there] - 1
            # of 2 * reach runs of a group, at least every other one is not the next row's own
            left = first + np.repeat(lengths, lengths) - np.arange(len(ids))
            last = (left <= reach) & (first >= starts[-2 * reach:][0])
            kept = [values[last] for values in kept]
    return run


def _candidates(nodes: DataFrame, trees: int, turn: int, reach: int, min_percent: int, tasks: int) -> DataFrame:
    """Pairs of nodes of different groups that stand close in a tree and may be similar enough.

    At most ``tasks`` tasks sort the trees, as rows on both sides of a task's end do not meet.
    """
    types = {"signature": "binary", "node": "long", "component": "long", "hub": "long", "links": "long"}
    carried = ", ".join(f"{c} {types[c]}" for c in nodes.columns if c != "signature")
    order = nodes.mapInArrow(_tree_rows(trees, turn), f"key binary, sketch binary, {carried}")
    # four standard deviations below the agreement expected at the lowest similarity; one in 16 others agrees by chance
    share = min_percent / 100 + (1 - min_percent / 100) / 16
    least_equal = int(SKETCH * share - 4 * (SKETCH * share * (1 - share)) ** 0.5)
    ends = ["u_hub", "u_links", "v_hub", "v_links"]
    return (order.repartitionByRange("key").coalesce(tasks).sortWithinPartitions("key")
            .mapInArrow(_neighbours(reach, least_equal), "u long, v long, equal int, u_hub long, u_links long, v_hub long, v_links long")
            .groupBy("u", "v").agg(F.max("equal").alias("equal"), *[F.max(c).alias(c) for c in ends]).coalesce(tasks))


def _possible(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """``pairs`` without those that are surely not similar enough.

    Two sets differ in at least as many shingles as their parity bits do, and in
    at least as many as their sizes do.  So no similar pair is lost, and most
    others need not move their full sets.
    """
    bits = broadcast_ids(sets.select("node", "parity", F.size("shingles").alias("size")), most=50_000)
    a, b = (bits.select(F.col("node").alias(end), F.col("parity").alias(f"{end}_parity"), F.col("size").alias(f"{end}_size")) for end in "uv")
    apart = sum((F.bit_count(F.col("u_parity")[i].bitwiseXOR(F.col("v_parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    differ = F.greatest(apart, F.abs(F.col("u_size") - F.col("v_size")))
    # with d differing shingles the sets share (sizes - d) / 2 of (sizes + d) / 2
    sizes = F.col("u_size") + F.col("v_size")
    return (pairs.join(a, "u").join(b, "v")
            .where(100 * (sizes - differ) >= min_percent * (sizes + differ)).select("u", "v"))


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The written ``pairs`` whose full shingle sets are similar enough; only the sets that occur in them are moved."""
    a = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    b = (sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
         .join(broadcast_ids(pairs.select("v")), "v", "left_semi"))
    shared = F.size(F.array_intersect("a", "b"))
    return (a.join(broadcast_ids(pairs.select("u", "v")), "u").join(b, "v")
            .where(100 * shared >= min_percent * (F.size("a") + F.size("b") - shared)).select("u", "v"))


def _with_hubs(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with each one's ``component``, its ``hub``, and the hub's number of ``links``."""
    placed = materialize(connected_components(links).withColumnRenamed("id", "node"), "placed")
    degree = links.select(F.col("u").alias("node")).union(links.select("v")).groupBy("node").count()
    hubs = placed.join(degree, "node").groupBy("component").agg(F.max(F.struct("count", "node")).alias("top"))
    return (nodes.join(placed.join(hubs, "component"), "node", "left")
            .select("node", "signature", F.coalesce("component", "node").alias("component"),
                    F.coalesce("top.node", "node").alias("hub"), F.coalesce("top.count", F.lit(0)).alias("links")))


def _best_pairs(pairs: DataFrame) -> DataFrame:
    """Every node's most promising neighbour, and the largest of its neighbours' hubs."""
    near = pairs.groupBy("u").agg(F.max(F.struct("equal", "v")).alias("best")).select("u", F.col("best.v").alias("v"))
    hubs = (pairs.where("v_links > 0").select("u", F.struct("v_links", "v_hub").alias("top"))
            .union(pairs.where("u_links > 0").select("v", F.struct("u_links", "u_hub")))
            .groupBy("u").agg(F.max("top").alias("top")).select("u", F.col("top.v_hub").alias("v")))
    return near.union(hubs).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _find_links(nodes: DataFrame, fresh: DataFrame, sets: DataFrame, trees: int, reach: int, min_percent: int) -> DataFrame:
    """Links that join all ``nodes`` that belong together, after following the candidates of ever new orders to the end."""
    spark = nodes.sparkSession
    tried, links = GrowingTable(spark, "tried"), GrowingTable(spark, "links")
    size = nodes.count()
    tasks = _tasks(size)

    def compare(pairs: DataFrame) -> DataFrame:
        """Add the links among ``pairs`` that are not tried yet."""
        if tried.parts:
            pairs = pairs.join(broadcast_ids(tried.read()), ["u", "v"], "left_anti")
        possible = tried.add(_possible(pairs, sets, min_percent).coalesce(tasks))
        return links.add(_confirmed(possible, sets, min_percent).coalesce(tasks))

    compare(_best_pairs(fresh))
    all_pairs = False
    for turn in count(1):
        grouped = materialize(_with_hubs(nodes, links.read()).coalesce(tasks), "grouped")
        fresh = materialize(_candidates(grouped, trees, turn, reach, min_percent, tasks), "fresh")
        new = _best_pairs(fresh)
        if all_pairs:
            new = new.union(fresh.select("u", "v")).distinct()
        found = compare(new).count()
        if 50 * found < size and not all_pairs:
            # few links are left to find: from now on compare all candidates, each of which may join two groups
            found += compare(fresh.select("u", "v")).count()
            all_pairs = True
        if not found:
            return links.read()
        # rows of a node's own group no longer stand between it and others
        reach = max(reach // 2, 1)


def _tasks(nodes: int) -> int:
    return -(-nodes // TASK_NODES) or 1


def _grouped_texts(docs: DataFrame, shingle_words: int, min_percent: int, trees: int, reach: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component`` per row; ``component`` is null for texts without words."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _per_text(shingle_words, with_sets=False),
        "doc_id long, text_hash long, n_shingles long, print_a long, print_b long, signature binary")
        .withColumn("node", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), _node()))
        .drop("print_a", "print_b"), "signatures")
    tasks = _tasks(signed.count())
    nodes = materialize(signed.where("node is not null").groupBy("node")
                        .agg(F.first("signature").alias("signature"), F.min("doc_id").alias("doc_id")).coalesce(tasks), "distinct")
    first = materialize(_candidates(nodes.select("node", "signature"), trees, 0, reach, min_percent, tasks), "first")

    ends = materialize(first.select(F.col("u").alias("node")).union(first.select("v")).distinct().coalesce(tasks), "candidates")
    near = materialize(nodes.join(broadcast_ids(ends), "node", "left_semi").coalesce(tasks), "nodes")
    sets = materialize(docs.join(broadcast_ids(near.select("doc_id")), "doc_id", "left_semi")
                       .mapInArrow(_per_text(shingle_words, with_sets=True), "print_a long, print_b long, shingles array<long>, parity array<long>")
                       .select(_node().alias("node"), "shingles", "parity").dropDuplicates(["node"]).coalesce(tasks), "sets")
    group = connected_components(_find_links(near.drop("doc_id"), first, sets, trees, reach, min_percent))
    group = group.select(F.col("id").alias("node"), "component")
    return (signed.drop("signature").join(group, "node", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component")).coalesce(tasks))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                          trees: int = 24, reach: int = 4) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, ``kept`` marks
    the document with that id.  Texts without words, null ones included, are
    linked with nothing.  Rows with a null ``doc_id`` are returned with a null
    component and kept.  Repeated rows are returned as often as they occur.
    Other columns of ``docs`` play no part.
    """
    found = materialize(_grouped_texts(docs, shingle_words, min_percent, trees, reach), "grouped")
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (found.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                         trees: int = 24, reach: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, in its own columns.

    Repeated rows are copies.  If an id stands for several texts, each of them
    is judged by itself.  Rows without an id all stay, and so do texts without
    words, once per id.
    """
    found = materialize(_grouped_texts(docs, shingle_words, min_percent, trees, reach), "grouped").where("doc_id is not null")
    group = F.coalesce("component", F.xxhash64("doc_id"))
    first = found.groupBy(group.alias("group"), F.col("component").isNull().alias("alone")).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count(F.lit(1)).alias("rows"))
    # only groups of several rows lose any; their first text may itself be repeated
    several = materialize(first.where("rows > 1").select("group", "alone", "first"), "several")
    shared = found.withColumn("group", group).withColumn("alone", F.col("component").isNull()).join(several, ["group", "alone"])
    stays = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    listed = materialize(shared.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text")).agg(F.max(stays).alias("_stays")), "listed")
    same = (F.col("doc_id").cast("long") == F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    others = docs.join(listed, same, "left_anti")
    kept = docs.join(listed.where("_stays"), same, "left_semi")
    return others.unionByName(kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text"))
