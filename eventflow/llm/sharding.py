"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Groups of equal texts are laid out in the order of their hash and cut into
contiguous shards.  The smallest capacity for which the groups fit is found by
binary search with a greedy check.  The search sees sums over hash ranges; only
ranges in which a cut may fall are split further, so what reaches the driver
depends on the number of shards and not on the number of documents.  Groups
above the average shard get shards of their own.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.store import materialize

FIRST_BITS, MORE_BITS = 12, 8
SLOT_ROWS = 100_000


def _range_of(bits: int) -> Column:
    """The leading ``bits`` of the group's hash, in the order of the signed hash."""
    return F.shiftrightunsigned(F.col("group").bitwiseXOR(F.lit(-(1 << 63))), 64 - bits)


class Ranges:
    """Consecutive hash ranges with their bytes; a range of a single group cannot be cut."""

    def __init__(self, low: np.ndarray, size: np.ndarray, whole: np.ndarray):
        self.low, self.whole = low, whole
        self.ends = np.concatenate([[0], np.cumsum(size)])

    def cut_after(self, at: int, capacity: int, inside: bool) -> int:
        """The furthest cut within ``capacity`` bytes after ``at``; ``inside``: ranges of several groups may be cut anywhere."""
        to = min(at + capacity, int(self.ends[-1]))
        k = int(np.searchsorted(self.ends, to, "right")) - 1
        return to if inside and k < len(self.whole) and not self.whole[k] else max(at, int(self.ends[k]))

    def fits(self, shards: int, capacity: int, inside: bool) -> bool:
        at = 0
        for _ in range(shards):
            at = self.cut_after(at, capacity, inside)
        return at >= self.ends[-1]

    def least_capacity(self, shards: int, inside: bool) -> int:
        low, high = -(-int(self.ends[-1]) // shards), int(self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fits(shards, middle, inside) else (middle + 1, high)
        return low


def least_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The least capacity for ``groups`` (``group``, ``bytes``), and the first hash of every shard but the first."""
    def level(rows: DataFrame, bits: int):
        found = (rows.groupBy(_range_of(bits).alias("range")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
                 .toPandas())
        low = [int(r) << 64 - bits for r in found["range"]]
        return list(zip(low, [bits] * len(low), map(int, found["bytes"]), found["n"] == 1))

    rows, bits = sorted(level(groups, FIRST_BITS)), FIRST_BITS
    while True:
        ranges = Ranges(*(np.array([r[k] for r in rows], t) for k, t in ((0, np.uint64), (2, np.int64), (3, bool))))
        least, most = (ranges.least_capacity(shards, inside) for inside in (True, False))
        early = late = 0
        open_ranges: set[int] = set()
        for _ in range(shards - 1):
            early, late = ranges.cut_after(early, least, False), ranges.cut_after(late, most, True)
            first, last = np.searchsorted(ranges.ends, [early, late], "right") - 1
            open_ranges.update(k for k in range(first, min(last + 1, len(rows))) if not rows[k][3])
        if not open_ranges or bits >= 64:
            break
        # ranges left whole at an earlier level keep their place
        split = [rows[k][0] >> 64 - bits for k in sorted(open_ranges) if rows[k][1] == bits]
        if not split:
            break
        inner = groups.where(_range_of(bits).isin(split))
        bits = min(64, bits + MORE_BITS)
        rows = sorted([r for k, r in enumerate(rows) if k not in open_ranges or r[1] != bits - MORE_BITS] + level(inner, bits))
    cuts, at = [], 0
    for _ in range(shards - 1):
        at = ranges.cut_after(at, most, False)
        k = int(np.searchsorted(ranges.ends, at))
        cuts.append((int(ranges.low[k]) if k < len(rows) else 2**64) - 2**63)
    return most, cuts


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text counts as
    empty.  ``slot`` numbers a shard's rows from 0 without gaps.  Repeated rows
    each get a slot.  With fewer groups than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                   F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sizes")
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    left, total = shards, groups.agg(F.sum("bytes")).first()[0] or 0
    alone: dict[int, int] = {}
    while left > 1:
        more = groups.where(F.col("bytes") * left > total).where(~F.col("group").isin(list(alone))).collect()
        if not more:
            break
        # at most one group fewer than shards can be above the average
        for r in sorted(more, key=lambda r: -r["bytes"])[:left - 1]:
            alone[r["group"]], left, total = shards - left, left - 1, total - r["bytes"]
    rest = groups.where(~F.col("group").isin(list(alone)))
    cuts = least_cuts(rest, left)[1] if total and left > 1 else []
    shard = reduce(lambda s, c: s + (F.col("group") >= F.lit(c)).cast("int"), [c for c in cuts if c < 2**63], F.lit(shards - left))
    for group, own in alone.items():
        shard = F.when(F.col("group") == group, own).otherwise(shard)
    return number_slots(rows.withColumn("shard", shard.cast("int"))).drop("group")


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0; a shard is numbered by many tasks at once."""
    parts = -(-rows.count() // SLOT_ROWS) or 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "part").count()
               .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("inside", inside).join(offsets, ["shard", "part"])
            .withColumn("slot", F.col("offset") + F.col("inside") - 1).drop("part", "inside", "offset"))


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write ``docs`` as Parquet with a folder ``shard=N`` for each shard, rows by slot."""
    placed = assign_shards(docs, shards).drop("size").dropDuplicates(["doc_id", "text_crc32"])
    same = (docs["doc_id"].eqNullSafe(placed["doc_id"])
            & (F.crc32(F.encode(F.coalesce(docs["text"], F.lit("")), "UTF-8")) == placed["text_crc32"]))
    (docs.join(placed, same).drop(placed["doc_id"], placed["text_crc32"]).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
