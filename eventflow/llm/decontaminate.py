"""Find benchmark passages in training documents, edited copies included.

The runs of a few words that are rarest among the benchmark's items are seeds.
The words around a seed in a document are aligned with every item that holds it
(Smith-Waterman), which tolerates replaced, missing and added words.  Runs that
many items share, such as a common instruction, are no seeds of theirs, so they
do not bring every document together with every item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm import words
from eventflow.llm.store import materialize

FILTER_BITS = 25     # a fixed 4 MB, whatever the benchmark's size; a fuller filter only lets more runs pass
MATCH, MISMATCH, GAP = 1, -1, 1
CELLS = 1 << 20      # of one alignment batch


def _runs(seed_words: int):
    """Words and word runs of every benchmark item."""
    def run(batches):
        for batch in batches:
            hashed, bounds = words.hash_words(batch["text"])[:2]
            grams, ends = words.hash_shingles(hashed, bounds, seed_words)
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashed.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))],
                ["item_id", "item", "grams"])
    return run


def _filter_slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.uint64(64 - FILTER_BITS)
    return (grams >> bits).view(np.int64), ((grams << np.uint64(FILTER_BITS)) >> bits).view(np.int64)


def _fill_filter(grams: DataFrame) -> bytes:
    """A Bloom filter of all ``gram`` values, put together from at most 2^19 machine words."""
    spots = F.array(F.shiftrightunsigned("gram", 64 - FILTER_BITS),
                    F.shiftrightunsigned(F.shiftleft("gram", FILTER_BITS), 64 - FILTER_BITS))
    rows = (grams.select(F.explode(spots).alias("spot"))
            .groupBy(F.shiftright("spot", 5).cast("int").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(spot & 31 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return out.tobytes()


def _regions(seed_words: int, margin: int, seen: bytes):
    """The words around every run that may be a benchmark's; overlapping surroundings become one region."""
    def run(batches):
        bits = np.unpackbits(np.frombuffer(seen, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for start, end in words.text_slices(batch["text"]):
                part = batch.slice(start, end - start)
                hashed, bounds = words.hash_words(part["text"])[:2]
                grams, ends = words.hash_shingles(hashed, bounds, seed_words)
                a, b = _filter_slots(grams)
                hits = np.flatnonzero(bits[a] & bits[b])
                doc = np.searchsorted(ends, hits, "right") - 1
                at = hits - ends[doc] + bounds[doc]
                low = np.maximum(at - margin, bounds[doc])
                high = np.minimum(at + seed_words + margin, bounds[doc + 1])
                new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (low[1:] > high[:-1])]) if len(hits) else hits > 0
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(hits)) - 1 if len(hits) else first
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc[first])), pa.array(low[first] - bounds[doc[first]]),
                     pa.array([hashed[low[i]:high[j]].view(np.int64) for i, j in zip(first, last)], pa.list_(pa.int64())),
                     pa.array([grams[hits[i:j + 1]].view(np.int64) for i, j in zip(first, last)], pa.list_(pa.int64())),
                     pa.array([(at[i:j + 1] - low[i]).astype(np.int32) for i, j in zip(first, last)], pa.list_(pa.int32()))],
                    ["doc_id", "start", "region", "grams", "places"])
    return run


def align(regions: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each region with its item, and the region's word where it ends."""
    width, depth = max(map(len, regions)), max(map(len, items))
    text, item = np.full((len(regions), width), -1, np.int64), np.full((len(items), depth), -2, np.int64)
    for k, (r, i) in enumerate(zip(regions, items)):
        text[k, :len(r)], item[k, :len(i)] = r, i
    slope = np.arange(width, dtype=np.int32) * GAP
    row = np.zeros((len(regions), width + 1), np.int32)
    best, where = np.zeros(len(regions), np.int32), np.zeros(len(regions), np.int64)
    for step in range(depth):
        new = np.maximum(row[:, :-1] + np.where(text == item[:, step:step + 1], MATCH, MISMATCH), row[:, 1:] - GAP)
        # words skipped in the region: the best cell to the left, less one gap for each step
        new = np.maximum.accumulate(np.maximum(new, 0) + slope, axis=1) - slope
        row[:, 1:] = new
        top = new.argmax(axis=1)
        score = new[np.arange(len(new)), top]
        where = np.where(score > best, top + 1, where)
        best = np.maximum(best, score)
    return best, where


def _align_batches(batches):
    for batch in batches:
        regions = [np.asarray(r) for r in batch["region"].to_numpy(zero_copy_only=False)]
        items = [np.asarray(r) for r in batch["item"].to_numpy(zero_copy_only=False)]
        order = np.argsort([len(r) for r in regions], kind="stable")
        score, where = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        while len(order):
            # the longest region left sets how many fit in one batch
            take = order[-max(1, CELLS // (len(regions[order[-1]]) + 1)):]
            score[take], where[take] = align([regions[i] for i in take], [items[i] for i in take])
            order = order[:-len(take)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["item_id"], pa.array(score), pa.array([len(i) for i in items], pa.int32()),
             pa.array(batch["start"].to_numpy() + where)], ["doc_id", "item_id", "score", "item_words", "end_word"])


def rare_seeds(items: DataFrame) -> DataFrame:
    """``item, gram``: the runs of each item that are in no more items than its median run is.

    These are at least half of an item's runs, and all of them where items share none.
    """
    held = items.select("item", F.explode(F.array_distinct("grams")).alias("gram"))
    spread = held.groupBy("gram").agg(F.count(F.lit(1)).alias("items"))
    usual = F.percentile("items", F.lit(0.5)).over(Window.partitionBy("item"))
    return held.join(spread, "gram").withColumn("usual", usual).where("items <= usual").select("item", "gram")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, min_share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, share, end_word`` for every document (``doc_id``, ``text``) that holds a benchmark item.

    ``share`` is the alignment score over the score of a perfect copy;
    ``end_word`` counts the document's words up to the passage's end.  A document
    with several copies of an item has one row for it, the best.  Null and empty
    texts and items match nothing.  Items shorter than ``seed_words`` are found
    where a text consists of them alone.
    """
    named = materialize(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        _runs(seed_words), "item_id long, item array<long>, grams array<long>")
        .where("size(item) > 0").dropDuplicates(["item_id", "item"]), "items")
    # items of equal text are aligned once, under the smallest id
    texts = materialize(named.groupBy("item").agg(F.min("item_id").alias("text_id"), F.first("grams").alias("grams"))
                        .withColumn("item_key", F.xxhash64("text_id", "item")), "item-texts")
    seeds = materialize(rare_seeds(texts.select(F.col("item_key").alias("item"), "grams"))
                        .select(F.col("item").alias("item_key"), "gram"), "seeds")
    margin = texts.agg(F.max(F.size("item"))).first()[0] or 0
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _regions(seed_words, margin, _fill_filter(seeds.select("gram").distinct())),
        "doc_id long, start long, region array<long>, grams array<long>, places array<int>"))
    found = materialize(found.withColumn("key", F.xxhash64("doc_id", "start", "region")), "regions")
    shared = found.select("key", F.explode(F.arrays_zip("grams", "places")).alias("hit")).select("key", "hit.grams", "hit.places")
    pairs = (shared.join(seeds, F.col("grams") == F.col("gram")).groupBy("key", "item_key")
             .agg(F.min("places").alias("first"), F.max("places").alias("last")))
    # an item is compared with no more words around its seeds than it has itself
    low = F.greatest(F.col("first") - F.size("item"), F.lit(0))
    around = F.slice("region", low + 1, F.col("last") + seed_words + F.size("item") - low)
    aligned = (pairs.join(found.drop("grams", "places").dropDuplicates(["key"]), "key").join(texts.select("item_key", "item"), "item_key")
               .select("doc_id", F.col("item_key").alias("item_id"), (F.col("start") + low).alias("start"), around.alias("region"), "item")
               .mapInArrow(_align_batches, "doc_id long, item_id long, score int, item_words int, end_word long"))
    share = F.col("score") / (F.col("item_words") * MATCH)
    ids = named.join(texts.select("item", "item_key"), "item").select("item_key", "item_id")
    close = aligned.withColumn("share", share).where(F.col("share") >= min_share).withColumnRenamed("item_id", "item_key")
    return (close.join(ids, "item_key").groupBy("doc_id", "item_id")
            .agg(F.max("share").alias("share"), F.max_by("end_word", F.struct("share", "end_word")).alias("end_word")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without a ``doc_id`` stay."""
    leaks = benchmark_passages(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
