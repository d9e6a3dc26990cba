"""Quality filter: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model counts four-grams of symbols in all trusted documents.  A symbol is a
character, or one mark for a word that repeats the word before it.  Counts and
their discounted probabilities stay in tables sharded by n-gram; the documents,
dealt into chunks of a few megabytes, meet the probabilities of just the
n-grams that their chunk holds.  A document is rejected when its perplexity is
above what held-out trusted documents of its language reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm import words
from eventflow.llm.store import materialize

ORDER = 4
SYMBOL_BITS = 16                 # four symbols fill a 64-bit key
REPEATED_WORD, TEXT_START = 1, 2
CHUNK_BYTES = 12 << 20
HELD_OUT = 10                    # one trusted document in so many sets the thresholds, the others train


def _pack(column: pa.Array) -> pa.Array:
    """Every text compressed by itself, so that moving documents between tasks costs less."""
    codec = pa.Codec("zstd", 3)
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    return pa.array([None if not n else int(n).to_bytes(8, "big") + codec.compress(t.as_buffer(), asbytes=True)
                     for n, t in zip(sizes, column)], pa.binary())


def _unpack(column: pa.ChunkedArray) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([None if b is None else str(codec.decompress(b[8:], int.from_bytes(b[:8], "big")), "utf-8")
                     for b in column.to_pylist()], pa.large_string())


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The four-gram ending at every symbol of the texts, end to end, and each text's bounds in them."""
    hashed, word_bounds, data, first, last = words.hash_words(column)
    bounds = words.bytes_of(column)[1]
    opens_char = (data & 0xC0) != 0x80
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    char_at = np.concatenate([[0], np.cumsum(opens_char)])
    symbols = np.minimum(points, (1 << SYMBOL_BITS) - 1).astype(np.uint64)
    repeats = np.flatnonzero(hashed[1:] == hashed[:-1]) + 1
    repeats = repeats[~np.isin(repeats, word_bounds)]
    change = np.zeros(len(symbols) + 1, np.int64)
    gap, end = char_at[last[repeats - 1]], char_at[last[repeats]]
    np.add.at(change, gap + 1, 1)
    np.add.at(change, end, -1)
    symbols[gap] = REPEATED_WORD
    kept = np.cumsum(change[:-1]) == 0
    kept[gap] = True
    ends = np.concatenate([[0], np.cumsum(kept)])[char_at[bounds]]
    symbols = symbols[kept]
    starts = np.repeat(ends[:-1], np.diff(ends))
    place = np.arange(len(symbols)) - starts
    grams = symbols.copy()
    for back in range(1, ORDER):
        before = np.full(len(symbols), TEXT_START, np.uint64)
        before[back:] = np.where(place[back:] >= back, symbols[:-back], np.uint64(TEXT_START))
        grams |= before << np.uint64(SYMBOL_BITS * back)
    return grams.view(np.int64), ends


def _count_chunk(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """Every n-gram of a chunk with its count in the chunk's trusted documents."""
    texts, known = _unpack(docs["_body"]), pc.is_in(docs["doc_id"], trusted["doc_id"].combine_chunks())
    known = pc.fill_null(known, False).to_numpy(zero_copy_only=False)
    keys, counts = [], []
    for start, end in words.text_slices(texts):
        grams, ends = _grams(texts[start:end])
        weight = np.repeat(known[start:end], np.diff(ends))
        found, where = np.unique(grams, return_inverse=True)
        keys.append(found)
        counts.append(np.bincount(where, weight, len(found)).astype(np.int64))
    found, where = np.unique(np.concatenate(keys), return_inverse=True) if keys else (np.zeros(0, np.int64),) * 2
    total = np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64) if keys else found
    chunk = docs["_chunk"][0].as_py() if len(docs) else 0
    return pa.table({"_chunk": pa.array(np.full(len(found), chunk, np.int32)), "gram": found, "n": total})


def _score_chunk(columns: list[str]):
    def run(docs: pa.Table, scores: pa.Table) -> pa.Table:
        texts = _unpack(docs["_body"])
        grams, order = scores["gram"].to_numpy(), np.argsort(scores["gram"].to_numpy())
        grams, logs = grams[order], scores["log_p"].to_numpy()[order]
        out, symbols = np.full(len(texts), np.nan), np.zeros(len(texts), np.int64)
        for start, end in words.text_slices(texts):
            found, ends = _grams(texts[start:end])
            sums = np.concatenate([[0.0], np.cumsum(logs[np.searchsorted(grams, found)])])
            sizes = np.diff(ends)
            mean = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(sizes, 1)
            symbols[start:end] = sizes
            out[start:end] = np.where(sizes > 0, np.exp(-mean), np.nan)
        table = {c: texts.cast(pa.string()) if c == "text" else docs[c] for c in columns}
        return pa.table(table | {"perplexity": pa.array(out, mask=np.isnan(out)), "symbols": symbols})
    return run


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney, from how many n-grams occur once to four times."""
    seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (seen.get(k, 0) for k in (1, 2, 3, 4))
    base = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    raw = (1 - 2 * base * n2 / n1 if n1 else 0.5, 2 - 3 * base * n3 / n2 if n2 else 1.0,
           3 - 4 * base * n4 / n3 if n3 else 1.5)
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)]


def _less(counts: Column, d: list[float]) -> Column:
    return F.when(counts == 1, d[0]).when(counts == 2, d[1]).otherwise(d[2])


def _probabilities(grams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """``gram, p`` for every distinct ``gram`` of ``order`` symbols, given the model's counts of that order."""
    d = _discounts(counts)
    if order == 1:
        total, kinds, mass = counts.agg(F.sum("n"), F.count(F.lit(1)), F.sum(_less(F.col("n"), d))).first()
        unseen = (mass or 1.0) / ((total or 1) * ((kinds or 0) + 1))
        own = F.coalesce((F.col("n") - _less(F.col("n"), d)) / F.lit(total or 1), F.lit(0.0))
        return grams.join(counts, "gram", "left").select("gram", (own + F.lit(unseen)).alias("p"))
    mask = (1 << SYMBOL_BITS * (order - 1)) - 1
    suffix = F.col("gram").bitwiseAND(F.lit(mask))
    context = F.shiftrightunsigned("gram", SYMBOL_BITS)
    # a shorter n-gram counts once for every symbol seen before it
    shorter = counts.groupBy(suffix.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    lower = _probabilities(grams.select(suffix.alias("gram")).distinct(), shorter, order - 1)
    contexts = counts.groupBy(context.alias("context")).agg(
        F.sum("n").alias("total"), F.sum(_less(F.col("n"), d)).alias("mass"))
    p = (F.coalesce(F.col("n") - _less(F.col("n"), d), F.lit(0.0)) + F.col("mass") * F.col("lower")) / F.col("total")
    return (grams.join(counts, "gram", "left").withColumn("context", context).withColumn("suffix", suffix)
            .join(contexts, "context", "left")
            .join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
            .select("gram", F.coalesce(p, F.col("lower")).alias("p")))


def document_perplexity(docs: DataFrame, trusted: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of every row of ``docs`` (default: all) with its ``perplexity`` under a model of trusted text and its number of ``symbols``.

    ``trusted`` names the documents to learn from by ``doc_id``.  Null or empty
    texts have a null perplexity.  Without any trusted text all symbols are
    equally likely.
    """
    columns = columns or docs.columns
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")
    moved = docs.select(*{*columns, "doc_id", "text"})
    packed_schema = T.StructType([f for f in moved.schema if f.name != "text"] + [T.StructField("_body", T.BinaryType())])

    def pack(batches):
        for batch in batches:
            rest = [f.name for f in packed_schema][:-1]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), _pack(batch["text"])], [*rest, "_body"])

    packed = moved.mapInArrow(pack, packed_schema)
    # rows without an id are spread by their text
    spread = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("_body"), F.lit(chunks)).cast("int")).otherwise(chunk)
    packed = packed.withColumn("_chunk", spread)
    known = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("_chunk", chunk)
    grams = (packed.select("doc_id", "_body", "_chunk").groupBy("_chunk").cogroup(known.groupBy("_chunk"))
             .applyInArrow(_count_chunk, "_chunk int, gram long, n long"))
    grams = materialize(grams, "grams")
    counts = grams.groupBy("gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "counts")
    scores = _probabilities(counts.select("gram"), counts.where("n > 0"), ORDER)
    scores = grams.select("_chunk", "gram").join(scores, "gram").select("_chunk", "gram", F.log("p").cast("float").alias("log_p"))
    schema = T.StructType([docs.schema[c] for c in columns] + [
        T.StructField("perplexity", T.DoubleType()), T.StructField("symbols", T.LongType())])
    return packed.groupBy("_chunk").cogroup(scores.groupBy("_chunk")).applyInArrow(_score_chunk(columns), schema)


def judge_quality(docs: DataFrame, trusted: DataFrame, columns: list[str] | None = None,
                  quantile: float = 0.95, tolerance: float = 1.25, margin: float = 10.0) -> DataFrame:
    """``columns`` of every row of ``docs``, its ``perplexity``, its language's ``threshold``, and ``accepted``.

    The threshold of a language is ``tolerance`` times the given quantile of the
    perplexity of its held-out trusted documents; languages without any have a
    null threshold, and all their texts are accepted.  A document is rejected when its perplexity is above the
    threshold and its text is over ``exp(margin)`` times less likely than one at
    the threshold, which a few odd characters are not enough for.  Documents without text are not accepted.
    """
    held_out = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("held out")), F.lit(HELD_OUT)) == 0
    trusted = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    columns = columns or docs.columns
    scored = document_perplexity(docs, trusted.where(~held_out), [*dict.fromkeys([*columns, "doc_id", "lang"])])
    scored = materialize(scored, "perplexity")
    language = F.coalesce("lang", F.lit("")).alias("_language")
    measured = (scored.select("doc_id", language, "perplexity").join(trusted.where(held_out), "doc_id", "left_semi"))
    level = (F.percentile_approx("perplexity", quantile, 10000) * tolerance).alias("threshold")
    judged = scored.withColumn("_language", language).join(
        measured.groupBy("_language").agg(level), "_language", "left")
    excess = F.col("symbols") * (F.log("perplexity") - F.log("threshold"))
    accepted = F.col("perplexity").isNotNull() & (F.col("threshold").isNull() | (excess <= margin))
    return judged.select(*columns, "perplexity", "threshold", accepted.alias("accepted"))
