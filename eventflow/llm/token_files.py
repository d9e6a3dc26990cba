"""Token ids of whole texts in ORC files, in the order of the document ids.

Ids are run-length encoded integers.  Row indexes and Bloom filters on
``doc_id`` let a reader skip stripes, and stripes are read in parallel.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.words import IS_SPACE, bytes_of, text_slices

ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20), "compression": "zstd"}


@lru_cache(2)
def _load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores run other tasks
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


KNOWN_WORDS = 800_000      # words whose ids a process remembers
KNOWN_LENGTH = 40          # bytes of the longest of them
# last two bytes of white space beyond ASCII; some letters end in the same ones
_WIDE_SPACE = np.zeros(1 << 16, bool)
_WIDE_SPACE[[0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F]] = True
_LETTER = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
_MARK = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])


def _split(column: pa.Array, whole: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All texts cut after words and between a letter and a punctuation mark, and each text's bounds in the parts.

    White space belongs to the word after it.  If a string of ``whole`` occurs, words stay in one part.
    """
    data, bounds = bytes_of(column)
    space = IS_SPACE[data]
    cut = space[1:] & ~space[:-1]
    # white space that goes on after a wide space is one run
    wide = np.flatnonzero(cut & (data[:-1] >= 0x80))
    cut[wide[_WIDE_SPACE[data[wide - 1].astype(np.int64) << 8 | data[wide]]]] = False
    text = data.tobytes()
    if not any(string in text for string in whole):
        cut |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cut = np.concatenate([[False], cut, [False]])[:len(data) + 1]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(text)])
    return parts, np.searchsorted(cuts, bounds)


def _ends_tokens_at_spaces(definition: str) -> bool:
    """Whether no token reaches from a word into the white space after it, or depends on what follows there."""
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in parts.get("added_tokens", [])))


class TextEncoder:
    """The ids of whole texts, as the tokenizer gives them.

    Where its tokens end at white space, each distinct word, with the space
    before it, is encoded once and its ids are used wherever it occurs.  So are
    punctuation marks and what follows them in a word.
    """

    def __init__(self, definition: str):
        self.tokenizer = _load(definition)
        self.by_word = _ends_tokens_at_spaces(definition)
        self.known: dict[bytes, bytes] = {}
        self.whole = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # bytes of text in each token: a model's token has a character for each byte
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(sizes) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.int32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of ``words``; those after white space are encoded in one text, which is faster, and told apart by their bytes."""
        joined = [word for word in words if word[0] in b" \t\n\r" and not word.decode().isspace()]
        if joined:
            data = self._ids([b"".join(joined).decode()])[0]
            token_ends = np.cumsum(self.sizes[np.frombuffer(data, np.int32)])
            word_ends = np.cumsum([len(word) for word in joined])
            cuts = np.searchsorted(token_ends, word_ends)
            if cuts[-1] == len(token_ends) - 1 and (token_ends[cuts] == word_ends).all():
                ends = [0, *((cuts + 1) * 4).tolist()]
                found = {word: data[a:b] for word, a, b in zip(joined, ends, ends[1:])}
                alone = [word for word in words if word not in found]
                return found | dict(zip(alone, self._ids([word.decode() for word in alone])))
        return dict(zip(words, self._ids([word.decode() for word in words])))

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's bounds in them; null texts have none."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        if not self.by_word:
            coded = self._ids([text or "" for text in texts.to_pylist()])
            return np.frombuffer(b"".join(coded), np.int32), np.cumsum([0, *(len(ids) // 4 for ids in coded)])
        parts, bounds = _split(texts, self.whole)
        parts = parts.dictionary_encode()
        words = parts.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = [word for word in words if word not in self.known]
        self.known.update(self._learn(new))
        coded = [self.known[word] for word in words]
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self.known[word]
        # every part takes its word's ids
        ends = np.cumsum([0, *map(len, coded)]) // 4
        word = parts.indices.to_numpy()
        counts = np.diff(ends)[word]
        starts = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(ends[word] - starts[:-1], counts) + np.arange(starts[-1])
        return np.frombuffer(b"".join(coded), np.int32)[source], starts[bounds]


@lru_cache(2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def read_tokenizer(file: str | None = None) -> str:
    """A tokenizer's definition; the default file lies in the folder that TOKENIZER_DIR names."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write ``doc_id, part, row, ids`` for every row of ``docs`` (``doc_id``, ``text``), ``end_id`` closing each document.

    Files follow each other by ``part`` and their rows by ``row``, in ascending
    ``doc_id`` with null ids first.  Null and empty texts hold the end id alone.
    Rows repeating a ``doc_id`` are all written.
    """
    def run(batches):
        from pyspark import TaskContext
        encoder, part, row = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, end in text_slices(batch["text"], 4 << 20):
                some = batch.slice(start, end - start)
                ids, bounds = encoder.encode(some["text"])
                ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(np.full(len(some), part, np.int32)), pa.array(np.arange(row, row + len(some))),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
                    ["doc_id", "part", "row", "ids"])
                row += len(some)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_id long, part int, row long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents' ids as written; a filter on ``doc_id`` reads only stripes that may hold it."""
    return spark.read.schema("doc_id long, part int, row long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per written document: where its ids begin in the whole run of ids.

    The checksum covers the ids as little-endian 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            ids = batch["ids"]
            bounds = ids.offsets.to_numpy()
            values = ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["row"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "row", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).mapInArrow(run, "doc_id long, part int, row long, n_tokens long, ids_crc32 long")
    # one row per file, then each file by itself
    files = read_token_files(spark, path).groupBy("part").agg(F.sum(F.size("ids")).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row"))
    return (rows.withColumn("inside", inside).join(files, "part")
            .select("doc_id", (F.col("offset") + F.col("inside") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"))
