"""Byte-pair encoding of whole texts with a SentencePiece model, in vectorised merge rounds.

All distinct words of a batch lie end to end in flat arrays of symbols.  Every
round finds each word's best-ranked pair, merges all its occurrences from the
left at once and closes the gaps, until no word has a pair left.  Where a
merged piece could at once join a better or equally ranked pair, only the
leftmost occurrence is merged, so results equal merging one pair at a time.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventflow.llm.words import text_slices

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
# No piece has a space mark after another character, so merges never cross these
# words; a run of space marks is cut where its leftmost merges end.
WORDS = re.compile(f"{SPACE}{{16}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel:
    """Pieces, merge ranks and byte fallbacks of a BPE model whose text normalisation is the identity."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize(f" a  {chr(0xFB01)} ") != f"{SPACE}" * 2 + f"a{SPACE}{SPACE}{chr(0xFB01)}{SPACE}":
            raise ValueError("the model normalises texts; only models that keep every character are supported")
        self.size = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(self.size)]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(self.size)]
        is_byte = [sp.is_byte(i) for i in range(self.size)]
        self.bytes = np.zeros(256, np.int32)
        for i in np.flatnonzero(is_byte):
            self.bytes[int(names[i][3:-1], 16)] = i
        plain = {n: i for i, n in enumerate(names) if not special[i] and not is_byte[i]}
        if any(SPACE in n.lstrip(SPACE) for n in plain):
            raise ValueError("pieces that span words are not supported")
        scores = np.array([sp.get_score(i) for i in range(self.size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        # a character that is no piece of its own gets an id above all pieces
        self.of_char = np.arange(0x110000, dtype=np.int32) + self.size
        for n, i in plain.items():
            if len(n) == 1:
                self.of_char[ord(n)] = i
        symbol = {**{chr(c): int(self.of_char[c]) for n in plain for c in map(ord, n)}, **plain}
        pairs = sorted((symbol[n[:k]] << 21 | symbol[n[k:]], i) for n, i in plain.items() for k in range(1, len(n))
                       if n[:k] in symbol and n[k:] in symbol)
        self.pair = np.array([p for p, _ in pairs], np.int64)
        self.merged = np.array([i for _, i in pairs], np.int32)
        self.one_by_one = np.zeros(self.size + 0x110000, bool)
        for side in (self.pair >> 21, self.pair & (1 << 21) - 1):
            inner = side < self.size
            early = self.rank[self.merged[inner]] <= self.rank[side[inner]]
            self.one_by_one[side[inner][early]] = True
        # what a piece adds to a decoded text
        values = [bytes([int(n[3:-1], 16)]) if b else b"" if s and i != sp.unk_id() else
                  " ⁇ ".encode() if s else n.replace(SPACE, " ").encode()
                  for i, (n, s, b) in enumerate(zip(names, special, is_byte))]
        self.texts = pa.array(values, pa.large_binary())
        # pairs are looked up by hash first, and only on a clash by binary search
        self.slots = np.full(1 << 21, -1, np.int32)
        self.slots[self._slot(self.pair)] = np.arange(len(self.pair), dtype=np.int32)
        self.clashes = np.zeros(1 << 21, bool)
        self.clashes[self._slot(self.pair[self.slots[self._slot(self.pair)] != np.arange(len(self.pair))])] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).view(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; pairs that form no piece have the rank ``NO_PAIR``."""
        keys = left.astype(np.int64) << 21 | right
        slot = self._slot(keys)
        at = self.slots[slot]
        again = np.flatnonzero(self.clashes[slot])
        at[again] = np.searchsorted(self.pair, keys[again]).clip(max=len(self.pair) - 1)
        piece = self.merged[at]
        return np.where((at >= 0) & (self.pair[at] == keys), self.rank[piece], NO_PAIR), piece

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and each word's bounds in them."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol, word = self.of_char[points], np.repeat(np.arange(len(words)), sizes)
        rank, piece = np.full(len(symbol), NO_PAIR), np.zeros(len(symbol), np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], piece[inner] = self.join(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            if (best == NO_PAIR).any():
                live = np.repeat(best != NO_PAIR, lengths)
                done.append((word[~live], symbol[~live]))
                word, symbol, rank, piece = word[live], symbol[live], rank[live], piece[live]
                starts = np.concatenate([[0], np.cumsum(lengths[best != NO_PAIR])])[:-1]
                lengths, best = lengths[best != NO_PAIR], best[best != NO_PAIR]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, lengths))
            # of overlapping pairs every second one is merged, counted from the left
            new_run = np.concatenate([[True], hit[1:] != hit[:-1] + 1])
            order = np.arange(len(hit))
            hit = hit[(order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0]
            first = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
            # the leftmost pair decides: ranks name one piece, except for runs of space marks
            hit = hit[first | ~self.one_by_one[piece[hit]]]
            symbol[hit] = piece[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))
            word, symbol, rank, piece = word[keep], symbol[keep], rank[keep], piece[keep]
            rank[at] = NO_PAIR
            at = np.unique(np.concatenate([at, at[at > 0] - 1]))
            at = at[at + 1 < len(word)]
            at = at[word[at] == word[at + 1]]
            rank[at], piece[at] = self.join(symbol[at], symbol[at + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        unknown = np.flatnonzero(symbol >= self.size)
        if len(unknown):
            spelled = [self.bytes[list(chr(c).encode("utf-8", "surrogatepass"))] for c in symbol[unknown] - self.size]
            copies = np.ones(len(symbol), np.int64)
            copies[unknown] = [len(s) for s in spelled]
            place = np.concatenate([[0], np.cumsum(copies)])[unknown]
            word, symbol = np.repeat(word, copies), np.repeat(symbol, copies)
            for p, s in zip(place, spelled):
                symbol[p:p + len(s)] = s
        return symbol, np.searchsorted(word, np.arange(len(words) + 1))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text; null texts count as empty."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts.to_pylist()]
        parts = [WORDS.findall(t) for t in marked]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        coded = pa.array([w for p in parts for w in p], pa.string()).dictionary_encode()
        ids, bounds = self.encode_words(coded.dictionary.to_pylist())
        code = coded.indices.to_numpy()
        counts = np.diff(bounds)[code]
        ends = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(bounds[:-1][code] - ends[:-1], counts) + np.arange(ends[-1])
        text_ends = ends[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(ids[source], pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of token ids; null lists are empty, broken byte sequences become U+FFFD."""
        ids = pc.fill_null(ids, []) if ids.null_count else ids
        bounds = ids.offsets.to_numpy().astype(np.int64)
        pieces = self.texts.take(ids.values[bounds[0]:bounds[-1]])
        ends = pieces.buffers()[1]
        ends = np.frombuffer(ends, np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = memoryview(pieces.buffers()[2] or b"")
        cut = ends[bounds - bounds[0]]
        return pa.array([str(data[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip(cut[:-1], cut[1:])],
                        pa.string())


@lru_cache(2)
def _load(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(model_file: str | None = None) -> bytes:
    """The model's bytes; the default file lies in the folder that TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, column: str = "text", into: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``column`` in ``into``, and with ``decoded`` named, the text they decode to.

    The model's bytes travel with the tasks, so executors need no file.  Null
    texts have no ids and decode to an empty text.  Columns named like a new one
    are replaced.
    """
    kept = [f for f in docs.schema if f.name not in (into, decoded)]
    schema = T.StructType([*kept, T.StructField(into, T.ArrayType(T.IntegerType()))]
                          + ([T.StructField(decoded, T.StringType())] if decoded else []))

    def run(batches):
        pieces = _load(model)
        for batch in batches:
            for start, end in text_slices(batch[column], 4 << 20):
                part = batch.slice(start, end - start)
                ids = pieces.encode(part[column])
                columns = [part[f.name] for f in kept] + [ids] + ([pieces.decode(ids)] if decoded else [])
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)
