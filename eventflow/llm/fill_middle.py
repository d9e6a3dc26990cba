"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut between two of its lines into prefix, middle and suffix, and the
middle moves to the end behind marks that name the parts.  Lines are counted
and found on eight bytes at a time: the UTF-8 of many texts is viewed as 64-bit
words, line ends are marked in every word by arithmetic, their running number
is counted per word, and only the one word that holds a wanted line end is
looked into.  The original text can be rebuilt from the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm import words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"

ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)
LOW = ~HIGH


class Marks:
    """Marked bytes of a byte array: the high bit of every marked byte, in 64-bit words."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        lower = (np.uint64(1) << (at.astype(np.uint64) % 8 * 8)) - np.uint64(1)
        return self.before[at // 8] + np.bitwise_count(self.marks[at // 8] & lower)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The position of each marked byte, given its number from 1."""
        word = np.searchsorted(self.before, number) - 1
        inside = (number - self.before[word]).astype(np.uint64)
        # every byte of the product holds the count of marks up to it; compare all eight with the wanted one
        counts = (self.marks[word] >> np.uint64(7)) * ONES
        reached = ((counts | HIGH) - inside * ONES) & HIGH
        return word * 8 + 8 - np.bitwise_count(reached)


def line_ends(data: np.ndarray) -> tuple[Marks, Marks]:
    """The newlines of UTF-8 bytes, and the bytes that start a character."""
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[:len(data)] = data
    view = padded.view("<u8")
    other = view ^ (ONES * np.uint64(10))
    newlines = ~(((other & LOW) + LOW) | other | LOW)
    return Marks(newlines), Marks(~(view & ~(view << np.uint64(1))) & HIGH)


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in words.text_slices(batch["text"]):
            part = batch.slice(first, last - first)
            data, bounds = words.bytes_of(part["text"])
            newlines, characters = line_ends(data)
            start, end = bounds[:-1], bounds[1:]
            known = newlines.rank(start)
            whole = newlines.rank(end) - known
            lines = whole + ((end > start) & (data[np.maximum(end, 1) - 1] != 10) if len(data) else 0)
            draws = np.stack([part[c].to_numpy() % (lines + 1) for c in ("draw_a", "draw_b")])
            cuts = []
            for lines_before in (draws.min(axis=0), draws.max(axis=0)):
                at = np.where(lines_before > whole, end, start)
                inner = (lines_before > 0) & (lines_before <= whole)
                at[inner] = newlines.select((known + lines_before)[inner]) + 1
                cuts.append(at)
            form = part["form"].to_pylist()
            lengths = np.diff([characters.rank(at) for at in (start, *cuts)], axis=0)
            raw, texts = data.tobytes(), []
            for kind, a, b, c, d in zip(form, start.tolist(), *(cut.tolist() for cut in cuts), end.tolist()):
                prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
                if kind == "psm":
                    texts.append(b"".join([b"<P>", prefix, b"<S>", suffix, b"<M>", middle]))
                elif kind == "spm":
                    texts.append(b"".join([b"<S>", suffix, b"<P>", prefix, b"<M>", middle]))
                else:
                    texts.append(raw[a:d])
            plain = np.array([kind == "plain" for kind in form], bool)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(lines.astype(np.int64)), part["form"],
                 *(pa.array(n.astype(np.int64), mask=plain) for n in lengths), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def move_middles(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id``, ``text``).

    ``n`` counts the lines.  ``share`` percent of the texts are rearranged, and
    of those ``suffix_first`` percent have the suffix before the prefix (form
    ``spm``, else ``psm``).  Form ``plain`` leaves a text as it is: those not
    drawn, empty and null ones (output is empty), and those that hold one of
    the marks already; their lengths are null.  Cuts and form follow from
    ``seed`` and ``doc_id`` alone, a null id counting as an empty one, so
    repeated rows come out alike.  Other columns of ``docs`` play no part.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    a, b, drawn, order = (F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (drawn % 100 >= share)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | text.contains(mark)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    drawn_rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", digest.alias("digest"))
                  .select("doc_id", "text", a.alias("draw_a"), b.alias("draw_b"), form.alias("form")))
    return drawn_rows.mapInArrow(_cut_texts, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output of :func:`move_middles`."""
    parts = F.split(output, MARK)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
