"""Hashes of the words and word shingles of a column of texts, computed on flat arrays.

Words are runs of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  A text with fewer words than a shingle has one shingle, its
whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(7)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        _POWERS[base] = _powers(base, max(n, BLOCK_BYTES + 1))
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` holding about ``max_bytes`` of text each, at least one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, end
        start = end


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; words end where their text ends."""
    inside = ~IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts end to end, each text's bounds in them, the bytes, and the words' byte spans."""
    data, bounds = bytes_of(column)
    first, last = word_spans(data, bounds)
    hashes = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):
        # a block ends between two words, so memory stays flat for texts of any length
        upto = max(done + 1, int(np.searchsorted(last, first[done] + BLOCK_BYTES, "right")))
        start, end = first[done], last[upto - 1]
        sums = np.zeros(end - start + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[start:end]] * _power_table(_BASE, end - start), out=sums[1:])
        at, to = first[done:upto] - start, last[done:upto] - start
        hashes[done:upto] = (sums[to] - sums[at]) * _power_table(_BASE_INVERSE, end - start)[at]
        done = upto
    return mix(hashes), np.searchsorted(first, bounds), data, first, last


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and each text's bounds in them."""
    counts = np.diff(bounds)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - size + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined += words[k:k + n] * factors[k]
    kept = np.maximum(counts - size + 1, (counts > 0).astype(counts.dtype))
    out_bounds = np.concatenate([[0], np.cumsum(kept)])
    out = np.empty(out_bounds[-1], np.uint64)
    full = counts >= size
    source = np.repeat(bounds[:-1][full] - out_bounds[:-1][full], kept[full])
    target = np.flatnonzero(np.repeat(full, kept))
    out[target] = joined[source + target]
    for i in np.flatnonzero((counts > 0) & ~full):
        run = words[bounds[i]:bounds[i + 1]]
        out[out_bounds[i]] = (run * factors[:len(run)]).sum(dtype=np.uint64) + np.uint64(len(run))
    return mix(out), out_bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, end to end, and each text's bounds in them."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)])
