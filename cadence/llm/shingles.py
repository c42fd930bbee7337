"""Sets of hashed word shingles, computed with numpy over whole Arrow batches of text.

Words are runs of bytes other than blanks (space and tab to carriage return) after lower-casing A-Z. A document's set
holds the 64-bit hashes of its runs of `width` consecutive words; a document with fewer words has one hash for its
whole word sequence, and one without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000  # text hashed at once; temporary arrays take about 40 times this

_RATIO = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts data[offsets[i]:offsets[i + 1]], and each text's first word position."""
    solid = ~_BLANK[data]
    fresh = solid.copy()
    fresh[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    fresh[heads] = solid[heads]
    starts = np.flatnonzero(fresh)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # The position of each byte in its word weighs its value; blanks weigh nothing.
    word = np.cumsum(fresh) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    powers = np.cumprod(np.full(int(place.max()) + 1, _RATIO))
    weighed = np.where(solid, _VALUES[data] * powers[np.maximum(place, 0)], np.uint64(0))
    return _mix(np.add.reduceat(weighed, starts)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """One sorted array of distinct uint64 hashes for each text; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    weights = np.cumprod(np.full(width, np.uint64(0xC2B2AE3D27D4EB4F)))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        ends = offsets[first : last + 1]
        words, at = word_hashes(data[ends[0] : ends[-1]], ends - ends[0])
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * weights[k]
        runs = _mix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                yield _mix(np.sum(words[a:b] * weights[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield runs[:0]
        first = last
