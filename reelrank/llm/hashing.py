"""Vectorised hashes of words, word shingles and byte windows of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19
#: An odd 64-bit constant (the golden ratio), the base of the polynomial hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool = False) -> np.ndarray:
    """The first 2**bits powers of BASE, or of its inverse, modulo 2**64."""
    base = pow(int(BASE), -1, 1 << 64) if inverse else int(BASE)
    out = np.ones(1 << bits, np.uint64)
    for b in range(bits):
        out[1 << b : 2 << b] = out[: 1 << b] * np.uint64(pow(base, 1 << b, 1 << 64))
    return out


def powers(n: int, inverse: bool = False) -> np.ndarray:
    return _powers(max(16, int(n).bit_length()), inverse)[:n]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first, end, bytes, offsets); null texts count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, lower-cased (A-Z) if folded, the words' offsets by text, and each word's first byte."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = solid[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts
    letters = _LOWER[data[solid]] if fold else data[solid]
    at = (np.cumsum(solid) - 1)[starts]
    length = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, length)
    digits = (letters.astype(np.uint64) + np.uint64(1)) * powers(int(length.max()))[place]
    return mix(np.add.reduceat(digits, at)), np.searchsorted(starts, offsets), starts


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words by text, and their offsets.

    A text of fewer words has one shingle, its whole sequence; a text without words has none.
    """
    count = np.diff(offsets)
    ends = np.repeat(offsets[1:], count)
    at = np.arange(len(words))
    keep = (at + k <= ends) | (at == np.repeat(offsets[:-1], count))
    at, ends = at[keep], ends[keep]
    out = np.full(len(at), BASE)
    for step in range(k):
        inside = at + step < ends
        out = np.where(inside, mix((out ^ words[np.minimum(at + step, len(words) - 1)]) * BASE), out) if len(at) else out
    return out, np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - k + 1, 1), 0))])


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its k-word shingles."""
    for _, _, data, offsets in text_slices(texts):
        words, at, _ = word_hashes(data, offsets)
        hashes, cuts = shingle_hashes(words, at, k)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(hashes[a:b])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of `width` bytes; position i holds that of data[i : i + width]."""
    n = len(data)
    if n < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(n), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(n - width + 1, inverse=True))
