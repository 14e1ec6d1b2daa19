"""Word and shingle hashes of whole batches of texts, as NumPy arrays.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
Words get 64-bit hashes from one running sum over the bytes of a block of texts:
with powers of an odd multiplier as weights, the hash of a word is the difference
of the sum at its two ends, divided by the power at its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_WEIGHTS = np.random.default_rng(20_240_101).integers(1, 1 << 63, 256, np.uint64)
_WEIGHTS[ord("A"):ord("Z") + 1] = _WEIGHTS[ord("a"):ord("z") + 1]
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n > BLOCK_BYTES + 1:
            return table
        _powers[base] = table
    return _powers[base][:n]


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of about a megabyte of whole texts: their bytes and where each text starts.

    Null texts are empty. A text longer than a block is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def code_points(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a block of UTF-8 texts, and where each text starts."""
    at = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=at[1:])
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return codes, at[starts]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in a block, and where each text's words start."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~_WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WEIGHTS[data] * _power_table(_MULTIPLIER, len(data)), out=total[1:])
    hashes = (total[ends] - total[begins]) * _power_table(_INVERSE, len(data))[begins]
    return mix(hashes), np.searchsorted(begins, starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and where each text's runs start.

    A text with fewer words has one run of all of them; one without words has none.
    """
    count = np.diff(starts)
    joined = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        joined[:len(words) - k] += words[k:] * np.uint64(2 * k + 3) ** np.uint64(5)
    whole = np.ones(len(words), bool)
    for k in range(1, size):
        whole[starts[1:][count >= k] - k] = False
    for n in range(1, size):
        short = starts[:-1][count == n]
        whole[short] = True
        joined[short] = np.uint64(n) + sum(
            words[short + k] * np.uint64(2 * k + 3) ** np.uint64(5) for k in range(n))
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    return mix(joined[whole]), np.concatenate([[0], np.cumsum(runs)])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for data, starts in text_blocks(texts):
        runs, at = shingle_hashes(*word_hashes(data, starts), size)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(runs[a:b])
