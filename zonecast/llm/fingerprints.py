"""Short document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once: the hash picks one of 512 bins and a value, and a
bin keeps its least value. An empty bin takes the value of a bin that has one, found along
a fixed random order of the bins of its own (optimal densification). Only the low four bits
of each bin are stored, and the similarity of two fingerprints takes out the share of
bins that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.llm.text_arrays import mix, shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
BINS = 512
LOW_BITS = 4
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_rng = np.random.default_rng(11)
_SALTS = _rng.integers(0, 1 << 63, BINS, np.uint64)  # so that one value in many bins has unlike low bits
_ORDERS = _rng.permuted(np.tile(np.arange(BINS, dtype=np.int32), (BINS, 1)), axis=1).T.copy()


def _bins(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of each bin, a row for each text; texts without shingles stay empty."""
    least = np.full((len(starts) - 1, BINS), _EMPTY, np.uint64)
    for row, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        own = np.sort(shingles[a:b])
        into = (own >> np.uint64(55)).astype(np.int64)
        first = np.ones(len(own), bool)
        first[1:] = into[1:] != into[:-1]
        least[row, into[first]] = own[first]
    return least


def _densified(least: np.ndarray) -> np.ndarray:
    """Fill the empty bins of every row that has a full one."""
    full = least != _EMPTY
    out = least.copy()
    rows, bins = np.nonzero(~full & full.any(axis=1, keepdims=True))
    for order in _ORDERS:
        if not len(rows):
            break
        source = order[bins]
        found = full[rows, source]
        out[rows[found], bins[found]] = least[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]
    return out


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """A hexadecimal fingerprint for each text; the empty string for one without words."""
    out: list[str] = []
    for data, offsets in text_blocks(texts):
        shingles, starts = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        bins = _densified(_bins(shingles, starts))
        low = (mix(bins ^ _SALTS) >> np.uint64(64 - LOW_BITS)).astype(np.uint8)
        packed = (low[:, ::2] << 4) | low[:, 1::2]
        out += [row.tobytes().hex() if some else "" for row, some in zip(packed, np.diff(starts) > 0)]
    return out


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column of fingerprints of a column of texts. Null texts count as empty."""
    return pa.array(fingerprint_texts(texts), pa.string())


@F.arrow_udf(T.DoubleType())
def fingerprint_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity, 0 to 1, of the shingle sets behind two fingerprints.

    Two empty fingerprints are alike (1); an empty and another one are not (0).
    Null fingerprints give null.
    """
    by_chance = 1 / (1 << LOW_BITS)
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x is None or y is None:
            out.append(None)
        elif x == y:
            out.append(1.0)
        elif not x or not y:
            out.append(0.0)
        else:
            differ = np.frombuffer(bytes.fromhex(x), np.uint8) ^ np.frombuffer(bytes.fromhex(y), np.uint8)
            share = (np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ >> 4 == 0)) / BINS
            out.append(max(0.0, (share - by_chance) / (1 - by_chance)))
    return pa.array(out, pa.float64())


def add_fingerprints(docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``docs`` with a column of fingerprints; a column of that name is replaced.

    Texts that are equal have equal fingerprints. Null, empty and blank texts have the empty
    fingerprint; texts of fewer than five words count as one shingle.
    """
    return docs.withColumn(fingerprint_col, fingerprint(F.col(text_col)))
