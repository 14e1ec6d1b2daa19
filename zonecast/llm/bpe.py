"""Byte-pair encoding and decoding of whole texts, in batched NumPy merge rounds.

The distinct words of a batch of texts are encoded together. Their symbols stand in one flat
array; a round looks up the rank of every neighbouring pair by binary search over the sorted
pair keys and merges, in each word, the pair of the lowest rank wherever it occurs. Rounds
go on until no pair has a rank. Words that have been encoded are remembered up to a bound.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_WORDS = 300_000
BLOCK_CHARS = 1 << 20
WORD_END = "</w>"
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Lists of about BLOCK_CHARS characters of whole texts."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


class _Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


class BytePairCodec:
    """Encodes and decodes as the tokenizer file says.

    The file describes a byte-level vocabulary with word ends whose texts are composed (NFC),
    lower-cased and split by a pattern, white space being dropped.
    """

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.names = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for name, token in [*vocabulary.items(), *self.special.items()]:
            self.names[token] = name
        characters = byte_characters()
        self.symbols = np.array([[vocabulary[c + end] for c in characters] for end in ("", WORD_END)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words; ``word`` ascends and tells whose each symbol is."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK)
            rank = np.append(rank, NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            ended = least == NO_RANK
            done.append((symbols[ended], word[ended]))
            hits = np.flatnonzero((rank == least) & ~ended)
            if not len(hits):
                break
            # in a run of overlapping pairs of one repeated symbol, every second pair merges
            runs = np.flatnonzero(np.append(True, np.diff(hits) > 1))
            place = np.arange(len(hits)) - np.repeat(runs, np.diff(np.append(runs, len(hits))))
            hits = hits[place % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            stay = ~ended
            stay[hits + 1] = False
            symbols, word = symbols[stay], word[stay]
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_new_words(self) -> None:
        words = list(self.numbers)[len(self.starts) - 1:]
        if not words:
            return
        parts = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(p) for p in parts])
        data = np.frombuffer(b"".join(parts), np.uint8)
        symbols = self.symbols[0][data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.symbols[1][data[ends]]
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(words)), sizes))
        self.flat = np.concatenate([self.flat, symbols.astype(np.uint32)])
        counts = np.bincount(word, minlength=len(words))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def _words_of(self, text: str) -> list:
        """The words of a text; a special token is the number of its id below zero."""
        out: list = []
        for k, part in enumerate(self.cut.split(text)):
            if k % 2:
                out.append(part)
            elif part:
                out += self.words(composed(part))
        return out

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for block in _blocks(texts):
            if len(self.numbers) > MAX_WORDS:
                self.forget()
            if not self.numbers:
                for name, token in self.special.items():
                    self.numbers[name]
                    self.flat = np.append(self.flat, np.uint32(token))
                    self.starts = np.append(self.starts, len(self.flat))
            numbers: list[int] = []
            ends = [0]
            for text in block:
                numbers += map(self.numbers.__getitem__, self._words_of(text))
                ends.append(len(numbers))
            self._encode_new_words()
            which = np.array(numbers, np.int64)
            counts = self.starts[which + 1] - self.starts[which]
            total = np.concatenate([[0], np.cumsum(counts)])
            ids = self.flat[np.arange(total[-1]) + np.repeat(self.starts[which] - total[:-1], counts)]
            cuts = total[ends]
            out += [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return out

    def decode(self, ids: bytes) -> str:
        """The names of all tokens, special ones included, one space apart."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def composed(text: str) -> str:
    """Composed (NFC), white space runs as one space, and lower case letter by letter."""
    import unicodedata

    text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


@lru_cache(2)
def _codec(tokenizer: bytes) -> BytePairCodec:
    return BytePairCodec(tokenizer)


def _shipped(spark: SparkSession, tokenizer_path: str | None):
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
                 tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with the token ids of whole texts, packed as little-endian 32-bit integers.

    The tokenizer file is by default ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names. No begin or end token is added; the name of a special token
    inside a text becomes that token. Null and empty texts have no ids. A column named as
    ``ids_col`` is replaced.
    """
    file = _shipped(docs.sparkSession, tokenizer_path)

    @F.arrow_udf(T.BinaryType())
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(_codec(file.value).encode(text.as_py() for text in texts), pa.binary())

    return docs.withColumn(ids_col, encoded(text_col))


def decode_texts(docs: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded",
                 tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with the text of packed token ids, special tokens included. Null ids give null."""
    file = _shipped(docs.sparkSession, tokenizer_path)

    @F.arrow_udf(T.StringType())
    def decoded(ids: pa.Array) -> pa.Array:
        codec = _codec(file.value)
        return pa.array([None if x is None else codec.decode(x) for x in ids.to_pylist()], pa.string())

    return docs.withColumn(text_col, decoded(ids_col))
