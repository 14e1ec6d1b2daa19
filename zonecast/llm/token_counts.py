"""Exact token counts of a piece tokenizer, by a finite-state transducer over characters.

A byte-pair tokenizer's encoding of a text up to some point is fixed by the last token
there: it is the one token that fits what stood before it, a pair of tokens fitting if the
two strings joined are encoded as those two tokens. So it is enough to know, for each
beginning of a token that could still be completed, the token before it and the number of
tokens up to it. That is a state, and every transition carries the change in the number of
tokens. States are compiled when a text first needs them and kept by the worker.

Texts are counted in equal chunks side by side. Each chunk first runs from the start state;
then every chunk whose neighbour ended elsewhere runs again from there, only until it meets
the states of its first run. This composes the chunks' state maps until nothing changes.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

from zonecast.llm.text_arrays import code_points, text_blocks

SPACE = "▁"
LANES = 2048
MAX_CELLS = 40_000_000  # of four bytes
MORE_STATES = 1 << 15
_START, _BOUNDARY, _OTHER = 0, -1, -2
_SHIFT, _OFFSET = 5, 8
_NORMAL, _USER, _BYTE = 1, 4, 6


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return value, at


def _fields(data: bytes):
    """(number, value) of each field of a protocol buffer message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        if key & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = (4, at) if key & 7 == 5 else (8, at) if key & 7 == 1 else _varint(data, at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


def piece_scores(model: bytes) -> dict[str, float]:
    """Score of each normal piece in a SentencePiece model file."""
    scores = {}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            if piece.get(3, _NORMAL) == _NORMAL:
                scores[piece[1].decode()] = float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0])
    return scores


class TokenCounter:
    """Compiles the transducer of one model as texts need it, and runs it over batches."""

    def __init__(self, model: bytes):
        self.scores = piece_scores(model)
        self.pieces = list(self.scores)
        self.children: list[dict[str, int]] = [{}]
        self.token_at: list[int] = [_OTHER]
        for token, piece in enumerate(self.pieces):
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.token_at.append(_OTHER)
                node = self.children[node][c]
            self.token_at[node] = token
        self.fits = lru_cache(1 << 18)(self._fits)
        self.split = lru_cache(1 << 16)(self._split)
        self.reset()

    def reset(self) -> None:
        """Forget all states, as is done when their table has grown to its limit."""
        self.states = [((0, _BOUNDARY, 0),)]
        self.number = {self.states[0]: _START}
        self.class_of = np.full(0x110001, -1, np.int32)
        self.characters = ["", *("" for _ in range(4))]  # the end of a text; unknown characters by length
        self.class_of[0x110000] = 0
        self.table = np.full((MORE_STATES, 128), -1, np.int32)
        self.table[:, 0] = (_START << _SHIFT) + _OFFSET

    def _split(self, text: str) -> tuple[str, ...]:
        """The pieces of a short string: the best-scored pair merges first, the leftmost of equals."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return tuple(parts)
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _fits(self, before: int, token: int) -> bool:
        piece = self.pieces[token]
        if self.split(piece) != (piece,):
            return False
        return before < 0 or self.split(self.pieces[before] + piece) == (self.pieces[before], piece)

    def _next(self, state: int, kind: int) -> int:
        """Compile one transition: the next state and the change in tokens, packed."""
        if kind < 5:
            after, change = ((0, _BOUNDARY, 0),), kind
        else:
            c, last, open_, total = self.characters[kind], None, [], 0
            for node, before, count in self.states[state]:
                child = self.children[node].get(c)
                if child is None:
                    continue
                if node == 0 and c == SPACE and before >= 0 and self.pieces[before].strip(SPACE):
                    before = _BOUNDARY
                token = self.token_at[child]
                if last is None and token >= 0 and self.fits(before, token):
                    last, total = token, count + 1
                if self.children[child]:
                    open_.append((child, before, count))
            change = total
            after = (*((node, before, count - change) for node, before, count in open_), (0, last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
            if len(self.states) > len(self.table):
                more = np.full((MORE_STATES, self.table.shape[1]), -1, np.int32)
                self.table = np.concatenate([self.table, more])
                self.table[:, 0] = (_START << _SHIFT) + _OFFSET
        return (self.number[after] << _SHIFT) + change + _OFFSET

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.class_of[codes]
        if kinds.min(initial=0) < 0:
            for code in np.unique(codes[kinds < 0]):
                c = chr(code)
                if c in self.scores:
                    self.class_of[code] = len(self.characters)
                    self.characters.append(c)
                else:
                    self.class_of[code] = len(c.encode("utf-8", "surrogatepass"))
            while len(self.characters) > self.table.shape[1]:
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)], axis=1)
            kinds = self.class_of[codes]
        return kinds

    def _step(self, state: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        moved = self.table[state, kinds]
        if moved.min(initial=0) < 0:
            for s, k in set(zip(state[moved < 0].tolist(), kinds[moved < 0].tolist())):
                value = self._next(s, k)
                self.table[s, k] = value
            moved = self.table[state, kinds]
        return moved

    def changes(self, codes: np.ndarray) -> np.ndarray:
        """Change in the number of tokens at each character; 0x110000 ends a text."""
        if self.table.size > MAX_CELLS:
            self.reset()
        steps = -(-len(codes) // LANES)
        lanes = -(-len(codes) // max(steps, 1))
        kinds = np.zeros(lanes * steps, np.int32)
        kinds[:len(codes)] = self._classes(codes)
        kinds = np.ascontiguousarray(kinds.reshape(lanes, steps).T)
        moves = np.empty_like(kinds)
        state = np.full(lanes, _START)
        for k in range(steps):
            moves[k] = self._step(state, kinds[k])
            state = moves[k] >> _SHIFT
        entered = np.full(lanes, _START)
        while True:
            ends = np.concatenate([[_START], moves[-1, :-1] >> _SHIFT]) if steps else entered
            rerun = np.flatnonzero(ends != entered)
            if not len(rerun):
                break
            entered = ends
            state = ends[rerun]
            for k in range(steps):
                moved = self._step(state, kinds[k, rerun])
                same = moved >> _SHIFT == moves[k, rerun] >> _SHIFT
                moves[k, rerun] = moved
                rerun, state = rerun[~same], (moved >> _SHIFT)[~same]
                if not len(rerun):
                    break
        return (moves.T.ravel()[:len(codes)] & ((1 << _SHIFT) - 1)) - _OFFSET

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null and empty texts have none."""
        out = []
        for data, starts in text_blocks(texts):
            flat, begins = code_points(data, starts)
            sizes = np.diff(begins)
            codes = np.full(len(flat) + 2 * len(sizes), 0x110000, np.uint32)
            shift = 2 * np.arange(len(sizes))
            codes[np.arange(len(flat)) + np.repeat(shift + 1, sizes)] = flat
            codes[codes == 0x20] = ord(SPACE)
            codes[(begins[:-1] + shift)[sizes > 0]] = ord(SPACE)
            total = np.concatenate([[0], np.cumsum(self.changes(codes))])
            out.append(total[begins[1:] + shift + 1] - total[begins[:-1] + shift])
        return np.concatenate(out) if out else np.zeros(0, np.int64)


@lru_cache(2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_count(spark: SparkSession, text: Column, model_path: str | None = None) -> Column:
    """Number of tokens of a column of whole texts, as the model's own library counts them.

    The model is a SentencePiece byte-pair model without normalisation rules, by default
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    It is read once, where the job starts. No begin or end token is counted, and the names of
    special tokens inside a text are ordinary text. Null and empty texts have 0 tokens.
    """
    from pyspark.sql import functions as F

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(T.LongType())
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(model.value).count(texts), pa.int64())

    return counts(text)
