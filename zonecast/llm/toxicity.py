"""Toxicity scores from a learned lexicon, matched with up to one misspelling.

Labelled texts show which words, and which beginnings of words, are far more frequent in
toxic texts. Their trie is intersected with Levenshtein automata: the result is one
deterministic automaton that reads each word once and says which term it is, exactly or with
one letter changed, missing or added. A term between an opening and a closing quotation mark,
both close to it, counts as quoted and weighs little. A logistic model sets the weight of all terms against the length
of the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.llm.text_arrays import code_points, text_blocks

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 300
LEAST_RATIO = 10.0
LEAST_DOCS = 8
STEM_LETTERS = 4
STEM_WORDS = 8
ORDINARY_DOCS = 2
ORDINARY = 1e-9
FUZZY_LETTERS = 5
MISSPELLED = 0.95  # weight of a misspelled term, and of a quoted one, next to a plain one
QUOTED = 0.2
QUOTE_WINDOW = 40
STRONG = 4.0
FEATURES = 6
QUOTES = "\"“”„«»‹›‘’"
SPACED_OPENING, SPACED_CLOSING = "«‹", "»›"  # French sets a space inside these marks
DEAD = 0


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it belongs to words, and its lower-case form."""
    lower = np.arange(0x110000, dtype=np.uint32)
    inside = np.zeros(0x110000, bool)
    for code in range(0x33480):
        c = chr(code)
        inside[code] = c.isalnum()
        low = c.lower()
        if len(low) == 1:
            lower[code] = ord(low)
    return inside, lower


@dataclass(frozen=True)
class Automaton:
    """Transitions over letter classes, and the weights of what each state has matched."""

    alphabet: str
    next: np.ndarray
    exact: np.ndarray
    fuzzy: np.ndarray


def compile_terms(terms: dict[str, float], stems: dict[str, float]) -> Automaton:
    """One automaton for whole words, with up to one edit from five letters on, and word stems."""
    children: list[dict[str, int]] = [{}]
    whole: list[float] = [0.0]
    begun: list[float] = [0.0]
    longest = [0]
    for text, weight, into in [(t, w, whole) for t, w in terms.items()] + [(t, w, begun) for t, w in stems.items()]:
        node = 0
        for c in text:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                whole.append(0.0)
                begun.append(0.0)
                longest.append(0)
            if into is whole:
                longest[node] = max(longest[node], len(text))
            node = children[node][c]
        into[node] = weight
        if into is whole:
            longest[node] = max(longest[node], len(text))
    alphabet = "".join(sorted({c for edges in children for c in edges}))

    def closed(reached: set[tuple[int, int]]) -> frozenset:
        """Also leave out one letter of a term, and keep the fewest edits for each node."""
        more = {(child, 1) for node, edits in reached if edits == 0 and longest[node] >= FUZZY_LETTERS
                for child in children[node].values()}
        return frozenset((n, e) for n, e in reached | more if e == 0 or (n, 0) not in reached)

    def after(state: frozenset, c: str) -> frozenset:
        reached = {(children[node][c], edits) for node, edits in state if c in children[node]}
        for node, edits in state:
            if edits == 0 and longest[node] >= FUZZY_LETTERS:
                reached.add((node, 1))
                reached |= {(child, 1) for child in children[node].values()}
        return closed(reached)

    start = closed({(0, 0)})
    states: list = [frozenset(), start]
    number = {state: k for k, state in enumerate(states)}
    rows, exact, fuzzy = [], [], []
    for state in states:  # grows meanwhile
        stem = state if isinstance(state, float) else max((begun[n] for n, e in state if e == 0), default=0.0)
        if stem:
            exact.append(stem)
            fuzzy.append(0.0)
            rows.append([number.setdefault(stem, len(states))] * (len(alphabet) + 1))
            if rows[-1][0] == len(states):
                states.append(stem)
            continue
        exact.append(max((whole[n] for n, e in state if e == 0), default=0.0))
        ends = [whole[n] for n, e in state if e == 1 and longest[n] >= FUZZY_LETTERS and whole[n] > ORDINARY]
        fuzzy.append(0.0 if exact[-1] else max(ends, default=0.0))
        row = []
        for c in ["", *alphabet]:
            then = after(state, c)
            if then not in number:
                number[then] = len(states)
                states.append(then)
            row.append(number[then])
        rows.append(row)
    return Automaton(alphabet, np.array(rows, np.int32), np.array(exact), np.array(fuzzy))


def quotation_marks(codes: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of quotation marks, and which of them can open and which can close a quotation.

    ``inside`` tells which characters belong to words, ``starts`` where the texts begin and end.

    Languages use the same marks either way, so the neighbours decide: an opening mark has no
    letter before it and no space after it, a closing one the reverse. A mark between letters
    is an apostrophe and left out.
    """
    among = lambda signs, found: np.isin(found, [ord(c) for c in signs])
    marks = np.flatnonzero(among(QUOTES, codes))
    space = among(" \t\n\v\f\r\u00a0\u202f", codes)

    def beside(step: int, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether a letter, and whether a space or the edge of the text, is next to each mark."""
        at = np.clip(marks + step, 0, len(codes) - 1)
        return inside[at] & ~edge, space[at] | edge

    letter_before, space_before = beside(-1, np.isin(marks, starts))
    letter_after, space_after = beside(1, np.isin(marks + 1, starts))
    opens = ~letter_before & (~space_after | among(SPACED_OPENING, codes[marks]))
    closes = ~letter_after & (~space_before | among(SPACED_CLOSING, codes[marks]))
    kept = ~(letter_before & letter_after)
    return marks[kept], opens[kept], closes[kept]


class Scanner:
    """Measures texts with an automaton."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.inside, lower = _characters()
        kinds = np.zeros(0x110000, np.uint8 if len(automaton.alphabet) < 255 else np.uint16)
        for k, c in enumerate(automaton.alphabet):
            kinds[ord(c)] = k + 1
        self.kinds = kinds[lower]

    def _matched(self, kinds: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The state in which each word ends."""
        final = np.zeros(len(begins), np.int32)
        which, state, at = np.arange(len(begins)), np.ones(len(begins), np.int32), begins.copy()
        while len(which):
            state = self.automaton.next[state, kinds[at]]
            at += 1
            ended = at == ends[which]
            final[which[ended]] = state[ended]
            on = ~ended & (state != DEAD)
            which, state, at = which[on], state[on], at[on]
        return final

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the weight of all terms, of the strongest one, their density, and the length."""
        out = [np.zeros((0, FEATURES))]
        for data, starts in text_blocks(texts):
            codes, starts = code_points(data, starts)
            inside = np.append(self.inside[codes], False)
            cut = np.zeros(len(codes) + 1, bool)
            cut[starts] = True
            before = np.append(False, inside[:-1]) & ~cut
            begins = np.flatnonzero(inside & ~before)
            ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:])) + 1
            state = self._matched(self.kinds[codes], begins, ends)
            exact, fuzzy = self.automaton.exact[state], self.automaton.fuzzy[state]
            marks, opens, closes = quotation_marks(codes, inside, starts)
            quoted = np.zeros(len(begins), bool)
            hits = np.flatnonzero((exact > ORDINARY) | (fuzzy > 0))
            if len(marks):
                row = np.searchsorted(starts, begins[hits], side="right")
                k = np.searchsorted(marks, begins[hits])
                last, next_ = np.maximum(k - 1, 0), np.minimum(k, len(marks) - 1)
                left, right = marks[last], marks[next_]
                low, high = np.maximum(begins[hits] - QUOTE_WINDOW, starts[row - 1]), np.minimum(ends[hits] + QUOTE_WINDOW, starts[row])
                quoted[hits] = (k > 0) & (k < len(marks)) & opens[last] & closes[next_] & (left >= low) & (right < high)
            at = np.searchsorted(begins, starts)
            weight = (exact + MISSPELLED * fuzzy) * np.where(quoted, QUOTED, 1.0)
            total = np.diff(np.append(0.0, np.cumsum(weight))[at])
            strongest = np.maximum.reduceat(np.append(weight, 0.0), at[:-1]) * (np.diff(at) > 0)
            words = np.diff(at).astype(float)
            out.append(np.stack([total, np.log1p(total), strongest, np.maximum(strongest - STRONG, 0), 100 * total / (words + 20), words / 100], axis=1))
        return np.concatenate(out)


@dataclass(frozen=True)
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        scanner = _scanner(_Same(self.automaton))
        return logistic(scanner.features(texts), self.weights)


class _Same:
    """Lets a worker keep one scanner for each automaton it has received."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.key = (automaton.alphabet, automaton.next.shape, automaton.exact.tobytes())

    def __hash__(self) -> int:
        return hash(self.key)

    def __eq__(self, other) -> bool:
        return self.key == other.key


@lru_cache(2)
def _scanner(same: _Same) -> Scanner:
    return Scanner(same.automaton)


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights, the constant first, by Newton steps with a small quadratic penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    spread = np.maximum(x.std(axis=0), 1e-9)
    spread[0] = 1.0
    x = x / spread
    weights = np.zeros(x.shape[1])
    held = penalty * np.eye(x.shape[1]) * max(1, len(x)) ** 0.5
    held[0, 0] = 1e-6
    for _ in range(50):
        p = logistic(x[:, 1:], weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + held, x.T @ (labels - p) - held @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights / spread


def learn_terms(texts: DataFrame) -> tuple[dict[str, float], dict[str, float], list[str]]:
    """Terms and word stems that are far more frequent in toxic texts than in others.

    ``texts`` has columns text and toxic (0 or 1); equal texts, and equal words of a text,
    count once. The weight is the logarithm of the ratio of frequencies. A stem needs several
    words of its own; no shorter stem covers it, and it covers no term. The third result are
    ordinary words one edit away from a term: they are no misspellings of it.
    """
    words = texts.distinct().select("toxic", F.explode(F.array_distinct(F.expr(
        r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"))).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"))
    words = words.where(F.length("word") >= STEM_LETTERS).persist()
    total = words.agg(F.sum("toxic"), F.sum("other")).first()

    def frequent(parts: DataFrame, least_words: int) -> dict[str, float]:
        ratio = (F.col("toxic") / total[0]) / ((F.col("other") + 1) / total[1])
        found = (parts.groupBy("part").agg(
            F.sum("toxic").alias("toxic"), F.sum("other").alias("other"),
            F.count_if(F.col("toxic") > 0).alias("words"))
            .where((F.col("toxic") >= LEAST_DOCS) & (F.col("words") >= least_words))
            .withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
            .orderBy(F.desc(F.col("toxic") * F.log("ratio")), "part").limit(MAX_TERMS).collect())
        return {r["part"]: float(np.log(r["ratio"])) for r in found}

    if not total[0] or not total[1]:
        words.unpersist()
        return {}, {}, []
    stems = frequent(words.select("toxic", "other", F.explode(F.transform(
        F.sequence(F.lit(STEM_LETTERS), F.least(F.lit(8), F.length("word"))),
        lambda k: F.substring("word", F.lit(1), k))).alias("part")), STEM_WORDS)
    stems = {s: w for s, w in stems.items() if not any(s[:k] in stems for k in range(STEM_LETTERS, len(s)))}
    terms = frequent(words.select("toxic", "other", F.col("word").alias("part")), 1)
    terms = {t: w for t, w in terms.items() if not any(t.startswith(s) for s in stems)}
    near = F.exists(F.lit(list(terms) or [""]), lambda term: F.levenshtein("word", term, 1) == 1)
    ordinary = [r["word"] for r in words.where((F.col("other") >= ORDINARY_DOCS) & near)
                .orderBy(F.desc("other"), "word").limit(10 * MAX_TERMS).collect()]
    words.unpersist()
    return terms, stems, ordinary


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learn terms and weights from (text, toxic); at most MAX_TRAINING_ROWS rows should come.

    Null texts count as empty, rows without a label are left out. Without both labels, all
    scores are the share of toxic rows, or a half without any row.
    """
    texts = texts.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    terms, stems, ordinary = learn_terms(texts)
    automaton = compile_terms(dict.fromkeys(ordinary, ORDINARY) | terms, stems)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measured(column: pa.Array) -> pa.Array:
        return pa.array(_scanner(_Same(automaton)).features(column).tolist(), pa.list_(pa.float64()))

    rows = texts.select(measured("text").alias("x"), "toxic").toPandas()
    if not len(rows):
        return ToxicityModel(automaton, np.zeros(FEATURES + 1))
    return ToxicityModel(automaton, fit_logistic(np.array(rows["x"].tolist()), rows["toxic"].to_numpy(float)))


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  limit: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of up to ``limit`` labelled documents, drawn by a hash of their id."""
    drawn = (labels.where("toxic is not null").select(F.col(id_col).alias("id"), "toxic")
             .orderBy(F.xxhash64("id"), "id").limit(limit))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(drawn), "id").select("text", "toxic"))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of whole texts; null and empty texts have the score of no words."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)
