"""Toxicity scores: a Levenshtein automaton walks a trie of learned terms, then context weighs the hits."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.staging import store

WINDOW = 6
# Words that report someone's speech, in the four languages of the corpus.
REPORTING = frozenset("said says wrote writes called quoted quote sagte schrieb nannte zitat dit écrit appelé citation dijo escribió llamó cita".split())
_OPEN, _CLOSE = "\"“„«‘", "\"”“»’"
_EDGE = ".,;:!?()[]{}<>*_~…-#$%&'" + _OPEN + _CLOSE
_KNOWN_WORDS = 150_000
# Shortest and longest stem that is learned; whole words are of any length.
STEM_LETTERS = (3, 8)
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Lexicon:
    """Terms with their log-odds of marking a toxic text.

    Terms are whole words, or stems (ending in ``*``) that any letters may follow.  ``weights``
    turn a text's evidence into a probability.
    """

    terms: dict[str, float]
    exact_only: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (-4.0, 0.0, 0.0)
    _trie: dict = field(default_factory=dict)
    _known: set = field(default_factory=set)
    _bad: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.terms:
            node = self._trie
            for letter in term.rstrip("*"):
                node = node.setdefault(letter, {})
            node["*" if term.endswith("*") else "."] = term
        self._stems = tuple(t[:-1] for t in self.terms if t.endswith("*"))
        # One edit leaves the first or the second half of a word as it is.
        words = [(t, len(t) // 2, n) for t in self.terms if not t.endswith("*") for n in range(len(t) - 1, len(t) + 2)]
        self._heads = {(n, t[:h]) for t, h, n in words}
        self._tails = {(n, t[h:]) for t, h, n in words}
        self._halves = sorted({len(half) for _, half in self._heads | self._tails})

    def _near(self, word: str) -> bool:
        n = len(word)
        return word.startswith(self._stems) or any((n, word[:h]) in self._heads or (n, word[-h:]) in self._tails for h in self._halves)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term nearest to ``word``, at most one edit away, and its distance."""
        best: tuple[str, int] | None = None
        stack = [(self._trie, tuple(range(len(word) + 1)), 0)]
        while stack:
            node, row, depth = stack.pop()
            for key, term in node.items():
                if key == "*":
                    found = 0 if row[depth:depth + 1] == (0,) else 2
                elif key == ".":
                    found = row[-1] if row[-1] == 0 or term not in self.exact_only and len(term) > 4 else 2
                else:
                    below = [row[0] + 1]
                    for i, letter in enumerate(word, 1):
                        below.append(min(below[-1] + 1, row[i] + 1, row[i - 1] + (letter != key)))
                    if min(below) <= 1:
                        stack.append((term, tuple(below), depth + 1))
                    continue
                if found <= 1 and (best is None or found < best[1]):
                    best = (term, found)
        return best

    def _look_up(self, token: str) -> tuple[str, int] | None:
        word = token.strip(_EDGE)
        return self.match(word) if word and self._near(word) else None

    def hits(self, text: str) -> list[tuple[str, int, float]]:
        """``(term, distance, weight)`` per hit; a quoted or reported one weighs less."""
        tokens = text.lower().split()
        if len(self._known) > _KNOWN_WORDS:
            self._known.clear()
            self._bad.clear()
        words = set(tokens)
        new = words - self._known
        self._known |= new
        self._bad.update((w, found) for w in new if (found := self._look_up(w)))
        bad = words & self._bad.keys()
        return [(*self._bad[w], _abuse(tokens, i)) for i, w in enumerate(tokens) if w in bad] if bad else []

    def evidence(self, text: str) -> tuple[float, float]:
        """Weighted hits of the text, and of every hundred of its words, on a log scale."""
        total = sum(self.terms[t] * weight * (1 if d == 0 else 0.9) for t, d, weight in self.hits(text) if d == 0 or t not in self.exact_only)
        return math.log1p(total), math.log1p(100 * total / (text.count(" ") + 20)) if total else 0.0

    def score(self, text: str) -> float:
        bias, *slopes = self.weights
        return 1 / (1 + math.exp(-bias - sum(w * x for w, x in zip(slopes, self.evidence(text)))))


def _abuse(tokens: list[str], at: int) -> float:
    """1 for plain use, less if the window around the word shows quotation or reported speech."""
    before, after = tokens[max(0, at - WINDOW):at + 1], tokens[at:at + WINDOW + 1]
    opened = max((i for i, t in enumerate(before) if t[0] in _OPEN), default=-1)
    closed = max((i for i, t in enumerate(before[:-1]) if t.rstrip(".,;:!?")[-1:] in _CLOSE), default=-1)
    ends = any(t.rstrip(".,;:!?")[-1:] and t.rstrip(".,;:!?")[-1] in _CLOSE for t in after)
    quoted = opened > closed and ends
    reported = any(t.strip(_EDGE) in REPORTING for t in before[:-1] + after[1:])
    return 1.0 if not quoted else 0.15 if reported else 0.4


def _terms(counts: list[tuple[str, int, float]], most: int) -> dict[str, float]:
    """The ``most`` most telling terms, without those that begin a chosen one or that it begins."""
    chosen: dict[str, float] = {}
    for term, _, odds in sorted(counts, key=lambda c: (-c[1] * c[2] ** 2, -len(c[0]), c[0])):
        if len(chosen) == most:
            break
        plain = term.rstrip(".")
        if not any(plain.startswith(c) or c.startswith(plain) for c in chosen):
            chosen[term] = odds
    return {c[:-1] if c.endswith(".") else c + "*": odds for c, odds in chosen.items()}


@F.pandas_udf(T.ArrayType(T.StringType()))
def _distinct_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(set(_LETTERS.findall(t.lower()))))


def _terms_of(words: Iterable[str]) -> set[str]:
    """Words, ended by a point, and their beginnings."""
    shortest, longest = STEM_LETTERS
    return {w + "." for w in words} | {w[:n] for w in words for n in range(shortest, min(len(w), longest) + 1)}


def _texts_by_term(texts: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """How many texts hold each term (of ``only``, if given)."""

    @F.pandas_udf("array<string>")
    def terms(lists: pd.Series) -> pd.Series:
        held = map(_terms_of, lists)
        return pd.Series([list(t if only is None else t & only) for t in held])

    return texts.select(F.explode(terms("words")).alias("term")).groupBy("term").count()


def _settings_of_terms(texts: DataFrame, only: frozenset[str]) -> dict[str, int]:
    """In how many different pairs of neighbouring words each term occurs."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def settings(texts: pd.Series) -> pd.Series:
        def found(text: str) -> list[str]:
            words = ["", *_LETTERS.findall(text.lower()), ""]
            uses = ((_terms_of([word]) & only, before, after) for before, word, after in zip(words, words[1:], words[2:]))
            return sorted({f"{term} {before} {after}" for terms, before, after in uses for term in terms})

        return texts.map(found)

    uses = texts.select(F.explode(settings("text")).alias("use")).distinct()
    return {r.term: r["count"] for r in uses.groupBy(F.substring_index("use", " ", 1).alias("term")).count().collect()}


def learn(
    labelled: DataFrame, text_col: str, label_col: str, id_col: str, sample_rows: int = 10_000, max_terms: int = 200, ratio: float = 8,
    fresh: float = 0.125,
) -> Lexicon:
    """Learn terms and weights from at most ``sample_rows`` labelled texts, drawn by hashed identifier.

    A term is a word, or the first letters of words (``STEM_LETTERS``), that toxic texts hold more often
    than chance allows and at least ``ratio`` times as often as others.  It must occur between different
    neighbours in at least the share ``fresh`` of its texts, so a text copied many times teaches no words of its
    own.  The ``max_terms`` most telling ones are kept.  Without toxic texts, or telling terms,
    the lexicon is empty and finds no text toxic.
    """
    drawn = labelled.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    sample = store(drawn.where(F.col("text").isNotNull()).withColumn("words", _distinct_words("text")), "labelled-texts")
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return Lexicon({})
    texts = sample.dropDuplicates(["toxic", "text"])
    least = math.ceil(math.log(1e7) / math.log(total / toxic)) if toxic < total / 2 else 25
    marked = _texts_by_term(texts.where("toxic = 1")).where(F.col("count") >= least)
    marked = {r.term: r["count"] for r in marked.collect()}
    # Few terms are common enough in toxic texts, so only those are counted in the others.
    clean = {r.term: r["count"] for r in _texts_by_term(texts.where("toxic = 0"), frozenset(marked)).collect()}
    odds = {t: (n + 0.5) / toxic / ((clean.get(t, 0) + 0.5) / (total - toxic)) for t, n in marked.items()}
    telling = frozenset(t for t in marked if odds[t] >= ratio)
    # Copies of a text repeat the words around a term too; words that hardly occur otherwise tell of the text alone.
    settings = _settings_of_terms(texts.where("toxic = 1"), telling)
    found = [(t, marked[t], math.log(odds[t])) for t in telling if settings.get(t, 0) >= max(least, fresh * marked[t])]
    lexicon = Lexicon(_terms(found, max_terms))
    if not lexicon.terms:
        return lexicon

    @F.pandas_udf("array<string>")
    def misspelt(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({term for term, distance, _ in lexicon.hits(t) if distance}))

    near = sample.where("toxic = 0").select(F.explode(misspelt("text")).alias("term")).groupBy("term").count()
    loose = frozenset(r.term for r in near.where(F.col("count") > max(1, 0.0005 * (total - toxic))).collect())
    lexicon = Lexicon(lexicon.terms, loose)

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.evidence)

    points = sample.select("toxic", evidence("text").alias("x")).groupBy("toxic", "x").count().collect()
    return Lexicon(lexicon.terms, loose, _logistic([(r.toxic, *r.x, r["count"]) for r in points]))


def _logistic(points: list[tuple[float, ...]], decay: float = 1e-3) -> tuple[float, ...]:
    """Weights of a lightly regularised logistic regression, by Newton's method; classes weigh alike."""
    y, *x, n = (np.array(c, float) for c in zip(*points))
    n = n / np.where(y == 1, n[y == 1].sum(), n[y == 0].sum())
    design = np.stack((np.ones_like(y), *x), 1)
    w, keep = np.zeros(design.shape[1]), decay * np.eye(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (n * (p - y)) + keep @ w
        w -= np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + keep, slope)
    return tuple(w.tolist())


def is_held_out(id_column: Column, folds: int = 5) -> Column:
    """The identifiers never learned from; a null one is held out."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(True))


def lexicon_for(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 10_000) -> Lexicon:
    """Learn from a bounded sample of ``labels`` outside the held-out fold."""
    known = labels.where(~is_held_out(F.col(id_col)) & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("__label"))
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("__text")).join(F.broadcast(known), id_col)
    return learn(texts, "__text", "__label", id_col, sample_rows)


def score_texts(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), replacing columns so named.

    Only the text decides; a null or empty one scores like a text without hits.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([lexicon.score(t or "") for t in texts], dtype=float)

    return docs.withColumn("score", score(F.coalesce(F.col(text_col), F.lit("")))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
