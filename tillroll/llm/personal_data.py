"""Personal data: fixed patterns, and a conditional random field over word shapes for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Invented training table: each line is a text with its personal data marked as [kind value].
LABELLED = """
write to [email ann.lee@mail.example.org] or call [phone +44 20 7946 0018] today
pay with [card 4539578763621486] and [card 6011000990139424] now
cards [card 4539 5787 6362 1486] [card 6011 0009 9013 9424] were charged
numbers [card 5500005555555559] [card 4111111111111111] in one row
two cards [card 4111111111111111] [card 5500005555555559] [card 340000000000009] here
the host [ip 192.0.2.17] answered [ip 198.51.100.200] twice
from [ip 203.0.113.9] to [ip 192.0.2.255] and back
my phone is [phone +1 (212) 555-0147] or [phone +49 30 901820]
reach us on [phone +1 (017) 555-7713] , mail [email b_c@shop.example.com]
call [phone (212) 555-0147] or [phone (017) 555-7713] before noon
my number is [phone 212-555-0188] , the office has [phone 020 7946 0018]
phone [phone 030 901820] or [phone 555-010-4477] for help
[phone +33 1 70 18 99 00] [phone +34 912 345 678] are both open
ask [email jo+news@a-b.example.net] [email x.y@mail3.example.com] about it
order 12345 of 2024-05-06 cost 1,299.50 for 3 items
version 1.2.3 came out on 12.10.2023 at 10:45 with 7 fixes
section 4.1.2 lists 100 200 300 400 as page numbers
invoice 20240001 20240002 20240003 for the year 2024
the score was 3 - 2 and 14 others @ home in 1999
key 9f8a7b6c5d4e3f2a and id 00012 , 5 kg at 20 % off
between 2019-2023 and 10-12 people came , 1914-1918 too
pages 120-135 and 200 300 of part 12-04-2021 cost 15 000 000
room 101 , floor 3 , building 22 , 90210 in 2 weeks
"""
_TOKEN = re.compile(r"[^\s,;!?\"'<>\[\]#*$%&]+")
_MARKED = re.compile("[0-9@]")
_REACH = 40
# Tokens decoded in one piece, how far pieces overlap, and tokens decoded at once.
_PIECE, _OVERLAP, _CELLS = 4096, 64, 1 << 18
_CARD = re.compile("[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind == "email" or all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in value.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each ``@``, found in time linear in the text."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its test, by start, then kind."""
    found = [("email", *m) for m in _emails(text)]
    if _MARKED.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _shape(word: str) -> str:
    """Letters as ``x``, digits as ``d`` with their number up to 4 or in bands, marks as they are."""
    plain = re.sub("[^\\W\\d_]+", "x", word)
    return re.sub("[0-9]+", lambda m: "d" + (str(len(m[0])) if len(m[0]) < 5 else "M" if len(m[0]) < 12 else "L"), plain)


def _features(words: list[str]) -> list[tuple[str, ...]]:
    shapes = ["", *map(_shape, words), ""]
    return [(f"0{b}", f"-{a}", f"+{c}", f"s{b[:1]}", f"e{b[-1:]}", f"-0{a}|{b}") for a, b, c in zip(shapes, shapes[1:], shapes[2:])]


class ShapeField:
    """Linear-chain conditional random field.  States: outside, and begin and inside of each kind."""

    states = 1 + 2 * len(KINDS)

    def __init__(self, labelled: str = LABELLED, steps: int = 200, rate: float = 0.2, decay: float = 0.01) -> None:
        rows = [self._parse(line) for line in labelled.strip().splitlines()]
        self.index: dict[str, int] = {}
        for words, _ in rows:
            for names in _features(words):
                for name in names:
                    self.index.setdefault(name, len(self.index) + 1)
        self.unary = np.zeros((len(self.index) + 1, self.states))
        self.pair = np.zeros((self.states, self.states))
        moments = [np.zeros_like(w) for w in (self.unary, self.pair)]
        for _ in range(steps):
            slopes = [-decay * self.unary, -decay * self.pair]
            for words, tags in rows:
                self._slope(self._ids(words), tags, *slopes)
            for weights, slope, moment in zip((self.unary, self.pair), slopes, moments):
                moment += slope**2
                weights += rate * slope / np.sqrt(moment + 1e-8)
        self.unary[0] = 0

    def _parse(self, line: str) -> tuple[list[str], list[int]]:
        words, tags = [], []
        for kind, value, plain in re.findall(r"\[(\w+) ([^\]]+)\]|(\S+)", line):
            parts = _TOKEN.findall(value or plain)
            words += parts
            tags += [1 + 2 * KINDS.index(kind) + (i > 0) if kind else 0 for i in range(len(parts))]
        return words, tags

    def _ids(self, words: list[str]) -> np.ndarray:
        return np.array([[self.index.get(n, 0) for n in names] for names in _features(words)])

    def _slope(self, ids: np.ndarray, tags: list[int], unary: np.ndarray, pair: np.ndarray) -> None:
        """Add observed less expected counts, by the forward and backward sums."""
        score = self.unary[ids].sum(axis=1)
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, len(score)):
            ahead[t] = score[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + self.pair, axis=0)
        for t in range(len(score) - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.pair + score[t + 1] + back[t + 1], axis=1)
        whole = np.logaddexp.reduce(ahead[-1])
        rest = -np.exp(ahead + back - whole)
        rest[np.arange(len(tags)), tags] += 1
        np.add.at(unary, ids, rest[:, None, :])
        for t in range(1, len(score)):
            pair -= np.exp(ahead[t - 1][:, None] + self.pair + score[t] + back[t] - whole)
            pair[tags[t - 1], tags[t]] += 1

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """Best states of each sequence: Viterbi over all at once, as wide as the longest."""
        sizes = np.array([len(s) for s in sequences])
        score = np.zeros((len(sequences), sizes.max(), self.states))
        for row, words in enumerate(sequences):
            score[row, :sizes[row]] = self.unary[self._ids(words)].sum(axis=1)
        best, came = score[:, 0], np.zeros(score.shape, np.int8)
        ends = np.where((sizes == 1)[:, None], best, 0)
        for t in range(1, sizes.max()):
            paths = best[:, :, None] + self.pair
            came[:, t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + score[:, t]
            ends = np.where((sizes == t + 1)[:, None], best, ends)
        states, state = np.zeros(came.shape[:2], np.int8), ends.argmax(axis=1)
        for t in range(sizes.max() - 1, -1, -1):
            inside = t < sizes
            states[inside, t] = state[inside]
            state = np.where(inside, came[np.arange(len(sizes)), t, state], state)
        return [row[:n] for row, n in zip(states, sizes)]


def _groups(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Pieces of similar length together, as many as fit in a bounded table."""
    group: list[tuple[int, int, int]] = []
    for piece in sorted(pieces, key=lambda p: p[2] - p[1]):
        if group and (len(group) + 1) * (piece[2] - piece[1]) > _CELLS:
            yield group
            group = []
        group.append(piece)
    if group:
        yield group


def _tagged(field: ShapeField, texts: list[str], places: list[tuple[int, list[tuple[int, int]]]]) -> list[list[int]]:
    """The field's states for the tokens of each place.

    Long places are decoded in pieces that overlap, so memory is bounded whatever the length of a text;
    a state depends on few neighbours, so the overlap settles it."""
    found = [np.zeros(len(tokens), np.int8) for _, tokens in places]
    pieces = [(p, max(0, a - _OVERLAP), min(len(t), a + _PIECE + _OVERLAP)) for p, (_, t) in enumerate(places) for a in range(0, len(t), _PIECE)]
    for group in _groups(pieces):
        words = [[texts[places[p][0]][a:b] for a, b in places[p][1][start:end]] for p, start, end in group]
        for (p, start, end), states in zip(group, field.decode(words)):
            head = _OVERLAP if start else 0
            tail = head + _PIECE if start + head + _PIECE < len(found[p]) else end - start
            found[p][start + head:start + tail] = states[head:tail]
    return [states.tolist() for states in found]


def _neighbourhoods(text: str) -> Iterator[list[tuple[int, int]]]:
    """Words around digits and ``@``; nothing else can be personal data of these kinds."""
    start = end = -1
    for mark in _MARKED.finditer(text):
        if mark.start() > end:
            if end >= 0:
                yield [m.span() for m in _TOKEN.finditer(text, start, end)]
            start = max(end, mark.start() - _REACH, 0)
            start = max(end, text.rfind(" ", 0, start) + 1) if start else 0
        if mark.end() + _REACH > end:
            space = text.find(" ", mark.end() + _REACH)
            end = space if space >= 0 else len(text)
    if end >= 0:
        yield [m.span() for m in _TOKEN.finditer(text, start, end)]


def field_spans(field: ShapeField, texts: list[str]) -> list[list[Span]]:
    """Valid spans the field finds in each text."""
    places = [(i, tokens) for i, text in enumerate(texts) for tokens in _neighbourhoods(text) if tokens]
    tagged = _tagged(field, texts, places)
    found: list[list[Span]] = [[] for _ in texts]
    for (i, tokens), states in zip(places, tagged):
        t = 0
        while t < len(states):
            first, state = t, states[t]
            t += 1
            if state:
                kind = (state - 1) // 2
                while t < len(states) and states[t] == 2 + 2 * kind:
                    t += 1
                start, end = tokens[first][0], tokens[t - 1][1]
                end -= len(texts[i][start:end]) - len(texts[i][start:end].rstrip(".:)-"))
                if _whole(KINDS[kind], texts[i][start:end]):
                    found[i].append((KINDS[kind], start, end))
    return found


def _whole(kind: str, value: str) -> bool:
    """Whether a value the field found can be of its kind, however it is written."""
    if kind == "email":
        return bool(_EMAIL.fullmatch(value))
    numbers = re.findall("[0-9]+", value)
    if re.search(r"[^\W\d_]|@", value) or not numbers:
        return False
    if kind == "ip":
        return len(numbers) == 4 and all(len(n.lstrip("0")) <= 3 and int(n) <= 255 for n in numbers)
    return is_valid(kind, "".join(numbers))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def find_personal_data(docs: DataFrame, text_col: str = "text", labelled: str = LABELLED) -> DataFrame:
    """``docs`` with ``n_email, n_ip, n_card, n_phone, base, spans``, replacing columns so named.

    ``base`` lists the pattern matches as ``kind:start:end`` in code points, and the numbers
    count them.  ``spans`` adds what only the field finds, such as two card numbers in a row or
    a phone number without a country code, where no match of the patterns lies.  A null text is an empty one.
    """
    field = ShapeField(labelled)

    @F.pandas_udf("base string, spans string, n_email long, n_ip long, n_card long, n_phone long")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts, rows = texts.tolist(), []
            for text, more in zip(texts, field_spans(field, texts)):
                base = pattern_spans(text)
                more = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in base)] if more else []
                kinds = [k for k, _, _ in base]
                rows.append((_joined(base), _joined(base + more), *map(kinds.count, KINDS)))
            yield pd.DataFrame(rows, columns=["base", "spans", *(f"n_{k}" for k in KINDS)])

    added = [f"n_{k}" for k in KINDS] + ["base", "spans"]
    found = docs.withColumn("__found", find(F.coalesce(F.col(text_col), F.lit(""))))
    kept = [c for c in docs.columns if c not in added]
    return found.select(*kept, *(F.col("__found")[c].alias(c) for c in added))
