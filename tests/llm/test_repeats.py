"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tillroll.llm import repeats
from tillroll.llm.repeats import remove_repeats


def plain(rows, window):
    """Rows are ``(identifier, text)``; null identifiers come last."""
    first, words = {}, {r: (r[1] or "").encode().split() for r in rows}
    rank = lambda i: (i is None, i or 0)
    for r, w in words.items():
        for s in range(len(w) - window + 1):
            key = tuple(w[s:s + window])
            first[key] = min(first.get(key, ((True, 0), 10**9)), (rank(r[0]), s))
    out = []
    for r in rows:
        w, gone = words[r], set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < (rank(r[0]), s):
                gone |= set(range(s, s + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        out.append((r[0], len(w), len(gone), kept))
    return Counter(out)


def test_repeated_passages(spark):
    rnd = random.Random(2)
    words = [f"é{i}" for i in range(40)]
    passages = [" ".join(rnd.choices(words, k=k)) for k in (5, 9, 30)]
    rows = [(i * 7 % 83, "\n".join(rnd.choices(passages + [" ".join(rnd.choices(words, k=12))], k=rnd.randrange(6)))) for i in range(83)]
    rows += [(None, passages[2]), (90, None), (91, ""), rows[4], (1, " ".join(["a"] * 50)), (92, " ".join(["a"] * 7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for window in (5, 8):
        found = remove_repeats(docs, window=window).collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == plain(rows, window)
        assert all(r.n_removed == sum(b - a for a, b in r.removed) for r in found)
    assert remove_repeats(docs.limit(0)).collect() == []


def test_windows_that_agree_in_one_hash_are_not_repeats():
    # Two windows of equal 64-bit hash in one bucket, and then a true repeat of the first.
    hashes, checks = np.array([7, 7, 7], np.uint64), np.array([1, 2, 1], np.uint32)
    assert repeats._later(hashes, checks, np.array([1, 2, 3]), np.array([0, 0, 0])).tolist() == [False, False, True]


def test_words_built_to_collide_stay(spark):
    # Thue-Morse words and their complements have equal polynomial hashes modulo 2**64, whatever the base.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1 << 12))
    rest = " ".join(f"w{i}" for i in range(19))
    rows = [(1, f"{word} {rest}"), (2, f"{word.translate(str.maketrans('ab', 'ba'))} {rest}"), (3, f"{word} {rest}")]
    # The same for the order of words in a window.
    rows += [(10 + k, " ".join("xy"[(bin(i).count("1") + k) % 2] for i in range(16))) for k in (0, 1)]
    found = {r.doc_id: r.n_removed for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=16).collect()}
    assert found == {1: 0, 2: 19, 3: 20, 10: 0, 11: 0}
