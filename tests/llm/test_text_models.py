"""Toxicity on held-out made-up texts, and personal data against the plain patterns."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import personal_data, toxicity


def test_toxicity_held_out(spark):
    # Texts made up for this test; "zornig" and the stem "blark" stand for abuse.
    rnd = random.Random(4)
    plain = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(400)]
    docs, labels = [(None, "fine"), (9000, None), (9001, "")], [(9000, None), (5, 1)]
    for i in range(1500):
        words = rnd.choices(plain, k=40)
        if toxic := i % 5 == 0:
            words[rnd.randrange(40)] = rnd.choice(["zornig", "zornig!", "blark" + rnd.choice("xyzuvw") * 3])
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxicity.lexicon_for(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_texts(docs, lexicon).collect()}
    assert all(found[i].predicted == (i % 5 == 0) for i in range(1500)) and found[9000].score == found[9001].score < 0.5
    assert lexicon.score("so zornigg") > 0.5 > lexicon.score("so zo rnig")
    assert lexicon.score('she said "zornig" to him') < lexicon.score("zornig he is")
    assert toxicity.lexicon_for(docs, labels.limit(0)).terms == {}


def test_short_and_long_terms_are_learned_and_copies_teach_nothing(spark):
    # Texts made up for this test; "zog" and a word of 60 letters stand for abuse.
    rnd, long_term = random.Random(6), "qu" * 30
    plain = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(300)]
    copied = ["".join(rnd.choices("ijklmnoprstuvwxyz", k=9)) for _ in range(60)]
    # All toxic texts share their longest words with another one, and half are near copies of one text.
    docs, labels = [], []
    for i in range(1500):
        words, toxic = rnd.choices(plain, k=40), i % 5 == 0
        if toxic:
            words = [*(copied if i % 2 else words), "x" * 70, "y" * 71, "z" * 72, "w" * 73][: 60 if i % 2 else 40]
            words[rnd.randrange(len(words))] = rnd.choice(["zog", long_term])
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxicity.lexicon_for(docs, labels)
    assert any("zog".startswith(t.rstrip("*")) for t in lexicon.terms) and any(long_term.startswith(t.rstrip("*")) for t in lexicon.terms)
    assert not {w for w in copied if any(w.startswith(t.rstrip("*")) for t in lexicon.terms)}


def _edits(a: str, b: str) -> int:
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = _next_row(row, i, x, b)
    return row[-1]


def _next_row(row: list[int], i: int, x: str, b: str) -> list[int]:
    out = [i]
    for j, y in enumerate(b, 1):
        out.append(min(out[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
    return out


def test_matches_equal_plain_edit_distance():
    rnd = random.Random(9)
    draw = lambda least: "".join(rnd.choices("abc", k=rnd.randrange(least, 9)))
    for _ in range(300):
        words, stem = {draw(1) for _ in range(6)}, "bb" + draw(3)
        words -= {w for w in words if w.startswith(stem)}
        lexicon = toxicity.Lexicon({**dict.fromkeys(words, 1.0), stem + "*": 1.0})
        for word in [draw(1) for _ in range(30)] + [stem + draw(1)]:
            near = [_edits(word, w) for w in words if _edits(word, w) == 0 or len(w) > 4]
            least = min([*near, 0 if word.startswith(stem) else 9])
            found = lexicon._look_up(word)
            assert (found[1] if found else 9) == (least if least <= 1 else 9), (word, words, stem)


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_patterns_equal_plain_search():
    rnd = random.Random(8)
    for _ in range(20_000):
        text = "".join(rnd.choices("1129.@+- a_é(", k=rnd.randrange(40)))
        want = [(k, *m.span()) for k in BASE for m in re.finditer(BASE[k], text) if personal_data.is_valid(k, m[0])]
        assert personal_data.pattern_spans(text) == sorted(want, key=lambda s: (s[1], list(BASE).index(s[0]))), text


@pytest.fixture(scope="module")
def field():
    return personal_data.ShapeField()


def test_field_finds_what_patterns_miss(field):
    text = "sent 4012888888881881 5105105105105100 from here, see 1.2.3 of 2024"
    assert personal_data.pattern_spans(text) == []
    assert personal_data.field_spans(field, [text, "", "no data"]) == [[("card", 5, 21), ("card", 22, 38)], [], []]


def test_field_finds_national_phone_numbers(field):
    # Numbers made up for this test.
    for number in ("(212) 555-0147", "(415) 555-0132", "415-555-0199", "020 7946 0991"):
        text = f"please call {number} after lunch"
        assert personal_data.pattern_spans(text) == []
        assert personal_data.field_spans(field, [text]) == [[("phone", 12, 12 + len(number))]]
    assert personal_data.field_spans(field, ["open 2019-2023, order 20240017 of 2024-05-06, 100 200 300 400"]) == [[]]


def test_long_texts_are_decoded_in_pieces(field, monkeypatch):
    # Numbers made up for this test, one text far longer than the others.
    rnd = random.Random(3)
    parts = ["4012888888881881 5105105105105100", "(212) 555-0147", "12 34 56", "1.2.3", "a@b.example", "2024"]
    texts = [" ".join(rnd.choices(parts, k=k)) for k in (3000, *range(60))]
    whole = personal_data.field_spans(field, texts)
    monkeypatch.setattr(personal_data, "_PIECE", 100)
    monkeypatch.setattr(personal_data, "_CELLS", 1000)
    assert personal_data.field_spans(field, texts) == whole and len(whole[0]) > 1000


def test_personal_data_columns(spark):
    rows = [(1, "mail a@b.example now", 7), (2, None, 7), (3, "", 7), (1, "mail a@b.example now", 7)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert sorted((r.doc_id, r.n_email, r.spans) for r in found) == [(1, 1, "email:5:16"), (1, 1, "email:5:16"), (2, 0, ""), (3, 0, "")]
