"""Infilling examples against a plain version, and back to the text."""

from __future__ import annotations

import hashlib
import re

from tillroll.llm.fill_in_middle import fill_in_middle, restore_text


def _plain_version(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", text, None, None
    if draws[3] % 100 < 50:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_examples_equal_plain_version_and_restore(spark):
    # Texts made up for this test: line ends of all kinds, markers and parts of them, pattern signs.
    texts = [None, "", "\n", "one", "a\nb", "a\nb\n", "\n\n\nx\n\n", "a\r\nb c\x0bd\n" * 3, "has <M> inside\nb", "<\n<S\nP>\n<P", "$1\\1\n{2}\n(x\n",
             "\U0001f600é\nü\n\U0001f600" * 5, "line\n" * 60_000, "\n" * 50_000 + "end", "x" * 300_000 + "\ny"]
    rows = [(i, texts[i % len(texts)], "extra", 1.5) for i in range(10 * len(texts))]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, output string, n double")
    found = fill_in_middle(docs)
    found = found.withColumn("restored", restore_text(found.output, found.form)).collect()
    assert len(found) == len(rows) + 3
    for r in found:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == _plain_version(r.doc_id, rows[r.doc_id][1])
        assert r.restored == (rows[r.doc_id][1] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_share_of_rearranged_texts_and_empty_table(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'a\nb\nc' as text")
    forms = [r.form for r in fill_in_middle(docs, percent=30, suffix_first_percent=0).collect()]
    assert 500 < forms.count("psm") < 700 and "spm" not in forms
    assert fill_in_middle(docs.limit(0)).collect() == []
