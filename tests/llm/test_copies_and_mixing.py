"""Exact copies, near copies, mixing and packing against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import exact_copies, mixing, packing, simhash

DOCS = "doc_id long, text string, source string, keep_id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with near and exact copies, odd white space, nulls and a repeated row."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    out = []
    for i in range(120):
        text = " ".join(rnd.choices(words, k=rnd.choice([1, 2, 5, 60, 300])))
        out.append((i * 3 + 1, text, f"s{i % 5}", "x"))
    for i in range(60):
        base = out[i % 7][1].split(" ")
        if i % 2:
            base[rnd.randrange(len(base))] = "other"
        out.append((1000 - i, " \t".join(base), "s0", "x"))
    out += [(5000, None, None, None), (5001, "", "", "x"), (5002, " \n ", "s1", "x"), (None, "w1", "s2", "x"), (7, "w1 w2", "s3", "x")]
    return out + [out[3], out[3], out[-1]]


def links(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_trie_matches_a_dictionary():
    rnd = random.Random(1)
    trie, plain = exact_copies.PatriciaTrie(), defaultdict(list)
    for i in range(3000):
        text = bytes(rnd.choices(b"ab", k=rnd.randrange(9)))
        owner = rnd.choice([None, rnd.randrange(50)])
        trie.insert(text, owner)
        plain[text].append(owner)
    found = {t: (o, at, n) for t, o, at, n in trie.drain()}
    least = {t: min((o for o in v if o is not None), default=None) for t, v in plain.items()}
    assert found == {t: (least[t], v.count(least[t]), len(v)) for t, v in plain.items()}


@pytest.mark.parametrize("limit", [exact_copies.TRIE_BYTES, 2000])
def test_exact_copies(spark, rows, limit):
    found = exact_copies.mark_copies(spark.createDataFrame(rows, DOCS), trie_bytes=limit).collect()
    plain = defaultdict(list)
    for r in rows:
        plain[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    least = {t: min(i for i in ids if i is not None) if any(i is not None for i in ids) else None for t, ids in plain.items()}
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    assert Counter((r.doc_id, r.text, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (i, t, least[norm(t)], len(plain[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest()) for i, t, *_ in rows
    )
    stays = Counter(r.text_sha256 for r in found if r.kept)
    assert set(stays.values()) == {1} and len(stays) == len(plain)


def plain_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [simhash.TILE_ROWS, 8])
def test_near_copies(spark, rows, tile, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    rows = [r for r in rows if r[0] is not None]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS), radius=12).collect()
    bits = {(i, plain_fingerprint(t)) for i, t, *_ in rows}
    assert {(r.doc_id, r.bits % 2**64) for r in found} == bits and len(found) == len(rows)
    near = [(a, b) for a, x in bits for b, y in bits if a < b and (x ^ y).bit_count() <= 12]
    root = links({i for i, _ in bits}, near)
    assert {(r.doc_id, r.component_id) for r in found} == set(root.items())


def test_mixing(spark, rows):
    docs = spark.createDataFrame([r for r in rows for _ in range(3)], DOCS)
    found = mixing.mix(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    sizes, taken, most, target = Counter(), Counter(), Counter(), {}
    for r in found:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r["size"] == n and 0 <= r.repeats <= 2
        sizes[r.source] += n
        taken[r.source] += n * r.repeats
        most[r.source] = max(most[r.source], n)
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    free, left = set(order), 1.5 * sum(sizes.values())
    while above := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}:
        free -= above
        left -= sum(2 * sizes[s] for s in above)
    for s in order:
        plain = left * weight[s] / sum(weight[x] for x in free) if s in free else 2 * sizes[s]
        assert target[s] == pytest.approx(plain) and abs(taken[s] - plain) <= most[s]


def test_short_texts_are_packed_tightly(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('the cat ', cast(1 + id % 5 as int)) as text").repartition(2)
    used = packing.pack(docs).groupBy("sequence_id").agg({"length": "sum"}).collect()
    padding = [0 if n & (n - 1) == 0 else 2048 - n for _, n in used]
    assert sum(padding) < 0.05 * sum(n for _, n in used)


def test_packing(spark, rows):
    from tokenizers import Tokenizer

    rows = [r for r in {r[0]: r for r in rows}.values()]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for limits in ({}, {"tokens": 256, "segments": 3, "loss": 200, "unscored": 4}):
        found = packing.pack(spark.createDataFrame(rows, DOCS).repartition(3), **limits).collect()
        size, loss = limits.get("tokens", 2048), limits.get("loss", 2048)
        docs, sequences = defaultdict(list), defaultdict(list)
        for r in found:
            docs[r.doc_id].append(r)
            sequences[r.sequence_id].append(r)
        for id_, text, *_ in rows:
            want = b"".join(i.to_bytes(4, "little") for i in [*plain.encode(text or "", add_special_tokens=False).ids, 1])
            pieces = sorted(docs[id_], key=lambda r: r.start)
            assert b"".join(r.ids for r in pieces) == want and {r.doc_tokens for r in pieces} == {len(want) // 4}
        for pieces in sequences.values():
            pieces.sort(key=lambda r: r.offset)
            ends = [r.offset + r.length for r in pieces]
            assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] <= size
            scored = sum(r.length - max(0, min(r.length, limits.get("unscored", 0) - r.start)) for r in pieces)
            assert len(pieces) <= limits.get("segments", 64) and scored <= loss


def test_word_lookup_equals_whole_text():
    known = packing.word_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["", " a", "a  b", "It's  \n ok now ", "x\n\ny z'll 12,5", "a b\tc", "é ß\r\n", "b 's 'll", "a "]
    assert known.texts(texts) == [known.encoded(t) for t in texts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for run in (exact_copies.mark_copies, simhash.near_duplicates, mixing.mix, packing.pack):
        assert run(none).where(F.lit(True)).collect() == []
