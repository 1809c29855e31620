"""Dialogue repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tillroll.llm import dialogue_repair as repair


def _searched(codes: list[tuple[int, str]]) -> tuple[int, str]:
    """Cost and letters of the best repair, found by cheapest-first search over whole edit strings."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, i, roles = heapq.heappop(queue)
        shape = i, roles[-1:], roles == "s"
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if shape in seen:
            continue
        seen.add(shape)
        steps = [(3, "I", i, "u"), (3, "I", i, "a")]
        if i < len(codes):
            fault, own = codes[i]
            steps.append((4, "D", i + 1, ""))
            if fault not in (repair.BLANK, repair.DUPLICATE):
                extra = 3 * (fault == repair.TRUNCATED)
                steps += [(extra, "K", i + 1, own), (3 + extra, "R", i + 1, "u"), (3 + extra, "R", i + 1, "a")]
        for price, letter, to, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role) and (letter != "K" or role in "sua"):
                heapq.heappush(queue, (cost + price, letters + letter, to, roles + role))
    raise AssertionError("every dialogue can be repaired")


def test_edits_are_cheapest_and_least():
    rnd = random.Random(1)
    for _ in range(3000):
        turns = [(rnd.choice([0, 0, 0, 1, 2, 3]), rnd.choice("suuaax")) for _ in range(rnd.randrange(9))]
        codes = bytes(fault * 4 + max(" sua".find(own), 0) for fault, own in turns)
        edits = list(repair.cheapest_edits(codes))
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == _searched(turns), turns


def _faults(rows: list[tuple]) -> list[int]:
    seen, found = set(), []
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append(1 if not solid else 2 if (role, text) in seen else 3 if solid[-1] not in ".!?" else 0)
        seen.add((role, text))
    return found


@pytest.mark.parametrize("batch", [8 << 20, 150])
def test_report_and_repaired_turns(spark, batch, monkeypatch):
    monkeypatch.setattr(repair, "_BATCH", batch)
    # Chat turns made up for this test, damaged on purpose.
    rnd = random.Random(2)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Hi.", "Yes!", "No?", "cut off", "", " \n", None, "Hi. \t", "x ", "long " * 20_000 + "."]
    rows = [(c, rnd.choice([None, *range(8)]), rnd.choice(roles), rnd.choice(texts), 1) for c in range(150) for _ in range(rnd.randrange(1, 9))]
    rows += [(500, t, roles[t % 2], f"Turn {t}.", 1) for t in range(5000)] + [(None, 3, "user", "Alone.", 1), (None, 9, "user", "Alone.", 1)]
    turns = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, cost int")
    said = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        said[conv].append((turn, " " if role is None else role, " " if text is None else text))
    steps = defaultdict(list)
    for r in sorted(repair.repair_dialogues(turns).collect(), key=lambda r: r.step):
        steps[r.conv_id].append(r)
    found = repair.repair_report(turns).collect()
    assert len(found) == len(said) == len(steps)
    for r in found:
        given = sorted(said[r.conv_id], key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        faults, numbers = _faults(given), {t[0] for t in given if t[0] is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(given, given[1:])]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in (1, 2, 3))
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        if r.conv_id != 500:
            assert (r.cost, r.audit) == _searched([(f, t[1][:1] or "-") for f, t in zip(faults, given)])
        left = [s for s in steps[r.conv_id] if s.edit != "D"]
        assert "".join(s.edit for s in steps[r.conv_id]) == r.audit
        assert re.fullmatch("(s?(ua)+)?", "".join(s.role[0] for s in left))
        assert [(s.turn, s.text) for s in steps[r.conv_id] if s.edit != "I"] == [(t[0], t[2]) for t in given]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{s.role}:{s.text}" for s in left).encode()).hexdigest()


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_dialogues(empty).collect() == repair.repair_report(empty).collect() == []
