"""Connected components against a plain search, with nodes that hold most of the links."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import hot_keys
from tillroll.llm.components import components
from tillroll.llm.hot_keys import with_totals
from tillroll.llm.staging import short_lived_tables, store


def _roots(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        waiting = [start] if start not in roots else []
        while waiting:
            node = waiting.pop()
            if node not in roots:
                roots[node] = start
                waiting += near[node]
    return roots


@pytest.mark.parametrize("hot", [1, 20, 1000])
def test_components(spark, hot, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", hot)
    rnd = random.Random(hot)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(120)]
    links += [(500, i) for i in range(400, 480)] + [(600, i) for i in range(601, 680)] + [(i, i + 1) for i in range(700, 730)]
    links += [(1, 1), (None, 2), (3, None), links[0], links[0][::-1]]
    rnd.shuffle(links)
    found = components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == _roots(links)
    assert components(spark.createDataFrame([], "x long, y long")).collect() == []


@pytest.mark.parametrize("hot", [1, 3, 1000])
def test_totals_of_hot_and_other_keys(spark, hot, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", hot)
    rows = [("a", i) for i in range(50)] + [("b", 1), ("b", 1), ("c", None), (None, 5)]
    found = with_totals(spark.createDataFrame(rows, "key string, v long"), "key", F.max("v").alias("most")).collect()
    most = {"a": 49, "b": 1, "c": None}
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(repr((k, v, most[k])) for k, v in rows if k)


def test_superseded_tables_are_removed(spark):
    before = store(spark.range(3).toDF("x"), "kept")
    with short_lived_tables(spark) as drop_older:
        first = store(before, "first").inputFiles()[0]
        last = store(before.where("x > 0"), "last")
        drop_older()
        assert not os.path.exists(first.removeprefix("file://"))
    assert (before.count(), last.count()) == (3, 2)
