"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import with_totals
from tillroll.llm.staging import store


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = with_totals(both, "a", F.min("b").alias("m")).where("b > a")
    return near.select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    near = with_totals(links, "a", F.min("b").alias("m"))
    moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of whole numbers).

    ``root`` is the smallest node reachable.  Links to itself, repeats and nulls count as
    none.  Each pass is stored, so only a count and a checksum reach the driver.  A node may have
    any number of links; its rows don't meet in one task.
    """
    x, y = (F.col(c).cast("long") for c in links.columns[:2])
    links = store(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = store(_small_star(store(_large_star(links), "stars")), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
