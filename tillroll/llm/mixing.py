"""Mixing sources to target weights by capped water-filling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import shuffle_width, store

# Seeded samples tried for each source.
_DRAWS = 32


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _ranked(df: DataFrame, order: Column, name: str) -> DataFrame:
    """``df`` with ``__rank``, each row's place from 0 in ``order``.  Rows are sorted over the
    cluster by range, so only a count per range is numbered in one task."""
    ordered = df.repartitionByRange(shuffle_width(df.sparkSession), order).sortWithinPartitions(order)
    ordered = store(ordered.withColumn("__at", F.monotonically_increasing_id()), name)
    keyed = ordered.withColumn("__range", F.shiftright("__at", 33))
    counts = keyed.groupBy("__range").agg(F.count("*").alias("__n"), F.min("__at").alias("__first"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    rank = F.col("__before") + F.col("__at") - F.col("__first")
    return keyed.join(offsets, "__range").withColumn("__rank", rank).drop("__range", "__at", "__first", "__before")


def source_targets(
    sized: DataFrame, source_col: str, size_col: str, weights: tuple[float, ...], share: float, max_epochs: float
) -> DataFrame:
    """One row per source with ``source_size`` and ``target``.

    The sources share ``share`` times the whole size by weight.  One whose part exceeds
    ``max_epochs`` times its size is clamped there, and the rest is shared anew by weight
    until no source is above.  The driver sees only the sums of each round.
    """
    totals = sized.groupBy(source_col).agg(F.sum(size_col).cast("long").alias("source_size"))
    ranked = _ranked(totals, F.col(source_col).asc_nulls_last(), "sources")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("__rank") % len(weights) + 1).cast("int"))
    sources = store(ranked.withColumn("__weight", weight).drop("__rank"), "source-weights")
    most = F.col("source_size") * max_epochs
    whole, free = sources.agg(F.sum("source_size"), F.sum("__weight")).first()
    level, clamped = (whole or 0) * share / (free or 1), 0
    while True:
        above = F.col("__weight") * level > most
        n, fixed, free = sources.agg(
            F.count_if(above), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("__weight")))
        ).first()
        if n == clamped or not free:
            break
        level, clamped = (whole * share - (fixed or 0)) / free, n
    return sources.select(source_col, "source_size", F.least(F.col("__weight") * level, most).alias("target"))


def _drawn(draw: Column) -> Column:
    """1 for the rows that sample number ``draw`` takes at rate ``__epochs % 1``, by their hash ``__row``."""
    place = F.pmod(F.xxhash64(draw, "__row"), F.lit(1 << 40)) / (1 << 40)
    return (place < F.col("__epochs") % 1).cast("int")


def _nearest_draws(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``__draw``, the one of ``_DRAWS`` samples that comes nearest the target."""
    rows = sizes.join(sources.select(F.col("__source").alias("__of"), "target", "__epochs"), F.col("__source").eqNullSafe(F.col("__of")))
    taken = [F.sum(F.col("size") * (F.floor("__epochs") + _drawn(F.lit(i)))) for i in range(_DRAWS)]
    sums = rows.groupBy("__of").agg(F.first("target").alias("__target"), *(t.alias(f"t{i}") for i, t in enumerate(taken)))
    off = F.array(*(F.struct(F.abs(F.col(f"t{i}") - F.col("__target")).alias("off"), F.lit(i).alias("draw")) for i in range(_DRAWS)))
    draws = sums.select("__of", F.array_min(off).draw.alias("__draw"))
    return sources.join(draws, F.col("__source").eqNullSafe(F.col("__of"))).drop("__of")


def mix(
    docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", size_col: str | None = None,
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size, source_size, target, repeats`` for every row.

    A source's documents are repeated ``target / source_size`` times: all of them the whole
    part, and a seeded sample the fraction.  Of several samples, drawn by hashed identifier, each
    source takes the one whose words come nearest its target.  Only sizes and hashes are gathered
    for this; the documents themselves are read again and stay in their partitions.
    Sizes are words of ``text_col``, or ``size_col`` if given.  Null sources form one source, last in order; null or empty texts have
    size zero.  Rows that agree in source, size and identifier are repeated alike.
    Columns of ``docs`` named like an added one are replaced.
    """
    added = ("size", "source_size", "target", "repeats")
    rows = docs.drop(*(c for c in added if c not in (source_col, text_col, id_col, size_col)))
    sized = rows.withColumn("size", F.coalesce(size_col, F.lit(0)).cast("long") if size_col else word_count(F.col(text_col)))
    sized = sized.withColumn("__row", F.xxhash64(F.lit(seed), id_col, "size"))
    sizes = store(sized.select(F.col(source_col).alias("__source"), "size", "__row"), "mix-sizes")
    epochs = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_epochs)))).otherwise(1.0)
    sources = source_targets(sizes, "__source", "size", weights, share, max_epochs).withColumn("__epochs", epochs)
    sources = store(_nearest_draws(sizes, sources), "mixed-sources")
    mixed = sized.join(sources, sized[source_col].eqNullSafe(sources["__source"]))
    repeats = F.floor("__epochs") + _drawn(F.col("__draw"))
    return mixed.withColumn("repeats", repeats.cast("int")).select(*rows.columns, *added)
