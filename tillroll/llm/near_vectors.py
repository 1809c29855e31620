"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.hot_keys import with_totals
from tillroll.llm.staging import store

TILE_ROWS = 2048
_STRIP = 256


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def bucket_codes(x: np.ndarray, tables: int, hashes: int, probes: int, seed: int) -> np.ndarray:
    """``rows x tables x probes`` bucket numbers, the best first.

    A hash is the axis, with its sign, nearest to the rotated vector; a bucket joins
    ``hashes`` of them.  Further probes take the next nearest axes at the least loss.
    """
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    rnd, near, out = np.random.default_rng(seed), min(3, size), []
    steps = np.array(sorted(product(range(near), repeat=hashes), key=sum))
    for table in range(tables):
        codes, losses = np.full((len(x), len(steps)), table, np.int64), np.zeros((len(x), len(steps)))
        for h in range(hashes):
            y = x
            for _ in range(3):
                y = _hadamard(y * rnd.choice([-1.0, 1.0], size))
            axes = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :near]
            at = np.take_along_axis(y, axes, 1)
            codes = codes * 2 * size + (2 * axes + (at < 0))[:, steps[:, h]]
            losses += (np.abs(at[:, :1]) - np.abs(at))[:, steps[:, h]]
        best = np.argsort(losses, axis=1, kind="stable")[:, :probes]
        out.append(np.take_along_axis(codes, best, 1))
    return np.stack(out, 1)


def _unit(column: pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashed(batches: Iterator[pa.RecordBatch], **how: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column("vector")])
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            codes = bucket_codes(_unit(part.column("vector")), **how)
            made = pa.array(codes.reshape(len(part), -1).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("first"), made], ["first", "codes"])


def tile_links(x: np.ndarray, codes: np.ndarray, own: int, cells: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with cosine ``least`` or more whose first common bucket is ``own``.

    With two cells in the tile only pairs across them count.
    """
    table = int(np.argmax((codes[0] == own).any(axis=1)))
    across, left, right = cells.min() != cells.max(), [], []
    for i in range(0, len(x), _STRIP):
        near = np.triu(x[i:i + _STRIP] @ x[i:].T >= least, 1)
        if across:
            near &= cells[i:i + _STRIP, None] != cells[None, i:]
        a, b = (part + i for part in np.nonzero(near))
        for t in range(table + 1):
            before = codes[a, t][:, :, None] == codes[b, t][:, None, :]
            if t == table:
                before &= codes[a, t][:, :, None] < own
            new = ~before.any(axis=(1, 2))
            a, b = a[new], b[new]
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


_LINKS = pa.schema([("node", pa.int64()), ("near", pa.int64()), ("n", pa.int64())])


def _tile_result(rows: pa.Table, least: float, tables: int) -> pa.RecordBatch:
    """Per vector of a tile: copies linked to it, and one link that keeps the tile's groups whole."""
    ids, copies = rows["first"].to_numpy(), rows["copies"].to_numpy()
    codes = np.array(rows["codes"].to_pylist(), np.int64).reshape(len(ids), tables, -1)
    a, b = tile_links(_unit(rows["vector"]), codes, rows["code"][0].as_py(), rows["own"].to_numpy(), least)
    n, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    np.add.at(n, a, copies[b])
    np.add.at(n, b, copies[a])
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
    some = n > 0
    return pa.RecordBatch.from_arrays([pa.array(v[some]) for v in (ids, ids[label], n)], schema=_LINKS)


def _tile_links(batches: Iterator[pa.RecordBatch], least: float, tables: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)] if len(tiles) else [0]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column("tile")[0].as_py() != tiles[a]:
                if sum(map(len, held)) > 1:
                    yield _tile_result(pa.Table.from_batches(held), least, tables)
                held = []
            held.append(batch.slice(a, b - a))
    if sum(map(len, held)) > 1:
        yield _tile_result(pa.Table.from_batches(held), least, tables)


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    least: float = 0.98, tables: int = 5, hashes: int = 2, probes: int = 4, seed: int = 11,
) -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors of one label link at a cosine of ``least`` or more.  Candidates share a bucket and
    are verified in double precision.  ``component_id`` is the smallest identifier reachable.
    Equal vectors are hashed once and counted as often as they occur.  A bucket beyond
    ``TILE_ROWS`` is compared cell by cell in separate tasks.  A vector that is null, empty, all
    zero or holds a null or non-finite number links with nothing, nor does one without label or
    identifier.
    """
    x = F.col("vector")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    distinct = rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = store(distinct, "vectors")
    how = dict(tables=tables, hashes=hashes, probes=probes, seed=seed)
    # An identifier may stand for several vectors, so each hashed vector gets a key of its own.
    keyed = store(distinct.withColumn("first_id", F.col("first")).withColumn("first", F.monotonically_increasing_id()), "keyed-vectors")
    codes = store(keyed.select("first", "vector").mapInArrow(partial(_hashed, **how), "first long, codes array<long>"), "vector-codes")
    placed = codes.select("first", F.explode("codes").alias("code")).join(keyed.select("first", "label"), "first")
    # Only buckets where vectors meet go on, and only now do the vectors themselves join them.
    shared = placed.groupBy("label", "code").count().where("count > 1")
    placed = placed.join(shared, ["label", "code"]).withColumn("parts", F.ceil(F.col("count") / TILE_ROWS).cast("int"))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("first"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.xxhash64("label", "code", F.least("own", "other"), F.greatest("own", "other"))
    whole = keyed.select("first", "vector", "copies").join(codes, "first")
    tiles = placed.select(tile.alias("tile"), "first", "code", "own").join(whole, "first")
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    links = store(tiles.mapInArrow(partial(_tile_links, least=least, tables=tables), "node long, near long, n long"), "vector-links")
    roots = components(links.select("node", "near"))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    grouped = keyed.join(counts, keyed["first"] == counts.node, "left").drop("node").join(roots, F.col("first") == F.col("node"), "left")
    grouped = store(grouped.select("label", "vector", "copies", "first_id", "n", F.coalesce("root", "first").alias("root")), "vector-groups")
    found = with_totals(grouped, "root", F.min("first_id").alias("component_id")).select("label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    own = rows.withColumn("sound", sound).withColumnRenamed("vector", "own_vector").withColumnRenamed("label", "own_label")
    joined = own.join(found, own.sound & (own.own_label == found.label) & (own.own_vector == found.vector), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
