"""Near duplicates by 64-bit similarity fingerprints of word shingles, compared in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.hot_keys import with_totals
from tillroll.llm.staging import store

HASH_SEED = 42
TILE_ROWS = 2048
_CHUNK = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is set when over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for i in range(0, n, _CHUNK):
        hashed = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(first[i:i + _CHUNK], last[i:i + _CHUNK])])
        counts += np.unpackbits(np.frombuffer(hashed, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "bits"])


def spanning_links(bits: np.ndarray, radius: int, side: int = 512) -> list[tuple[int, int]]:
    """Index pairs that join all fingerprints of one tile linked within ``radius``.

    ``bits`` is sorted by population count, so a pair of sub-tiles whose counts differ by
    more than the radius is skipped.  A pair already joined through others isn't returned.
    """
    ones, label, pairs = np.bitwise_count(bits).astype(np.int16), np.arange(len(bits)), []
    for i in range(0, len(bits), side):
        for j in range(i, len(bits), side):
            if ones[j] - ones[min(i + side, len(bits)) - 1] > radius:
                break
            near = np.bitwise_count(bits[i:i + side, None] ^ bits[None, j:j + side]) <= radius
            near &= label[i:i + side, None] != label[None, j:j + side]
            for row in np.flatnonzero(near.any(axis=1)):
                a = i + row
                for b in j + np.flatnonzero(near[row]):
                    if label[a] != label[b]:
                        pairs.append((a, b))
                        label[label == label[b]] = label[a]
    return pairs


def _tile_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile; a tile may continue in the next batch."""
    tiles, bits = np.empty(0, np.int64), np.empty(0, np.int64)

    def links(upto: int) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(tiles[:upto])) + 1
        bounds = np.concatenate(([0], cuts, [upto])) if upto else np.zeros(1, np.int64)
        out = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a > 1:
                own = bits[a:b]
                out += [(own[x], own[y]) for x, y in spanning_links(own.view(np.uint64), radius)]
        return pa.RecordBatch.from_arrays([pa.array([int(r[k]) for r in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        tiles = np.concatenate([tiles, batch.column("tile").to_numpy()])
        bits = np.concatenate([bits, batch.column("bits").to_numpy()])
        done = int(np.searchsorted(tiles, tiles[-1])) if len(tiles) else 0
        yield links(done)
        tiles, bits = tiles[done:], bits[done:]
    yield links(len(tiles))


def _tiled(prints: DataFrame, radius: int) -> DataFrame:
    """``tile, bits``: all fingerprints that can lie within ``radius`` meet in some tile.

    With ``radius + 1`` blocks of bits, two such fingerprints agree on a whole block, so a
    tile holds those sharing one block.  A block value with more than ``TILE_ROWS`` is cut
    into cells by population count and hash, and every two cells whose counts differ by
    at most the radius form a tile of their own.
    """
    width = -(-64 // (radius + 1))
    blocks = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("bits", i * width).bitwiseAND((1 << width) - 1).alias("value"))
              for i in range(radius + 1)]
    rows = prints.select("bits", F.bit_count("bits").alias("ones"), F.explode(F.array(*blocks)).alias("key"))
    counts = rows.groupBy("key", "ones").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    cell = F.struct("ones", parts.alias("parts"))
    large = counts.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list(cell).alias("cells")).where(F.col("n") > TILE_ROWS)
    joined = rows.join(large.select("key", "cells"), "key", "left")
    near = F.filter("cells", lambda c: F.abs(c.ones - F.col("ones")) <= radius)
    cells = F.flatten(F.transform(near, lambda c: F.transform(F.sequence(F.lit(1), c.parts), lambda s: c.ones * 1_000_000 + s)))
    own = F.element_at(F.filter("cells", lambda c: c.ones == F.col("ones")), 1).parts
    own = F.col("ones") * 1_000_000 + 1 + F.pmod(F.xxhash64("bits"), own).cast("int")
    meets = F.when(F.col("cells").isNull(), F.array(F.lit(0))).otherwise(cells)
    return joined.select("key", "bits", "ones", F.coalesce(own, F.lit(0)).alias("own"), F.explode(meets).alias("other")).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "bits", "ones"
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``<id_col>, bits, component_id`` for every row of ``docs``.

    Words are parted by ASCII white space and A-Z count as a-z.  A text shorter than a
    shingle is one shingle; an empty or null text has the fingerprint zero and is linked
    like any other.  ``component_id`` is the smallest identifier reachable over links of at
    most ``radius`` differing bits, null only if no row of the component has one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    prints = store(rows.mapInArrow(partial(_fingerprints, shingle=shingle), "id long, bits long"), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("id").alias("first"))
    tiles = _tiled(distinct.select("bits"), radius).repartition("tile").sortWithinPartitions("tile", "ones")
    roots = components(tiles.select("tile", "bits").mapInArrow(partial(_tile_links, radius=radius), "a long, b long"))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    rooted = store(rooted, "rooted")
    owners = with_totals(rooted, "root", F.min("first").alias("component_id")).select("bits", "component_id")
    return prints.join(owners, "bits").select(F.col("id").alias(id_col), "bits", "component_id")
