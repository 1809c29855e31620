"""Removing passages that repeat earlier text: Rabin-Karp hashes of every token window."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import shuffle_width, store

_BLOCK_WINDOWS = 1_000_000
_BUCKET_WINDOWS = 1_000_000
_KNOWN_WORDS = 200_000
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. size - 1`` modulo 2**64, by doubling."""
    out = np.ones(size, np.uint64)
    known = 1
    while known < size:
        more = min(known, size - known)
        out[known:known + more] = out[:more] * np.uint64(pow(base, known, 1 << 64))
        known += more
    return out


class _Words(dict):
    """128 random bits for every word, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = digest = xxhash.xxh3_128_digest(word)
        return digest


_words = _Words()


def window_hashes(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit and a 32-bit hash of each ``window`` consecutive words, from running sums.

    Both are polynomials over random bits of the words, each over bits and with a base of its own, so
    windows that agree in one by chance or by design still differ in the other.
    """
    n = max(0, len(words) - window + 1)
    bits = np.frombuffer(b"".join(map(_words.__getitem__, words)), np.uint64).reshape(-1, 2) if n else np.empty((0, 2), np.uint64)
    size, found = 1 << len(words).bit_length(), []
    for own, base in zip(bits.T, _BASES):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(own * _powers(base, size)[:len(words)]))) if n else own
        mixed = (sums[window:] - sums[:n]) * _powers(pow(base, -1, 1 << 64), size)[:n] if n else own
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(mixed ^ mixed >> np.uint64(32))
    return found[0], (found[1] >> np.uint64(32)).astype(np.uint32)


def _later(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether equal hashes have a smaller document, or a smaller start in the same one."""
    order = np.lexsort((starts, docs, checks, hashes))
    hashes, checks, docs, starts = hashes[order], checks[order], docs[order], starts[order]
    head = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])))[:len(hashes)]
    first = np.maximum.accumulate(np.where(head, np.arange(len(hashes)), 0))
    later = np.empty(len(hashes), bool)
    later[order] = (docs != docs[first]) | (starts != starts[first])
    return later


_FOUND = pa.schema([("bucket", pa.int64()), ("hashes", pa.binary()), ("checks", pa.binary()), ("places", pa.binary())])
_DEALT = pa.schema([("target", pa.int64()), ("places", pa.binary())])


def _squeezed(places: np.ndarray) -> bytes:
    """Columns ``doc, tag, start`` as differences, byte plane by byte plane, compressed."""
    steps = np.diff(places, axis=0, prepend=np.zeros((1, 3), np.int64))
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(steps.T).view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes())


def _places(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(squeezed), np.uint8).reshape(3, 8, -1)
    return np.cumsum(np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0].T, axis=0)


def _windows(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Per block of texts and bucket, its windows; repeats inside the block have ``bucket`` null.

    Only the first of equal windows in a block goes on, so a passage in a third of all
    documents reaches its bucket as one window per block.
    """
    for batch in batches:
        batch = batch.sort_by("doc")
        found, size = [], 0
        for doc, tag, text in zip(batch.column("doc").to_pylist(), batch.column("tag").to_pylist(), batch.column("text")):
            hashes, checks = window_hashes((text.as_py() or b"").split(), window)
            found.append((hashes, checks, doc, tag))
            size += len(hashes)
            if size > _BLOCK_WINDOWS:
                yield _block(found, buckets)
                found, size = [], 0
        if found:
            yield _block(found, buckets)


def _block(found: list[tuple[np.ndarray, np.ndarray, int, int]], buckets: int) -> pa.RecordBatch:
    sizes = np.array([len(f[0]) for f in found])
    hashes, checks = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    places = np.empty((len(hashes), 3), np.int64)
    places[:, :2] = np.repeat(np.array([f[2:] for f in found], np.int64), sizes, axis=0)
    places[:, 2] = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    later = _later(hashes, checks, places[:, 0], places[:, 2])
    out = [(None, b"", b"", _squeezed(places[later]))] if later.any() else []
    left = np.flatnonzero(~later)
    bucket = (hashes[left] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    left, bucket = left[order], bucket[order]
    for a, b in _runs(bucket):
        out.append((int(bucket[a]), hashes[left[a:b]].tobytes(), checks[left[a:b]].tobytes(), _squeezed(places[left[a:b]])))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(_FOUND.types)], schema=_FOUND)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values, or of equal rows."""
    if not len(values):
        return []
    new = values[1:] != values[:-1]
    cuts = [0, *(np.flatnonzero(new.any(axis=1) if new.ndim > 1 else new) + 1).tolist(), len(values)]
    return list(zip(cuts, cuts[1:]))


def _dealt(places: np.ndarray, targets: int) -> pa.RecordBatch:
    """Places by the group of documents they lie in, one row per group."""
    target = ((places[:, 0].astype(np.uint64) * np.uint64(_BASES[0]) >> np.uint64(20)) % np.uint64(targets)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    places, target = places[order], target[order]
    rows = [(int(target[a]), _squeezed(places[a:b])) for a, b in _runs(target)]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(_DEALT.types)], schema=_DEALT)


def _repeated(batches: Iterator[pa.RecordBatch], targets: int) -> Iterator[pa.RecordBatch]:
    """Windows that start earlier elsewhere.  Rows come sorted by bucket."""
    held: list[tuple[np.ndarray, ...]] = []
    bucket = None

    def settle() -> Iterator[pa.RecordBatch]:
        if held:
            hashes, checks, places = (np.concatenate(c) for c in zip(*held))
            held.clear()
            yield _dealt(places[_later(hashes, checks, places[:, 0], places[:, 2])], targets)

    for batch in batches:
        for own, hashes, checks, places in zip(*(batch.column(n) for n in _FOUND.names)):
            own, places = own.as_py(), _places(places.as_py())
            if own is None:
                yield _dealt(places, targets)
                continue
            if own != bucket:
                yield from settle()
                bucket = own
            held.append((np.frombuffer(hashes.as_py(), np.uint64), np.frombuffer(checks.as_py(), np.uint32), places))
    yield from settle()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with repeats.  Rows come sorted by target."""
    held: list[np.ndarray] = []
    target = None

    def settle() -> Iterator[pa.RecordBatch]:
        if held:
            places = np.concatenate(held)
            held.clear()
            places = places[np.lexsort((places[:, 1], places[:, 0]))]
            runs = _runs(places[:, :2])
            keys = [pa.array([places[a, k] for a, _ in runs], pa.int64()) for k in (0, 1)]
            starts = pa.array([np.unique(places[a:b, 2]).astype("i4").tobytes() for a, b in runs], pa.binary())
            yield pa.RecordBatch.from_arrays([*keys, starts], ["doc", "tag", "starts"])

    for batch in batches:
        for own, places in zip(batch.column("target").to_pylist(), batch.column("places")):
            if own != target:
                yield from settle()
                target = own
            held.append(_places(places.as_py()))
    yield from settle()


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, starts in zip(batch.column("text"), batch.column("starts")):
            words = (text.as_py() or b"").split()
            starts = starts.as_py()
            gone = np.zeros(len(words) + 1, np.int64)
            if starts:
                starts = np.frombuffer(starts, "i4")
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
            gone = np.cumsum(gone)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
            out.append((len(words), int(gone.sum()), edges.reshape(-1, 2).tolist(), kept))
        columns = list(zip(*out)) if out else [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
        made = [pa.array(c, t) for c, t in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *made], ["id", "n_words", "n_removed", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """``<id_col>, n_words, n_removed, removed, kept`` for every row of ``docs``.

    A word goes if a window of ``window`` words covering it also starts earlier: in a document
    with a smaller identifier, or further up in the same one.  ``removed`` lists the maximal
    intervals of word positions, end exclusive; ``kept`` is the rest, joined by single spaces.
    Words are parted by ASCII white space.  Null texts have no words, null identifiers come
    last, and rows alike in identifier and text are one document, so neither repeats the
    other.  Equal windows are told by 96 bits of two hashes.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    shared = not docs.groupBy(doc).count().where("count > 1").isEmpty()
    tag = F.xxhash64(text) if shared else F.lit(0).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), doc.alias("doc"), tag.alias("tag"), text.cast("binary").alias("text"))
    letters = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = max(2 * shuffle_width(spark), letters // 5 // _BUCKET_WINDOWS)
    found = rows.select("doc", "tag", "text").mapInArrow(
        partial(_windows, window=window, buckets=buckets), "bucket long, hashes binary, checks binary, places binary"
    )
    dealt = found.repartition(F.coalesce("bucket", F.xxhash64("places"))).sortWithinPartitions("bucket")
    repeated = dealt.mapInArrow(partial(_repeated, targets=buckets), "target long, places binary")
    by_target = repeated.repartition("target").sortWithinPartitions("target")
    starts = store(by_target.mapInArrow(_gathered, "doc long, tag long, starts binary"), "repeats")
    joined = rows.join(starts, ["doc", "tag"], "left").select("id", "text", "starts")
    schema = "id long, n_words long, n_removed long, removed array<array<long>>, kept binary"
    kept = joined.mapInArrow(partial(_kept, window=window), schema)
    return kept.withColumn("kept", F.col("kept").cast("string")).withColumnRenamed("id", id_col)
