"""Packing documents into training sequences: vector bin packing with the dot-product rule."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r"\s | \s")
_KNOWN_WORDS = 250_000
_TEXTS = 500
_POOL = 1024
_PIECES = pa.schema([
    ("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Tokens never span a single space and the word before it, so each new word is encoded once
    and looked up later.  Of the words known, the recent ones are kept.
    """

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.starts_word = np.zeros(max(ranks.values()) + 1, bool)
        self.starts_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encoded(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def _learn(self, words: set[str]) -> None:
        if len(self.recent) >= _KNOWN_WORDS:
            self.recent, self.older = {}, self.recent
        words = words.difference(self.recent)
        known = {w for w in words if w in self.older} if self.older else set()
        self.recent.update((w, self.older[w]) for w in known)
        if new := [w for w in words if w not in known]:
            ids = self._ids(" " + " ".join(new))
            cuts = [4 * c for c in np.flatnonzero(self.starts_word[ids]).tolist()] + [4 * len(ids)]
            ids = ids.tobytes()
            self.recent.update(zip(new, (ids[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))

    def texts(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; one in which white space adjoins a space is encoded as it is."""
        split = [None if _SPACES.search(t) or t.endswith(" ") else t.split(" ") for t in texts]
        heads = [w and w.pop(0) for w in split]
        self._learn(set().union(*filter(None, split)))
        get = self.recent.__getitem__
        return [self.encoded(t) if w is None else self.encoded(h) + b"".join(map(get, w)) for t, h, w in zip(texts, heads, split)]


@lru_cache(maxsize=1)
def word_ids(ranks_path: str) -> WordIds:
    return WordIds(ranks_path)


class Packer:
    """Sequences of one task.  A segment is ``(id, start, ids, doc_tokens)``.

    Limits are tokens, segments and loss-bearing tokens of a sequence.  ``unscored`` tokens at
    the head of a document (an instruction, say) bear no loss.
    """

    def __init__(self, tokens: int, segments: int, loss: int, unscored: int, first_sequence: int) -> None:
        self.limits = np.array([tokens, segments, loss], float)
        self.tokens, self.unscored, self.next = tokens, unscored, first_sequence
        self.pool: list[tuple] = []
        self.need = np.empty((0, 3))
        self.rows: list[tuple] = []

    def _needs(self, segment: tuple) -> tuple[int, int, int]:
        _, start, ids, _ = segment
        n = len(ids) // 4
        return n, 1, n - min(n, max(0, self.unscored - start))

    def _cut(self, segment: tuple, tokens: int) -> tuple[tuple, tuple]:
        id_, start, ids, whole = segment
        return (id_, start, ids[:4 * tokens], whole), (id_, start + tokens, ids[4 * tokens:], whole)

    def _longest_part(self, segment: tuple, room: np.ndarray) -> int:
        """Most tokens of the segment's head that fit in ``room``."""
        free = max(0, self.unscored - segment[1])
        return int(min(len(segment[2]) // 4, room[0], free + room[2])) if room[1] >= 1 else 0

    def _emit(self, segments: list[tuple]) -> None:
        offset = 0
        for id_, start, ids, whole in segments:
            self.rows.append((id_, start, len(ids) // 4, ids, whole, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def add(self, id_: int | None, ids: bytes) -> None:
        rest = (id_, 0, ids, len(ids) // 4)
        while (n := self._longest_part(rest, self.limits)) == self.tokens:
            full, rest = self._cut(rest, n)
            self._emit([full])
        if rest[2]:
            self.pool.append(rest)
        if len(self.pool) >= 2 * _POOL:
            self.pack(keep=_POOL)

    def pack(self, keep: int = 0) -> None:
        """Fill sequences until ``keep`` segments, or less than a sequence, are left."""
        need = np.array([self._needs(s) for s in self.pool], float).reshape(-1, 3)
        shares, alive = need / self.limits, np.ones(len(self.pool), bool)
        left, tokens = len(self.pool), need[:, 0].sum()
        while left > keep and tokens >= self.tokens:
            room, chosen = self.limits.copy(), []
            while room[0] > 0 and room[1] > 0:
                fits = alive & (need <= room).all(axis=1)
                if fits.any():
                    best = int(np.argmax(np.where(fits, shares @ (room / self.limits), -1)))
                    part, alive[best] = self.pool[best], False
                    left -= 1
                else:
                    best = int(np.argmax(alive))
                    n = self._longest_part(self.pool[best], room) if alive.any() else 0
                    if n == 0:
                        break
                    part, self.pool[best] = self._cut(self.pool[best], n)
                    room -= self._needs(part)
                    need[best] = self._needs(self.pool[best])
                    shares[best] = need[best] / self.limits
                    tokens -= n
                    chosen.append(part)
                    continue
                room -= need[best]
                tokens -= need[best, 0]
                chosen.append(part)
            self._emit(chosen)
        self.pool = [s for s, a in zip(self.pool, alive) if a]

    def finish(self) -> None:
        """Pack all; the last tokens form sequences whose lengths are powers of two."""
        self.pack()
        while self.pool:
            size = 1 << (sum(len(s[2]) // 4 for s in self.pool).bit_length() - 1)
            room, chosen = np.minimum(self.limits, [size, self.limits[1], self.limits[2]]), []
            while self.pool and (n := self._longest_part(self.pool[0], room)):
                part, rest = self._cut(self.pool[0], n)
                room = room - self._needs(part)
                chosen.append(part)
                self.pool = ([rest] if rest[2] else []) + self.pool[1:]
            self._emit(chosen)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(_PIECES)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECES.types)], schema=_PIECES)


def _packed(
    batches: Iterator[pa.RecordBatch], ranks_path: str, end_id: int, tokens: int, segments: int, loss: int, unscored: int
) -> Iterator[pa.RecordBatch]:
    known, end = word_ids(ranks_path), np.array([end_id], "<u4").tobytes()
    packer, size = Packer(tokens, segments, loss, unscored, TaskContext.get().partitionId() << 33), 0
    for batch in batches:
        for part in (batch.slice(i, _TEXTS) for i in range(0, len(batch), _TEXTS)):
            texts = [t or "" for t in part.column("text").to_pylist()]
            for id_, ids in zip(part.column("id").to_pylist(), known.texts(texts)):
                packer.add(id_, ids + end)
                size += len(ids)
            if size > 8 << 20:
                yield packer.take()
                size = 0
    packer.finish()
    yield packer.take()


def pack(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None, end_id: int = 1,
    tokens: int = 2048, segments: int = 2048, loss: int = 2048, unscored: int = 0,
) -> DataFrame:
    """One row per piece: ``<id_col>, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Each document is its text's tokens
    (none for null or empty texts) and ``end_id``, cut where a sequence ends.  Segments are placed
    by the largest dot product of what they need and what a sequence has left, in tokens,
    segments and loss-bearing tokens.  By default tokens alone bind; for instruction data, lower the
    others.  Every task packs its own rows, so nothing is shuffled;
    its last sequences are as long as powers of two.  Repeated rows are packed each.
    ``ranks_path`` defaults to the 50k byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    run = partial(_packed, ranks_path=ranks_path, end_id=end_id, tokens=tokens, segments=segments, loss=loss, unscored=unscored)
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
