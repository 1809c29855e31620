"""Exact duplicates: compressed radix tries own the texts of each length-and-hash partition."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import store

TRIE_BYTES = 32 << 20


def normalised(text: Column) -> Column:
    """Null as empty, and each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class _Node:
    __slots__ = ("children", "owner", "at_owner", "copies")

    def __init__(self) -> None:
        self.children: dict[int, tuple[bytes, _Node]] = {}
        self.owner: int | None = None
        self.at_owner = 0
        self.copies = 0


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


class PatriciaTrie:
    """Byte strings with the smallest identifier, its row count and the number of copies."""

    def __init__(self) -> None:
        self.root = _Node()
        self.size: dict[int, int] = {}

    def insert(self, text: bytes, owner: int | None, at_owner: int = 1, copies: int = 1) -> None:
        node, left = self.root, text
        while left:
            label, child = node.children.get(left[0], (b"", None))
            if child is None:
                child = _Node()
                node.children[left[0]] = (left, child)
                self.size[text[0]] = self.size.get(text[0], 0) + len(left) + 200
                left = b""
            elif left.startswith(label):
                left = left[len(label):]
            else:
                n = _shared(left, label)
                fork = _Node()
                fork.children[label[n]] = (label[n:], child)
                node.children[left[0]] = (left[:n], fork)
                child, left = fork, left[n:]
            node = child
        if node.copies == 0 or (owner is not None and (node.owner is None or owner < node.owner)):
            node.owner, node.at_owner = owner, at_owner
        elif owner == node.owner:
            node.at_owner += at_owner
        node.copies += copies

    def cut(self, first: int) -> Iterator[tuple[bytes, int | None, int, int]]:
        """Take the subtree below ``first`` out and yield its strings."""
        label, node = self.root.children.pop(first)
        self.size.pop(first)
        yield from _strings(label, node)

    def drain(self) -> Iterator[tuple[bytes, int | None, int, int]]:
        yield from _strings(b"", self.root)
        self.__init__()


def _strings(prefix: bytes, node: _Node) -> Iterator[tuple[bytes, int | None, int, int]]:
    stack = [(prefix, node)]
    while stack:
        text, node = stack.pop()
        if node.copies:
            yield text, node.owner, node.at_owner, node.copies
        stack.extend((text + label, child) for label, child in node.children.values())


_OWNED = pa.schema([("text", pa.binary()), ("keep_id", pa.int64()), ("at_keep", pa.int64()), ("copies", pa.int64())])


def _combine(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()

    def emit(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in found:
            rows.append(row)
            size += len(row[0])
            if size > limit // 4 or len(rows) == 10_000:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    for batch in batches:
        columns = [batch.column(n) for n in ("keep_id", "at_keep", "copies")]
        for text, *values in zip(batch.column("text"), *(c.to_pylist() for c in columns)):
            trie.insert(text.as_py(), *values)
            if sum(trie.size.values()) > limit:
                while sum(trie.size.values()) > limit // 2:
                    yield from emit(trie.cut(max(trie.size, key=trie.size.get)))
    yield from emit(trie.drain())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _OWNED.types)], schema=_OWNED)


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256, keep_id, at_keep, copies``.

    Copies that meet in one input task are merged there, so a text that fills a third of
    the table reaches its owner as a few rows.  A trie beyond ``trie_bytes`` hands its
    largest subtrees on; the closing aggregate joins parts of a text handed on twice.
    """
    combine = partial(_combine, limit=trie_bytes)
    schema = "text binary, keep_id long, at_keep long, copies long"
    one = F.lit(1).cast("long")
    rows = docs.select(
        normalised(F.col(text_col)).cast("binary").alias("text"), F.col(id_col).cast("long").alias("keep_id"),
        one.alias("at_keep"), one.alias("copies"),
    )
    local = rows.mapInArrow(combine, schema)
    owned = local.repartition(F.length("text"), F.xxhash64("text")).mapInArrow(combine, schema)
    parts = owned.groupBy(F.sha2("text", 256).alias("text_sha256"), F.col("keep_id").alias("id")).agg(
        F.sum("at_keep").alias("at_keep"), F.sum("copies").alias("copies")
    )
    return parts.groupBy("text_sha256").agg(
        F.min("id").alias("keep_id"),
        F.coalesce(F.min_by("at_keep", "id"), F.max("at_keep")).alias("at_keep"),
        F.sum("copies").alias("copies"),
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``docs`` with ``keep_id, group_size, kept, text_sha256`` for every row.

    Texts are equal when their normalised forms are; a null text is an empty one.  The row
    with the smallest identifier stays, null identifiers last.  Of several rows with that
    same identifier and text exactly one stays.  Columns of ``docs`` named like an added
    one are replaced.  An empty table gives an empty result.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    owners = store(text_owners(docs, id_col, text_col, trie_bytes), "text-owners")
    owners = owners.select("text_sha256", "keep_id", F.col("copies").alias("group_size"), F.col("at_keep").alias("__ties"))
    rows = docs.drop(*(c for c in added if c not in (id_col, text_col)))
    rows = rows.withColumn("text_sha256", F.sha2(normalised(F.col(text_col)).cast("binary"), 256))
    marked = rows.join(owners, "text_sha256").withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
    if not owners.where("__ties > 1").isEmpty():
        tied = F.col("kept") & (F.col("__ties") > 1)
        turn = F.row_number().over(Window.partitionBy("text_sha256").orderBy(F.xxhash64(*rows.columns)))
        marked = marked.where(~tied).unionByName(marked.where(tied).withColumn("kept", turn == 1))
    return marked.select(*rows.drop("text_sha256").columns, *added)
