"""File sinks on the cluster file system (any Hadoop-compatible path).

Tables are written as Parquet directories by the executors.  Exports are headed CSV
*directories* named as the business expects (e.g. ``<start> - <end> - JE
Reconciliation.csv``); their part files are written in parallel and, for sorted
exports, are in order by part number.  Stage markers record a fingerprint of a stage's
inputs, so a rerun on unchanged inputs can resume after the last finished stage.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Java methods above this many bytes of code are never compiled by the JVM, only interpreted.
_COMPILED_METHOD_BYTES = 8000
_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def compiled_code(spark: SparkSession) -> Iterator[None]:
    """Keeps the code that Spark generates for a query small enough to be compiled.

    Typing or joining some 40 columns otherwise makes one method too large for it, and every row
    costs several times as much.  A limit that the session sets itself is left alone.
    """
    if spark.conf.get(_METHOD_LIMIT_CONF, None) is not None:
        yield
        return
    spark.conf.set(_METHOD_LIMIT_CONF, str(_COMPILED_METHOD_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_METHOD_LIMIT_CONF)


# Wide rows that one task of a join gets: about 50 MB of warehouse rows, besides ids.
_ROWS_PER_TASK = 100_000


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Deals joins of about ``rows`` rows over so many tasks that the memory of one stays the same
    however large the tables are.

    Spark's own number of partitions is fixed, and it merges them by their stored size: 64 MB hold over
    five million ids, which take more than 1 GB to sort.  Too few rows for every core change nothing."""
    partitions = rows // _ROWS_PER_TASK
    if partitions < spark.sparkContext.defaultParallelism:
        yield
        return
    wanted = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A digest of the listed inputs' file names, sizes and modification times (metadata
    only; no data is read)."""
    items: list[str] = [extra]
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            items.append(f"{path}:absent")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            items.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(items)).encode()).hexdigest()


def _marker(path: str) -> str:
    return path.rstrip("/") + "/_STAGE.json"


def stage_done(spark: SparkSession, path: str, digest: str) -> bool:
    """True when ``path`` was finished by a run over inputs with this fingerprint."""
    fs, p = _fs(spark, _marker(path))
    if not fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        text = reader.readLine()
    finally:
        reader.close()
    try:
        return json.loads(text or "{}").get("inputs") == digest
    except ValueError:
        return False


def write_stage_marker(spark: SparkSession, path: str, digest: str, counts: dict | None = None) -> None:
    """Record that ``path`` is complete for inputs with this fingerprint (written last,
    so an interrupted stage has no marker and is redone)."""
    fs, p = _fs(spark, _marker(path))
    out = fs.create(p, True)
    try:
        out.write(json.dumps({"inputs": digest, "counts": counts or {}}).encode("utf-8"))
    finally:
        out.close()


def _rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows regrouped by the table's partition columns before a partitioned write.

    The ``REBALANCE`` hint lets adaptive execution merge small groups and split a large
    one across tasks, so each partition folder gets a few right-sized files rather than
    one file per upstream task (or one task per huge partition)."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, joined_rows: int = 0) -> None:
    """Overwrite the Parquet table at ``path``, partitions without new rows included.

    ``joined_rows`` tells how many wide rows ``df`` joins, if they are many (see ``bounded_tasks``)."""
    if partition_by:
        df = _rebalanced(df, partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    with compiled_code(df.sparkSession), bounded_tasks(df.sparkSession, joined_rows):
        writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions ``df`` holds rows for; other partitions stay."""
    writer = _rebalanced(df, partition_by).write.mode("overwrite").format("parquet")
    writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    with compiled_code(df.sparkSession):
        writer.save(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV directory at ``path`` (row order kept by part)."""
    with compiled_code(df.sparkSession):
        df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def export_csv_by(df: DataFrame, path: str, group_col: str, name_col: str) -> None:
    """One headed CSV directory per ``group_col`` value: ``<path>/<group_col>=<value>/<name>``.

    All are written by one distributed job.  Spark names their folders ``<name_col>=<name>``; they are
    then renamed, which moves no data.  Names must not repeat within a group.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with compiled_code(df.sparkSession):
        writer.options(**_CSV_WRITE).partitionBy(group_col, name_col).csv(path)
    fs, root = _fs(df.sparkSession, path)
    for group in fs.listStatus(root):
        for folder in fs.listStatus(group.getPath()) if group.isDirectory() else []:
            written = folder.getPath()
            named = _fs(df.sparkSession, f"{written.getParent()}/{written.getName().removeprefix(f'{name_col}=')}")[1]
            fs.rename(written, named)
