"""A stored ledger that re-parsed statement files or weeks replace rather than duplicate.

The store is Parquet partitioned by statement week.  A merge rewrites only the weeks
touched by the batch or by the stored rows of its files: those weeks are rebuilt as
(stored rows of other files) ∪ (batch rows) and written with dynamic partition
overwrite.  The rebuilt weeks are checkpointed first, since a table cannot be
overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import LEDGER_COLUMNS
from tillroll.sinks.files import overwrite_partitions, path_exists, write_table


def write_store(ledger: DataFrame, path: str) -> None:
    """Create (or replace) the stored ledger."""
    write_table(ledger.select(*LEDGER_COLUMNS), path, ["statement_start"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger, without the rows that only mark a week as emptied."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS).where(F.col("source_file").isNotNull())


def merge_into_store(spark: SparkSession, batch: DataFrame, path: str, files: DataFrame | None = None) -> None:
    """Replace, in the store at ``path``, every row of each file parsed again.

    ``files`` (column ``source_file``) lists the files of the batch, those without ledger rows
    included; by default it is taken from the rows.  A week left without rows keeps one
    marker row, because a partition is only replaced by a write that holds it.
    """
    batch = batch.select(*LEDGER_COLUMNS).checkpoint(eager=True)
    if not path_exists(spark, path):
        write_store(batch, path)
        return
    files = (batch if files is None else files).select("source_file").distinct()
    stored = read_store(spark, path)
    old_weeks = stored.join(files, "source_file", "left_semi").select("statement_start")
    weeks = old_weeks.unionByName(batch.select("statement_start")).distinct()
    others = stored.join(weeks, "statement_start", "left_semi").join(files, "source_file", "left_anti")
    rebuilt = others.select(*LEDGER_COLUMNS).unionByName(batch).checkpoint(eager=True)
    emptied = weeks.join(rebuilt, "statement_start", "left_anti").checkpoint(eager=True)
    rebuilt = rebuilt.unionByName(emptied, allowMissingColumns=True)
    overwrite_partitions(rebuilt.select(*LEDGER_COLUMNS), path, ["statement_start"])


def replace_weeks(spark: SparkSession, run: DataFrame, path: str, lo: str, hi: str) -> None:
    """Replace the weeks from day ``lo`` to ``hi`` of the store at ``path`` by those rows of ``run``.

    Weeks outside the range keep their files.  A week in it without new rows ends up empty (see
    ``merge_into_store``); the weeks of a range are few, so their names pass through the driver.
    """
    week = F.col("statement_start")
    in_range = week.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    rows = run.select(*LEDGER_COLUMNS).where(in_range)
    stored = read_store(spark, path).where(in_range).select(week).distinct()
    emptied = [r[0] for r in stored.join(rows, "statement_start", "left_anti").collect()]
    marks = spark.createDataFrame([(w,) for w in emptied], "statement_start date")
    overwrite_partitions(rows.unionByName(marks, allowMissingColumns=True), path, ["statement_start"])
