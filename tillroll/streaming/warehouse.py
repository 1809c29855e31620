"""Warehouse export rows appended to the combined order table as they arrive.

The source is a folder where new export rows land as Parquet (all columns text, as a
CSV reader gives them).  Each row is renamed and cleaned like the batch combine and
appended through Spark's file sink; the checkpoint and the sink's commit log make each
arrived row count exactly once across stops and restarts.  Repeated rows in the input
stay repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.warehouse import combine_warehouse_exports


def start_warehouse_ingest(
    spark: SparkSession,
    inbox: str,
    columns: list[str],
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending combined rows from ``inbox`` (raw export ``columns``) to ``table_path``."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    rows = combine_warehouse_exports(spark.readStream.schema(schema).parquet(inbox))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(checkpoint, "combined_warehouse"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)
