"""Alerts for completed orders that no statement has listed in time, kept up to date as files arrive.

Two streams reduce arrivals to what an alert needs: completed orders with their day, and order lines
with the time their statement arrived.  Each appends through Spark's file sink, so every arrival
counts once across stops and restarts.  Alerts are read from the two tables, so neither the order of
arrival nor repeated rows matter, and a late statement fills in ``listed_at``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.reconcile import completed_orders
from tillroll.operators.statements import PARSE_STATEMENTS_SQL, build_ledger, parse_statements_text
from tillroll.operators.validation import kept_by_name_and_period
from tillroll.operators.warehouse import LOAD_WAREHOUSE_SQL, combine_warehouse_exports, load_warehouse
from tillroll.schemas import ORDER
from tillroll.sources.statement_files import TEXT_SCHEMA

DAYS_TO_PAY = 14


def _append(rows: DataFrame, folder: str, name: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", os.path.join(folder, "checkpoint", name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(folder, name))


def start_order_watch(spark: SparkSession, inbox: str, columns: list[str], folder: str, available_now: bool = True) -> StreamingQuery:
    """Note completed orders of the export rows (raw ``columns``) arriving in ``inbox``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    orders = completed_orders(load_warehouse(combine_warehouse_exports(spark.readStream.schema(schema).parquet(inbox))))
    return _append(orders.where("mp_order_id is not null").select("mp_order_id", "created_at_day"), folder, "completed", available_now)


def start_statement_watch(spark: SparkSession, inbox: str, folder: str, available_now: bool = True, schema=TEXT_SCHEMA) -> StreamingQuery:
    """Note order lines of the statement texts arriving in ``inbox``."""
    parsed = kept_by_name_and_period(parse_statements_text(spark.readStream.schema(schema).parquet(inbox)))
    lines = build_ledger(parsed, keep=("received_at",)).where((F.col("transaction_type") == ORDER) & F.col("je_order_id").isNotNull())
    return _append(lines.select(F.col("je_order_id").alias("mp_order_id"), F.col("received_at").cast("timestamp")), folder, "listed", available_now)


def unpaid_orders(spark: SparkSession, folder: str, days: int = DAYS_TO_PAY) -> DataFrame:
    """Orders listed by no statement up to ``days`` days after the Sunday of their week."""
    completed = spark.read.schema("mp_order_id long, created_at_day date").parquet(os.path.join(folder, "completed"))
    listed = spark.read.schema("mp_order_id long, received_at timestamp").parquet(os.path.join(folder, "listed"))
    orders = completed.groupBy("mp_order_id").agg(F.min("created_at_day").alias("order_day"))
    orders = orders.withColumn("deadline", F.date_add(F.trunc("order_day", "week"), 6 + days))
    first = listed.groupBy("mp_order_id").agg(F.min("received_at").alias("listed_at"))
    late = F.col("listed_at") >= F.date_add("deadline", 1).cast("timestamp")
    return orders.join(first, "mp_order_id", "left").where(F.col("listed_at").isNull() | late)


# Reference SQL: the alerts once everything has arrived.
UNPAID_ORDERS_SQL = f"""
WITH o AS (
  SELECT mp_order_id, min(created_at_day) AS order_day FROM ({LOAD_WAREHOUSE_SQL})
  WHERE order_completed = 1 AND created_at_day IS NOT NULL AND mp_order_id IS NOT NULL GROUP BY 1
),
l AS (
  SELECT je_order_id AS mp_order_id, min(received_at) AS listed_at FROM ({PARSE_STATEMENTS_SQL}) JOIN statement_docs USING (source_file)
  WHERE transaction_type = 'Order' GROUP BY 1
)
SELECT mp_order_id, order_day, CAST(date_trunc('week', order_day) AS DATE) + {6 + DAYS_TO_PAY} AS deadline, listed_at
FROM o LEFT JOIN l USING (mp_order_id)
WHERE listed_at IS NULL OR listed_at >= CAST(date_trunc('week', order_day) AS DATE) + {7 + DAYS_TO_PAY}
"""
