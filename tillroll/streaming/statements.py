"""Statements parsed as they arrive in an inbox folder, appended to the ledger once.

The inbox is a folder of Parquet statement-text files (``source_file, pages,
flow_text, received_at``), e.g. written by the PDF extraction job as files land.  Each
statement is parsed once, by one streaming query that appends the parsed statements the
ledger keeps to a table beside the ledger.  Two streaming queries read that table: one
appends ledger rows (partitioned by statement week), one appends the adjustment audit.
All three use Spark's file sink, whose commit log together with the query checkpoints
makes every input file count exactly once across stops and restarts (a file source
reading a file sink's output sees only committed files).  A late statement simply adds
files to its own week's partition.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.statements import adjustment_lines, build_ledger, parse_statements_text
from tillroll.operators.validation import kept_by_name_and_period
from tillroll.profile import DEFAULT_FORMAT, StatementFormat
from tillroll.sources.statement_files import TEXT_SCHEMA


def start_statement_ingest(
    spark: SparkSession,
    inbox: str,
    ledger_path: str,
    audit_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: StatementFormat = DEFAULT_FORMAT,
    schema=TEXT_SCHEMA,
    parsed_path: str | None = None,
) -> list[StreamingQuery]:
    """Start the parse, ledger and audit streams.

    With ``available_now`` they stop when the inbox is drained (a scheduled incremental
    run): the parse stream runs first and the ledger and audit streams start once it
    has finished, so they see every statement it parsed.  Otherwise all three run
    continuously.  Parsed statements go to ``parsed_path`` (default: beside the ledger).
    """
    parsed_path = parsed_path or os.path.join(os.path.dirname(ledger_path.rstrip("/")), "parsed_statements")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    kept = kept_by_name_and_period(parse_statements_text(reader.parquet(inbox), fmt))

    def sink(df, path: str, name: str, partition_by: tuple[str, ...] = ("statement_start",)) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", os.path.join(checkpoint, name))
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)

    parse = sink(kept, parsed_path, "parsed_statements", ())
    if available_now:
        parse.awaitTermination()
    parsed = spark.readStream.schema(kept.schema).parquet(parsed_path)
    return [
        parse,
        sink(build_ledger(parsed, fmt), ledger_path, "ledger"),
        sink(adjustment_lines(parsed), audit_path, "adjustment_audit"),
    ]
