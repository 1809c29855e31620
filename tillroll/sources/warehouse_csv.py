"""Monthly warehouse CSV exports as one all-text table.

Exports drift: columns are added, dropped or reordered between months.  Each file's fields
are bound by the names in its own header, one file per row on the executors, so quoted line
breaks and a bad file concern that file alone.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.partitioning import spread
from tillroll.schemas import WAREHOUSE_EXPORT_COLUMNS

# Texts that stand for a missing value in the exports.
NULL_TEXTS = frozenset(
    [
        "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
        "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
    ]
)
_CHUNK = 20_000


def _records(text: str) -> Iterator[list[str]]:
    """Header, then data records; blank lines are none."""
    return filter(None, csv.reader(io.StringIO(text, newline="")))


def _checked(content: bytes | None) -> tuple[str, str | None]:
    """The file's text, and why it cannot be read (null if it can)."""
    try:
        text = (content or b"").decode("utf-8").removeprefix("\ufeff")
        records = _records(text)
        width = len(next(records, []))
        if not width:
            return text, "empty file"
        if any(len(r) > width for r in records):
            return text, "a record has more fields than the header"
    except UnicodeDecodeError:
        return "", "not UTF-8"
    except csv.Error as error:
        return text, f"not CSV: {error}"
    return text, None


def parse_exports(files: DataFrame) -> DataFrame:
    """``file_name, content`` rows → one row per data record, all text.

    Columns are ``WAREHOUSE_EXPORT_COLUMNS`` (null where a file lacks them), ``export_file``
    and ``skip_reason``.  A file that is empty, not UTF-8 or has a record longer than its
    header gives one row with only its name and the reason.  Files not named ``*.csv`` are ignored.
    """
    names = [*WAREHOUSE_EXPORT_COLUMNS, "export_file", "skip_reason"]
    schema = pa.schema([(n, pa.string()) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for name, content in ((n.as_py(), c.as_py()) for b in batches for n, c in zip(b["file_name"], b["content"])):
            text, reason = _checked(content)
            if reason:
                yield pa.RecordBatch.from_pylist([{"export_file": name, "skip_reason": reason}], schema)
                continue
            records = _records(text)
            place = {column: i for i, column in enumerate(next(records))}
            while chunk := list(islice(records, _CHUNK)):
                columns = [
                    [r[i] if i < len(r) and r[i] not in NULL_TEXTS else None for r in chunk]
                    if (i := place.get(column)) is not None
                    else [None] * len(chunk)
                    for column in WAREHOUSE_EXPORT_COLUMNS
                ]
                columns += [[name] * len(chunk), [None] * len(chunk)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], schema=schema)

    exports = files.where(F.lower("file_name").endswith(".csv")).select("file_name", "content")
    return spread(exports).mapInArrow(parse, ", ".join(f"`{n}` string" for n in names))


def skipped_exports(parsed: DataFrame) -> DataFrame:
    """Name and reason of every file ``parse_exports`` could not read."""
    return parsed.where("skip_reason IS NOT NULL").select("export_file", "skip_reason")


def export_rows(parsed: DataFrame) -> DataFrame:
    """The data records of ``parse_exports``."""
    return parsed.where("skip_reason IS NULL").drop("skip_reason")


def scan_warehouse_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_exports`` of every ``*.csv`` (any case) directly in ``folder``.

    Spark lists no file without a single byte, so such a file is not reported.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[cC][sS][vV]").load(folder)
    return parse_exports(files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"))
