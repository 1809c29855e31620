"""Statement PDF files: listing and text extraction.

The parsers work on a *statement text table* (``source_file, pages, flow_text``).  This
module builds that table from PDF files.  Decoding runs on the executors, one file per
row, through ``mapInPandas``; the decoder is a plug-in, because PDF layout analysis
belongs to a PDF library, not to this engine.  The default decoder imports a
page-layout library for ``pages`` and a flowing-text library for ``flow_text`` when
they are installed on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.profile import DEFAULT_FORMAT, StatementFormat

Extractor = Callable[[bytes], tuple[list[str], str]]

TEXT_SCHEMA = "source_file string, pages array<string>, flow_text string, received_at timestamp, decode_error string"


def scan_statements(
    spark: SparkSession, folder: str, fmt: StatementFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Statement PDFs in ``folder`` (recursively) as ``binaryFile`` rows.

    Keeps files whose name contains the statement marker and ends with the statement
    extension, both in any case.  Raises ``FileNotFoundError`` when there are none,
    since a close without statements is a configuration error.
    """
    name = F.lower(F.element_at(F.split("path", "/"), -1))
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .where(
            name.contains(fmt.statement_name_marker.lower()) & name.endswith(fmt.statement_extension)
        )
    )
    if files.select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no statement files under {folder}")
    return files


class MissingDecoder(RuntimeError):
    """The executors lack the libraries to decode any file, so the job must fail."""


def default_extractor(content: bytes) -> tuple[list[str], str]:
    """Decode one PDF with the PDF libraries installed on the executor.

    Pages come from a page-layout decoder (a textless page gives ``""``) and the flowing
    text from a flowing-text decoder, as the statement grammar expects both renderings.
    """
    import io

    try:
        import pdfplumber  # page-layout rendering
        from pdfminer.high_level import extract_text  # flowing-text rendering
    except ImportError as exc:  # pragma: no cover - depends on the cluster image
        raise MissingDecoder(
            "PDF decoding needs pdfplumber and pdfminer.six on the executors; "
            "pass another extractor to extract_statement_text"
        ) from exc
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        pages = [page.extract_text() or "" for page in pdf.pages]
    return pages, extract_text(io.BytesIO(content))


def extract_statement_text(
    files: DataFrame,
    extractor: Extractor = default_extractor,
    root: str | None = None,
) -> DataFrame:
    """``binaryFile`` rows → statement text table.

    ``source_file`` is the path relative to ``root`` when given (e.g.
    ``acct_0001000/25.10.20 - JE Statement.pdf``), else the full path; ``received_at``
    is the file's modification time.  A file the extractor cannot decode yields empty
    pages and text, with the error in ``decode_error``, so it is reported by the quarantine
    rather than failing the job.  A missing PDF library (``MissingDecoder``) does fail it.
    """
    prefix = (root.rstrip("/") + "/") if root else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages_out, flow_out, errors = [], [], []
            for content in batch["content"]:
                error = None
                try:
                    pages, flow = extractor(bytes(content))
                except MissingDecoder:
                    raise
                except Exception as exc:  # an undecodable file becomes an empty statement
                    pages, flow, error = [], "", f"{type(exc).__name__}: {exc}"
                errors.append(error)
                pages_out.append(list(pages))
                flow_out.append(flow or "")
            paths = batch["path"]
            if prefix:
                paths = paths.map(lambda p: p.split(prefix, 1)[-1])
            yield pd.DataFrame(
                {
                    "source_file": paths,
                    "pages": pages_out,
                    "flow_text": flow_out,
                    "received_at": batch["modificationTime"],
                    "decode_error": errors,
                }
            )

    return files.select("path", "modificationTime", "content").mapInPandas(decode, TEXT_SCHEMA)
