"""Readers for the engine's inputs: warehouse exports, statement files and listings."""

from tillroll.sources.statement_files import extract_statement_text, scan_statements
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse_csv import scan_warehouse_csv

__all__ = ["extract_statement_text", "read_table", "scan_statements", "scan_warehouse_csv"]
