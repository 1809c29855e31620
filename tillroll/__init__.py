"""tillroll: reconcile marketplace settlement statements against warehouse orders on Spark.

Layout:

- ``tillroll.sources``: readers for warehouse CSV exports, statement PDFs and tables.
- ``tillroll.functions``: column expressions (order ids, dates, money).
- ``tillroll.operators``: DataFrame → DataFrame operators (statement parsing, ledger,
  validation, periods, reconciliation).
- ``tillroll.plans``: restartable jobs of the month-end close and jobs over a data folder.
- ``tillroll.sinks``: Parquet tables and CSV exports.
- ``tillroll.streaming``: incremental ingestion of statements and warehouse exports.
"""

__version__ = "0.4.0"
