"""Writers: Parquet tables for downstream jobs and headed CSV exports for people."""

from tillroll.sinks.files import (
    export_csv,
    export_csv_by,
    fingerprint,
    overwrite_partitions,
    stage_done,
    write_stage_marker,
    write_table,
)

__all__ = [
    "export_csv",
    "export_csv_by",
    "fingerprint",
    "overwrite_partitions",
    "stage_done",
    "write_stage_marker",
    "write_table",
]
