"""Warehouse side: combine the monthly order exports and type them for reconciliation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_export_date, parse_warehouse_date
from tillroll.functions.ids import cast_order_id, clean_order_id, parse_warehouse_order_number
from tillroll.functions.money import parse_count, parse_money
from tillroll.profile import WAREHOUSE_RENAMES
from tillroll.schemas import (
    WAREHOUSE_COLUMNS,
    WAREHOUSE_COUNT_MEASURES,
    WAREHOUSE_DATES,
    WAREHOUSE_MONEY,
)


def rename_warehouse_columns(df: DataFrame, mapping: dict[str, str] = WAREHOUSE_RENAMES) -> DataFrame:
    """Apply the ingest renames; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def clean_order_ids(df: DataFrame, column: str = "mp_order_id") -> DataFrame:
    """Replace ``column`` by its cleaned digit text (see ``clean_order_id``)."""
    if column not in df.columns:
        return df
    return df.withColumn(column, clean_order_id(F.col(column)))


def combine_warehouse_exports(exports: DataFrame) -> DataFrame:
    """All warehouse export rows as one text table: renamed columns, cleaned marketplace ids.

    One output row per input row; repeated rows and repeated order numbers are kept.
    Every other value passes through unchanged (no trimming, no case change).
    """
    return clean_order_ids(rename_warehouse_columns(exports))


def normalize_column_name(name: str) -> str:
    """Trim, lower-case, spaces to ``_``, drop anything but letters, digits and ``_``."""
    return re.sub(r"[^\w]", "", name.strip().lower().replace(" ", "_"))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """``df`` with every column name normalised (idempotent)."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def column_name_map(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, in order: its raw and normalised name."""
    spark = df.sparkSession
    rows = [(c, normalize_column_name(c)) for c in df.columns]
    return spark.createDataFrame(rows, "raw_name string, name string")


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def _completed_flag(text: F.Column) -> F.Column:
    """``'1'``, ``'1.0'`` or ``'True'`` (any case) → 1; other text → 0; null → null."""
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(F.lower(text).isin("1", "1.0", "true"), 1).otherwise(0)
    )


def load_warehouse(combined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The combined (text) warehouse table typed to the 42 reconciliation columns.

    Fails when a required column is absent.  One output row per input row.  Columns in
    ``keep`` are passed through after the 42.
    """
    text_columns = [c for c in WAREHOUSE_COLUMNS if c != "mp_order_id"] + ["mp_order_id"]
    require_columns(combined, text_columns, "warehouse table")
    cleaned_id = clean_order_id(F.col("mp_order_id"))
    typed = {
        "mp_order_id": cast_order_id(cleaned_id),
        "gp_order_id": parse_warehouse_order_number(F.col("gp_order_id")),
        "gp_order_id_obfuscated": F.col("gp_order_id_obfuscated"),
        "location_name": F.col("location_name"),
        "order_vendor": F.col("order_vendor"),
        "vendor_group": F.col("vendor_group"),
        "order_completed": _completed_flag(F.col("order_completed")),
        **{c: parse_export_date(F.col(c)) for c in WAREHOUSE_DATES},
        **{c: parse_money(F.col(c)) for c in WAREHOUSE_MONEY},
        **{c: parse_count(F.col(c)) for c in WAREHOUSE_COUNT_MEASURES},
    }
    return combined.select(*[typed[c].alias(c) for c in WAREHOUSE_COLUMNS], *keep)


def normalize_dates(combined: DataFrame) -> DataFrame:
    """Warehouse order number text and its nine date columns read as dates."""
    return combined.select(
        "gp_order_id", *[parse_warehouse_date(F.col(c)).alias(c) for c in WAREHOUSE_DATES]
    )


def cast_order_ids(combined: DataFrame) -> DataFrame:
    """Cleaned marketplace id text next to its BIGINT value (null when not all digits)."""
    text = clean_order_id(F.col("mp_order_id"))
    return combined.select(
        "gp_order_id",
        text.alias("mp_order_id_text"),
        cast_order_id(text).alias("mp_order_id"),
    )


def duplicate_warehouse_orders(combined: DataFrame) -> DataFrame:
    """Marketplace ids held by two or more warehouse rows of the combined table.

    ``n_distinct_rows`` counts distinct rows over the 42 typed columns and
    ``n_export_files`` the distinct source files.  One scan feeds both distinct counts;
    aggregation is partial-then-final, so a hot id is pre-aggregated before the shuffle,
    and rows are compared by a SHA-256 digest rather than shuffled whole.
    """
    rows = load_warehouse(combined, keep=("export_file",)).where(F.col("mp_order_id").isNotNull())
    return (
        rows.select(
            "mp_order_id",
            "export_file",
            F.sha2(F.to_json(F.struct(*WAREHOUSE_COLUMNS)), 256).alias("row_digest"),
        )
        .groupBy("mp_order_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("row_digest").alias("n_distinct_rows"),
            F.count_distinct("export_file").alias("n_export_files"),
        )
        .where(F.col("n_rows") >= 2)
    )


_VERSION_VALUES = [
    "dbt_updated_at", "mp_order_id", "location_name", "order_completed", "created_at_day",
    "total_payment_with_tips_inc_vat", "cost_of_goods_inc_vat",
]


def version_order() -> Column:
    """A version of an order as one value; the greatest is the current one."""
    readable = F.try_to_timestamp("dbt_updated_at", F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).isNotNull()
    return F.struct(F.when(readable, F.col("dbt_updated_at")).alias("updated"), "export_file", *_VERSION_VALUES)


def latest_warehouse_orders(combined: DataFrame) -> DataFrame:
    """The current version of every warehouse order, with the number of versions exported.

    The latest ``dbt_updated_at`` wins (null or unreadable is earliest), then the greater
    export file, then the greater values, so the order of arrival doesn't matter.  Versions
    are kept whole, and those without an order number are left out.  ``any_mp_order_id`` tells
    a marketplace id that some version had, null when none did.
    """
    rows = load_warehouse(combined, keep=("export_file", "dbt_updated_at")).where(F.col("gp_order_id").isNotNull())
    latest = rows.groupBy("gp_order_id").agg(
        F.max(version_order()).alias("v"), F.count("*").alias("n_versions"), F.max("mp_order_id").alias("any_mp_order_id")
    )
    named = [f"v.{c}" for c in _VERSION_VALUES[1:]]
    return latest.select("gp_order_id", "v.dbt_updated_at", "v.export_file", *named, "n_versions", "any_mp_order_id")


def store_name(location: Column) -> Column:
    """A store's name without outer white space, in capitals."""
    return F.upper(F.regexp_replace(location, r"(?U)^\s+|\s+$", ""))


# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) stating what
# the jobs above return; the tests compare each job with its statement.

CLEAN_ORDER_ID_SQL = (
    r"regexp_replace(regexp_replace(regexp_replace(coalesce(mp_order_id, ''), "
    r"'^\s+|\s+$', '', 'g'), '\.0$', ''), '[^0-9]', '', 'g')"
)

CAST_ORDER_IDS_SQL = f"""
SELECT gp_order_id, t AS mp_order_id_text,
       CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS mp_order_id
FROM (SELECT order_id AS gp_order_id, {CLEAN_ORDER_ID_SQL} AS t FROM order_exports)
"""

_TIME_TAIL_SQL = r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?Z?)?"


def _date_sql(column: str) -> str:
    dmy = r"^(\d{1,2})/(\d{1,2})/(\d{2})" + _TIME_TAIL_SQL + "$"
    ymd = r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME_TAIL_SQL + "$"
    return (
        f"CASE WHEN regexp_matches({column}, '{dmy}') THEN CAST(try_strptime("
        f"'20' || regexp_extract({column}, '{dmy}', 3) || '-' || regexp_extract({column}, '{dmy}', 2)"
        f" || '-' || regexp_extract({column}, '{dmy}', 1), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({column}, '{ymd}') THEN CAST(try_strptime("
        f"regexp_extract({column}, '{ymd}', 1) || '-' || regexp_extract({column}, '{ymd}', 2)"
        f" || '-' || regexp_extract({column}, '{ymd}', 3), '%Y-%m-%d') AS DATE) END"
    )


def _export_date_sql(column: str) -> str:
    """The three forms of the exports, each with all its digits."""
    forms = [(r"\d{2}/\d{2}/\d{2}", "%d/%m/%y"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")]
    cases = [f"WHEN regexp_full_match({column}, '{shape}') THEN CAST(try_strptime({column}, '{read}') AS DATE)" for shape, read in forms]
    return f"CASE {' '.join(cases)} END"


NORMALIZE_DATES_SQL = (
    "SELECT order_id AS gp_order_id, "
    + ", ".join(f"{_date_sql(c)} AS {c}" for c in WAREHOUSE_DATES)
    + " FROM order_exports"
)

COMBINE_WAREHOUSE_EXPORTS_SQL = f"""
SELECT order_id AS gp_order_id, id_obfuscated AS gp_order_id_obfuscated,
       {CLEAN_ORDER_ID_SQL} AS mp_order_id,
       location_name, order_vendor, vendor_group, order_completed,
       {", ".join(WAREHOUSE_DATES)},
       {", ".join(WAREHOUSE_MONEY[:16] + WAREHOUSE_COUNT_MEASURES + WAREHOUSE_MONEY[16:])},
       ops_day AS gp_date, total_inc_tips_local AS total_excl_bag_fee, total AS total_incl_bag_fee,
       dbt_updated_at, export_file
FROM order_exports
"""

_MISSING_TOKENS_SQL = "('', 'NA', 'NULL', 'nan', 'NaN', 'N/A', 'None', 'null', '<NA>')"

LOAD_WAREHOUSE_SQL = (
    "SELECT "
    + ", ".join(
        [
            f"CASE WHEN regexp_full_match({CLEAN_ORDER_ID_SQL}, '[0-9]+') "
            f"THEN TRY_CAST({CLEAN_ORDER_ID_SQL} AS BIGINT) END AS mp_order_id",
            r"CASE WHEN regexp_full_match(order_id, '[0-9]+(\.0)?') "
            r"THEN TRY_CAST(regexp_replace(order_id, '\.0$', '') AS BIGINT) END AS gp_order_id",
            "id_obfuscated AS gp_order_id_obfuscated",
            "location_name",
            "order_vendor",
            "vendor_group",
            "CASE WHEN order_completed IS NULL THEN NULL "
            "WHEN lower(order_completed) IN ('1', '1.0', 'true') THEN 1 ELSE 0 END AS order_completed",
            *[f"{_export_date_sql(c)} AS {c}" for c in WAREHOUSE_DATES],
            *[
                f"CASE WHEN trim({c}) IN {_MISSING_TOKENS_SQL} THEN NULL "
                f"ELSE TRY_CAST({c} AS {'BIGINT' if c in WAREHOUSE_COUNT_MEASURES else 'DECIMAL(18,2)'}) END AS {c}"
                for c in WAREHOUSE_COLUMNS[16:]
            ],
        ]
    )
    + " FROM order_exports"
)

DUPLICATE_WAREHOUSE_ORDERS_SQL = f"""
WITH wh AS ({LOAD_WAREHOUSE_SQL.replace(" FROM order_exports", ", export_file FROM order_exports")}),
keyed AS (SELECT * FROM wh WHERE mp_order_id IS NOT NULL),
distinct_rows AS (
  SELECT mp_order_id, count(*) AS n_distinct_rows
  FROM (SELECT DISTINCT {", ".join(WAREHOUSE_COLUMNS)} FROM keyed)
  GROUP BY mp_order_id
)
SELECT k.mp_order_id, count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
       count(DISTINCT k.export_file) AS n_export_files
FROM keyed k JOIN distinct_rows d USING (mp_order_id)
GROUP BY k.mp_order_id
HAVING count(*) >= 2
"""

SORT_WAREHOUSE_SQL = f"""
SELECT gp_order_id, mp_order_id, export_file
FROM ({COMBINE_WAREHOUSE_EXPORTS_SQL})
ORDER BY gp_order_id DESC NULLS LAST
"""

NORMALIZE_COLUMN_NAMES_SQL = r"""
SELECT column_name AS raw_name,
       regexp_replace(replace(lower(trim(column_name)), ' ', '_'), '[^0-9a-z_]', '', 'g') AS name
FROM (DESCRIBE order_exports)
"""


def store_sql(location: str) -> str:
    """DuckDB expression for ``store_name``."""
    return rf"upper(regexp_replace({location}, '^\s+|\s+$', '', 'g'))"


LATEST_WAREHOUSE_ORDERS_SQL = f"""
WITH v AS (
  SELECT w.*, e.export_file, e.dbt_updated_at,
         CASE WHEN try_strptime(e.dbt_updated_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN e.dbt_updated_at END AS updated
  FROM (SELECT *, row_number() OVER () AS i FROM ({LOAD_WAREHOUSE_SQL})) w
  JOIN (SELECT export_file, dbt_updated_at, row_number() OVER () AS i FROM order_exports) e USING (i)
  WHERE w.gp_order_id IS NOT NULL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY gp_order_id) AS n_versions,
         max(mp_order_id) OVER (PARTITION BY gp_order_id) AS any_mp_order_id,
         row_number() OVER (PARTITION BY gp_order_id ORDER BY updated DESC NULLS LAST, export_file DESC NULLS LAST,
           dbt_updated_at DESC NULLS LAST, mp_order_id DESC NULLS LAST, location_name DESC NULLS LAST,
           order_completed DESC NULLS LAST, created_at_day DESC NULLS LAST,
           total_payment_with_tips_inc_vat DESC NULLS LAST, cost_of_goods_inc_vat DESC NULLS LAST) AS place
  FROM v
)
SELECT gp_order_id, dbt_updated_at, export_file, mp_order_id, location_name, order_completed, created_at_day,
       total_payment_with_tips_inc_vat, cost_of_goods_inc_vat, n_versions, any_mp_order_id
FROM ranked WHERE place = 1
"""
