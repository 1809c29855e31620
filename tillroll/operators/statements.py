"""Statement text → tables.

A statement is one row of the statement text table (``source_file, pages, flow_text``).
Everything read from one statement — its printed period, header figures, order lines,
adjustment lines and per-statement totals — depends on that row alone, so the whole
parse is a single map-only pass with no shuffle: ``parse_statements_text`` adds the
parsed fields as columns (arrays of structs for lines), and the query-shaped operators
below select or explode them.  All parsing uses Spark's native regex, string, array
and higher-order functions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first_date, parse_name_date
from tillroll.functions.money import round_money
from tillroll.profile import DEFAULT_FORMAT, StatementFormat
from tillroll.schemas import COMMISSION, MARKETING, MONEY_SQL, ORDER, REFUND

def zero() -> Column:
    """Decimal zero in money type."""
    return F.lit(0).cast(MONEY_SQL)

# Python's ``str.splitlines`` boundaries: the line breaks a text reader honours.
_LINE_BREAKS = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]"


# --------------------------------------------------------------------------- file names


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def is_statement_name(name: Column, fmt: StatementFormat = DEFAULT_FORMAT) -> Column:
    lowered = F.lower(name)
    return lowered.contains(fmt.statement_name_marker.lower()) & lowered.endswith(
        fmt.statement_extension.lower()
    )


def name_week_start(name: Column, fmt: StatementFormat = DEFAULT_FORMAT) -> Column:
    """The statement week from the first ``yy.MM.dd`` / ``yyyy-MM-dd`` date in a file name.

    Two-digit years are 20yy; no date or an impossible one gives null.  The day is not
    checked to be a Monday.
    """
    pattern = fmt.name_date_pattern
    return parse_name_date(
        F.regexp_extract(name, pattern, 1),
        F.regexp_extract(name, pattern, 2),
        F.regexp_extract(name, pattern, 3),
    )


def with_name_week(df: DataFrame, path_col: str, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Add ``week_start`` / ``week_end`` from the file name; null unless it names a statement."""
    name = file_name(F.col(path_col))
    start = F.when(is_statement_name(name, fmt), name_week_start(name, fmt))
    return df.withColumn("week_start", start).withColumn("week_end", F.date_add("week_start", 6))


def select_statement_files(listing: DataFrame, path_col: str = "path", fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Statement PDFs of a folder listing with the week their file name gives.

    Duplicate downloads (``... (1).pdf``) are kept as their own rows.
    """
    return (
        with_name_week(listing.select(F.col(path_col).alias("path")), "path", fmt)
        .where(F.col("week_start").isNotNull())
        .select("path", "week_start", "week_end")
    )


# ------------------------------------------------------------------------- column parts


def _first_page_period(pages: Column, fmt: StatementFormat) -> Column:
    """``struct(a, b)`` of the first page holding a printed period; word dates beat numeric."""

    def page_period(page: Column) -> Column:
        a_words = F.regexp_extract(page, fmt.period_words_pattern, 1)
        b_words = F.regexp_extract(page, fmt.period_words_pattern, 2)
        a_nums = F.regexp_extract(page, fmt.period_numeric_pattern, 1)
        b_nums = F.regexp_extract(page, fmt.period_numeric_pattern, 2)
        return F.when(a_words != "", F.struct(a_words.alias("a"), b_words.alias("b"))).when(
            a_nums != "", F.struct(a_nums.alias("a"), b_nums.alias("b"))
        )

    found = F.filter(F.transform(pages, page_period), lambda p: p.isNotNull())
    return F.try_element_at(found, F.lit(1))


def _money_text(text: Column) -> Column:
    """Digits with thousands commas → DECIMAL(18,2); empty or unreadable → null."""
    return F.regexp_replace(text, ",", "").try_cast(MONEY_SQL)


def _order_entries(text: Column, fmt: StatementFormat) -> Column:
    """Order lines of the page text as ``array<struct>``; lines without a readable amount go."""
    pattern = fmt.order_line_pattern

    def entry(match: Column) -> Column:
        rest = F.regexp_extract(match, pattern, 4)
        last_amount = F.try_element_at(
            F.regexp_extract_all(rest, F.lit(fmt.order_amount_pattern), 1), F.lit(-1)
        )
        return F.struct(
            F.regexp_extract(match, pattern, 2).try_cast("bigint").alias("je_order_id"),
            F.try_to_date(F.regexp_extract(match, pattern, 1), "dd/MM/yy").alias("je_date"),
            F.regexp_extract(match, pattern, 3).alias("order_type"),
            _money_text(last_amount).alias("je_total"),
        )

    entries = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), entry)
    return F.filter(entries, lambda e: e["je_total"].isNotNull())


def adjustment_section(flow_text: Column, fmt: StatementFormat) -> Column:
    """Statement text from the first start marker (kept) to the next end marker (dropped)."""
    start = F.instr(flow_text, fmt.segment_start)
    tail = F.substr(flow_text, start)
    end = F.instr(tail, fmt.segment_end)
    return F.when((start > 0) & (end > 0), F.substr(tail, F.lit(1), end - 1)).otherwise(F.lit(""))


def _descriptions(segment: Column, fmt: StatementFormat) -> Column:
    """Adjustment descriptions of a segment, wrapped lines re-joined."""
    amount = fmt.description_amount_pattern
    lines = F.transform(
        F.split(segment, _LINE_BREAKS), lambda ln: F.trim(F.regexp_replace(ln, r"(?U)\s+", " "))
    )
    lines = F.filter(lines, lambda ln: (ln != "") & ~ln.rlike("^(?:" + amount + ")$"))
    lines = F.transform(
        lines, lambda ln: F.trim(F.regexp_replace(F.regexp_replace(ln, amount, ""), " {2,}", " "))
    )
    lines = F.filter(lines, lambda ln: ln != "")
    # A line opening with an uppercase letter starts an entry; others continue the last one.
    entries = F.split(F.array_join(lines, "\n"), r"\n(?=\p{Lu})")
    return F.when(F.size(lines) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(entries, lambda e: F.regexp_replace(e, "\n", " "))
    )


def _amounts(segment: Column, fmt: StatementFormat) -> Column:
    """Signed adjustment amounts of a segment in text order (an en dash is a minus)."""
    text = F.translate(segment, fmt.en_dash, "-")
    pattern = F.lit(fmt.signed_amount_pattern)
    signs = F.regexp_extract_all(text, pattern, 1)
    numbers = F.regexp_extract_all(text, pattern, 2)
    return F.zip_with(
        signs,
        numbers,
        lambda sign, number: F.when(sign == "-", -_money_text(number)).otherwise(_money_text(number)),
    )


def classify_reason(description: Column, fmt: StatementFormat = DEFAULT_FORMAT) -> Column:
    """``struct(reason, order_number)`` of an adjustment description; ``("", "")`` if none."""
    cc = fmt.customer_compensation_pattern
    cancelled = fmt.cancelled_order_pattern
    recook = fmt.recook_pattern
    return (
        F.when(
            description.rlike(cc),
            F.struct(
                F.trim(F.regexp_extract(description, cc, 1)).alias("reason"),
                F.regexp_extract(description, cc, 2).alias("order_number"),
            ),
        )
        .when(
            description.rlike(cancelled),
            F.struct(
                F.lit(fmt.cancelled_order_reason).alias("reason"),
                F.regexp_extract(description, cancelled, 1).alias("order_number"),
            ),
        )
        .when(
            description.rlike(recook),
            F.struct(
                F.lit(fmt.recook_reason).alias("reason"),
                F.regexp_extract(description, recook, 1).alias("order_number"),
            ),
        )
        .otherwise(F.struct(F.lit("").alias("reason"), F.lit("").alias("order_number")))
    )


def _lines(descriptions: Column, amounts: Column, fmt: StatementFormat) -> Column:
    """Descriptions paired with amounts by position, truncated to the shorter list."""
    n = F.least(F.size(descriptions), F.size(amounts))
    pairs = F.arrays_zip(F.slice(descriptions, 1, n).alias("d"), F.slice(amounts, 1, n).alias("a"))

    def line(pair: Column, i: Column) -> Column:
        description = pair["d"]
        reason = classify_reason(description, fmt)
        return F.struct(
            (i + 1).cast("int").alias("position"),
            description.alias("description"),
            pair["a"].alias("amount"),
            reason["reason"].alias("reason"),
            reason["order_number"].alias("order_number"),
            description.contains(fmt.outside_scope_marker).alias("outside_scope"),
        )

    return F.transform(pairs, line)


def _sum_amounts(items: Column, field: str, keep=None) -> Column:
    """Exact sum of ``field`` over the array elements ``keep`` accepts (0 for none)."""
    chosen = F.filter(items, keep) if keep is not None else items
    return F.aggregate(chosen, zero(), lambda acc, x: (acc + x[field]).cast(MONEY_SQL))


def _refund_groups(lines: Column) -> Column:
    """Per order number named by outside-scope lines: signed sum and line count.

    One pass over the lines sorted by order number, so the cost stays near linear however
    many refunds a statement holds.
    """
    group = f"struct<order_number:string,refund_sum:{MONEY_SQL},n_lines:bigint>"
    named = F.filter(lines, lambda x: x["outside_scope"] & (x["order_number"] != ""))
    by_order = F.array_sort(F.transform(named, lambda x: F.struct(x["order_number"].alias("order_number"), x["amount"].alias("amount"))))

    def grouped(number: Column, total: Column, count: Column) -> Column:
        return F.struct(number.alias("order_number"), total.alias("refund_sum"), count.alias("n_lines")).cast(group)

    def add(acc: Column, x: Column) -> Column:
        same = acc["open"]["order_number"] == x["order_number"]
        total = (F.when(same, acc["open"]["refund_sum"]).otherwise(zero()) + x["amount"]).cast(MONEY_SQL)
        count = F.when(same, acc["open"]["n_lines"]).otherwise(F.lit(0)) + 1
        done = F.when(same, acc["done"]).otherwise(F.concat(acc["done"], F.array(acc["open"])))
        return F.struct(done.alias("done"), grouped(x["order_number"], total, count).alias("open"))

    start = F.struct(F.array().cast(f"array<{group}>").alias("done"), grouped(F.lit(""), zero(), F.lit(0)).alias("open"))
    whole = F.aggregate(by_order, start, add, lambda acc: F.concat(acc["done"], F.array(acc["open"])))
    return F.filter(whole, lambda g: g["order_number"] != "")


def _is_commission(line: Column) -> Column:
    return F.lower(line["description"]).contains("commission")


def is_marketing(line: Column) -> Column:
    """Whether an adjustment line counts as a marketing charge."""
    return ~_is_commission(line) & (line["reason"] == "")


# ------------------------------------------------------------------------------ parsing


def parse_statements_text(docs: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Statement text table → one row per statement with every parsed field.

    Adds: ``week_start``/``week_end`` (file-name week, null unless the name is a dated
    statement), ``statement_start``/``statement_end`` (printed period, both null unless
    both read), header figures, ``orders``, ``segment``, ``descriptions``, ``amounts``,
    ``lines``, ``refunds``, ``commission``, ``marketing`` and ``has_text``.  The input's
    ``pages`` and ``flow_text`` are dropped.
    """
    text = F.array_join(F.col("pages"), "\n")
    period = _first_page_period(F.col("pages"), fmt)
    start = parse_day_first_date(period["a"])
    end = parse_day_first_date(period["b"])
    both = start.isNotNull() & end.isNotNull()
    visible = r"(?U)\S"
    has_text = F.coalesce(F.col("flow_text"), F.lit("")).rlike(visible) | F.exists(
        F.coalesce(F.col("pages"), F.array().cast("array<string>")), lambda p: p.rlike(visible)
    )
    stage1 = with_name_week(docs, "source_file", fmt).select(
        "source_file",
        "received_at",
        "week_start",
        "week_end",
        has_text.alias("has_text"),
        F.when(both, start).alias("statement_start"),
        F.when(both, end).alias("statement_end"),
        F.regexp_replace(F.regexp_extract(text, fmt.order_count_pattern, 1), ",", "")
        .try_cast("bigint")
        .alias("reported_order_count"),
        _money_text(F.regexp_extract(text, fmt.total_sales_pattern, 1)).alias("reported_total_sales"),
        _money_text(F.regexp_extract(text, fmt.payout_pattern, 1)).alias("reported_you_receive"),
        parse_day_first_date(F.regexp_extract(text, fmt.payment_date_pattern, 1)).alias("payment_date"),
        _order_entries(text, fmt).alias("orders"),
        adjustment_section(F.col("flow_text"), fmt).alias("segment"),
    )
    stage2 = stage1.withColumns(
        {
            "descriptions": _descriptions(F.col("segment"), fmt),
            "amounts": _amounts(F.col("segment"), fmt),
        }
    )
    stage3 = stage2.withColumn("lines", _lines(F.col("descriptions"), F.col("amounts"), fmt))
    return stage3.withColumns(
        {
            "refunds": _refund_groups(F.col("lines")),
            "commission": _sum_amounts(F.col("lines"), "amount", _is_commission),
            "marketing": _sum_amounts(F.col("lines"), "amount", is_marketing),
        }
    )


def with_period(parsed: DataFrame) -> DataFrame:
    """Only statements whose printed period was read."""
    return parsed.where(F.col("statement_start").isNotNull())


# -------------------------------------------------------------- query-shaped operators


def statement_periods(parsed: DataFrame) -> DataFrame:
    return with_period(parsed).select("source_file", "statement_start", "statement_end")


def statement_headers(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "source_file",
        "statement_start",
        "statement_end",
        "reported_order_count",
        "reported_total_sales",
        "reported_you_receive",
        "payment_date",
    )


_STATEMENT_META = ["statement_start", "statement_end", "payment_date"]


def order_lines(parsed: DataFrame) -> DataFrame:
    """One ``Order`` row per numbered order line with a readable amount."""
    return (
        with_period(parsed)
        .select("source_file", *_STATEMENT_META, F.explode("orders").alias("o"))
        .select(
            "source_file",
            "o.je_order_id",
            "o.je_date",
            "o.order_type",
            "o.je_total",
            zero().alias("je_refund"),
            F.lit(ORDER).alias("transaction_type"),
            *_STATEMENT_META,
        )
    )


def adjustment_segments(parsed: DataFrame) -> DataFrame:
    return parsed.select("source_file", "segment")


def adjustment_descriptions(parsed: DataFrame) -> DataFrame:
    return parsed.select("source_file", "descriptions")


def adjustment_amounts(parsed: DataFrame) -> DataFrame:
    return parsed.select("source_file", "amounts")


def adjustment_reasons(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """Reason and order number of every description, with its 1-based position."""
    return (
        parsed.select("source_file", F.posexplode("descriptions").alias("i", "description"))
        .withColumn("r", classify_reason(F.col("description"), fmt))
        .select(
            "source_file",
            (F.col("i") + 1).cast("int").alias("position"),
            "description",
            "r.reason",
            "r.order_number",
        )
    )


def adjustment_lines(parsed: DataFrame) -> DataFrame:
    """Every paired adjustment line with its statement's period and payment date."""
    return parsed.select("source_file", *_STATEMENT_META, F.explode("lines").alias("l")).select(
        "source_file",
        "l.position",
        "l.description",
        "l.amount",
        "l.reason",
        "l.order_number",
        "l.outside_scope",
        "statement_start",
        "statement_end",
        "payment_date",
    )


def commission_totals(parsed: DataFrame) -> DataFrame:
    return with_period(parsed).select("source_file", "commission")


def marketing_totals(parsed: DataFrame) -> DataFrame:
    return with_period(parsed).select("source_file", "marketing")


def refunds_by_order(parsed: DataFrame) -> DataFrame:
    """Per statement and named order: signed sum and count of outside-scope lines."""
    return (
        with_period(parsed)
        .select("source_file", F.explode("refunds").alias("r"))
        .select("source_file", "r.order_number", "r.refund_sum", "r.n_lines")
    )


def _refund_entries(refunds: Column) -> Column:
    return F.transform(
        refunds,
        lambda r: F.struct(
            r["order_number"].try_cast("bigint").alias("je_order_id"),
            (-r["refund_sum"]).cast(MONEY_SQL).alias("je_refund"),
        ),
    )


def refund_rows(parsed: DataFrame) -> DataFrame:
    """One ``Refund`` row per refunded order (kept even when it nets to zero); no VAT."""
    return (
        with_period(parsed)
        .select("source_file", *_STATEMENT_META, F.explode(_refund_entries(F.col("refunds"))).alias("r"))
        .select(
            "source_file",
            "r.je_order_id",
            F.col("statement_start").alias("je_date"),
            F.lit(REFUND).alias("order_type"),
            zero().alias("je_total"),
            "r.je_refund",
            F.lit(REFUND).alias("transaction_type"),
            *_STATEMENT_META,
        )
    )


def fee_with_vat(net: Column, fmt: StatementFormat = DEFAULT_FORMAT) -> Column:
    """A printed charge as the ledger carries it: negative and with VAT."""
    return round_money(net * F.lit(-(1 + fmt.vat_rate)).cast("decimal(4,2)"))


def _fee_entries(commission: Column, marketing: Column, fmt: StatementFormat) -> Column:
    fees = F.array(
        F.struct(F.lit(COMMISSION).alias("kind"), commission.alias("net")),
        F.struct(F.lit(MARKETING).alias("kind"), marketing.alias("net")),
    )
    return F.transform(
        F.filter(fees, lambda f: f["net"] != 0),
        lambda f: F.struct(f["kind"].alias("kind"), fee_with_vat(f["net"], fmt).alias("je_total")),
    )


def fee_rows(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """``Commission`` and ``Marketing`` rows (only when non-zero), VAT added."""
    return (
        with_period(parsed)
        .select(
            "source_file",
            *_STATEMENT_META,
            F.explode(_fee_entries(F.col("commission"), F.col("marketing"), fmt)).alias("f"),
        )
        .select(
            "source_file",
            F.col("f.kind").alias("transaction_type"),
            F.lit(None).cast("bigint").alias("je_order_id"),
            F.col("statement_start").alias("je_date"),
            F.col("f.kind").alias("order_type"),
            "f.je_total",
            zero().alias("je_refund"),
            *_STATEMENT_META,
        )
    )


def ledger_entries(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> Column:
    """All ledger rows of one statement as one array: orders, then refunds, then fees."""

    def shape(order_id, date, order_type, total, refund, kind):
        return F.struct(
            order_id.cast("bigint").alias("je_order_id"),
            date.cast("date").alias("je_date"),
            order_type.alias("order_type"),
            total.cast(MONEY_SQL).alias("je_total"),
            refund.cast(MONEY_SQL).alias("je_refund"),
            kind.alias("transaction_type"),
        )

    start = F.col("statement_start")
    orders = F.transform(
        F.col("orders"),
        lambda o: shape(o["je_order_id"], o["je_date"], o["order_type"], o["je_total"], zero(), F.lit(ORDER)),
    )
    refunds = F.transform(
        _refund_entries(F.col("refunds")),
        lambda r: shape(r["je_order_id"], start, F.lit(REFUND), zero(), r["je_refund"], F.lit(REFUND)),
    )
    fees = F.transform(
        _fee_entries(F.col("commission"), F.col("marketing"), fmt),
        lambda f: shape(F.lit(None), start, f["kind"], f["je_total"], zero(), f["kind"]),
    )
    return F.concat(orders, refunds, fees)


def build_ledger(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ledger of the given parsed statements: a bag union of their order, refund and
    fee rows, produced by one ``explode`` (one pass, no shuffle).  Statements without a
    printed period contribute nothing.  Statement columns in ``keep`` follow the ledger's."""
    return (
        with_period(parsed)
        .select("source_file", *_STATEMENT_META, *keep, F.explode(ledger_entries(parsed, fmt)).alias("e"))
        .select(
            "e.je_order_id",
            "e.je_date",
            "e.order_type",
            "e.je_total",
            "e.je_refund",
            "e.transaction_type",
            "source_file",
            *_STATEMENT_META,
            *keep,
        )
    )


# ------------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) stating what
# the jobs above return; the tests compare each job with its statement.

ADJUSTMENT_SEGMENTS_SQL = r"""
SELECT source_file,
       CASE WHEN s > 0 AND e > 0 THEN substr(tail, 1, e - 1) ELSE '' END AS segment
FROM (
  SELECT source_file, s, tail, instr(tail, 'Subtotal') AS e
  FROM (
    SELECT source_file, instr(flow_text, 'Commission to Just Eat') AS s,
           substr(flow_text, greatest(instr(flow_text, 'Commission to Just Eat'), 1)) AS tail
    FROM statement_docs
  )
)
"""


def _day_first_date_sql(text: str) -> str:
    """DuckDB expression reading a printed day-first date, as ``parse_day_first_date``."""
    t = rf"trim(regexp_replace({text}, '\s+', ' ', 'g'))"
    year = rf"regexp_extract({t}, '^(\d{{1,2}})/(\d{{1,2}})/(\d+)$', 3)"
    return (
        f"coalesce(CAST(try_strptime({t}, '%d %b %Y') AS DATE), CAST(try_strptime({t}, '%d %B %Y') AS DATE), "
        f"CASE WHEN length({year}) = 4 THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) "
        rf"WHEN length({year}) = 2 THEN CAST(try_strptime(regexp_replace({t}, '/(\d{{2}})$', '/20\1'), "
        f"'%d/%m/%Y') AS DATE) END)"
    )


_PERIOD_WORDS_SQL = r"(\d{1,2}\s+[A-Za-z]{3,}\s+\d{4})\s*[-–to]+\s*(\d{1,2}\s+[A-Za-z]{3,}\s+\d{4})"
_PERIOD_NUMERIC_SQL = r"(\d{1,2}/\d{1,2}/\d{2,4})\s*[-–to]+\s*(\d{1,2}/\d{1,2}/\d{2,4})"

STATEMENT_HEADERS_SQL = rf"""
WITH pg AS (
  SELECT source_file, unnest(pages) AS page, unnest(generate_series(1, len(pages))) AS i
  FROM statement_docs
),
per_page AS (
  SELECT source_file, i,
         regexp_extract(page, '(?i){_PERIOD_WORDS_SQL}', 1) AS wa,
         regexp_extract(page, '(?i){_PERIOD_WORDS_SQL}', 2) AS wb,
         regexp_extract(page, '(?i){_PERIOD_NUMERIC_SQL}', 1) AS na,
         regexp_extract(page, '(?i){_PERIOD_NUMERIC_SQL}', 2) AS nb
  FROM pg
),
first_page AS (
  SELECT source_file,
         arg_min(CASE WHEN wa <> '' THEN wa ELSE na END, i) AS a,
         arg_min(CASE WHEN wa <> '' THEN wb ELSE nb END, i) AS b
  FROM per_page WHERE wa <> '' OR na <> ''
  GROUP BY source_file
),
period AS (
  SELECT source_file, {_day_first_date_sql("a")} AS s, {_day_first_date_sql("b")} AS e FROM first_page
),
texts AS (SELECT source_file, array_to_string(pages, chr(10)) AS t FROM statement_docs)
SELECT x.source_file,
       CASE WHEN p.s IS NOT NULL AND p.e IS NOT NULL THEN p.s END AS statement_start,
       CASE WHEN p.s IS NOT NULL AND p.e IS NOT NULL THEN p.e END AS statement_end,
       TRY_CAST(replace(regexp_extract(t, '(?i)Number\s+of\s+orders\s+([\d,]+)', 1), ',', '') AS BIGINT)
         AS reported_order_count,
       TRY_CAST(replace(regexp_extract(t, '(?is)Total\s+sales.*?£\s*([\d,]+\.\d{{2}})', 1), ',', '')
         AS DECIMAL(18,2)) AS reported_total_sales,
       TRY_CAST(replace(regexp_extract(t, '(?is)You\s+will\s+receive.*?£\s*([\d,]+\.\d{{2}})', 1), ',', '')
         AS DECIMAL(18,2)) AS reported_you_receive,
       {_day_first_date_sql(r"regexp_extract(t, '(?i)paid\s+on\s+(\d{1,2}\s+[A-Za-z]{3,}\s+\d{4})', 1)")}
         AS payment_date
FROM texts x LEFT JOIN period p USING (source_file)
"""

STATEMENT_PERIODS_SQL = f"""
SELECT source_file, statement_start, statement_end
FROM ({STATEMENT_HEADERS_SQL})
WHERE statement_start IS NOT NULL
"""

_ORDER_LINE_SQL = r"(?m)^\s*\d+\s+(\d{2}/\d{2}/\d{2})\s+(\d+)\s+([A-Za-z/&\-]+)\s+(.*)$"

ORDER_LINES_SQL = rf"""
WITH h AS ({STATEMENT_HEADERS_SQL}),
m AS (
  SELECT source_file, array_to_string(pages, chr(10)) AS t FROM statement_docs
),
g AS (
  SELECT source_file,
         regexp_extract_all(t, '{_ORDER_LINE_SQL}', 1) AS g1,
         regexp_extract_all(t, '{_ORDER_LINE_SQL}', 2) AS g2,
         regexp_extract_all(t, '{_ORDER_LINE_SQL}', 3) AS g3,
         regexp_extract_all(t, '{_ORDER_LINE_SQL}', 4) AS g4
  FROM m
),
lines AS (
  SELECT source_file, unnest(g1) AS d, unnest(g2) AS id, unnest(g3) AS kind, unnest(g4) AS rest FROM g
),
typed AS (
  SELECT source_file, TRY_CAST(id AS BIGINT) AS je_order_id,
         CAST(try_strptime(regexp_replace(d, '/(\d{{2}})$', '/20\1'), '%d/%m/%Y') AS DATE) AS je_date,
         kind AS order_type,
         TRY_CAST(replace(list_last(regexp_extract_all(rest, '£\s*([\d.,]+)', 1)), ',', '') AS DECIMAL(18,2))
           AS je_total
  FROM lines
)
SELECT t.source_file, je_order_id, je_date, order_type, je_total, CAST(0 AS DECIMAL(18,2)) AS je_refund,
       'Order' AS transaction_type, h.statement_start, h.statement_end, h.payment_date
FROM typed t JOIN h USING (source_file)
WHERE h.statement_start IS NOT NULL AND je_total IS NOT NULL
"""

_SIGNED_AMOUNT_SQL = r"([\-]?)\s*£\s*([0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2})"

ADJUSTMENT_AMOUNTS_SQL = rf"""
WITH seg AS ({ADJUSTMENT_SEGMENTS_SQL}),
found AS (
  SELECT source_file,
         regexp_extract_all(replace(segment, '–', '-'), '{_SIGNED_AMOUNT_SQL}', 1) AS signs,
         regexp_extract_all(replace(segment, '–', '-'), '{_SIGNED_AMOUNT_SQL}', 2) AS numbers
  FROM seg
)
SELECT source_file,
       CAST(list_transform(generate_series(1, len(numbers)), lambda i:
         CASE WHEN signs[i] = '-' THEN -CAST(replace(numbers[i], ',', '') AS DECIMAL(18,2))
              ELSE CAST(replace(numbers[i], ',', '') AS DECIMAL(18,2)) END) AS DECIMAL(18,2)[]) AS amounts
FROM found
"""

# White space as Unicode defines it (what a Unicode-aware "\s" matches).
_UNICODE_SPACE_SQL = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_LINE_BREAKS_SQL = r"\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]"
_INLINE_AMOUNT_SQL = r"[–\-]?\s*£\s*[0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2}"

ADJUSTMENT_DESCRIPTIONS_SQL = rf"""
WITH seg AS ({ADJUSTMENT_SEGMENTS_SQL}),
split AS (
  SELECT source_file, regexp_split_to_array(segment, '{_LINE_BREAKS_SQL}') AS parts FROM seg
),
raw AS (
  SELECT source_file, unnest(parts) AS line, unnest(generate_series(1, len(parts))) AS i FROM split
),
collapsed AS (
  SELECT source_file, i, trim(regexp_replace(line, '{_UNICODE_SPACE_SQL}', ' ', 'g')) AS line FROM raw
),
kept AS (
  SELECT source_file, i,
         trim(regexp_replace(regexp_replace(line, '{_INLINE_AMOUNT_SQL}', '', 'g'), ' {{2,}}', ' ', 'g')) AS line
  FROM collapsed
  WHERE line <> '' AND NOT regexp_full_match(line, '{_INLINE_AMOUNT_SQL}')
),
numbered AS (
  SELECT source_file, i, line,
         sum(CASE WHEN regexp_matches(line, '^\p{{Lu}}') THEN 1 ELSE 0 END)
           OVER (PARTITION BY source_file ORDER BY i ROWS UNBOUNDED PRECEDING) AS entry
  FROM kept WHERE line <> ''
),
entries AS (
  SELECT source_file, entry, string_agg(line, ' ' ORDER BY i) AS description
  FROM numbered GROUP BY source_file, entry
),
per_file AS (
  SELECT source_file, list(description ORDER BY entry) AS descriptions FROM entries GROUP BY source_file
)
SELECT s.source_file, coalesce(p.descriptions, CAST([] AS VARCHAR[])) AS descriptions
FROM seg s LEFT JOIN per_file p USING (source_file)
"""

_CUSTOMER_COMPENSATION_SQL = r"(?i)Customer compensation for (.*?) query (\d+)"
_CANCELLED_ORDER_SQL = r"(?i)Restaurant\s+Comp\s*[-–]?\s*Cancelled\s+Order\s*[-–\s]*?(\d+)"
_RECOOK_SQL = r"(?i)Order\s*ID[:\s]*([0-9]+)\s*[-–]\s*Partner\s+Compensation\s+Recook"

ADJUSTMENT_REASONS_SQL = rf"""
WITH d AS ({ADJUSTMENT_DESCRIPTIONS_SQL}),
x AS (
  SELECT source_file, unnest(descriptions) AS description,
         unnest(generate_series(1, len(descriptions))) AS position
  FROM d
)
SELECT source_file, CAST(position AS INTEGER) AS position, description,
       CASE WHEN regexp_matches(description, '{_CUSTOMER_COMPENSATION_SQL}')
              THEN trim(regexp_extract(description, '{_CUSTOMER_COMPENSATION_SQL}', 1))
            WHEN regexp_matches(description, '{_CANCELLED_ORDER_SQL}') THEN 'Restaurant Comp - Cancelled Order'
            WHEN regexp_matches(description, '{_RECOOK_SQL}') THEN 'Partner Compensation Recook'
            ELSE '' END AS reason,
       CASE WHEN regexp_matches(description, '{_CUSTOMER_COMPENSATION_SQL}')
              THEN regexp_extract(description, '{_CUSTOMER_COMPENSATION_SQL}', 2)
            WHEN regexp_matches(description, '{_CANCELLED_ORDER_SQL}')
              THEN regexp_extract(description, '{_CANCELLED_ORDER_SQL}', 1)
            WHEN regexp_matches(description, '{_RECOOK_SQL}') THEN regexp_extract(description, '{_RECOOK_SQL}', 1)
            ELSE '' END AS order_number
FROM x
"""

ADJUSTMENT_LINES_SQL = rf"""
WITH r AS ({ADJUSTMENT_REASONS_SQL}),
a AS ({ADJUSTMENT_AMOUNTS_SQL}),
h AS ({STATEMENT_HEADERS_SQL})
SELECT r.source_file, r.position, r.description, a.amounts[r.position] AS amount, r.reason, r.order_number,
       contains(r.description, 'Outside the scope of VAT') AS outside_scope,
       h.statement_start, h.statement_end, h.payment_date
FROM r JOIN a USING (source_file) JOIN h USING (source_file)
WHERE r.position <= len(a.amounts)
"""

# Adjustment lines of statements with a printed period.
_PERIOD_LINES_SQL = f"SELECT * FROM ({ADJUSTMENT_LINES_SQL}) WHERE statement_start IS NOT NULL"

COMMISSION_TOTALS_SQL = f"""
WITH p AS ({STATEMENT_PERIODS_SQL}), l AS ({_PERIOD_LINES_SQL})
SELECT p.source_file,
       CAST(coalesce(sum(l.amount) FILTER (WHERE contains(lower(l.description), 'commission')), 0)
            AS DECIMAL(18,2)) AS commission
FROM p LEFT JOIN l USING (source_file)
GROUP BY p.source_file
"""

MARKETING_TOTALS_SQL = f"""
WITH p AS ({STATEMENT_PERIODS_SQL}), l AS ({_PERIOD_LINES_SQL})
SELECT p.source_file,
       CAST(coalesce(sum(l.amount) FILTER (
         WHERE NOT contains(lower(l.description), 'commission') AND l.reason = ''), 0) AS DECIMAL(18,2)) AS marketing
FROM p LEFT JOIN l USING (source_file)
GROUP BY p.source_file
"""

FEE_ROWS_SQL = f"""
WITH h AS ({STATEMENT_HEADERS_SQL}),
fees AS (
  SELECT source_file, 'Commission' AS kind, commission AS total FROM ({COMMISSION_TOTALS_SQL})
  UNION ALL
  SELECT source_file, 'Marketing', marketing FROM ({MARKETING_TOTALS_SQL})
)
SELECT f.source_file, f.kind AS transaction_type, CAST(NULL AS BIGINT) AS je_order_id, h.statement_start AS je_date,
       f.kind AS order_type, CAST(round(-1.20 * f.total, 2) AS DECIMAL(18,2)) AS je_total,
       CAST(0 AS DECIMAL(18,2)) AS je_refund, h.statement_start, h.statement_end, h.payment_date
FROM fees f JOIN h USING (source_file)
WHERE f.total <> 0
"""

REFUNDS_BY_ORDER_SQL = f"""
SELECT source_file, order_number, CAST(sum(amount) AS DECIMAL(18,2)) AS refund_sum, count(*) AS n_lines
FROM ({_PERIOD_LINES_SQL})
WHERE outside_scope AND order_number <> ''
GROUP BY source_file, order_number
"""

REFUND_ROWS_SQL = f"""
WITH h AS ({STATEMENT_HEADERS_SQL})
SELECT r.source_file, TRY_CAST(r.order_number AS BIGINT) AS je_order_id, h.statement_start AS je_date,
       'Refund' AS order_type, CAST(0 AS DECIMAL(18,2)) AS je_total, CAST(-r.refund_sum AS DECIMAL(18,2)) AS je_refund,
       'Refund' AS transaction_type, h.statement_start, h.statement_end, h.payment_date
FROM ({REFUNDS_BY_ORDER_SQL}) r JOIN h USING (source_file)
"""


def statement_files_sql(listing: str = "inbox_files") -> str:
    """DuckDB SQL keeping the statement files of ``listing`` (a relation with ``path``)
    with the statement week read from each file name."""
    return _STATEMENT_FILES_SQL.replace("{listing}", listing)


_STATEMENT_FILES_SQL = r"""
SELECT path, week_start, week_start + 6 AS week_end
FROM (
  SELECT path,
         CAST(try_strptime(
           CASE WHEN length(y) = 2 THEN '20' || y ELSE y END || '-' || m || '-' || d,
           '%Y-%m-%d') AS DATE) AS week_start
  FROM (
    SELECT path,
           regexp_extract(name, '(\d{4}|\d{2})[.\-](\d{2})[.\-](\d{2})', 1) AS y,
           regexp_extract(name, '(\d{4}|\d{2})[.\-](\d{2})[.\-](\d{2})', 2) AS m,
           regexp_extract(name, '(\d{4}|\d{2})[.\-](\d{2})[.\-](\d{2})', 3) AS d
    FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM {listing})
    WHERE contains(lower(name), 'je statement') AND suffix(lower(name), '.pdf')
  )
  WHERE y <> ''
)
WHERE week_start IS NOT NULL
"""


# Statements the ledger keeps: a dated statement file name and a printed period.
KEPT_STATEMENTS_SQL = f"""
SELECT p.source_file
FROM ({STATEMENT_PERIODS_SQL}) p
JOIN ({statement_files_sql("(SELECT source_file AS path FROM statement_docs)")}) f ON f.path = p.source_file
"""

PARSE_STATEMENTS_SQL = f"""
WITH kept AS ({KEPT_STATEMENTS_SQL}),
rows AS (
  SELECT je_order_id, je_date, order_type, je_total, je_refund, transaction_type, source_file,
         statement_start, statement_end, payment_date FROM ({ORDER_LINES_SQL})
  UNION ALL
  SELECT je_order_id, je_date, order_type, je_total, je_refund, transaction_type, source_file,
         statement_start, statement_end, payment_date FROM ({REFUND_ROWS_SQL})
  UNION ALL
  SELECT je_order_id, je_date, order_type, je_total, je_refund, transaction_type, source_file,
         statement_start, statement_end, payment_date FROM ({FEE_ROWS_SQL})
)
SELECT rows.* FROM rows JOIN kept USING (source_file)
"""
