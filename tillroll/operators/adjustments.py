"""Adjustments paired with the amounts printed beside them, and what explains a payout that doesn't add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.operators import statements as S
from tillroll.operators import validation as V
from tillroll.profile import DEFAULT_FORMAT, StatementFormat
from tillroll.schemas import MONEY_SQL


def realign_adjustments(docs: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """One row per amount at a line's end of the page text, with the text before it as its description.

    Each description ends where its amount is printed, so an amount without text (description null) and a
    wrapped or capitalised line leave all other pairs alone.  Text after the last amount has a null amount.
    """
    segment = S.adjustment_section(F.array_join("pages", "\n"), fmt)
    sign, number = r"([–\-]?)\s*£\s*", r"([0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2})"
    at_line_end = r"(?=[^\S\r\n]*(?:[\r\n]|\z))"
    entry = F.lit(rf"(?s)(.*?)(?:{sign}{number}{at_line_end}|\z)")
    texts, signs, numbers = (F.regexp_extract_all("segment", entry, i) for i in (1, 2, 3))
    found = docs.select("source_file", segment.alias("segment")).select("source_file", F.arrays_zip(texts.alias("text"), signs.alias("sign"), numbers.alias("number")).alias("entries"))

    def described(e: Column) -> Column:
        text = F.trim(F.regexp_replace(e["text"], r"(?U)\s+", " "))
        amount = F.regexp_replace(e["number"], ",", "").try_cast(MONEY_SQL)
        return F.struct(F.nullif(text, F.lit("")).alias("description"), F.when(e["sign"] != "", -amount).otherwise(amount).alias("amount"))

    entries = F.filter(F.transform("entries", described), lambda e: e["description"].isNotNull() | e["amount"].isNotNull())
    rows = found.select("source_file", F.posexplode(entries).alias("i", "e")).select("source_file", (F.col("i") + 1).alias("position"), "e.*")
    text = F.coalesce("description", F.lit(""))
    reason = S.classify_reason(text, fmt)
    return rows.select(
        "source_file", "position", "description", F.col("amount").cast(MONEY_SQL).alias("amount"), reason["reason"].alias("reason"),
        reason["order_number"].alias("order_number"), text.contains(fmt.outside_scope_marker).alias("outside_scope"),
    )


def _possible_causes(parsed: DataFrame, fmt: StatementFormat) -> DataFrame:
    """Everything that may be amiss in a statement's payout, with the difference it would make."""
    entries = F.transform(S.ledger_entries(parsed, fmt), lambda e: F.struct(
        F.concat_ws(" ", e["transaction_type"], e["je_order_id"].cast("string")).alias("cause"), (e["je_total"] + e["je_refund"]).cast(MONEY_SQL).alias("amount")
    ))
    taxed = F.filter("lines", lambda x: S.is_marketing(x) & x["outside_scope"])
    vat = F.transform(taxed, lambda x: F.struct(F.lit("VAT").alias("cause"), round_money(x["amount"] * F.lit(-fmt.vat_rate)).alias("amount")))
    printed = F.struct(F.lit("Printed sales").alias("cause"), (-V.sales_variance()).cast(MONEY_SQL).alias("amount"))
    unsigned = F.struct(F.lit("Payout sign").alias("cause"), (F.col("reported_you_receive") * -2).cast(MONEY_SQL).alias("amount"))
    return parsed.select("source_file", "payout_variance", F.inline(F.concat(entries, vat, F.array(printed, unsigned))))


def explain_payout_variance(parsed: DataFrame, fmt: StatementFormat = DEFAULT_FORMAT) -> DataFrame:
    """The one or two items that account exactly for each payout that doesn't add up.

    Causes are counted per amount.  The two amounts of a pair add up to the variance, so both fall into
    one group named by the lesser of them, and pairs are counted without ever being formed.
    """
    gap = F.col("payout_variance")
    off = S.with_period(parsed).withColumn("payout_variance", V.payout_variance(fmt)).where(gap != 0)
    lesser = F.least(F.col("amount"), gap - F.col("amount"))
    is_lesser, halves = F.col("amount") == F.col("low"), F.col("low") * 2 == gap
    causes = _possible_causes(off, fmt).where("amount is not null").withColumn("low", lesser)
    groups = causes.groupBy("source_file", "payout_variance", "low").agg(
        F.count_if(F.col("amount") == gap).alias("single"), F.max(F.when(F.col("amount") == gap, F.col("cause"))).alias("single_cause"),
        F.count_if(is_lesser).alias("n_low"), F.count_if(~is_lesser).alias("n_high"), F.sort_array(F.array(F.min("cause"), F.max("cause"))).alias("pair"),
    )
    pairs = F.when(halves, F.expr("n_low * (n_low - 1) div 2")).otherwise(F.col("n_low") * F.col("n_high"))
    found = groups.withColumn("pairs", pairs).groupBy("source_file", "payout_variance").agg(
        F.sum("single").alias("singles"), F.sum("pairs").alias("pairs"), F.max("single_cause").alias("cause"), F.max(F.when(F.col("pairs") > 0, F.col("pair"))).alias("pair")
    )
    size = F.when(F.col("singles") > 0, 1).when(F.col("pairs") > 0, 2)
    number = F.when(size == 1, F.col("singles")).otherwise(F.col("pairs"))
    named = F.when(size == 1, F.array("cause")).otherwise(F.col("pair"))
    return found.select("source_file", "payout_variance", size.alias("n_causes"), number.alias("n_explanations"), F.when(number == 1, named).alias("causes"))


# ------------------------------------------------------------------- reference SQL

_CAUSES_SQL = f"""
SELECT source_file, concat_ws(' ', transaction_type, je_order_id) AS cause, je_total + je_refund AS amount FROM (
  SELECT source_file, transaction_type, je_order_id, je_total, je_refund FROM ({S.ORDER_LINES_SQL})
  UNION ALL SELECT source_file, transaction_type, je_order_id, je_total, je_refund FROM ({S.REFUND_ROWS_SQL})
  UNION ALL SELECT source_file, transaction_type, je_order_id, je_total, je_refund FROM ({S.FEE_ROWS_SQL}))
UNION ALL SELECT source_file, 'Printed sales', -sales_variance FROM ({V.VALIDATE_ORDER_TOTALS_SQL})
UNION ALL SELECT source_file, 'Payout sign', -2 * reported_you_receive FROM ({V.VALIDATE_PAYOUT_SQL})
UNION ALL SELECT source_file, 'VAT', round(-0.20 * amount, 2) FROM ({S.ADJUSTMENT_LINES_SQL})
  WHERE outside_scope AND reason = '' AND NOT contains(lower(description), 'commission')
"""

EXPLAIN_PAYOUT_VARIANCE_SQL = f"""
WITH off AS (SELECT source_file, payout_variance AS gap FROM ({V.VALIDATE_PAYOUT_SQL}) WHERE payout_variance <> 0),
c AS MATERIALIZED (SELECT *, row_number() OVER () AS i FROM ({_CAUSES_SQL}) JOIN off USING (source_file) WHERE amount IS NOT NULL),
e AS (
  SELECT source_file, 1 AS size, [cause] AS causes FROM c WHERE amount = gap
  UNION ALL
  SELECT a.source_file, 2, list_sort([a.cause, b.cause]) FROM c a JOIN c b ON a.source_file = b.source_file AND a.i < b.i AND a.amount + b.amount = a.gap
),
least AS (SELECT source_file, min(size) AS size FROM e GROUP BY source_file)
SELECT source_file, gap AS payout_variance, CAST(least.size AS INTEGER) AS n_causes, count(e.causes) AS n_explanations,
       CASE WHEN count(e.causes) = 1 THEN any_value(e.causes) END AS causes
FROM off LEFT JOIN least USING (source_file) LEFT JOIN e USING (source_file, size)
GROUP BY source_file, gap, least.size
"""
