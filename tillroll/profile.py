"""Statement format profile: every literal the parsers depend on, kept in one place.

The marketplace's statements are read with regular expressions (Java syntax, as Spark's
``regexp_*`` functions use it).  The values below must match the statement layout exactly,
so they are stated plainly here rather than spread through the operators.  A second
marketplace or a layout change means a second ``StatementFormat`` instance, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Regex flag prefixes.  ``(?d)`` makes only "\n" a line terminator, so a "\r" before a
# line break stays part of the line as it would in a plain-text reader.
_I = "(?i)"
_IS = "(?is)"
_M = "(?md)"


@dataclass(frozen=True)
class StatementFormat:
    """Markers, patterns and rates of one marketplace's weekly settlement statement."""

    # File names: "<yy.MM.dd> - JE Statement.pdf"; dashes and 4-digit years also occur.
    statement_name_marker: str = "JE Statement"
    statement_extension: str = ".pdf"
    name_date_pattern: str = r"(\d{4}|\d{2})[.\-](\d{2})[.\-](\d{2})"

    # Printed statement period, e.g. "20 Oct 2025 - 26 Oct 2025" or "20/10/2025 to 26/10/2025".
    period_words_pattern: str = (
        _I + r"(\d{1,2}\s+[A-Za-z]{3,}\s+\d{4})\s*[-–to]+\s*(\d{1,2}\s+[A-Za-z]{3,}\s+\d{4})"
    )
    period_numeric_pattern: str = (
        _I + r"(\d{1,2}/\d{1,2}/\d{2,4})\s*[-–to]+\s*(\d{1,2}/\d{1,2}/\d{2,4})"
    )

    # Header figures.
    order_count_pattern: str = _I + r"Number\s+of\s+orders\s+([\d,]+)"
    total_sales_pattern: str = _IS + r"Total\s+sales.*?£\s*([\d,]+\.\d{2})"
    payout_pattern: str = _IS + r"You\s+will\s+receive.*?£\s*([\d,]+\.\d{2})"
    payment_date_pattern: str = _I + r"paid\s+on\s+(\d{1,2}\s+[A-Za-z]{3,}\s+\d{4})"

    # Numbered order lines: "n dd/mm/yy ORDER_ID Type £amount [£amount]".
    order_line_pattern: str = (
        _M + r"^\s*\d+\s+(\d{2}/\d{2}/\d{2})\s+(\d+)\s+([A-Za-z/&\-]+)\s+(.*)$"
    )
    order_amount_pattern: str = r"[£]\s*([\d.,]+)"

    # Adjustment section of the flowing-text rendering.
    segment_start: str = "Commission to Just Eat"
    segment_end: str = "Subtotal"
    # An amount inside a description line (removed from the description text).
    description_amount_pattern: str = r"[–\-]?\s*£\s*[0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2}"
    # A signed adjustment amount; group 1 is the sign, group 2 the number.
    signed_amount_pattern: str = r"([\-]?)\s*£\s*([0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2})"
    en_dash: str = "–"

    # Compensation reasons, tried in this order; the last group is the order number.
    customer_compensation_pattern: str = _I + r"Customer compensation for (.*?) query (\d+)"
    cancelled_order_pattern: str = (
        _I + r"Restaurant\s+Comp\s*[-–]?\s*Cancelled\s+Order\s*[-–\s]*?(\d+)"
    )
    cancelled_order_reason: str = "Restaurant Comp - Cancelled Order"
    recook_pattern: str = _I + r"Order\s*ID[:\s]*([0-9]+)\s*[-–]\s*Partner\s+Compensation\s+Recook"
    recook_reason: str = "Partner Compensation Recook"

    # Refund lines carry this phrase (case-sensitive); they are outside the scope of VAT.
    outside_scope_marker: str = "Outside the scope of VAT"
    # Commission and marketing charges are printed net; the ledger carries them with VAT.
    vat_rate: Decimal = Decimal("0.20")

    # Output file names.
    ledger_export_suffix: str = "JE Order Level Detail.csv"
    report_export_suffix: str = "JE Reconciliation.csv"
    warehouse_export_name: str = "je_dwh_all.csv"


DEFAULT_FORMAT = StatementFormat()


# Warehouse export columns renamed on ingest (raw name -> combined-table name).  Columns
# not listed keep their names.
WAREHOUSE_RENAMES: dict[str, str] = {
    "id_obfuscated": "gp_order_id_obfuscated",
    "order_id": "gp_order_id",
    "partner_customer_order_number": "je_order_id",
    "ops_day": "gp_date",
    "alc_products_total_price_local": "alcohol_products_total",
    "non_alc_products_total_price_local": "non_alcohol_products_total",
    "total_inc_tips_local": "total_excl_bag_fee",
    "total": "total_incl_bag_fee",
}

__all__ = ["StatementFormat", "DEFAULT_FORMAT", "WAREHOUSE_RENAMES"]
