"""Fees spread over orders, lost ids and explained payouts, on statements made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import defaultdict
from decimal import Decimal as D
from fractions import Fraction

from tests import rendered
from tillroll.operators import adjustments, fees, statements, stores

WEEK = dt.date(2024, 9, 23)
FILE = "acct_{}/24.09.23 - JE Statement.pdf"


def _apportioned(orders: list[tuple], fee: int) -> list[int] | None:
    """Largest-remainder shares in exact fractions, by statement order."""
    total = sum(o[2] for o in orders)
    if not total:
        return None
    exact = [Fraction(fee * o[2], total) for o in orders]
    shares = [int(e) for e in exact]
    first = sorted(range(len(orders)), key=lambda i: (-abs(exact[i] - shares[i]), *orders[i], i))
    for i in first[: abs(fee - sum(shares))]:
        shares[i] += 1 if fee > 0 else -1
    return shares


def test_shares_add_up_to_the_penny(spark):
    rnd = random.Random(4)
    given = {0: [(1, 0)], 1: [], 2: [(i % 900, 100 + i % 7) for i in range(4000)], 3: [(5, 333)] * 3, 4: [(1, 1), (2, 1), (3, 1)]}
    given |= {n: [(rnd.randrange(6), rnd.randrange(1, 500)) for _ in range(rnd.randrange(1, 12))] for n in range(5, 60)}
    marketing = {n: rnd.randrange(0, 3000) for n in given}
    files = {
        FILE.format(n): rendered.statement(WEEK, [(i, f"{p / 100:.2f}") for i, p in orders], [("Sponsored placement", f"{marketing[n] / 100:.2f}")])
        for n, orders in given.items()
    }
    parsed = statements.parse_statements_text(rendered.docs(spark, files))
    found = defaultdict(list)
    for r in fees.allocate_fees(parsed).collect():
        found[r.source_file].append((r.je_order_id, r.je_total, r.commission_share, r.marketing_share, r.net_total))
    for n, orders in given.items():
        rows = [(i, WEEK, p) for i, p in orders]
        # The rendered commission is £10.00; the ledger carries fees with 20% VAT.
        commission, charge = -1200, -int(D(marketing[n] * 12 / 10).quantize(D(1), "ROUND_HALF_UP"))
        shares = [_apportioned(rows, fee) for fee in (commission, charge)]
        money = lambda pence: D(pence) / 100
        want = [(i, money(p), *((None, None, None) if not shares[0] else (money(c), money(m), money(p + c + m)))) for (i, p), c, m in zip(orders, *(s or [0] * len(orders) for s in shares))]
        assert sorted(found[FILE.format(n)], key=str) == sorted(want, key=str), n
    unborne = {(r.source_file, r.transaction_type) for r in fees.unallocated_fees(parsed).collect()}
    assert unborne == {(FILE.format(n), kind) for n in (0, 1) for kind in ("Commission", "Marketing") if kind == "Commission" or marketing[n]}


def test_long_statements_cost_no_more_per_order(spark):
    """The same orders take about as long on one statement as on sixteen."""

    def seconds(n_files: int, n_orders: int) -> float:
        orders = "transform(sequence(1, {n}), i -> struct(cast(i as bigint) as je_order_id, date'2024-09-24' as je_date, cast(i % 90 + 1 as decimal(18,2)) as je_total))"
        parsed = spark.range(0, n_files, 1, 1).selectExpr(
            "cast(id as string) as source_file", "date'2024-09-23' as statement_start", f"{orders.format(n=n_orders)} as orders",
            "cast(-700.11 as decimal(18,2)) as commission", "cast(-90.07 as decimal(18,2)) as marketing",
        ).localCheckpoint()
        began = time.perf_counter()
        fees.allocate_fees(parsed).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - began

    seconds(16, 500)
    assert seconds(1, 8000) < 4 * seconds(16, 500) + 1


def test_ids_are_recovered_only_without_ambiguity(spark):
    day, other = dt.date(2024, 9, 24), dt.date(2024, 9, 25)
    latest = [  # number, store, day, amount, id of any version
        (1, " Mill Lane ", day, D("5.00"), None), (2, "MILL LANE", day, D("6.00"), None), (3, "mill lane", day, D("6.00"), None),
        (4, "Mill Lane", day, D("7.00"), None), (5, "Mill Lane", day, D("8.00"), 77), (6, None, day, D("5.00"), None), (7, "Quay", day, D("5.00"), None),
        (8, "Mill Lane", None, D("5.00"), None), (9, "Mill Lane", other, D("5.00"), None),
    ]
    warehouse = spark.createDataFrame(latest, "gp_order_id long, location_name string, created_at_day date, total_payment_with_tips_inc_vat decimal(18,2), any_mp_order_id long")
    lines = [("a/x.pdf", 900 + i, day, D("1.00"), "Mill Lane", True) for i in range(2)] + [("a/x.pdf", 950, day, D("1.00"), "Quay", True)]
    lines += [("a/x.pdf", n, d, D(t), None, False) for n, d, t in ((10, day, "5.00"), (10, day, "5.00"), (11, day, "6.00"), (12, day, "7.00"), (13, day, "7.00"), (14, day, "8.00"), (None, other, "5.00"))]
    lines += [("b/x.pdf", 20, other, D("5.00"), None, False)]
    matches = spark.createDataFrame(lines, "source_file string, je_order_id long, je_date date, je_total decimal(18,2), location_name string, in_warehouse boolean")
    assert [tuple(r) for r in stores.recover_order_ids(warehouse, matches).collect()] == [(1, 10, "MILL LANE", day, D("5.00"))]


def test_a_stray_amount_or_wrapped_line_shifts_no_other_pair(spark):
    refund = "Customer compensation for Missing Item query 12345\n(Outside the scope of VAT) £3.84"
    lines = ["Commission to Just Eat £30.84", refund, "Sponsored placement\nTop of list\t– £1,250.00 ", "Fee of £2.00 a week £4.00", "£9.99", "Recook £1.00", "no amount"]
    files = {"with": "\n".join([*lines, "Subtotal £0.00"]), "without": "\n".join([*lines[:4], *lines[5:], "Subtotal"]), "none": "£5.00", "empty": "Commission to Just EatSubtotal"}
    found = defaultdict(list)
    for r in sorted(adjustments.realign_adjustments(rendered.docs(spark, files)).collect(), key=lambda r: r.position):
        found[r.source_file].append(tuple(r)[2:])
    scope = "Customer compensation for Missing Item query 12345 (Outside the scope of VAT)"
    pairs = [
        ("Commission to Just Eat", D("30.84"), "", "", False), (scope, D("3.84"), "Missing Item", "12345", True),
        ("Sponsored placement Top of list", D("-1250.00"), "", "", False), ("Fee of £2.00 a week", D("4.00"), "", "", False),
        (None, D("9.99"), "", "", False), ("Recook", D("1.00"), "", "", False), ("no amount", None, "", "", False),
    ]
    assert found == {"with": pairs, "without": pairs[:4] + pairs[5:], "empty": [("Commission to Just Eat", None, "", "", False)]}


def test_planted_causes_of_a_payout_variance(spark):
    def explained(orders: list[tuple[int, str]], charges: list[tuple[str, str]], payout: str):
        docs = rendered.docs(spark, {FILE.format(1): rendered.statement(WEEK, orders, charges, payout)})
        return [(r.payout_variance, r.n_causes, r.n_explanations, r.causes) for r in adjustments.explain_payout_variance(statements.parse_statements_text(docs)).collect()]

    # Printed sales are £50.68 and commission £12.00 with VAT, which leaves £38.68.
    fifty = [(1, "20.11"), (2, "30.57")]
    assert explained(fifty, [], "38.68") == []
    assert explained(fifty, [], "18.57") == [(D("20.11"), 1, 1, ["Order 1"])]
    assert explained([(1, "20.11"), (2, "20.11"), (3, "10.46")], [], "18.57") == [(D("20.11"), 1, 2, None)]
    assert explained([(1, "20.11"), (2, "3.33"), (3, "27.24")], [], "15.24") == [(D("23.44"), 2, 1, ["Order 1", "Order 2"])]
    assert explained([(1, "5.00"), (2, "5.00"), (3, "40.68")], [], "28.68") == [(D("10.00"), 2, 1, ["Order 1", "Order 2"])]
    assert explained([(1, "5.00"), (2, "5.00"), (3, "5.00"), (4, "35.68")], [], "28.68") == [(D("10.00"), 2, 3, None)]
    assert explained(fifty, [], "0.07") == [(D("38.61"), None, 0, None)]
