"""Statements rendered from known records, made up for the tests."""

from __future__ import annotations

import datetime as dt


def statement(monday: dt.date, orders: list[tuple[int, str]], charges: list[tuple[str, str]], payout: str = "1.00") -> str:
    """Text of one statement; a charge is a description and its amount."""
    sunday = monday + dt.timedelta(days=6)
    lines = [f"{monday:%d %b %Y} - {sunday:%d %b %Y}", f"Number of orders {len(orders)}", "Total sales £50.68",
             f"You will receive £{payout}", f"This will be paid on {sunday + dt.timedelta(days=3):%d %b %Y}", "# Date Order ID Type Amount"]
    lines += [f"{i} {monday:%d/%m/%y} {number} Delivery £{amount}" for i, (number, amount) in enumerate(orders, 1)]
    lines += ["Adjustments", "Commission to Just Eat", "£10.00"]
    for description, amount in charges:
        lines += [description, f"£{amount}"]
    return "\n".join([*lines, "Subtotal £0.00"])


def refund(number: int) -> str:
    return f"Customer compensation for Missing Item query {number}\n(Outside the scope of VAT)"


def docs(spark, files: dict[str, str]):
    rows = [(name, [text], text, dt.datetime(2025, 1, 1)) for name, text in files.items()]
    return spark.createDataFrame(rows, "source_file string, pages array<string>, flow_text string, received_at timestamp")
