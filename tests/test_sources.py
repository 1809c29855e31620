"""Readers: drifting CSV exports and statement files (all files are made up by the test)."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillroll.sources import extract_statement_text, scan_statements, scan_warehouse_csv
from tillroll.sources.statement_files import MissingDecoder
from tillroll.sources.warehouse_csv import export_rows, skipped_exports


def test_csv_columns_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(folder, "dwh_orders_2025_01.csv"), "w", encoding="utf-8") as f:
        f.write("﻿order_id,mp_order_id,total\n1,1001,10.00\n2,\"10,02\",20.00\n2,\"10,02\",20.00\n")
    with open(os.path.join(folder, "dwh_orders_2025_02.csv"), "w", encoding="utf-8") as f:
        f.write("total,order_id,mp_order_id,tips_amount\n30.00,3,1003,1.50\n")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not an export\n")
    rows = sorted(
        (r["order_id"], r["mp_order_id"], r["total"], r["tips_amount"], r["export_file"])
        for r in export_rows(scan_warehouse_csv(spark, folder)).collect()
    )
    assert rows == [
        ("1", "1001", "10.00", None, "dwh_orders_2025_01.csv"),
        ("2", "10,02", "20.00", None, "dwh_orders_2025_01.csv"),
        ("2", "10,02", "20.00", None, "dwh_orders_2025_01.csv"),
        ("3", "1003", "30.00", "1.50", "dwh_orders_2025_02.csv"),
    ]


def test_odd_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    made_up = {
        "dwh Oct 2025+50%.CSV": 'order_id,location_name,total\r\n1,"Quay ""A"",\nNorth",N/A\r\n\r\n2, Ém \r\n'.encode(),
        "empty.csv": b"\r\n",
        "header.csv": b"order_id,total\n",
        "latin.csv": "order_id\nÉ\n".encode("latin-1"),
        "long.csv": b"order_id,total\n1,2\n1,2,3\n",
    }
    for name, content in made_up.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    parsed = scan_warehouse_csv(spark, folder)
    rows = sorted((r.order_id, r.location_name, r.total, r.export_file) for r in export_rows(parsed).collect())
    name = "dwh Oct 2025+50%.CSV"
    assert rows == [("1", 'Quay "A",\nNorth', None, name), ("2", " Ém ", None, name)]
    assert {tuple(r) for r in skipped_exports(parsed).collect()} == {
        ("empty.csv", "empty file"),
        ("latin.csv", "not UTF-8"),
        ("long.csv", "a record has more fields than the header"),
    }


def test_bad_files_are_reported_and_a_missing_decoder_stops_the_job(spark):
    folder = tempfile.mkdtemp(prefix="inbox-")
    os.makedirs(os.path.join(folder, "JE Statement archive"))
    for name in ("25.10.20 - JE Statement.pdf", "JE Statement archive/invoice.pdf"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"made up")

    def broken(content: bytes):
        raise ValueError("cut short")

    def missing(content: bytes):
        raise MissingDecoder("no library")

    files = scan_statements(spark, folder)
    rows = extract_statement_text(files, broken, root="file:" + folder).collect()
    assert [(r.source_file, r.pages, r.decode_error) for r in rows] == [("25.10.20 - JE Statement.pdf", [], "ValueError: cut short")]
    with pytest.raises(Exception, match="no library"):
        extract_statement_text(files, missing).collect()


def test_statement_files_decode_with_a_supplied_extractor(spark):
    folder = tempfile.mkdtemp(prefix="inbox-")
    os.makedirs(os.path.join(folder, "acct_1"))
    # Plain-text stand-ins for PDFs, made up for the test: pages separated by form feeds.
    with open(os.path.join(folder, "acct_1", "25.10.20 - JE Statement.pdf"), "wb") as f:
        f.write("20 Oct 2025 - 26 Oct 2025\fpage two".encode())
    with open(os.path.join(folder, "acct_1", "25.10.20 - Invoice.pdf"), "wb") as f:
        f.write(b"an invoice")

    def text_extractor(content: bytes):
        text = content.decode()
        return text.split("\f"), text.replace("\f", "\n")

    files = scan_statements(spark, folder)
    rows = extract_statement_text(files, text_extractor, root="file:" + folder).collect()
    assert len(rows) == 1
    assert rows[0]["source_file"] == "acct_1/25.10.20 - JE Statement.pdf"
    assert list(rows[0]["pages"]) == ["20 Oct 2025 - 26 Oct 2025", "page two"]
