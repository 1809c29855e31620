"""Ledgers from plain PDF files, which the tests write themselves."""

from __future__ import annotations

import datetime as dt
import random
import zlib

import pytest

from tests import rendered
from tests.reference_sql import bag
from tillroll.plans import jobs
from tillroll.sources.plain_pdf import plain_pdf_text

WEEK = dt.date(2024, 9, 23)


def _pdf(pages: list[list[list[str]]], rnd: random.Random, packed: bool) -> bytes:
    """A file whose pages show lines of text pieces, drawn in random order."""
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [%s] /Count %d >>" % (b" ".join(b"%d 0 R" % (3 + 2 * i) for i in range(len(pages))), len(pages))]
    for i, lines in enumerate(pages):
        drawn = []
        for row, pieces in enumerate(lines):
            for column, piece in enumerate(pieces):
                raw = piece.encode("cp1252")
                escaped = raw.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)").replace("£".encode("cp1252"), b"\\243")
                shown = b"<%s>" % raw.hex().encode() if rnd.random() < 0.3 else b"(%s)" % escaped
                drawn.append(b"BT /F1 9 Tf 1 0 0 1 %d %.1f Tm %s Tj ET" % (50 + 100 * column, 800 - 12.5 * row, shown))
        rnd.shuffle(drawn)
        stream = b"\n".join(drawn)
        stream = zlib.compress(stream) if packed else stream
        objects.append(b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (4 + 2 * i))
        objects.append(b"<< /Length %d %s>>\nstream\n%s\nendstream" % (len(stream), b"/Filter /FlateDecode " if packed else b"", stream))
    out, offsets = b"%PDF-1.4\n", []
    for number, body in enumerate(objects, 1):
        offsets.append(len(out))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    table = b"".join(b"%010d 00000 n \n" % o for o in offsets)
    return out + b"xref\n0 %d\n0000000000 65535 f \n%strailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (len(objects) + 1, table, len(objects) + 1, len(out))


def test_pages_lines_and_pieces():
    pages = [[["A (b) \\ c", "£5.00"], ["–", "£1.00"]], [], [["endobj stream Tj"]]]
    for seed in range(20):
        rnd = random.Random(seed)
        found = plain_pdf_text(_pdf(pages, rnd, packed=seed % 2 == 0))
        assert found == (["A (b) \\ c £5.00\n– £1.00", "", "endobj stream Tj"], "A (b) \\ c\n£5.00\n–\n£1.00\nendobj stream Tj")
    whole = _pdf(pages, rnd, True)
    for broken in (whole[:-40], whole[:200], b"", b"<html></html>"):
        with pytest.raises(ValueError):
            plain_pdf_text(broken)


def test_ledger_of_pdfs_equals_ledger_of_their_texts(spark, out_dir):
    rnd = random.Random(1)
    charges = [(rendered.refund(6001), "2.50"), ("Sponsored placement", "25.00")]
    texts = {f"acct_{n}/24.09.23 - JE Statement.pdf": rendered.statement(WEEK, [(n, "9.98"), (n + 1, "1,040.70")], charges) for n in range(5)}
    files = {name: _pdf([[[line] for line in text.split("\n")]], rnd, rnd.random() < 0.5) for name, text in texts.items()}
    files |= {"acct_8/24.09.23 - JE Statement.pdf": b"%PDF-1.4 cut", "JE Statement archive/invoice.pdf": files["acct_1/24.09.23 - JE Statement.pdf"]}
    rows = [(name, bytearray(content), dt.datetime(2024, 10, 1)) for name, content in files.items()]
    spark.createDataFrame(rows, "source_file string, content binary, received_at timestamp").write.parquet(f"{out_dir}/statement_pdfs.parquet")
    decoded = {r.source_file: r for r in jobs.decode_statement_pdfs(spark, out_dir).collect()}
    assert {name: r.page_text for name, r in decoded.items()} == texts | {"acct_8/24.09.23 - JE Statement.pdf": ""}
    assert [name for name, r in decoded.items() if r.decode_error] == ["acct_8/24.09.23 - JE Statement.pdf"]
    assert bag(jobs.parse_statement_pdfs(spark, out_dir).collect()) == bag(jobs.build_ledger_of(rendered.docs(spark, texts)).collect())


def test_given_files_parse_and_others_are_listed(spark, small_dir):
    import glob

    found = jobs.parse_statement_pdfs(spark, small_dir).select("source_file").distinct()
    skipped = spark.read.parquet(*glob.glob(f"{spark.conf.get('tillroll.output.dir')}/statement_pdfs/*/*/skipped_files"))
    assert skipped.where("reason is null").count() == 0
    named = spark.read.parquet(f"{small_dir}/statement_pdfs.parquet").where("source_file rlike 'JE Statement[^/]*[.]pdf$'")
    assert found.unionByName(skipped.select("source_file")).distinct().count() >= named.count() > found.count() > 0.8 * named.count()
