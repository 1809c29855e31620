"""Text of plain PDF files: unencrypted, with a cross-reference table, text in one standard font.

That is what the marketplace's statement generator writes.  Other files need a PDF library (see
``statement_files.default_extractor``).
"""

from __future__ import annotations

import re
import zlib

_END = re.compile(rb"startxref\s+(\d+)\s+%%EOF\s*\Z")
_OBJECT = re.compile(rb"\s*(\d+)\s+\d+\s+obj\b(.*?)(endobj|stream\r?\n)", re.S)
_SHOWN = re.compile(rb"([-+.\d]+)\s+([-+.\d]+)\s+Tm\b|\(((?:[^\\()]|\\.|\((?:[^\\()]|\\.)*\))*)\)\s*Tj|<([\sA-Fa-f\d]*)>\s*Tj", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r?\n|.)", re.S)
_NAMED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


def _objects(content: bytes) -> tuple[dict[int, tuple[bytes, bytes]], int]:
    """Each object's dictionary and stream by its number, and the number of the root."""
    end = _END.search(content)
    if not content.startswith(b"%PDF-") or not end:
        raise ValueError("no PDF file" if not content.startswith(b"%PDF-") else "the file is cut short")
    table = content[int(end[1]) :]
    objects = {}
    for offset in re.findall(rb"(\d{10}) \d{5} n", table):
        found = _OBJECT.match(content, int(offset))
        stream = b""
        if found[3] != b"endobj":
            stream = content[found.end() : found.end() + int(re.search(rb"/Length\s+(\d+)", found[2])[1])]
            stream = zlib.decompress(stream) if b"/FlateDecode" in found[2] else stream
        objects[int(found[1])] = found[2], stream
    return objects, int(re.search(rb"/Root\s+(\d+)", table)[1])


def _linked(dictionary: bytes, key: bytes) -> list[int]:
    """Numbers of the objects that a key refers to, one or a list."""
    found = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", dictionary)
    return [int(n) for n in re.findall(rb"(\d+)\s+\d+\s+R", found[1])] if found else []


def _text(shown: bytes | None, digits: bytes | None) -> str:
    if shown is None:
        raw = bytes.fromhex(digits.decode())
    else:
        raw = _ESCAPE.sub(lambda m: bytes([int(m[1], 8) & 255]) if m[1][:1].isdigit() and m[1] < b"8" else _NAMED.get(m[1], m[1].strip(b"\r\n")), shown)
    return raw.decode("cp1252", "replace")


def _lines(stream: bytes) -> list[list[str]]:
    """Text pieces by height, from the top, each height from left to right."""
    pieces, place = [], (0.0, 0.0)
    for x, y, shown, digits in (m.groups() for m in _SHOWN.finditer(stream)):
        if x is not None:
            place = -float(y), float(x)
        else:
            pieces.append((*place, _text(shown, digits)))
    heights: dict[float, list[str]] = {}
    for height, _, text in sorted(pieces, key=lambda p: p[:2]):
        heights.setdefault(height, []).append(text)
    return list(heights.values())


def plain_pdf_text(content: bytes) -> tuple[list[str], str]:
    """Page texts, a line for each height, and all pieces of text in that order, each on its own line.

    Neither compression nor the order in which a page draws its pieces matters.  Raises ``ValueError`` for
    files that are cut short or no PDF.
    """
    objects, root = _objects(content)
    pages, waiting = [], _linked(objects[root][0], b"Pages")
    while waiting:
        dictionary = objects[waiting.pop(0)][0]
        kids = _linked(dictionary, b"Kids")
        if kids or re.search(rb"/Type\s*/Pages\b", dictionary):
            waiting = kids + waiting
        else:
            pages.append(_lines(b"\n".join(objects[n][1] for n in _linked(dictionary, b"Contents"))))
    return ["\n".join(" ".join(line) for line in page) for page in pages], "\n".join(t for page in pages for line in page for t in line)
