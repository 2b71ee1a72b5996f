"""Split the text of one CSV file into records, the way a default pandas load sees it.

Per file: a leading byte-order mark is dropped; lines end in LF or CRLF; double quotes
enclose fields that may span lines, with ``""`` standing for one quote; empty lines are
skipped but counted.  The first record is the header.  This is the only per-row Python
of the upload jobs: everything else (header renaming, null tokens, padding, type
inference, rejection) is done with Spark expressions on the records it yields.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

BOM = "﻿"

LONE_RETURN = re.compile(r"\r(?!\n)")

#: The 19 missing-value spellings of a default pandas CSV load.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _physical_lines(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = text.find("\n", start)
        if end < 0:
            yield text[start:]
            return
        yield text[start : end + 1]
        start = end + 1


def split_records(content: str | None) -> Iterator[tuple[str, int, int, list[str] | None]]:
    """Yield ``(kind, record_no, line_no, fields)`` for one file.

    ``kind`` is ``header``, ``data`` or ``blank``; ``record_no`` is 0 for the header and
    counts data records from 1; ``line_no`` is the 1-based physical line where the record
    starts.  A file with no header yields a single ``empty`` row.
    """
    text = content or ""
    if text.startswith(BOM):
        text = text[len(BOM) :]
    # A field may be as long as the file.
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    # A carriage return without a line feed is data, which the reader would refuse: a character that the text lacks stands in.
    stand_in = ""
    if LONE_RETURN.search(text):
        stand_in = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
        text = LONE_RETURN.sub(stand_in, text)
    reader = csv.reader(_physical_lines(text), delimiter=",", quotechar='"', doublequote=True, strict=False)
    record_no = 0
    consumed = 0
    seen_header = False
    for fields in reader:
        if stand_in:
            fields = [field.replace(stand_in, "\r") for field in fields]
        line_no = consumed + 1
        consumed = reader.line_num
        if not fields:
            yield ("blank", None, line_no, None)
            continue
        if not seen_header:
            seen_header = True
            yield ("header", 0, line_no, fields)
        else:
            record_no += 1
            yield ("data", record_no, line_no, fields)
    if not seen_header:
        yield ("empty", None, None, None)
