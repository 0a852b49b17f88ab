"""Workbook exports (``.xlsx``, ``.xlsm``): first sheet, first row as the header.

Files are listed and read by Spark's ``binaryFile`` source, one file per
record, and decoded inside the executors (``mapInPandas``): a workbook is a
ZIP of XML parts, read here with the standard library. Shared strings, inline
strings, sparse cells and rows (gaps become empty ones), booleans, dates (serial
numbers with a date format, in the workbook's 1900 or 1904 system, as ISO text)
and the first sheet's position in the workbook are handled. The output has the same shape as
the tabular rows of the export tables: file name, row number (from 1, after
the header), header and cells, all as text, so the rest of the pipeline is
the same for CSV and workbook files.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
OUTPUT_SCHEMA = "path string, row_no long, header array<string>, cells array<string>"
_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Numbers of the built-in cell formats that show a date.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 34, 35, 36, *range(50, 59)}
_QUOTED_PARTS = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|_.|\*.')


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``C7``."""
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _date_styles(styles: ET.Element) -> set[int]:
    """The cell styles whose number format has a day, month or year."""
    own = {int(f.get("numFmtId")): _QUOTED_PARTS.sub("", f.get("formatCode") or "").lower()
           for f in styles.findall("m:numFmts/m:numFmt", NS)}
    dated = {n for n, code in own.items() if "d" in code or "y" in code or re.search("mmm", code)}
    formats = [int(x.get("numFmtId") or 0) for x in styles.findall("m:cellXfs/m:xf", NS)]
    return {i for i, n in enumerate(formats) if n in dated or n in _DATE_FORMATS and n not in own}


def _number_text(text: str, is_date: bool, from_1904: bool) -> str:
    """A date as ISO text without its time, a whole number without decimals, any other number as stored."""
    try:
        number = float(text)
        if is_date and number >= 0:
            days = int(number)
            # The 1900 system counts a 29 February 1900 that never was.
            start = date(1904, 1, 1) if from_1904 else date(1899, 12, 30) if days >= 60 else date(1899, 12, 31)
            return (start + timedelta(days)).isoformat()
        # Read exactly: a double no longer tells large numbers from their neighbours.
        return str(int(exact)) if number.is_integer() and (exact := Decimal(text)) == exact.to_integral_value() else text
    except (ValueError, OverflowError):
        return text


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet of a workbook up to the last filled one, cells as text (None when empty)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
        dated = _date_styles(ET.fromstring(z.read("xl/styles.xml"))) if "xl/styles.xml" in names else set()
        book = ET.fromstring(z.read("xl/workbook.xml"))
        settings = book.find("m:workbookPr", NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        first = book.find("m:sheets/m:sheet", NS)
        rid = first.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS) if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        sheet = ET.fromstring(z.read(path))
    rows: list[list[str | None]] = []
    filled = number = 0
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        before, number = number, int(row.get("r") or number + 1)
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", NS)):
            col = column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", NS)) if c.find("m:is", NS) is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind in (None, "n"):
                value = _number_text(v.text, int(c.get("s") or 0) in dated, from_1904)
            else:
                value = v.text[:10] if kind == "d" else v.text
            cells[col] = value
        if any(cells.values()):
            # Rows without any cell may be left out of the sheet; before the header they don't count.
            rows += [[] for _ in range(number - before - 1 if filled else 0)]
            rows.append([cells.get(i) for i in range(max(cells) + 1)])
            filled = len(rows)
        elif filled:
            rows += [[] for _ in range(number - before)]
    return rows[:filled]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = first_sheet_rows(bytes(content))
            if not rows:
                continue
            header = [h if h is not None else "" for h in rows[0]]
            for n, cells in enumerate(rows[1:], start=1):
                out.append((path, n, header, cells))
        yield pd.DataFrame(out, columns=["path", "row_no", "header", "cells"])


def read_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx``/``.xlsm`` file under ``paths``.

    Columns: path, file_name, row_no, header, cells.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xXmM]")
             .option("recursiveFileLookup", "true").load(paths).select("path", "content"))
    rows = files.mapInPandas(_decode, OUTPUT_SCHEMA)
    return rows.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                       "row_no", "header", "cells")
