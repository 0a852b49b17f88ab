"""Uploaded files kept whole: CSV and workbook details. All contents are made up."""

import io
import zipfile
from datetime import date
from decimal import Decimal

from ledgerspark.jobs.uploads import ledger_from_raw_files
from ledgerspark.sources.uploads import csv_rows
from ledgerspark.sources.workbooks import first_sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = (f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yy"/><numFmt numFmtId="165" formatCode="0.00 &quot;days&quot;"/>'
          '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')


def workbook(rows, from_1904=False):
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="B" sheetId="2" r:id="r2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r2" Type="t" Target="worksheets/s.xml"/></Relationships>',
        "xl/styles.xml": STYLES, "xl/worksheets/s.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def text(ref, value):
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


ROWS = (f'<row r="1">{text("A1", "Date")}{text("B1", "Ledger")}{text("C1", "Amount")}{text("D1", "Vch No")}</row>'
        f'<row r="2"><c r="A2" s="1"><v>45383</v></c>{text("B2", "Cash")}<c r="C2" s="3"><v>12.5</v></c><c r="D2"><v>17.0</v></c></row>'
        f'<row r="4"><c r="A4" s="2"><v>45384.75</v></c>{text("B4", "Bank")}</row><row r="5"><c r="A5" s="1"/></row>')


def test_dates_and_gaps_of_workbooks():
    assert first_sheet_rows(workbook(ROWS)) == [
        ["Date", "Ledger", "Amount", "Vch No"], ["2024-04-01", "Cash", "12.5", "17"], [], ["2024-04-02", "Bank"]]
    assert first_sheet_rows(workbook(ROWS, True))[1][0] == "2028-04-02"


def test_csv_skips_blank_lines_and_reads_long_cells():
    long = "x" * 200_000
    assert csv_rows(f'﻿A,B\r\n\r\n1,"a\n\n""b"""\r\n  \r\n,\r\n{long},2\r\n\r\n'.encode()) == [
        ["A", "B"], ["1", 'a\n\n"b"'], ["", ""], [long, "2"]]


def test_raw_files_become_ledger_lines(spark, tmp_path):
    files = [(1, "a.XLSX", workbook(ROWS)), (2, "b.csv", b"Date,Ledger,Amount,Dr/Cr\n2024-04-03,Rent,5,Cr\n\n"), (3, "c.csv", b"A\n\xff\xfe"),
             (4, "d.xlsx", workbook(ROWS)[:300]), (5, "e.csv", b""), (6, "f.pdf", b"x"), (7, None, None)]
    spark.createDataFrame(files, "upload_id long, file_name string, content binary").write.parquet(f"{tmp_path}/raw_uploads.parquet")
    lines = ledger_from_raw_files(spark, str(tmp_path), f"{tmp_path}/out").orderBy("upload_id", "row_no").collect()
    assert [(r.upload_id, r.row_no, r.date, r.ledger, r.amount) for r in lines] == [
        (1, 1, date(2024, 4, 1), "Cash", Decimal("12.50")), (1, 2, None, None, Decimal(0)), (1, 3, date(2024, 4, 2), "Bank", Decimal(0)),
        (2, 1, date(2024, 4, 3), "Rent", Decimal(-5))]
    refused = {r.upload_id: r.reason for r in spark.read.parquet(f"{tmp_path}/out/rejected_files").collect()}
    assert refused == {3: "damaged or not readable", 4: "damaged or not readable", 5: "no header", 6: "unsupported file type", 7: "unsupported file type"}
