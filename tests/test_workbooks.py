import io
import os
import tempfile
import zipfile

from ledgerspark.sources.workbooks import _number_text, column_index, first_sheet_rows, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def tiny_workbook() -> bytes:
    """A made-up two-sheet workbook: shared and inline strings, a gap, a boolean, a number."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                           f'<sheet name="Day Book" sheetId="1" r:id="rId7"/>'
                           f'<sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PKG}">'
                                      f'<Relationship Id="rId8" Target="worksheets/sheet2.xml"/>'
                                      f'<Relationship Id="rId7" Target="/xl/worksheets/book.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>Date</t></si><si><r><t>Amo</t></r><r><t>unt</t></r></si></sst>',
        "xl/worksheets/book.xml": f'<worksheet xmlns="{MAIN}"><sheetData>'
                                  f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                                  f'<row r="2"><c r="A2" t="inlineStr"><is><t>01/04/2024</t></is></c>'
                                  f'<c r="B2" t="b"><v>1</v></c><c r="C2"><v>1180.5</v></c></row>'
                                  f'</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>9</v></c>'
                                    f'</row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_whole_numbers_of_any_size_have_no_exponent():
    texts = ["1.23456789012345E+15", "12345678901234567890", "5.0", "-0", "0.5", "1e999", "nan", "12a", "9007199254740993.5"]
    assert [_number_text(t, False, False) for t in texts] == [
        "1234567890123450", "12345678901234567890", "5", "0", "0.5", "1e999", "nan", "12a", "9007199254740993.5"]


def test_column_index():
    assert [column_index(r) for r in ("A1", "Z9", "AA10", "AB3")] == [0, 25, 26, 27]


def test_first_sheet_rows():
    assert first_sheet_rows(tiny_workbook()) == [["Date", None, "Amount"], ["01/04/2024", "TRUE", "1180.5"]]


def test_read_folder(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    for name in ("a.xlsx", "b.XLSM"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(tiny_workbook())
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        fh.write("Date,Amount\n")
    rows = read_workbooks(spark, folder).orderBy("file_name").collect()
    assert [(r.file_name, r.row_no, r.header, r.cells) for r in rows] == [
        ("a.xlsx", 1, ["Date", "", "Amount"], ["01/04/2024", "TRUE", "1180.5"]),
        ("b.XLSM", 1, ["Date", "", "Amount"], ["01/04/2024", "TRUE", "1180.5"]),
    ]
