"""Jobs over a made-up folder of tables small enough to work out every result by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ledgerspark.config import LEDGER_PACK_ORDER
from ledgerspark.jobs import ledger, register

VOUCHER = """<VOUCHER><DATE>20240402</DATE><VOUCHERTYPENAME>Journal</VOUCHERTYPENAME><VOUCHERNUMBER>J1</VOUCHERNUMBER>
<PARTYLEDGERNAME>Bolt</PARTYLEDGERNAME><ALLLEDGERENTRIES.LIST><LEDGERNAME>Rent</LEDGERNAME><AMOUNT>-500.00</AMOUNT>
</ALLLEDGERENTRIES.LIST></VOUCHER>"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-hand"))
    at = datetime(2025, 5, 1)
    day_book = ["Voucher Date", " Ledger Name ", "vch type", "Vch No", "Party", "Amount", "Dr/Cr", "Narration"]
    book = ["Dt", "Account_Head", "Voucher Type", "Voucher No.", "Debit Amount", "Credit Amount"]
    frames = {
        "export_files": ([(1, "b", "Day Book.CSV", "tabular", "Acme", day_book, at, 1), (2, "b", "book.xlsx", "tabular", None, book, at, 1),
                          (3, "b", "scan.pdf", "other", None, None, at, 1), (4, "b", "day.xml", "xml", None, None, at, 1)],
                         "file_id long, batch_id string, file_name string, file_kind string, company string, header array<string>, "
                         "uploaded_at timestamp, size_bytes long"),
        "export_rows": ([(11, 1, 1, ["2024-04-05", "Sales Account", "Sales", "S2", "Acme", "1000.50", "Cr", "Invoice"]),
                         (12, 1, 3, ["2024-04-05", "Acme", "Sales", "S2", "Acme", "1000.50", " dr", "Invoice"]),
                         (12, 1, 3, ["2024-04-05", "Acme", "Sales", "S2", "Acme", "1000.50", " dr", "Invoice"]),
                         (13, 1, 4, ["", "Cash", None, "NA", None, "1,200.00", None, " note\t"]),
                         (21, 2, 1, ["03/04/2024", "Freight", "GST Purchase", "P1", "70", "20"]),
                         (31, 3, 1, ["not read"])], "row_id long, file_id long, row_no long, cells array<string>"),
        "voucher_xml": ([(1, 4, 1, VOUCHER), (2, 4, 2, "<VOUCHER><DATE>cut off")], "vch_id long, file_id long, seq long, fragment string"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def picked(df, *columns, order=("file_id", "row_no")):
    return [tuple(r) for r in df.orderBy(*order).select(*columns).collect()]


def test_sources_are_stacked_by_column_name(spark, tables):
    rows = picked(ledger.union_sources(spark, tables), "file_id", "row_no", "date_text", "ledger", "amount_text", "dr_cr", "stock_item", "source_file")
    assert rows == [(1, 1, "2024-04-05", "Sales Account", "1000.50", "Cr", None, "Day Book.CSV"),
                    (1, 3, "2024-04-05", "Acme", "1000.50", " dr", None, "Day Book.CSV"),
                    (1, 4, None, "Cash", "1,200.00", None, None, "Day Book.CSV"),
                    (2, 1, None, None, None, None, None, "book.xlsx"),
                    (4, 1, "2024-04-02", "Rent", "500.00", "Dr", "", "day.xml")]


def test_ledger_table(spark, tables, tmp_path):
    table = ledger.standardize_transactions(spark, tables, str(tmp_path))
    assert picked(table, "position", "file_id", "row_no", "date", "voucher_no", "debit", "credit", "amount", order=["position"]) == [
        (1, 4, 1, date(2024, 4, 2), "J1", D("500.00"), D("0.00"), D("500.00")),
        (2, 1, 1, date(2024, 4, 5), "S2", D("0.00"), D("1000.50"), D("-1000.50")),
        (3, 1, 3, date(2024, 4, 5), "S2", D("1000.50"), D("0.00"), D("1000.50")),
        (4, 1, 4, None, None, D("0.00"), D("0.00"), D("0.00")),
        (5, 2, 1, None, None, D("0.00"), D("0.00"), D("0.00"))]
    assert [r["file_id"] for r in spark.read.parquet(f"{tmp_path}/rejected_files").collect()] == [3]
    assert [r["vch_id"] for r in spark.read.parquet(f"{tmp_path}/quarantined_vouchers").collect()] == [2]


def test_steps_from_text_to_signed_amounts(spark, tables):
    assert picked(ledger.conform_ledger_schema(spark, tables), "voucher_type", "voucher_no", "narration") == [
        ("Sales", "S2", "Invoice"), ("Sales", "S2", "Invoice"), (None, None, " note\t"), ("GST Purchase", None, None)]
    assert picked(ledger.coerce_amount_columns(spark, tables), "amount") == [(D("1000.50"),), (D("1000.50"),), (D("0.00"),), (D("0.00"),)]
    assert picked(ledger.apply_dr_cr_marker(spark, tables), "debit", "credit", "amount")[:2] == [
        (D("0.00"), D("1000.50"), D("-1000.50")), (D("1000.50"), D("0.00"), D("1000.50"))]


def test_register_columns_and_clean_text(spark, tables):
    raw = picked(register.conform_register_schema(spark, tables), "date", "voucher_no", "ledger", "narration", "debit")
    assert raw[2:4] == [(None, None, "Cash", " note\t", None), ("03/04/2024", "P1", "Freight", None, "70")]
    clean = picked(register.clean_text_fields(spark, tables), "voucher_no", "voucher_type", "ledger", "narration", "gstin")
    assert clean == [("S2", "Sales", "Sales Account", "Invoice", ""), ("S2", "Sales", "Acme", "Invoice", ""), ("", "", "Cash", "note", ""),
                     ("P1", "GST Purchase", "Freight", "", ""), ("J1", "Journal", "Rent", "", "")]


def test_registers_in_date_order(spark, tables):
    columns = ("position", "file_id", "row_no", "date", "amount")
    assert picked(register.master_data(spark, tables), *columns[:4], "abs_amount", order=["position"]) == [
        (1, 4, 1, date(2024, 4, 2), D("500.00")), (2, 2, 1, date(2024, 4, 3), D("50.00")), (3, 1, 1, date(2024, 4, 5), D("1000.50")),
        (4, 1, 3, date(2024, 4, 5), D("1000.50")), (5, 1, 4, None, D("1200.00"))]
    assert picked(register.purchase_register_by_type(spark, tables), *columns) == [(1, 2, 1, date(2024, 4, 3), D("50.00"))]
    assert picked(register.sales_register_by_type(spark, tables), *columns, order=["position"]) == [
        (1, 1, 1, date(2024, 4, 5), D("1000.50")), (2, 1, 3, date(2024, 4, 5), D("1000.50"))]
    assert picked(register.ledger_activity(spark, tables), "file_id", "ledger", "entry_count", "total_amount", order=("file_id", "ledger")) == [
        (1, "Acme", 1, D("1000.50")), (1, "Cash", 1, D("1200.00")), (1, "Sales Account", 1, D("1000.50")), (2, "Freight", 1, D("50.00")),
        (4, "Rent", 1, D("500.00"))]


def test_pack_has_all_reports_in_order(spark, tables, tmp_path):
    rows = picked(ledger.write_report_pack(spark, tables, str(tmp_path)), "position", "report", "row_count", "note", order=["position"])
    assert [r[:2] for r in rows] == list(enumerate(LEDGER_PACK_ORDER, start=1))
    counts = {report: (n, note) for _, report, n, note in rows}
    assert counts["Voucher Register"] == (5, None) and counts["Purchase Register"] == (1, None) and counts["Sales Register"] == (2, None)
    assert counts["Duplicate Transactions"] == (0, "No records found")  # lines without date, number and amount differ in ledger
    assert spark.read.parquet(f"{tmp_path}/voucher_register").count() == 5
