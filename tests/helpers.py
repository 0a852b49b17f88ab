"""Small tables built by the tests."""

from datetime import date
from decimal import Decimal

LEDGER_SCHEMA = (
    "row_id long, batch_id string, has_party boolean, file_id long, row_no long, entry_no int, date date, "
    "voucher_type string, voucher_no string, ledger string, party string, narration string, "
    "debit decimal(18,2), credit decimal(18,2), amount decimal(18,2), source_file string"
)


def d(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def golden_rows():
    """A made-up ten-line ledger with results worked out by hand; 6 April 2024 is a Saturday."""
    raw = [
        (1, "2024-04-01", "Sales", "S1", "Acme Ltd", "Acme Ltd", "Invoice 1", 1180, 0, 1180),
        (2, "2024-04-01", "Sales", "S1", "Sales Account", "Acme Ltd", "Invoice 1", 0, 1000, -1000),
        (3, "2024-04-01", "Sales", "S1", "Output CGST", "Acme Ltd", "Invoice 1", 0, 90, -90),
        (4, "2024-04-01", "Sales", "S1", "Output UTGST", "Acme Ltd", "Invoice 1", 0, 90, -90),
        (5, "2024-04-02", "Purchase", "P1", "Input CGST", "Bolt Co", "Bill 7", 40, 0, 40),
        (6, "2024-04-02", "Purchase", "P1", "Current Account", "Bolt Co", "Bill 7", 0, 40, -40),
        (7, "2024-04-06", "JV", "J1", "Office Rent", None, "Adjustment", 20000, 0, 20000),
        (8, "2024-04-06", "JV", "J1", "Office Rent", None, "Adjustment", 20000, 0, 20000),
        (9, "2024-04-08", "Journal", "J2", "Processing Fees", None, "Latest fee", 25, 0, 25),
        (10, None, None, None, None, None, None, 0, 0, 0),
    ]
    return [(i, "b1", True, 1, i, 0, date.fromisoformat(dt) if dt else None, vt, vn, led, party, nar,
             d(dr), d(cr), d(am), "book.csv") for i, dt, vt, vn, led, party, nar, dr, cr, am in raw]


def golden_ledger(spark, rows=None, has_party=True):
    rows = golden_rows() if rows is None else rows
    rows = [r[:2] + (has_party,) + r[3:] for r in rows]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
