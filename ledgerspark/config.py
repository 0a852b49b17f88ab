"""Configuration: keyword sets, header aliases and report order.

The values are business definitions. Keyword matching is always a
case-insensitive literal substring test, so short keywords over-match on
purpose (``rent`` is found in ``Current Account``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Keyword sets of the ledger reports.
PURCHASE_KEYWORDS = ("purchase", "input")
SALES_KEYWORDS = ("sales", "sale", "output")
JOURNAL_KEYWORDS = ("journal", "jv")
EXPENSE_KEYWORDS = (
    "expense", "rent", "salary", "freight", "travelling", "transport",
    "office", "printing", "electricity", "repair", "commission", "bank charges",
)
# Narration words that mark a line as suspicious.
SUSPICIOUS_KEYWORDS = ("round off", "suspense", "adjustment", "cash", "dummy", "test")

# Cell texts that tabular readers treat as missing values.
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "None")

# Ledger profile: normalized header (trimmed, lowercased, inner white space
# collapsed) -> canonical column.
LEDGER_HEADER_ALIASES = {
    "date": "date_text", "voucher date": "date_text", "voucherdate": "date_text",
    "ledger": "ledger", "ledger name": "ledger", "particulars": "ledger", "account": "ledger",
    "voucher type": "voucher_type", "vch type": "voucher_type", "type": "voucher_type",
    "voucher no": "voucher_no", "voucher number": "voucher_no", "vch no": "voucher_no",
    "party": "party", "party name": "party", "party ledger / particulars": "party",
    "narration": "narration",
    "amount": "amount_text",
    "debit": "debit_text", "dr": "debit_text",
    "credit": "credit_text", "cr": "credit_text",
    "dr/cr": "dr_cr",
}
LEDGER_TEXT_COLUMNS = (
    "date_text", "voucher_type", "voucher_no", "ledger", "party", "narration",
    "amount_text", "debit_text", "credit_text", "dr_cr",
)

# Register profile: normalized header (trimmed, lowercased, "_" as space,
# inner spaces kept) -> register column.
REGISTER_HEADER_ALIASES = {
    "date": "date", "voucher date": "date", "dt": "date",
    "voucher no": "voucher_no", "voucher no.": "voucher_no", "voucher number": "voucher_no",
    "vch no": "voucher_no", "vch number": "voucher_no",
    "voucher type": "voucher_type", "vch type": "voucher_type", "voucher typename": "voucher_type",
    "party ledger": "party_ledger", "party": "party_ledger", "party name": "party_ledger",
    "party ledger name": "party_ledger", "party ledger / particulars": "party_ledger",
    "ledger": "ledger", "ledger name": "ledger", "particulars": "ledger", "account": "ledger",
    "account head": "ledger",
    "narration": "narration", "remarks": "narration", "description": "narration",
    "amount": "amount", "amt": "amount", "value": "amount",
    "debit": "debit", "dr": "debit", "debit amount": "debit",
    "credit": "credit", "cr": "credit", "credit amount": "credit",
    "gstin": "gstin", "gst no": "gstin", "gst": "gstin",
    "item name": "item_name", "stock item": "item_name", "item": "item_name",
    "qty": "quantity", "quantity": "quantity",
    "rate": "rate",
}
REGISTER_TEXT_COLUMNS = (
    "date", "voucher_no", "voucher_type", "party_ledger", "ledger", "narration",
    "amount", "debit", "credit", "gstin", "item_name", "quantity", "rate",
)

# File-name extensions (lowercase) and the reader that handles them.
READERS = {"csv": "tabular", "xlsx": "tabular", "xlsm": "tabular", "xml": "xml"}

# Sheet order of the ledger report pack, and the report each sheet holds.
LEDGER_PACK_ORDER = (
    "Dashboard", "Summary KPIs", "Error Logs", "Ledger Report", "Voucher Register",
    "Purchase Register", "Sales Register", "Expense Head Analysis",
    "Journal Voucher Expense", "GST Summary", "Party-wise Summary",
    "Suspicious Transactions", "Duplicate Transactions",
)
NO_RECORDS_NOTE = "No records found"

# Register profile: report_type values and the sheet each selects.
REGISTER_SHEETS = {
    "purchase_register": "Purchase Register",
    "sales_register": "Sales Register",
    "journal_register": "Journal Register",
    "ledger_summary": "Ledger Summary",
    "gst_summary": "GST Summary",
}
REGISTER_ALL_SHEETS = ("Master Data", "Purchase Register", "Sales Register",
                       "Journal Register", "Ledger Summary", "GST Summary")

HIGH_AMOUNT_QUANTILE = 0.95
ROUND_AMOUNT_UNIT = 10000
PREVIEW_ROWS = 100


@dataclass(frozen=True)
class ReportConfig:
    """Keyword sets and sheet order of the ledger reports."""

    purchase_keywords: tuple[str, ...] = PURCHASE_KEYWORDS
    sales_keywords: tuple[str, ...] = SALES_KEYWORDS
    journal_keywords: tuple[str, ...] = JOURNAL_KEYWORDS
    expense_keywords: tuple[str, ...] = EXPENSE_KEYWORDS
    suspicious_keywords: tuple[str, ...] = SUSPICIOUS_KEYWORDS
    high_amount_quantile: float = HIGH_AMOUNT_QUANTILE
    round_amount_unit: int = ROUND_AMOUNT_UNIT
    sheet_order: tuple[str, ...] = field(default=LEDGER_PACK_ORDER)
