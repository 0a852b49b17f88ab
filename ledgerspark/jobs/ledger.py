"""Ledger-profile jobs over a folder of export tables.

Each function reads ``export_files``, ``export_rows`` and ``voucher_xml`` from
``tables_dir``, builds the ledger table (every line of every accepted export,
typed and signed) and returns one report of it as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import (EXPENSE_KEYWORDS, JOURNAL_KEYWORDS, LEDGER_PACK_ORDER, PURCHASE_KEYWORDS,
                                SALES_KEYWORDS)
from ledgerspark.functions.dates import date_month_first
from ledgerspark.functions.text import any_column_contains, contains_any
from ledgerspark.jobs import xml
from ledgerspark.operators import accounts, audit, checks, reviews, summaries
from ledgerspark.operators.conform import conform_ledger, with_party_headers
from ledgerspark.operators.ordering import in_stored_order, read_in_order, with_piece, write_in_order
from ledgerspark.operators.standardize import (LEDGER_COLUMNS, apply_dr_cr, build_ledger,
                                               chronological_order, coerce_amounts, derive_amount_per_row,
                                               xml_raw_lines)
from ledgerspark.operators.standardize import union_sources as stack_sources
from ledgerspark.operators.upload_quality import upload_quality
from ledgerspark.plans.ledger_pack import ledger_reports, run_batch_packs, run_ledger_pack
from ledgerspark.plans.batch_table import BatchTable
from ledgerspark.plans.materialize import kept_current, written_once
from ledgerspark.plans.monthly_refresh import refresh
from ledgerspark.session import new_work_dir
from ledgerspark.sinks.packs import write_report_pack as write_pack
from ledgerspark.sources.exports import cells, classify_files, rejected_files
from ledgerspark.sources.tables import ExportTables

LINE_KEY = ("file_id", "row_no", "entry_no")
REGISTER_COLUMNS = ("position", *LEDGER_COLUMNS)
LEDGER_INPUTS = ("export_files", "export_rows", "voucher_xml")


def ledger_table(spark: SparkSession, tables_dir: str) -> BatchTable:
    """The ledger table, unsorted, with row_id, batch_id and has_party; one batch for each uploaded file.

    Written to the shared folder on first use. When uploads are added, only their
    files are read and typed.
    """
    def build(tables: ExportTables) -> DataFrame:
        return build_ledger(tables, tables.only_own(xml.staged_lines(spark, tables_dir))).lines

    return kept_current(spark, tables_dir, "ledger", LEDGER_INPUTS[1:], build)


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of :func:`ledger_table`; sums, flags and filters read them."""
    return ledger_table(spark, tables_dir).lines()


def ordered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`ledger_lines` in chronological order with their position, for the registers.

    Sorted once per input snapshot and written in that order, so its files are
    clustered by date.
    """
    def write(path: str) -> None:
        write_in_order(ledger_lines(spark, tables_dir), chronological_order(), path)

    return read_in_order(spark, written_once(spark, tables_dir, "ledger-in-order", LEDGER_INPUTS, write))


# ------------------------------------------------------------ ingestion steps

def scan_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uploaded file with its reader, or refused as an unsupported file type."""
    return classify_files(ExportTables(spark, tables_dir).files)


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the tabular exports with their header; missing-value tokens as null."""
    t = ExportTables(spark, tables_dir)
    return cells(t.files, t.rows)


def _conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ExportTables(spark, tables_dir)
    return conform_ledger(t.files, t.rows)


def conform_ledger_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tabular rows laid out under the ledger columns, raw text."""
    return _conformed(spark, tables_dir).select(
        "file_id", "row_no", "date_text", "voucher_type", "voucher_no", "ledger", "party", "narration",
        "amount_text", "debit_text", "credit_text", "dr_cr", "source_file")


def coerce_amount_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tabular amount, debit and credit text as money (plain numbers, else 0)."""
    return coerce_amounts(_conformed(spark, tables_dir)).select("file_id", "row_no", "amount", "debit", "credit")


def parse_dates_month_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tabular date text parsed month first."""
    return _conformed(spark, tables_dir).select(
        "file_id", "row_no", date_month_first(F.col("date_text")).alias("date"))


def apply_dr_cr_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit, credit and signed amount after the Dr/Cr marker."""
    return apply_dr_cr(coerce_amounts(_conformed(spark, tables_dir))).select(
        "file_id", "row_no", "debit", "credit", "amount")


def derive_amount_from_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero amounts filled from debit minus credit, after the marker."""
    return derive_amount_per_row(apply_dr_cr(coerce_amounts(_conformed(spark, tables_dir)))).select(
        "file_id", "row_no", "debit", "credit", "amount")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tabular rows and XML lines stacked by column name."""
    t = ExportTables(spark, tables_dir)
    xml_lines, _ = xml_raw_lines(t.files, t.vouchers)
    return stack_sources(conform_ledger(t.files, t.rows), xml_lines, t.files).drop("row_id", "batch_id", "has_party")


def standardize_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the ledger table with positions in chronological order.

    Also writes the refused files (``rejected_files``) and the malformed
    voucher fragments (``quarantined_vouchers``) beside it.
    """
    out = out_dir or new_work_dir(spark, "ledger-table")
    ordered_lines(spark, tables_dir).select(*REGISTER_COLUMNS).write.mode("overwrite").parquet(f"{out}/ledger_table")
    rejected_files(ExportTables(spark, tables_dir).files).write.mode("overwrite").parquet(f"{out}/rejected_files")
    xml.quarantined_vouchers(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/quarantined_vouchers")
    return spark.read.parquet(f"{out}/ledger_table")


def sort_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the ledger lines by date, then voucher number as text, nulls last."""
    return ordered_lines(spark, tables_dir).select("position", *LINE_KEY, "date", "voucher_no")


# ------------------------------------------------------------------ registers

def _register(lines: DataFrame) -> DataFrame:
    """Lines filtered from the ordered ledger table, renumbered 1..n in its order without sorting them."""
    return in_stored_order(lines.select(*REGISTER_COLUMNS, "_file", "_start"), F.col("position")).select(*REGISTER_COLUMNS)


def filter_keywords(lines: DataFrame, keywords, columns) -> DataFrame:
    """Lines where any listed (present) column contains any keyword, case-insensitively."""
    present = [c for c in columns if c in lines.columns]
    if not present or not [k for k in keywords if k]:
        return lines.where(F.lit(False))
    return lines.where(any_column_contains([F.col(c) for c in present], keywords))


def purchase_keyword_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines mentioning purchase or input in type, ledger or narration."""
    lines = ledger_lines(spark, tables_dir)
    return filter_keywords(lines, PURCHASE_KEYWORDS, ("voucher_type", "ledger", "narration")).select(
        *LINE_KEY, "voucher_type", "ledger", "narration")


def voucher_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line with the ten canonical columns and its chronological position."""
    return ordered_lines(spark, tables_dir).select(*REGISTER_COLUMNS)


def purchase_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = with_piece(ordered_lines(spark, tables_dir))
    return _register(filter_keywords(lines, PURCHASE_KEYWORDS, ("voucher_type", "ledger", "narration")))


def sales_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = with_piece(ordered_lines(spark, tables_dir))
    return _register(filter_keywords(lines, SALES_KEYWORDS, ("voucher_type", "ledger", "narration")))


def journal_expense_lines(lines: DataFrame) -> DataFrame:
    journal = contains_any(F.col("voucher_type"), JOURNAL_KEYWORDS)
    expense = any_column_contains([F.col("ledger"), F.col("narration")], EXPENSE_KEYWORDS)
    return lines.where(journal & expense)


def journal_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _register(journal_expense_lines(with_piece(ordered_lines(spark, tables_dir))))


# ---------------------------------------------------------------- summaries

def ledger_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.ledger_report(ledger_lines(spark, tables_dir))


def party_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.party_summary(with_party_headers(ledger_lines(spark, tables_dir), ExportTables(spark, tables_dir).files))


def expense_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.expense_heads(ledger_lines(spark, tables_dir))


def gst_summary_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.gst_summary_net(ledger_lines(spark, tables_dir))


def dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.dashboard(with_party_headers(ledger_lines(spark, tables_dir), ExportTables(spark, tables_dir).files))


def summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.summary_kpis(ledger_lines(spark, tables_dir))


def error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.error_log(ledger_lines(spark, tables_dir))


# -------------------------------------------------------------------- audits

def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_transactions(ledger_lines(spark, tables_dir))


def flag_high_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.flag_high_amount(ledger_lines(spark, tables_dir))


def flag_high_amount_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-amount flag with a sketch-based threshold (one pass, bounded memory)."""
    return audit.flag_high_amount(ledger_lines(spark, tables_dir), exact=False)


def flag_narration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_lines(spark, tables_dir).where(audit.narration_flag()).select(*LINE_KEY, "narration")


def flag_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_lines(spark, tables_dir).where(audit.weekend_flag()).select(*LINE_KEY, "date")


def flag_round_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_lines(spark, tables_dir).where(audit.round_amount_flag()).select(*LINE_KEY, "amount")


def flag_duplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = audit.with_duplicate_count(ledger_lines(spark, tables_dir))
    return d.where(F.col("duplicate_count").isNotNull()).select(
        *LINE_KEY, F.col("duplicate_count").cast("long").alias("duplicate_count"))


def suspicious_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.suspicious_transactions(ledger_lines(spark, tables_dir))


def unique_vouchers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct voucher numbers per source file and overall, estimated in one pass with a sketch."""
    return summaries.approx_distinct_by(ledger_lines(spark, tables_dir), "source_file", "voucher_no",
                                        "unique_vouchers")

# ---------------------------------------------------------------------- packs

def ledger_pack(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ledger-profile job: write the ledger table, refused files, quarantined
    fragments and the thirteen reports; return the pack manifest."""
    out = out_dir or new_work_dir(spark, "ledger-pack")
    files = ExportTables(spark, tables_dir).files
    ordered_lines(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/ledger_table")
    rejected_files(files).write.mode("overwrite").parquet(f"{out}/rejected_files")
    xml.quarantined_vouchers(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/quarantined_vouchers")
    lines = spark.read.parquet(f"{out}/ledger_table")
    return run_ledger_pack(with_party_headers(lines, files), f"{out}/reports")


def write_report_pack(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the thirteen ledger reports, given in reverse order, as a pack in configured order."""
    lines = with_party_headers(ordered_lines(spark, tables_dir), ExportTables(spark, tables_dir).files)
    reports = list(reversed(ledger_reports(lines)))
    return write_pack(reports, LEDGER_PACK_ORDER, out_dir or new_work_dir(spark, "report-pack"))


def batch_ledger_packs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger pack of every upload batch, each batch on its own accepted files."""
    files = ExportTables(spark, tables_dir).files
    lines = with_party_headers(ordered_lines(spark, tables_dir), files, ["batch_id"])
    return run_batch_packs(lines, files, out_dir or new_work_dir(spark, "batch-packs"))


def ledger_table_by_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger table with a folder for each upload batch; returns it as read back.

    Only the batches written are replaced, those without lines too.
    """
    table = BatchTable(spark, out_dir or new_work_dir(spark, "ledger-by-batch"), "batch_id", folders=None)
    lines = ledger_lines(spark, tables_dir).select("batch_id", *LEDGER_COLUMNS)
    table.write(ExportTables(spark, tables_dir).files.select("batch_id"), lines)
    return table.lines()


# -------------------------------------------------------------------- checks

def _signed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ExportTables(spark, tables_dir)
    return checks.signed_lines(stack_sources(conform_ledger(t.files, t.rows), xml.staged_lines(spark, tables_dir), t.files))


def voucher_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debits and credits of every voucher, and whether they are equal."""
    return checks.voucher_balances(_signed_lines(spark, tables_dir))


def trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly opening, debits, credits and closing of every ledger of each company."""
    return checks.trial_balance(_signed_lines(spark, tables_dir), ExportTables(spark, tables_dir).files.select("file_id", "company"))


def _company_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    companies = ExportTables(spark, tables_dir).files.select("file_id", "company")
    return _signed_lines(spark, tables_dir).join(companies, "file_id")


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the balance of its company's ledger after it."""
    return accounts.account_statement(_company_lines(spark, tables_dir))


def aged_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each party owes each company at the year's end, by age."""
    return accounts.aged_receivables(_company_lines(spark, tables_dir))


def gst_monthly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax that each company owes by month and component."""
    return accounts.gst_monthly_return(_company_lines(spark, tables_dir))


def monetary_unit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The auditors' sample: one line for each million rupees booked by a company."""
    return accounts.monetary_unit_sample(_company_lines(spark, tables_dir))


def refresh_ledger_monthly(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Add the files of each month of upload to the ledger table kept at ``ledger_dir``; return the log of runs."""
    return refresh(ExportTables(spark, tables_dir), ledger_dir or new_work_dir(spark, "monthly-ledger"))


def upload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each uploaded file lacks, and how many of its lines are faulty or were misread."""
    return upload_quality(ExportTables(spark, tables_dir).files, ledger_lines(spark, tables_dir), _conformed(spark, tables_dir),
                          xml.quarantined_vouchers(spark, tables_dir))


def party_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party names that are booked under several spellings."""
    return checks.party_name_variants(ledger_lines(spark, tables_dir))


def voucher_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher numbers missing from each company's series."""
    return checks.voucher_number_gaps(ledger_lines(spark, tables_dir), ExportTables(spark, tables_dir).files.select("file_id", "company"))


def audit_flag_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often auditors confirmed each audit flag."""
    lines = ledger_lines(spark, tables_dir)
    verdicts = reviews.latest_review_labels(lines, ExportTables(spark, tables_dir).line_reviews)
    return checks.flag_results(audit.flagged_lines(lines), verdicts, audit.FLAG_LABELS)


# ------------------------------------------------------------------- reviews

def latest_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewed tabular ledger line with its latest auditor verdict."""
    return reviews.latest_review_labels(ledger_lines(spark, tables_dir),
                                        ExportTables(spark, tables_dir).line_reviews)
