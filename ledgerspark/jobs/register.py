"""Register-profile jobs over a folder of export tables.

Each function reads the export tables (and, for request-driven jobs,
``report_requests``) from ``tables_dir`` and returns a DataFrame. The typed
register table is built once per input snapshot and written to the shared
folder; the reports read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import date_day_first
from ledgerspark.operators import checks, reviews
from ledgerspark.operators import register as R
from ledgerspark.operators.ordering import with_position
from ledgerspark.jobs import xml
from ledgerspark.plans import register_pack as P
from ledgerspark.plans.materialize import kept_current
from ledgerspark.session import new_work_dir
from ledgerspark.sources.tables import ExportTables

REGISTER_INPUTS = ("export_files", "export_rows", "voucher_xml")
LINE_KEY = ("file_id", "row_no", "entry_no")
MASTER_COLUMNS = ("date", "voucher_no", "voucher_type", "party_ledger", "ledger", "narration")


def register_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed register table with row_id and batch_id (unsorted).

    Written on first use; when uploads are added, only their files are read and typed.
    """
    def build(tables: ExportTables) -> DataFrame:
        staged = tables.only_own(xml.staged_lines(spark, tables_dir))
        found = new_work_dir(spark, "files-with-amounts")
        R.files_with_amounts(tables, staged).write.parquet(found)
        return R.normalize_register(R.register_layout(tables, staged, spark.read.parquet(found))).sortWithinPartitions("date")

    return kept_current(spark, tables_dir, "register", REGISTER_INPUTS[1:], build).lines()


def _layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.register_layout(ExportTables(spark, tables_dir))


def conform_register_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw register text of every tabular row and XML line under the thirteen register columns."""
    return _layout(spark, tables_dir).select(*R.LAYOUT_COLUMNS)


def parse_accounting_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounting-style amount, debit, credit, quantity and rate of every register line."""
    return R.parse_register_amounts(_layout(spark, tables_dir)).select(
        *LINE_KEY, "amount", "debit", "credit", "quantity", "rate")


def parse_dates_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register date text parsed day first."""
    return _layout(spark, tables_dir).select(*LINE_KEY, date_day_first(F.col("date")).alias("date"))


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register text fields made non-null and trimmed."""
    return _layout(spark, tables_dir).select(*LINE_KEY, *[R.clean_text(F.col(c)).alias(c) for c in R.TEXT_FIELDS])


def derive_amount_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts from debit minus credit in files whose amounts are all zero, with abs_amount."""
    return register_table(spark, tables_dir).select(*LINE_KEY, "amount", "abs_amount")


def normalize_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register table: every line of every accepted file in typed form."""
    return register_table(spark, tables_dir).select(*R.REGISTER_COLUMNS)


def filter_date_range(spark: SparkSession, tables_dir: str, from_date: str | None = "2024-10-01",
                      to_date: str | None = "12/31/2024") -> DataFrame:
    """Register lines within the inclusive bounds; unreadable bounds are ignored."""
    return R.filter_date_range(register_table(spark, tables_dir), from_date, to_date).select(*LINE_KEY, "date")


def filter_voucher_types(spark: SparkSession, tables_dir: str, voucher_types: str | None = "Sales, journal") -> DataFrame:
    """Register lines whose type contains any listed fragment."""
    return R.filter_voucher_types(register_table(spark, tables_dir), voucher_types).select(*LINE_KEY, "voucher_type")


def _by_type(spark: SparkSession, tables_dir: str, word: str | None, signed: bool) -> DataFrame:
    reg = register_table(spark, tables_dir)
    if word is not None:
        reg = reg.where(R.type_contains(word))
    amounts = [F.col("amount"), F.col("abs_amount")] if signed else [F.col("abs_amount").alias("amount")]
    cols = reg.select(*LINE_KEY, *MASTER_COLUMNS, *amounts)
    return with_position(cols, R.chronological_order())


def purchase_register_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose type contains 'purchase', unsigned amounts, in date order."""
    return _by_type(spark, tables_dir, "purchase", signed=False)


def sales_register_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose type contains 'sale', unsigned amounts, in date order."""
    return _by_type(spark, tables_dir, "sale", signed=False)


def journal_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose type contains 'journal', signed and absolute amounts, in date order."""
    return _by_type(spark, tables_dir, "journal", signed=True)


def master_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register line with the master columns, in date order."""
    return _by_type(spark, tables_dir, None, signed=True)


def ledger_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and ledger: line count and total absolute amount."""
    return R.ledger_activity(register_table(spark, tables_dir))


def gst_summary_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: gross CGST, SGST, IGST, CESS and their total."""
    return R.gst_summary_gross(register_table(spark, tables_dir))


def preview_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report request's first 100 filtered lines (file order) with the filtered total."""
    requests = ExportTables(spark, tables_dir).report_requests
    return P.preview(requests, register_table(spark, tables_dir))


def register_pack(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole register-profile job: filter each request's file and write its chosen sheets."""
    requests = ExportTables(spark, tables_dir).report_requests
    return P.run_register_pack(requests, register_table(spark, tables_dir),
                               out_dir or new_work_dir(spark, "register-pack"))


def prior_year_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old entries in late uploads: lines dated before the financial year of their file's upload."""
    return checks.prior_year_lines(register_table(spark, tables_dir), ExportTables(spark, tables_dir).files)


def review_verdict_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of every line being misposted or fraudulent, learned from auditors' verdicts.

    Built on the register table, which reads amounts that the ledger table takes as zero.
    """
    lines = register_table(spark, tables_dir)
    labels = reviews.latest_review_labels(lines, ExportTables(spark, tables_dir).line_reviews)
    features = reviews.line_features(lines).checkpoint(eager=True)
    return reviews.score_lines(reviews.train_risk_model(features, labels), features)
