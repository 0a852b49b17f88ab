"""Quality of uploaded files: what each file lacks, and what was read wrongly or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import LEDGER_HEADER_ALIASES, LEDGER_TEXT_COLUMNS
from ledgerspark.functions.numbers import accounting_amount
from ledgerspark.operators.conform import file_layout, ledger_header_key
from ledgerspark.operators.standardize import apply_dr_cr, coerce_amounts, derive_amount_per_row
from ledgerspark.sources.exports import reader_of

# Columns that a usable file has, and the layout columns of which any one will do.
NEEDED = {"date": ["date_text"], "voucher_type": ["voucher_type"], "voucher_no": ["voucher_no"], "ledger": ["ledger"], "party": ["party"],
          "narration": ["narration"], "amount": ["amount_text", "debit_text", "credit_text"]}
COUNTS = ("line_count", "missing_date", "missing_ledger", "missing_voucher_type", "zero_amount", "misread_lines", "malformed_vouchers")


def misread_lines(conformed: DataFrame) -> DataFrame:
    """Per file: tabular lines whose amount as a plain number isn't that of the accounting text, such as '1,200.00' read as 0."""
    plain = derive_amount_per_row(apply_dr_cr(coerce_amounts(conformed))).withColumnRenamed("amount", "plain")
    money = {c: accounting_amount(F.col(f"{c}_text")) for c in ("amount", "debit", "credit")}
    return derive_amount_per_row(apply_dr_cr(plain.withColumns(money))).groupBy("file_id").agg(
        F.count_if(~F.col("amount").eqNullSafe(F.col("plain"))).alias("misread_lines"))


def upload_quality(files: DataFrame, lines: DataFrame, conformed: DataFrame, malformed: DataFrame) -> DataFrame:
    """One row per uploaded file: whether it is accepted, the columns it lacks, and counts of its faulty lines.

    ``lines`` is the ledger table, ``conformed`` the tabular rows in the ledger layout,
    ``malformed`` the voucher fragments that can't be read.
    """
    reader = reader_of(F.col("file_name"))
    layout = file_layout(files, LEDGER_HEADER_ALIASES, LEDGER_TEXT_COLUMNS, ledger_header_key)
    missing = [F.when(F.greatest(*[F.col(f"_at_{c}") for c in any_of], F.lit(0)) == 0, F.lit(name)) for name, any_of in NEEDED.items()]
    per_file = lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.count_if(F.col("date").isNull()).alias("missing_date"),
        F.count_if(F.col("ledger").isNull()).alias("missing_ledger"), F.count_if(F.col("voucher_type").isNull()).alias("missing_voucher_type"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"))
    broken = malformed.groupBy("file_id").agg(F.count("*").alias("malformed_vouchers"))
    joined = files.select("file_id", "file_name", reader.alias("reader")).join(layout, "file_id")
    for part in (per_file, misread_lines(conformed), broken):
        joined = joined.join(part, "file_id", "left")
    return joined.select(
        "file_id", "file_name", F.col("reader").isNotNull().alias("accepted"),
        F.when(F.col("reader") == "tabular", F.concat_ws("; ", *missing)).otherwise("").alias("missing_columns"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])
