"""Ledger profile: from uploaded exports to the typed, signed ledger table.

Steps, each a plain DataFrame transformation:

1. tabular rows laid out under the ledger columns (:mod:`conform`);
2. voucher XML parsed into raw lines; both stacked by column name;
3. amounts coerced to money (plain numbers only, else 0);
4. dates parsed month first;
5. the Dr/Cr marker applied (debit positive, credit negative);
6. a zero amount filled from debit minus credit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import date_month_first
from ledgerspark.functions.numbers import plain_amount
from ledgerspark.functions.text import strip_ws
from ledgerspark.operators.conform import conform_ledger
from ledgerspark.sources import voucher_xml
from ledgerspark.sources.exports import accepted_files, rejected_files
from ledgerspark.sources.tables import ExportTables

UNION_COLUMNS = ("file_id", "row_no", "entry_no", "date_text", "voucher_type", "voucher_no", "ledger",
                 "party", "narration", "amount_text", "debit_text", "credit_text", "dr_cr",
                 "stock_item", "reference", "view", "source_file")
LEDGER_COLUMNS = ("file_id", "row_no", "entry_no", "date", "voucher_type", "voucher_no", "ledger", "party",
                  "narration", "debit", "credit", "amount", "source_file")
# Columns carried along for jobs that need them (review labels, per-batch packs).
CARRIED = ("row_id", "batch_id", "has_party")
CHRONOLOGICAL = ("date", "voucher_no", "file_id", "row_no", "entry_no")


def xml_raw_lines(files: DataFrame, vouchers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw lines of the vouchers of accepted XML files, and the malformed fragments."""
    xml_files = accepted_files(files, "xml").select("file_id")
    good, bad = voucher_xml.parse(vouchers.join(xml_files, "file_id", "left_semi"))
    return voucher_xml.raw_lines(good), bad


def union_sources(tabular: DataFrame, xml_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Stack tabular rows and XML lines by column name; null where a source lacks a column."""
    tab = tabular.select(
        *CARRIED, "file_id", "row_no", F.lit(0).alias("entry_no"),
        "date_text", "voucher_type", "voucher_no", "ledger", "party", "narration",
        "amount_text", "debit_text", "credit_text", "dr_cr", "source_file")
    names = files.select("file_id", F.col("file_name").alias("source_file"), "batch_id")
    xml = xml_lines.join(names, "file_id", "inner").select(
        F.lit(None).cast("long").alias("row_id"), "batch_id", F.lit(True).alias("has_party"),
        "file_id", F.col("seq").alias("row_no"),
        "entry_no", F.col("date").alias("date_text"), "voucher_type", "voucher_no", "ledger", "party",
        "narration", F.col("amount").cast("string").alias("amount_text"), "dr_cr", "stock_item",
        "reference", "view", "source_file")
    return tab.unionByName(xml, allowMissingColumns=True).select(*CARRIED, *UNION_COLUMNS)


def coerce_amounts(df: DataFrame) -> DataFrame:
    """amount, debit and credit as DECIMAL(18,2) from their text (plain numbers only, else 0)."""
    return df.withColumns({
        "amount": plain_amount(F.col("amount_text")),
        "debit": plain_amount(F.col("debit_text")),
        "credit": plain_amount(F.col("credit_text")),
    })


def apply_dr_cr(df: DataFrame) -> DataFrame:
    """Apply the Dr/Cr marker; all three outputs read the input amount.

    ``dr``: debit = amount as given, credit = 0, amount = |amount|.
    ``cr``: credit = amount as given, debit = 0, amount = -|amount|.
    Any other marker, null included, changes nothing.
    """
    mark = F.lower(strip_ws(F.col("dr_cr")))
    is_dr = F.coalesce(mark == "dr", F.lit(False))
    is_cr = F.coalesce(mark == "cr", F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    a = F.col("amount")
    return df.withColumns({
        "debit": F.when(is_dr, a).when(is_cr, zero).otherwise(F.col("debit")),
        "credit": F.when(is_cr, a).when(is_dr, zero).otherwise(F.col("credit")),
        "amount": F.when(is_dr, F.abs(a)).when(is_cr, -F.abs(a)).otherwise(a).cast("decimal(18,2)"),
    })


def derive_amount_per_row(df: DataFrame) -> DataFrame:
    """Where amount is 0 use debit - credit; debit and credit stay as they are."""
    a = F.col("amount")
    return df.withColumn(
        "amount", F.when(a != 0, a).otherwise(F.col("debit") - F.col("credit")).cast("decimal(18,2)"))


def type_ledger(unioned: DataFrame) -> DataFrame:
    """Typed, signed ledger lines from stacked text rows (unsorted, no position)."""
    typed = unioned.withColumn("date", date_month_first(F.col("date_text")))
    typed = derive_amount_per_row(apply_dr_cr(coerce_amounts(typed)))
    return typed.select(*CARRIED, *LEDGER_COLUMNS)


@dataclass
class LedgerBuild:
    """The ledger table and what the build set aside."""

    lines: DataFrame          # typed ledger lines, unsorted, with row_id and batch_id
    unioned: DataFrame        # stacked text rows before typing
    rejected: DataFrame       # files refused by extension
    quarantined: DataFrame    # malformed voucher fragments


def build_ledger(tables: ExportTables, xml_lines: DataFrame | None = None) -> LedgerBuild:
    """Build the ledger table of all accepted exports of one folder of tables.

    ``xml_lines`` may supply the raw XML lines already parsed (for example the
    staged table), so that fragments are not parsed again; the quarantine is
    then left to the job that parsed them.
    """
    files = tables.files
    tabular = conform_ledger(files, tables.rows)
    if xml_lines is None:
        xml_lines, bad = xml_raw_lines(files, tables.vouchers)
    else:
        bad = files.sparkSession.createDataFrame([], "vch_id long, file_id long, seq long, reason string")
    unioned = union_sources(tabular, xml_lines, files)
    return LedgerBuild(type_ledger(unioned), unioned, rejected_files(files), bad)


def chronological_order():
    """Sort keys of the ledger table: date, voucher_no as text, nulls last; then line identity."""
    return [F.col(c).asc_nulls_last() for c in CHRONOLOGICAL]
