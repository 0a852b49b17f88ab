"""Register profile: the register table, its filters and its reports.

The register table keeps one line per row of every accepted file (tabular
rows and XML lines), with day-first dates, accounting-style amounts
(``1,23,456.50``, ``(50)``), text made non-null and trimmed, and, in files whose
amounts are all zero, amounts derived from debit minus credit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import date_day_first, date_month_first
from ledgerspark.functions.numbers import MONEY_SCALE, QUANTITY_SCALE, accounting_amount
from ledgerspark.functions.text import contains_any, strip_ws
from ledgerspark.operators.conform import conform_register_tabular, register_amount_texts, register_layout_of_raw_lines
from ledgerspark.operators.standardize import xml_raw_lines
from ledgerspark.sources.tables import ExportTables

SUM = "decimal(38,2)"
TEXT_FIELDS = ("voucher_no", "voucher_type", "party_ledger", "ledger", "narration", "gstin", "item_name")
LAYOUT_COLUMNS = ("file_id", "row_no", "entry_no", "date", "voucher_no", "voucher_type", "party_ledger",
                  "ledger", "narration", "amount", "debit", "credit", "gstin", "item_name", "quantity", "rate")
REGISTER_COLUMNS = ("file_id", "row_no", "entry_no", "date", "voucher_no", "voucher_type", "party_ledger",
                    "ledger", "narration", "amount", "debit", "credit", "gstin", "item_name", "quantity",
                    "rate", "abs_amount")
FILE_ORDER = ("row_no", "entry_no")


def register_layout(tables: ExportTables, xml_lines: DataFrame | None = None, with_amounts: DataFrame | None = None) -> DataFrame:
    """Raw register text of every tabular row and every XML line, with row_id and batch_id.

    ``xml_lines`` may supply already parsed raw XML lines (the staged table). With
    ``with_amounts`` (:func:`files_with_amounts`) each line also tells by _has_amount
    whether its file is one of them; this comes with the other columns of the file.
    """
    files, of_file = tables.files, ["batch_id"]
    if with_amounts is not None:
        files = files.join(with_amounts.withColumn("_has_amount", F.lit(True)), "file_id", "left")
        of_file.append("_has_amount")
    tab = conform_register_tabular(files, tables.rows, of_file[1:]).select(
        "row_id", "file_id", "row_no", F.lit(0).alias("entry_no"),
        *[c for c in LAYOUT_COLUMNS if c not in ("file_id", "row_no", "entry_no")], *of_file)
    if xml_lines is None:
        xml_lines, _ = xml_raw_lines(files, tables.vouchers)
    xml = register_layout_of_raw_lines(xml_lines).join(files.select("file_id", *of_file), "file_id")
    return tab.unionByName(xml)


def clean_text(col: Column) -> Column:
    """Null as '', then leading and trailing white space removed."""
    return strip_ws(F.coalesce(col, F.lit("")))


def parse_register_amounts(layout: DataFrame) -> DataFrame:
    """amount, debit, credit (2 places) and quantity, rate (4 places) from accounting text."""
    money, counts = ("amount", "debit", "credit"), ("quantity", "rate")
    # One expression for all texts of a scale, as one for each makes a method that the JVM doesn't compile.
    parsed = layout.withColumns({
        "_money": F.transform(F.array(*money), lambda text: accounting_amount(text, MONEY_SCALE)),
        "_counts": F.transform(F.array(*counts), lambda text: accounting_amount(text, QUANTITY_SCALE))})
    return parsed.withColumns({c: F.col(name)[i] for name, columns in (("_money", money), ("_counts", counts))
                               for i, c in enumerate(columns)}).drop("_money", "_counts")


def files_with_amounts(tables: ExportTables, xml_lines: DataFrame) -> DataFrame:
    """file_id of every file with an amount other than 0, found without building the register.

    Copies of a row are left in, as they change nothing.
    """
    texts = register_amount_texts(tables.files, tables.rows).unionByName(xml_lines.select("file_id", F.col("amount").cast("string")))
    return texts.where(accounting_amount(F.col("amount"), MONEY_SCALE) != 0).select("file_id").distinct()


def derive_amount_per_file(parsed: DataFrame, with_amounts: DataFrame | None = None) -> DataFrame:
    """In files whose parsed amounts are all 0, amount = debit - credit; add abs_amount.

    ``with_amounts`` may supply the other files (:func:`files_with_amounts`), so that ``parsed``
    is computed once. Lines that tell it by _has_amount (:func:`register_layout`) need no join.
    """
    j = parsed
    if "_has_amount" not in parsed.columns:
        if with_amounts is None:
            with_amounts = parsed.where(F.col("amount") != 0).select("file_id").distinct()
        j = parsed.join(with_amounts.withColumn("_has_amount", F.lit(True)), "file_id", "left")
    amount = F.when(F.col("_has_amount"), F.col("amount")).otherwise(F.col("debit") - F.col("credit"))
    j = j.withColumn("amount", amount.cast("decimal(18,2)")).drop("_has_amount")
    return j.withColumn("abs_amount", F.abs(F.col("amount")).cast("decimal(18,2)"))


def normalize_register(layout: DataFrame, with_amounts: DataFrame | None = None) -> DataFrame:
    """The typed register table (unsorted; nothing dropped); ``with_amounts`` as in :func:`derive_amount_per_file`."""
    typed = parse_register_amounts(layout)
    typed = typed.withColumns({"date": date_day_first(F.col("date")),
                               **{c: clean_text(F.col(c)) for c in TEXT_FIELDS}})
    return derive_amount_per_file(typed, with_amounts).select("row_id", "batch_id", *REGISTER_COLUMNS)


# ------------------------------------------------------------------- filters

def bound_date(text: Column) -> Column:
    """A filter bound read month first; null, blank or unreadable gives null (ignored)."""
    return date_month_first(text)


def in_date_range(date: Column, from_date: Column, to_date: Column) -> Column:
    """True within the active inclusive bounds; null dates fail once any bound is active."""
    return within(date, bound_date(from_date), bound_date(to_date))


def within(date: Column, lo: Column, hi: Column) -> Column:
    """:func:`in_date_range` of bounds that are read already."""
    ok = (lo.isNull() | (date >= lo)) & (hi.isNull() | (date <= hi))
    return F.coalesce(ok, F.lit(False))


def type_pieces(voucher_types: Column) -> Column:
    """Comma-separated fragments, trimmed and lowercased, empty ones dropped."""
    parts = F.transform(F.split(F.coalesce(voucher_types, F.lit("")), ","), lambda p: F.lower(strip_ws(p)))
    return F.filter(parts, lambda p: p != "")


def matches_types(voucher_type: Column, voucher_types: Column) -> Column:
    """True when no fragment is given or the lowercased type contains any fragment."""
    return matches_pieces(voucher_type, type_pieces(voucher_types))


def matches_pieces(voucher_type: Column, pieces: Column) -> Column:
    """:func:`matches_types` of fragments that are split already."""
    low = F.lower(voucher_type)
    hit = F.exists(pieces, lambda p: F.coalesce(low.contains(p), F.lit(False)))
    return (F.size(pieces) == 0) | hit


def literal_bound(spark, text: str | None):
    """A fixed bound read month first into a date, or None when absent or unreadable."""
    if text is None or text == "":
        return None
    return spark.range(1).select(bound_date(F.lit(text)).alias("d")).first()["d"]


def filter_date_range(register: DataFrame, from_date: str | None, to_date: str | None) -> DataFrame:
    """Lines within fixed inclusive bounds; unreadable bounds are ignored.

    The bounds are read once into literal dates, so the comparison reaches the
    Parquet scan as a pushed filter.
    """
    lo, hi = literal_bound(register.sparkSession, from_date), literal_bound(register.sparkSession, to_date)
    if lo is not None:
        register = register.where(F.col("date") >= F.lit(lo))
    if hi is not None:
        register = register.where(F.col("date") <= F.lit(hi))
    return register


def filter_voucher_types(register: DataFrame, voucher_types: str | None) -> DataFrame:
    return register.where(matches_types(F.col("voucher_type"), F.lit(voucher_types).cast("string")))


# ------------------------------------------------------------------- reports

def type_contains(word: str) -> Column:
    return contains_any(F.col("voucher_type"), [word])


def ledger_activity(register: DataFrame, by: Sequence[str] = ("file_id",)) -> DataFrame:
    """Per group and ledger: entry_count (lines) and total_amount (sum of abs_amount)."""
    return register.groupBy(*by, "ledger").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.coalesce(F.sum("abs_amount"), F.lit(0)).cast(SUM).alias("total_amount"))


GROSS_COMPONENTS = (("CGST", "cgst"), ("SGST", "sgst"), ("IGST", "igst"), ("CESS", "cess"))


def gst_summary_gross(register: DataFrame, by: Sequence[str] = ("file_id",)) -> DataFrame:
    """Per group: five rows CGST, SGST, IGST, CESS (sums of abs_amount over ledgers naming
    them, tested independently) and Total GST."""
    sums = [F.coalesce(F.sum(F.when(contains_any(F.col("ledger"), [k]), F.col("abs_amount"))), F.lit(0))
            .cast(SUM).alias(f"_{n}") for n, k in GROSS_COMPONENTS]
    agg = register.groupBy(*by).agg(*sums)
    total = sum((F.col(f"_{n}") for n, _ in GROSS_COMPONENTS), F.lit(0).cast(SUM)).cast(SUM)
    item = "struct<particulars:string,amount:decimal(38,2)>"
    rows = F.array(*[F.struct(F.lit(n).alias("particulars"), F.col(f"_{n}").alias("amount"))
                     for n, _ in GROSS_COMPONENTS],
                   F.struct(F.lit("Total GST").alias("particulars"), total.alias("amount")))
    return agg.select(*by, F.inline(rows.cast(f"array<{item}>")))


def chronological_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("date", "voucher_no", "file_id", "row_no", "entry_no")]
