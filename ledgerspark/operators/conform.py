"""Header mapping: lay tabular rows out under canonical columns.

Each file's header row is normalized and matched against an alias table. The
mapping is computed once per file (a small table) and joined to the rows, so
every row only picks cells by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import (LEDGER_HEADER_ALIASES, LEDGER_TEXT_COLUMNS,
                                REGISTER_HEADER_ALIASES, REGISTER_TEXT_COLUMNS)
from ledgerspark.functions.text import collapse_ws, null_if_missing, strip_ws
from ledgerspark.sources.exports import accepted_files, with_file_columns


def ledger_header_key(h: Column) -> Column:
    """Trimmed, lowercased, inner white space collapsed to one space."""
    return collapse_ws(F.lower(h))


def register_header_key(h: Column) -> Column:
    """Trimmed, lowercased, '_' turned into a space; inner spaces kept."""
    return F.replace(F.lower(strip_ws(h)), F.lit("_"), F.lit(" "))


def _is_one_of(names: list[str]) -> Callable[[Column], Column]:
    def test(k: Column) -> Column:
        return F.coalesce(k.isin(names), F.lit(False))
    return test


def file_layout(files: DataFrame, aliases: dict[str, str], targets: tuple[str, ...],
                header_key: Callable[[Column], Column], keep: Sequence[str] = ()) -> DataFrame:
    """Per file: the 1-based position of the leftmost header for each target (0 if none), and the columns ``keep``."""
    keys = F.transform(F.col("header"), header_key)
    cols = []
    for t in targets:
        names = sorted(k for k, v in aliases.items() if v == t)
        hit = F.transform(keys, _is_one_of(names))
        cols.append(F.coalesce(F.array_position(hit, True), F.lit(0)).alias(f"_at_{t}"))
    return files.select("file_id", *keep, *cols)


def _laid_out(rows: DataFrame, layout: DataFrame, targets: tuple[str, ...], copies: bool = False) -> DataFrame:
    """Texts of the rows under ``targets``, with the columns of ``rows`` and what else ``layout`` has of their file."""
    at = F.array(*[F.col(f"_at_{t}").cast("int") for t in targets])
    flags = [(F.col("_at_party") > 0).alias("has_party")] if "party" in targets else []
    kept = [c for c in layout.columns if c != "file_id" and not c.startswith("_at_")]
    joined = with_file_columns(rows, layout.select("file_id", *kept, at.alias("_at"), *flags), copies)
    # All texts of a row are picked by one short expression: one for each column makes a method that the JVM doesn't compile.
    texts = F.transform(F.transform("_at", lambda i: F.get(F.col("cells"), i - 1)), lambda cell: null_if_missing(cell))
    keep = [c for c in (*rows.columns, *kept, *(["has_party"] if flags else [])) if c != "cells"]
    placed = joined.select(*keep, texts.alias("_texts"))
    picked = [F.col("_texts")[i].alias(t) for i, t in enumerate(targets)]
    return placed.select(*[c for c in keep if c != "has_party"], *picked, *(["has_party"] if flags else []))


def conform_ledger(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Ledger layout of every distinct row of an accepted tabular file.

    Columns: row_id, file_id, row_no, batch_id, source_file and the ten text
    columns (date_text ... dr_cr); values are raw cell text, missing as null.
    """
    tabular = accepted_files(files, "tabular").withColumnRenamed("file_name", "source_file")
    layout = file_layout(tabular, LEDGER_HEADER_ALIASES, LEDGER_TEXT_COLUMNS, ledger_header_key, ("batch_id", "source_file"))
    return _laid_out(rows.select("row_id", "file_id", "row_no", "cells"), layout, LEDGER_TEXT_COLUMNS)


def with_party_headers(lines: DataFrame, files: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``lines`` with ``has_party`` also true where an accepted file without rows has a party column.

    With ``by`` (for example ``batch_id``) only files of the line's own group count.
    """
    tabular = accepted_files(files, "tabular")
    layout = file_layout(tabular, LEDGER_HEADER_ALIASES, ("party",), ledger_header_key).where("_at_party > 0")
    named = tabular.join(layout, "file_id", "left_semi")
    if not by:
        return lines if named.isEmpty() else lines.withColumn("has_party", F.lit(True))
    groups = named.select(*by).distinct().withColumn("_named", F.lit(True))
    known = F.coalesce(F.col("_named"), F.col("has_party"))
    return lines.join(groups, list(by), "left").withColumn("has_party", known).drop("_named")


def conform_register_tabular(files: DataFrame, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Register layout (thirteen text columns) of every distinct tabular row, with the columns ``keep`` of its file."""
    tabular = accepted_files(files, "tabular").withColumnRenamed("file_name", "source_file")
    layout = file_layout(tabular, REGISTER_HEADER_ALIASES, REGISTER_TEXT_COLUMNS, register_header_key, ("batch_id", "source_file", *keep))
    return _laid_out(rows.select("row_id", "file_id", "row_no", "cells"), layout, REGISTER_TEXT_COLUMNS)


def register_amount_texts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """file_id and amount text of every tabular row as it was delivered, copies included."""
    layout = file_layout(accepted_files(files, "tabular"), REGISTER_HEADER_ALIASES, ("amount",), register_header_key)
    return _laid_out(rows.select("file_id", "row_no", "cells"), layout, ("amount",), copies=True).select("file_id", "amount")


def register_layout_of_raw_lines(lines: DataFrame) -> DataFrame:
    """Register layout of raw XML lines: their column names mapped through the register aliases.

    Date, Voucher Type, Voucher Number, Party Ledger / Particulars, Ledger Name,
    Stock Item, Amount and Narration map; Dr/Cr, Reference and View have no alias.
    """
    null = F.lit(None).cast("string")
    return lines.select(
        F.lit(None).cast("long").alias("row_id"), "file_id", F.col("seq").alias("row_no"), "entry_no",
        F.col("date"), "voucher_no", "voucher_type", F.col("party").alias("party_ledger"), "ledger",
        "narration", F.col("amount").cast("string").alias("amount"), null.alias("debit"), null.alias("credit"),
        null.alias("gstin"), F.col("stock_item").alias("item_name"), null.alias("quantity"), null.alias("rate"),
    )
