"""Jobs over uploaded files that are kept whole (table ``raw_uploads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.standardize import build_ledger
from ledgerspark.session import new_work_dir
from ledgerspark.sources.exports import UNSUPPORTED, extension, reader_of
from ledgerspark.sources.tables import ExportTables, table_path
from ledgerspark.sources.uploads import decode_uploads


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of the uploaded workbooks with its header, as text: first sheet, first row as header."""
    books = spark.read.parquet(table_path(tables_dir, "raw_uploads")).where(extension(F.col("file_name")).isin("xlsx", "xlsm"))
    decoded = decode_uploads(books)
    headers = decoded.where("header is not null").select("upload_id", "header")
    return decoded.where("row_no > 0").select("upload_id", "row_no", "cells").join(headers, "upload_id").select(
        "upload_id", "row_no", "header", "cells")


def ledger_from_raw_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uploaded CSV files and workbooks as typed, signed ledger lines.

    Writes the lines to ``<out_dir>/ledger_lines`` and the refused files with
    their reason to ``<out_dir>/rejected_files``; returns the lines.
    """
    out = out_dir or new_work_dir(spark, "raw-files")
    uploads = spark.read.parquet(table_path(tables_dir, "raw_uploads"))
    tabular = F.coalesce(reader_of(F.col("file_name")) == "tabular", F.lit(False))
    decode_uploads(uploads.where(tabular)).write.mode("overwrite").parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    names = uploads.select("upload_id", "file_name")
    refused = decoded.where("reason is not null").select("upload_id", "reason").join(names, "upload_id")
    unsupported = uploads.where(~tabular).select("upload_id", F.lit(UNSUPPORTED).alias("reason"), "file_name")
    refused.unionByName(unsupported).write.mode("overwrite").parquet(f"{out}/rejected_files")
    files = decoded.where("header is not null").select("upload_id", "header").join(names, "upload_id").select(
        F.col("upload_id").alias("file_id"), "file_name", "header", F.lit("").alias("batch_id"))
    rows = decoded.where("row_no > 0").select(
        (F.shiftleft("upload_id", 32) + F.col("row_no")).alias("row_id"), F.col("upload_id").alias("file_id"), "row_no", "cells")
    vouchers = spark.createDataFrame([], "vch_id long, file_id long, seq long, fragment string")
    tables = ExportTables(spark, tables_dir, {"export_files": files, "export_rows": rows, "voucher_xml": vouchers})
    build_ledger(tables).lines.select(
        F.col("file_id").alias("upload_id"), "row_no", "date", "voucher_type", "voucher_no", "ledger", "party", "narration",
        "debit", "credit", "amount").write.mode("overwrite").parquet(f"{out}/ledger_lines")
    return spark.read.parquet(f"{out}/ledger_lines")
