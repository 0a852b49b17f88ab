"""Streaming jobs over a folder of export tables, run until all present input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import new_work_dir
from ledgerspark.streaming import ingest as S


def ingest_exports_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest export files, rows and vouchers as streams into the ledger table; return the lines."""
    out = out_dir or new_work_dir(spark, "ingest")
    stream = S.envelopes(S.table_stream(spark, tables_dir, "export_files", S.FILES_SCHEMA),
                         S.table_stream(spark, tables_dir, "export_rows", S.ROWS_SCHEMA),
                         S.table_stream(spark, tables_dir, "voucher_xml", S.VOUCHERS_SCHEMA))
    S.start(stream, out, f"{out}/_checkpoint", S.ledger_work(out)).awaitTermination()
    return S.ingested_ledger(spark, out)


def parse_vouchers_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse voucher fragments as a stream into raw lines staged by file; return the staged lines."""
    out = out_dir or new_work_dir(spark, "staging")
    stream = S.envelopes(S.table_stream(spark, tables_dir, "export_files", S.FILES_SCHEMA), None,
                         S.table_stream(spark, tables_dir, "voucher_xml", S.VOUCHERS_SCHEMA))
    S.start(stream, out, f"{out}/_checkpoint", S.staging_work(out)).awaitTermination()
    return S.staged_lines(spark, out)
