"""XML-profile jobs: parse voucher fragments, stage raw lines, answer filter requests.

Each function reads ``export_files``, ``voucher_xml`` and, where named,
``xml_requests`` from ``tables_dir``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import PREVIEW_ROWS
from ledgerspark.functions.dates import voucher_date_iso
from ledgerspark.plans import xml_upload as X
from ledgerspark.plans.batch_table import FOLDERS, BatchTable
from ledgerspark.plans.materialize import kept_current
from ledgerspark.session import new_work_dir
from ledgerspark.sinks.packs import write_dataset
from ledgerspark.sources import voucher_xml as V
from ledgerspark.sources.exports import accepted_files
from ledgerspark.sources.tables import ExportTables

ONLY_XML = "only XML is supported"


def _parsed_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.parse(ExportTables(spark, tables_dir).vouchers)[0]


def xml_sanitize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each voucher fragment with characters and references XML 1.0 forbids removed."""
    return V.sanitized(ExportTables(spark, tables_dir).vouchers)


def xml_voucher_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of each well-formed voucher, trimmed, '' when absent."""
    p = _parsed_all(spark, tables_dir).where("well_formed")
    return V.headers(p).select("vch_id", "file_id", "seq", "date_raw", "voucher_type", "voucher_no",
                               "narration", "party", "reference", "view")


def xml_flatten_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ledger or inventory entry of each well-formed voucher."""
    return V.entries(_parsed_all(spark, tables_dir))


def xml_split_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry amount as an unsigned amount and a Dr/Cr marker."""
    e = V.entries(_parsed_all(spark, tables_dir))
    amount, marker = V.split_sign(F.col("amount_raw"))
    return e.select("vch_id", "entry_no", amount.alias("amount"), marker.alias("dr_cr"))


def xml_normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-formed voucher's date as ISO text, other text passed through."""
    h = V.headers(_parsed_all(spark, tables_dir).where("well_formed"))
    return h.select("vch_id", voucher_date_iso(F.col("date_raw")).alias("date"))


def _xml_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_files(ExportTables(spark, tables_dir).files, "xml")


def scan_voucher_xml(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw line table of all accepted XML exports; malformed fragments are written
    to ``<out_dir>/quarantined_vouchers`` with vch_id and file_id."""
    out = out_dir or new_work_dir(spark, "voucher-scan")
    quarantined_vouchers(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/quarantined_vouchers")
    return staged_lines(spark, tables_dir)


def staged(spark: SparkSession, tables_dir: str) -> BatchTable:
    """The staged table: a batch for each uploaded file, parsed once when it first appears.

    Malformed fragments are kept beside the lines, marked as such, so one parse gives both.
    """
    def build(tables: ExportTables) -> DataFrame:
        own = tables.vouchers.join(accepted_files(tables.files, "xml").select("file_id"), "file_id", "left_semi")
        return V.lines_and_malformed(V.parse(own)[0])

    return kept_current(spark, tables_dir, "staged-xml", ("voucher_xml",), build, {"line_count": F.count_if(~F.col("malformed"))}, FOLDERS)


def quarantined_vouchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed fragments of accepted XML files, with vch_id, file_id, seq and reason."""
    return staged(spark, tables_dir).lines().where("malformed").select(
        "vch_id", "file_id", "seq", F.lit("malformed voucher XML").alias("reason"))


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw line table of the accepted XML files, parsed and staged once."""
    return staged(spark, tables_dir).lines().where("not malformed").select(*V.RAW_LINE_COLUMNS)


def stage_voucher_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every accepted XML file's raw lines under its own batch; per-file line counts."""
    counts = staged(spark, tables_dir).batches().select("file_id", "line_count")
    return counts.join(_xml_files(spark, tables_dir).select("file_id"), "file_id", "left_semi")


def filter_raw_date_range(spark: SparkSession, tables_dir: str, from_date: str | None = "2024-07-01",
                          to_date: str | None = "2024-09-30") -> DataFrame:
    """Staged raw lines within the inclusive date bounds."""
    lines = X.filter_raw_date_range(staged_lines(spark, tables_dir), from_date, to_date)
    return lines.select("vch_id", "entry_no", "date", "voucher_type", "amount")


def filter_voucher_type_exact(spark: SparkSession, tables_dir: str, voucher_type: str | None = "SALES") -> DataFrame:
    """Staged raw lines whose voucher type equals the requested one, ignoring case."""
    return X.filter_voucher_type_exact(staged_lines(spark, tables_dir), voucher_type).select(
        "vch_id", "entry_no", "voucher_type")


def export_filtered_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Answer every XML filter request: write its filtered lines (Parquet or CSV, one folder per
    request) and report the remaining count."""
    t = ExportTables(spark, tables_dir)
    staged = staged_lines(spark, tables_dir)
    status = X.request_status(t.xml_requests, _xml_files(spark, tables_dir))
    lines = X.filtered_request_lines(status, staged).persist(StorageLevel.MEMORY_AND_DISK)
    out = out_dir or new_work_dir(spark, "xml-exports")
    write_dataset(lines.hint("rebalance", "request_id"), out, fmt, partition_by="request_id")
    counts = lines.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    result = status.join(counts, "request_id", "left").select(
        "request_id", "file_id", "status",
        F.when(F.col("status") == "ok", F.coalesce("_n", F.lit(0))).cast("long").alias("rows_after_filter"))
    # Every request, failed ones with their status, is recorded beside the exports.
    result.write.mode("overwrite").parquet(f"{out}/_requests")
    return spark.read.parquet(f"{out}/_requests")


PREVIEW_COLUMNS = ("date", "voucher_type", "voucher_no", "party", "ledger", "stock_item", "amount", "dr_cr",
                   "narration")


def preview_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 staged lines of each XML file (by seq, entry_no) with its total line count."""
    top = X.first_rows(staged_lines(spark, tables_dir), "file_id", ["seq", "entry_no"], PREVIEW_ROWS)
    return top.select("file_id", F.col("position").cast("int").alias("position"),
                      F.col("total_rows").cast("long").alias("total_rows"), *PREVIEW_COLUMNS)


def upload_xml_preview(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole upload job: refuse non-XML files, stage XML files and write each one's preview."""
    files = ExportTables(spark, tables_dir).files
    out = out_dir or new_work_dir(spark, "xml-upload")
    counts = stage_voucher_lines(spark, tables_dir)
    quarantined_vouchers(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/quarantined_vouchers")
    preview = preview_raw(spark, tables_dir)
    preview.hint("rebalance", "file_id").write.mode("overwrite").partitionBy("file_id").parquet(f"{out}/previews")
    is_xml = F.coalesce(F.lower(F.col("file_name")).endswith(".xml"), F.lit(False))
    j = files.select("file_id", is_xml.alias("_xml")).join(counts, "file_id", "left")
    total = F.when(F.col("_xml"), F.coalesce("line_count", F.lit(0))).cast("long")
    return j.select(
        "file_id", F.when(F.col("_xml"), F.lit("staged")).otherwise(F.lit(ONLY_XML)).alias("status"),
        total.alias("total_rows"),
        F.when(F.col("_xml"), F.least(total, F.lit(PREVIEW_ROWS))).cast("int").alias("preview_rows"))
