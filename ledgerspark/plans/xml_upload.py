"""XML upload flow: parse and stage each file's raw lines, answer filter requests, preview.

Staged lines are a table of batches, one for each file, so a later request reads
only its own file's lines, and staging a file again replaces them.
Requests are answered as one join of the request table with the staged lines,
not one job per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.config import PREVIEW_ROWS
from ledgerspark.functions.dates import date_month_first
from ledgerspark.plans.batch_table import BatchTable

STAGED_COLUMNS = ("file_id", "seq", "vch_id", "entry_no", "date", "voucher_type", "voucher_no", "party",
                  "ledger", "stock_item", "amount", "dr_cr", "narration", "reference", "view")


def staged(spark: SparkSession, path: str) -> BatchTable:
    """The staged table at ``path``: one batch for each file."""
    return BatchTable(spark, path, "file_id")


def stage_lines(lines: DataFrame, staged_files: DataFrame, path: str) -> DataFrame:
    """Stage raw lines under ``path``; return each staged file's number of lines.

    ``staged_files`` lists every file being staged (file_id), those without lines
    included: they too replace whatever was staged for them before.
    """
    table = staged(lines.sparkSession, path)
    table.write(staged_files.select("file_id"), lines)
    return table.batches().join(staged_files.select("file_id").distinct(), "file_id", "left_semi")


def staged_table(spark: SparkSession, path: str) -> DataFrame:
    """The staged lines of all batches."""
    return staged(spark, path).lines()


def read_staged(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The staged lines of one batch; an unknown batch is an error."""
    return staged(spark, path).batch(batch_id)


def parse_bound(spark: SparkSession, text: str | None):
    """A request bound read month first: None when absent or blank; ValueError when unreadable."""
    if text is None or text == "":
        return None
    value = spark.range(1).select(date_month_first(F.lit(text)).alias("d")).first()["d"]
    if value is None:
        raise ValueError(f"invalid date bound: {text!r}")
    return value


def filter_raw_date_range(lines: DataFrame, from_date: str | None, to_date: str | None) -> DataFrame:
    """Lines whose date text (read month first) is within the given whole-day bounds.

    A bound that does not parse raises ValueError; with any bound active,
    lines with blank or unreadable dates are dropped.
    """
    lo, hi = (parse_bound(lines.sparkSession, bound) for bound in (from_date, to_date))
    if lo is None and hi is None:
        return lines
    d = date_month_first(F.col("date"))
    cond = d.isNotNull()
    if lo is not None:
        cond = cond & (d >= F.lit(lo))
    if hi is not None:
        cond = cond & (d <= F.lit(hi))
    return lines.where(cond)


def type_equals(voucher_type, wanted):
    """True when ``wanted`` is null, '' or 'all' (any case), or equals the type case-insensitively."""
    low = F.lower(wanted)
    keep_all = wanted.isNull() | (wanted == "") | (low == "all")
    return keep_all | F.coalesce(F.lower(voucher_type) == low, F.lit(False))


def filter_voucher_type_exact(lines: DataFrame, voucher_type: str | None) -> DataFrame:
    return lines.where(type_equals(F.col("voucher_type"), F.lit(voucher_type).cast("string")))


def _given(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def request_status(requests: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Requests with their status and parsed bounds."""
    req = requests.select(
        "request_id", "file_id", "from_date", "to_date", "voucher_type",
        date_month_first(F.col("from_date")).alias("_lo"), date_month_first(F.col("to_date")).alias("_hi"))
    known = staged_files.select("file_id").distinct().withColumn("_staged", F.lit(True))
    req = req.join(known, "file_id", "left")
    bad_bound = (_given("from_date") & F.col("_lo").isNull()) | (_given("to_date") & F.col("_hi").isNull())
    status = (F.when(F.col("_staged").isNull(), F.lit("not found"))
              .when(bad_bound, F.lit("invalid bound")).otherwise(F.lit("ok")))
    return req.withColumn("status", status).drop("_staged")


def filtered_request_lines(req_status: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged lines of each ok request after its date and type filters, tagged with request_id."""
    ok = req_status.where(F.col("status") == "ok")
    j = staged.join(ok.select("request_id", "file_id", "_lo", "_hi", F.col("voucher_type").alias("_vt")),
                    "file_id", "inner")
    d = date_month_first(F.col("date"))
    active = F.col("_lo").isNotNull() | F.col("_hi").isNotNull()
    in_range = (~active) | (d.isNotNull() & (F.col("_lo").isNull() | (d >= F.col("_lo")))
                           & (F.col("_hi").isNull() | (d <= F.col("_hi"))))
    keep = F.coalesce(in_range, F.lit(False)) & type_equals(F.col("voucher_type"), F.col("_vt"))
    return j.where(keep).drop("_lo", "_hi", "_vt")


def first_rows(lines: DataFrame, group: str, order: list[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` lines of each group in ``order`` with position and the group's total_rows.

    The top-n is a ranked window under a limit, which Spark evaluates with a
    per-partition group limit before the shuffle; totals come from a separate
    partial aggregation, so no group is gathered whole in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    top = lines.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    totals = lines.groupBy(group).agg(F.count(F.lit(1)).alias("total_rows"))
    return top.join(totals, group, "inner")
