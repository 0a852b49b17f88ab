"""Register-profile requests: previews and report sheets for every report request at once.

A request names a file, optional date bounds (read month first, unreadable
ones ignored) and optional voucher-type fragments. All requests are answered
by one join of the request table with the register table on file_id, followed
by grouped aggregations keyed by request_id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.blocks import join_in_blocks
from ledgerspark.config import PREVIEW_ROWS, REGISTER_ALL_SHEETS, REGISTER_SHEETS
from ledgerspark.functions.text import strip_ws
from ledgerspark.operators import register as R
from ledgerspark.plans.ledger_pack import with_group_position
from ledgerspark.plans.xml_upload import first_rows
from ledgerspark.session import new_work_dir
from ledgerspark.sinks.packs import PARALLEL_WRITES

NO_DATA = "no data found after applying filters"


def request_lines(requests: DataFrame, register: DataFrame) -> DataFrame:
    """Register lines of each request's file that pass its date and voucher-type filters."""
    req = requests.select("request_id", "file_id", "report_type",
                          R.bound_date(F.col("from_date")).alias("_from"), R.bound_date(F.col("to_date")).alias("_to"),
                          R.type_pieces(F.col("voucher_types")).alias("_types"))  # read once a request, not once a line
    j = join_in_blocks(register, req, ["file_id"], "row_no")
    keep = R.within(F.col("date"), F.col("_from"), F.col("_to")) & R.matches_pieces(
        F.col("voucher_type"), F.col("_types"))
    return j.where(keep).drop("_from", "_to", "_types")


def preview(requests: DataFrame, register: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` filtered lines of each request in file order, with the filtered total.

    The place of each request's last line is found from the line numbers alone, so that only
    the lines shown are sorted and shuffled with their texts.
    """
    order = ["row_no", "entry_no"]
    lines = request_lines(requests, register)
    ends = first_rows(lines.select("request_id", *order), "request_id", order, n).groupBy("request_id").agg(
        F.max(F.struct(*order)).alias("_last"), F.max("total_rows").alias("total_rows"))
    found = new_work_dir(register.sparkSession, "preview-ends")
    ends.write.parquet(found)  # one row for each request
    shown = lines.join(register.sparkSession.read.parquet(found), "request_id").where(F.struct(*order) <= F.col("_last"))
    place = F.row_number().over(Window.partitionBy("request_id").orderBy(*order))
    return shown.withColumn("position", place).where(F.col("position") <= n).select(
        "request_id", F.col("position").cast("int").alias("position"),
        F.col("total_rows").cast("long").alias("total_rows"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "voucher_no", "voucher_type", "party_ledger", "ledger", "narration", "amount")


def chosen_sheets(report_type):
    """Sheets a report_type selects: one named sheet, or all six for any other value."""
    key = F.lower(strip_ws(F.coalesce(report_type, F.lit("all"))))
    mapping = F.create_map(*[x for k, v in REGISTER_SHEETS.items() for x in (F.lit(k), F.lit(v))])
    one = F.element_at(mapping, key)
    return F.when(one.isNotNull(), F.array(one)).otherwise(F.array(*[F.lit(s) for s in REGISTER_ALL_SHEETS]))


def sheet_counts(lines: DataFrame) -> DataFrame:
    """Per request: the row count of every sheet over its filtered lines."""
    return lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("Master Data"),
        F.count_if(R.type_contains("purchase")).alias("Purchase Register"),
        F.count_if(R.type_contains("sale")).alias("Sales Register"),
        F.count_if(R.type_contains("journal")).alias("Journal Register"),
        F.count_distinct("ledger").alias("Ledger Summary"),
        F.lit(5).cast("long").alias("GST Summary"))


def manifest(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per request: position 1.. of each chosen sheet with its row count and status 'ok';
    a request with no lines left gets one failed row (position 0)."""
    counts = sheet_counts(lines)
    j = requests.select("request_id", "report_type").join(counts, "request_id", "left")
    found = F.col("Master Data").isNotNull()
    count_of = F.create_map(*[x for s in REGISTER_ALL_SHEETS for x in (F.lit(s), F.col(f"`{s}`").cast("long"))])
    item = "struct<position:int,sheet:string,row_count:bigint,status:string>"
    ok_rows = F.transform(chosen_sheets(F.col("report_type")), lambda s, i: F.struct(
        (i + 1).cast("int").alias("position"), s.alias("sheet"),
        F.element_at(count_of, s).alias("row_count"), F.lit("ok").alias("status")))
    failed = F.array(F.struct(F.lit(0).alias("position"), F.lit(None).cast("string").alias("sheet"),
                              F.lit(0).cast("long").alias("row_count"), F.lit(NO_DATA).alias("status")))
    rows = F.when(found, ok_rows.cast(f"array<{item}>")).otherwise(failed.cast(f"array<{item}>"))
    return j.select("request_id", F.inline(rows))


def sheets(lines: DataFrame) -> dict[str, DataFrame]:
    """The rows of every sheet for all requests, keyed by request_id."""
    master = ["request_id", "file_id", "row_no", "entry_no", "date", "voucher_no", "voucher_type",
              "party_ledger", "ledger", "narration"]
    unsigned = [*master, F.col("abs_amount").alias("amount")]
    signed = [*master, "amount", "abs_amount"]
    return {
        "Master Data": lines.select(*signed),
        "Purchase Register": lines.where(R.type_contains("purchase")).select(*unsigned),
        "Sales Register": lines.where(R.type_contains("sale")).select(*unsigned),
        "Journal Register": lines.where(R.type_contains("journal")).select(*signed),
        "Ledger Summary": R.ledger_activity(lines, ("request_id",)),
        "GST Summary": R.gst_summary_gross(lines, ("request_id",)),
    }


def run_register_pack(requests: DataFrame, register: DataFrame, out_dir: str) -> DataFrame:
    """Write each ok request's chosen sheets partitioned by request_id, and the manifest.

    Failed requests (no lines after filtering) are recorded in the manifest only.
    """
    spark = register.sparkSession
    # Joined once; the manifest and all sheets read the written lines.
    request_lines(requests, register).write.mode("overwrite").parquet(f"{out_dir}/_lines")
    lines = spark.read.parquet(f"{out_dir}/_lines")
    m = manifest(requests, lines)
    m.write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    m = spark.read.parquet(f"{out_dir}/_manifest")
    chosen = m.where(F.col("status") == "ok").select("request_id", "sheet")

    def write_sheet(item: tuple[str, DataFrame]) -> None:
        name, df = item
        wanted = chosen.where(F.col("sheet") == name).select("request_id")
        df = df.join(wanted, "request_id", "left_semi")
        order = ["request_id"]
        if "row_no" in df.columns:  # a register: numbered in date order within its request
            df, order = with_group_position(df, ("request_id",), R.chronological_order()), ["request_id", "position"]
        df.hint("rebalance", "request_id").sortWithinPartitions(*order).write.mode(
            "overwrite").partitionBy("request_id").parquet(f"{out_dir}/{name.lower().replace(' ', '_')}")

    # The six sheets are independent jobs; a few run at once.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(write_sheet, sheets(lines).items()))
    return m
