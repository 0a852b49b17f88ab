"""The stored ledger table, brought up to date month by month.

Each run adds the files uploaded in one month as batches of the table. Its list of
batches tells which files it holds, those without lines too, so a run that was cut
short is made again from the start, and one that is repeated finds nothing to do.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.checks import stored_date
from ledgerspark.operators.standardize import LEDGER_COLUMNS, build_ledger
from ledgerspark.plans.batch_table import BatchTable
from ledgerspark.plans.materialize import of_files
from ledgerspark.sources.exports import reader_of
from ledgerspark.sources.tables import ExportTables

RUNS = ("run_month date, new_files long, rejected_files long, batches long, new_lines long, total_lines long, total_amount decimal(38,2)")


def stored_ledger(spark: SparkSession, path: str) -> BatchTable:
    """The ledger table at ``path``, with a batch for each uploaded file."""
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)")
    return BatchTable(spark, path, "file_id", {"line_count": F.count(F.lit(1)), "amount": amount}, folders=1)


def refresh(tables: ExportTables, path: str, until: date | None = None) -> DataFrame:
    """Run every month up to ``until`` (by default all) that has files which the table at ``path`` lacks; return the log of all runs.

    A file that comes late joins the run of its month of upload. Lines stored before stay as they are.
    """
    spark, table = tables.spark, stored_ledger(tables.spark, path)
    files = tables.files.select("file_id", "batch_id", F.trunc(stored_date(tables.files, "uploaded_at"), "month").alias("run_month"),
                                reader_of(F.col("file_name")).isNull().alias("rejected"))
    if until:
        files = files.where(F.col("run_month") <= F.lit(until))
    new = files.join(table.batches().select("file_id"), "file_id", "left_anti") if table.exists else files
    for row in new.select("run_month").distinct().orderBy("run_month").collect():
        own = new.where(F.col("run_month") == F.lit(row["run_month"])).checkpoint(eager=True)
        table.write(own, build_ledger(tables.narrowed(of_files(own))).lines.select(*LEDGER_COLUMNS))
    if not table.exists:
        return spark.createDataFrame([], RUNS)
    runs = table.batches().groupBy("run_month").agg(
        F.count(F.lit(1)).alias("new_files"), F.count_if("rejected").alias("rejected_files"), F.count_distinct("batch_id").alias("batches"),
        F.sum("line_count").alias("new_lines"), F.sum("amount").alias("amount")).orderBy("run_month").collect()  # one row a month
    lines, amounts = (accumulate([r[c] for r in runs]) for c in ("new_lines", "amount"))
    return spark.createDataFrame([(*r[:5], n, a) for r, n, a in zip(runs, lines, amounts)], RUNS)
