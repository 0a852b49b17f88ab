"""Consecutive positions 1..n in a global order, without a single-partition window.

The rows are range-partitioned, sorted by the order keys and written once, each with
its ``monotonically_increasing_id``, which tells its task and its place there. Row
counts per task (one small row each) give each task's offset; a row's position is
worked out from both when the rows are read, so positions take no second write.

Rows read from files that are in order already need no sort:
:func:`in_stored_order` counts them per piece of a file and adds up the counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import ensure_checkpoint_dir, new_work_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits
ROWS_A_TASK = 250_000  # that one task sorts on average, at most
FEW_ROWS = 20_000  # that are not worth another task


def sorted_rows(df: DataFrame, order: list[Column], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, sorted by as many tasks as the rows need, however well they compress."""
    tasks = max(rows // ROWS_A_TASK, min(rows // FEW_ROWS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 1)
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a BIGINT column ``name`` running 1..n in that order."""
    path = new_work_dir(df.sparkSession, "in-order")
    write_in_order(df, order, path)
    return read_in_order(df.sparkSession, path, name)


def write_in_order(df: DataFrame, order: list[Column], path: str) -> None:
    """Write ``df`` sorted by ``order`` to ``path``, for :func:`read_in_order`."""
    sorted_rows(df, order, df.count()).withColumn("_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{path}/rows")
    task = F.shiftright("_id", _INDEX_BITS)
    df.sparkSession.read.parquet(f"{path}/rows").groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/tasks")


def read_in_order(spark: SparkSession, path: str, name: str = "position") -> DataFrame:
    """The rows of :func:`write_in_order` with their position, straight from a file scan."""
    shifts, before = [], 0
    for r in sorted(spark.read.parquet(f"{path}/tasks").collect()):  # one small row for each task
        shifts += [0] * (r["task"] - len(shifts))  # tasks without rows
        shifts.append((r["task"] << _INDEX_BITS) - before - 1)
        before += r["n"]
    rows = spark.read.parquet(f"{path}/rows")
    shift = F.get(F.array(*[F.lit(s).cast("long") for s in shifts or [0]]), F.shiftright("_id", _INDEX_BITS).cast("int"))
    return rows.select((F.col("_id") - shift).alias(name), *[c for c in rows.columns if c != "_id"])


def in_stored_order(rows: DataFrame, order: Column, name: str = "position", within: str | None = None) -> DataFrame:
    """``rows`` of files stored in order, with a BIGINT column ``name`` running 1..n in that order.

    ``rows`` must come straight from a file scan (filtered or exploded at most) with
    columns _file and _start, which tell the piece of a file that a row was read from.
    ``order`` is a value whose minimum ranks the pieces. With ``within``, numbers start
    anew for each of its values. The rows are checkpointed and never sorted or shuffled;
    one small row for each piece passes through the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    marked = rows.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    group = F.col(within) if within else F.lit(0)
    pieces = marked.groupBy("_file", "_start").agg(F.min(group).alias("group"), F.min(order).alias("rank"), F.min("_id").alias("first"), F.count(F.lit(1)).alias("n"))
    offsets, before, last = [], 0, None
    for r in sorted(pieces.collect(), key=lambda r: (r["group"], r["rank"])):
        before = 0 if r["group"] != last else before
        offsets.append((r["_file"], r["_start"], before + 1 - r["first"]))
        before, last = before + r["n"], r["group"]
    shift = rows.sparkSession.createDataFrame(pa.table({
        "_file": pa.array([o[0] for o in offsets], pa.string()), "_start": pa.array([o[1] for o in offsets], pa.int64()),
        "_shift": pa.array([o[2] for o in offsets], pa.int64())}))
    return marked.join(shift, ["_file", "_start"]).select((F.col("_id") + F.col("_shift")).alias(name), *[
        c for c in rows.columns if c not in ("_file", "_start", name)])


def with_piece(stored: DataFrame) -> DataFrame:
    """Rows of a file scan with the piece of the file they were read from, for :func:`in_stored_order`."""
    return stored.select("*", "_metadata", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
