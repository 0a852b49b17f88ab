"""Continuous ingestion of uploaded exports with Structured Streaming.

The three input tables arrive as growing folders of Parquet files, in any
order: a file's rows may come before or after its ``export_files`` row, and a
row may be delivered twice. They are read as one stream of envelopes
``(kind, id, file_id, ...)``; Spark's stateful ``dropDuplicates`` on
``(kind, id)`` drops re-deliveries, with its state in the checkpoint, so a
restart neither repeats nor loses records.

Each micro-batch (``foreachBatch``) is processed idempotently under its epoch
number: new envelopes plus those still waiting for their file are joined with
every file known so far; lines whose file is known are typed and written to
``out/lines/epoch=<n>``; the rest are written to ``out/pending/epoch=<n>`` for
the next epoch; malformed voucher fragments go to ``out/quarantine/epoch=<n>``.
All writes overwrite exactly the epoch's own partitions, so a replayed epoch
replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.standardize import LEDGER_COLUMNS, type_ledger, union_sources, xml_raw_lines
from ledgerspark.operators.conform import conform_ledger
from ledgerspark.sources import voucher_xml as V
from ledgerspark.sources.exports import accepted_files

ENVELOPE = ("kind", "id", "file_id", "batch_id", "file_name", "file_kind", "header", "row_id", "row_no",
            "cells", "vch_id", "seq", "fragment")
ENVELOPE_TYPES = (("kind", "string"), ("id", "long"), ("file_id", "long"), ("batch_id", "string"),
                  ("file_name", "string"), ("file_kind", "string"), ("header", "array<string>"),
                  ("row_id", "long"), ("row_no", "long"), ("cells", "array<string>"), ("vch_id", "long"),
                  ("seq", "long"), ("fragment", "string"))
FILES_SCHEMA = ("file_id long, batch_id string, file_name string, file_kind string, company string, "
                "header array<string>, uploaded_at timestamp, size_bytes long")
ROWS_SCHEMA = "row_id long, file_id long, row_no long, cells array<string>"
LEDGER_SCHEMA = ("file_id long, row_no long, entry_no int, date date, voucher_type string, voucher_no string, ledger string, "
                 "party string, narration string, debit decimal(18,2), credit decimal(18,2), amount decimal(18,2), source_file string")
VOUCHERS_SCHEMA = "vch_id long, file_id long, seq long, fragment string"
STAGED_SCHEMA = f"{V.RAW_LINE_SCHEMA}, malformed boolean"
STAGED_FOLDERS = 100  # that the uploaded files of one epoch are spread over
VOUCHERS_PER_TASK = 100_000  # of one file


def table_stream(spark: SparkSession, folder: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one table.

    ``<folder>/<name>.parquet`` is a file or a folder of part files; further
    ``<folder>/<name>*.parquet`` files or folders that arrive belong to it too.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def envelopes(files: DataFrame | None, rows: DataFrame | None, vouchers: DataFrame | None) -> DataFrame:
    """One stream of envelopes from the given streams, re-deliveries dropped by (kind, id)."""
    parts = []
    if files is not None:
        parts.append(files.select(F.lit("file").alias("kind"), F.col("file_id").alias("id"), "file_id",
                                  "batch_id", "file_name", "file_kind", "header"))
    if rows is not None:
        parts.append(rows.select(F.lit("row").alias("kind"), F.col("row_id").alias("id"), "file_id",
                                 "row_id", "row_no", "cells"))
    if vouchers is not None:
        parts.append(vouchers.select(F.lit("voucher").alias("kind"), F.col("vch_id").alias("id"), "file_id",
                                     "vch_id", "seq", "fragment"))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p, allowMissingColumns=True)
    types = dict(ENVELOPE_TYPES)
    stream = stream.select(*[F.col(c).cast(types[c]) if c in stream.columns else F.lit(None).cast(types[c]).alias(c)
                             for c in ENVELOPE])
    return stream.dropDuplicates(["kind", "id"])


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_epoch(df: DataFrame, path: str, epoch: int, *folders: str) -> None:
    """Write ``df`` as the epoch's partition of ``path``, with ``folders`` below it, replacing only that partition."""
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch", *folders).parquet(path))


def _envelope_schema() -> str:
    return ", ".join(f"{c} {t}" for c, t in ENVELOPE_TYPES)


def _read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes written under ``path`` by epoch (none yet gives an empty table)."""
    schema = _envelope_schema() + ", epoch int"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


EpochWork = Callable[[DataFrame, DataFrame, DataFrame, int], None]


def epoch_processor(out: str, work: EpochWork) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: files known so far and ready records per epoch, the rest kept pending.

    ``work(files, rows, vouchers, epoch)`` receives every file known up to this
    epoch and the rows and vouchers whose file is known and that are released
    in this epoch.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*ENVELOPE)
        _write_epoch(batch.where(F.col("kind") == "file"), f"{out}/files", epoch)
        files = _read_envelopes(spark, f"{out}/files").where(F.col("epoch") <= epoch).drop("epoch")
        waiting = batch.where(F.col("kind") != "file")
        pending_path = f"{out}/pending/epoch={epoch - 1}"
        if epoch > 0 and _exists(spark, pending_path):
            waiting = waiting.unionByName(spark.read.schema(_envelope_schema()).parquet(pending_path)
                                          .select(*ENVELOPE))
        waiting = waiting.checkpoint(eager=True)
        known = files.select("file_id").distinct()
        ready = waiting.join(known, "file_id", "left_semi")
        still = waiting.join(known, "file_id", "left_anti")
        _write_epoch(still, f"{out}/pending", epoch)
        file_table = files.select("file_id", "batch_id", "file_name", "file_kind", "header")
        rows = ready.where(F.col("kind") == "row").select("row_id", "file_id", "row_no", "cells")
        vouchers = ready.where(F.col("kind") == "voucher").select("vch_id", "file_id", "seq", "fragment")
        work(file_table, rows, vouchers, epoch)
    return process


def ledger_work(out: str) -> EpochWork:
    """Type released records into ledger lines; quarantine malformed fragments."""
    def work(files: DataFrame, rows: DataFrame, vouchers: DataFrame, epoch: int) -> None:
        tabular = conform_ledger(files, rows)
        xml_lines, bad = xml_raw_lines(files, vouchers)
        lines = type_ledger(union_sources(tabular, xml_lines, files))
        _write_epoch(lines, f"{out}/lines", epoch)
        _write_epoch(bad, f"{out}/quarantine", epoch)
    return work


def staging_work(out: str) -> EpochWork:
    """Parse released vouchers of accepted XML files into raw lines staged by file; quarantine malformed fragments.

    All lines of a file go to one folder of the epoch, so their number doesn't grow with that of the
    files. Fragments are parsed once: malformed ones are staged as such and copied from there.
    """
    def work(files: DataFrame, rows: DataFrame, vouchers: DataFrame, epoch: int) -> None:
        xml_files = accepted_files(files, "xml").select("file_id")
        lines = V.lines_and_malformed(V.parse(vouchers.join(xml_files, "file_id", "left_semi"))[0])
        folder = F.pmod(F.xxhash64("file_id"), F.lit(STAGED_FOLDERS)).cast("int")
        stretch = F.floor(F.col("seq") / VOUCHERS_PER_TASK)  # a very large file is written by several tasks
        # Streams run without adaptive execution, which a rebalance needs.
        dealt = lines.withColumn("folder", folder).repartition(STAGED_FOLDERS, "folder", stretch)
        _write_epoch(dealt, f"{out}/staged", epoch, "folder")
        bad = _staged(vouchers.sparkSession, out).where((F.col("epoch") == epoch) & F.col("malformed"))
        _write_epoch(bad.select("vch_id", "file_id", "seq", F.lit("malformed voucher XML").alias("reason")), f"{out}/quarantine", epoch)
    return work


def start(stream: DataFrame, out: str, checkpoint: str, work: EpochWork, available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Start the micro-batch job; with ``available_now`` it stops after all present input."""
    writer = stream.writeStream.foreachBatch(epoch_processor(out, work)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger lines appended so far (no position column)."""
    if not _exists(spark, f"{out}/lines"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.parquet(f"{out}/lines").select(*LEDGER_COLUMNS)


def _staged(spark: SparkSession, out: str) -> DataFrame:
    schema = f"{STAGED_SCHEMA}, epoch int, folder int"
    if not _exists(spark, f"{out}/staged"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/staged")


def staged_lines(spark: SparkSession, out: str) -> DataFrame:
    """The raw lines staged so far."""
    return _staged(spark, out).where("not malformed").select(*V.RAW_LINE_COLUMNS)
