"""Uploaded files: choice of reader by extension, and tabular rows as cells.

A file's extension (text after its last dot, compared case-insensitively)
picks the reader: ``csv``, ``xlsx`` and ``xlsm`` are tabular, ``xml`` is voucher
XML, anything else is rejected as an unsupported file type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.blocks import in_blocks
from ledgerspark.config import READERS
from ledgerspark.functions.text import null_if_missing

UNSUPPORTED = "unsupported file type"
ROWS_A_TASK = 100_000  # that one task lays out on average, at most


def extension(file_name):
    """Text after the last dot of a file name, lowercased; null without a dot."""
    return F.when(F.instr(file_name, ".") > 0, F.lower(F.substring_index(file_name, ".", -1)))


def reader_of(file_name):
    """The reader ('tabular' or 'xml') a file name's extension selects; null when unsupported."""
    readers = F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))])
    ext = extension(file_name)
    return F.when(ext.isNotNull(), F.element_at(readers, ext))


def classify_files(files: DataFrame) -> DataFrame:
    """One row per file: file_id, file_name, reader, accepted, reason."""
    reader = reader_of(F.col("file_name"))
    return files.select(
        "file_id", "file_name",
        reader.alias("reader"),
        reader.isNotNull().alias("accepted"),
        F.when(reader.isNull(), F.lit(UNSUPPORTED)).alias("reason"),
    )


def accepted_files(files: DataFrame, reader: str) -> DataFrame:
    """Files accepted for one reader (``tabular`` or ``xml``), with all file columns.

    A filter on the file table itself, so that the planner sees its true (small)
    size when choosing how to join it with the rows.
    """
    return files.where(F.coalesce(reader_of(F.col("file_name")) == reader, F.lit(False)))


def rejected_files(files: DataFrame) -> DataFrame:
    return classify_files(files).where(~F.col("accepted"))


def with_file_columns(rows: DataFrame, files: DataFrame, copies: bool = False) -> DataFrame:
    """Export rows of the listed ``files`` with the other columns of ``files``.

    Each re-delivered row_id is kept once (copies are identical), unless ``copies`` are
    wanted. Rows meet their file by blocks of row numbers, since a very large file would
    otherwise be the work of one task. One shuffle serves this and the de-duplication;
    its number of tasks grows with the number of rows.
    """
    blocked, blocks = in_blocks(rows, ["file_id"], "row_no")
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(least, (blocks.agg(F.sum("_lines")).first()[0] or 0) // ROWS_A_TASK)
    blocked = blocked.repartition(n, "file_id", "_block")
    if not copies:
        blocked = blocked.dropDuplicates(["file_id", "_block", "row_id"])
    return blocked.join(blocks.drop("_lines").join(files, "file_id"), ["file_id", "_block"]).drop("_block")


def cells(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per cell position of each tabular row: file_id, row_no, pos, header, value.

    ``header`` is the file's header at that position (null past its end);
    empty cells and missing-value tokens become null. Cells are not trimmed.
    """
    t = with_file_columns(rows, accepted_files(files, "tabular").select("file_id", "header"))
    exploded = t.select("file_id", "row_no", "header", F.posexplode("cells").alias("pos", "cell"))
    return exploded.select(
        "file_id", "row_no", F.col("pos").cast("int").alias("pos"),
        F.get(F.col("header"), F.col("pos")).alias("header"),
        null_if_missing(F.col("cell")).alias("value"),
    )
