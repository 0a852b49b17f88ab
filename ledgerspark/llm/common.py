"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import new_work_dir
from ledgerspark.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of ``<table>.parquet`` datasets."""
    return spark.read.parquet(table_path(folder, name))


def tagged(docs: DataFrame) -> DataFrame:
    """doc_id, text and tag, a hash of the text that tells apart different texts under one doc_id."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tag"))


_OWN: set[str] = set()  # folders that this process has written and may delete


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage with files that every executor can reach, so that a lost
    executor never costs more than the tasks it was running.
    """
    return stored_at(df, name, partition_by)[0]


def stored_at(df: DataFrame, name: str, partition_by: str | None = None) -> tuple[DataFrame, str]:
    """As :func:`stored`, with the folder, for :func:`discard` once nothing reads it any more."""
    path = new_work_dir(df.sparkSession, name)
    _OWN.add(path)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`stored_at` wrote in this process."""
    _OWN.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
