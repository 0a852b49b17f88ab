"""Tables derived from the export tables and kept for all reports.

Many reports read the same ledger (or register, or raw XML line) table. It is
written to the shared folder and read back by every report, so that the expensive
parse and typing run once and each report scans only the columns it needs.

When uploads are added, :func:`kept_current` parses only the files that are new or
changed. Tables that cannot grow by file, such as the sorted ledger, are written anew
for each snapshot of the inputs (:func:`written_once`). A snapshot is told by the paths,
sizes and modification times of the input tables' part files.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.plans.batch_table import BatchTable
from ledgerspark.session import shared_dir
from ledgerspark.sources.tables import ExportTables, table_path

_WRITTEN: dict[tuple[str, str, str], str] = {}
_TABLES: dict[tuple[str, str, str], BatchTable] = {}
_LOCKS: dict[tuple[str, str, str], threading.Lock] = {}
_GUARD = threading.Lock()
_STATUS = re.compile(r"path=([^;]*); isDirectory=(true|false);(?: length=(\d+);[^}]*?)? modification_time=(\d+);")


def input_parts(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> dict[str, dict[str, list[int]]]:
    """Size and modification time of each part file of the named tables; an absent table has none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for name in names:
        found[name], folders = {}, [table_path(tables_dir, name)]
        while folders:
            path = jvm.org.apache.hadoop.fs.Path(folders.pop())
            store = path.getFileSystem(conf)
            listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(store.listStatus(path)) if store.exists(path) else ""  # one call for all files
            for part, is_folder, size, changed in _STATUS.findall(listed):
                if part.rpartition("/")[2][:1] in ("_", "."):
                    continue
                if is_folder == "true":
                    folders.append(part)
                else:
                    found[name][part] = [int(size), int(changed)]
    return found


def input_signature(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """A digest of :func:`input_parts`."""
    return hashlib.sha256(repr(sorted((n, sorted(p.items())) for n, p in input_parts(spark, tables_dir, names).items())).encode()).hexdigest()[:16]


def _lock(key: tuple[str, str, str]) -> threading.Lock:
    with _GUARD:
        return _LOCKS.setdefault(key, threading.Lock())


def _application(spark: SparkSession) -> str:
    return hashlib.sha256(spark.sparkContext.applicationId.encode()).hexdigest()[:8]


def kept_current(spark: SparkSession, tables_dir: str, kind: str, contents: tuple[str, ...], build: Callable[[ExportTables], DataFrame],
                 measures: dict[str, Column] | None = None, folders: int = 1) -> BatchTable:
    """The table ``kind`` with one batch for each uploaded file, brought up to date with the inputs.

    ``build`` gets the export tables cut down to the files that have to be parsed:
    those whose ``export_files`` row is new or changed, and those with lines in part
    files of ``contents`` (the tables of lines) that have been added since. If a part file
    known from before has changed or is gone, everything is parsed anew.
    """
    key = (spark.sparkContext.applicationId, kind, tables_dir)
    with _lock(key):  # concurrent callers wait for the one writer
        table = _TABLES.get(key)
        if table is None:
            place = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
            path = f"{shared_dir(spark)}/ledgerspark/{kind}-{place}-{_application(spark)}"  # one writer per application
            table = _TABLES[key] = BatchTable(spark, path, "file_id", measures, folders)
        bring_up_to_date(table, tables_dir, contents, build)
        return table


def bring_up_to_date(table: BatchTable, tables_dir: str, contents: tuple[str, ...], build: Callable[[ExportTables], DataFrame]) -> None:
    """One write of ``table`` with all files that it lacks or holds in an older form; none if there are none."""
    spark = table.spark
    parts = input_parts(spark, tables_dir, ("export_files", *contents))
    if table.exists and table.note == parts:
        return
    tables = ExportTables(spark, tables_dir)
    files = tables.files.withColumn("_row", F.xxhash64(*sorted(tables.files.columns)))
    files = files.select("file_id", "batch_id", "_row")
    known = (table.note or {}) if table.exists else {}
    grown = table.exists and all(parts[n].get(p) == was for n in contents for p, was in known[n].items())
    if not grown:
        table.write(files, build(tables), whole=True, note=parts)
        return
    held = table.batches()
    changed = files.join(held.select("file_id", "_row"), ["file_id", "_row"], "left_anti").select("file_id")
    for name in contents:
        if added := [p for p in parts[name] if p not in known[name]]:
            changed = changed.union(spark.read.schema(tables.table(name).schema).parquet(*added).select("file_id"))
    changed = files.join(changed.distinct(), "file_id", "left_semi").checkpoint(eager=True)  # read many times below
    gone = held.join(files, "file_id", "left_anti").select("file_id")
    table.write(changed, build(tables.narrowed(of_files(changed))), gone=gone, note=parts)


def of_files(files: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A cut of any table with a file_id down to ``files``, which is read more than once."""
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()

    def own(df: DataFrame) -> DataFrame:  # the range lets Parquet skip what other files wrote
        return df.where(F.col("file_id").between(F.lit(first), F.lit(last))).join(files.select("file_id"), "file_id", "left_semi")

    return own


def written_once(spark: SparkSession, tables_dir: str, kind: str, inputs: tuple[str, ...],
                 write: Callable[[str], None]) -> str:
    """Path of the table ``kind`` of this input snapshot; ``write(path)`` runs on first use only."""
    sig = input_signature(spark, tables_dir, inputs)
    key = (spark.sparkContext.applicationId, kind, f"{tables_dir}:{sig}")
    with _lock(key):  # concurrent callers wait for the one writer
        path = _WRITTEN.get(key)
        if path is None:
            path = f"{shared_dir(spark)}/ledgerspark/{kind}-{sig}-{_application(spark)}"  # one writer per application
            write(path)
            _WRITTEN[key] = path
    return path
