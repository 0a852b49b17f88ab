"""A folder of uploaded files as the three export tables.

Every file under the folder becomes one ``export_files`` row. Tabular files
(``.csv``; ``.xlsx``/``.xlsm`` through :mod:`workbooks`) give ``export_rows``
(header and cells, row numbers from 1 after the header); XML files give one
``voucher_xml`` row per ``<VOUCHER>`` element. Tabular files are listed and read by
Spark's ``binaryFile`` source and decoded on the executors, one file per
record: like Spark's multi-line CSV mode, a file whose quoted cells may hold
line breaks cannot be split, and its header must be read with its rows. XML files
in UTF-8 are read in splits, however large they are (:func:`voucher_fragments`).

CSV is read as UTF-8 by default (a byte-order mark is dropped, bad bytes
replaced), with comma separators and doubled-quote escapes. XML is read as
UTF-8 by default with bad bytes dropped. Another encoding can be named. Other files are listed with no rows, so they are refused by
extension like any unsupported upload.
"""

from __future__ import annotations

import csv
import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.ordering import in_stored_order, with_piece, with_position
from ledgerspark.sources.exports import reader_of
from ledgerspark.sources.workbooks import first_sheet_rows

_VOUCHER = re.compile(r"<VOUCHER(?:\s[^<>]*)?/>|<VOUCHER[\s>].*?</VOUCHER\s*>", re.S)
_VOUCHER_END = "</VOUCHER>"
_DECODED = ("path string, kind string, row_no long, header array<string>, cells array<string>, "
            "seq long, fragment string")


def csv_rows(content: bytes, encoding: str = "utf-8", errors: str = "strict") -> list[list[str]]:
    """Rows of a CSV file; lines that are empty or only white space are skipped."""
    text = content.decode("utf-8-sig" if encoding.lower().replace("-", "") == "utf8" else encoding, errors=errors)
    csv.field_size_limit(len(text) + 131_072)  # cells can be as long as the file
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row and not (len(row) == 1 and row[0].isspace())]


def _decoder(encoding: str):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _decode(batches, encoding)
    return decode


def _decode(batches: Iterator[pd.DataFrame], encoding: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1].lower()
            data = bytes(content)
            if name.endswith(".csv") or name.endswith((".xlsx", ".xlsm")):
                rows = csv_rows(data, encoding, "replace") if name.endswith(".csv") else first_sheet_rows(data)
                if rows:
                    header = [h if h is not None else "" for h in rows[0]]
                    out.append((path, "header", 0, header, None, None, None))
                    for n, cells in enumerate(rows[1:], start=1):
                        out.append((path, "row", n, None, [None if c == "" else c for c in cells], None, None))
            elif name.endswith(".xml"):
                text = data.decode(encoding, errors="ignore")
                for seq, m in enumerate(_VOUCHER.finditer(text), start=1):
                    out.append((path, "voucher", None, None, None, seq, m.group(0)))
        yield pd.DataFrame(out, columns=["path", "kind", "row_no", "header", "cells", "seq", "fragment"])


def voucher_fragments(spark: SparkSession, folder: str, pattern: str = "*.[xX][mM][lL]") -> DataFrame:
    """path, seq and text of every ``<VOUCHER>`` element of the UTF-8 files below ``folder``, read in splits.

    Spark's text source cuts the files behind each end tag, wherever its splits lie.
    ``path`` is that of the files' ``_metadata``. Bytes that are not UTF-8 are dropped. A
    voucher that its file breaks off counts as none; an end tag without a voucher leaves
    a gap in ``seq``.
    """
    pieces = with_piece(spark.read.option("lineSep", _VOUCHER_END).option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder))
    text = F.when(F.is_valid_utf8("value"), F.col("value")).otherwise(F.replace(F.make_valid_utf8("value"), F.lit("\ufffd"), F.lit("")))
    found = F.regexp_extract_all(F.concat(text, F.lit(_VOUCHER_END)), F.lit(f"(?s){_VOUCHER.pattern}"), F.lit(0))
    size, octets = F.col("_metadata.file_size").alias("size"), (F.octet_length("value") + len(_VOUCHER_END)).alias("octets")
    rows = pieces.select("_file", "_start", F.col("_file").alias("path"), size, octets, F.posexplode_outer(found).alias("n", "fragment"))
    numbered = in_stored_order(rows, F.col("_start"), "seq", within="path")
    # The text source doesn't say whether a file's last piece had an end tag. The file's size does.
    files = numbered.groupBy("path").agg(
        F.max("seq").alias("last"), (F.sum(F.when(F.coalesce("n", F.lit(0)) == 0, F.col("octets"))) == F.min("size")).alias("closed"))
    whole = F.col("closed") | (F.col("seq") < F.col("last")) | ~F.col("fragment").endswith(_VOUCHER_END)
    return numbered.where("fragment is not null").join(files, "path").where(whole).select("path", "seq", "fragment")


def read_upload_folder(spark: SparkSession, folder: str, batch_id: str | None = None,
                       encoding: str = "utf-8") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(export_files, export_rows, voucher_xml) of every file under ``folder``.

    file_id numbers the files 1..n in path order; row_id and vch_id are
    ``file_id * 2**32`` plus the row or voucher position, so they are unique
    for up to 2**31 files of up to 2**32 rows each. batch_id defaults to the
    folder. ``encoding`` names the text encoding of CSV and XML files (for
    example ``utf-16`` for voucher exports written that way).
    """
    in_splits = encoding.lower().replace("-", "") == "utf8"
    binary = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listing = binary.load(folder).select("path", "length", "modificationTime", F.col("_metadata.file_path").alias("address"))
    numbered = with_position(listing, [F.col("path").asc()], "file_id")
    meta = numbered.select(
        "file_id", F.lit(batch_id or folder).alias("batch_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "path", "address",
        F.col("modificationTime").alias("uploaded_at"), F.col("length").alias("size_bytes"))
    ids = meta.select("path", "file_id")
    whole = binary.option("pathGlobFilter", "*.{[cC][sS][vV],[xX][lL][sS][xXmM]}") if in_splits else binary
    decoded = (whole.load(folder).select("path", "content").mapInPandas(_decoder(encoding), _DECODED)
               .join(ids, "path", "inner"))
    headers = decoded.where(F.col("kind") == "header").select("file_id", "header")
    reader = reader_of(F.col("file_name"))
    files = meta.join(headers, "file_id", "left").select(
        "file_id", "batch_id", "file_name",
        F.when(reader.isNull(), F.lit("other")).otherwise(reader).alias("file_kind"),
        F.lit(None).cast("string").alias("company"),
        F.when(reader == "tabular", F.col("header")).alias("header"), "uploaded_at", "size_bytes")
    rows = decoded.where(F.col("kind") == "row").select(
        (F.shiftleft(F.col("file_id"), 32) + F.col("row_no")).alias("row_id"), "file_id", "row_no", "cells")
    if in_splits:
        found = voucher_fragments(spark, folder).withColumnRenamed("path", "address").join(meta.select("address", "file_id"), "address")
    else:
        found = decoded.where(F.col("kind") == "voucher")
    vouchers = found.select(
        (F.shiftleft(F.col("file_id"), 32) + F.col("seq")).alias("vch_id"), "file_id", "seq", "fragment")
    return files, rows, vouchers



_STORED_ROWS = 5_000  # rows handed on at once
_CONTENT_SQL = "upload_id long, reason string, header array<string>, row_no long, cells array<string>"
NOT_READABLE = "damaged or not readable"
NO_HEADER = "no header"


def _decode_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the header or the reason why there is none, then one per data row, of each file."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["upload_id", "reason", "header", "row_no", "cells"])

    for batch in batches:
        for upload_id, name, content in zip(*batch.columns):
            upload_id, data = upload_id.as_py(), content.as_py() or b""
            try:
                rows = csv_rows(data) if name.as_py().lower().endswith(".csv") else first_sheet_rows(data)
                reason = None if rows and any(rows[0]) else NO_HEADER
            except (ValueError, LookupError, AttributeError, StopIteration, TypeError, EOFError, OSError, NotImplementedError, RuntimeError,
                    csv.Error, zipfile.BadZipFile, zlib.error, ET.ParseError):
                rows, reason = [], NOT_READABLE
            yield batch_of([(upload_id, reason, None if reason else [h or "" for h in rows[0]], 0, None)])
            for i in range(1, 0 if reason else len(rows), _STORED_ROWS):
                yield batch_of([(upload_id, None, None, n, [c or None for c in cells])
                                for n, cells in enumerate(rows[i:i + _STORED_ROWS], start=i)])


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Tabular files kept whole (upload_id, file_name, content) as header and cell text.

    ``reason`` says why a file could not be read; such a file has no rows.
    """
    return uploads.select(F.col("upload_id").cast("long"), "file_name", "content").mapInArrow(_decode_contents, _CONTENT_SQL)
