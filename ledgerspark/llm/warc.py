"""Writing and splittable reading of WARC archives.

Archives are gzip files with one member per record. Tasks read byte ranges of
any size: each looks for the magic number of a gzip member, checks a candidate
by decoding the record's header, and reads the records that start in its
range, past its end where the last one needs it.

Archives are opened with ``pyarrow.fs``, so their folder can be local, on
HDFS or in an object store, as long as all executors reach it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import opened, stored, table
from ledgerspark.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
CHUNK_BYTES = 16 << 10  # given to the decompressor at once
RANGE_BYTES = 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

KINDS = ("response", "revisit", "resource")  # records of pages; all others describe the crawl

RECORDS = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("refers_to_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])
RECORDS_SQL = ("page_id long, record_id string, url string, record_type string, refers_to long, refers_to_id string, payload_bytes long, "
               "payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit has the header of the response but no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def headers(head: bytes) -> dict[str, str]:
    """Header fields after the first line, by their lower-case names."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks as one piece; one that isn't whole or not in chunks stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + n])
        at = size.end() + n + 2
    return body


def parsed(data: bytes) -> tuple | None:
    """The columns of RECORDS from a decompressed record; None for one that holds no page."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = headers(head)
    kind = fields.get("warc-type", "").lower()
    if kind not in KINDS:
        return None
    length = int(fields["content-length"])
    http, body = {}, rest[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        top, _, body = body.partition(b"\r\n\r\n")
        http = headers(top)
    payload = unchunked(body) if "chunked" in http.get("transfer-encoding", "").lower() else body
    name, _, said = fields.get("warc-payload-digest", "").rpartition(":")
    own = None if kind == "revisit" else digest(payload)
    comparable = own and name.lower() == "sha1" and len(said) == len(own) and "warc-truncated" not in fields
    if len(rest) < length or comparable and said.upper() not in (own, digest(body)):  # some crawlers sum up the chunks
        raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
    size = len(payload) if own else int(n) if (n := http.get("content-length", "")).isdecimal() else None
    ids = [fields.get(f, "").strip("<>") or None for f in ("warc-record-id", "warc-refers-to")]
    numbers = [int(n[1]) if (n := re.fullmatch(r"urn:page:(-?\d+)", i or "")) else None for i in ids]
    return (numbers[0], ids[0], fields.get("warc-target-uri", "").strip("<>") or None, kind, numbers[1], ids[1], size, own or said or None,
            payload if own else None)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder``; returns their path, bytes and records.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes,
    that with the smallest page_id is written as response, the others as
    revisits of it; rows that repeat the smallest page_id are responses too,
    and so are rows without a page_id unless another has their payload.
    A null html is an empty payload, a null url is left out. Every attempt of
    a task writes a file of its own, and only the files returned count, so
    a lost executor leaves no half-written archive behind in the result.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn(
        "same", F.sha1("payload"))
    first = (rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("same")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = rows.join(first, "same", "left").select(
        "page_id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        store, name = opened(path)
        store.create_dir(name.rpartition("/")[0])
        n = size = 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page_id, url, body, refers_to in zip(*batch.columns):
                    data = record(page_id.as_py(), url.as_py(), body.as_py(), refers_to.as_py(), date)
                    out.write(data)
                    n, size = n + 1, size + len(data)
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [n]})

    return stored(marked.mapInArrow(write, "path string, bytes long, records long"), "archives")


def records_of(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records that start at ``start`` to ``end - 1`` of an archive."""
    store, name = opened(path)
    with store.open_input_file(name) as file:
        size = file.size()
        begin, data = start, b""  # data: the bytes from begin on that were read last

        def read(at: int) -> bytes:
            """Some bytes from ``at`` on: a whole magic number at least, unless the file ends."""
            nonlocal begin, data
            if not begin <= at <= begin + len(data) - len(MAGIC):
                file.seek(at)
                begin, data = at, file.read(min(READ_BYTES, size - at))
            return data[at - begin:at - begin + CHUNK_BYTES]

        at = start
        while at < min(end, size):
            read(at)
            place = data.find(MAGIC, at - begin)
            if place < 0:
                at = begin + len(data) - len(MAGIC) + 1
                if begin + len(data) == size:
                    return
                continue
            at = begin + place
            if at >= end:
                return
            content, after = decoded(read, at)
            if content is None:
                at += 1
                continue
            if (row := parsed(content)) is not None:
                yield row
            at = after


def decoded(read: Callable[[int], bytes], at: int) -> tuple[bytes | None, int]:
    """The content of the gzip member at ``at``, None if it is no WARC record, and the place after it."""
    unpacker, out, checked = zlib.decompressobj(31), [], False
    while not unpacker.eof:
        chunk = read(at)
        if not chunk:
            return None, at
        try:
            out.append(unpacker.decompress(chunk))
        except zlib.error:
            return None, at
        at += len(chunk)
        if not checked and (unpacker.eof or sum(map(len, out)) >= 7):
            if not b"".join(out).startswith(b"WARC/1."):
                return None, at
            checked = True
    return b"".join(out), at - len(unpacker.unused_data)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The pages in ``archives`` (path, bytes), read in ranges of ``range_bytes``.

    Archives of other programs are read too, if each record is a gzip member of its own, as
    usual. There is a row for each response, revisit and resource; other records, such as
    warcinfo, request and metadata, are passed over. ``page_id`` and ``refers_to`` are null where
    record ids aren't those that :func:`write_archives` gives; ``record_id`` and ``refers_to_id``
    have them as text. A payload sent in chunks is put together; its digest is
    worked out where the record has none. What a revisit doesn't say is null.

    Bytes that are no WARC record, such as a cut or damaged member, are passed
    over; a record whose payload doesn't match its digest raises an error.
    ``payload`` is null for revisits. Archives without records give no rows.
    """
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for row in records_of(path, start, start + range_bytes):
                    rows.append(row)
                    size += len(row[-1] or b"") + 64
                    if size >= READ_BYTES * 8:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)

    return ranges.repartition("path", "start").mapInArrow(read, RECORDS_SQL)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Path and bytes of the ``.warc.gz`` files below ``folder``, for :func:`read_archives`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("length").alias("bytes"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back from them, without their payloads."""
    written = write_archives(table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
    return read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
