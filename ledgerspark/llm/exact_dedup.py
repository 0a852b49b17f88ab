"""Exact deduplication with a Grace hash table over complete texts.

Texts are partitioned by a hash into buckets that fit into memory, and each
bucket is read into an open-addressing table (a Python dict) that compares
complete texts. What doesn't fit into a bucket's table is set aside in shared
files and partitioned again by another hash, until nothing is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored, table

WHITE_SPACE = b"\t\n\x0b\x0c\r "
TABLE_BYTES = 64 << 20  # texts that one table holds
BUCKET_BYTES = 16 << 20  # texts that a bucket is planned for
OUTPUT_BYTES = 8 << 20

READ = pa.schema([("doc_id", pa.int64()), ("sha256", pa.string()), ("entry", pa.int64()), ("content", pa.binary()),
                  ("chars", pa.int64()), ("best", pa.int64()), ("copies", pa.int64())])
READ_SQL = "doc_id long, sha256 string, entry long, content binary, chars long, best long, copies long"


class Batches:
    """Rows gathered into Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.size = schema, [], 0

    def add(self, row: tuple, size: int = 64) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.size += size
        if self.size >= OUTPUT_BYTES:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*self.rows), self.schema)], schema=self.schema)
        self.rows, self.size = [], 0


def read_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document and, before any shuffle, one entry per different text that the task has read."""
    out, entries, held = Batches(READ), {}, 0
    next_entry = TaskContext.get().partitionId() << 32

    def flushed() -> Iterator[pa.RecordBatch]:
        for content, (entry, chars, best, copies) in entries.items():
            yield from out.add((None, None, entry, content, chars, -best, copies), len(content))
        entries.clear()

    for batch in batches:
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py() or ""
            content = text.encode("utf-8", "replace").translate(None, WHITE_SPACE)
            if doc_id is None:
                yield from out.add((None, hashlib.sha256(content).hexdigest(), None, None, None, None, None))
                continue
            own = entries.get(content)
            if own is None:
                own = entries[content] = [next_entry, -1, 0, 0]
                next_entry += 1
                held += len(content)
            own[1:3] = max(own[1:3], [len(text), -doc_id])
            own[3] += 1
            yield from out.add((doc_id, hashlib.sha256(content).hexdigest(), own[0], None, None, None, None))
            if held > TABLE_BYTES:
                yield from flushed()
                held = 0
    yield from flushed()
    yield from out.rest()


GROUPED = pa.schema([("entry", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("content", pa.binary()),
                     ("chars", pa.int64()), ("best", pa.int64()), ("copies", pa.int64())])
GROUPED_SQL = "entry long, keep_id long, group_size long, content binary, chars long, best long, copies long"


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the equal texts of a bucket; entries that the full table has no place for come back with their content."""
    out, groups, held = Batches(GROUPED), {}, 0
    for batch in batches:
        for row in batch.to_pylist():
            content = row["content"]
            own = groups.get(content)
            if own is None:
                if held and held + len(content) > TABLE_BYTES:
                    yield from out.add((row["entry"], None, None, content, row["chars"], row["best"], row["copies"]), len(content))
                    continue
                own = groups[content] = [[-1, 0], 0, []]
                held += len(content)
            own[0] = max(own[0], [row["chars"], -row["best"]])
            own[1] += row["copies"]
            own[2].append(row["entry"])
    for (_, best), copies, entries in groups.values():
        for entry in entries:
            yield from out.add((entry, -best, copies, None, None, None, None))
    yield from out.rest()


def deduplicate(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without spaces, tabs and line
    breaks; null counts as empty. Of equal texts the one with the most
    characters stays, then that with the smallest doc_id. Rows that repeat the
    doc_id that stays all count as kept. Rows without a doc_id belong to no
    group: each stays, with a size of 1 and no keep_id. Columns other than
    doc_id and text are ignored; an empty table gives no rows.

    However many copies a text has, each task hands on one entry for it, so no
    bucket grows with the number of copies.
    """
    read = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read_once, READ_SQL), "texts")
    entries = read.where("content is not null").select("entry", "content", "chars", "best", "copies")
    groups, level = None, 0
    while True:
        size = entries.agg(F.sum(F.octet_length("content"))).first()[0]
        if size is None:
            break
        buckets = max(size // BUCKET_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism)
        hashed = entries.repartition(int(buckets), F.xxhash64("content", F.lit(level)))
        compared = stored(hashed.select("entry", "content", "chars", "best", "copies").mapInArrow(compare, GROUPED_SQL), "groups")
        done = compared.where("keep_id is not null").select("entry", "keep_id", "group_size")
        groups = done if groups is None else groups.unionByName(done)
        entries, level = compared.where("keep_id is null").select("entry", "content", "chars", "best", "copies"), level + 1
    members = read.where("content is null").select("doc_id", "sha256", "entry")
    if groups is None:
        groups = members.select("entry", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return members.join(groups, "entry", "left").select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the document that stays."""
    return deduplicate(table(spark, tables_dir, "documents"))
