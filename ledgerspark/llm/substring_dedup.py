"""Removal of repeated passages with compressed FM-indexes.

An index per shard of documents would have to be searched by every document of
every other shard. Here the passages themselves decide on their shard: each
window of words has an anchor, the smallest hash of the short word runs in it,
and equal windows have equal anchors. Neighbouring windows with the same anchor
travel as one segment, and only segments whose anchor occurs more than once
travel at all. Each shard builds an FM-index (a wavelet matrix over the
Burrows-Wheeler transform of its segments) and searches all their windows in
it backwards, word by word; windows that end in the same interval are equal,
and the earliest of them is the one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import discard, stored, stored_at, table

WINDOW = 20
ANCHOR_WORDS = 6
SHARD_WORDS = 1_000_000
HOT_ANCHOR = 5_000  # occurrences from which an anchor's windows are dealt out one by one
CACHED_WORDS = 500_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_digest(word)
        return h


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def hashed(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    return np.frombuffer(b"".join(map(hashes.__getitem__, words)), np.uint64)


def segments(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, number of windows) of each run of windows that share the place of their anchor."""
    short = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return (np.empty(0, np.int64),) * 3
    runs = np.zeros(len(words) - short + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(short):
            runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[i:i + len(runs)]
        runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    width, n = window - short + 1, len(words) - window + 1
    least, place = runs[:n].copy(), np.arange(n)
    for i in range(1, width):
        smaller = runs[i:i + n] < least
        least = np.where(smaller, runs[i:i + n], least)
        place = np.where(smaller, np.arange(i, i + n), place)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return least[first].view(np.int64), first, np.diff(np.r_[first, n])


class FMIndex:
    """Backward search over integers from 1 up; 0 separates texts."""

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, step = np.unique(text, return_inverse=True)[1], 1
        while step < depth:  # suffixes sorted by their first depth symbols, which is as far as searches go
            after = np.zeros(n, np.int64)
            after[:n - step] = rank[step:] + 1
            rank, step = np.unique(rank * (n + 1) + after, return_inverse=True)[1], step * 2
        transformed = text[np.argsort(rank, kind="stable") - 1]
        self.levels = []
        symbols = transformed
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 - n % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed))[:-1]].astype(np.int32)
            self.levels.append((bit, packed, before, n - int(ones.sum())))
            symbols = np.r_[symbols[~ones], symbols[ones]]
        every = np.arange(int(text.max()) + 1)
        smaller = np.r_[0, np.cumsum(np.bincount(text))[:-1]]
        self.shift = smaller - self.mapped(every, np.zeros(len(every), np.int64))
        self.size = n

    def mapped(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def bound(self, text: np.ndarray, starts: np.ndarray, length: int, at: int) -> np.ndarray:
        """Searched backwards from ``at``: 0 gives the first suffix that begins with text[start:start + length], the size the one after the last."""
        at = np.full(len(starts), at)
        for i in range(length - 1, -1, -1):
            symbol = text[starts + i]
            at = self.mapped(symbol, at) + self.shift[symbol]
        return at


def _anchored(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            parts = [segments(hashed(words_of(t.as_py()), hashes), window) for t in batch.column(1)]
            ends = np.cumsum([0, *(len(p[0]) for p in parts)]).astype(np.int32)
            flat = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(3)]
            found = pa.StructArray.from_arrays([pa.array(flat[0]), pa.array(flat[1].astype(np.int32)), pa.array(flat[2].astype(np.int32))],
                                               names=["anchor", "start", "windows"])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.ListArray.from_arrays(pa.array(ends), found)],
                                             names=["doc_id", "tag", "segments"])

    found = docs.mapInArrow(run, "doc_id long, tag long, segments array<struct<anchor:long,start:int,windows:int>>")
    return found.select("doc_id", "tag", F.inline("segments"))


MEMBERS_SQL = "segment binary, doc_id long, tag long, start int, windows int, route long, words binary"


def _with_content(docs: DataFrame, window: int) -> DataFrame:
    """Each segment of ``docs`` (doc_id, tag, text, segments) by digest.

    ``docs`` is sorted by doc_id and tag, so the first row that a task returns for a
    segment is the earliest it has; only that row carries the words. They
    travel as text, which takes less space than hashes long enough to tell all
    words apart.
    """
    names = [c.split()[0] for c in MEMBERS_SQL.split(", ")]
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for doc_id, tag, text, found in zip(*batch.columns):
                doc_id, tag, words = doc_id.as_py(), tag.as_py(), words_of(text.as_py())
                parts = []
                for s in found.as_py():
                    if s["hot"]:  # one window each, at home in the shard of its own digest
                        parts += [(None, s["start"] + i, 1) for i in range(s["windows"])]
                    else:
                        parts.append((s["anchor"], s["start"], s["windows"]))
                for route, start, windows in parts:
                    content = b" ".join(words[start:start + windows + window - 1])
                    digest = xxhash.xxh3_128_digest(content)
                    route = int.from_bytes(digest[:8], "big", signed=True) if route is None else route
                    rows.append((digest, doc_id, tag, start, windows, route, None if digest in seen else content))
                    seen.add(digest)
            if len(seen) > CACHED_WORDS:
                seen.clear()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.mapInArrow(run, MEMBERS_SQL)


FIRSTS_SQL = "segment binary, docs array<long>, tags array<long>, starts array<int>"


def _first_places(segments: DataFrame, window: int) -> DataFrame:
    """For every segment (segment, doc_id, tag, start, words) of a shard, where each of its windows stands first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest: dict[bytes, tuple] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] not in earliest or row[1:4] < earliest[row[0]][1:4]:
                    earliest[row[0]] = row
        if not earliest:
            return
        rows = sorted(earliest.values(), key=lambda r: r[1:4])  # the order of the shard's text is that of the documents
        lengths = np.array([r[4].count(b" ") + 1 for r in rows])
        numbers: dict[bytes, int] = {}
        symbols = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for r in rows for w in r[4].split(b" ")), np.int64, lengths.sum())
        text = np.zeros(len(symbols) + len(rows), np.int64)
        text[np.arange(len(symbols)) + np.repeat(np.arange(len(rows)), lengths)] = symbols  # a 0 after each segment
        windows = lengths - window + 1
        ends = np.cumsum(windows)
        inside = np.arange(ends[-1]) - np.repeat(ends - windows, windows)
        begins = np.cumsum(lengths + 1) - lengths - 1
        low = FMIndex(text, window).bound(text, np.repeat(begins, windows) + inside, window, 0)  # equal windows begin at one suffix
        _, first, group = np.unique(low, return_index=True, return_inverse=True)
        docs, tags = (np.repeat(np.array([r[i] for r in rows]), windows)[first][group] for i in (1, 2))
        starts = (np.repeat(np.array([r[3] for r in rows]), windows) + inside)[first][group]
        for i in range(0, len(rows), 20_000):
            offsets = np.r_[0, ends][i:i + 20_001]
            cut, at = slice(offsets[0], offsets[-1]), pa.array((offsets - offsets[0]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows[i:i + 20_000]], pa.binary()), *(pa.ListArray.from_arrays(at, pa.array(c[cut])) for c in (docs, tags)),
                 pa.ListArray.from_arrays(at, pa.array(starts[cut].astype(np.int32)))], names=["segment", "docs", "tags", "starts"])

    return segments.mapInArrow(run, FIRSTS_SQL)


def tagged(docs: DataFrame) -> DataFrame:
    """doc_id, text and tag: a hash of the text where rows share a doc_id, otherwise 0, which takes next to no room."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = stored(rows.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    return rows.join(shared, "doc_id", "left").select("doc_id", "text", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0)).alias("tag"))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per tagged document with any: the starts of its windows whose words also start earlier."""
    docs, spark = docs.where("doc_id is not null"), docs.sparkSession
    anchored, folder = stored_at(_anchored(docs, window), "anchors")
    # Written first, so that the join has both sides shuffled straight before it and Spark can split a frequent anchor.
    shared = stored(anchored.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", (F.col("n") > HOT_ANCHOR).alias("hot")), "shared-anchors")
    found = anchored.join(shared, "anchor").groupBy("doc_id", "tag").agg(F.sort_array(F.collect_set(F.struct("start", "anchor", "windows", "hot"))).alias("segments"))
    texts = docs.join(found, ["doc_id", "tag"]).select("doc_id", "tag", "text", "segments")
    members = stored(_with_content(texts.sortWithinPartitions("doc_id", "tag"), window), "segments")
    discard(spark, folder)
    contents = members.where("words is not null")
    words = contents.agg(F.sum(F.col("windows") + window - 1)).first()[0] or 0
    shards = max(words // SHARD_WORDS + 1, spark.sparkContext.defaultParallelism)
    places = _first_places(contents.repartition(int(shards), "route").select("segment", "doc_id", "tag", "start", "words"), window)

    def earlier(i: Column) -> Column:
        doc, tag, start = F.get("docs", i), F.get("tags", i), F.get("starts", i)
        same_text = (doc == F.col("doc_id")) & (tag == F.col("tag"))
        return (doc < F.col("doc_id")) | (same_text & (start < F.col("start") + i)) | ((doc == F.col("doc_id")) & (tag < F.col("tag")))

    later = F.filter(F.sequence(F.lit(0), F.col("windows") - 1), earlier)
    repeated = members.select("segment", "doc_id", "tag", "start", "windows").join(places, "segment").select(
        "doc_id", "tag", F.transform(later, lambda i: F.col("start") + i).alias("own"))
    return repeated.where(F.size("own") > 0).groupBy("doc_id", "tag").agg(F.flatten(F.collect_list("own")).alias("repeated"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and its text without repeated passages.

    Words are what stands between white space. Every word goes that lies in a
    run of ``window`` words which also starts earlier, in a smaller doc_id or
    further up in the same text; runs are judged on the texts as given. The
    words that stay are joined by one space. Texts with fewer words lose
    nothing; null and blank ones have no words. Of different texts under one
    doc_id, that with the smaller hash counts as earlier; rows that also share
    their text lose the same words. Rows without a doc_id lose nothing.
    """
    rows = tagged(docs)
    rows = rows.join(repeated_windows(rows, window), ["doc_id", "tag"], "left").select("doc_id", "text", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = words_of(text.as_py())
                counts.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + window + 1, np.int64)
                    at = np.asarray(starts.values)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    gone = np.cumsum(edges)[:len(words)] > 0
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "text"])

    return rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, the repeated ones among them, and a digest of what stays."""
    return without_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
