"""Benchmark decontamination with a distributed positional inverted index.

The words of the documents are indexed first: each shard of documents gives one
row for each of its words, with the sorted positions. The index is stored as a
table. Every window of the benchmark is joined to it by its rarest word and so
meets only the shards that have that word. There the word's positions, shifted
by its place in the window, are the possible starts, and the list of each
further word, from rare to frequent, is intersected with them. Starts that
agree exactly are phrase matches; with ``slop`` they may differ by a few words,
which finds reworded passages (proximity matches).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored, table, tagged

WINDOW = 13
SHARD_WORDS = 2_000_000  # words of one shard, but for a longer document, which is a shard of its own
CACHED_WORDS = 500_000

# Upper-case ASCII letters become lower case; any other ASCII character but digits and letters separates words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# A row with a word has its positions in the shard; one without is a document, which begins at ``start``.
INDEX = pa.schema([("shard", pa.int64()), ("word", pa.int64()), ("positions", pa.list_(pa.int32())),
                   ("doc_id", pa.int64()), ("tag", pa.int64()), ("start", pa.int32()), ("n_words", pa.int32())])
INDEX_SQL = "shard long, word long, positions array<int>, doc_id long, tag long, start int, n_words int"
FOUND = pa.schema([("doc_id", pa.int64()), ("tag", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                   ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])
FOUND_SQL = "doc_id long, tag long, n_words long, n_hit long, items array<string>, near_items array<string>"


class WordNumbers(dict):
    """Words as 64-bit hashes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = xxhash.xxh3_64_intdigest(word) - 2 ** 63
        return n

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").translate(FOLDED).split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of all words of ``docs`` (doc_id, text), with the columns of INDEX."""
    def rows(shard: int, ids: list, tags: list, texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) for t in texts], np.int32)
        n, words = len(texts), np.concatenate(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, shard)), pa.nulls(n, pa.int64()), pa.nulls(n, INDEX.field("positions").type), pa.array(ids, pa.int64()),
             pa.array(tags, pa.int64()), pa.array((np.cumsum(lengths) - lengths).astype(np.int32)), pa.array(lengths)], schema=INDEX)
        if len(words):
            order = np.argsort(words, kind="stable").astype(np.int32)
            own, first = np.unique(words[order], return_index=True)
            positions = pa.ListArray.from_arrays(pa.array(np.r_[first, len(words)].astype(np.int32)), pa.array(order))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), shard)), pa.array(own), positions,
                                              *(pa.nulls(len(own), INDEX.field(i).type) for i in range(3, 7))], schema=INDEX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, shard = WordNumbers(), TaskContext.get().partitionId() << 32
        ids, tags, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text, tag in zip(*batch.columns):
                words = numbers.of(text.as_py())
                if texts and size + len(words) > SHARD_WORDS:
                    yield from rows(shard, ids, tags, texts)
                    ids, tags, texts, size, shard = [], [], [], 0, shard + 1
                ids.append(doc_id.as_py())
                tags.append(tag.as_py())
                texts.append(words)
                size += len(words)
        if texts:
            yield from rows(shard, ids, tags, texts)

    return stored(tagged(docs).mapInArrow(run, INDEX_SQL), "word-index")


def windows_of(benchmark: DataFrame, window: int) -> DataFrame:
    """Every different window of the benchmark once: id, words and the items that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            for item_id, text in zip(*batch.columns):
                words = numbers.of(text.as_py())
                length = min(window, len(words))
                for i in range(0, len(words) - length + 1 if length else 0, 10_000):
                    part = np.lib.stride_tricks.sliding_window_view(words, length)[i:i + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item_id.as_py()] * len(part), pa.string()), pa.array(list(part), pa.list_(pa.int64()))], names=["item", "words"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    found = items.mapInArrow(run, "item string, words array<long>").groupBy("words").agg(F.collect_set("item").alias("items"))
    return stored(found.withColumn("id", F.monotonically_increasing_id()), "windows")


class Postings:
    """The postings of one shard: word number and position in one sorted key."""

    def __init__(self, words: np.ndarray, positions: list[np.ndarray], starts: np.ndarray, lengths: np.ndarray):
        order = np.argsort(words)
        self.words = words[order]
        self.starts, self.ends = starts, starts + lengths
        self.size = int(self.ends[-1]) + 1
        sizes = np.array([len(positions[i]) for i in order], np.int64)
        self.first = np.r_[0, np.cumsum(sizes)].astype(np.int64)
        at = np.concatenate([positions[i] for i in order]) if len(order) else np.empty(0)
        self.keys = np.repeat(np.arange(len(order)), sizes) * self.size + at.astype(np.int64)

    def near(self, terms: np.ndarray, positions: np.ndarray, slop: int) -> np.ndarray:
        """Distance from each position to the nearest occurrence of its term, where that is within ``slop``; else -1."""
        want = terms * self.size + positions
        at = np.searchsorted(self.keys, want)
        best = np.full(len(want), -1)
        for i in (at, at - 1) if slop else (at,):
            inside = (i >= self.first[terms]) & (i < self.first[terms + 1])
            gap = np.where(inside, np.abs(self.keys[np.clip(i, 0, len(self.keys) - 1)] - want), slop + 1)
            best = np.where((gap <= slop) & ((best < 0) | (gap < best)), gap, best)
        return best

    def document(self, positions: np.ndarray) -> np.ndarray:
        """The document that each position lies in."""
        return np.searchsorted(self.ends, positions, "right")

    def search(self, windows: list[np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, start, exact) of all matches."""
        nothing = np.empty(0, np.int64)
        if not len(windows) or not len(self.keys):
            return nothing, nothing, nothing.astype(bool)
        length = np.array([len(w) for w in windows])
        terms = np.full((len(windows), length.max()), -1)  # numbers of the words here, -1 past a window's end
        flat = np.concatenate(windows)
        number = np.minimum(np.searchsorted(self.words, flat), len(self.words) - 1)
        known = self.words[number] == flat
        inside = np.arange(terms.shape[1]) < length[:, None]
        terms[inside] = number
        missing = np.zeros(terms.shape, bool)
        missing[inside] = ~known
        counts = np.where(missing.any(1)[:, None], 0, np.where(terms >= 0, np.diff(self.first)[terms], np.iinfo(np.int64).max))
        order = np.argsort(counts, axis=1, kind="stable")  # places of each window's words, rarest first
        rows, rarest = np.arange(len(windows)), order[:, 0]
        n = counts[rows, rarest]
        window = np.repeat(rows, n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        term = terms[rows, rarest]
        start = self.keys[self.first[term][window] + nth] - (term * self.size + rarest)[window]
        doc = self.document(start + rarest[window])
        fits = (start >= self.starts[doc]) & (start + length[window] <= self.ends[doc])
        window, start = window[fits], start[fits]
        exact = np.ones(len(start), bool)
        for j in range(1, terms.shape[1]):
            place = order[window, j]
            term = terms[window, place]
            gap = np.where(term >= 0, self.near(np.maximum(term, 0), start + place, slop), 0)
            window, start, exact = window[gap >= 0], start[gap >= 0], (exact & (gap == 0))[gap >= 0]
        return window, start, exact


def _matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """The columns of FOUND for every row of ``docs``."""
    index, windows = index_documents(docs), windows_of(benchmark, window)
    places = windows.select("id", F.explode("words").alias("word"))
    postings = index.where("word is not null").join(places.select("word").distinct(), "word", "left_semi")
    counts = postings.groupBy("word").agg(F.sum(F.size("positions")).alias("n"))
    rarest = (places.join(counts, "word", "left").groupBy("id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("least"))
              .where("least.n > 0").select("id", F.col("least.word").alias("word")))
    meeting = rarest.join(postings.select("word", "shard"), "word").select("id", "shard").join(windows, "id").select("shard", "words", "items")

    def search(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        is_doc = shard["word"].is_null()
        own, listed = shard.filter(is_doc).sort_by([("start", "ascending"), ("n_words", "ascending")]), shard.filter(is_doc.to_numpy() == 0)
        starts, lengths = (own[c].to_numpy().astype(np.int64) for c in ("start", "n_words"))
        postings_ = Postings(listed["word"].to_numpy(), [p.values.to_numpy() for p in listed["positions"]], starts, lengths)
        windows_ = [w.values.to_numpy() for w in wanted["words"]]
        found, start, exact = postings_.search(windows_, slop)
        length = np.array([len(w) for w in windows_], np.int64)[found]
        edges = np.zeros(postings_.size + 1, np.int64)
        np.add.at(edges, start[exact], 1)
        np.add.at(edges, (start + length)[exact], -1)
        hits = np.r_[0, np.cumsum(np.cumsum(edges) > 0)]
        named: tuple[dict[int, set], dict[int, set]] = ({}, {})
        for doc, nth, is_exact in np.unique(np.stack([postings_.document(start), found, exact]), axis=1).T.tolist() if len(found) else ():
            named[is_exact].setdefault(doc, set()).update(wanted["items"][nth].as_py())
        items = [sorted(named[1].get(d, ())) for d in range(len(starts))]
        near = [sorted(named[0].get(d, set()) - named[1].get(d, set())) for d in range(len(starts))]
        return pa.table([own["doc_id"], own["tag"], pa.array(lengths), pa.array(hits[starts + lengths] - hits[starts]),
                         pa.array(items, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))], schema=FOUND)

    every = postings.select(index.columns).unionByName(index.where("word is null"))
    return every.groupBy("shard").cogroup(meeting.groupBy("shard")).applyInArrow(search, FOUND_SQL)


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items and near_items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item's
    windows are all runs of ``window`` consecutive words; an item with fewer
    words is one window. ``n_hit`` counts the words inside any exact
    occurrence, ``items`` names the items with one, and ``near_items`` those
    with a window whose words all lie within ``slop`` words of their places,
    exact ones left out. Texts without words, null ones included, have no hits
    and cause none. Items that share an id count as one; an item without an id
    counts in ``n_hit`` only. Repeated documents are reported as often as they
    occur. Words are compared by 64-bit hashes.
    """
    return _matches(docs, benchmark, window, slop).drop("tag")


def is_contaminated() -> Column:
    """A document counts as contaminated when a twentieth of its words or more are the benchmark's."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its benchmark words and items."""
    found = find_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated documents; all columns stay.

    Of different texts under one doc_id only the contaminated ones go. Rows without a doc_id are kept.
    """
    bad = _matches(docs, benchmark).where(is_contaminated()).select("doc_id", F.col("tag").alias("_tag")).distinct()
    return docs.withColumn("_tag", F.xxhash64(F.col("text").cast("string"))).join(bad, ["doc_id", "_tag"], "left_anti").select(docs.columns)
