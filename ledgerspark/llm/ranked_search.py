"""Exact ranked search: the best documents for each of a set of texts, by BM25 in whole numbers.

A document is a vector of its terms' impacts. Vectors are ordered by length and cut into
buckets, so that all of a bucket are about equally long. A bucket whose longest vector
cannot reach a query's threshold by Cauchy-Schwarz is passed over. Within a bucket, bounds
on single coordinates tell which terms a document needs at least one of; only such
documents are looked at, and those that can still reach the threshold are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored, table

# Every ASCII byte that belongs to no term becomes a space; A-Z become lower case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK_BYTES = 4 << 20  # text of the items searched for at once
BUCKET = 4096
FIRST_LOOK = 20_000  # documents that give the first thresholds
ROUNDING = 1 + 1e-9  # bounds are doubles


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def blocks(items: DataFrame, most_bytes: int) -> Iterator[list[tuple]]:
    """The items (number, item_id, text) in lists of at most ``most_bytes`` of text, or of one item."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row["text"]) > most_bytes:
            yield block
            block, size = [], 0
        block.append((row["number"], row["item_id"], bytes(row["text"])))
        size += len(row["text"])
    if block:
        yield block


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of an array column, and the row of each."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), np.diff(offsets))


def counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms) and, of the terms in ``numbers``, their numbers and occurrences; rows without terms are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, own, often = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py() or b"")
                if words:
                    found = Counter(filter(None, map(numbers.get, words)))
                    ids.append(doc_id)
                    lengths.append(len(words))
                    own.append(np.fromiter(found.keys(), np.int32, len(found)))
                    often.append(np.fromiter(found.values(), np.int32, len(found)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(own, pa.list_(pa.int32())),
                                              pa.array(often, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "tf"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return stored(rows.mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>"), "term-counts")


def document_frequencies(rows: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` numbered terms occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(lists(batch.column(0))[0], minlength=size)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(total[own])], names=["term", "df"])

    found = rows.select("terms").mapInArrow(count, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect()
    df = np.zeros(size, np.int64)
    for row in found:
        df[row["term"]] = row["df"]
    return df


def impacts(rows: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """doc_id, the length of the document's vector, its terms and their impacts."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tf, row = lists(batch.column(3))
            n = batch.column(1).to_numpy()
            m = 100 - 25 + 25 * n * documents // all_terms
            impact = 1_000_000_000 * tf.astype(np.int64) // (1000 * tf.astype(np.int64) + 12 * m[row])
            length = np.sqrt(np.bincount(row, impact.astype(float)**2, minlength=len(n)))
            column = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(n) + 1)), pa.int32()), pa.array(impact.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), batch.column(2), column], names=["doc_id", "length", "terms", "impacts"])

    return rows.mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<int>").where("length > 0")


class Query:
    """One item's vector, heaviest terms first, and the best documents found for it so far."""

    def __init__(self, number: int, own: dict[int, int], top: int, least: int):
        self.number, self.top, self.least = number, top, least
        order = sorted(own, key=lambda t: (-own[t], t))
        self.terms = np.array(order, np.int64)
        self.weights = np.array([own[t] for t in order], np.int64)
        squares = (self.weights.astype(float)**2)[::-1].cumsum()[::-1]
        self.lengths = np.sqrt(np.append(squares, 0.0))  # of the vector from each term on
        self.best: list[tuple[int, bool, int, int | None]] = []  # falling scores, then rising doc_id, null first

    def threshold(self) -> int:
        return max(self.least, -self.best[-1][0] if len(self.best) == self.top else 1)

    def add(self, scores: np.ndarray, doc_ids: list[int | None]) -> None:
        found = [(-s, i is not None, i or 0, i) for s, i in zip(scores.tolist(), doc_ids)]
        self.best = sorted(self.best + found, key=lambda r: r[:3])[:self.top]


class Bucket:
    """Vectors of similar length, with the documents and impacts of each term."""

    def __init__(self, doc_ids: pa.Array, length: float, own: np.ndarray, row: np.ndarray, impact: np.ndarray, size: int):
        self.doc_ids, self.length = doc_ids, length
        self.terms, self.own_impacts = own, impact.astype(np.int64)
        self.starts = np.searchsorted(row, np.arange(len(doc_ids) + 1))
        order = np.argsort(own, kind="stable")
        self.rows, self.impacts = row[order], self.own_impacts[order]
        self.places = np.searchsorted(own[order], np.arange(size + 1))
        self.highest = np.zeros(size, np.int64)  # impact of each term: the bound on its coordinate
        np.maximum.at(self.highest, own, self.own_impacts)
        self.weights = np.zeros(size, np.int64)  # of the query being scored

    def search(self, query: Query) -> None:
        threshold = query.threshold()
        if query.lengths[0] * self.length * ROUNDING < threshold:
            return
        most = (query.weights * self.highest[query.terms])[::-1].cumsum()[::-1]
        rest = np.minimum(np.append(most, 0), query.lengths * self.length * ROUNDING)  # what the terms from each one on can add
        needed = int(np.argmax(rest < threshold))  # a document without any of the terms before this one falls short
        scores = np.zeros(len(self.doc_ids), np.int64)
        for term, weight in zip(query.terms[:needed].tolist(), query.weights.tolist()):
            first, end = self.places[term], self.places[term + 1]
            scores[self.rows[first:end]] += weight * self.impacts[first:end]
        able = np.flatnonzero((scores > 0) & (scores + rest[needed] >= threshold))
        if len(able):
            scores = self.scores(query, able)
            best = scores >= max(threshold, np.partition(scores, -query.top)[-query.top] if len(scores) > query.top else 0)
            query.add(scores[best], self.doc_ids.take(pa.array(able[best])).to_pylist())

    def scores(self, query: Query, rows: np.ndarray) -> np.ndarray:
        """Whole scores of some rows, each of which has a term of the query."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        begins = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - begins, sizes)
        self.weights[query.terms] = query.weights
        found = np.add.reduceat(self.weights[self.terms[places]] * self.own_impacts[places], begins)
        self.weights[query.terms] = 0
        return found


def best_of_tasks(vectors: DataFrame, queries: list[tuple[int, dict[int, int], int]], size: int, top: int, bucket: int) -> DataFrame:
    """number, doc_id and score of each task's best documents for each query (number, weights, least score)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Query(number, weights, top, least) for number, weights, least in queries]
        for batch in batches:
            for first in range(0, batch.num_rows, bucket):
                part = batch.slice(first, bucket)
                numbers, row = lists(part.column(2))
                vectors_alike = Bucket(part.column(0), max(part.column(1).to_pylist()), numbers, row, lists(part.column(3))[0], size)
                for query in own:
                    vectors_alike.search(query)
        rows = [(q.number, r[3], -r[0]) for q in own for r in q.best]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["number", "doc_id", "score"])

    return vectors.mapInArrow(search, "number long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 20, block_bytes: int = BLOCK_BYTES,
           bucket: int = BUCKET) -> DataFrame:
    """The ``top`` best documents (doc_id, text) for each item (item_id, text) with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. With
    N documents that have terms, L terms in all, n in a document, df documents with a
    term and tf occurrences of it there, its weight is floor(1000*ln((2N+2)/(2df+1))),
    its impact 10^9*tf div (1000*tf + 12*(75 + 25*n*N div L)), and a document's score the
    sum of weight times impact over the item's terms with their repeats. Equal scores
    rank by doc_id, rows without one first.

    Null texts have no terms. Repeated rows of ``docs`` rank each for itself. Repeated
    rows of ``items`` count once; different texts under one item_id are ranked apart.
    Other columns are ignored; no documents, or no items, give no rows. Items pass
    through the driver in blocks of ``block_bytes`` of text, each searched for in one
    go, so neither driver nor tasks hold more than a block. ``bucket`` vectors are bounded
    together.

    Returns item_id, rank (from 1), doc_id and score.
    """
    spark = docs.sparkSession
    texts = items.select(F.col("item_id").cast("string").alias("key"), "item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    numbered = stored(texts.dropDuplicates(["key", "text"]).select(
        F.monotonically_increasing_id().alias("number"), "item_id", F.col("text").cast("binary").alias("text")), "search-items")
    result = None
    for block in blocks(numbered, block_bytes):
        own = {number: Counter(terms(text)) for number, _, text in block}
        numbers = {t: i for i, t in enumerate(sorted(set().union(*own.values())), 1)}  # from 1, as 0 counts as nothing found
        size = len(numbers) + 1
        rows = counted(docs, numbers)
        totals = rows.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
        if not totals["documents"]:
            continue
        df = document_frequencies(rows, size).tolist()
        weight = [math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * n + 1))) for n in df]
        queries = {number: {i: weight[i] * often for t, often in found.items() if df[i := numbers[t]] and weight[i]} for number, found in own.items()}
        vectors = impacts(rows, totals["documents"], totals["terms"])
        least = dict.fromkeys(queries, 1)
        if totals["documents"] > FIRST_LOOK:  # the best of any documents are a threshold for all
            look = best_of_tasks(vectors.sample(FIRST_LOOK / totals["documents"], seed=1).coalesce(8), [(k, v, 1) for k, v in queries.items()], size, top, bucket)
            place = Window.partitionBy("number").orderBy(F.desc("score"))
            for row in look.withColumn("place", F.row_number().over(place)).where(F.col("place") == top).collect():
                least[row["number"]] = row["score"]
        ordered = vectors.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length"))
        best = best_of_tasks(ordered, [(k, v, least[k]) for k, v in queries.items()], size, top, bucket)
        rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
        ranked = stored(best.withColumn("rank", rank).where(F.col("rank") <= top), "ranked")
        result = ranked if result is None else result.unionByName(ranked)
    if result is None:
        result = spark.createDataFrame([], "number long, doc_id long, score long, rank int")
    return result.join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
