"""Near-duplicate join on word n-grams with a MinHash LSH forest.

Each document gets one sequence of min-hashes for every tree of the forest.
Sorted, these sequences form a prefix trie, and documents below one node agree
in a prefix. Prefixes are shortened, from the full depth, until the chance
that two similar documents share a node in at least one tree reaches the
target recall. Documents that meet at a node are gathered into groups, and
inside each group all pairs are verified exactly on their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import stored, table, tagged
from ledgerspark.llm.components import components

WORDS = 5
SIMILARITY = 0.8
TREES = 40
DEPTH = 12
RECALL = 0.999
BLOCK = 1000  # documents of a group that one task compares with as many others
CACHED_WORDS = 500_000
SKETCH = "doc_id long, tag long, grams binary, keys array<long>"


def shared_depth(similarity: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix that still finds pairs of the given similarity with the target recall."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


class WordHashes(dict):
    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_digest(word.encode("utf-8", "replace"))
        return h


def grams(text: str | None, hashes: WordHashes, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; a text with fewer words is one run, one without words has none."""
    words = (text or "").split()
    h = np.frombuffer(b"".join(map(hashes.__getitem__, words)), np.uint64)
    if not len(h):
        return h
    out = np.zeros(max(1, len(h) - n + 1), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(min(n, len(h))):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[i:i + len(out)]
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(out)


def sketches(docs: DataFrame, n: int, similarity: float, trees: int, depth: int, recall: float) -> DataFrame:
    """Per document a digest of its n-grams and the trie node it reaches in every tree."""
    used = shared_depth(similarity, trees, depth, recall)
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2 ** 32, (trees * used, 1), np.uint32) | np.uint32(1)
    masks = rng.integers(0, 2 ** 32, (trees * used, 1), np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            digests, keys = [], []
            for text in batch.column(1):
                own = grams(text.as_py(), hashes, n)
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                if not len(own):
                    keys.append([])
                    continue
                low = np.full(trees * used, np.iinfo(np.uint32).max, np.uint32)
                folded = (own ^ (own >> np.uint64(32))).astype(np.uint32)
                for i in range(0, len(folded), 2048):  # very long texts in steps
                    mixed = (folded[i:i + 2048] ^ masks) * factors
                    low = np.minimum(low, (mixed ^ (mixed >> np.uint32(15))).min(1))
                nodes = low.reshape(trees, used)
                keys.append([xxhash.xxh3_64_intdigest(node.tobytes(), seed=t) - 2 ** 63 for t, node in enumerate(nodes)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "tag", "grams", "keys"])

    return tagged(docs).mapInArrow(run, SKETCH)


def similar(a: list[np.ndarray], b: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of ``a`` and ``b`` have at least the given Jaccard similarity, from the exact number of shared n-grams."""
    sizes = [np.array([len(x) for x in side]) for side in (a, b)]
    if len(a) * len(b) <= 64:
        shared = np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in b] for x in a])
    else:
        shared = np.zeros((len(a), len(b)), np.float32)
        common = np.intersect1d(np.concatenate(a), np.concatenate(b))
        held = []
        for side, size in zip((a, b), sizes):
            grams_, rows = np.concatenate(side), np.repeat(np.arange(len(side)), size)
            columns = np.minimum(np.searchsorted(common, grams_), max(len(common) - 1, 0))
            both = common[columns] == grams_ if len(common) else np.zeros(len(grams_), bool)
            held.append((rows[both], columns[both]))
        for i in range(0, len(common), 2048):  # products of 0/1 matrices, some columns at a time
            parts = []
            for side, (rows, columns) in zip((a, b), held):
                now = (columns >= i) & (columns < i + 2048)
                parts.append(np.zeros((len(side), 2048), np.float32))
                parts[-1][rows[now], columns[now] - i] = 1
            shared += parts[0] @ parts[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    return shared >= similarity * union - 1e-6


def near_duplicates(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH,
                    recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id and links.

    ``links`` counts the other documents whose n-grams have at least the given
    Jaccard similarity with its own, equal ones included. ``class_id`` is the
    smallest doc_id of the documents it is linked to, directly or through
    others, or its own. Texts without words are linked to none. Repeated rows
    count as copies of each other. A text that no row with a doc_id has is
    linked to its copies only. Different texts under one doc_id are documents
    of their own, with a row each. Columns other than doc_id and text are ignored;
    an empty table gives no rows.

    Texts with equal n-grams are compared once, whatever their number. Groups
    of more than BLOCK different texts are compared in blocks, each pair of
    blocks in a task of its own, so no task holds a whole group and no pair
    becomes a row.
    """
    return _classified(docs, n, similarity, trees, depth, recall).select("doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id"), "links")


def _classified(docs: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH,
                recall: float = RECALL) -> DataFrame:
    """doc_id, tag, links, and the doc_id and tag of the first document of the class (null for texts without words)."""
    sketched = stored(sketches(docs, n, similarity, trees, depth, recall), "sketches")
    texts = sketched.where("grams is not null").groupBy("grams").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "tag"))).alias("own"), F.count("*").alias("copies"))
    texts = stored(texts.select("grams", "own.doc_id", "own.tag", "copies", F.monotonically_increasing_id().alias("id")), "texts")
    nodes = (sketched.join(texts.select("grams", "doc_id", "tag", "id"), ["grams", "doc_id", "tag"])
             .dropDuplicates(["id"]).select("id", F.explode("keys").alias("node")))
    first = nodes.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("node", "first")
    met = components(nodes.join(first, "node").select(F.col("first").alias("a"), F.col("id").alias("b")))
    verified = _verified(docs, met.join(texts.select("id", "doc_id", "tag", "copies"), "id"), n, similarity)
    linked = verified.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(verified.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    own = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "tag"))
    firsts = texts.join(classes, "id").groupBy("root").agg(F.min(own).alias("first"))
    per_text = texts.join(linked, "id", "left").join(classes.join(firsts, "root").select("id", "first"), "id", "left").select(
        "grams", F.coalesce("first", own).alias("first"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return sketched.join(per_text, "grams", "left").select("doc_id", "tag", "first", F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def _verified(docs: DataFrame, met: DataFrame, n: int, similarity: float) -> DataFrame:
    """Verify all pairs within each group of ``met`` (id, root, copies, and the doc_id and tag that have the text).

    Rows with ``other`` are links that join the similar texts of a block;
    those without have the number of documents that a text is similar to.
    """
    sizes = met.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (met.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .join(tagged(docs).dropDuplicates(["doc_id", "tag"]), ["doc_id", "tag"]))
    # Block i meets block j >= i in the task (root, i, j), so a member goes to as many tasks as its group has blocks.
    pairs = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "id", "copies", "text")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        group = group.sort_values("id")
        own = [grams(t, hashes, n) for t in group["text"]]
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        left, right = np.flatnonzero(block == key[1]), np.flatnonzero(block == key[2])
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "other": [], "links": []})
        match = similar([own[k] for k in left], [own[k] for k in right], similarity)
        same = key[1] == key[2]
        if same:
            np.fill_diagonal(match, False)
        links = [(ids[left], match @ copies[right])] + ([] if same else [(ids[right], match.T @ copies[left])])
        rows = [pd.DataFrame({"id": i, "other": None, "links": c}) for i, c in links]
        # Links enough to hold the similar texts together: each text to the first it is similar to, and each newly met pair of sets.
        parent = {k: k for k in {*left.tolist(), *right.tolist()}}

        def root(k: int) -> int:
            while parent[k] != k:
                parent[k] = k = parent[parent[k]]
            return k

        held = []
        for r, row in enumerate(match):
            for c in np.flatnonzero(row):
                x, y = root(int(left[r])), root(int(right[c]))
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    held.append((ids[left[r]], ids[right[c]]))
        rows.append(pd.DataFrame({"id": [a for a, _ in held], "other": [b for _, b in held], "links": None}))
        return pd.concat(rows).astype({"id": "int64", "other": "Int64", "links": "Int64"})

    return stored(pairs.groupBy("root", "i", "j").applyInPandas(compare, "id long, other long, links long"), "verified")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document at five words and a similarity of 0.8."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest doc_id; all columns stay.

    Rows without a doc_id are kept, and so are rows that repeat both doc_id and text of one that stays.
    """
    others = _classified(docs).where("first.doc_id != doc_id or first.tag != tag").select("doc_id", F.col("tag").alias("_tag")).distinct()
    return docs.withColumn("_tag", F.xxhash64(F.col("text").cast("string"))).join(others, ["doc_id", "_tag"], "left_anti").select(docs.columns)
