import math
import re
from collections import Counter

import pytest

from ledgerspark.llm import ranked_search
from ledgerspark.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    counts = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, all_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        ranked = []
        for doc_id, own in counts:
            m = 100 - 25 + 25 * own.total() * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t in words(text) if t in own)
            if score > 0:
                ranked.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


ITEMS = [(1, "river stone house"), (2, "The GREEN tree, walks: under light! light light"), (3, "née 12 über"), (4, None), (5, "nowhere"),
         (6, "the the the"), (7, "changed ひとつ"), (8, " \n")]


@pytest.mark.parametrize("bucket,first_look,block_bytes", [(4096, 20_000, 1 << 20), (16, 60, 30)])
def test_ranking_matches_brute_force(spark, docs, made_up, monkeypatch, bucket, first_look, block_bytes):
    monkeypatch.setattr(ranked_search, "FIRST_LOOK", first_look)
    items = spark.createDataFrame([(i, t, 1, 2) for i, t in ITEMS + ITEMS[:2]], "item_id long, text string, rank int, n int")
    found = search(docs, items, top=20, block_bytes=block_bytes, bucket=bucket).collect()
    assert sorted(map(tuple, found)) == brute_force(made_up, ITEMS, 20)


def test_bounds_pass_over_documents_and_lose_none(spark):
    """Two thousand texts of very different lengths, of which a third repeat one text."""
    import random

    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=int(rng.paretovariate(1) * 3)))) for i in range(1400)]
    rows += [(i, "w1 w7 w200") for i in range(1400, 2000)]
    items = [(i, " ".join(rng.sample(vocabulary, 6))) for i in range(12)] + [(50, "w200 w1")]
    found = search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), top=5, bucket=32)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, items, 5)


def test_no_documents_or_no_items(spark, docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(no_docs, items).count() == search(docs, items.where("false")).count() == 0
    nameless = search(spark.createDataFrame([(None, "stone"), (3, "stone"), (None, None)], "doc_id long, text string"), items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(nameless)] == [(1, 1, None), (1, 2, 3)]
