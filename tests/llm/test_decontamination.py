import re

import pytest

from ledgerspark.llm import decontamination
from ledgerspark.llm.decontamination import find_matches, without_contaminated


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(texts, items, n):
    windows = [(item, w[i:i + n]) for item, text in items if (w := words(text)) for i in range(max(1, len(w) - n + 1))]
    out = {}
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


@pytest.fixture(scope="module")
def items(made_up):
    long = [t for _, t in made_up if t and 100 < len(t) < 2000]
    return [(1, long[3][20:220]), (2, long[8].upper()), (10, "green"), (3, "one two"), (4, None), (5, ""), (6, "?!"), (1, long[12][:90]),
            (7, "word " * 40), (8, "not, to be found"), (9, long[20])]


@pytest.mark.parametrize("shard_words", [decontamination.SHARD_WORDS, 100])
def test_hits_and_items_are_those_found_by_hand(spark, made_up, docs, items, shard_words, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_matches(docs, benchmark, 6).collect()}
    assert found == by_hand(made_up, items, 6)


def test_proximity_finds_reworded_passages(spark):
    docs = spark.createDataFrame([(1, "zero a b c d e f zero"), (2, "zero a b new c d e f zero"), (3, "f e d c b a"), (4, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", "a b c d e f")], "item_id string, text string")
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in find_matches(docs, benchmark, slop=1).collect()}
    assert found == {1: (["x"], []), 2: ([], ["x"]), 3: ([], []), 4: ([], [])}


def test_contaminated_documents_go(spark, docs, no_docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    left = without_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    found = find_matches(docs, benchmark).collect()
    clean = {r["doc_id"] for r in found if not (r["n_hit"] and 20 * r["n_hit"] >= r["n_words"])}
    assert {r["doc_id"] for r in left.collect()} == clean and 0 < len(clean) < len(found)
    assert find_matches(no_docs, benchmark).count() == 0
    assert without_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_different_texts_under_one_id(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "other words"), (2, "a b c d"), (None, "a b c d e f")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", "a b c d e f")], "item_id string, text string")
    assert sorted(r["n_hit"] for r in find_matches(docs, benchmark).collect()) == [0, 0, 6, 6]
    assert sorted(r["text"] for r in without_contaminated(docs, benchmark).collect()) == ["a b c d", "a b c d e f", "other words"]
