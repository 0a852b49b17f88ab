import hashlib
import re
from collections import defaultdict

import pytest

from ledgerspark.llm import exact_dedup


@pytest.mark.parametrize("table_bytes", [64 << 20, 2000])
def test_groups_of_equal_texts(made_up, docs, table_bytes, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TABLE_BYTES", table_bytes)  # small tables set most texts aside again and again
    groups = defaultdict(list)
    for i, t in made_up:
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(own)[1], len(own), min(own)[1] == i, hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for _, i in own}
    found = exact_dedup.deduplicate(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == want and len(found) == len(made_up)


def test_repeated_ids_and_no_rows(spark, no_docs):
    rows = exact_dedup.deduplicate(spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab")], "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:4] for r in rows) == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert exact_dedup.deduplicate(no_docs).count() == 0


def test_rows_without_an_id_stay(spark):
    rows = exact_dedup.deduplicate(spark.createDataFrame([(None, "a b"), (None, None), (2, "ab"), (3, "ab")], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in rows) == [
        (0, 0, 1, True), (0, 0, 1, True), (2, 2, 2, True), (3, 2, 2, False)]
    nameless = exact_dedup.deduplicate(spark.createDataFrame([(None, "a")], "doc_id long, text string")).first()
    assert tuple(nameless)[:4] == (None, None, 1, True)
