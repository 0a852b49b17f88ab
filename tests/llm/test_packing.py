import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerspark.llm.packing import pack


def expected(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts}


def test_every_id_lies_in_one_piece_and_sequences_are_full(made_up, docs):
    pieces = pack(docs, length=256, open_sequences=3).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        documents[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    want = expected(made_up)
    assert documents.keys() == want.keys()
    for doc_id, own in documents.items():
        own.sort()
        assert [x for _, ids, _ in own for x in ids] == want[doc_id]
        assert {n for _, _, n in own} == {len(want[doc_id])}
        assert [s for s, _, _ in own] == [sum(len(i) for _, i, _ in own[:k]) for k in range(len(own))]
    lengths = []
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        lengths.append(sum(n for _, n in own))
    short = [n for n in lengths if n < 256]
    assert max(lengths) == 256 and len(short) <= 8
    assert all(n & (n - 1) == 0 for n in short)


def test_documents_that_fit_stay_whole(spark):
    texts = [(i, "stone " * (i % 50 + 1)) for i in range(300)]
    pieces = pack(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), length=512, open_sequences=16)
    assert pieces.groupBy("doc_id").count().where("count > 1").count() < 60


def test_many_partitions_are_merged_in_steps(spark, monkeypatch):
    from ledgerspark.llm import packing

    monkeypatch.setattr(packing, "MERGED_PARTITIONS", 2)
    texts = spark.range(400).selectExpr("id as doc_id", "'green tree' as text").repartition(12)
    pieces = pack(texts, length=64, open_sequences=2).collect()
    assert sum(p["length"] for p in pieces) == 400 * 3
    assert len({(p["doc_id"], p["start"]) for p in pieces}) == len(pieces)


def test_rows_without_an_id_are_packed(spark):
    pieces = pack(spark.createDataFrame([(None, "stone"), (None, None), (7, None)], "doc_id long, text string")).collect()
    assert sorted((p["doc_id"] or 0, p["length"], p["doc_tokens"]) for p in pieces) == [(0, 1, 1), (0, 2, 2), (7, 1, 1)]


def test_no_documents(no_docs):
    assert pack(no_docs).count() == 0
