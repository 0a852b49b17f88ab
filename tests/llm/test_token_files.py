import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerspark.llm import token_files as T

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 255), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_values_of_any_size_come_back(values):
    block = T.packed(np.array(values, np.uint64))
    assert T.unpacked(block).tolist() == values


def test_small_values_share_words():
    assert len(T.packed(np.ones(600, np.uint64))) == 2 + 10
    assert len(T.packed(np.full(400, 32_767, np.uint64))) == 2 + 100
    assert len(T.packed(np.full(5, 2**63, np.uint64))) == 2 + 10


def test_any_stretch_is_read_from_its_blocks(monkeypatch):
    monkeypatch.setattr(T, "BLOCK_IDS", 16)
    ids = np.random.default_rng(3).integers(0, 50_257, 100).astype("<u4")
    found = T.Group(T.group([None, -2**63, 5, 2**63 - 1], [0, 40, 59, 1], ids.tobytes()))
    assert found.doc_ids == [None, -2**63, 5, 2**63 - 1] and found.counts.tolist() == [0, 40, 59, 1]
    for start, count in [(0, 100), (0, 16), (15, 2), (31, 33), (99, 1), (50, 0)]:
        assert found.ids(start, count).tolist() == ids[start:start + count].tolist()


# Made up for the test: white space of all kinds around words, contractions and marks.
@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "　", "stone", "River.", "née,", "don't", "x1", "!?", "ひと", "ß", "ʰ", "́"])).map("".join))
def test_cached_chunks_give_the_ids_of_the_whole_text(text):
    if not hasattr(test_cached_chunks_give_the_ids_of_the_whole_text, "chunks"):
        test_cached_chunks_give_the_ids_of_the_whole_text.chunks = T.ChunkIds(TOKENIZER)
    chunks = test_cached_chunks_give_the_ids_of_the_whole_text.chunks
    assert chunks.direct and chunks.encode(text) == chunks.full(text)


@pytest.mark.parametrize("group_ids", [T.GROUP_IDS, 500])
def test_files_give_back_every_document_in_order(spark, docs, made_up, tmp_path, group_ids):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = T.read_tokens(T.write_tokens(docs, str(tmp_path), group_ids=group_ids)).orderBy("start").collect()
    before = 0
    for (doc_id, text), row in zip(sorted(made_up, key=lambda r: r[0]), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, before, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        before += len(ids)


def test_repeated_and_missing_ids_are_kept(spark, tmp_path):
    rows = [(None, "stone"), (7, "stone"), (7, "stone"), (7, None), (None, ""), (-1, "tree")]
    found = T.read_tokens(T.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, -1, 7, 7, 7]
    chunks = T.ChunkIds(TOKENIZER)
    assert sorted(bytes(r["ids"]) for r in found) == sorted(chunks.full(text or "") + bytes(4) for _, text in rows)


def test_no_documents(no_docs, tmp_path):
    assert T.read_tokens(T.write_tokens(no_docs, str(tmp_path))).count() == 0
