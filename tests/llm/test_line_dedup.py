import pytest

from ledgerspark.llm.line_dedup import BLANKS, without_repeated_lines


def by_hand(texts, run, long):
    """Remove lines that lie in a repeated run, comparing every run with all earlier ones."""
    seen, gone, lines = set(), {}, {}
    for doc_id, text in sorted(texts):
        own = lines[doc_id] = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
        keys = [x.strip(BLANKS) for x in own]
        windows = [(i, tuple(keys[i:i + run])) for i in range(max(1, len(keys) - run + 1))] if keys else []
        windows += [(i, (k,)) for i, k in enumerate(keys) if len(k.split()) >= long and len(keys) > 1]
        gone[doc_id] = set()
        for i, window in sorted(windows, key=lambda w: w[0]):
            if window in seen:
                gone[doc_id].update(range(i, i + len(window)))
            seen.add(window)
    return {i: t if not gone[i] else "\n".join(x for k, x in enumerate(lines[i]) if k not in gone[i])
            for i, t in texts if not gone[i] or len(gone[i]) < len(lines[i])}


@pytest.mark.parametrize("run", [2, 3])
def test_repeated_runs_go(made_up, docs, run):
    kept = without_repeated_lines(docs, run, 50)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r["doc_id"]: r["text"] for r in rows} == by_hand(made_up, run, 50)
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)


def test_all_steps_run_as_sql_functions(docs):
    plan = without_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_rows_without_an_id_lose_nothing(spark):
    rows = without_repeated_lines(spark.createDataFrame(
        [(None, "a\nb\nc"), (None, "a\nb\nd"), (1, "x\na\nb"), (2, "x\ny")], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows) == [(0, "a\nb\nc"), (0, "a\nb\nd"), (1, "x"), (2, "x\ny")]


def test_different_texts_under_one_id(spark):
    rows = [(1, "a\nb\nc"), (1, "p\nq\nr\ns"), (1, "p\nq\nr\ns"), (2, "x\nq\nr"), (3, "only\nhere")]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [*sorted(rows[:3]), (2, "x"), (3, "only\nhere")]


def test_line_ends_and_tabs_do_not_matter(spark):
    rows = [(1, "one\ntwo\nthree"), (2, "new\r\none\r\n\t\r\n\ttwo\r\nthree\r\n"), (3, "x\n\t\ny"), (4, "z\n\t\nw")]
    kept = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: rows[0][1], 2: "new\r", 3: rows[2][1], 4: rows[3][1]}


def test_no_documents(no_docs):
    assert without_repeated_lines(no_docs).count() == 0
