"""Tables written in batches: replaced, emptied, dropped and interrupted ones."""

import pytest

from ledgerspark.plans.batch_table import BatchTable

LINES = "batch_id string, amount int"


def write(table, lines, batches, **options):
    spark = table.spark
    table.write(spark.createDataFrame([(b,) for b in batches], "batch_id string"), spark.createDataFrame(lines, LINES), **options)


def held(table):
    return sorted(map(tuple, table.lines().collect())), dict(map(tuple, table.batches().collect()))


@pytest.mark.parametrize("folders", [None, 1, 3])
def test_batches_are_replaced_in_one_step(spark, tmp_path, folders):
    table = BatchTable(spark, str(tmp_path), "batch_id", folders=folders)
    assert not table.exists
    write(table, [], [])
    assert held(table) == ([], {})
    write(table, [("a", 1), ("a", 2), ("2024-01", 3), ("", 4), ("x/y z", 5)], ["a", "2024-01", "", "x/y z", "empty"])
    assert table.batches().count() == 5 and table.batch("").count() == 1 == table.batch("x/y z").count() and table.batch("empty").count() == 0
    write(table, [("a", 7)], ["a", ""])  # one batch changes, one loses its lines
    again = BatchTable(spark, str(tmp_path), "batch_id", folders=folders)  # as another session reads it
    for t in (table, again):
        assert held(t) == ([("2024-01", 3), ("a", 7), ("x/y z", 5)], {"a": 1, "": 0, "2024-01": 1, "x/y z": 1, "empty": 0})
        assert [tuple(r) for r in t.batch("a").collect()] == [("a", 7)] and t.batch("").count() == 0
        with pytest.raises(KeyError):
            t.batch("b")
    write(again, [], [], gone=spark.createDataFrame([("a",), ("none",)], "batch_id string"), note={"seen": 3})
    assert held(again) == ([("2024-01", 3), ("x/y z", 5)], {"": 0, "2024-01": 1, "x/y z": 1, "empty": 0}) and again.note == {"seen": 3}
    write(again, [("n", 9)], ["n"], whole=True)
    assert held(again) == ([("n", 9)], {"n": 1})


def test_an_interrupted_write_does_not_count(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "batch_id")
    write(table, [("a", 1)], ["a"])

    def lost(self, state):
        raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(BatchTable, "_commit", lost)
        write(table, [("a", 2), ("b", 3)], ["a", "b"])
    again = BatchTable(spark, str(tmp_path), "batch_id")
    assert held(again) == ([("a", 1)], {"a": 1})
    write(again, [("a", 2), ("b", 3)], ["a", "b"])
    assert held(again) == ([("a", 2), ("b", 3)], {"a": 1, "b": 1})


def test_two_writers_at_once_are_refused(spark, tmp_path):
    first, second = (BatchTable(spark, str(tmp_path), "batch_id") for _ in range(2))
    write(first, [("a", 1)], ["a"])
    with pytest.raises(RuntimeError):
        write(second, [("b", 1)], ["b"])
    assert held(BatchTable(spark, str(tmp_path), "batch_id")) == ([("a", 1)], {"a": 1})
