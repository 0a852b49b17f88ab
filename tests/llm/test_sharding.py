from collections import Counter, defaultdict

from ledgerspark.llm.sharding import shard_rows


def placed(df, shards):
    rows = shard_rows(df, "doc_id", shards).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows, [len(slots[s]) for s in range(shards)]


def test_shards_are_equal_and_keep_all_rows(made_up, docs):
    rows, sizes = placed(docs, 7)
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in made_up)
    assert max(sizes) - min(sizes) <= 1


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r["doc_id"]: r["shard"] for r in placed(df, n)[0]} for n in (20, 21))
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)  # at least 1/21 has to move


def test_repeated_and_null_keys_overflow(spark):
    df = spark.createDataFrame([(1,)] * 500 + [(None,)] * 200 + [(i,) for i in range(100)], "doc_id long")
    rows, sizes = placed(df, 8)
    assert len(rows) == 800 and sizes == [100] * 8


def test_no_rows(no_docs):
    assert shard_rows(no_docs, "doc_id", 4).count() == 0
