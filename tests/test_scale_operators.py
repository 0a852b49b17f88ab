"""Operators built for scale, checked against brute force on small made-up data."""

import random

import numpy as np
from pyspark.sql import functions as F
from ledgerspark.operators.ordering import with_position


def brute_quantile(values, q):
    x = sorted(values)
    n = len(x)
    h = q * (n - 1)
    lo = int(np.floor(h))
    hi = min(lo + 1, n - 1)
    return float(x[lo]) + (h - lo) * (float(x[hi]) - float(x[lo]))


def test_positions_are_a_permutation_in_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "2024-04-01", "2024-04-02"]), rng.choice([None, "00123", "123", "JV/1"]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, d string, v string").repartition(7)
    order = [F.col("d").asc_nulls_last(), F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = [(r.position, r.id) for r in with_position(df, order).collect()]
    assert sorted(p for p, _ in got) == list(range(1, 3001))

    def key(r):
        return (r[1] is None, r[1] or "", r[2] is None, r[2] or "", r[0])

    expected = [r[0] for r in sorted(rows, key=key)]
    assert [i for _, i in sorted(got)] == expected
