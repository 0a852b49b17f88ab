"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring; a row belongs to the
first point clockwise of its key's hash. A shard takes no more than its quota,
and rows beyond it continue clockwise to the next shard with room. Rows are
never moved between shards that have room, so a changed number of shards
moves little, and the quotas make the shards equal in rows.
"""

from __future__ import annotations

import bisect
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import table

OVERHEAD = 16  # bytes a stored row takes besides its text


def ring(shards: int, points: int) -> tuple[np.ndarray, list[int]]:
    """Sorted positions of all virtual nodes, and the shard that owns each."""
    owned = sorted((int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest(), "big", signed=True), s)
                   for s in range(shards) for p in range(points))
    return np.array([x for x, _ in owned]), [s for _, s in owned]


def plan(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Who takes the rows of each arc: (arc, first rank, last rank, shard, slot of the first).

    ``counts`` has the rows of each arc. First every shard takes what its own
    arcs hold, up to its quota; then the rest of each arc walks clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    out, rest = [], []

    def take(arc: int, rank: int, shard: int, left: int) -> int:
        n = min(left, room[shard])
        if n:
            out.append((arc, rank, rank + n - 1, shard, filled[shard]))
            room[shard] -= n
            filled[shard] += n
        return n

    for arc in sorted(counts):
        n = take(arc, 0, owners[arc], counts[arc])
        if n < counts[arc]:
            rest.append((arc, n))
    free = sorted(i for i, s in enumerate(owners) if room[s])  # nodes of shards with room
    for arc, rank in rest:
        while rank < counts[arc]:
            at = bisect.bisect_right(free, arc) % len(free)
            shard = owners[free[at]]
            rank += take(arc, rank, shard, counts[arc] - rank)
            if not room[shard]:
                free = [i for i in free if owners[i] != shard]
    return out


def shard_rows(df: DataFrame, key: str, shards: int, points: int = 256) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps, in each shard).

    Row counts of shards differ by one at most. Only the number of rows on
    each arc, ``shards * points`` numbers however large the table, reaches
    the driver. Rows with a null key share one place on the ring and overflow
    like any other; repeated rows each get a slot of their own. Columns named
    shard or slot are replaced. An empty table gives no rows.
    """
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, place.to_numpy()) % len(positions), dtype="int32")

    df = df.drop("shard", "slot").withColumn("_place", F.xxhash64(F.col(key)))
    placed = df.withColumn("_arc", arc_of("_place"))
    counts = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    parts = plan(counts, owners, shards)
    spark = df.sparkSession
    plan_rows = spark.createDataFrame(
        pd.DataFrame(parts, columns=["_arc", "_from", "_to", "shard", "_slot"]).astype(
            {"_arc": "int32", "_from": "int64", "_to": "int64", "shard": "int32", "_slot": "int64"})
        if parts else [], "_arc int, _from long, _to long, shard int, _slot long")
    others = [c for c in df.columns if c not in (key, "_place")]
    order = Window.partitionBy("_arc").orderBy("_place", key, *others)
    ranked = placed.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    rows = ranked.alias("r").join(
        F.broadcast(plan_rows).alias("p"),  # at most two rows for each virtual node and shard
        (F.col("r._arc") == F.col("p._arc")) & F.col("_rank").between(F.col("_from"), F.col("_to")))
    return rows.select(*[f"r.{c}" for c in df.columns if c != "_place"], "shard",
                       (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, with the stored size and a checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
