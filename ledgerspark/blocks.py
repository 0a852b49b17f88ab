"""Joins of many lines by a key that may have very many lines.

A join by the key alone gives all lines of one key, such as a very large uploaded
file, to one task. So the lines of each key are numbered off into blocks, and the
small table gets a row for each block (:func:`join_in_blocks`). Where there are about
as many keys as lines, only those of the most frequent keys are dealt to blocks
(:func:`join_frequent`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import new_work_dir

LINES_A_BLOCK = 20_000
LINES_A_TASK = 500_000  # that one task joins on average, at most
BUCKETS = 65_536  # that keys are counted in to find the frequent ones


def in_blocks(lines: DataFrame, key: list[str], number: str) -> tuple[DataFrame, DataFrame]:
    """``lines`` with their _block, and the stored table of all blocks with their count of _lines.

    ``number`` is a column that tells apart most lines of a key, and has no large gaps.
    """
    blocked = lines.withColumn("_block", F.coalesce(F.floor(F.col(number) / LINES_A_BLOCK), F.lit(0)).cast("long"))
    found = new_work_dir(lines.sparkSession, "blocks")
    blocked.groupBy(*key, "_block").agg(F.count(F.lit(1)).alias("_lines")).write.parquet(found)
    return blocked, lines.sparkSession.read.parquet(found)  # stored, so that the planner sees how small it is


def join_in_blocks(lines: DataFrame, small: DataFrame, key: list[str], number: str) -> DataFrame:
    """Inner join of ``lines`` with ``small`` by ``key``."""
    blocked, blocks = in_blocks(lines, key, number)
    return blocked.join(blocks.drop("_lines").join(small, key), [*key, "_block"]).drop("_block")


@dataclass
class KeyLoad:
    """How the lines of a table spread over ``key``: their number, and which keys have very many."""

    key: list[str]
    tasks: int            # that the lines are dealt to
    most: int             # lines of the fullest bucket of keys
    crowded: list[int]    # buckets of the keys with very many lines

    @property
    def in_crowd(self) -> Column:
        """Whether a line's key may have very many lines."""
        return F.pmod(F.xxhash64(*self.key), F.lit(BUCKETS)).isin(self.crowded)


def key_load(lines: DataFrame, key: Sequence[str]) -> KeyLoad:
    """One row passes through the driver: the buckets of keys with very many lines."""
    counts = lines.groupBy(F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    often = F.col("n") > LINES_A_TASK // 5
    total, most, crowded = counts.agg(F.sum("n"), F.max("n"), F.collect_list(F.when(often, F.col("bucket")))).first()
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total or 0) // LINES_A_TASK)
    return KeyLoad(list(key), tasks, most or 0, crowded)


def lines_of_keys(lines: DataFrame, load: KeyLoad, name: str) -> DataFrame:
    """Every key with its number of lines as ``name``, null equal to null.

    Most keys may have one line only, so lines go to their task before they are counted: a task
    then holds its share of the keys, and not all those of the files that it reads. Keys with very
    many lines are few, and are counted where they are read.
    """
    count = F.count(F.lit(1)).alias(name)
    if not load.crowded:
        return lines.select(*load.key).repartition(load.tasks, *load.key).groupBy(*load.key).agg(count)
    rest = lines.where(~load.in_crowd).select(*load.key).repartition(load.tasks, *load.key)
    return rest.groupBy(*load.key).agg(count).unionByName(lines.where(load.in_crowd).groupBy(*load.key).agg(count))


def join_frequent(lines: DataFrame, other: DataFrame, key: Sequence[str], own: Sequence[str], how: str = "inner", load: KeyLoad | None = None) -> DataFrame:
    """Inner or left join of ``lines`` with ``other`` by ``key``, null equal to null.

    ``other`` has few rows for each key. ``own`` are columns that tell apart most lines of
    a key. The number of tasks grows with the lines, and does not depend on how well they
    compress. ``load`` may supply the :func:`key_load` of the lines.
    """
    load = load or key_load(lines, key)
    on, added = ["_hash", "_key"], [c for c in other.columns if c not in key]  # the hash sorts faster than the key
    left, right = (df.withColumns({"_hash": F.xxhash64(*key), "_key": F.struct(*key)}) for df in (lines, other))
    if load.crowded:
        on.append("_block")
        blocks = load.most // (LINES_A_TASK // 5) + 1
        left = left.withColumn("_block", F.when(load.in_crowd, F.pmod(F.xxhash64(*own), F.lit(blocks))).otherwise(0))
        last = F.when(load.in_crowd, F.lit(blocks - 1)).otherwise(0).cast("long")
        right = right.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return left.repartition(load.tasks, *on).join(right.select(*on, *added), on, how).select(*lines.columns, *added)
