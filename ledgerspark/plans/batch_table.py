"""Tables that are written in batches and know which batches they hold.

A write brings some batches, with or without lines, and replaces what the table
held of them; all others stay as they are. Its lines go to a folder of their own,
then a new list of batches is written, and last a small state file that names both.
Readers follow the newest state file, so they see a write whole or not at all, and a
write that was cut short leaves nothing behind that counts.

``<path>/lines/write=<id>/part=<folder>`` holds lines, ``<path>/batches/<id>`` the
lists of batches, ``<path>/states/<number>.json`` the states. One writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Each task moves its files to their folders, as one process needs too long for very many. Half a write doesn't count here.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
FOLDERS = 1000  # that the batches of one write are spread over at most


class BatchTable:
    """The table at ``path`` whose lines belong to batches by column ``key``, which is never null.

    ``measures`` are aggregates of each batch's lines that its list entry shows, by
    default their number as line_count. Batches are spread over ``folders`` folders by
    hash, or have one folder each if that is None.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, measures: dict[str, Column] | None = None, folders: int | None = FOLDERS):
        self.spark, self.path, self.key, self.folders = spark, path.rstrip("/"), key, folders
        self.measures = measures or {"line_count": F.count(F.lit(1))}
        self.state = self._newest()

    # ---------------------------------------------------------------- reading

    @property
    def exists(self) -> bool:
        return bool(self.state)

    @property
    def note(self):
        """What the last write was told to remember."""
        return self.state.get("note")

    def batches(self) -> DataFrame:
        """Every batch with its measures, those without lines included."""
        return self._list().drop("_write", "_part")

    def lines(self) -> DataFrame:
        """The lines of all batches."""
        whole = [w for w, replaced in self.state["writes"].items() if not replaced]
        partly = [w for w, replaced in self.state["writes"].items() if replaced]
        found = self._read(whole)
        if partly:  # some of their batches were written again later
            held = self._list().select(self.key, F.col("_write").alias("write"))
            found = found.unionByName(self._read(partly).join(held, [self.key, "write"], "left_semi").select(found.columns))
        return found.drop("write", "part")

    def batch(self, value) -> DataFrame:
        """The lines of one batch, read from its own folder; an unknown batch raises KeyError."""
        entry = self._list().where(F.col(self.key) == F.lit(value)).first() if self.exists else None
        if entry is None:
            raise KeyError(f"batch {value!r} is not stored")
        found = self._read([entry["_write"]]).where(F.col("part").eqNullSafe(F.lit(entry["_part"])) & (F.col(self.key) == F.lit(value)))
        return found.drop("write", "part")

    def _read(self, writes: list[str], schema: dict | None = None) -> DataFrame:
        schema = StructType.fromJson(schema or self.state["schema"]).add("write", "string").add("part", "string")
        if not writes:
            return self.spark.createDataFrame([], schema)
        base = f"{self.path}/lines"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/write={w}" for w in writes])

    def _list(self) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.state["list_schema"])).parquet(f"{self.path}/batches/{self.state['list']}")

    # ---------------------------------------------------------------- writing

    def write(self, batches: DataFrame, lines: DataFrame, gone: DataFrame | None = None, whole: bool = False, note=None) -> None:
        """Store ``batches`` (the key and any other columns) with their ``lines`` in place of what was held of them.

        Batches of ``gone`` are dropped; with ``whole``, so are all that aren't written
        now. Lines of other batches than these are an error of the caller and unread.
        """
        name = uuid.uuid4().hex[:12]
        key = F.col(self.key)
        part = F.nullif(key.cast("string"), F.lit("")) if self.folders is None else F.pmod(F.xxhash64(key), F.lit(self.folders)).cast("string")
        folder = f"{self.path}/lines/write={name}"
        if self.folders == 1:  # the folder is known, so no task has to sort its lines by it
            lines.write.parquet(f"{folder}/part=0")
        else:
            lines.withColumn("part", part).hint("rebalance", "part").write.options(**MOVED_BY_TASKS).partitionBy("part").parquet(folder)
        self._make_folder(folder)
        schema = json.loads(lines.schema.json())
        measured = self._read([name], schema).groupBy(self.key).agg(*[m.alias(c) for c, m in self.measures.items()])
        kinds = {c: measured.schema[c].dataType for c in self.measures}
        entries = batches.dropDuplicates([self.key]).join(measured, self.key, "left").select(
            *batches.columns, *[F.coalesce(c, F.lit(0)).cast(k).alias(c) for c, k in kinds.items()], F.lit(name).alias("_write"), part.alias("_part"))
        writes = {}
        if self.exists and not whole:
            replaced = entries.select(self.key) if gone is None else entries.select(self.key).union(gone.select(self.key))
            again = replaced.distinct().withColumn("_again", F.lit(True))
            old = self._list().join(again, self.key, "left")
            kept = old.where("_again is null").drop("_again")
            # Of each earlier write: how many of its batches stay in force, and how many don't.
            counts = {r["_write"]: r for r in old.groupBy("_write").agg(
                F.count(F.lit(1)).alias("all"), F.count("_again").alias("replaced")).collect()}
            writes = {w: was or counts[w]["replaced"] > 0 for w, was in self.state["writes"].items()
                      if w in counts and counts[w]["replaced"] < counts[w]["all"]}
            entries = entries.unionByName(kept)
        entries.write.parquet(f"{self.path}/batches/{name}")
        number = self.state.get("number", 0) + 1
        self._commit({"number": number, "writes": {**writes, name: False}, "list": name, "schema": schema,
                      "list_schema": json.loads(entries.schema.json()), "note": note})

    # ----------------------------------------------------------------- states

    def _file_system(self, path: str):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(conf), path

    def _make_folder(self, path: str) -> None:
        """Without any lines Spark writes no folder for them."""
        store, folder = self._file_system(path)
        store.mkdirs(folder)

    def _newest(self) -> dict:
        store, folder = self._file_system(f"{self.path}/states")
        if not store.exists(folder):
            return {}
        names = sorted(n for s in store.listStatus(folder) if (n := s.getPath().getName()).endswith(".json") and n[0].isdigit())
        if not names:
            return {}
        return json.loads("\n".join(r[0] for r in self.spark.read.text(f"{self.path}/states/{names[-1]}").collect()))

    def _commit(self, state: dict) -> None:
        """Write the state under another name, then rename it: it is there whole or not at all."""
        store, draft = self._file_system(f"{self.path}/states/_{uuid.uuid4().hex}")
        out = store.create(draft, True)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        _, final = self._file_system(f"{self.path}/states/{state['number']:010d}.json")
        if store.exists(final) or not store.rename(draft, final):
            raise RuntimeError(f"another writer changed {self.path} at the same time")
        self.state = state
