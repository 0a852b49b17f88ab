"""Removal of repeated runs of lines, by winnowing over line hashes.

Every window of consecutive lines selects its smallest line hash as its
fingerprint, so two texts that share a window share that fingerprint too. Only
windows whose fingerprint occurs at more than one place can be repeated; their
positions are joined with the first place where the same lines stand, and the
matching windows around a fingerprint together give the whole repeated run.
All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import table

RUN_LINES = 2
LONG_LINE_WORDS = 50
BLANKS = " \t\r\f\v"


def by_blanks(text: Column, make: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """What ``make`` gives with a function that trims a line. Texts without tabs and the like get Spark's much faster trim of spaces."""
    other = reduce(Column.__or__, [F.contains(text, F.lit(blank)) for blank in BLANKS[1:]])
    return F.when(other, make(lambda line: F.trim(line, F.lit(BLANKS)))).otherwise(make(lambda line: F.trim(line)))


def lines_of(text: Column) -> Column:
    """The lines of a text that hold more than white space."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return by_blanks(text, lambda trim: F.filter(lines, lambda line: trim(line) != ""))


def text_key(text: Column) -> Column:
    """Tells apart different texts under one doc_id."""
    return F.xxhash64(text.cast("string"))


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """(doc_id, text_key, line) of every line to remove; see :func:`without_repeated_lines`.

    Lines are compared by two 64-bit hashes, of which the first also serves as fingerprint.
    """
    text = F.col("text").cast("string")
    trimmed = by_blanks(text, lambda trim: F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), trim), lambda line: line != ""))
    split = docs.select("doc_id", text_key(text).alias("text_key"), trimmed.alias("lines"))  # apart, so that Spark splits each text once
    hashed = split.select(
        "doc_id", "text_key", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("lines", lambda x: F.xxhash64(F.lit(1), x)).alias("checks"),
        F.transform("lines", lambda x: F.size(F.split(x, "\\s+")) >= long_line_words).alias("long"))
    size = F.size("hashes")

    def window(start: Column, length: Column | int) -> Column:
        own = F.slice("hashes", start + 1, length)
        least = F.array_min(own)
        return F.struct(start.alias("start"), F.size(own).alias("length"), least.alias("fingerprint"),
                        (start + F.array_position(own, least)).alias("at"), F.xxhash64(own).alias("run"),
                        F.xxhash64(F.slice("checks", start + 1, length)).alias("check"))

    runs = F.transform(F.sequence(F.lit(0), F.greatest(size - run_lines, F.lit(0))), lambda i: window(i, run_lines))
    alone = F.transform(F.filter(F.sequence(F.lit(0), size - 1), lambda i: F.get("long", i) & (size > 1)), lambda i: window(i, 1))
    windows = hashed.select("doc_id", "text_key", F.inline(F.when(size > 0, F.concat(runs, alone))))  # null has no rows
    place = F.struct("doc_id", "text_key", "start")
    chosen = F.struct("doc_id", "text_key", "at")
    shared = windows.groupBy("fingerprint").agg(F.min(chosen).alias("a"), F.max(chosen).alias("b")).where("a != b").select("fingerprint")
    found = windows.join(shared, "fingerprint", "left_semi")
    first = found.groupBy("run", "check", "length").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = found.join(first, ["run", "check", "length"]).where(place > F.col("first"))
    return later.select("doc_id", "text_key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("line")).distinct()


def without_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """``docs`` without lines that an earlier text, or the same one further up, already has.

    A line goes when it lies in a run of ``run_lines`` lines that also stands
    earlier (in a smaller doc_id, or higher up in the same text), or when it
    has ``long_line_words`` words and stands earlier itself. A text with fewer
    lines is one run. Lines are compared without outer blanks, tabs and
    carriage returns; lines of these alone don't count and don't interrupt a run. A text that loses
    nothing stays as it is; one that loses all its lines goes with its row.
    Null and blank texts stay. Column n_chars, if there is one, is updated;
    all others stay. Rows that repeat a doc_id and its text lose the same lines;
    different texts under one doc_id stand one after the other. Rows
    without a doc_id lose nothing, and what they hold counts as standing first.
    """
    removed = repeated_lines(docs, run_lines, long_line_words).groupBy("doc_id", F.col("text_key").alias("_text_key")).agg(
        F.sort_array(F.collect_list("line")).alias("_removed"))
    lines, gone = lines_of(F.col("text").cast("string")), F.col("_removed")

    def between(i: Column) -> Column:  # the lines kept after the i-th removed one, up to the next
        start = F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
        end = F.coalesce(F.get(gone, i), F.size("_lines"))
        return F.slice("_lines", start + 1, F.greatest(end - start, F.lit(0)))

    joined = docs.withColumn("_text_key", text_key(F.col("text"))).join(removed, ["doc_id", "_text_key"], "left").withColumn("_lines", F.when(gone.isNotNull(), lines))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), between))
    text = F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    out = joined.where(gone.isNull() | (F.size("_lines") > F.size(gone))).withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(gone.isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(kind))
    return out.select(docs.columns)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated runs of lines."""
    return without_repeated_lines(table(spark, tables_dir, "documents"))
