"""The lines of one very large file, and of very many files, are spread over the tasks."""

from pyspark.sql import functions as F
from ledgerspark.operators.conform import conform_ledger, conform_register_tabular, register_amount_texts
from ledgerspark.operators.ordering import with_position
from ledgerspark.operators.reviews import latest_review_labels
from ledgerspark.plans.register_pack import request_lines


def large_session(spark, partitions="8"):
    """No table is small enough to be sent to every task, and plans run as they are made."""
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    own.conf.set("spark.sql.adaptive.enabled", "false")
    own.conf.set("spark.sql.shuffle.partitions", partitions)
    return own


def tasks(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_rows_of_one_file_are_laid_out_by_many_tasks(spark):
    own = large_session(spark)
    files = own.createDataFrame([(1, "b", "a.csv", ["Date", "Amount"])], "file_id long, batch_id string, file_name string, header array<string>")
    rows = own.range(200_000).select(F.col("id").alias("row_id"), F.lit(1).cast("long").alias("file_id"), F.col("id").alias("row_no"),
                                     F.array(F.lit("01/04/2024"), F.col("id").cast("string")).alias("cells"))
    again = rows.union(rows.where("row_id % 1000 = 0"))  # some rows are delivered twice
    for laid_out, amount in ((conform_ledger(files, again), "amount_text"), (conform_register_tabular(files, again), "amount")):
        assert tasks(laid_out) > 1
        assert laid_out.agg(F.count(F.lit(1)), F.sum(F.col(amount).cast("long"))).first()[:] == (200_000, 199_999 * 100_000)


def test_more_lines_are_sorted_by_more_tasks(spark):
    own = large_session(spark, "2")
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")  # the places of the tasks are sent to all
    placed = with_position(own.range(2_000_000), [F.col("id").desc()])
    assert placed.where("position = 2000000 - id").count() == 2_000_000
    assert tasks(placed) > 2


def test_more_reviewed_lines_are_joined_by_more_tasks(spark):
    own = large_session(spark, "2")
    lines = own.range(2_000_000).select(F.col("id").alias("row_id"), F.lit(1).cast("long").alias("file_id"), F.col("id").alias("row_no"), F.lit(0).alias("entry_no"))
    verdicts = own.range(0, 2_000_000, 1000).select(F.col("id").alias("review_id"), F.col("id").alias("row_id"), F.lit("cleared").alias("verdict"),
                                                    F.lit("2025-05-01").cast("timestamp").alias("reviewed_at"))
    labels = latest_review_labels(lines, verdicts)
    assert labels.where("row_id = row_no and n_reviews = 1").count() == 2000 and tasks(labels) == 4


def adaptive_session(spark):
    """Plans are adapted to the size of the data, which compress well here; no table is sent to every task."""
    own = large_session(spark)
    own.conf.set("spark.sql.adaptive.enabled", "true")
    return own


def test_rows_that_compress_well_are_sorted_by_many_tasks(spark):
    own = adaptive_session(spark)
    placed = with_position(own.range(300_000).withColumn("text", F.lit("the same")), [F.col("id").desc()])
    assert placed.select("_metadata.file_name").distinct().count() == 8
    assert placed.where("position = 300000 - id").count() == 300_000


def test_amounts_that_compress_well_are_laid_out_by_many_tasks(spark):
    own = adaptive_session(spark)
    files = own.createDataFrame([(1, "a.csv", ["Date", "Amount"])], "file_id long, file_name string, header array<string>")
    rows = own.range(200_000).select(F.expr("1 + id div 1000000").alias("file_id"), F.col("id").alias("row_no"), F.array(F.lit("01/04/2024"), F.lit("7")).alias("cells"))
    amounts = register_amount_texts(files, rows)
    assert amounts.where("amount = '7'").count() == 200_000 and tasks(amounts) > 3


def many_lines(own, n):
    text = {c: F.lit(None).cast("string") for c in ("voucher_type", "party", "narration", "source_file")}
    return own.range(n).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("row_no"), F.lit(0).alias("entry_no"), F.expr("date_from_unix_date(int(id div 1000000))").alias("date"),
                               (F.col("id") % (n - 10)).cast("string").alias("voucher_no"), F.expr("string(id div 1000000)").alias("ledger"),
                               F.expr("cast(10000 + id div 1000000 as decimal(18,2))").alias("amount"),
                               *[v.alias(c) for c, v in text.items()])
