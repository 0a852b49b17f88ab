import pytest

from ledgerspark.plans import xml_upload as X

LINES = "file_id long, seq long, vch_id long, entry_no int, date string, voucher_type string"


def test_request_statuses_and_filters(spark):
    # Staged lines and requests made up for the test.
    lines = spark.createDataFrame([
        (1, 1, 11, 0, "2024-07-01", "Sales"), (1, 2, 12, 0, "2024-09-30", " Sales"),
        (1, 3, 13, 0, "", "Sales"), (1, 4, 14, 0, "soon", "sales"), (1, 5, 15, 0, "2024-10-01", "SALES"),
    ], LINES)
    staged = spark.createDataFrame([(1,), (2,)], "file_id long")
    req = spark.createDataFrame([
        (100, 1, "2024-07-01", "2024-09-30", "SALES"), (101, 1, None, None, "all"),
        (102, 1, "31/31/2024", None, None), (103, 3, None, None, None), (104, 2, "", " ", None),
        (105, 1, None, None, " Sales"),
    ], "request_id long, file_id long, from_date string, to_date string, voucher_type string")
    status = X.request_status(req, staged)
    counts = {r.request_id: r.cnt for r in X.filtered_request_lines(status, lines)
              .groupBy("request_id").count().withColumnRenamed("count", "cnt").collect()}
    st = {r.request_id: r.status for r in status.collect()}
    assert st == {100: "ok", 101: "ok", 102: "invalid bound", 103: "not found", 104: "invalid bound", 105: "ok"}
    assert counts == {100: 1, 101: 5, 105: 1}


def test_fixed_bounds(spark):
    lines = spark.createDataFrame([(1, 1, 11, 0, "2024-07-01", "Sales"), (1, 2, 12, 0, "", "Sales")], LINES)
    assert X.filter_raw_date_range(lines, None, "").count() == 2
    assert X.filter_raw_date_range(lines, "07/01/2024", None).count() == 1
    with pytest.raises(ValueError):
        X.filter_raw_date_range(lines, "tomorrow", None)
    assert X.filter_voucher_type_exact(lines, "ALL").count() == 2
    assert X.filter_voucher_type_exact(lines, "sales").count() == 2
    assert X.filter_voucher_type_exact(lines, " sales").count() == 0


def test_export_as_csv(spark, data_dir):
    import glob
    import os
    import tempfile

    from ledgerspark.jobs import xml

    out = tempfile.mkdtemp(prefix="exports-")
    status = xml.export_filtered_lines(spark, os.path.join(data_dir, "sf0.001"), out, fmt="csv").collect()
    ok = [r for r in status if r.status == "ok" and r.rows_after_filter]
    assert ok
    r = ok[0]
    written = spark.read.option("header", "true").csv(f"{out}/request_id={r.request_id}")
    assert written.count() == r.rows_after_filter
    assert glob.glob(f"{out}/request_id={r.request_id}/*.csv")


def test_staging_replaces_a_batch_and_refuses_unknown_ones(spark):
    import tempfile

    from pyspark.sql import functions as F

    path = tempfile.mkdtemp(prefix="staged-") + "/lines"
    cols = "file_id long, seq long, vch_id long, entry_no int, date string, voucher_type string"
    first = spark.createDataFrame([(1, 1, 11, 0, "", "Sales"), (1, 2, 12, 0, "", "Sales"),
                                   (2, 1, 21, 0, "", "Journal")], cols)
    files = spark.createDataFrame([(1,), (2,), (3,)], "file_id long")
    counts = {r.file_id: r.line_count for r in X.stage_lines(first, files, path).collect()}
    assert counts == {1: 2, 2: 1, 3: 0}
    again = spark.createDataFrame([(1, 1, 11, 0, "", "Sales")], cols)
    X.stage_lines(again, spark.createDataFrame([(1,)], "file_id long"), path)
    assert X.read_staged(spark, path, 1).count() == 1      # replaced, not added to
    assert X.read_staged(spark, path, 2).count() == 1      # other batches untouched
    with pytest.raises(KeyError):
        X.read_staged(spark, path, 99)
