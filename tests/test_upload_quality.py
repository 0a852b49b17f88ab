import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.jobs import ledger, xml
from ledgerspark.operators.upload_quality import misread_lines

TEXT = "file_id long, amount_text string, debit_text string, credit_text string, dr_cr string"


def test_misread_amounts(spark):
    rows = [(1, "1,200.00", None, None, None), (1, "1200", None, None, "Cr"), (1, None, "(5)", None, None), (2, "7", None, None, None), (2, "nil", None, None, None)]
    assert {r["file_id"]: r["misread_lines"] for r in misread_lines(spark.createDataFrame(rows, TEXT)).collect()} == {1: 2, 2: 0}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_counts_add_up_to_the_error_log(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    report = ledger.upload_quality_report(spark, folder).cache()
    log = {r["issue"]: r["count"] for r in ledger.error_log(spark, folder).collect()}
    names = {"missing_date": "Missing/invalid Date", "missing_ledger": "Missing Ledger", "missing_voucher_type": "Missing Voucher Type",
             "zero_amount": "Zero Amount transactions"}
    sums = report.agg(*[F.sum(c).alias(c) for c in (*names, "line_count", "malformed_vouchers")]).first()
    assert {c: sums[c] for c in names} == {c: log.get(issue, 0) for c, issue in names.items()}
    assert sums["line_count"] == ledger.ledger_lines(spark, folder).count()
    assert sums["malformed_vouchers"] == xml.quarantined_vouchers(spark, folder).count()
    files = {r["file_id"]: r for r in ledger.scan_exports(spark, folder).collect()}
    rows = report.collect()
    assert len(rows) == len(files) and all(r["accepted"] == files[r["file_id"]]["accepted"] for r in rows)
    assert all(r["missing_columns"] == "" for r in rows if files[r["file_id"]]["reader"] != "tabular")
    assert all(r["line_count"] == r["misread_lines"] == 0 for r in rows if not r["accepted"])
