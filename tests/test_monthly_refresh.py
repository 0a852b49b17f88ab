"""The monthly job: runs that are repeated, cut short or joined by late files."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerspark.jobs import ledger
from ledgerspark.operators.standardize import LEDGER_COLUMNS
from ledgerspark.plans.batch_table import BatchTable
from ledgerspark.plans.monthly_refresh import refresh, stored_ledger
from ledgerspark.sources.tables import ExportTables


def test_months_add_up_to_the_whole_ledger(spark, data_dir, tmp_path, monkeypatch):
    source, path = os.path.join(data_dir, "sf0.001"), f"{tmp_path}/ledger"
    tables = ExportTables(spark, source)
    months = [r[0] for r in tables.files.select(F.trunc("uploaded_at", "month")).distinct().orderBy(F.trunc("uploaded_at", "month")).collect()]
    late = tables.files.where(F.trunc("uploaded_at", "month") == F.lit(months[0])).first()["file_id"]
    without_late = ExportTables(spark, source, {"export_files": tables.files.where(F.col("file_id") != late)})
    first = refresh(without_late, path, until=months[1]).collect()
    assert {r["run_month"] for r in first} <= set(months[:2])

    commit = BatchTable._commit

    def lost(self, state):  # the third month's lines are written, but the run ends before it counts
        raise OSError("connection lost")

    monkeypatch.setattr(BatchTable, "_commit", lost)
    with pytest.raises(OSError):
        refresh(without_late, path)
    monkeypatch.setattr(BatchTable, "_commit", commit)

    runs = refresh(tables, path).collect()
    assert [r["run_month"] for r in runs] == months and all(isinstance(r["run_month"], date) for r in runs)
    state = stored_ledger(spark, path).state
    assert refresh(tables, path).collect() == runs and stored_ledger(spark, path).state == state
    whole, stored = ledger.ledger_lines(spark, source).select(*LEDGER_COLUMNS), stored_ledger(spark, path).lines()
    assert stored.count() == whole.count() == runs[-1]["total_lines"] and stored.exceptAll(whole).isEmpty()
    assert runs[-1]["total_amount"] == whole.agg(F.sum("amount")).first()[0]
    assert sum(r["new_files"] for r in runs) == tables.files.count()
