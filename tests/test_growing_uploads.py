"""Uploads that are added to the tables: only their files are read again, and the result is that of a full build."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerspark.jobs import ledger, register, xml

TABLES = ("export_files", "export_rows", "voucher_xml")


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).isEmpty()


@pytest.fixture
def uploads(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in TABLES}
    ids = [r[0] for r in tables["export_files"].where("file_kind <> 'other'").orderBy("file_id").select("file_id").collect()]
    xml_ids = [r[0] for r in tables["export_files"].where("file_kind = 'xml'").select("file_id").collect()]
    return tables, ids, xml_ids


def test_only_new_and_changed_files_are_read_again(spark, uploads, tmp_path, monkeypatch):
    tables, ids, xml_ids = uploads
    grown, fresh = f"{tmp_path}/grown", f"{tmp_path}/fresh"
    late = sorted({*ids[-3:], xml_ids[-1]})  # three files and one of XML come in a second upload
    split = next(i for i in ids if i not in late and i not in xml_ids)  # some rows of this one come late
    renamed = next(i for i in ids if i not in late and i != split and i not in xml_ids)
    first = {name: df.where(~F.col("file_id").isin(late)) for name, df in tables.items()}
    second = {name: df.where(F.col("file_id").isin(late)) for name, df in tables.items()}
    odd_rows = (F.col("file_id") == split) & (F.col("row_no") % 2 == 1)
    second["export_rows"] = second["export_rows"].union(first["export_rows"].where(odd_rows))
    first["export_rows"] = first["export_rows"].where(~odd_rows)
    for name, df in first.items():
        df.coalesce(1).write.parquet(f"{grown}/{name}.parquet")

    built = []
    whole = ledger.build_ledger

    def seen(tables, xml_lines):
        built.append({r[0] for r in tables.files.select("file_id").collect()})
        return whole(tables, xml_lines)

    monkeypatch.setattr(ledger, "build_ledger", seen)
    before = ledger.ledger_lines(spark, grown).count()
    assert ledger.ledger_lines(spark, grown).count() == before > 0 and len(built) == 1  # nothing new, nothing built
    register.register_table(spark, grown)

    for name in ("export_rows", "voucher_xml"):
        second[name].coalesce(1).write.mode("append").parquet(f"{grown}/{name}.parquet")
    named = F.when(F.col("file_id") == renamed, F.lit("renamed.csv")).otherwise(F.col("file_name")).alias("file_name")
    files = tables["export_files"].select(*[named if c == "file_name" else c for c in tables["export_files"].columns])
    shutil.rmtree(f"{grown}/export_files.parquet")  # made by this test; the service writes its small list of files anew
    files.coalesce(1).write.parquet(f"{grown}/export_files.parquet")
    shutil.copytree(grown, fresh)

    refused = {r[0] for r in tables["export_files"].where("file_kind = 'other'").select("file_id").collect()}
    for table in (ledger.ledger_lines, register.register_table, xml.staged_lines, xml.quarantined_vouchers, xml.stage_voucher_lines):
        assert same(table(spark, grown), table(spark, fresh)), table.__name__
    assert built[1] - refused == {*late, split, renamed}
    assert ledger.ledger_lines(spark, grown).where(F.col("source_file") == "renamed.csv").count() > 0


def test_files_that_are_gone_or_rewritten(spark, uploads, tmp_path):
    tables, ids, _ = uploads
    folder, kept = f"{tmp_path}/tables", ids[:6]
    for name, df in tables.items():
        df.where(F.col("file_id").isin(kept)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert {r[0] for r in ledger.ledger_lines(spark, folder).select("file_id").distinct().collect()} <= set(kept)
    tables["export_files"].where(F.col("file_id").isin(kept[1:])).coalesce(1).write.mode("overwrite").parquet(f"{folder}/export_files.parquet")
    lines = ledger.ledger_lines(spark, folder)
    assert lines.where(F.col("file_id") == kept[0]).isEmpty() and not lines.isEmpty()
    tables["export_rows"].where(F.col("file_id").isin(kept[:3])).coalesce(1).write.mode("overwrite").parquet(f"{folder}/export_rows.parquet")
    assert {r[0] for r in ledger.ledger_lines(spark, folder).where("row_id is not null").select("file_id").distinct().collect()} <= set(kept[1:3])
