"""Streaming ingestion across restarts: rows before their files, re-deliveries, late arrivals."""

import os
import tempfile

import pyarrow.parquet as pq

from ledgerspark.operators.standardize import LEDGER_COLUMNS, build_ledger
from ledgerspark.sources.tables import ExportTables
from ledgerspark.streaming import ingest as S


def write_part(folder, name, table, part):
    pq.write_table(table, os.path.join(folder, f"{name}_{part:03d}.parquet"))


def staged_input(data_dir):
    """Yield the stages of arrival of the sf0.001 tables, cut into parts."""
    src = os.path.join(data_dir, "sf0.001")
    files = pq.read_table(f"{src}/export_files.parquet")
    rows = pq.read_table(f"{src}/export_rows.parquet")
    vouchers = pq.read_table(f"{src}/voucher_xml.parquet")
    half_r, half_v, half_f = rows.num_rows // 2, vouchers.num_rows // 2, files.num_rows // 2
    return [
        # rows and vouchers arrive before any file is known
        [("export_rows", rows.slice(0, half_r)), ("voucher_xml", vouchers.slice(0, half_v))],
        # half of the files, the other rows, and a re-delivery of some early rows
        [("export_files", files.slice(0, half_f)), ("export_rows", rows.slice(half_r)),
         ("export_rows", rows.slice(0, 50))],
        # the remaining files and vouchers arrive late
        [("export_files", files.slice(half_f)), ("voucher_xml", vouchers.slice(half_v))],
    ]


def run_once(spark, folder, out):
    stream = S.envelopes(S.table_stream(spark, folder, "export_files", S.FILES_SCHEMA),
                         S.table_stream(spark, folder, "export_rows", S.ROWS_SCHEMA),
                         S.table_stream(spark, folder, "voucher_xml", S.VOUCHERS_SCHEMA))
    S.start(stream, out, f"{out}/_checkpoint", S.ledger_work(out)).awaitTermination()


def test_ingest_survives_restarts(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="ingested-")
    part = 0
    for stage in staged_input(data_dir):
        for name, table in stage:
            part += 1
            write_part(folder, name, table, part)
        run_once(spark, folder, out)      # a fresh run on the same checkpoint: a restart
    run_once(spark, folder, out)          # a restart with nothing new adds nothing
    got = S.ingested_ledger(spark, out)
    want = build_ledger(ExportTables(spark, os.path.join(data_dir, "sf0.001"))).lines.select(*LEDGER_COLUMNS)
    key = [tuple("" if v is None else str(v) for v in r) for r in got.collect()]
    expected = [tuple("" if v is None else str(v) for v in r) for r in want.collect()]
    assert len(key) == len(expected)
    assert sorted(key) == sorted(expected)


def test_staging_survives_restarts(spark, data_dir):
    from ledgerspark.sources import voucher_xml as V
    from ledgerspark.operators.standardize import xml_raw_lines

    folder = tempfile.mkdtemp(prefix="xml-arrivals-")
    out = tempfile.mkdtemp(prefix="staged-")
    src = os.path.join(data_dir, "sf0.001")
    files = pq.read_table(f"{src}/export_files.parquet")
    vouchers = pq.read_table(f"{src}/voucher_xml.parquet")
    half = vouchers.num_rows // 2
    stages = [[("voucher_xml", vouchers.slice(0, half))],                       # vouchers before their files
              [("export_files", files), ("voucher_xml", vouchers.slice(0, 10))],  # files, and a re-delivery
              [("voucher_xml", vouchers.slice(half))]]                           # the rest, late
    for part, stage in enumerate(stages, start=1):
        for name, table in stage:
            write_part(folder, name, table, part)
        stream = S.envelopes(S.table_stream(spark, folder, "export_files", S.FILES_SCHEMA), None,
                             S.table_stream(spark, folder, "voucher_xml", S.VOUCHERS_SCHEMA))
        S.start(stream, out, f"{out}/_checkpoint", S.staging_work(out)).awaitTermination()
    got = sorted(tuple("" if v is None else str(v) for v in r) for r in S.staged_lines(spark, out).collect())
    t = ExportTables(spark, src)
    want_df, _ = xml_raw_lines(t.files, t.vouchers)
    want = sorted(tuple("" if v is None else str(v) for v in r) for r in want_df.select(*V.RAW_LINE_COLUMNS).collect())
    assert got == want


def test_folders_of_staged_lines_do_not_grow_with_the_files(spark, tmp_path):
    files, out = 3 * S.STAGED_FOLDERS, str(tmp_path / "out")
    # Vouchers made up for this test: one for each file, the last of them cut off.
    good = "<VOUCHER><VOUCHERNUMBER>7</VOUCHERNUMBER></VOUCHER>"
    known = spark.range(files).selectExpr("id as file_id", "'a' as batch_id", "concat(id, '.xml') as file_name", "'xml' as file_kind",
                                          "cast(null as array<string>) as header")
    vouchers = spark.range(files).selectExpr("id as vch_id", "id as file_id", "1L as seq", f"if(id = {files - 1}, '<VOUCHER>', '{good}') as fragment")
    for epoch in (0, 0, 1):  # the first one is replayed
        S.staging_work(out)(known, None, vouchers.withColumn("vch_id", vouchers.vch_id + 1000 * epoch), epoch)
    assert S.staged_lines(spark, out).count() == 2 * (files - 1)
    assert sorted(r.vch_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == [files - 1, files + 999]
    assert len(list((tmp_path / "out" / "staged").glob("epoch=*/*"))) <= 2 * S.STAGED_FOLDERS
    assert len(list((tmp_path / "out" / "staged").glob("epoch=*/*/*.parquet"))) <= 2 * S.STAGED_FOLDERS
