"""Every job on uploads without any XML file, and without any tabular file."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerspark.jobs import ledger, register, streams, xml

JOBS = [job for module in (ledger, register, xml, streams) for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]]


@pytest.fixture(scope="module", params=["tabular", "xml"])
def folder(request, spark, data_dir, tmp_path_factory):
    """Up to three files of one kind with all their lines, and the requests made on any file."""
    kind, out = request.param, str(tmp_path_factory.mktemp(request.param))
    read = {n: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{n}.parquet"))
            for n in ("export_files", "export_rows", "voucher_xml", "xml_requests", "report_requests", "line_reviews")}
    files = read["export_files"].where(f"file_kind = '{kind}'").orderBy("size_bytes").limit(3)
    for name, df in read.items():
        if name == "export_files":
            df = files
        elif name in ("export_rows", "voucher_xml"):
            df = df.join(files.select("file_id"), "file_id", "left_semi")
        df.select(read[name].columns).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return kind, out


def test_every_job_runs(spark, folder):
    kind, tables = folder

    def failure(job):
        try:
            found = job(spark, tables)
            if hasattr(found, "collect"):
                found.collect()
        except Exception as error:  # all failures are shown together
            return f"{job.__name__}: {str(error)[:300]}"

    ledger.ledger_lines(spark, tables)
    with ThreadPoolExecutor(8) as pool:
        failed = [f for f in pool.map(failure, JOBS) if f]
    assert not failed and len(JOBS) > 70
    assert not ledger.ledger_lines(spark, tables).isEmpty()
    assert xml.stage_voucher_lines(spark, tables).isEmpty() == (kind != "xml")
