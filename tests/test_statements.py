"""Spark jobs against the SQL statements shipped beside them, run with DuckDB."""

import os
from decimal import Decimal

import duckdb
import pytest

from ledgerspark.jobs import ledger, register, xml
from ledgerspark.jobs.oracle import statements

TABLES = ("export_files", "export_rows", "voucher_xml", "xml_requests", "report_requests", "line_reviews")


def job(name):
    for module in (ledger, register, xml):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.0001"))))
    if v is None:
        return ("n", "")
    return (type(v).__name__, str(v))


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_statement(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    got = sorted(tuple(norm(v) for v in r) for r in job(name)(spark, path).collect())
    want = sorted(tuple(norm(v) for v in r) for r in duck_rows(path, statements()[name]))
    assert len(got) == len(want)
    assert got == want
