"""Physical plans of the reports keep the work distributed and on the JVM."""

import os

import pytest
from ledgerspark.operators.standardize import build_ledger
from ledgerspark.plans import register_pack as P
from ledgerspark.operators import register as R
from ledgerspark.sources.tables import ExportTables
from ledgerspark.sources.voucher_xml import parse, raw_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return build_ledger(ExportTables(spark, os.path.join(data_dir, "sf0.001"))).lines.checkpoint(eager=True)


def test_ledger_build_from_parsed_vouchers_has_no_python(spark, data_dir):
    tables = ExportTables(spark, os.path.join(data_dir, "sf0.001"))
    staged = spark.createDataFrame([], raw_lines(parse(tables.vouchers)[0]).schema)
    plan = executed_plan(build_ledger(tables, staged).lines)
    assert not any(node in plan for node in PYTHON_NODES)


def test_preview_limits_before_the_shuffle(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    register = R.normalize_register(R.register_layout(ExportTables(spark, path)))
    plan = executed_plan(P.preview(spark.read.parquet(f"{path}/report_requests.parquet"), register))
    assert "WindowGroupLimit" in plan and "Partial" in plan
