"""Request previews and register-pack sheet counts against a Python brute force on the test tables."""

import os

import pyarrow.parquet as pq
import pytest

from test_dates_brute_force import WS, parse
from ledgerspark.operators import register as R
from ledgerspark.plans import register_pack as P
from ledgerspark.sources.tables import ExportTables

SHEETS = {"purchase_register": "Purchase Register", "sales_register": "Sales Register",
          "journal_register": "Journal Register", "ledger_summary": "Ledger Summary", "gst_summary": "GST Summary"}
ALL = ["Master Data", "Purchase Register", "Sales Register", "Journal Register", "Ledger Summary", "GST Summary"]


def kept(line, req):
    lo, hi = parse(req["from_date"], False), parse(req["to_date"], False)
    if lo is not None and (line["date"] is None or line["date"] < lo):
        return False
    if hi is not None and (line["date"] is None or line["date"] > hi):
        return False
    pieces = [p.strip(WS).lower() for p in (req["voucher_types"] or "").split(",")]
    pieces = [p for p in pieces if p]
    return not pieces or any(p in line["voucher_type"].lower() for p in pieces)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_previews_and_pack(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    register = R.normalize_register(R.register_layout(ExportTables(spark, path))).checkpoint(eager=True)
    requests = spark.read.parquet(f"{path}/report_requests.parquet")
    lines = [r.asDict() for r in register.collect()]
    by_file = {}
    for line in lines:
        by_file.setdefault(line["file_id"], []).append(line)
    want_preview, want_pack = {}, {}
    for req in pq.read_table(f"{path}/report_requests.parquet").to_pylist():
        rows = sorted((x for x in by_file.get(req["file_id"], []) if kept(x, req)),
                      key=lambda x: (x["row_no"], x["entry_no"]))
        rid = req["request_id"]
        for i, x in enumerate(rows[:100], start=1):
            want_preview[(rid, i)] = (len(rows), x["voucher_no"], x["ledger"], x["amount"])
        if not rows:
            want_pack[(rid, 0)] = (None, 0, "no data found after applying filters")
            continue
        counts = {"Master Data": len(rows),
                  "Purchase Register": sum("purchase" in x["voucher_type"].lower() for x in rows),
                  "Sales Register": sum("sale" in x["voucher_type"].lower() for x in rows),
                  "Journal Register": sum("journal" in x["voucher_type"].lower() for x in rows),
                  "Ledger Summary": len({x["ledger"] for x in rows}), "GST Summary": 5}
        key = (req["report_type"] if req["report_type"] is not None else "all").strip(WS).lower()
        chosen = [SHEETS[key]] if key in SHEETS else ALL
        for i, sheet in enumerate(chosen, start=1):
            want_pack[(rid, i)] = (sheet, counts[sheet], "ok")
    got_preview = {(r.request_id, r.position): (r.total_rows, r.voucher_no, r.ledger, r.amount)
                   for r in P.preview(requests, register).collect()}
    assert got_preview == want_preview
    got_pack = {(r.request_id, r.position): (r.sheet, r.row_count, r.status)
                for r in P.manifest(requests, P.request_lines(requests, register)).collect()}
    assert got_pack == want_pack
