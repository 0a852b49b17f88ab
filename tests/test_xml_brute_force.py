"""The voucher parser against a brute-force ElementTree parse of every fragment in the test tables."""

import os
import re
import xml.etree.ElementTree as ET
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from ledgerspark.sources import voucher_xml as V

def ALLOWED(cp):
    return cp in (9, 10, 13) or 0x20 <= cp <= 0xD7FF or 0xE000 <= cp <= 0xFFFD
REF = re.compile(r"&#(x?[0-9A-Fa-f]+);")
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def sanitize(text):
    def ref(m):
        body = m.group(1)
        try:
            cp = int(body[1:], 16) if body.startswith("x") else int(body, 10)
        except ValueError:
            return ""
        return m.group(0) if ALLOWED(cp) else ""
    text = REF.sub(ref, text)
    return "".join(ch for ch in text if ALLOWED(ord(ch)))


def first_text(node, tag):
    child = node.find(tag)
    return (child.text or "").strip(WS) if child is not None else ""


def iso(raw):
    t = raw.strip(WS)
    if not t:
        return ""
    for pat, order in ((r"^(\d{4})(\d{2})(\d{2})$", "ymd"), (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "ymd"),
                       (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "dmy"), (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "dmy")):
        m = re.match(pat, t)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (a, b, c) if order == "ymd" else (c, b, a)
            try:
                return date(y, mo, d).isoformat()
            except ValueError:
                continue
    return t


def split_sign(raw):
    if raw is None:
        return Decimal("0.00"), ""
    t = raw.strip(WS)
    if not PLAIN.match(t):
        return Decimal("0.00"), "Cr"
    try:
        v = Decimal(t)
    except InvalidOperation:
        return Decimal("0.00"), "Cr"
    r = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(r) >= Decimal(10) ** 16:
        r = Decimal("0.00")
    return abs(r), ("Dr" if v < 0 else "Cr")


def brute_lines(fragment):
    clean = sanitize(fragment)
    try:
        root = ET.fromstring(clean)
    except ET.ParseError:
        return None
    head = [first_text(root, t) for t in ("DATE", "VOUCHERTYPENAME", "VOUCHERNUMBER", "PARTYLEDGERNAME",
                                           "NARRATION", "REFERENCE", "PERSISTEDVIEW")]
    entries = [("L", e) for e in root.iter("ALLLEDGERENTRIES.LIST")] + \
              [("I", e) for e in root.iter("ALLINVENTORYENTRIES.LIST")]
    if not entries:
        return [(0, iso(head[0]), *head[1:4], "", "", Decimal("0.00"), "", *head[4:])]
    out = []
    for i, (kind, e) in enumerate(entries):
        amount, mark = split_sign(first_text(e, "AMOUNT"))
        ledger = first_text(e, "LEDGERNAME") if kind == "L" else ""
        item = first_text(e, "STOCKITEMNAME") if kind == "I" else ""
        out.append((i, iso(head[0]), *head[1:4], ledger, item, amount, mark, *head[4:]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parser_matches_element_tree(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "voucher_xml.parquet")
    table = pq.read_table(path).to_pylist()
    want, bad_want = [], set()
    for r in table:
        lines = brute_lines(r["fragment"])
        if lines is None:
            bad_want.add(r["vch_id"])
            continue
        want += [(r["vch_id"], *line) for line in lines]
    vouchers = spark.read.parquet(path)
    parsed, bad = V.parse(vouchers)
    cols = ["vch_id", "entry_no", "date", "voucher_type", "voucher_no", "party", "ledger", "stock_item",
            "amount", "dr_cr", "narration", "reference", "view"]
    got = [tuple(r) for r in V.raw_lines(parsed).select(*cols).collect()]
    assert {r.vch_id for r in bad.collect()} == bad_want
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_previews_and_filters_match(spark, data_dir, folder):
    from test_dates_brute_force import parse

    from ledgerspark.jobs import xml

    path = os.path.join(data_dir, folder)
    files = {r["file_id"]: r["file_name"] for r in pq.read_table(f"{path}/export_files.parquet").to_pylist()}
    accepted = {f for f, n in files.items() if "." in n and n.rsplit(".", 1)[1].lower() == "xml"}
    lines = []
    for r in pq.read_table(f"{path}/voucher_xml.parquet").to_pylist():
        if r["file_id"] in accepted:
            for line in brute_lines(r["fragment"]) or []:
                lines.append((r["file_id"], r["seq"], r["vch_id"], *line))
    # preview: first 100 lines per file by (seq, entry_no), with the file's total
    want = {}
    for f in accepted:
        mine = sorted((x for x in lines if x[0] == f), key=lambda x: (x[1], x[3]))
        for i, x in enumerate(mine[:100], start=1):
            want[(f, i)] = (len(mine), x[4], x[6], x[8], x[9], x[10], x[11])
    got = {(r.file_id, r.position): (r.total_rows, r.date, r.voucher_no, r.ledger, r.stock_item, r.amount, r.dr_cr)
           for r in xml.preview_raw(spark, path).collect()}
    assert got == want
    # fixed-parameter filters
    lo, hi = parse("2024-07-01", False), parse("2024-09-30", False)
    want_dates = sorted((x[2], x[3]) for x in lines if (d := parse(x[4], False)) is not None and lo <= d <= hi)
    got_dates = sorted((r.vch_id, r.entry_no) for r in xml.filter_raw_date_range(spark, path).collect())
    assert got_dates == want_dates
    want_types = sorted((x[2], x[3]) for x in lines if x[5].lower() == "sales")
    assert sorted((r.vch_id, r.entry_no) for r in xml.filter_voucher_type_exact(spark, path).collect()) == want_types
    # upload statuses
    status = {r.file_id: (r.status, r.total_rows, r.preview_rows) for r in xml.upload_xml_preview(spark, path).collect()}
    for f, name in files.items():
        if name.lower().endswith(".xml"):
            n = sum(1 for x in lines if x[0] == f)
            assert status[f] == ("staged", n, min(100, n))
        else:
            assert status[f] == ("only XML is supported", None, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filter_requests_match(spark, data_dir, folder):
    import tempfile

    from test_dates_brute_force import parse

    from ledgerspark.jobs import xml

    path = os.path.join(data_dir, folder)
    files = {r["file_id"]: r["file_name"] for r in pq.read_table(f"{path}/export_files.parquet").to_pylist()}
    accepted = {f for f, n in files.items() if "." in n and n.rsplit(".", 1)[1].lower() == "xml"}
    lines = []
    for r in pq.read_table(f"{path}/voucher_xml.parquet").to_pylist():
        if r["file_id"] in accepted:
            lines += [(r["file_id"], *line) for line in brute_lines(r["fragment"]) or []]
    want = {}
    for q in pq.read_table(f"{path}/xml_requests.parquet").to_pylist():
        given = [b for b in (q["from_date"], q["to_date"]) if b not in (None, "")]
        if q["file_id"] not in accepted:
            want[q["request_id"]] = ("not found", None)
            continue
        if any(parse(b, False) is None for b in given):
            want[q["request_id"]] = ("invalid bound", None)
            continue
        lo = parse(q["from_date"], False) if q["from_date"] else None
        hi = parse(q["to_date"], False) if q["to_date"] else None
        vt = q["voucher_type"]
        n = 0
        for x in (x for x in lines if x[0] == q["file_id"]):
            d = parse(x[2], False)
            if (lo or hi) and (d is None or (lo and d < lo) or (hi and d > hi)):
                continue
            if vt not in (None, "") and vt.lower() != "all" and x[3].lower() != vt.lower():
                continue
            n += 1
        want[q["request_id"]] = ("ok", n)
    out = tempfile.mkdtemp(prefix="exports-")
    got = {r.request_id: (r.status, r.rows_after_filter) for r in xml.export_filtered_lines(spark, path, out).collect()}
    assert got == want
