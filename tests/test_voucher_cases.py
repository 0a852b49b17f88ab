"""Voucher fragments that text patterns misread, and staging of files without lines. All are made up."""

import tempfile

import pytest

from ledgerspark.plans import xml_upload
from ledgerspark.sources import voucher_xml as V

ENTRY = "<ALLLEDGERENTRIES.LIST{0}><LEDGERNAME>{1}</LEDGERNAME><AMOUNT>{2}</AMOUNT>{3}</ALLLEDGERENTRIES.LIST>"


def entry(name, amount, inner="", attributes=""):
    return ENTRY.format(attributes, name, amount, inner)


CASES = {
    "empty entry with a space": ("<ALLLEDGERENTRIES.LIST />" + entry("Cash", -5), [("", ""), ("Cash", "-5")]),
    "empty entry without one": ("<ALLLEDGERENTRIES.LIST/>" + entry("Cash", -5), [("", ""), ("Cash", "-5")]),
    "empty entry with attributes": ('<ALLLEDGERENTRIES.LIST a=">" />' + entry("Cash", -5, attributes=' b="1"'), [("", ""), ("Cash", "-5")]),
    "entry within an entry": (entry("Outer", 1, entry("Inner", 2)), [("Outer", "1"), ("Inner", "2")]),
    "comment": ("<!--" + entry("No", 1) + "-->" + entry("Yes", 2), [("Yes", "2")]),
    "character data": (entry("<![CDATA[A & <B>]]>", 3) + "<NARRATION><![CDATA[" + entry("No", 1) + "]]></NARRATION>", [("A & <B>", "3")]),
    "no entries": ("", [("", None)]),
}


def parsed(spark, fragments):
    df = spark.createDataFrame([(i, 1, i, f) for i, f in enumerate(fragments)], "vch_id long, file_id long, seq long, fragment string")
    return V.parse(df)


def test_entries_of_unusual_vouchers(spark):
    good, bad = parsed(spark, [f"<VOUCHER>{body}</VOUCHER>" for body, _ in CASES.values()])
    found = {}
    for r in V.entries(good).orderBy("vch_id", "entry_no").collect():
        found.setdefault(r.vch_id, []).append((r.ledger, r.amount_raw))
    assert dict(zip(CASES, (found[i] for i in range(len(CASES))))) == {k: v for k, (_, v) in CASES.items()}
    assert bad.count() == 0


def test_well_formed_and_malformed_roots(spark):
    good = ["<VOUCHER/>", "<VOUCHER></VOUCHER >", " <VOUCHER a='1'><DATE>abc<B>x</B>def</DATE></VOUCHER>\n"]
    bad = ["<VOUCHER></VOUCHER>x", "<VOUCHER><X></VOUCHER>", "<VOUCHER></VOUCHER><X></VOUCHER>", "<OTHER/>", "", None]
    table, malformed = parsed(spark, good + bad)
    headers = V.headers(table.where("well_formed")).orderBy("vch_id").collect()
    assert [r.vch_id for r in headers] == [0, 1, 2] and headers[2].date_raw == "abc"
    assert malformed.count() == len(bad)


def test_references_above_ffff_stay_and_such_characters_go(spark):
    df = spark.createDataFrame([(1, "a&#x1F4B0;b&#128176;c&#x110000;d\U0001F4B0e&#4;f")], "vch_id long, fragment string")
    assert V.sanitized(df).first().fragment == "a&#x1F4B0;b&#128176;cdef"


def test_staging_again_without_lines_empties_the_batch(spark):
    path = tempfile.mkdtemp(prefix="staged-") + "/lines"
    files = spark.createDataFrame([(1,), (2,)], "file_id long")
    lines = V.raw_lines(parsed(spark, ["<VOUCHER/>", "<VOUCHER/>"])[0])
    assert {tuple(r) for r in xml_upload.stage_lines(lines, files, path).collect()} == {(1, 2), (2, 0)}
    assert xml_upload.read_staged(spark, path, 2).count() == 0
    assert {tuple(r) for r in xml_upload.stage_lines(lines.where("false"), files.where("file_id = 1"), path).collect()} == {(1, 0)}
    assert xml_upload.read_staged(spark, path, 1).count() == 0 == xml_upload.staged_table(spark, path).count()
    with pytest.raises(KeyError):
        xml_upload.read_staged(spark, path, 3)
