from decimal import Decimal

from ledgerspark.sources import voucher_xml as V

# A made-up export: one voucher with a forbidden reference, entries at two
# depths and an inventory line; one without entries; one cut off.
GOLDEN = [
    (1, 10, 1, '<VOUCHER VCHTYPE="Sales"><DATE>20240401</DATE><VOUCHERTYPENAME>Sales</VOUCHERTYPENAME>'
               '<VOUCHERNUMBER>007</VOUCHERNUMBER><PARTYLEDGERNAME>A &amp; B</PARTYLEDGERNAME>'
               '<NARRATION>&#4; Lot &#65;</NARRATION>'
               '<ALLINVENTORYENTRIES.LIST><STOCKITEMNAME>Bolt</STOCKITEMNAME><AMOUNT>100</AMOUNT>'
               '<ACCOUNTINGALLOCATIONS.LIST><LEDGERNAME>Sales</LEDGERNAME><AMOUNT>-7</AMOUNT>'
               '</ACCOUNTINGALLOCATIONS.LIST></ALLINVENTORYENTRIES.LIST>'
               '<ALLLEDGERENTRIES.LIST><LEDGERNAME>A &amp; B</LEDGERNAME><AMOUNT>-118</AMOUNT></ALLLEDGERENTRIES.LIST>'
               '<GROUP><ALLLEDGERENTRIES.LIST><LEDGERNAME>IGST</LEDGERNAME><AMOUNT>1,800</AMOUNT>'
               '</ALLLEDGERENTRIES.LIST></GROUP><LEDGERENTRIES.LIST><LEDGERNAME>Skip</LEDGERNAME>'
               '</LEDGERENTRIES.LIST></VOUCHER>'),
    (2, 10, 2, '<VOUCHER><DATE>soon</DATE><VOUCHERNUMBER>8</VOUCHERNUMBER></VOUCHER>'),
    (3, 10, 3, '<VOUCHER><DATE>20240402</DATE><VOUCHERNUMBER>9</VOUCHERNUMBER>'),
]


def test_golden_voucher_lines(spark):
    df = spark.createDataFrame(GOLDEN, "vch_id long, file_id long, seq long, fragment string")
    parsed, bad = V.parse(df)
    lines = [r.asDict() for r in V.raw_lines(parsed).orderBy("vch_id", "entry_no").collect()]
    got = [(r["date"], r["voucher_no"], r["ledger"], r["stock_item"], r["amount"], r["dr_cr"]) for r in lines]
    assert got == [
        ("2024-04-01", "007", "A & B", "", Decimal("118.00"), "Dr"),
        ("2024-04-01", "007", "IGST", "", Decimal("0.00"), "Cr"),
        ("2024-04-01", "007", "", "Bolt", Decimal("100.00"), "Cr"),
        ("soon", "8", "", "", Decimal("0.00"), ""),
    ]
    assert {r["party"] for r in lines[:3]} == {"A & B"}
    assert {r["narration"] for r in lines[:3]} == {"Lot A"}
    assert [r.vch_id for r in bad.collect()] == [3]
    entries = V.entries(parsed).orderBy("vch_id", "entry_no").collect()
    assert [(r.vch_id, r.entry_no, r.amount_raw) for r in entries] == [
        (1, 0, "-118"), (1, 1, "1,800"), (1, 2, "100"), (2, 0, None)]


def test_attributes_on_fields(spark):
    # A made-up fragment whose fields carry type attributes, as some exports write them.
    frag = ('<VOUCHER><DATE TYPE="Date">20240401</DATE><NARRATION TYPE="String"> x &amp; y </NARRATION>'
            '<ALLLEDGERENTRIES.LIST><LEDGERNAME TYPE="String">Rent</LEDGERNAME><AMOUNT TYPE="Amount">-10</AMOUNT>'
            '</ALLLEDGERENTRIES.LIST></VOUCHER>')
    df = spark.createDataFrame([(1, 1, 1, frag)], "vch_id long, file_id long, seq long, fragment string")
    parsed, bad = V.parse(df)
    r = V.raw_lines(parsed).first()
    assert (r.date, r.narration, r.ledger, r.amount, r.dr_cr) == ("2024-04-01", "x & y", "Rent", Decimal("10.00"), "Dr")
    assert bad.count() == 0
