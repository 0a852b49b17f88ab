from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.dates import date_day_first, date_month_first, voucher_date_iso
from ledgerspark.functions.numbers import accounting_amount, plain_amount
from ledgerspark.functions.text import contains_any, null_if_missing, strip_ws
from ledgerspark.functions.xml import sanitize_xml


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_plain_and_accounting_amounts(spark):
    texts = ["1,23,456.50", "(50)", "(-5)", "1e3", "100 Dr", "", None, " 12.345 ", "1.005", "-0.5",
             "NA", "₹ 500.00", "nil", "inf", "1_000", "1e25", ".5"]
    plain = one_column(spark, texts, plain_amount)
    acct = one_column(spark, texts, accounting_amount)
    D = Decimal
    assert plain == [D("0"), D("0"), D("0"), D("1000"), D("0"), D("0"), D("0"), D("12.35"), D("1.01"),
                     D("-0.50"), D("0"), D("0"), D("0"), D("0"), D("0"), D("0"), D("0.50")]
    assert acct == [D("123456.50"), D("-50"), D("5"), D("1000"), D("0"), D("0"), D("0"), D("12.35"),
                    D("1.01"), D("-0.50"), D("0"), D("0"), D("0"), D("0"), D("0"), D("0"), D("0.50")]


def test_quantity_scale(spark):
    assert one_column(spark, ["2.00005", "(1,000.1)"], lambda c: accounting_amount(c, 4)) == [
        Decimal("2.0001"), Decimal("-1000.1000")]


@pytest.mark.parametrize("text, month_first, day_first", [
    ("20240401", date(2024, 4, 1), date(2024, 4, 1)),
    ("2024-04-01", date(2024, 4, 1), date(2024, 4, 1)),
    ("2024/4/1", date(2024, 4, 1), date(2024, 4, 1)),
    ("01/04/2024", date(2024, 1, 4), date(2024, 4, 1)),
    ("29/06/2024", date(2024, 6, 29), date(2024, 6, 29)),
    ("04/13/2024", date(2024, 4, 13), date(2024, 4, 13)),
    ("1-Apr-2024", date(2024, 4, 1), date(2024, 4, 1)),
    ("1-APR-2024", date(2024, 4, 1), date(2024, 4, 1)),
    ("01-01-2025 00:00:00", date(2025, 1, 1), date(2025, 1, 1)),
    ("31-02-2024", None, None),
    ("13/13/2024", None, None),
    ("TBD", None, None),
    ("   ", None, None),
    (None, None, None),
])
def test_dates(spark, text, month_first, day_first):
    assert one_column(spark, [text], date_month_first) == [month_first]
    assert one_column(spark, [text], date_day_first) == [day_first]


def test_voucher_dates(spark):
    texts = ["20240401", "2024-04-01", "01/04/2024", "1-4-2024", "1-Apr-2024", "31-02-2024", "", "soon",
             "2024/04/01", "20240431", None]
    assert one_column(spark, texts, voucher_date_iso) == [
        "2024-04-01", "2024-04-01", "2024-04-01", "2024-04-01", "1-Apr-2024", "31-02-2024", "", "soon",
        "2024/04/01", "20240431", ""]


def test_text_helpers(spark):
    assert one_column(spark, ["\t a b  ", None, "x"], strip_ws) == ["a b", None, "x"]
    assert one_column(spark, ["Current Account", "Latest", None, ""],
                      lambda c: contains_any(c, ["rent", "test"])) == [True, True, False, False]
    assert one_column(spark, ["", "NA", "N/A", "na", " NA", "x", None], null_if_missing) == [
        None, None, None, "na", " NA", "x", None]


def test_sanitize_xml(spark):
    # Made-up fragments with forbidden references and control characters.
    texts = ["<A>&#4; Lot &#65;</A>", "<A>&#x1F;x&#x1f600;&#1F;&#xD7FF;&#9;</A>", "<A>a\u0007b\U0001F600c</A>",
             "<A>plain &amp; text</A>", "&#&#1;2; &#2;", "&#1;&#1;", "", None]
    assert one_column(spark, texts, sanitize_xml) == [
        "<A> Lot &#65;</A>", "<A>x&#x1f600;&#xD7FF;&#9;</A>", "<A>abc</A>", "<A>plain &amp; text</A>", "&#2; ", "", "", None]
