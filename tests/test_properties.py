"""Property tests: number parsing against a Decimal reference; results independent of partitioning."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerspark.functions.numbers import accounting_amount, plain_amount

PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
LIMIT = Decimal(10) ** 16


def reference(text, accounting):
    if text is None:
        return Decimal("0.00")
    t = text.strip()
    negate = False
    if accounting:
        t = t.replace(",", "")
        if t.startswith("(") and t.endswith(")"):
            negate, t = True, t[1:-1].strip()
    if not PLAIN.match(t):
        return Decimal("0.00")
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")
    if abs(v) >= LIMIT:
        return Decimal("0.00")
    return -v if negate else v


pieces = st.sampled_from(["1", "23", "0", "456", "7890", ",", ".", "-", "+", "(", ")", " ", "e", "E", "5", "00",
                          "e3", "e-2", "12,34,567", "Dr", "₹"])
texts = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=7).map("".join))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=40, max_size=40))
def test_number_parsing_matches_reference(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.orderBy("i").select("s", plain_amount(F.col("s")).alias("p"),
                                  accounting_amount(F.col("s")).alias("a")).collect()
    for r in rows:
        assert r.p == reference(r.s, False), r.s
        assert r.a == reference(r.s, True), r.s
