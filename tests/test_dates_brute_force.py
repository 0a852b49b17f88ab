"""Date parsing against an independent Python reading of the same rules, over the test tables' texts."""

import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.dates import date_day_first, date_month_first

WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")
TIME = re.compile(r"\s+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(\s*[AaPp][Mm])?$")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def make(y, m, d):
    try:
        return date(int(y), int(m), int(d))
    except ValueError:
        return None


def parse(text, day_first):
    if text is None:
        return None
    t = TIME.sub("", text.strip(WS))
    if m := re.fullmatch(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})", t):
        return make(m[1], m[3], m[4])
    if m := re.fullmatch(r"(\d{4})(\d{2})(\d{2})", t):
        return make(m[1], m[2], m[3])
    if m := re.fullmatch(r"(\d{1,2})([-/])(\d{1,2})\2(\d{4})", t):
        a, b = int(m[1]), int(m[3])
        if day_first:
            day, month = (b, a) if b > 12 else (a, b)
        else:
            month, day = (b, a) if a > 12 else (a, b)
        return make(m[4], month, day)
    if m := re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", t):
        if m[2].lower() in MONTHS:
            return make(m[3], MONTHS.index(m[2].lower()) + 1, m[1])
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dates_match_rules(spark, data_dir, folder):
    rows = pq.read_table(os.path.join(data_dir, folder, "export_rows.parquet")).column("cells").to_pylist()
    texts = sorted({c for cells in rows for c in cells if c is not None and re.search(r"\d", c) and len(c) < 40})
    texts += ["01/04/2024", "04/13/2024", "13/04/2024", "1-apr-2024", "31-02-2024", " 2024/4/1 ", None, "", "TBD"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", date_month_first(F.col("t")).alias("mf"), date_day_first(F.col("t")).alias("df")).collect()
    for r in got:
        assert r.mf == parse(r.t, False), r.t
        assert r.df == parse(r.t, True), r.t
