import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import LEDGER_SCHEMA
from ledgerspark.operators import reviews

REVIEWS = "review_id long, row_id long, verdict string, reviewer string, reviewed_at timestamp"


def test_latest_verdict(spark):
    t = datetime(2025, 5, 1)
    rv = spark.createDataFrame([
        (1, 10, "cleared", "r1", t), (2, 10, "misposted", "r2", t + timedelta(days=1)),
        (3, 10, None, "r3", t + timedelta(days=2)),                       # open review: counted, not used
        (4, 11, "cleared", "r1", t), (5, 11, "fraudulent", "r2", t),      # same time: larger id wins
        (6, 12, None, "r1", t),                                           # only open reviews: no label
        (7, 99, "cleared", "r1", t),                                      # not a ledger line
    ], REVIEWS)
    lines = spark.createDataFrame(
        [(r, "b", True, 1, r, 0, None, None, "V", None, None, None, Decimal(0), Decimal(0), Decimal(0), "f.csv")
         for r in (10, 11, 12)] +
        [(None, "b", True, 2, 1, 0, None, None, "V", None, None, None, Decimal(0), Decimal(0), Decimal(0), "x.xml")],
        LEDGER_SCHEMA)
    got = {r.row_id: (r.verdict, r.n_reviews) for r in reviews.latest_review_labels(lines, rv).collect()}
    assert got == {10: ("misposted", 3), 11: ("fraudulent", 2)}


def test_risk_model_held_out_accuracy(spark):
    # Made-up lines: suspense postings on weekends are misposted, the rest cleared.
    rng = random.Random(5)
    rows, labels = [], []
    start = date(2024, 4, 1)
    for i in range(1, 1201):
        bad = rng.random() < 0.3
        day = start + timedelta(days=rng.choice([5, 6]) if bad else rng.choice([0, 1, 2, 3, 4]))
        narr = "Suspense adjustment" if bad else "Invoice booked"
        amt = Decimal(rng.randint(100, 100000)).quantize(Decimal("0.01"))
        rows.append((i, "b", True, 1, i, 0, day, "Journal", f"J{i}", "Office Rent", "P", narr, amt, Decimal(0), amt,
                     "f.csv"))
        labels.append((i, "misposted" if bad else "cleared"))
    lines = spark.createDataFrame(rows, LEDGER_SCHEMA)
    lab = spark.createDataFrame(labels, "row_id long, verdict string")
    features = reviews.line_features(lines)
    train, test = lab.where(F.col("row_id") % 4 != 0), lab.where(F.col("row_id") % 4 == 0)
    model = reviews.train_risk_model(features, train)
    scored = reviews.score_lines(model, features).withColumnRenamed("row_no", "row_id").join(test, "row_id")
    acc = scored.select(F.avg((F.col("predicted_verdict") == F.col("verdict")).cast("double"))).first()[0]
    majority = test.select(F.avg((F.col("verdict") == "cleared").cast("double"))).first()[0]
    assert acc > max(0.95, majority)


def test_risk_model_with_few_or_no_verdicts(spark):
    rows = [(i, "b", True, 1, i, 0, None, "Journal", f"J{i}", "Rent", None, None, Decimal(0), Decimal(i), Decimal(0), "f.csv") for i in range(1, 30)]
    features = reviews.line_features(spark.createDataFrame(rows, LEDGER_SCHEMA))
    labels = spark.createDataFrame([(i, "misposted") for i in range(1, 10)], "row_id long, verdict string")
    one = reviews.score_lines(reviews.train_risk_model(features, labels), features).collect()
    assert len(one) == 29 and {r["predicted_verdict"] for r in one} == {"misposted"}
    none = reviews.score_lines(reviews.train_risk_model(features, labels.where("false")), features).collect()
    assert {(r["risk_score"], r["predicted_verdict"]) for r in none} == {(None, None)} and len(none) == 29
