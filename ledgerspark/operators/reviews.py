"""Auditor reviews of ledger lines: latest verdict per line, and a learned risk score.

The latest verdict is one grouped aggregation over the reviews (the maximum of
(reviewed_at, review_id, verdict) among reviews with a verdict), joined to the
tabular ledger lines by row_id. The risk model is a multinomial logistic
regression (Spark ML) over features of each line that the audit rules use;
it is trained on reviewed lines and scores every line.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.blocks import join_frequent
from ledgerspark.operators import audit
from ledgerspark.session import ensure_checkpoint_dir

VERDICTS = ("cleared", "misposted", "fraudulent")
# Quantiles of the absolute amounts at which a line's risk may step up.
AMOUNT_STEPS = (0.5, 0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.98)


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Per reviewed row_id: the verdict of its latest review with a verdict, and all review count."""
    latest = F.max(F.when(F.col("verdict").isNotNull(),
                          F.struct("reviewed_at", "review_id", "verdict")))
    return reviews.groupBy("row_id").agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_reviews")).select(
        "row_id", F.col("_latest.verdict").alias("verdict"), F.col("n_reviews").cast("long"))


def latest_review_labels(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Tabular ledger lines (entry_no 0) with a reviewed verdict: row_id, file_id, row_no, verdict, n_reviews."""
    tab = lines.where(F.col("row_id").isNotNull() & (F.col("entry_no") == 0)).select("row_id", "file_id", "row_no")
    v = latest_verdicts(reviews).where(F.col("verdict").isNotNull())
    return join_frequent(tab, v, ["row_id"], ["file_id", "row_no"]).select("row_id", "file_id", "row_no", "verdict", "n_reviews")


def line_features(lines: DataFrame) -> DataFrame:
    """Numeric and categorical features of each line for the risk model.

    ``lines`` is the ledger or the register table. A zero amount is taken from
    debit minus credit, and the audit flags are judged on these amounts.
    """
    amount = F.when(F.col("amount") != 0, F.col("amount")).otherwise(F.col("debit") - F.col("credit"))
    lines = lines.withColumn("amount", F.coalesce(amount, F.lit(0)).cast("decimal(18,2)"))
    a = F.abs(F.col("amount"))
    steps = lines.select(F.percentile_approx(a, list(AMOUNT_STEPS), 10_000)).first()[0] or [None] * len(AMOUNT_STEPS)
    f = audit.flagged_lines(lines)

    def blank(c: str):
        return (F.coalesce(F.col(c), F.lit("")) == "").cast("double")

    return f.select(
        "row_id", "file_id", "row_no", "entry_no",
        F.log1p(a.cast("double")).alias("log_amount"),
        (F.col("amount") < 0).cast("double").alias("is_credit"),
        (F.col("amount") == 0).cast("double").alias("is_zero"),
        F.col("flag").contains("High amount").cast("double").alias("f_high"),
        F.col("flag").contains("Suspicious narration").cast("double").alias("f_narration"),
        F.col("flag").contains("Weekend transaction").cast("double").alias("f_weekend"),
        F.col("flag").contains("Round amount").cast("double").alias("f_round"),
        F.col("flag").contains("Potential duplicate").cast("double").alias("f_duplicate"),
        F.coalesce((F.col("duplicate_count") == 2).cast("double"), F.lit(0.0)).alias("is_pair"),
        F.col("date").isNull().cast("double").alias("no_date"),
        blank("ledger").alias("no_ledger"),
        blank("voucher_type").alias("no_type"),
        *[F.coalesce((a > F.lit(s)).cast("double"), F.lit(0.0)).alias(f"above_{i}") for i, s in enumerate(steps)],
        F.coalesce(F.lower(F.col("voucher_type")), F.lit("")).alias("type_text"),
        F.coalesce(F.lower(F.col("ledger")), F.lit("")).alias("ledger_text"),
    )


NUMERIC = ("log_amount", "is_credit", "is_zero", "f_high", "f_narration", "f_weekend", "f_round",
           "f_duplicate", "is_pair", "no_date", "no_ledger", "no_type", *(f"above_{i}" for i in range(len(AMOUNT_STEPS))))


def risk_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=["type_text", "ledger_text"], outputCol="text_features", numFeatures=256)
    assembler = VectorAssembler(inputCols=[*NUMERIC, "text_features"], outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[hasher, assembler, lr])


def train_risk_model(features: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """Fit the risk model on lines with a latest verdict; None when there are none."""
    number = F.array_position(F.array(*[F.lit(v) for v in VERDICTS]), F.col("verdict")) - 1
    # The label's metadata name all verdicts, so that one without an example has a probability too.
    named = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(VERDICTS)}}
    labels = labels.where(F.col("verdict").isin(*VERDICTS) & F.col("row_id").isNotNull()).select("row_id", "verdict")
    reviewed = join_frequent(features.where(F.col("row_id").isNotNull()), labels, ["row_id"], ["file_id", "row_no", "entry_no"])
    ensure_checkpoint_dir(features.sparkSession)
    reviewed = reviewed.checkpoint(eager=True)  # the training reads these few lines many times
    train = reviewed.withColumn("label", number.cast("double")).withMetadata("label", named)
    return None if train.isEmpty() else risk_pipeline().fit(train)


def score_lines(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Every line with the probability of each verdict and risk = 1 - P(cleared); all null without a model."""
    if model is None:
        p, predicted, scored = [F.lit(None).cast("double")] * len(VERDICTS), F.lit(None).cast("string"), features
    else:
        scored = model.transform(features)
        p = [vector_to_array(F.col("probability"))[i] for i in range(len(VERDICTS))]
        predicted = F.element_at(F.array(*[F.lit(v) for v in VERDICTS]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "file_id", "row_no", "entry_no", p[1].alias("p_misposted"), p[2].alias("p_fraudulent"),
        (F.lit(1.0) - p[0]).alias("risk_score"), predicted.alias("predicted_verdict"))
