"""A learned fraud probability for every valid transaction.

Labels come from resolved investigation cases (see ``cases.labels``). A
fixed 20% of labeled transaction ids, chosen by a seeded hash of the
normalized id, is held out: the model never fits on their labels, and the
held-out rows measure its quality (area under the ROC curve).

Features are built-in Column expressions of the transaction itself: the log
amount, whether the event happened at night (21:00 to 01:59 UTC, when
confirmed fraud is far more common), whether it came through internet
banking. Training is Spark ML logistic regression,
distributed over the labeled rows; scoring is a projection, so it adds no
shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.codec import normalized_id
from ledgerwatch.operators.cases import labels

FEATURES = ("log_amount", "night", "internet")
NIGHT_HOURS = (21, 22, 23, 0, 1)
HOLDOUT_SEED = "fraud-model-holdout"
HOLDOUT_PERCENT = 20


def _bucket(match_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(HOLDOUT_SEED), match_id), F.lit(buckets))


def held_out(match_id: Column) -> Column:
    """True for the fixed, seeded 20% of normalized ids kept for evaluation."""
    return _bucket(match_id, 100) < HOLDOUT_PERCENT


def features(valid: DataFrame) -> DataFrame:
    log_amount = F.log1p(F.greatest(F.col("amount"), F.lit(0.0)))
    channel = F.lower(F.trim(F.col("channel")))
    night = F.coalesce(F.hour("event_time").isin(*NIGHT_HOURS), F.lit(False)).cast("double")
    internet = F.coalesce(channel == "internet banking", F.lit(False)).cast("double")
    return valid.select(
        "msg_id",
        "event_time",
        normalized_id(F.col("transaction_id")).alias("match_id"),
        log_amount.alias("log_amount"),
        night.alias("night"),
        internet.alias("internet"),
    )


def labeled_features(valid: DataFrame, cases: DataFrame) -> DataFrame:
    rows = features(valid).where(F.col("match_id").isNotNull())
    return rows.join(labels(cases), "match_id").withColumn("held_out", held_out(F.col("match_id")))


def _fit(training: DataFrame, reg_param: float) -> PipelineModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(labelCol="label", maxIter=100, regParam=reg_param),
        ]
    )
    return pipeline.fit(training)


def train(valid: DataFrame, cases: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    """Fit on labeled rows outside the held-out split."""
    return _fit(labeled_features(valid, cases).where(~F.col("held_out")), reg_param)


def cross_validated_auc(valid: DataFrame, cases: DataFrame, folds: int = 5, reg_param: float = 0.001) -> list[float]:
    """Area under ROC of each of ``folds`` models, each fitted without one
    hash fold of labeled ids and evaluated on that fold only. Held-out rows take no part."""
    rows = labeled_features(valid, cases).where(~F.col("held_out")).withColumn("fold", F.pmod(F.xxhash64("match_id"), F.lit(folds))).persist()
    evaluator = BinaryClassificationEvaluator(labelCol="label")
    aucs = []
    for k in range(folds):
        fitted = _fit(rows.where(F.col("fold") != k), reg_param)
        aucs.append(evaluator.evaluate(fitted.transform(rows.where(F.col("fold") == k))))
    rows.unpersist()
    return aucs


def score(model: PipelineModel, valid: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """(msg_id, fraud_probability) for every valid row, never null; ``keep``
    may also carry ``event_time``."""
    scored = model.transform(features(valid))
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("fraud_probability"))


def train_and_evaluate(valid: DataFrame, cases: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """The fitted model and its metrics; labeled rows are worked out once for both."""
    rows = labeled_features(valid, cases).persist()
    try:
        model = _fit(rows.where(~F.col("held_out")), 0.001)
        return model, evaluate(model, rows)
    finally:
        rows.unpersist()


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(metric, value) rows for labeled features: split sizes and held-out area under ROC."""
    test = rows.where(F.col("held_out"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    sizes = rows.agg(
        F.count_if(~F.col("held_out")).alias("train_rows"),
        F.count_if(F.col("held_out")).alias("heldout_rows"),
        F.count_if(F.col("label") == 1).alias("positive_labels"),
    ).first()
    lr = model.stages[-1]
    metrics = [(k, float(sizes[k])) for k in ("train_rows", "heldout_rows", "positive_labels")]
    metrics.append(("heldout_auc", float(auc)))
    metrics.append(("intercept", float(lr.intercept)))
    metrics += [(f"coef_{name}", float(c)) for name, c in zip(FEATURES, lr.coefficients.toArray())]
    return rows.sparkSession.createDataFrame(metrics, "metric string, value double")


def score_drift(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event day: row count and the nine deciles of the fraud
    probability (``scores`` carries event_time), from a bounded-memory
    quantile sketch per day."""
    rows = scores.where(F.col("event_time").isNotNull())
    quantiles = [round(0.1 * k, 1) for k in range(1, 10)]
    return rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fraud_probability", quantiles, accuracy).alias("deciles"),
    )
