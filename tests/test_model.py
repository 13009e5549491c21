"""The learned fraud probability: held-out quality and output shape."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerwatch.operators import model
from ledgerwatch.plans import batch


def test_model_beats_amount_alone_on_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    valid = batch.valid_rows(spark, folder)
    cases = batch.case_rows(spark, folder)
    fitted, found = model.train_and_evaluate(valid, cases)
    metrics = {r.metric: r.value for r in found.collect()}
    assert metrics["heldout_rows"] >= 1000
    held = model.labeled_features(valid, cases).where("held_out")
    amount_only = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="log_amount").evaluate(held)
    assert metrics["heldout_auc"] > amount_only + 0.02
    scores = model.score(fitted, valid)
    assert scores.count() == valid.count()
    bad = scores.where(F.col("fraud_probability").isNull() | (F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1))
    assert bad.count() == 0


def test_cross_validated_auc_reaches_the_bar(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    aucs = model.cross_validated_auc(batch.valid_rows(spark, folder), batch.case_rows(spark, folder))
    assert sum(aucs) / len(aucs) >= 0.68


def test_held_out_split_is_fixed_and_about_a_fifth(spark):
    ids = spark.range(20000).select(F.concat(F.lit("tx-"), F.col("id").cast("string")).alias("m"))
    share = ids.select(model.held_out(F.col("m")).cast("int").alias("h")).agg(F.avg("h")).first()[0]
    assert 0.18 < share < 0.22
    again = ids.select(model.held_out(F.col("m")).cast("int").alias("h")).agg(F.avg("h")).first()[0]
    assert share == again


def test_score_drift_deciles_within_bounds(spark):
    import datetime as dt
    import math
    import random

    rnd = random.Random(2)
    rows = [(i, rnd.random(), dt.datetime(2026, 3, 1 + i % 3, 12)) for i in range(3000)]
    rows.append((9999, 0.5, None))
    scores = spark.createDataFrame(rows, "msg_id long, fraud_probability double, event_time timestamp")
    got = {r.day: r for r in model.score_drift(scores).collect()}
    assert len(got) == 3
    for day, r in got.items():
        values = sorted(p for i, p, t in rows if t is not None and t.date() == day)
        assert r.n == len(values)
        for k, v in enumerate(r.deciles, start=1):
            lo = values[max(math.ceil((0.1 * k - 0.01) * len(values)), 1) - 1]
            hi = values[max(math.ceil((0.1 * k + 0.01) * len(values)), 1) - 1]
            assert lo <= v <= hi
