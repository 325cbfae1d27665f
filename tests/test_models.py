"""Learned models meet their quality bars on held-out rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from estate_analytics.operators import models
from estate_analytics.operators.state import current_state
from estate_analytics.plans import jobs
from estate_analytics.sources.tables import read_table


def test_abandonment_model_ranks_holdout(spark, sf01):
    current = current_state(read_table(spark, sf01, "deals"))
    homes, customers = read_table(spark, sf01, "homes"), read_table(spark, sf01, "customers")
    fitted = models.fit_abandonment_model(current, homes, customers)
    scored = fitted.model.transform(fitted.holdout)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.58, auc
    assert scored.first()["features"].size == len(models.ABANDON_CATEGORIES + models.ABANDON_NUMERIC)
    out = jobs.abandonment_risk_model(spark, sf01)
    assert out.columns == ["transaction_id", "abandon_probability"]
    n_open = current.where(F.col("status").isin("Started", "Under Offer")).count()
    rows = out.collect()
    assert len(rows) == n_open == len({r[0] for r in rows})
    assert all(0.0 <= r[1] <= 1.0 for r in rows)


def test_category_means_never_hold_a_rows_own_label(spark):
    made_up = [("a", "once", 1.0, True), ("b", "other", 0.0, True), ("c", "once", None, False), ("d", "unseen", None, False)]
    rows = spark.createDataFrame(made_up, "transaction_id string, solicitor string, label double, trains boolean")
    found = {r["transaction_id"]: r["solicitor_mean"] for r in models._with_category_means(rows, ["solicitor"]).collect()}
    assert found["a"] == found["b"] == found["d"] == 0.5
    assert found["c"] == (1 + models.PRIOR_ROWS * 0.5) / (1 + models.PRIOR_ROWS)


def test_completion_days_model_beats_median(spark, sf01):
    current = current_state(read_table(spark, sf01, "deals"))
    fitted = models.fit_completion_days_model(current, read_table(spark, sf01, "homes"))
    median = fitted.train.agg(F.percentile("label", 0.5)).first()[0]
    pred = models.predicted_days(fitted, fitted.holdout)
    mae, base = pred.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("label"))),
        F.avg(F.abs(F.lit(median) - F.col("label"))),
    ).first()
    assert mae < base, (mae, base)
    features = fitted.model.transform(fitted.holdout).first()["features"]
    assert features.size == len(models.DAYS_CATEGORIES + models.DAYS_NUMERIC)
    out = jobs.completion_days_model(spark, sf01)
    assert out.columns == ["transaction_id", "predicted_days"]
    assert out.where(F.col("predicted_days") < 0).count() == 0


def test_sentiment_model_is_within_one_on_holdout(spark, sf01):
    fitted = models.fit_sentiment_model(read_table(spark, sf01, "csat"))
    pred = models.predicted_scores(fitted, fitted.holdout)
    share = pred.agg(F.avg((F.abs(F.col("predicted_score") - F.col("score")) <= 1).cast("double"))).first()[0]
    assert share >= 0.75, share
    out = jobs.comment_sentiment_model(spark, sf01)
    assert out.columns == ["survey_id", "transaction_id", "predicted_score"]
    assert out.where(~F.col("predicted_score").between(1, 5)).count() == 0
