"""Learned models judged on held-out data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from gridledger.plans import current, models


def test_cancellation_scores_are_cross_fitted_and_informative(spark, sf_mid):
    scores = models.cancellation_risk_model(spark, sf_mid).persist()
    examples = models.cancellation_examples(spark, sf_mid)
    assert scores.count() == examples.count() == scores.select("id").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scores.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.6


def test_usage_imputation_holds_up_on_held_out_contracts(spark, sf_mid):
    feats = models.usage_features(current.current_contracts(spark, sf_mid)).where("usage_target is not null")
    train, test = feats.randomSplit([0.8, 0.2], seed=3)
    predictions = models.fit_usage_model(train).transform(test)
    r2 = RegressionEvaluator(labelCol="usage_target", predictionCol="prediction", metricName="r2").evaluate(predictions)
    assert r2 > 0.3
    filled = models.usage_imputation_model(spark, sf_mid)
    assert filled.where("usage is null").count() == 0
    assert filled.where("imputed").count() > 0
