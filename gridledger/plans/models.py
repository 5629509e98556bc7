"""Learned models over the contract history, trained and applied with Spark ML.

``cancellation_risk_model`` scores in-delivery contracts of one load by their
risk of being cancelled in any later load. Scores are cross-fitted: contracts
are split into folds by a hash of their id, and each fold is scored by a model
trained on the other folds only, so no contract is scored by a model that saw
its label.

``usage_imputation_model`` learns yearly usage from the other attributes of
current contracts and fills in the contracts whose usage is missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import stored_once
from ..sources.tables import read_loads
from .current import current_columns

FOLDS = 3
SEED = 7
EXAMPLE_LOAD = "2020-01-01"
MISSING = -1.0

CATEGORIES = {
    "type": ("household", "business", "heating"),
    "energy": ("electricity", "gas"),
}


# What the usage model sees of a contract.
USAGE_COLUMNS = [
    "id", "usage", "usagenet", "createdat", "startdate", "enddate", "modificationdate", "productid", "city", *CATEGORIES
]


def _category_flags(prefix: str, column: str, values) -> list:
    return [F.max((F.col(column) == v).cast("double")).alias(f"{prefix}_{v}") for v in values]


def contract_features(rows: DataFrame, as_of: str, usage_name: str = "usage") -> DataFrame:
    """One feature row per contract id from the given rows of that id.

    Named ``usage_target``, the usage is no feature and stays null where it is missing.
    """
    day = F.lit(as_of).cast("date")
    aggs = [F.max("usage").cast("double").alias(usage_name)]
    aggs += [
        F.max("usagenet").cast("double").alias("usagenet"),
        F.max(F.datediff(day, F.col("createdat"))).cast("double").alias("age_days"),
        F.max(F.datediff(day, F.col("startdate"))).cast("double").alias("delivery_days"),
        F.max(F.datediff(F.col("startdate"), F.col("createdat"))).cast("double").alias("lead_days"),
        F.max(F.datediff(day, F.col("modificationdate"))).cast("double").alias("days_since_change"),
        F.max(F.col("productid")).cast("double").alias("productid_code"),
        F.max(F.col("enddate").isNotNull().cast("double")).alias("has_end"),
        F.max(F.col("city").isNull().cast("double")).alias("no_city"),
    ]
    for column, values in CATEGORIES.items():
        aggs += _category_flags(column, column, values)
    features = rows.groupBy("id").agg(*aggs)
    # Trees split fine on a sentinel, and Spark ML rejects missing feature values.
    return features.fillna(MISSING, subset=_feature_names(features))


def _feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("id", "label", "fold", "usage_target")]


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def cancellation_examples(spark: SparkSession, data_dir: str, load: str = EXAMPLE_LOAD) -> DataFrame:
    """Distinct ids in delivery in ``load`` with their features and a label of later cancellation."""
    loads = read_loads(spark, data_dir, "contracts").where(F.col("id").isNotNull())
    day = F.lit(load).cast("date")
    in_load = loads.where(F.col("snapshot_date") == day)
    delivering = in_load.where(F.col("status") == "indelivery").select("id").distinct()
    rows = in_load.join(delivering, "id", "left_semi")
    cancelled_later = (
        loads.where((F.col("snapshot_date") > day) & (F.col("status") == "cancelled")).select("id").distinct()
        .withColumn("label", F.lit(1))
    )
    features = contract_features(rows, load)
    return features.join(cancelled_later, "id", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )


def cross_fitted_scores(examples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Scores each example with a model trained on the other folds (folds by id hash)."""
    with_fold = examples.withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int"))
    features = _feature_names(examples)
    scored = []
    for k in range(folds):
        train = with_fold.where(F.col("fold") != k)
        test = with_fold.where(F.col("fold") == k)
        model = Pipeline(
            stages=[
                _assembler(features),
                GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=SEED),
            ]
        ).fit(train)
        scored.append(
            model.transform(test).select("id", "label", vector_to_array("probability")[1].alias("score"))
        )
    out = scored[0]
    for s in scored[1:]:
        out = out.unionByName(s)
    return out


def cancellation_risk_model(spark: SparkSession, data_dir: str, load: str = EXAMPLE_LOAD) -> DataFrame:
    """Per in-delivery contract of ``load``: its later-cancellation label and a cross-fitted risk score."""
    # Each fold reads the examples twice (train and score); keep them cached across fits.
    examples = cancellation_examples(spark, data_dir, load).persist()
    if examples.isEmpty():
        return spark.createDataFrame([], "id bigint, label int, score double")
    scores = cross_fitted_scores(examples)
    return scores.select(F.col("id").cast("bigint"), F.col("label").cast("int"), F.col("score").cast("double"))


def usage_features(contracts: DataFrame) -> DataFrame:
    """Features of current contracts for usage prediction, one row per id (usage kept as target)."""
    return contract_features(contracts.where(F.col("id").isNotNull()), "2021-01-01", usage_name="usage_target")


def fit_usage_model(train: DataFrame):
    features = _feature_names(train)
    return Pipeline(
        stages=[
            _assembler(features),
            GBTRegressor(labelCol="usage_target", featuresCol="features", maxIter=20, maxDepth=5, seed=SEED),
        ]
    ).fit(train)


def usage_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current contract id with its usage; missing usage is filled by the learned model.

    Columns: id, usage (known or predicted, rounded to whole kWh), imputed
    (true where the value was predicted).
    """
    # The fit reads its examples several times, and the result reads all features again.
    feats = stored_once(usage_features(current_columns(spark, data_dir, "contracts", USAGE_COLUMNS)))
    known = feats.where(F.col("usage_target").isNotNull())
    if known.isEmpty():  # nothing to learn from, so what is missing stays so
        return feats.select("id", F.lit(None).cast("int").alias("usage"), F.lit(False).alias("imputed"))
    model = fit_usage_model(known)
    missing = feats.where(F.col("usage_target").isNull())
    predicted = model.transform(missing).select(
        "id", F.greatest(F.round("prediction"), F.lit(0.0)).cast("int").alias("usage"), F.lit(True).alias("imputed")
    )
    kept = known.select("id", F.col("usage_target").cast("int").alias("usage"), F.lit(False).alias("imputed"))
    return kept.unionByName(predicted)
