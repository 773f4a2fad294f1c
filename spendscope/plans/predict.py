"""Predicting a missing business-size code from an action's other fields.

A logistic regression on hashed categorical features (vendor number, codes,
agencies, category, ownership flags) and the signed log of the amount. The
feature hasher needs no dictionary collected on the driver, so fitting and
scoring are plain distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.current import current_actions
from spendscope.sources import job_dir, read_actions, write_table

CATEGORICAL = [
    "vendor_duns",
    "product_or_service_code",
    "naics_code",
    "naics_sector",
    "psc_group",
    "agency_id",
    "funding_agency_name",
    "managing_agency",
    "contract_name",
    "level_1_category",
    "women_owned_flag",
    "veteran_owned_flag",
    "eight_a_flag",
]

#: Columns of the action table that the features are made of.
FEATURE_SOURCES = ["co_bus_size_determination_code", "dollars_obligated", *(c for c in CATEGORICAL if c not in ("naics_sector", "psc_group"))]


def size_features(actions: DataFrame) -> DataFrame:
    """Model inputs: label (1 small, 0 other, NULL unknown) and the feature columns."""
    size = F.col("co_bus_size_determination_code")
    dollars = F.col("dollars_obligated").cast("double")
    return actions.select(
        "record_id",
        F.when(size == "S", F.lit(1.0)).when(size == "O", F.lit(0.0)).alias("label"),
        size.alias("size_code"),
        *[c for c in CATEGORICAL if c not in ("naics_sector", "psc_group")],
        F.substring("naics_code", 1, 2).alias("naics_sector"),
        F.substring("product_or_service_code", 1, 1).alias("psc_group"),
        (F.signum(dollars) * F.log1p(F.abs(dollars))).alias("log_dollars"),
    ).fillna({"log_dollars": 0.0})


def size_model(num_features: int = 1 << 18, reg: float = 0.01) -> Pipeline:
    """Feature hashing followed by a regularised logistic regression."""
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL, "log_dollars"],
        categoricalCols=CATEGORICAL,
        outputCol="features",
        numFeatures=num_features,
    )
    return Pipeline(stages=[hasher, LogisticRegression(regParam=reg, maxIter=50, labelCol="label")])


def fit_size_model(features: DataFrame) -> PipelineModel:
    """Fit on the rows whose size code is exactly ``S`` or ``O``."""
    return size_model().fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted small-business flag and probability per record."""
    scored = model.transform(features)
    return scored.select(
        "record_id",
        (F.col("prediction") == 1.0).alias("predicted_small"),
        vector_to_array("probability")[1].alias("probability_small"),
    )


def predict_business_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict small-business status for current actions with a missing size code.

    Trains on current versions whose size code is ``S`` or ``O`` and scores
    the current versions whose code is NULL or empty. Training reads the rows
    several times, so the current versions are found once and written.
    """
    features = size_features(current_actions(read_actions(spark, tables_dir), FEATURE_SOURCES))
    features = write_table(features, f"{job_dir(spark, 'predict_business_size')}/features")
    model = fit_size_model(features)
    missing = features.where(F.col("size_code").isNull() | (F.col("size_code") == ""))
    return score(model, missing)
