"""A model of the source flag ``rnd`` from line features, to score exports without it.

Features are simple line properties the audit already computes (zero or
negative price, missing description or customer, operator-note wording,
negative quantity, service codes, credit notes). A logistic regression from
Spark ML is trained on rows with a known flag; rows are split into training
and held-out sets by a hash of their export position, so the split is stable
across runs and partitionings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lines import value

FEATURES = (
    "f_zero_price",
    "f_negative_price",
    "f_missing_description",
    "f_placeholder",
    "f_missing_customer",
    "f_missing_channel",
    "f_negative_quantity",
    "f_service_code",
    "f_credit_note",
    "f_log_abs_quantity",
    "f_log_price",
)


def flag_features(interactive: DataFrame) -> DataFrame:
    """Numeric features per line from the interactive audit view joined to raw columns."""
    price = value("price")

    def b(c):
        return F.coalesce(c, F.lit(False)).cast("double")

    return interactive.select(
        "source_order",
        "rnd",
        b(price == 0).alias("f_zero_price"),
        b(price < 0).alias("f_negative_price"),
        b(F.col("description").isNull()).alias("f_missing_description"),
        b(F.col("is_description_placeholder")).alias("f_placeholder"),
        b(F.col("is_anonymous_customer")).alias("f_missing_customer"),
        b(F.col("channel").isNull()).alias("f_missing_channel"),
        b(F.col("quantity") < 0).alias("f_negative_quantity"),
        b(F.col("is_service_line") & (F.col("line_type") != "unknown")).alias("f_service_code"),
        b(F.col("is_return_candidate")).alias("f_credit_note"),
        F.log1p(F.coalesce(F.abs(F.col("quantity")).cast("double"), F.lit(0.0))).alias("f_log_abs_quantity"),
        F.log1p(F.coalesce(F.abs(price), F.lit(0.0))).alias("f_log_price"),
    )


def _split(df: DataFrame, holdout_share: float):
    bucket = F.abs(F.xxhash64(F.col("source_order"))) % 1000
    held = bucket < int(holdout_share * 1000)
    return df.filter(~held), df.filter(held)


@dataclass
class FlagModel:
    model: PipelineModel
    holdout_auc: float
    baseline_auc: float = 0.5

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        return scored.select(
            "source_order",
            "rnd",
            vector_to_array("probability")[1].alias("rnd_probability"),
            (F.col("prediction") == 1.0).alias("rnd_predicted"),
        )


def train_flag_model(features: DataFrame, holdout_share: float = 0.2, reg: float = 0.01) -> FlagModel:
    """Fit on rows with a known flag outside the held-out share; report held-out ROC AUC."""
    labelled = features.filter(F.col("rnd").isNotNull()).withColumn("label", F.col("rnd").cast("double"))
    train, held = _split(labelled, holdout_share)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(held)
    )
    return FlagModel(model, float(auc))
