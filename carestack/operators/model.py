"""Encounter cost model: predict an encounter's total claim cost from its
class, code, organization, payer and base cost, and score every encounter.

Categorical inputs are hashed into a fixed-width sparse vector (no
vocabulary is gathered on the driver), and a linear model is fit with
distributed L-BFGS.  Encounters are split into training and held-out parts
by a hash of their id, so the split is the same on every run and every
cluster size.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.functions.text import trim_spaces
from carestack.operators.analytics import one_row_per_id

CATEGORICAL = ("encounterclass", "code", "organization", "payer", "base_missing")
HASH_FEATURES = 1 << 14
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def model_frame(encounters: DataFrame) -> DataFrame:
    """Features of every encounter; a missing base cost counts as 0 and is marked."""
    enc = one_row_per_id(encounters)
    return enc.select(
        "id", F.lower(trim_spaces(F.col("encounterclass"))).alias("encounterclass"),
        F.coalesce(trim_spaces(F.col("code")), F.lit("")).alias("code"),
        F.coalesce(F.col("organization"), F.lit("")).alias("organization"),
        F.coalesce(F.col("payer"), F.lit("")).alias("payer"),
        F.coalesce(F.col("base_encounter_cost").cast("double"), F.lit(0.0)).alias("base_encounter_cost"),
        F.col("base_encounter_cost").isNull().cast("string").alias("base_missing"),
        F.col("total_claim_cost").cast("double").alias("total_claim_cost"),
        (F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"))


def encounter_cost_model(encounters: DataFrame, reg_param: float = 0.01,
                         max_iter: int = 100) -> DataFrame:
    """Fit on the training encounters with a known cost and score every encounter.  Output: id,
    encounterclass, total_claim_cost, predicted_cost, held_out."""
    frame = model_frame(encounters)
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "base_encounter_cost"],
                           categoricalCols=list(CATEGORICAL), outputCol="features",
                           numFeatures=HASH_FEATURES)
    featured = hasher.transform(frame)
    lr = LinearRegression(featuresCol="features", labelCol="total_claim_cost",
                          predictionCol="predicted_cost", regParam=reg_param,
                          elasticNetParam=0.0, maxIter=max_iter, solver="l-bfgs")
    model = lr.fit(featured.where(~F.col("held_out") & F.col("total_claim_cost").isNotNull()))
    scored = model.transform(featured)
    return scored.select("id", "encounterclass", "total_claim_cost", "predicted_cost", "held_out")
