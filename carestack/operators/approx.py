"""Sketch-based estimates that stay cheap at any scale.

Distinct counts use HyperLogLog++ registers merged map-side; quantiles use
Spark's Greenwald-Khanna style summaries.  Both aggregate partially before
the shuffle, so a hot group costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.operators.analytics import numeric_readings

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly: linear counting
# is close there, but small groups must be exact.
EXACT_BELOW = 200
# Quantile summary accuracy: rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key`` (NULL its own group): an estimate of distinct non-NULL
    ``value``s, exact for groups estimated below ``EXACT_BELOW``; and the
    exact row count ``rows``."""
    est = df.groupBy(key).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias("__est"),
                              F.count(F.lit(1)).alias("rows"))
    small = est.where(F.col("__est") < EXACT_BELOW).select(F.col(key).alias("__k"))
    pairs = df.where(F.col(value).isNotNull()).select(F.col(key).alias("__k"), value)
    exact = pairs.join(small.withColumnRenamed("__k", "__s"),
                       F.col("__k").eqNullSafe(F.col("__s")), "left_semi")
    exact = exact.distinct().groupBy("__k").agg(F.count(F.lit(1)).alias("__exact"))
    j = est.join(exact, est[key].eqNullSafe(exact["__k"]), "left")
    chosen = F.when(F.col("__est") < EXACT_BELOW, F.coalesce(F.col("__exact"), F.lit(0))) \
        .otherwise(F.col("__est"))
    return j.select(F.col(key), chosen.cast("double").alias(name),
                    F.col("rows").cast("bigint").alias("rows"))


def approx_distinct_patients_per_org(encounters: DataFrame) -> DataFrame:
    out = approx_distinct_by(encounters, "organization", "patient", "approx_patients")
    return out.withColumnRenamed("rows", "encounters")


def approx_value_quantiles_by_code(observations: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of numeric values per code; each is
    a value of the code within rank error 1/QUANTILE_ACCURACY."""
    num = numeric_readings(observations)
    q = num.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("__q"))
    return q.select("code", F.col("n").cast("bigint").alias("n"),
                    F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99"))
