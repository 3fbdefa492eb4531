"""Store a profile of every export, and report what shifted since the first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carestack.operators.drift import column_profiles, drift


def store_profiles(rows: DataFrame, root: str, columns: Sequence[str], export: str = "export") -> None:
    """Add the profiles of the exports in ``rows`` to those under ``root``.
    An export that is profiled again replaces its profile; others stay."""
    column_profiles(rows, columns, export).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(export).parquet(root)


def stored_drift(spark: SparkSession, root: str, export: str = "export") -> DataFrame:
    """What shifted from export to export, from the profiles under ``root`` alone."""
    return drift(spark.read.parquet(root), export)
