"""Patient identity clusters: connected components of records that share an
identity number (ssn, drivers or passport).

Links are star-shaped, never all pairs: every record of one identity value
links to that value's smallest id, so a value shared by a third of all rows
makes one edge per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.functions.text import trim_spaces
from carestack.operators.components import connected_components

IDENTITY_COLUMNS = ("ssn", "drivers", "passport")


def identity_edges(patients: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS) -> DataFrame:
    """(src, dst) links: each id to the smallest id sharing one of its
    identity values; values held by one id only link nothing."""
    ids = patients.select("id", *columns).where(F.col("id").isNotNull())
    values = None
    for c in columns:
        part = ids.select("id", F.lit(c).alias("__kind"), trim_spaces(F.col(c)).alias("__v"))
        values = part if values is None else values.unionByName(part)
    values = values.where(F.col("__v").isNotNull()).distinct()
    anchors = values.groupBy("__kind", "__v").agg(F.min("id").alias("__anchor"),
                                                  F.count(F.lit(1)).alias("__ids"))
    anchors = anchors.where(F.col("__ids") > 1)
    edges = values.join(anchors, ["__kind", "__v"]).where(F.col("id") != F.col("__anchor"))
    return edges.select(F.col("id").alias("src"), F.col("__anchor").alias("dst")).distinct()


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """One row per patient id: cluster_id (smallest id of its component by
    code point) and cluster_size."""
    ids = patients.select("id").where(F.col("id").isNotNull()).distinct()
    linked = connected_components(identity_edges(patients), "src", "dst")
    comp = ids.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "id", F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"))
