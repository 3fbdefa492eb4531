"""Profiles of exports that add up, and what shifted between them.

A profile has one row for each column of an export: its number of rows and
two sketches, one of its distinct and one of its frequent values.  Sketches of
several exports merge into that of all their rows, so a new export is compared
with everything before it without reading old exports again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers estimate distinct values within about 1%; the frequent values keep
# shares within 0.1%, and those rarer than 1 in 500 count as absent.
DISTINCT_BITS = 14
TRACKED_VALUES, COMPARED_VALUES = 2000, 500


def column_profiles(rows: DataFrame, columns: Sequence[str], export: str = "export") -> DataFrame:
    """``(export, column_name, rows, distinct, frequent)``: a profile of each export in ``rows``."""
    # The mark tells a text from NULL, and lets the sketches count an empty one.
    marked = rows.select(export, *[F.concat(F.lit("="), F.col(c).cast("string")).alias(c) for c in columns])
    profiles = [F.struct(F.lit(c).alias("column_name"), F.hll_sketch_agg(c, DISTINCT_BITS).alias("distinct"),
                         F.expr(f"approx_top_k_accumulate(coalesce(`{c}`, ''), {TRACKED_VALUES})").alias("frequent")).alias(c)
                for c in columns]
    grouped = marked.groupBy(export).agg(F.count("*").alias("rows"), *profiles)
    return grouped.select(export, "rows", F.explode(F.array(*columns)).alias("p")).select(
        export, "p.column_name", "rows", "p.distinct", "p.frequent")


def drift(profiles: DataFrame, export: str = "export") -> DataFrame:
    """Compare every export after the first with all earlier ones together.

    Returns ``(export, column_name, rows, distinct_values, largest_shift,
    shifted_value)``: the distinct values up to this export, and the value
    whose share of the rows differs most from its share before.  NULL is a
    value like any other for shares, and none for ``distinct_values``.
    Exports are taken in the order of their names.  The windows run over one
    row for each export and column.
    """
    order = Window.partitionBy("column_name").orderBy(export)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = profiles.select(
        export, "column_name", "rows", "frequent", F.sum("rows").over(upto).alias("all_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct").over(upto)).alias("distinct_values"),
        F.expr("approx_top_k_combine(frequent)").over(upto).alias("all_frequent"))
    pairs = sums.select("*", F.lag("all_rows").over(order).alias("old_rows"),
                        F.lag("all_frequent").over(order).alias("old_frequent")).where("old_rows IS NOT NULL")
    keys = [export, "column_name", "rows", "distinct_values"]

    def shares(frequent: str, total: str, sign: int) -> DataFrame:
        found = F.explode(F.expr(f"approx_top_k_estimate({frequent}, {COMPARED_VALUES})"))
        return pairs.select(*keys, total, found.alias("f")).select(
            *keys, "f.item", (F.lit(sign) * F.col("f.count") / F.col(total)).alias("share"))

    both = shares("frequent", "rows", 1).unionByName(shares("old_frequent", "old_rows", -1))
    shifts = both.groupBy(*keys, "item").agg(F.abs(F.sum("share")).alias("shift"))
    most = shifts.groupBy(*keys).agg(F.max(F.struct("shift", "item")).alias("most"))
    return most.select(*keys, F.col("most.shift").alias("largest_shift"),
                       F.when(F.col("most.item") != "", F.expr("substring(most.item, 2)")).alias("shifted_value"))
