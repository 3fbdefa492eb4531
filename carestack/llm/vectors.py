"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Two vectors with a high cosine lie close together on every direction.  Vectors
are projected on fixed random directions and sorted on each.  A window around
a vector's place on a direction holds those that collide with it there; pairs
that collide on enough directions are verified by their cosine.  The count to
reach is calibrated so that a pair just at the threshold is missed with a set
small probability.

Work is dealt out along the leading direction: each label's vectors are cut at
quantiles into blocks of about equal size, and two blocks meet only if a window
reaches from one into the other.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.llm.links import forest
from carestack.operators.components import connected_components
from carestack.session import checkpoint_root

MIN_COSINE = 0.98
DIRECTIONS = 16
# Half the width of a window and of the leading window, in standard deviations
# of the distance between two vectors at the threshold.
WINDOW, LEADING_WINDOW = 1.75, 4.5
MAX_MISSES = 1e-4
BLOCK_SIZE = 4096


@lru_cache(maxsize=8)
def directions(size: int) -> np.ndarray:
    """Fixed orthogonal unit directions, as columns; at most ``size`` of them exist."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, min(size, DIRECTIONS))))[0]


@lru_cache(maxsize=8)
def windows(size: int, min_cosine: float) -> tuple[float, float, int]:
    """Half widths of the leading and the other windows, and the collisions a pair needs."""
    apart = math.sqrt(2 - 2 * min_cosine)
    spread = apart / math.sqrt(size)
    # Random steps are drawn along the directions only, and of the rest just its length.
    random, along = np.random.default_rng(0), min(size, DIRECTIONS)
    drawn = random.normal(size=(200_000, along))
    rest = random.chisquare(size - along, len(drawn)) if size > along else 0
    steps = drawn * (apart / np.sqrt((drawn**2).sum(1) + rest))[:, None]
    hits = np.sort((np.abs(steps) <= WINDOW * spread).sum(1))
    return min(apart, LEADING_WINDOW * spread), WINDOW * spread, int(hits[int(MAX_MISSES * len(hits))])


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    return stacked / np.linalg.norm(stacked / np.abs(stacked).max(1, keepdims=True), axis=1)[:, None] \
        / np.abs(stacked).max(1, keepdims=True)


def _leading(vectors: pd.Series) -> pd.Series:
    """Place of each vector on the leading direction of its size."""
    places = np.zeros(len(vectors))
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes):
        of_size = sizes == size
        places[of_size] = _unit(vectors[of_size]) @ directions(size)[:, 0]
    return pd.Series(places)


def close_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float):
    """Yield ``(i, js)``: rows of ``right`` whose cosine with row i of ``left`` reaches the threshold."""
    axes = directions(left.shape[1])
    _, width, needed = windows(left.shape[1], min_cosine)
    places, order = right @ axes, np.argsort(right @ axes, axis=0)
    asked = left @ axes
    starts, ends = (np.stack([np.searchsorted(places[order[:, k], k], asked[:, k] + side, how)
                              for k in range(axes.shape[1])], 1) for side, how in ((-width, "left"), (width, "right")))
    order = np.ascontiguousarray(order.T)
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        hits = np.zeros(len(right), np.uint8)
        for line, s, e in zip(order, start, end):
            hits[line[s:e]] += 1
        found = np.flatnonzero(hits >= needed)
        if len(found):
            yield i, found[right[found] @ left[i] >= min_cosine]


def link_vectors(classes: DataFrame, min_cosine: float = MIN_COSINE, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links among ``(class_id, label, embedding, copies)`` rows, as ``(a, b, near)``.

    ``near`` counts vectors linked directly to ``a``, copies included, and adds
    up over its rows; ``a`` to ``b`` connects it to its group, or to itself.
    """
    size = F.size("embedding")
    placed = classes.withColumns({"size": size, "place": F.pandas_udf(_leading, "double")("embedding")}).checkpoint()
    # The largest label is cut at all of these quantiles, a smaller one at every k-th.
    largest = placed.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    parts = max(2, math.ceil(largest / block_size))
    per_label = placed.groupBy("label", "size").agg(F.count("*").alias("n"), F.percentile_approx(
        "place", F.array(*[F.lit(k / parts) for k in range(1, parts)]), F.lit(max(10_000, 10 * parts))).alias("points"))
    step = F.greatest(F.lit(1), F.floor(F.lit(parts) * block_size / F.col("n"))).cast("int")
    cuts = per_label.select("label", "size", F.array_distinct(F.filter(
        "points", lambda _, k: (k + 1) % step == 0)).alias("cuts"))
    reach = F.least(F.lit(1.0), F.lit(LEADING_WINDOW) / F.sqrt("size")) * math.sqrt(2 - 2 * min_cosine)
    block = lambda at: F.size(F.filter("cuts", lambda c: c <= at))
    dealt = placed.join(cuts, ["label", "size"]).withColumn("own", block(F.col("place"))).withColumn(
        "other", F.explode(F.sequence(block(F.col("place") - reach), block(F.col("place") + reach))))
    dealt = dealt.select("label", "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "own", "class_id", "copies", "embedding")

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, _, low, high = key
        unit, ids, copies = _unit(frame["embedding"]), frame["class_id"].to_numpy(), frame["copies"].to_numpy()
        lower, upper = np.flatnonzero(frame["own"] == low), np.flatnonzero(frame["own"] == high)
        near, links = np.zeros(len(frame), np.int64), [(ids[:0], ids[:0])]
        if len(lower) and len(upper):
            for i, found in close_pairs(unit[lower], unit[upper], min_cosine):
                one, others = lower[i], upper[found]
                others = others[others != one]
                near[one] += copies[others].sum()
                if low != high:
                    near[others] += copies[one]
                links.append((np.repeat(ids[one], len(others)), ids[others]))
                if len(links) > 500:
                    links = [forest(*map(np.concatenate, zip(*links)))]
        a, b = forest(*map(np.concatenate, zip(*links)))
        group = dict(zip(a.tolist(), b.tolist()))
        rows = [(ids[k], group.get(ids[k], ids[k]), near[k]) for k in np.flatnonzero(near)]
        return pd.DataFrame(rows, columns=["a", "b", "near"])

    return dealt.groupBy("label", "size", "low", "high").applyInPandas(search, "a long, b long, near long")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    Vectors link when their labels are equal and their cosine in double
    precision is ``min_cosine`` or more; equal vectors are compared once.  A
    vector links with nothing if its label is NULL, or if it is NULL, empty,
    zero or has a NULL or non-finite component.  Vectors of different sizes
    don't link.  ``kept`` marks the smallest id of each group.  Rows must have
    ids that differ; an empty table stays empty.
    """
    checkpoint_root(vectors.sparkSession)
    fit = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    ) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.filter(fit).select("vec_id", "label", "embedding")
    classes = usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).checkpoint()
    links = link_vectors(classes, min_cosine).checkpoint()
    near = links.groupBy("a").agg(F.sum("near").alias("near"))
    groups = connected_components(links.select("a", "b"))
    named = classes.join(near.withColumnRenamed("a", "class_id"), "class_id", "left").join(
        groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "label", "embedding", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"))
    found = usable.join(named, ["label", "embedding"]).select(F.col("vec_id").alias("id"), "n_links", "component_id")
    return vectors.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark, sf_dir: str) -> DataFrame:
    """Count each vector's near-duplicates and name its group."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
