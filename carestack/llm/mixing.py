"""Mix sources to target weights by thresholds on a hash of the document.

Each source gets a target number of words.  Its documents are ordered by a
hash, never sorted: words are summed by source and hash bucket, the bucket in
which the budget runs out is divided once more, and the threshold found that
way selects documents with a plain filter.  A larger budget keeps every
document that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestack.llm.text import word_count
from carestack.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_BITS = 12


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Return ``(source, source_size, target)``, one row per source.

    Sources in code point order, NULL last, take the weights in turn.  The
    targets share the size of all documents in proportion to the weights; a
    source stops at ``max_repeats`` times its size, and the others share what
    it leaves.  The windows run over one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighed = weighed.withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources fill up in this order; "level" is what a unit of weight gets if
    # exactly those before this source are full.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    levels = weighed.withColumn("level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after))
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    shared = levels.withColumn("share", F.max(fits).over(everything) * F.col("weight"))
    return shared.select("source", "source_size",
                         F.coalesce(F.least("cap", "share"), F.lit(0.0)).alias("target"))


def _same(a, b):
    return a.eqNullSafe(b)


def _boundary(sums: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find, per source, the bucket in which its budget runs out.

    Returns ``(source, rest, bucket)`` with ``rest`` being what is left of the
    budget when the bucket begins.  ``sums`` has at most 4,096 buckets a source.
    """
    upto = Window.partitionBy("source").orderBy("bucket")
    running = sums.withColumn("end", F.sum("size").over(upto))
    b = budgets.select(F.col("source").alias("s"), "rest")
    hit = running.join(b, _same(F.col("source"), F.col("s"))).filter("end > rest")
    return hit.groupBy("source").agg(
        F.min_by(F.struct((F.col("rest") - F.col("end") + F.col("size")).alias("rest"),
                          "bucket", "size"), "bucket").alias("at")).select("source", "at.*")


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Return ``sized`` with ``source_size``, ``target`` and ``copies``.

    ``sized`` has the columns ``doc_id``, ``source`` and ``size`` and is read
    several times, so it should be stored.  A document is taken ``copies``
    times (0 to ``max_repeats``): as often as its source needs all documents,
    and once more while the hash of its id lies under the source's threshold.
    NULL is a source of its own; a NULL size counts as 0; rows with equal ids
    are taken alike; reruns agree; an empty table gives an empty result.
    """
    hashed = sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).alias("size"),
                          F.xxhash64("doc_id").alias("h"))
    first = F.shiftrightunsigned("h", 64 - BUCKET_BITS)
    second = F.shiftrightunsigned("h", 64 - 2 * BUCKET_BITS)
    targets = source_targets(hashed, weights, max_repeats)
    need = F.col("target") / F.col("source_size")
    plan = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(need)).otherwise(0))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    coarse = _boundary(hashed.groupBy("source", first.alias("bucket")).agg(F.sum("size").alias("size")), plan)
    cut = coarse.select(F.col("source").alias("s"), F.col("bucket").alias("b"))
    inside = hashed.join(cut, _same(F.col("source"), F.col("s")) & (first == F.col("b")), "left_semi")
    fine = _boundary(inside.groupBy("source", second.alias("bucket")).agg(F.sum("size").alias("size")),
                     coarse.select("source", "rest"))
    # The last small bucket is taken if that ends nearer to the budget.
    threshold = F.col("bucket") + F.when(F.col("rest") * 2 >= F.col("size"), 1).otherwise(0)
    limits = fine.select(F.col("source").alias("s"), threshold.alias("threshold"))
    plan = plan.join(limits, _same(F.col("source"), F.col("s")), "left").select(
        F.col("source").alias("s"), "source_size", "target", "whole",
        F.coalesce("threshold", F.lit(0)).alias("threshold"))
    # Stored first, so that the join can split a source that holds many documents.
    copies = F.col("whole") + (second < F.col("threshold")).cast("int")
    return hashed.join(plan.checkpoint(), _same(F.col("source"), F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.least(copies, F.lit(max_repeats)).cast("int").alias("copies"))


def stored_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` of every document, counted once and stored."""
    checkpoint_root(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    Copies are drawn per source and id, so rows that repeat an id are taken alike.
    """
    taken = mix_sources(stored_sizes(docs)).filter("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("source").alias("s"), "copies").distinct()
    packed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source")
    joined = packed.join(taken, _same(F.col("doc_id"), F.col("id")) & _same(F.col("source"), F.col("s")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark, sf_dir: str) -> DataFrame:
    """Say for every document how many of its words the mix takes."""
    mixed = mix_sources(stored_sizes(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("bigint").alias("taken"), "source", "copies")
