"""SimHash near-duplicates: link documents whose fingerprints differ in few bits.

Fingerprints are searched by vantage-point trees.  Two fingerprints within k
bits of each other agree within k // 2 bits in their upper or in their lower
half, so there is a tree for each half and its searches have the small radius
k // 2.  The upper levels of a tree deal fingerprints to shards: a fingerprint
lives on its side of every vantage point and also visits the other side if its
ball reaches over the boundary.  Inside a shard the same search goes on in
memory down to small leaves, where pairs are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.llm.links import forest
from carestack.operators.components import connected_components
from carestack.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints that live in a shard; a fuller shard is compared block by block.
SHARD_SIZE = 20_000
LEAF_SIZE = 256
HALVES = (0, 32)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, with A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    ones = np.zeros(64, np.int64)
    for part in batched(shingles, 50_000):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    most = ones * 2 > len(words) - size + 1
    return int.from_bytes(np.packbits(most, bitorder="little").tobytes(), "little", signed=True)


def vantage_point(half: int, level: int) -> int:
    """A fixed point of the 32-bit space for a level of a tree."""
    return xxhash.xxh32_intdigest(f"{half}/{level}")


def _part(fp: np.ndarray, half: int) -> np.ndarray:
    return (fp >> np.uint64(half)).astype(np.uint32)


def _route(radii: dict[int, list[int]], reach: int):
    """Deal fingerprints to the shards where they live and to those that they visit."""
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fp = frame["fp"].to_numpy().view(np.uint64)
            for half, levels in radii.items():
                row, shard, lives = np.arange(len(fp)), np.zeros(len(fp), np.int64), np.ones(len(fp), bool)
                part = _part(fp, half)
                for level, radius in enumerate(levels):
                    away = np.bitwise_count(part[row] ^ np.uint32(vantage_point(half, level))).astype(int)
                    inside = away <= radius
                    crosses = np.where(inside, away + reach > radius, away - reach <= radius)
                    shard = shard * 2 + inside
                    row = np.concatenate([row, row[crosses]])
                    shard = np.concatenate([shard, shard[crosses] ^ 1])
                    lives = np.concatenate([lives, np.zeros(crosses.sum(), bool)])
                yield pd.DataFrame({"half": half, "shard": shard, "lives": lives, "fp": fp[row].view(np.int64)})
    return deal


def near_pairs(members: np.ndarray, queries: np.ndarray, half: int, max_bits: int,
               level: int = 1000, misses: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of a member and a query within ``max_bits``; close in ``half``, none is missed."""
    if not len(members) or not len(queries):
        return
    if len(members) <= LEAF_SIZE or misses > 3:
        step = max(1, 4_000_000 // len(queries))
        for at in range(0, len(members), step):
            block = members[at:at + step]
            i, j = np.nonzero(np.bitwise_count(block[:, None] ^ queries) <= max_bits)
            i, j = block[i], queries[j]
            differ = i != j
            yield forest(i[differ], j[differ])
        return
    reach, point = max_bits // 2, np.uint32(vantage_point(half, level))
    away = np.bitwise_count(_part(members, half) ^ point).astype(int)
    query_away = np.bitwise_count(_part(queries, half) ^ point).astype(int)
    radius = int(np.median(away))
    inside = away <= radius
    if inside.all():
        radius, inside = radius - 1, away <= radius - 1
    misses = misses + 1 if inside.sum() in (0, len(members)) else 0
    yield from near_pairs(members[inside], queries[query_away <= radius + reach], half, max_bits, level + 1, misses)
    yield from near_pairs(members[~inside], queries[query_away > radius - reach], half, max_bits, level + 1, misses)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Return links ``(a, b)`` that connect all distinct ``fp`` within ``max_bits`` of each other.

    The links are a spanning forest of each shard's pairs: every near pair is
    connected, directly or through others that are near.  Shards number as
    the fingerprints divided by ``shard_size``; a shard that holds more, as
    around a text with very many variants, is split in blocks, and each pair
    of blocks is a group of its own.
    """
    reach = max_bits // 2
    depth = max(0, math.ceil(math.log2(max(1, prints.count()) / shard_size)))
    away = [F.percentile_approx(F.bit_count(F.shiftright("fp", half).bitwiseAND(F.lit(0xFFFFFFFF))
                                            .bitwiseXOR(F.lit(vantage_point(half, level)))), F.lit(0.5))
            for half in HALVES for level in range(depth)]
    medians = [r or 0 for r in prints.agg(*away).first()] if depth else []
    radii = {half: medians[i * depth:(i + 1) * depth] for i, half in enumerate(HALVES)}
    dealt = prints.select("fp").mapInPandas(_route(radii, reach), "half int, shard long, lives boolean, fp long")

    sizes = dealt.filter("lives").groupBy("half", "shard").agg(
        F.ceil(F.count("*") / shard_size).cast("int").alias("blocks"))
    placed = dealt.join(sizes, ["half", "shard"]).withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = placed.select("half", "shard", F.col("own").alias("asks"), every.alias("holds"),
                            F.lit(False).alias("member"), "fp")
    members = placed.filter("lives").select("half", "shard", every.alias("asks"), F.col("own").alias("holds"),
                                            F.lit(True).alias("member"), "fp")

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        fp, member = frame["fp"].to_numpy().view(np.uint64), frame["member"].to_numpy()
        found = [(fp[:0], fp[:0]), *near_pairs(fp[member], fp[~member], int(key[0]), max_bits)]
        a, b = forest(*(np.concatenate(side) for side in zip(*found)))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return queries.unionByName(members).groupBy("half", "shard", "asks", "holds").applyInPandas(
        search, "a long, b long")


def _fingerprints(docs: DataFrame, key: Column, text: str, shingle_words: int) -> DataFrame:
    """``key`` and the fingerprint ``fp`` of every row."""
    checkpoint_root(docs.sparkSession)
    printer = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64"), "long")
    return docs.select(key, printer(F.col(text)).alias("fp")).checkpoint()


def _with_components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints with their ``component``, which is NULL where no other is near."""
    linked = connected_components(link_fingerprints(distinct.select("fp"), max_bits))
    return distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return ``(id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links between documents
    whose fingerprints differ in at most ``max_bits`` bits.  Equal fingerprints
    are joined first, so exact copies cost one comparison.  NULL, empty and
    blank texts have fingerprint 0 and link like any other; a NULL id keeps
    its row and gives its component no name; an empty table stays empty.
    """
    prints = _fingerprints(docs, F.col(id_column).alias("id"), text, shingle_words)
    named = _with_components(prints.groupBy("fp").agg(F.min("id").alias("first")), max_bits)
    heads = named.filter("component is not null").groupBy("component").agg(F.min("first").alias("head"))
    heads = named.join(heads, "component", "left").select("fp", F.coalesce("head", "first").alias("component_id"))
    return prints.join(heads, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, as it came.

    Groups follow from the texts alone: different texts that share an id, or
    have none, each stay.  A document without an id stays only where no other
    of its group has one.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key")
    prints = _fingerprints(docs, key, "text", SHINGLE_WORDS)
    first = F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")).alias("first")
    named = _with_components(prints.groupBy("fp").agg(first), MAX_BITS)
    kept = named.groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first")).select("first.key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key)
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_components(spark, sf_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
