"""Find records that probably belong to one person, without an identity number.

Records meet where two exact details agree, such as day of birth and one name,
so no one is compared with everyone.  Each pair is reduced to a pattern: how
well names, birth and other traits agree.  How often traits agree by chance is
counted on as many random pairs as there are records, and how often they agree
for one person is learned from the patterns by expectation-maximisation, which
needs no known pairs.  Both give every pattern its probability of a match.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.operators.carry import carry
from carestack.operators.prefix import lay_out

TRAITS = ("gender", "middle", "maiden", "race", "ethnicity", "birthplace", "marital")
# Levels of agreement: names 0 to 3, birth 0 to 2, any other trait 0 or 1; -1 where one is missing.
LEVELS = {"name": 4, "birth": 3} | {t: 2 for t in TRAITS}
ROUNDS = 50


def _details(people: DataFrame) -> DataFrame:
    text = lambda c: F.when(F.trim(F.lower(c)) != "", F.trim(F.lower(c))).alias(c)
    return people.select("id", *map(text, ("first", "last", "birthdate", *TRAITS)))


def _agreement(a: str, b: str) -> Column:
    """Levels of agreement between the structs ``a`` and ``b``."""
    both = lambda c: (F.col(f"{a}.{c}"), F.col(f"{b}.{c}"))
    (first, first2), (last, last2), (birth, birth2) = map(both, ("first", "last", "birthdate"))
    near = lambda x, y: F.levenshtein(x, y) <= 1
    name = (F.when((first == first2) & (last == last2), 3)
            .when((first == last2) & (last == first2), 2)
            .when((first == first2) & near(last, last2) | (last == last2) & near(first, first2), 2)
            .when((first == first2) | (last == last2), 1).otherwise(0))
    years = F.abs(F.left(birth, F.lit(4)).try_cast("int") - F.left(birth2, F.lit(4)).try_cast("int"))
    day = (F.when(birth == birth2, 2).when((F.substring(birth, 5, 6) == F.substring(birth2, 5, 6)) & (years <= 1), 1)
           .otherwise(0))
    missing = lambda *cells: F.concat(*cells).isNull()
    levels = [F.when(missing(first, first2, last, last2), -1).otherwise(name).alias("name"),
              F.when(missing(birth, birth2), -1).otherwise(day).alias("birth")]
    for trait in TRAITS:
        x, y = both(trait)
        levels.append(F.when(missing(x, y), -1).otherwise((x == y).cast("int")).alias(trait))
    return F.struct(*levels)


def _candidates(details: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of records that agree in a day of birth and a name, in both names, or in names and birthday."""
    first, last, birth = map(F.col, ("first", "last", "birthdate"))
    keys = [F.concat_ws("|", F.lit(i), *parts) for i, parts in enumerate((
        (birth, first), (birth, last), (birth, F.least(first, last), F.greatest(first, last)),
        (F.substring(birth, 5, 6), first, last)))]
    whole = details.where(first.isNotNull() & last.isNotNull() & birth.isNotNull())
    keyed = whole.select(F.struct(*details.columns).alias("a"), F.explode(F.array(*keys)).alias("key"))
    other = keyed.select(F.col("a").alias("b"), "key")
    return keyed.join(other, "key").where(F.col("a.id") < F.col("b.id")).select("a", "b").dropDuplicates(["a", "b"])


def _pattern_counts(pairs: DataFrame, a: str, b: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct patterns and how many pairs have each.  There are no more than the levels allow, about 2 x 3^7 x 20."""
    rows = pairs.groupBy(_agreement(a, b).alias("pattern")).count().collect()
    return np.array([tuple(r.pattern) for r in rows]).reshape(-1, len(LEVELS)), np.array([r["count"] for r in rows], float)


def _level_shares(patterns: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """For each trait, the share of each level among pairs in which it is known."""
    shares = []
    for i, levels in enumerate(LEVELS.values()):
        known = patterns[:, i] >= 0
        seen = np.bincount(patterns[known, i], weight[known], levels) + 0.5
        shares.append(seen / seen.sum())
    return shares


def learn_matches(patterns: np.ndarray, counts: np.ndarray, chance: list[np.ndarray], all_pairs: float) -> np.ndarray:
    """Probability that a pair with each pattern is one person, by expectation-maximisation."""
    same = [np.append(np.full(n - 1, 0.1 / (n - 1)), 0.9) for n in LEVELS.values()]
    share, matched = min(0.5, counts.sum() / 2 / all_pairs), np.zeros(len(counts))
    for _ in range(ROUNDS):
        odds = np.full(len(counts), np.log(share) - np.log1p(-share))
        for i, (m, u) in enumerate(zip(same, chance)):
            known = patterns[:, i] >= 0
            odds[known] += np.log(m / u)[patterns[known, i]]
        matched = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        same = _level_shares(patterns, counts * matched)
        share = min(0.5, max(1e-300, (counts * matched).sum() / all_pairs))
    return matched


def probable_duplicates(people: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs ``(id_a, id_b, match_probability)`` of records that are probably one person.

    Ids only name the records.  A record without a first and last name or a
    date of birth is in no pair.  Rows with one id count once.
    """
    spark = people.sparkSession
    details = _details(people.where(F.col("id").isNotNull()).dropDuplicates(["id"]))
    whole = F.struct(*[c for c in details.columns if c != "id"])
    # Neighbours in the order of a hash are random pairs.
    mixed = lay_out(details.select(F.xxhash64(whole).alias("at"), whole.alias("b")), ["at"])
    n = mixed.count()
    pairs = _candidates(details)
    patterns, counts = _pattern_counts(pairs, "a", "b")
    if not len(counts):
        return spark.createDataFrame([], "id_a string, id_b string, match_probability double")
    neighbours = carry(mixed, [], ["b"], "before").where("before IS NOT NULL")
    chance = _level_shares(*_pattern_counts(neighbours.select("b", F.col("before.b").alias("a")), "a", "b"))
    matched = learn_matches(patterns, counts, chance, n * (n - 1) / 2)
    learned = spark.createDataFrame(
        [(*map(int, p), float(m)) for p, m in zip(patterns, matched) if m >= least],
        ", ".join(f"{c} int" for c in LEVELS) + ", match_probability double")
    found = pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), _agreement("a", "b").alias("pattern"))
    return found.select("id_a", "id_b", "pattern.*").join(F.broadcast(learned), list(LEVELS)).select(
        "id_a", "id_b", "match_probability")
