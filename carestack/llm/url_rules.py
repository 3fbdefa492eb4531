"""URL filters: a curated rule list first, then association rules mined from labels.

The mined part treats a URL as a set of tokens (the labels of its host and the
words of its path).  FP-growth finds token sets that come with a verdict often
enough; the rules it yields are filed under their rarest tokens, and a URL only
meets the rules filed under tokens that it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, path): the host with all its subdomains, paths that begin so.
CURATED = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# A mined rule needs this share of the labelled URLs and this many at least.
MIN_SUPPORT, MIN_URLS = 0.002, 30
MIN_CONFIDENCE = 0.75


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = CURATED) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words; numbers name single pages and are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower(path), "[^\\p{L}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.endswith(":"))))


def _token_groups(labelled: DataFrame) -> DataFrame:
    """``alike``: the tokens in groups, each of tokens that the same URLs have.

    Tokens are alike if two hashes over the token sets that hold them agree.
    """
    kinds = labelled.select("tokens").distinct()
    marks = kinds.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("a"),
                         F.xxhash64(F.lit("again"), "tokens").alias("b"))
    marks = marks.groupBy("token").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n"))
    return marks.groupBy("a", "b", "n").agg(F.array_sort(F.collect_list("token")).alias("alike")).select("alike")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_urls: int = MIN_URLS,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Mine ``(token, needs, verdict, confidence, support)`` from ``(tokens, verdict)`` rows.

    Tokens that always occur together are one item, so a path that many URLs
    share does not multiply the rules.  ``needs`` lists the items of a rule,
    each with its tokens: a URL fits if it has a token of every item, which is
    what separate rules for all choices of tokens would say.  A rule is filed
    under each ``token`` of its rarest item.  Too few labelled URLs give no rules.
    """
    labelled = labelled.filter("tokens is not null and verdict is not null")
    checkpoint_root(labelled.sparkSession)
    total = labelled.count()
    if total < min_urls:
        return labelled.sparkSession.createDataFrame(
            [], "token string, needs array<array<string>>, verdict string, confidence double, support double")
    groups = _token_groups(labelled).select(F.col("alike")[0].alias("item"), "alike").checkpoint()
    kinds = labelled.select("tokens").distinct().select("tokens", F.explode("tokens").alias("item"))
    kinds = kinds.join(groups.select("item"), "item").groupBy("tokens").agg(F.collect_list("item").alias("items")).checkpoint()
    baskets = labelled.join(kinds, "tokens", "left").select(F.array_append(
        F.coalesce("items", F.array().cast("array<string>")), F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_urls / total),
                     minConfidence=min_confidence).fit(baskets)
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rules = model.associationRules.filter(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("items"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support")
    spread = rules.select("*", F.explode("items").alias("item")).join(single.join(groups, "item"), "item")
    filed = spread.groupBy("items", "verdict", "confidence", "support").agg(
        F.array_sort(F.collect_list("alike")).alias("needs"), F.min_by("alike", F.struct("freq", "item")).alias("rarest"))
    return filed.select(F.explode("rarest").alias("token"), "needs", "verdict", "confidence", "support")


def judge_urls(urls: DataFrame, mined: DataFrame, curated: Sequence[tuple[str, str, str]] = CURATED,
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_tokens``, ``confidence`` to ``(id, url)`` rows.

    A curated rule decides where one fits.  Elsewhere the mined rule of highest
    confidence decides (then of highest support, then by its tokens), and
    ``default`` where none fits; ``mined_tokens`` are the URL's tokens that the
    rule asks for.  URLs with equal token sets are matched once.
    A NULL URL or one without ``://`` has an empty host and path and gets
    ``default``; repeated rows are judged alike; an empty table stays empty.
    """
    checkpoint_root(urls.sparkSession)
    parts = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    parts = parts.withColumns({"fit": curated_rule(F.col("host"), F.col("path"), curated),
                               "tokens": url_tokens(F.col("host"), F.col("path"))})
    kinds = parts.filter("fit is null").select("tokens").distinct()
    met = kinds.select("tokens", F.explode("tokens").alias("token")).join(mined, "token").filter(
        F.forall("needs", lambda alike: F.arrays_overlap(alike, F.col("tokens"))))
    best = met.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "needs", "verdict")).alias("best"))
    # Stored first, so that the join can split a token set that very many URLs have.
    best = best.select("tokens", "best.confidence", F.col("best.verdict").alias("mined"), F.array_intersect(
        "tokens", F.flatten("best.needs")).alias("mined_tokens")).checkpoint()
    return parts.join(best, "tokens", "left").select(
        "id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "mined", F.lit(default)).alias("verdict"),
        F.when(F.col("fit").isNull(), F.col("mined_tokens")).alias("mined_tokens"),
        F.when(F.col("fit").isNull(), F.col("confidence")).alias("confidence"))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``(tokens, verdict)`` of the pages whose document is labelled.

    A page's URL ends in the id of its document.  Low-quality and toxic
    documents stand for URLs to block.
    """
    path = url_path(F.col("url"))
    number = F.regexp_extract(path, r"/([0-9]{1,18})(?:[./]|$)", 1).try_cast("bigint")
    found = pages.select(number.alias("doc_id"), url_tokens(url_host(F.col("url")), path).alias("tokens"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return found.join(labels, "doc_id").select("tokens", F.when(bad, "block").otherwise("allow").alias("verdict"))


def url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    mined = mine_rules(labelled_pages(pages, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return judge_urls(pages.select(F.col("page_id").alias("id"), "url"), mined).withColumnRenamed("id", "page_id")
