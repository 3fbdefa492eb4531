"""From raw documents to token ids: the stages of a training corpus.

Each stage reads the documents that the stage before it kept, and its result
is written as Parquet before the next stage begins.  All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.llm import bpe, line_dedup, mixing, quality, simhash
from carestack.session import work_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line has already."""
    return line_dedup.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and say whether decoding gives each text back."""
    file = bpe.default_tokenizer()
    both = bpe.decode_ids(bpe.encode_texts(docs, file), file)
    return both.select("doc_id", "source", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", documents_without_repeats),
    ("SimHash near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
