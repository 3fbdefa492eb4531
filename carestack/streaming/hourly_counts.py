"""Hourly reading and patient counts per observation code, kept up to date as
observations stream in.

Distinct counts are not a streaming aggregate, so the stream keeps exact
per-(code, hour, patient) reading counts in its state store and emits the
keys that changed in each micro-batch to a change log; the hourly figures
are then the latest count of every key, folded per (code, hour).  There is
no watermark: a reading arriving late still updates its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestack.functions.temporal import iso_instant
from carestack.session import ensure_utc

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_hourly_counts(spark: SparkSession, observations_path: str, schema: T.StructType,
                        changelog_path: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = None,
                        allowed_lateness: str | None = None) -> StreamingQuery:
    """Start the counting stream.  Without ``allowed_lateness`` every late
    reading still counts and the state keeps every key; with it (for
    example ``"7 days"``) hours older than the watermark are finalised and
    dropped from the state, and readings later than that are not counted."""
    ensure_utc(spark)
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    obs = reader.parquet(observations_path).withColumn("__d", iso_instant(F.col("date")))
    if allowed_lateness:
        obs = obs.withWatermark("__d", allowed_lateness)
    keyed = obs.where(F.col("__d").isNotNull()).groupBy(
        "code", F.window("__d", "1 hour").start.alias("window_start"), "patient").agg(
        F.count(F.lit(1)).alias("readings"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(changelog_path))

    writer = (keyed.writeStream.outputMode("update").foreachBatch(append_changes)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def hourly_counts(spark: SparkSession, changelog_path: str) -> DataFrame:
    """(code, window_start, readings, patients) from the change log: the
    latest count of each (code, hour, patient), folded per (code, hour).
    A batch replayed after a failure rewrites the same counts, so taking
    the latest is idempotent."""
    log = spark.read.parquet(changelog_path)
    latest = log.groupBy("code", "window_start", "patient").agg(
        F.max_by("readings", "batch_id").alias("readings"))
    return latest.groupBy("code", "window_start").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.count("patient").cast("bigint").alias("patients"))
