"""Continuous type-2 history for patients.

The history lies in buckets by patient id.  Every micro-batch of the file
stream is cleansed and merged with the buckets that its ids fall in, and only
these are written, to a folder named by the batch id, completion marker last.
The newest folder that holds a bucket has all of it.  Now and then a batch
writes every bucket, so that reading never looks far back.  A batch replayed
after a failure finds its folder complete and is skipped, so each batch is
applied exactly once; earlier folders are never touched.  Those before the
newest whole one are not read any more.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestack.operators.cleanse import cleanse_table, strip_commas
from carestack.operators.scd2 import prepare_batch, scd2_initial_load, scd2_merge
from carestack.session import ensure_utc
from carestack.sources import storage
from carestack.sources.listing import COMPLETION_MARKER
from carestack.sources.snapshots import mark_complete
from carestack.tables import PATIENTS

ARRIVAL = "__arrival"
BATCH_FOLDER = "batch_{:012d}"
# How a batch names its layout: with all buckets, or with those that changed.
WHOLE, CHANGED = "all", "changed"
# A bucket is what a change of one patient rewrites.
BUCKETS, WHOLE_EVERY = 256, 100


def _now(_: int) -> datetime:
    return datetime.now(timezone.utc)


def bucket_of(key: str, buckets: int) -> Column:
    """The number of the bucket that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def history_buckets(spark: SparkSession, history_root: str) -> tuple[int, dict[int, str], int] | None:
    """``(buckets, folder of each bucket that has rows, batches since all were written)``, or None without a history."""
    root, found, count = history_root.rstrip("/"), {}, None
    done = sorted((name for name, is_dir in storage.list_children(spark, root)
                   if is_dir and storage.exists(spark, f"{root}/{name}/{COMPLETION_MARKER}")), reverse=True)
    for age, batch in enumerate(done):
        for layout, is_dir in storage.list_children(spark, f"{root}/{batch}/patients"):
            if not is_dir or not layout.startswith("layout="):
                continue
            written, number = layout.removeprefix("layout=").split("-")
            count = int(number)
            for name, _ in storage.list_children(spark, f"{root}/{batch}/patients/{layout}"):
                found.setdefault(int(name.split("=")[1]), f"{root}/{batch}/patients/{layout}/{name}")
            if written == WHOLE:
                return count, found, age
    return None


def last_changes(rows: DataFrame) -> DataFrame:
    """The row of each id that arrived last, by file time, path and row position."""
    if ARRIVAL not in rows.columns:
        return rows
    columns = [c for c in rows.columns if c != ARRIVAL]
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*columns), ARRIVAL).alias("__row"))
    return latest.select("__row.*")


def apply_patient_batch(spark: SparkSession, rows: DataFrame, batch_id: int, history_root: str,
                        run_ts: datetime, seed_history: str | None = None, buckets: int = BUCKETS,
                        whole_every: int = WHOLE_EVERY) -> None:
    """Merge one micro-batch into the buckets of the history that it touches.

    ``buckets`` counts for the first batch; later ones keep its number.  The
    first batch and every ``whole_every``-th after it write all buckets.
    """
    root = history_root.rstrip("/")
    target = f"{root}/{BATCH_FOLDER.format(batch_id)}"
    if storage.exists(spark, f"{target}/{COMPLETION_MARKER}"):
        return
    batch = cleanse_table(strip_commas(last_changes(rows)), PATIENTS, source_file=f"stream batch {batch_id}",
                          run_ts=run_ts, dedupe=True)
    batch = prepare_batch(batch, ["id"])
    stored = history_buckets(spark, root)
    count, folders, age = stored or (buckets, {}, 0)
    whole = stored is None or age + 1 >= whole_every
    if stored is None:
        history = spark.read.parquet(seed_history) if seed_history is not None else None
    else:
        touched = {r[0] for r in batch.select(bucket_of("id", count)).distinct().collect()}
        paths = [path for bucket, path in sorted(folders.items()) if whole or bucket in touched]
        history = spark.read.parquet(*paths) if paths else None
    merged = (scd2_merge(history, batch, ["id"], run_ts) if history is not None
              else scd2_initial_load(batch, ["id"], validate=False))
    layout = F.lit(f"{WHOLE if whole else CHANGED}-{count}")
    placed = merged.withColumns({"layout": layout, "bucket": bucket_of("id", count)})
    placed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("layout", "bucket").parquet(
        f"{target}/patients")
    mark_complete(spark, target)


def start_patient_upserts(spark: SparkSession, landing: str, history_root: str, checkpoint: str,
                          schema: T.StructType | None = None,
                          run_ts_for: Callable[[int], datetime] = _now,
                          seed_history: str | None = None,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Stream patient files from ``landing`` into the history snapshots."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema or T._parse_datatype_string(PATIENTS.raw_schema))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing).withColumn(ARRIVAL, F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        apply_patient_batch(spark, batch, batch_id, history_root, run_ts_for(batch_id),
                            seed_history)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_history(spark: SparkSession, history_root: str) -> DataFrame:
    """All versions of all patients, from the newest folder of each bucket."""
    stored = history_buckets(spark, history_root)
    if stored is None:
        raise FileNotFoundError(f"no complete history under {history_root}")
    return spark.read.parquet(*stored[1].values())
