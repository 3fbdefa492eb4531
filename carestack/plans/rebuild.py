"""Rebuild the history of a table from a series of full snapshots.

Runs that wrote every row as current, without merging, still hold the history
between them.  All complete runs are read in one scan, and the rebuilt history
is written to a new run folder, which later merges then continue from.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.functions.temporal import run_time_of
from carestack.operators.scd2 import history_from_snapshots
from carestack.session import ensure_utc
from carestack.sources import storage
from carestack.sources.listing import complete_runs
from carestack.sources.snapshots import run_folder, snapshot_write


def snapshot_rows(spark: SparkSession, zone_root: str, table: str) -> DataFrame:
    """Rows of a table in all complete runs that hold it, with ``run_time``.
    Columns that a run lacks are NULL there."""
    root = zone_root.rstrip("/")
    paths = [f"{root}/{run}/{table}" for run in complete_runs(spark, root)]
    paths = [path for path in paths if storage.exists(spark, path)]
    if not paths:
        raise FileNotFoundError(f"no complete run under {root} holds {table}")
    run_id = F.regexp_extract(F.col("_metadata.file_path"), rf"/(\d{{8}}_\d{{6}})/{table}/[^/]*$", 1)
    return spark.read.option("mergeSchema", True).parquet(*paths).withColumn("run_time", run_time_of(run_id))


def rebuild_history(spark: SparkSession, zone_root: str, dest_root: str, table: str,
                    keys: Sequence[str], run_ts: datetime) -> DataFrame:
    """Write the history of ``table`` to a new run under ``dest_root`` and
    return it.  Unfinished runs are ignored, and no snapshot is changed."""
    ensure_utc(spark)
    history = history_from_snapshots(snapshot_rows(spark, zone_root, table), keys, "run_time")
    snapshot_write(spark, {table: history}, dest_root, run_ts)
    return spark.read.parquet(f"{run_folder(dest_root, run_ts)[1]}/{table}")
