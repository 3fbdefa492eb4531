"""Stage one: copy every raw CSV export into a new run folder as all-text
CSV with commas deleted, one status row per file.

Each file is one Spark job (read, delete commas, write), so a large export is
read and written in parallel; the driver only walks the file list.  A file
that cannot be read, or two files sharing a base name, are reported as
failed and skipped; the run still completes and its marker comes last.
"""

from __future__ import annotations

import logging
import posixpath
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestack.operators.cleanse import strip_commas
from carestack.plans.concurrency import run_side_by_side
from carestack.sources import storage
from carestack.sources.csv import csv_sink, raw_csv_scan
from carestack.sources.csv_blocks import SPLIT_BYTES, split_csv_scan
from carestack.sources.snapshots import RunExistsError, is_complete, mark_complete, run_folder, \
    write_counted

log = logging.getLogger(__name__)

STATUS_SCHEMA = "table_name string, rows bigint, status string"


def discover_csv_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of files ending in '.csv' (case-sensitive) at any depth,
    empty files included."""
    return sorted(export_sizes(spark, root))


def export_sizes(spark: SparkSession, root: str) -> dict[str, int]:
    """Bytes of every raw export below ``root``, by path."""
    return {p: size for p, size in storage.list_files_recursive(spark, root) if p.endswith(".csv")}


def ingest_raw_exports(spark: SparkSession, source_root: str, target_root: str,
                       run_ts: datetime, multi_line: bool = True,
                       split_bytes: int = SPLIT_BYTES) -> DataFrame:
    run_id, run_path = run_folder(target_root, run_ts)
    if is_complete(spark, run_path):
        raise RunExistsError(f"stage-one run {run_id} is already complete")
    sizes = export_sizes(spark, source_root)
    files = sorted(sizes)
    base = {p: posixpath.basename(p)[: -len(".csv")] for p in files}
    clashes = {b for b, n in Counter(base.values()).items() if n > 1}
    def ingest_one(path: str) -> tuple[str, int, str]:
        name = base[path]
        if name in clashes:
            return name, 0, "failed"
        try:
            split = multi_line and sizes[path] > split_bytes
            df = strip_commas(split_csv_scan(spark, path) if split else raw_csv_scan(spark, path, multi_line=multi_line))
            if not df.columns:
                raise ValueError(f"{path} has no header")
            rows = write_counted(df, lambda d: csv_sink(d, f"{run_path}/{name}"))
            return name, rows, "ok"
        except Exception:
            log.exception("%s could not be ingested", path)
            return name, 0, "failed"

    statuses = run_side_by_side(files, ingest_one)
    mark_complete(spark, run_path)
    return spark.createDataFrame(statuses, STATUS_SCHEMA)
