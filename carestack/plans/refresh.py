"""All four stages over one raw drop, each reading only the newest complete
snapshot of the stage before it, all stamped with one run time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.plans.cleanse_run import cleanse_latest_snapshot
from carestack.plans.ingest import ingest_raw_exports
from carestack.plans.mart import build_star_mart
from carestack.plans.publish import publish_latest_snapshot
from carestack.sources import storage
from carestack.sources.snapshots import is_complete, run_folder


class StageFailed(RuntimeError):
    """A stage did not finish; later stages were not started."""


@dataclass(frozen=True)
class Zones:
    raw: str
    stage1: str
    stage2: str
    mart: str
    database: str


# Lists the exports of a stage-one run that could not be ingested.
FAILED_FILES = "FAILED_EXPORTS"


def refresh_all_stages(spark: SparkSession, zones: Zones, run_ts: datetime,
                       without_failed: bool = False) -> DataFrame:
    """Ingest, cleanse, publish and build the mart; returns the fact as
    registered.  A stage that fails stops the refresh.  A rerun with the same
    run time keeps the stages that are complete.  It stops again while exports
    of that run are missing, unless ``without_failed`` lets it go on with the
    others."""
    stage1 = run_folder(zones.stage1, run_ts)[1]
    if not is_complete(spark, stage1):
        status = ingest_raw_exports(spark, zones.raw, zones.stage1, run_ts)
        failed = [r.table_name for r in status.where(F.col("status") != "ok").select("table_name").collect()]
        if failed:
            storage.write_text_file(spark, f"{stage1}/{FAILED_FILES}", "\n".join(failed), overwrite=True)
    if not without_failed and storage.exists(spark, f"{stage1}/{FAILED_FILES}"):
        names = [r.value for r in spark.read.text(f"{stage1}/{FAILED_FILES}").collect()]
        raise StageFailed(f"ingest failed for {names}")
    if not is_complete(spark, run_folder(zones.stage2, run_ts)[1]):
        cleanse_latest_snapshot(spark, zones.stage1, zones.stage2, run_ts)
    publish_latest_snapshot(spark, zones.stage2, zones.database)
    build_star_mart(spark, zones.database, zones.mart, run_ts)
    return spark.table(f"`{zones.database}`.`fact_patient_e`")
