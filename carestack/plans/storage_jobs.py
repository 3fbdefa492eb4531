"""Jobs over a stored file inventory (``file_listing``: path, size, modified)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestack.sources import listing
from carestack.tables import read_table


def csv_manifest(spark: SparkSession, root: str) -> DataFrame:
    return listing.csv_manifest(read_table(spark, root, "file_listing"))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return listing.latest_snapshot(read_table(spark, root, "file_listing"))


def expired_snapshots(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    return listing.expired_snapshots(read_table(spark, root, "file_listing"), keep=keep)


def snapshot_write_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write patients and encounters as one new run under the shared work
    folder; returns (run_id, table_name, rows)."""
    from carestack.session import DEFAULT_RUN_TS, work_folder
    from carestack.sources.snapshots import snapshot_write

    tables = {n: read_table(spark, root, n) for n in ("patients", "encounters")}
    return snapshot_write(spark, tables, work_folder(spark, "snapshots"), DEFAULT_RUN_TS)


def table_sink_register_providers(spark: SparkSession, root: str) -> DataFrame:
    """Write providers to a Parquet path, register it, read it back by name."""
    from carestack.session import work_folder
    from carestack.sources.catalog import table_sink_register

    path = work_folder(spark, "table-sink")
    return table_sink_register(read_table(spark, root, "providers"), "carestack", "providers", path)


# Reference SQL (DuckDB dialect) over the ``file_listing`` inventory.

_RUN_FILES = r"""
(SELECT path, size,
        regexp_replace(regexp_extract(path, '^(.*)/(cleaning_stage_1|cleaning_stage_2)/+([^/]+)/(.+)$', 1), '/+$', '') AS root,
        regexp_extract(path, '^(.*)/(cleaning_stage_1|cleaning_stage_2)/+([^/]+)/(.+)$', 2) AS zone,
        regexp_extract(path, '^(.*)/(cleaning_stage_1|cleaning_stage_2)/+([^/]+)/(.+)$', 3) AS run_id,
        regexp_extract(path, '^(.*)/(cleaning_stage_1|cleaning_stage_2)/+([^/]+)/(.+)$', 4) AS rest
 FROM file_listing
 WHERE regexp_matches(path, '^(.*)/(cleaning_stage_1|cleaning_stage_2)/+(\d{8}_\d{6})/(.+)$'))
"""
_RUNS = f"""
(SELECT root, zone, run_id, bool_or(rest = 'RUN_COMPLETE') AS complete,
        count(DISTINCT CASE WHEN contains(rest, '/') THEN split_part(rest, '/', 1) END) AS tables,
        sum(size) AS bytes
 FROM {_RUN_FILES} GROUP BY root, zone, run_id)
"""

CSV_MANIFEST_SQL = r"""
SELECT split_part(path, '/resource_folder/', 1) AS root, path,
       lower(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.csv$', '')) AS table_name,
       size AS size_bytes
FROM file_listing
WHERE contains(path, '/resource_folder/') AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.csv'
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT root, zone, max(run_id) AS run_id,
       arg_max(tables, run_id) AS tables, arg_max(bytes, run_id) AS bytes
FROM {_RUNS} WHERE complete GROUP BY root, zone
"""

EXPIRED_SNAPSHOTS_SQL = f"""
WITH r AS {_RUNS},
     c AS (SELECT *, row_number() OVER (PARTITION BY root, zone ORDER BY run_id DESC) AS rk
           FROM r WHERE complete),
     newest AS (SELECT root, zone, run_id AS newest FROM c WHERE rk = 1),
     expired AS (SELECT root, zone, run_id FROM c WHERE rk > 2
                 UNION ALL
                 SELECT r.root, r.zone, r.run_id FROM r JOIN newest USING (root, zone)
                 WHERE NOT r.complete AND r.run_id < newest.newest)
SELECT f.root, f.zone, f.run_id, f.path, f.size AS size_bytes
FROM {_RUN_FILES} f JOIN expired USING (root, zone, run_id)
"""
