"""Type-2 history jobs for patients: the stored history is the previous
snapshot's ``patient_history``; the batch is the new patients export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestack.operators import scd2
from carestack.operators.coverage import coverage_history, encounter_coverage_check as coverage_check
from carestack.plans.cleanse_jobs import cleansed_table, patient_batch
from carestack.session import DEFAULT_RUN_TS, UTC, ensure_utc
from carestack.tables import read_table

PATIENT_KEY = ["id"]
# Moment the point-in-time job rebuilds by default.
DEFAULT_AS_OF = datetime(2025, 10, 1, 0, 0, 0, tzinfo=UTC)


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "patient_history")


def merged_patient_history(spark: SparkSession, root: str,
                           run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return scd2.scd2_merge(patient_history(spark, root), patient_batch(spark, root, run_ts),
                           PATIENT_KEY, run_ts)


def scd2_merge_patients(spark: SparkSession, root: str) -> DataFrame:
    return merged_patient_history(spark, root)


def scd2_changed_patients(spark: SparkSession, root: str) -> DataFrame:
    return scd2.scd2_changed(patient_history(spark, root), patient_batch(spark, root), PATIENT_KEY)


def scd2_expired_patients(spark: SparkSession, root: str,
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    history = patient_history(spark, root)
    changed = scd2.scd2_changed(history, patient_batch(spark, root, run_ts), PATIENT_KEY)
    return scd2.scd2_expired(history, changed, PATIENT_KEY, run_ts)


def scd2_unchanged_patients(spark: SparkSession, root: str) -> DataFrame:
    history = patient_history(spark, root)
    changed = scd2.scd2_changed(history, patient_batch(spark, root), PATIENT_KEY)
    return scd2.scd2_unchanged(history, changed, PATIENT_KEY)


def scd2_initial_load_patients(spark: SparkSession, root: str) -> DataFrame:
    batch = cleansed_table(spark, root, "patients", DEFAULT_RUN_TS, strip=True)
    return scd2.scd2_initial_load(batch, PATIENT_KEY)


def current_patient_versions(spark: SparkSession, root: str) -> DataFrame:
    return scd2.current_versions(patient_history(spark, root))


def point_in_time_patients(spark: SparkSession, root: str,
                           as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return scd2.point_in_time(patient_history(spark, root), as_of)


def history_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return scd2.history_change_counts(patient_history(spark, root))


def scd2_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return scd2.scd2_integrity_check(patient_history(spark, root), PATIENT_KEY)


def payer_transition_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every patient's payer coverage, from the coverage periods."""
    return coverage_history(cleansed_table(spark, root, "payer_transitions"))


def encounter_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each encounter was billed to a payer that covered its patient then."""
    return coverage_check(read_table(spark, root, "encounters"), payer_transition_history(spark, root))


PAYER_TRANSITION_HISTORY_SQL = r"""
WITH cells AS (
  SELECT DISTINCT coalesce(trim(patient), 'null') AS patient, coalesce(trim(memberid), 'null') AS memberid,
         coalesce(trim(payer), 'null') AS payer, coalesce(trim(secondary_payer), 'null') AS secondary_payer,
         coalesce(trim(plan_ownership), 'null') AS plan_ownership, coalesce(trim(owner_name), 'null') AS owner_name,
         CASE WHEN regexp_full_match(trim(start_date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(trim(start_date), '%Y-%m-%dT%H:%M:%SZ') END AS s,
         CASE WHEN regexp_full_match(trim(end_date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(trim(end_date), '%Y-%m-%dT%H:%M:%SZ') END AS e
  FROM payer_transitions),
periods AS (
  SELECT *, least(e, lead(s) OVER (PARTITION BY patient ORDER BY s, e NULLS LAST, memberid, payer, secondary_payer,
                                   plan_ownership, owner_name)) AS until
  FROM cells WHERE s IS NOT NULL AND (e IS NULL OR e > s)),
marked AS (
  SELECT *, coalesce(lag(until) OVER w = s AND lag(memberid) OVER w = memberid AND lag(payer) OVER w = payer
                     AND lag(secondary_payer) OVER w = secondary_payer AND lag(plan_ownership) OVER w = plan_ownership
                     AND lag(owner_name) OVER w = owner_name, false) AS goes_on
  FROM periods WHERE until IS NULL OR until > s WINDOW w AS (PARTITION BY patient ORDER BY s)),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY patient ORDER BY s) AS version FROM marked)
SELECT patient, memberid, payer, secondary_payer, plan_ownership, owner_name, min(s) AS effective_date,
       CASE WHEN bool_or(until IS NULL) THEN TIMESTAMP '2300-01-01 00:00:00' ELSE max(until) END AS end_date,
       bool_or(until IS NULL) AS is_current
FROM numbered GROUP BY patient, version, memberid, payer, secondary_payer, plan_ownership, owner_name
"""

ENCOUNTER_COVERAGE_CHECK_SQL = rf"""
WITH coverage AS ({PAYER_TRANSITION_HISTORY_SQL}),
billed AS (
  SELECT DISTINCT id AS encounter_id, patient, payer, payer_coverage,
         CASE WHEN regexp_full_match(trim(start), '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
              THEN try_strptime(trim(start), '%Y-%m-%dT%H:%M:%SZ') END AS at
  FROM encounters)
SELECT b.encounter_id, b.patient, b.payer, b.payer_coverage, c.payer AS covering_payer, c.memberid,
       CASE WHEN b.at IS NULL THEN 'undated' WHEN c.patient IS NULL THEN 'uncovered' WHEN b.payer IS NULL THEN 'unbilled'
            WHEN trim(b.payer) = nullif(c.payer, 'null') THEN 'primary'
            WHEN trim(b.payer) = nullif(c.secondary_payer, 'null') THEN 'secondary' ELSE 'mismatch' END AS status
FROM billed b LEFT JOIN coverage c
  ON c.patient = trim(b.patient) AND c.patient <> 'null' AND c.effective_date <= b.at AND b.at < c.end_date
"""


# Reference SQL (DuckDB dialect) over the stored ``patient_history``.

CURRENT_PATIENT_VERSIONS_SQL = "SELECT * FROM patient_history WHERE is_current"

POINT_IN_TIME_PATIENTS_SQL = """
SELECT * FROM patient_history
WHERE effective_date <= TIMESTAMPTZ '2025-10-01 00:00:00+00'
  AND TIMESTAMPTZ '2025-10-01 00:00:00+00' < end_date
"""

HISTORY_CHANGE_COUNTS_SQL = """
WITH t AS (SELECT effective_date AS change_time FROM patient_history WHERE effective_date IS NOT NULL
           UNION
           SELECT end_date FROM patient_history
           WHERE end_date IS NOT NULL AND end_date <> TIMESTAMPTZ '2300-01-01 00:00:00+00')
SELECT change_time,
       (SELECT count(*) FROM patient_history h WHERE h.effective_date = t.change_time) AS opened,
       (SELECT count(*) FROM patient_history h WHERE h.end_date = t.change_time) AS closed,
       (SELECT count(*) FROM patient_history h
        WHERE h.effective_date = t.change_time AND h.is_current) AS current_opened
FROM t
"""

SCD2_INTEGRITY_CHECK_SQL = """
WITH h AS (SELECT row_number() OVER () AS rid, * FROM patient_history),
     per_id AS (SELECT id, count(*) FILTER (WHERE is_current) AS cur,
                       max(effective_date) AS latest FROM h GROUP BY id)
SELECT
  (SELECT count(DISTINCT id) FROM h) AS ids,
  (SELECT count(*) FROM h) AS versions,
  (SELECT count(*) FROM h WHERE is_current) AS current_rows,
  (SELECT count(*) FROM per_id WHERE cur = 0) AS ids_without_current,
  (SELECT count(*) FROM per_id WHERE cur > 1) AS ids_with_many_current,
  (SELECT count(*) FROM h a JOIN h b ON a.id = b.id AND a.rid < b.rid
     AND a.effective_date < b.end_date AND b.effective_date < a.end_date) AS overlapping_pairs,
  (SELECT count(*) FROM h JOIN per_id p USING (id)
     WHERE h.effective_date IS DISTINCT FROM p.latest
       AND NOT EXISTS (SELECT 1 FROM h g WHERE g.id = h.id AND g.effective_date = h.end_date)) AS gaps,
  (SELECT count(*) FROM h
     WHERE (is_current AND end_date IS DISTINCT FROM TIMESTAMPTZ '2300-01-01 00:00:00+00')
        OR (NOT is_current AND end_date = TIMESTAMPTZ '2300-01-01 00:00:00+00')) AS bad_current
"""


def _batch_sql(source_file: str) -> str:
    from carestack.plans.cleanse_jobs import cleanse_sql

    return f"(SELECT DISTINCT * FROM ({cleanse_sql('patients', source_file, strip=True)}))"


_PATIENT_BUSINESS = ("id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix",
                     "first", "middle", "last", "suffix", "maiden", "marital", "race",
                     "ethnicity", "gender", "birthplace", "address", "city", "state", "county",
                     "fips", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage",
                     "income")
_TIMESTAMPS = ("birthdate", "deathdate")


def _as_text(side: str, c: str) -> str:
    value = f"CAST({side}.{c} AS TIMESTAMP)" if c in _TIMESTAMPS else f"{side}.{c}"
    return f"coalesce(CAST({value} AS VARCHAR), '')"


_DIFFERS = " OR ".join(f"{_as_text('b', c)} <> {_as_text('h', c)}" for c in _PATIENT_BUSINESS)


def scd2_patients_sql(source_file: str = "{source_file}") -> dict[str, str]:
    """Reference SQL of the merge family at the default run time."""
    b = _batch_sql(source_file)
    cur = "(SELECT * FROM patient_history WHERE is_current)"
    changed = (f"SELECT b.* FROM {b} b LEFT JOIN {cur} h ON h.id = b.id "
               f"WHERE h.id IS NULL OR {_DIFFERS}")
    changed_ids = f"(SELECT b.id FROM {b} b LEFT JOIN {cur} h ON h.id = b.id WHERE h.id IS NULL OR {_DIFFERS})"
    cols = ", ".join(f"h.{c}" for c in _PATIENT_BUSINESS)
    expired = (f"SELECT {cols}, h.source_file, h.ingestion_time, h.effective_date, "
               f"TIMESTAMPTZ '2026-01-01 00:00:00+00' AS end_date, false AS is_current "
               f"FROM {cur} h WHERE h.id IN {changed_ids}")
    unchanged = f"SELECT h.* FROM {cur} h WHERE h.id NOT IN {changed_ids}"
    closed = "SELECT * FROM patient_history WHERE NOT is_current"
    merge = (f"{closed} UNION ALL {unchanged} UNION ALL {expired} UNION ALL "
             f"SELECT * FROM ({changed})")
    return {"scd2_changed_patients": changed, "scd2_expired_patients": expired,
            "scd2_unchanged_patients": unchanged, "scd2_merge_patients": merge,
            "scd2_initial_load_patients": f"SELECT * FROM {b}"}


def patient_change_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes of which patients the new export changes."""
    return scd2.changed_columns(patient_history(spark, root), patient_batch(spark, root),
                                PATIENT_KEY)


def patient_change_columns_sql(source_file: str = "{source_file}") -> str:
    """Reference SQL of the column-level change log."""
    b = _batch_sql(source_file)
    cur = "(SELECT * FROM patient_history WHERE is_current)"
    parts = []
    for c in _PATIENT_BUSINESS:
        if c == "id":
            continue
        new = f"CAST(CAST(b.{c} AS TIMESTAMP) AS VARCHAR)" if c in _TIMESTAMPS \
            else f"CAST(b.{c} AS VARCHAR)"
        old = f"CAST(CAST(h.{c} AS TIMESTAMP) AS VARCHAR)" if c in _TIMESTAMPS \
            else f"CAST(h.{c} AS VARCHAR)"
        parts.append(f"SELECT b.id, '{c}' AS column_name, {old} AS stored_value, "
                     f"{new} AS new_value FROM {b} b JOIN {cur} h ON h.id = b.id "
                     f"WHERE {_as_text('b', c)} <> {_as_text('h', c)}")
    return "\nUNION ALL\n".join(parts)
