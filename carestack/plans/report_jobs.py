"""Report jobs over a folder of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestack.operators import analytics as A
from carestack.session import ensure_utc
from carestack.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def encounters_by_org_month(spark: SparkSession, root: str) -> DataFrame:
    return A.encounters_by_org_month(_t(spark, root, "encounters"))


def payer_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.payer_coverage_summary(_t(spark, root, "encounters"), _t(spark, root, "payers"))


def observation_stats_by_code(spark: SparkSession, root: str) -> DataFrame:
    return A.observation_stats_by_code(_t(spark, root, "observations"))


def latest_observation_per_patient_code(spark: SparkSession, root: str) -> DataFrame:
    return A.latest_observation_per_patient_code(_t(spark, root, "observations"))


def patient_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.patient_activity_summary(*[_t(spark, root, n) for n in (
        "patients", "encounters", "observations", "procedures", "conditions")])


def readmissions_30_day(spark: SparkSession, root: str) -> DataFrame:
    return A.readmissions_30_day(_t(spark, root, "encounters"))


def condition_prevalence_by_county(spark: SparkSession, root: str) -> DataFrame:
    return A.condition_prevalence_by_county(_t(spark, root, "patients"),
                                            _t(spark, root, "conditions"))


def top_codes_per_category(spark: SparkSession, root: str) -> DataFrame:
    return A.top_codes_per_category(_t(spark, root, "observations"))


def observation_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    return A.observation_value_outliers(_t(spark, root, "observations"))


def encounter_cost_by_class_year(spark: SparkSession, root: str) -> DataFrame:
    return A.encounter_cost_by_class_year(_t(spark, root, "encounters"))


def daily_inpatient_census(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_inpatient_census(_t(spark, root, "encounters"))


def observation_panels_per_encounter(spark: SparkSession, root: str) -> DataFrame:
    return A.observation_panels_per_encounter(_t(spark, root, "observations"))


def encounter_episodes(spark: SparkSession, root: str) -> DataFrame:
    return A.encounter_episodes(_t(spark, root, "encounters"))


def provider_encounter_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return A.provider_encounter_reconciliation(_t(spark, root, "providers"),
                                               _t(spark, root, "encounters"))


def encounter_patient_mismatch(spark: SparkSession, root: str) -> DataFrame:
    children = {n: _t(spark, root, n) for n in ("observations", "procedures", "conditions")}
    return A.encounter_patient_mismatch(children, _t(spark, root, "encounters"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states each report independently; the tests compare the jobs with it.
# ---------------------------------------------------------------------------

_ISO = r"CASE WHEN regexp_matches(trim({c}), '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z$') " \
       r"THEN try_strptime(trim({c}), '%Y-%m-%dT%H:%M:%SZ') END"
_ENC_ONE_PER_ID = "(SELECT DISTINCT ON (id) * FROM encounters)"
_NUMERIC = (r"(SELECT *, CAST(trim(value) AS DOUBLE) AS v FROM observations "
            r"WHERE trim(type) = 'numeric' "
            r"AND regexp_matches(trim(value), '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$'))")

ENCOUNTERS_BY_ORG_MONTH_SQL = f"""
SELECT organization, CAST(date_trunc('month', s) AS DATE) AS month, count(*) AS encounters,
       count(DISTINCT patient) AS patients, sum(total_claim_cost) AS total_claim_cost,
       sum(payer_coverage) AS payer_coverage,
       sum(total_claim_cost) - sum(payer_coverage) AS uncovered_cost
FROM (SELECT *, {_ISO.format(c='start')} AS s FROM {_ENC_ONE_PER_ID})
WHERE s IS NOT NULL
GROUP BY ALL
"""

PAYER_COVERAGE_SUMMARY_SQL = f"""
SELECT e.payer, (SELECT min(p.name) FROM payers p WHERE p.id = e.payer) AS payer_name,
       count(*) AS encounters, sum(total_claim_cost) AS total_claim_cost,
       sum(payer_coverage) AS payer_coverage,
       CASE WHEN sum(total_claim_cost) <> 0 THEN sum(payer_coverage) / sum(total_claim_cost) END
           AS coverage_ratio
FROM {_ENC_ONE_PER_ID} e
GROUP BY e.payer
"""

OBSERVATION_STATS_BY_CODE_SQL = f"""
SELECT code, units, count(*) AS n, avg(v) AS mean, min(v) AS min_value, max(v) AS max_value,
       stddev_samp(v) AS stddev
FROM {_NUMERIC}
GROUP BY code, units
"""

LATEST_OBSERVATION_PER_PATIENT_CODE_SQL = f"""
WITH o AS (SELECT patient, code, {_ISO.format(c='date')} AS d, trim(value) AS v FROM observations),
     k AS (SELECT patient, code, max(d) AS latest_date, count(*) AS readings
           FROM o WHERE d IS NOT NULL GROUP BY patient, code)
SELECT k.patient, k.code, k.latest_date,
       (SELECT min(o.v) FROM o WHERE o.patient = k.patient AND o.code = k.code
                                 AND o.d = k.latest_date) AS value,
       k.readings
FROM k
"""

PATIENT_ACTIVITY_SUMMARY_SQL = f"""
WITH e AS (SELECT id, patient, {_ISO.format(c='start')} AS s FROM {_ENC_ONE_PER_ID})
SELECT p.id,
       (SELECT count(*) FROM e WHERE e.patient = p.id) AS encounters,
       (SELECT count(*) FROM observations o WHERE o.patient = p.id) AS observations,
       (SELECT count(*) FROM procedures r WHERE r.patient = p.id) AS procedures,
       (SELECT count(*) FROM conditions c WHERE c.patient = p.id) AS conditions,
       (SELECT min(s) FROM e WHERE e.patient = p.id) AS first_encounter,
       (SELECT max(s) FROM e WHERE e.patient = p.id) AS last_encounter
FROM (SELECT DISTINCT id FROM patients WHERE id IS NOT NULL) p
"""

READMISSIONS_30_DAY_SQL = f"""
WITH e AS (SELECT id, patient, {_ISO.format(c='start')} AS s, {_ISO.format(c='stop')} AS t,
                  lower(trim(encounterclass)) = 'inpatient' AS inpatient
           FROM {_ENC_ONE_PER_ID}),
     a AS (SELECT * FROM e WHERE inpatient AND s IS NOT NULL AND t IS NOT NULL),
     b AS (SELECT * FROM e WHERE inpatient AND s IS NOT NULL),
     m AS (SELECT a.id AS aid, b.id AS bid, b.s AS bs,
                  row_number() OVER (PARTITION BY a.id ORDER BY b.s, b.id) AS rk
           FROM a JOIN b ON a.patient = b.patient AND b.id <> a.id
                        AND b.s >= a.t AND b.s <= a.t + INTERVAL 30 DAY)
SELECT a.id AS encounter_id, a.patient, m.bid AS readmission_id,
       CAST(floor((epoch(m.bs) - epoch(a.t)) / 3600) AS BIGINT) AS hours_to_readmission
FROM a LEFT JOIN m ON m.aid = a.id AND m.rk = 1
"""

CONDITION_PREVALENCE_BY_COUNTY_SQL = """
WITH p AS (SELECT DISTINCT ON (id) id, trim(county) AS county FROM patients WHERE id IS NOT NULL),
     n AS (SELECT county, count(*) AS patients_in_county FROM p GROUP BY county),
     w AS (SELECT p.county, c.code, count(DISTINCT p.id) AS patients_with
           FROM conditions c JOIN p ON c.patient = p.id GROUP BY p.county, c.code)
SELECT w.county, w.code, w.patients_with, n.patients_in_county,
       w.patients_with / n.patients_in_county AS prevalence
FROM w JOIN n ON w.county IS NOT DISTINCT FROM n.county
"""

TOP_CODES_PER_CATEGORY_SQL = """
SELECT category, code, rank, rows, share FROM (
  SELECT category, code, count(*) AS rows,
         CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, code) AS INTEGER)
             AS rank,
         count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
  FROM observations GROUP BY category, code)
WHERE rank <= 5
"""

OBSERVATION_VALUE_OUTLIERS_SQL = f"""
WITH r AS {_NUMERIC},
     m AS (SELECT code, median(v) AS median FROM r GROUP BY code),
     d AS (SELECT r.*, m.median, abs(r.v - m.median) AS dev FROM r JOIN m USING (code)),
     a AS (SELECT code, median(dev) AS mad FROM d GROUP BY code)
SELECT patient, encounter, date, code, v AS value, median, mad, dev / mad AS score
FROM d JOIN a USING (code)
WHERE mad > 0 AND dev > 5 * mad
"""

ENCOUNTER_COST_BY_CLASS_YEAR_SQL = f"""
SELECT lower(trim(encounterclass)) AS encounterclass, CAST(year(s) AS INTEGER) AS year,
       count(*) AS encounters, avg(base_encounter_cost) AS mean_base_cost,
       avg(total_claim_cost) AS mean_total_claim_cost, max(total_claim_cost) AS max_total_claim_cost,
       avg(payer_coverage) AS mean_payer_coverage
FROM (SELECT *, {_ISO.format(c='start')} AS s FROM {_ENC_ONE_PER_ID})
WHERE s IS NOT NULL
GROUP BY ALL
"""

ENCOUNTER_EPISODES_SQL = f"""
WITH RECURSIVE e AS (
  SELECT patient, id, s, coalesce(t, s) AS t,
         row_number() OVER (PARTITION BY patient ORDER BY s, id) AS k
  FROM (SELECT patient, id, {_ISO.format(c='start')} AS s, {_ISO.format(c='stop')} AS t
        FROM {_ENC_ONE_PER_ID}) WHERE s IS NOT NULL),
walk AS (
  SELECT patient, k, s, t, 1 AS episode_no, t AS reach FROM e WHERE k = 1
  UNION ALL
  SELECT e.patient, e.k, e.s, e.t,
         CASE WHEN e.s > w.reach + INTERVAL 24 HOUR THEN w.episode_no + 1 ELSE w.episode_no END,
         CASE WHEN e.s > w.reach + INTERVAL 24 HOUR THEN e.t ELSE greatest(w.reach, e.t) END
  FROM walk w JOIN e ON e.patient = w.patient AND e.k = w.k + 1)
SELECT patient, CAST(episode_no AS INTEGER) AS episode_no, min(s) AS first_start,
       max(t) AS last_stop, count(*) AS encounters
FROM walk GROUP BY patient, episode_no
"""

PROVIDER_ENCOUNTER_RECONCILIATION_SQL = """
SELECT p.id AS provider_id, p.encounters AS declared_encounters,
       (SELECT count(DISTINCT e.id) FROM encounters e WHERE e.provider = p.id) AS counted_encounters,
       p.encounters - (SELECT count(DISTINCT e.id) FROM encounters e WHERE e.provider = p.id)
           AS difference
FROM providers p
"""

ENCOUNTER_PATIENT_MISMATCH_SQL = f"""
WITH e AS (SELECT id, patient FROM {_ENC_ONE_PER_ID}),
     c AS (SELECT 'observations' AS child_table, patient, encounter FROM observations
           UNION ALL SELECT 'procedures', patient, encounter FROM procedures
           UNION ALL SELECT 'conditions', patient, encounter FROM conditions)
SELECT c.child_table, c.patient, c.encounter, e.patient AS encounter_patient
FROM c JOIN e ON c.encounter = e.id
WHERE c.patient IS DISTINCT FROM e.patient
"""


def approx_distinct_patients_per_org(spark: SparkSession, root: str) -> DataFrame:
    from carestack.operators.approx import approx_distinct_patients_per_org as run

    return run(_t(spark, root, "encounters"))


def approx_value_quantiles_by_code(spark: SparkSession, root: str) -> DataFrame:
    from carestack.operators.approx import approx_value_quantiles_by_code as run

    return run(_t(spark, root, "observations"))


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    from carestack.operators.identity import patient_identity_clusters as run

    return run(_t(spark, root, "patients"))


def encounter_cost_model(spark: SparkSession, root: str) -> DataFrame:
    from carestack.operators.model import encounter_cost_model as run

    return run(_t(spark, root, "encounters"))


def length_of_stay_by_class(spark: SparkSession, root: str) -> DataFrame:
    return A.length_of_stay_by_class(_t(spark, root, "encounters"))


LENGTH_OF_STAY_BY_CLASS_SQL = f"""
SELECT encounterclass, count(*) AS encounters, avg(h) AS mean_hours, median(h) AS median_hours,
       max(h) AS max_hours
FROM (SELECT lower(trim(encounterclass)) AS encounterclass,
             (epoch({_ISO.format(c='stop')}) - epoch({_ISO.format(c='start')})) / 3600.0 AS h
      FROM {_ENC_ONE_PER_ID}
      WHERE {_ISO.format(c='start')} IS NOT NULL AND {_ISO.format(c='stop')} IS NOT NULL
        AND {_ISO.format(c='stop')} >= {_ISO.format(c='start')})
GROUP BY encounterclass
"""

DAILY_INPATIENT_CENSUS_SQL = r"""
WITH moments AS (
  SELECT DISTINCT id, organization, patient,
         CASE WHEN regexp_full_match(trim(start), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(trim(start), '%Y-%m-%dT%H:%M:%SZ') END AS s,
         CASE WHEN regexp_full_match(trim(stop), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(trim(stop), '%Y-%m-%dT%H:%M:%SZ') END AS e
  FROM encounters WHERE lower(trim(encounterclass)) = 'inpatient'),
days AS (
  SELECT organization, patient, unnest(generate_series(
           date_trunc('day', s - INTERVAL 1 MICROSECOND) + INTERVAL 1 DAY,
           e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
  FROM moments WHERE s IS NOT NULL AND e IS NOT NULL)
SELECT organization, midnight::DATE AS census_date, count(DISTINCT patient) AS inpatients,
       count(*) AS stays
FROM days GROUP BY ALL
"""
