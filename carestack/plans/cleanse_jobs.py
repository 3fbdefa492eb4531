"""Cleanse and profiling jobs over a folder of raw exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carestack.operators import cleanse as C
from carestack.operators import quality as Q
from carestack.operators.scd2 import check_batch_keys
from carestack.session import DEFAULT_RUN_TS, ensure_utc
from carestack.tables import RAW_EXPORTS, TABLES, read_table, table_path


def cleansed_table(spark: SparkSession, root: str, name: str, run_ts: datetime = DEFAULT_RUN_TS,
                   strip: bool = False, dedupe: bool = False) -> DataFrame:
    """One export cleansed by its declared rules and stamped with the run.
    ``strip`` first deletes commas, as the ingest stage leaves the text;
    ``dedupe`` collapses exact repeated rows."""
    ensure_utc(spark)
    raw = read_table(spark, root, name)
    if strip:
        raw = C.strip_commas(raw)
    return C.cleanse_table(raw, TABLES[name], source_file=table_path(root, name),
                           run_ts=run_ts, dedupe=dedupe)


def patient_batch(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The patients export as a history batch: commas deleted, cleansed,
    exact repeats collapsed, keys checked (NULL or conflicting ids raise)."""
    batch = cleansed_table(spark, root, "patients", run_ts, strip=True, dedupe=True)
    check_batch_keys(batch, ["id"])
    return batch


def raw_tables(spark: SparkSession, root: str, names=RAW_EXPORTS) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def cleanse_patients(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "patients")


def cleanse_encounters(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "encounters")


def cleanse_observations(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "observations")


def cleanse_procedures(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "procedures")


def cleanse_conditions(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "conditions")


def cleanse_organizations(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "organizations")


def cleanse_providers(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "providers")


def cleanse_payers(spark: SparkSession, root: str) -> DataFrame:
    return cleansed_table(spark, root, "payers")


def cleanse_payer_transitions(spark: SparkSession, root: str) -> DataFrame:
    """The coverage periods, typed and stamped; their own end is ``source_end_date``."""
    return cleansed_table(spark, root, "payer_transitions")


def strip_commas_encounters(spark: SparkSession, root: str) -> DataFrame:
    return C.strip_commas(read_table(spark, root, "encounters"))


def fill_and_trim_patients(spark: SparkSession, root: str) -> DataFrame:
    return C.fill_and_trim(read_table(spark, root, "patients"))


def parse_iso_timestamps_observations(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return C.parse_iso_timestamps(read_table(spark, root, "observations"))


def parse_date_strings_conditions(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return C.parse_date_strings(read_table(spark, root, "conditions"))


def split_alternatives_procedures(spark: SparkSession, root: str) -> DataFrame:
    return C.split_alternatives(read_table(spark, root, "procedures"))


def drop_redundant_patient_columns(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_redundant_columns(read_table(spark, root, "patients"),
                                    names=["drivers", "passport"], drop_all_null=True)


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    return C.dedupe_records(read_table(spark, root, "observations"))


def standardize_observation_types(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return C.standardize_types(read_table(spark, root, "observations"), C.OBSERVATION_TYPES)


def pattern_profile_exports(spark: SparkSession, root: str) -> DataFrame:
    return Q.pattern_profile_tables(raw_tables(spark, root))


def null_profile_exports(spark: SparkSession, root: str) -> DataFrame:
    return Q.null_profile(raw_tables(spark, root))


def duplicate_rows_exports(spark: SparkSession, root: str) -> DataFrame:
    keys = {n: (TABLES[n].key[0] if TABLES[n].key else None) for n in RAW_EXPORTS}
    return Q.duplicate_row_report(raw_tables(spark, root), keys)


def orphan_references_exports(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_references(raw_tables(spark, root))


def cleanse_loss_exports(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return Q.cleanse_loss_report(raw_tables(
        spark, root, ("patients", "encounters", "observations", "procedures", "conditions")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, exports as views under their own names).
# ---------------------------------------------------------------------------

_SEP = r"'\s+[oOóÓ][rR]\s+'"
_ISO_CELL = (r"CASE WHEN regexp_matches(trim({c}), '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z$') "
             r"THEN try_strptime(trim({c}), '%Y-%m-%dT%H:%M:%SZ') END")
_DAY_CELL = (r"CASE WHEN regexp_matches(trim({c}), '^\d{{4}}$') THEN try_strptime(trim({c}) || '-01-01', '%Y-%m-%d') "
             r"WHEN regexp_matches(trim({c}), '^\d{{4}}-\d{{2}}$') THEN try_strptime(trim({c}) || '-01', '%Y-%m-%d') "
             r"WHEN regexp_matches(trim({c}), '^\d{{4}}-\d{{2}}-\d{{2}}([ T].*)?$') THEN try_cast(trim({c}) AS TIMESTAMP) END")

STRIP_COMMAS_SQL = """
SELECT replace(id, ',', '') AS id, replace(start, ',', '') AS start, replace(stop, ',', '') AS stop,
       replace(patient, ',', '') AS patient, replace(organization, ',', '') AS organization,
       replace(provider, ',', '') AS provider, replace(payer, ',', '') AS payer,
       replace(encounterclass, ',', '') AS encounterclass, replace(code, ',', '') AS code,
       base_encounter_cost, total_claim_cost, payer_coverage,
       replace(reasoncode, ',', '') AS reasoncode,
       replace(reasondescription, ',', '') AS reasondescription,
       replace(description, ',', '') AS description
FROM encounters
"""

FILL_AND_TRIM_SQL = "SELECT " + ", ".join(
    [f"coalesce(trim({c}), 'null') AS {c}" for c in (
        "id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "middle",
        "last", "suffix", "maiden", "marital", "race", "ethnicity", "gender", "birthplace",
        "address", "city", "state", "county", "fips", "zip")]
    + ["lat", "lon", "healthcare_expenses", "healthcare_coverage", "income"]) + " FROM patients"

PARSE_ISO_TIMESTAMPS_SQL = f"""
SELECT {_ISO_CELL.format(c='date')} AS date, patient, encounter, category, code, description,
       value, units, type
FROM observations
"""

PARSE_DATE_STRINGS_SQL = f"""
SELECT {_DAY_CELL.format(c='start')} AS start, {_DAY_CELL.format(c='stop')} AS stop,
       patient, encounter, system, code, description
FROM conditions
"""

SPLIT_ALTERNATIVES_SQL = f"""
SELECT start, stop, patient, encounter, system, code, base_cost, reasoncode,
       trim(string_split_regex(reasondescription, {_SEP})[1]) AS reasondescription_part1,
       trim(string_split_regex(reasondescription, {_SEP})[2]) AS reasondescription_part2,
       trim(string_split_regex(description, {_SEP})[1]) AS description_part1,
       trim(string_split_regex(description, {_SEP})[2]) AS description_part2
FROM procedures
"""

STANDARDIZE_TYPES_SQL = rf"""
SELECT {_ISO_CELL.format(c='date')} AS date, patient, encounter, category, code, description,
       CASE WHEN regexp_matches(trim(value), '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$')
            THEN CAST(trim(value) AS DOUBLE) END AS value,
       units, type
FROM observations
"""

DEDUPE_RECORDS_SQL = """
SELECT DISTINCT trim(date) AS date, trim(patient) AS patient, trim(encounter) AS encounter,
       trim(category) AS category, trim(code) AS code, trim(description) AS description,
       trim(value) AS value, trim(units) AS units, trim(type) AS type
FROM observations
"""

DROP_REDUNDANT_COLUMNS_SQL = """
SELECT id, birthdate, deathdate, ssn, prefix, first, middle, last, suffix, maiden, marital, race,
       ethnicity, gender, birthplace, address, city, state, county, fips, zip, lat, lon,
       healthcare_expenses, healthcare_coverage, income
FROM patients
"""

_REFS = [("observations", "patient", "patients"), ("observations", "encounter", "encounters"),
         ("procedures", "patient", "patients"), ("procedures", "encounter", "encounters"),
         ("conditions", "patient", "patients"), ("conditions", "encounter", "encounters"),
         ("encounters", "patient", "patients"), ("encounters", "provider", "providers"),
         ("encounters", "organization", "organizations"), ("encounters", "payer", "payers"),
         ("providers", "organization", "organizations")]

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
       count({col}) AS rows_checked,
       count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}) NOT IN
                        (SELECT trim(id) FROM {p} WHERE id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND trim({col}) NOT IN
                        (SELECT trim(id) FROM {p} WHERE id IS NOT NULL)) AS orphan_keys
FROM {c}""" for c, col, p in _REFS)

_KEYED = {"patients": "id", "encounters": "id", "organizations": "id", "providers": "id",
          "payers": "id"}

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       {f"(SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {t}) GROUP BY id HAVING count(*) > 1))"
        if t in _KEYED else "CAST(NULL AS BIGINT)"} AS conflicting_keys
FROM {t}""" for t in RAW_EXPORTS)


def cleanse_sql(table: str, source_file: str = "{source_file}", strip: bool = False) -> str:
    """Reference SQL of a table's cleanse at the default run time, with the
    lineage text as given (a ``{source_file}`` placeholder by default)."""
    spec = TABLES[table]
    rules = spec.cleanse
    types = dict(part.strip().split(" ") for part in spec.raw_schema.split(","))

    def text(c: str) -> str:
        raw = f"replace({c}, ',', '')" if strip else c
        return f"coalesce(trim({raw}), 'null')"

    kept, parts = [], []
    for c in spec.columns:
        if types[c] != "string":
            kept.append(c)
        elif c in rules.iso_columns:
            kept.append(f"{_ISO_CELL.format(c=text(c))} AS {c}")
        elif c in rules.day_columns:
            kept.append(f"{_DAY_CELL.format(c=text(c))} AS {c}")
        elif c in rules.split_columns:
            parts += [f"trim(string_split_regex({text(c)}, {_SEP})[1]) AS {c}_part1",
                      f"trim(string_split_regex({text(c)}, {_SEP})[2]) AS {c}_part2"]
        else:
            kept.append(f"{text(c)} AS {c}")
    body = ", ".join(kept + parts)
    stamp = ("'" + source_file.replace("'", "''") + "' AS source_file, "
             "TIMESTAMP '2026-01-01 00:00:00' AS ingestion_time, "
             "TIMESTAMP '2026-01-01 00:00:00' AS effective_date, "
             "TIMESTAMP '2300-01-01 00:00:00' AS end_date, true AS is_current")
    if spec.surrogate_key:
        order = ", ".join(f"{c} NULLS FIRST" for c in spec.surrogate_order)
        return (f"SELECT row_number() OVER (ORDER BY {order}) AS {spec.surrogate_key}, *, {stamp} "
                f"FROM (SELECT {body} FROM {table})")
    return f"SELECT {body}, {stamp} FROM {table}"


_PROFILE_TYPES = {t: dict(part.strip().split(" ") for part in TABLES[t].raw_schema.split(","))
                  for t in RAW_EXPORTS}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS rows,
       count(*) - count({c}) AS nulls,
       {f"count(*) FILTER (WHERE regexp_matches({c}, '^[ \\t\\r\\n]*$'))" if ty == "string" else "0"}
           AS blanks,
       count(DISTINCT {c}) AS distinct_values
FROM {t}""" for t in RAW_EXPORTS for c, ty in _PROFILE_TYPES[t].items())

PATTERN_PROFILE_SQL = "\nUNION ALL\n".join(
    rf"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       coalesce(bool_or(regexp_matches(trim({c}), '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')), false)
           AS has_iso_timestamp,
       coalesce(bool_or(regexp_matches(trim({c}), '^\d{{4}}-\d{{2}}-\d{{2}}$')), false) AS has_date,
       coalesce(bool_or(regexp_matches(trim({c}), {_SEP})), false) AS has_separator
FROM {t}""" for t in RAW_EXPORTS for c, ty in _PROFILE_TYPES[t].items() if ty == "string")

_LOSS_COLUMNS = [(t, c, rule) for t in ("patients", "encounters", "observations", "procedures",
                                        "conditions")
                 for c in TABLES[t].columns
                 for rule in ([_ISO_CELL] if c in TABLES[t].cleanse.iso_columns else
                              [_DAY_CELL] if c in TABLES[t].cleanse.day_columns else [])]

CLEANSE_LOSS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count({c}) AS raw_values,
       count({rule.format(c=f"coalesce(trim({c}), 'null')")}) AS parsed,
       count({c}) - count({rule.format(c=f"coalesce(trim({c}), 'null')")}) AS lost
FROM {t}""" for t, c, rule in _LOSS_COLUMNS)
