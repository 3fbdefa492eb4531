"""Per-table cleanse, profiles and the history merge family against
reference SQL run by DuckDB."""

import pytest

from carestack.plans import cleanse_jobs as C
from carestack.plans import history_jobs as H
from carestack.tables import RAW_EXPORTS, table_path
from tests.oracle import assert_same, duck

CLEANSE_JOBS = {
    "patients": C.cleanse_patients, "encounters": C.cleanse_encounters,
    "observations": C.cleanse_observations, "procedures": C.cleanse_procedures,
    "conditions": C.cleanse_conditions, "organizations": C.cleanse_organizations,
    "providers": C.cleanse_providers, "payers": C.cleanse_payers,
}


@pytest.mark.parametrize("table", RAW_EXPORTS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleanse_matches_reference_sql(spark, request, folder, table):
    root = request.getfixturevalue(folder)
    sql = C.cleanse_sql(table, table_path(root, table))
    got = CLEANSE_JOBS[table](spark, root)
    assert_same(got, duck(root), sql, table)


@pytest.mark.parametrize("job,sql", [
    (C.null_profile_exports, C.NULL_PROFILE_SQL),
    (C.pattern_profile_exports, C.PATTERN_PROFILE_SQL),
    (C.cleanse_loss_exports, C.CLEANSE_LOSS_REPORT_SQL),
], ids=["null_profile", "pattern_profile", "cleanse_loss_report"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, job.__name__)


@pytest.mark.parametrize("name", ["scd2_changed_patients", "scd2_expired_patients",
                                  "scd2_unchanged_patients", "scd2_merge_patients",
                                  "scd2_initial_load_patients"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_merge_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    sql = H.scd2_patients_sql(table_path(root, "patients"))[name]
    assert_same(getattr(H, name)(spark, root), duck(root), sql, name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_columns_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    sql = H.patient_change_columns_sql(table_path(root, "patients"))
    assert_same(H.patient_change_columns(spark, root), duck(root), sql, "change columns")
