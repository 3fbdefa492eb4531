import pytest

from carestack.plans import report_jobs as R
from tests.oracle import assert_same, duck

REPORTS = [
    (R.encounters_by_org_month, R.ENCOUNTERS_BY_ORG_MONTH_SQL),
    (R.payer_coverage_summary, R.PAYER_COVERAGE_SUMMARY_SQL),
    (R.observation_stats_by_code, R.OBSERVATION_STATS_BY_CODE_SQL),
    (R.latest_observation_per_patient_code, R.LATEST_OBSERVATION_PER_PATIENT_CODE_SQL),
    (R.patient_activity_summary, R.PATIENT_ACTIVITY_SUMMARY_SQL),
    (R.readmissions_30_day, R.READMISSIONS_30_DAY_SQL),
    (R.condition_prevalence_by_county, R.CONDITION_PREVALENCE_BY_COUNTY_SQL),
    (R.top_codes_per_category, R.TOP_CODES_PER_CATEGORY_SQL),
    (R.observation_value_outliers, R.OBSERVATION_VALUE_OUTLIERS_SQL),
    (R.encounter_cost_by_class_year, R.ENCOUNTER_COST_BY_CLASS_YEAR_SQL),
    (R.encounter_episodes, R.ENCOUNTER_EPISODES_SQL),
    (R.provider_encounter_reconciliation, R.PROVIDER_ENCOUNTER_RECONCILIATION_SQL),
    (R.encounter_patient_mismatch, R.ENCOUNTER_PATIENT_MISMATCH_SQL),
    (R.daily_inpatient_census, R.DAILY_INPATIENT_CENSUS_SQL),
    (R.length_of_stay_by_class, R.LENGTH_OF_STAY_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql, job.__name__)
