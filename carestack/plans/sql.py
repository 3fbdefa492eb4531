"""Ad-hoc SQL over the published tables and the star schema, as a BI client
sends it: plain Spark SQL against catalog names, optimised by Catalyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestack.plans.mart import fact_from_dimensions, stored_dimensions
from carestack.session import DEFAULT_RUN_TS

# A dashboard question: per organization and year of reading, the fact rows,
# distinct observations and distinct patients behind them.  Observation keys
# ascend with the date, so each year is one range of keys and the fact need not
# be dealt out by observation; it moves once, to count within each patient.
ORG_YEAR_ACTIVITY_SQL = """
WITH years AS (
  SELECT year(date) AS year, min(observation_sk) AS first_key, max(observation_sk) AS last_key
  FROM dim_observations GROUP BY year(date)),
activity AS (
  SELECT /*+ REPARTITION(organization_id, patient_id) */ organization_id, patient_id, observation_id
  FROM fact_patient_e),
per_patient AS (
  SELECT /*+ BROADCAST(y) */ a.organization_id, a.patient_id, y.year,
         count(*) AS fact_rows, count(DISTINCT a.observation_id) AS observations
  FROM activity a JOIN years y ON a.observation_id BETWEEN y.first_key AND y.last_key
  GROUP BY a.organization_id, a.patient_id, y.year)
SELECT organization_id, year, sum(fact_rows) AS fact_rows,
       sum(observations) AS observations, count(patient_id) AS patients
FROM per_patient
GROUP BY organization_id, year
"""


def mart_sql(spark: SparkSession, query: str, database: str | None = None) -> DataFrame:
    """Run ``query``; unqualified names resolve in ``database`` when given."""
    if database:
        spark.catalog.setCurrentDatabase(database)
    return spark.sql(query)


def mart_sql_over_exports(spark: SparkSession, root: str,
                          query: str = ORG_YEAR_ACTIVITY_SQL) -> DataFrame:
    """Build the mart from an export folder and answer ``query`` over its
    tables, which are session views only while the query is analysed."""
    dims = stored_dimensions(spark, root)
    fact = fact_from_dimensions(dims, DEFAULT_RUN_TS)
    tables = {**dims, "fact_patient_e": fact}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
