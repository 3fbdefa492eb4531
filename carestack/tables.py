"""What the jobs know about the health-record exports.

Each entry declares a table's raw column types, its business key, which text
columns hold instants or days, which hold two alternatives, and the order
that numbers its generated surrogate key.  Declared rules make the cleansed
schema independent of which cells happen to be in one export; a table that
is not declared here has its rules inferred by one profiling pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CleanseSpec:
    """Column rules for one table.

    iso_columns: text read as strict ``yyyy-MM-ddTHH:mm:ssZ`` instants.
    day_columns: text read loosely as calendar days (midnight UTC).
    split_columns: text split into ``<c>_part1`` and ``<c>_part2``.
    """

    iso_columns: tuple[str, ...] = ()
    day_columns: tuple[str, ...] = ()
    split_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    name: str
    raw_schema: str
    key: tuple[str, ...] = ()
    cleanse: CleanseSpec = field(default_factory=CleanseSpec)
    surrogate_key: str | None = None
    surrogate_order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.raw_schema.split(",")]


PATIENTS = TableSpec(
    "patients",
    "id string, birthdate string, deathdate string, ssn string, drivers string, "
    "passport string, prefix string, first string, middle string, last string, "
    "suffix string, maiden string, marital string, race string, ethnicity string, "
    "gender string, birthplace string, address string, city string, state string, "
    "county string, fips string, zip string, lat double, lon double, "
    "healthcare_expenses double, healthcare_coverage double, income int",
    key=("id",),
    cleanse=CleanseSpec(day_columns=("birthdate", "deathdate")),
)

ENCOUNTERS = TableSpec(
    "encounters",
    "id string, start string, stop string, patient string, organization string, "
    "provider string, payer string, encounterclass string, code string, "
    "base_encounter_cost double, total_claim_cost double, payer_coverage double, "
    "reasoncode string, reasondescription string, description string",
    key=("id",),
    cleanse=CleanseSpec(iso_columns=("start", "stop"),
                        split_columns=("reasondescription", "description")),
)

OBSERVATIONS = TableSpec(
    "observations",
    "date string, patient string, encounter string, category string, code string, "
    "description string, value string, units string, type string",
    cleanse=CleanseSpec(iso_columns=("date",), split_columns=("description", "value")),
    surrogate_key="observation_sk",
    surrogate_order=("date", "patient", "encounter", "category", "code", "units", "type",
                     "description_part1", "description_part2", "value_part1", "value_part2"),
)

PROCEDURES = TableSpec(
    "procedures",
    "start string, stop string, patient string, encounter string, system string, "
    "code string, base_cost double, reasoncode string, reasondescription string, "
    "description string",
    cleanse=CleanseSpec(iso_columns=("start", "stop"),
                        split_columns=("reasondescription", "description")),
    surrogate_key="procedure_sk",
    surrogate_order=("start", "stop", "patient", "encounter", "system", "code", "base_cost",
                     "reasoncode", "reasondescription_part1", "reasondescription_part2",
                     "description_part1", "description_part2"),
)

CONDITIONS = TableSpec(
    "conditions",
    "start string, stop string, patient string, encounter string, system string, "
    "code string, description string",
    cleanse=CleanseSpec(day_columns=("start", "stop"), split_columns=("description",)),
)

ORGANIZATIONS = TableSpec(
    "organizations",
    "id string, name string, address string, city string, state string, zip string, "
    "lat double, lon double, revenue double, utilization int, phone string",
    key=("id",),
    cleanse=CleanseSpec(split_columns=("phone",)),
)

PROVIDERS = TableSpec(
    "providers",
    "id string, organization string, name string, gender string, speciality string, "
    "address string, city string, state string, zip string, lat double, lon double, "
    "encounters int, procedures int",
    key=("id",),
)

PAYERS = TableSpec(
    "payers",
    "id string, name string, ownership string, address string, city string, "
    "state_headquartered string, zip string, phone string, amount_covered double, "
    "amount_uncovered double, revenue double, covered_encounters int, "
    "uncovered_encounters int, covered_medications int, uncovered_medications int, "
    "covered_procedures int, uncovered_procedures int, covered_immunizations int, "
    "uncovered_immunizations int, unique_customers int, qols_avg double, member_months int",
    key=("id",),
)

# The export's own end_date is renamed before the rules apply, as the audit
# column of that name says how long a version is valid.
PAYER_TRANSITIONS = TableSpec(
    "payer_transitions",
    "patient string, memberid string, start_date string, end_date string, payer string, "
    "secondary_payer string, plan_ownership string, owner_name string",
    cleanse=CleanseSpec(iso_columns=("start_date", "source_end_date")),
)

ALLERGIES = TableSpec(
    "allergies",
    "start string, stop string, patient string, encounter string, code string, system string, "
    "description string, type string, category string, reaction1 string, description1 string, "
    "severity1 string, reaction2 string, description2 string, severity2 string",
    cleanse=CleanseSpec(day_columns=("start", "stop")),
)

CAREPLANS = TableSpec(
    "careplans",
    "id string, start string, stop string, patient string, encounter string, code string, "
    "description string, reasoncode string, reasondescription string",
    key=("id",),
    cleanse=CleanseSpec(day_columns=("start", "stop")),
)

CLAIMS = TableSpec(
    "claims",
    "id string, patientid string, providerid string, primarypatientinsuranceid string, "
    "secondarypatientinsuranceid string, departmentid string, patientdepartmentid string, "
    "diagnosis1 string, diagnosis2 string, diagnosis3 string, diagnosis4 string, "
    "diagnosis5 string, diagnosis6 string, diagnosis7 string, diagnosis8 string, "
    "referringproviderid string, appointmentid string, currentillnessdate string, "
    "servicedate string, supervisingproviderid string, status1 string, status2 string, "
    "statusp string, outstanding1 double, outstanding2 double, outstandingp double, "
    "lastbilleddate1 string, lastbilleddate2 string, lastbilleddatep string, "
    "healthcareclaimtypeid1 int, healthcareclaimtypeid2 int",
    key=("id",),
    cleanse=CleanseSpec(iso_columns=("currentillnessdate", "servicedate", "lastbilleddate1",
                                     "lastbilleddate2", "lastbilleddatep")),
)

CLAIMS_TRANSACTIONS = TableSpec(
    "claims_transactions",
    "id string, claimid string, chargeid string, patientid string, type string, amount double, "
    "method string, fromdate string, todate string, placeofservice string, "
    "procedurecode string, modifier1 string, modifier2 string, diagnosisref1 string, "
    "diagnosisref2 string, diagnosisref3 string, diagnosisref4 string, units int, "
    "departmentid string, notes string, unitamount double, transferoutid string, "
    "transfertype string, payments double, adjustments double, transfers double, "
    "outstanding double, appointmentid string, linenote string, patientinsuranceid string, "
    "feescheduleid string, providerid string, supervisingproviderid string",
    key=("id",),
    cleanse=CleanseSpec(iso_columns=("fromdate", "todate"), split_columns=("notes",)),
)

DEVICES = TableSpec(
    "devices",
    "start string, stop string, patient string, encounter string, code string, "
    "description string, udi string",
    cleanse=CleanseSpec(iso_columns=("start", "stop")),
)

# The images of one study share its id.
IMAGING_STUDIES = TableSpec(
    "imaging_studies",
    "id string, date string, patient string, encounter string, series_uid string, "
    "bodysite_code string, bodysite_description string, modality_code string, "
    "modality_description string, instance_uid string, sop_code string, "
    "sop_description string, procedure_code string",
    key=("id", "series_uid", "instance_uid"),
    cleanse=CleanseSpec(iso_columns=("date",)),
)

IMMUNIZATIONS = TableSpec(
    "immunizations",
    "date string, patient string, encounter string, code string, description string, "
    "base_cost double",
    cleanse=CleanseSpec(iso_columns=("date",), split_columns=("description",)),
)

MEDICATIONS = TableSpec(
    "medications",
    "start string, stop string, patient string, payer string, encounter string, code string, "
    "description string, base_cost double, payer_coverage double, dispenses int, "
    "totalcost double, reasoncode string, reasondescription string",
    cleanse=CleanseSpec(iso_columns=("start", "stop")),
)

SUPPLIES = TableSpec(
    "supplies",
    "date string, patient string, encounter string, code string, description string, "
    "quantity int",
    cleanse=CleanseSpec(iso_columns=("date",)),
)

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (PATIENTS, ENCOUNTERS, OBSERVATIONS, PROCEDURES, CONDITIONS,
                        ORGANIZATIONS, PROVIDERS, PAYERS, PAYER_TRANSITIONS, ALLERGIES,
                        CAREPLANS, CLAIMS, CLAIMS_TRANSACTIONS, DEVICES, IMAGING_STUDIES,
                        IMMUNIZATIONS, MEDICATIONS, SUPPLIES)
}

# The exports that the mart and the reports read, in the order reports list them.
RAW_EXPORTS = ("patients", "encounters", "observations", "procedures", "conditions",
               "organizations", "providers", "payers")

# Columns appended by the cleanse stage, in order.
AUDIT_COLUMNS = ("source_file", "ingestion_time", "effective_date", "end_date", "is_current")


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
