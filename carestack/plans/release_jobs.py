"""Write the research release of a folder of raw exports."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from carestack.operators import release
from carestack.session import ensure_utc, work_folder
from carestack.tables import read_table

# Time columns, with whether they hold moments, and further columns of each event table.
EVENTS = {
    "observations": ({"date": True}, ("category", "code", "description", "value", "units", "type")),
    "procedures": ({"start": True, "stop": True},
                   ("system", "code", "description", "base_cost", "reasoncode", "reasondescription")),
    "conditions": ({"start": False, "stop": False}, ("system", "code", "description")),
}


def pseudonymized_release(spark: SparkSession, root: str, secret: bytes | None = None,
                          out_root: str | None = None) -> DataFrame:
    """Write patients, encounters, observations, procedures and conditions
    with keys for ids and moved times, and return the released encounters.

    Releases made with one secret can be linked with each other.  Without a
    ``secret`` a new one is drawn and forgotten.  It is never stored.
    """
    ensure_utc(spark)
    out = (out_root or work_folder(spark, "release")).rstrip("/")
    names = release.Pseudonyms.of(spark, secret or secrets.token_bytes(32))
    patients = read_table(spark, root, "patients")

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.parquet(path)

    # Both are stored before the join, which can then split a patient with very many encounters.
    people = stored(release.released_people(patients, names), f"{out}/patients")
    born = stored(release.birth_years(patients, names), f"{work_folder(spark, 'birth-years')}/years")
    for table, (times, kept) in EVENTS.items():
        stored(release.released_events(read_table(spark, root, table), names, times, kept), f"{out}/{table}")
    return stored(release.released_encounters(read_table(spark, root, "encounters"), people, born, names),
                  f"{out}/encounters")
