"""Release clinical tables without names, identity numbers, addresses or true dates.

Ids become keyed hashes (HMAC with SHA-256): equal ids get equal keys in every
table, and without the secret no key can be computed from an id.  Each patient's
times move back by a number of days of its own, which also follows from the
secret, so stays and gaps keep their length.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.functions.temporal import iso_instant, loose_timestamp
from carestack.operators.repeats import distinct_rows

MAX_AGE, MAX_SHIFT_DAYS = 90, 365
_BLOCK = 64


@dataclass(frozen=True)
class Pseudonyms:
    """Keys and shifts of one secret, as column expressions."""

    inner: Column
    outer: Column

    @classmethod
    def of(cls, spark: SparkSession, secret: bytes) -> Pseudonyms:
        """Expressions for ``secret``.  They read it from a one-row table, so
        that it is not written into query plans and event logs."""
        if len(secret) < 16:
            raise ValueError("the secret must have at least 16 bytes")
        key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK else secret
        pads = [bytes(b ^ pad for b in key.ljust(_BLOCK, b"\0")) for pad in (0x36, 0x5C)]
        stored = spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")
        return cls(stored.select("inner_pad").scalar(), stored.select("outer_pad").scalar())

    def key(self, value: Column, purpose: str = "") -> Column:
        """64 hexadecimal digits that stand for an id; NULL stays NULL."""
        message = F.encode(F.concat(F.lit(purpose), value), "UTF-8")
        inside = F.unhex(F.sha2(F.concat(self.inner, message), 256))
        return F.sha2(F.concat(self.outer, inside), 256)

    def moved(self, time: Column, patient: Column) -> Column:
        """A time of a patient, moved back by the patient's whole number of days, 1 to 365."""
        # The shift has a hash of its own, as keys are published.
        number = F.conv(F.substring(self.key(patient, "\0days:"), 1, 12), 16, 10).cast("bigint")
        days = (number % MAX_SHIFT_DAYS + 1).cast("int")
        return time - F.make_dt_interval(days)


def released_people(patients: DataFrame, names: Pseudonyms) -> DataFrame:
    """One row per patient id: its key, traits, state, and moved day of death."""
    rows = patients.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return rows.select(names.key(F.col("id")).alias("person_key"), "gender", "race", "ethnicity", "state",
                       names.moved(loose_timestamp(F.col("deathdate")), F.col("id")).alias("deathdate"))


def birth_years(patients: DataFrame, names: Pseudonyms) -> DataFrame:
    """Year of birth by key, to compute ages with; never released."""
    rows = patients.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return rows.select(names.key(F.col("id")).alias("person_key"),
                       F.year(loose_timestamp(F.col("birthdate"))).alias("birth_year"))


def released_encounters(encounters: DataFrame, people: DataFrame, born: DataFrame, names: Pseudonyms) -> DataFrame:
    """One row per encounter id, with the traits of its patient where that is known.

    ``age`` is the true year of the start less that of birth, and no more than 90.
    """
    patient, start = F.col("patient"), iso_instant(F.col("start"))
    rows = encounters.dropDuplicates(["id"]).select(
        names.key(F.col("id")).alias("encounter_key"), names.key(patient).alias("person_key"),
        names.moved(start, patient).alias("start"), names.moved(iso_instant(F.col("stop")), patient).alias("stop"),
        "encounterclass", "code", "total_claim_cost", F.year(start).alias("__year"))
    known = rows.join(people.drop("deathdate"), "person_key", "left").join(born, "person_key", "left")
    age = F.when(F.col("__year").isNotNull() & F.col("birth_year").isNotNull(),
                 F.least(F.col("__year") - F.col("birth_year"), F.lit(MAX_AGE)))
    return known.select("encounter_key", "person_key", "start", "stop", "encounterclass", "code", "total_claim_cost",
                        "gender", "race", "ethnicity", "state", age.cast("int").alias("age"))


def released_events(events: DataFrame, names: Pseudonyms, times: dict[str, bool], kept: tuple[str, ...]) -> DataFrame:
    """Distinct rows of a clinical table with keys for its ids, moved times and the columns ``kept``.

    ``times`` says of each time column whether it holds moments or days.
    """
    patient = F.col("patient")
    read = lambda c, moment: (iso_instant if moment else loose_timestamp)(F.col(c))
    return distinct_rows(events).select(
        names.key(F.col("encounter")).alias("encounter_key"), names.key(patient).alias("person_key"),
        *[names.moved(read(c, moment), patient).alias(c) for c, moment in times.items()], *kept)
