"""The research release: linkage, shifts, ages, and what must not be in it."""

import hashlib
import hmac

from pyspark.sql import functions as F

from carestack.operators.release import Pseudonyms
from carestack.plans.release_jobs import EVENTS, pseudonymized_release
from carestack.session import work_folder
from carestack.tables import read_table

SECRET = b"made up for this test only"


def test_keys_are_keyed_hashes_and_the_secret_stays_out_of_plans(spark):
    names = Pseudonyms.of(spark, SECRET)
    df = spark.createDataFrame([("a",), ("é",), (None,)], "id string").select("id", names.key(F.col("id")).alias("k"))
    want = {i: hmac.new(SECRET, i.encode(), hashlib.sha256).hexdigest() for i in ("a", "é")} | {None: None}
    assert {r.id: r.k for r in df.collect()} == want
    plan = df._jdf.queryExecution().toString().lower()
    pads = [bytes(b ^ x for b in SECRET.ljust(64, b"\0")).hex()[:20] for x in (0, 0x36, 0x5C)]
    assert not any(p in plan for p in [*pads, SECRET.decode()])


def test_release_links_patients_and_hides_them(spark, odd):
    out = work_folder(spark, "release-test")
    got = {r.encounter_key: r for r in pseudonymized_release(spark, odd, SECRET, out).collect()}
    key = lambda i: hmac.new(SECRET, i.encode(), hashlib.sha256).hexdigest()
    raw = {r.id: r for r in read_table(spark, odd, "encounters").collect()}
    people = {r.id: r for r in read_table(spark, odd, "patients").collect()}
    assert got.keys() == {key(i) for i in raw}
    shifts = {}
    for i, r in raw.items():
        row, person = got[key(i)], people.get(r.patient)
        assert row.person_key == key(r.patient)
        assert (row.gender, row.state) == ((person.gender, person.state) if person else (None, None))
        start = (r.start or "").strip()
        if len(start) == 20:
            moved = row.start.strftime("%Y-%m-%dT%H:%M:%SZ")
            assert moved[10:] == start[10:]
            days = (np_day(start) - np_day(moved))
            assert 1 <= days <= 365 and shifts.setdefault(r.patient, days) == days
            born = (person.birthdate or "").strip()[:4] if person else ""
            assert row.age == (min(90, int(start[:4]) - int(born)) if born else None)
        else:
            assert row.start is None and row.age is None
    assert len(set(shifts.values())) > 20
    hidden = {v for p in people.values() for v in (p.id, p.ssn, p.address, p.last, p.drivers, p.passport) if v}
    hidden |= {i for i in raw}
    for table in ("patients", "encounters", *EVENTS):
        released = spark.read.parquet(f"{out}/{table}")
        assert not {"id", "patient", "ssn", "first", "last", "birthdate", "city", "zip"} & set(released.columns)
        ids = [c for c in released.columns if c not in ("value", "description")]
        assert not hidden & {v for row in released.select(*ids).collect() for v in row if isinstance(v, str)}
        assert {r.person_key for r in released.select("person_key").distinct().collect()} >= (
            {key(i) for i in people} if table == "patients" else set())


def np_day(text: str) -> int:
    import datetime

    return datetime.date.fromisoformat(text[:10]).toordinal()
