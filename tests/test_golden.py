"""Hand-built cases for the cleanse rules, the repair reader, the SCD2 merge,
the star join and snapshot folders."""

import os
import tempfile
from datetime import datetime, timezone

import pytest

from carestack.functions.temporal import run_id_for
from carestack.operators.keys import number_rows
from carestack.operators.scd2 import BatchKeyError, prepare_batch, scd2_merge
from carestack.plans.ingest import ingest_raw_exports

UTC = timezone.utc
T0, T1, T2, T3 = (datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3, 4))
OPEN = datetime(2300, 1, 1)


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts and ts.tzinfo else ts


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# Made-up export with dirty cells for the cleanse rules.
DIRTY_CSV = (
    "Id,ZIP,SEEN,BORN,DESCRIPTION,NOTE,COST\n"
    'a1,02134,2020-01-02T03:04:05Z,1980-05-06,Tea or coffee,"  x, y  ","1,200.50"\n'
    "a2,01001,unknown,n/a,A OR B or C,,7\n"
    "a3,,,,Doctor order,plain,\n"
    "a4,10001,2021-02-03T04:05:06Z,1990-01-01,,z,0.5\n"
    "a5,10002,2020-01-02,2000-02-29,uno ór dos,z,1\n"
)


# Made-up ragged lines: surplus commas, short and long lines, quoted commas.
RAGGED_CSV = 'a,b,c\n1,2,3,\n1,2,,\n4,5\n6,"x,y",7\n8,x,y,9\n9,"",z\n'


def _history(spark, rows):
    return spark.createDataFrame(
        rows, "id string, city string, source_file string, ingestion_time timestamp, "
              "effective_date timestamp, end_date timestamp, is_current boolean")


def _batch(spark, rows, at):
    return _history(spark, [(k, c, "run-b", at, at, OPEN, True) for k, c in rows])


@pytest.fixture()
def scd2_case(spark):
    history = _history(spark, [
        ("k1", "Salem", "run-a", T0, T0, T1, False),
        ("k1", "Boston", "run-a", T1, T1, OPEN, True),
        ("k2", "Lynn", "run-a", T0, T0, OPEN, True),
        ("k3", None, "run-a", T0, T0, OPEN, True),
        ("k4", "Quincy", "run-a", T0, T0, OPEN, True),
        ("k6", None, "run-a", T0, T0, OPEN, True),
    ])
    batch = [("k1", "Newton"), ("k2", "Lynn"), ("k3", ""), ("k5", "Lowell"), ("k6", "Revere"),
             ("k7", None)]
    return history, batch


def _versions(df):
    return sorted(((r.id, r.city, _naive(r.effective_date), _naive(r.end_date), r.is_current)
                   for r in df.collect()), key=repr)


def test_scd2_merge_closes_replaces_and_keeps(spark, scd2_case):
    history, rows = scd2_case
    merged = scd2_merge(history, _batch(spark, rows, T2), ["id"], T2)
    n = _naive
    assert _versions(merged) == sorted([
        ("k1", "Salem", n(T0), n(T1), False), ("k1", "Boston", n(T1), n(T2), False),
        ("k1", "Newton", n(T2), OPEN, True), ("k2", "Lynn", n(T0), OPEN, True),
        ("k3", None, n(T0), OPEN, True), ("k4", "Quincy", n(T0), OPEN, True),
        ("k5", "Lowell", n(T2), OPEN, True), ("k6", None, n(T0), n(T2), False),
        ("k6", "Revere", n(T2), OPEN, True), ("k7", None, n(T2), OPEN, True)], key=repr)
    again = scd2_merge(merged, _batch(spark, rows, T3), ["id"], T3)
    assert _versions(again) == _versions(merged)


def test_scd2_batch_keys_are_checked(spark):
    with pytest.raises(BatchKeyError):
        prepare_batch(_batch(spark, [(None, "Salem")], T2), ["id"])
    with pytest.raises(BatchKeyError):
        prepare_batch(_batch(spark, [("k1", "Salem"), ("k1", "Lynn")], T2), ["id"])
    same = prepare_batch(_batch(spark, [("k1", "Salem"), ("k1", "Salem")], T2), ["id"])
    assert same.count() == 1


def _nulls_first(t):
    return (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "")


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_numbers_follow_the_order_under_any_partitioning(spark, partitions):
    rows = [(i % 5, f"v{i % 3}") for i in range(200)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "a int, b string").repartition(4)
    got = number_rows(df, ["a", "b"], "n", partitions=partitions).collect()
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r.a, r.b) for r in sorted(got, key=lambda r: r.n)]
    assert ordered == sorted(ordered, key=_nulls_first)


def test_ingest_reports_and_skips_failing_files(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    _write(f"{root}/raw/good.csv", "a,b\n1,\"x, y\"\n2,z\n")
    _write(f"{root}/raw/empty.csv", "")
    _write(f"{root}/raw/dup.csv", "a\n1\n")
    _write(f"{root}/raw/nested/dup.csv", "a\n2\n")
    _write(f"{root}/raw/nested/upper.CSV", "a\n3\n")
    _write(f"{root}/raw/notes.txt", "not an export\n")
    status = ingest_raw_exports(spark, f"{root}/raw", f"{root}/stage1", T2).collect()
    assert sorted(tuple(r) for r in status) == [
        ("dup", 0, "failed"), ("dup", 0, "failed"), ("empty", 0, "failed"), ("good", 2, "ok")]
    run = f"{root}/stage1/{run_id_for(T2)}"
    assert os.path.exists(f"{run}/RUN_COMPLETE")
    rows = spark.read.option("header", True).csv(f"{run}/good").orderBy("a").collect()
    assert [tuple(r) for r in rows] == [("1", "x y"), ("2", "z")]


@pytest.mark.parametrize("table", ["encounters", "observations", "procedures", "conditions",
                                   "patients", "providers"])
def test_profiled_rules_agree_with_declared_rules(spark, sf001, table):
    from carestack.operators.cleanse import infer_cleanse_spec
    from carestack.tables import TABLES, read_table

    declared = TABLES[table].cleanse
    inferred = infer_cleanse_spec(read_table(spark, sf001, table))
    assert set(inferred.iso_columns) == set(declared.iso_columns)
    assert set(inferred.day_columns) == set(declared.day_columns)
    assert set(inferred.split_columns) == set(declared.split_columns)
