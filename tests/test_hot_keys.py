"""Sequence operators on a patient that holds most of the rows, split over
several partitions, against brute-force Python."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from carestack.operators.analytics import encounter_episodes, readmissions_30_day
from carestack.operators.keys import number_rows

BASE = datetime(2020, 1, 1)


def _iso(t):
    return None if t is None else t.strftime("%Y-%m-%dT%H:%M:%SZ")


def _encounters():
    """A hot patient with 400 stays, two small ones, and odd rows (missing
    stop, stop before start, equal starts, a bare-day start, repeats)."""
    rows = []
    for i in range(400):
        s = BASE + timedelta(hours=37 * i + (i % 7) * 5)
        e = s + timedelta(hours=(i % 5) * 3)
        cls = "inpatient" if i % 3 else " Inpatient "
        rows.append((f"h{i:04d}", "hot", _iso(s), _iso(e), cls))
    rows += [("a1", "p1", _iso(BASE), None, "inpatient"),
             ("a2", "p1", _iso(BASE), _iso(BASE - timedelta(days=3)), "inpatient"),
             ("a3", "p1", _iso(BASE + timedelta(days=2)), _iso(BASE + timedelta(days=2)),
              "inpatient"),
             ("a4", "p1", "2020-01-09", _iso(BASE + timedelta(days=9)), "inpatient"),
             ("b1", "p2", _iso(BASE), _iso(BASE + timedelta(days=1)), "ambulatory"),
             ("b2", "p2", _iso(BASE + timedelta(days=5)), _iso(BASE + timedelta(days=6)),
              "inpatient")]
    rows += rows[:3]
    return rows


def _parse(v):
    return None if v is None or len(v) != 20 else datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")


def _brute_episodes(rows):
    by_patient = {}
    for i, p, s, e, _ in {r[0]: r for r in rows}.values():
        s, e = _parse(s), _parse(e)
        if s is not None:
            by_patient.setdefault(p, []).append((s, i, e or s))
    out = set()
    for p, encs in by_patient.items():
        encs.sort()
        no, reach, first, last, n = 0, None, None, None, 0
        for s, _, e in encs:
            if reach is None or s > reach + timedelta(hours=24):
                if n:
                    out.add((p, no, first, last, n))
                no, reach, first, last, n = no + 1, e, s, e, 0
            reach, last, n = max(reach, e), max(last, e), n + 1
        out.add((p, no, first, last, n))
    return out


def _brute_readmissions(rows):
    stays = [(i, p, _parse(s), _parse(e)) for i, p, s, e, c in {r[0]: r for r in rows}.values()
             if c.strip().lower() == "inpatient" and _parse(s) is not None]
    out = set()
    for i, p, s, e in stays:
        if e is None:
            continue
        cands = sorted((bs, bi) for bi, bp, bs, _ in stays
                       if bp == p and bi != i and e <= bs <= e + timedelta(days=30))
        if cands:
            bs, bi = cands[0]
            out.add((i, p, bi, int((bs - e).total_seconds() // 3600)))
        else:
            out.add((i, p, None, None))
    return out


@pytest.mark.parametrize("partitions", ["3", "8"])
def test_sequences_on_a_hot_patient(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = _encounters()
        df = spark.createDataFrame(rows, "id string, patient string, start string, stop string, "
                                         "encounterclass string")
        got = {tuple(r) for r in encounter_episodes(df).collect()}
        assert got == _brute_episodes(rows)
        got = {tuple(r) for r in readmissions_30_day(df).collect()}
        assert got == _brute_readmissions(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_dense_numbers_split_a_run_of_identical_rows(spark):
    df = spark.createDataFrame([("same",)] * 3000 + [("z",)], "v string")
    got = number_rows(df, ["v"], "n", partitions=4)
    parts = got.rdd.glom().map(len).collect()
    assert sorted(r.n for r in got.collect()) == list(range(1, 3002))
    assert max(parts) < 3000


@pytest.mark.parametrize("partitions", ["2", "7"])
def test_exact_median_of_a_hot_code(spark, partitions):
    import statistics

    from carestack.operators.analytics import exact_median_by

    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = [("hot", float((i * 37) % 1001) / 10) for i in range(4001)]
        rows += [("even", v) for v in (1.0, 2.0, 2.0, 9.0)] + [("one", 5.5), ("one", None)]
        df = spark.createDataFrame(rows, "code string, v double")
        got = {r.code: r.m for r in exact_median_by(df, "code", "v", "m").collect()}
        want = {}
        for code in {c for c, _ in rows}:
            vals = [v for c, v in rows if c == code and v is not None]
            want[code] = statistics.median(vals)
        assert got == pytest.approx(want)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_medians_of_a_missing_key(spark):
    from carestack.operators.analytics import length_of_stay_by_class, observation_value_outliers

    stays = [(str(i), f"2024-01-0{1 + i}T00:00:00Z", "2024-01-09T00:00:00Z", None if i % 2 else "inpatient") for i in range(6)]
    df = spark.createDataFrame(stays, "id string, start string, stop string, encounterclass string")
    got = {r.encounterclass: r.median_hours for r in length_of_stay_by_class(df).collect()}
    assert got == {"inpatient": 24.0 * 6, None: 24.0 * 5}
    rows = [("p", None, None, None, str(v), "numeric") for v in (1, 2, 3, 2, 1000)]
    df = spark.createDataFrame(rows, "patient string, encounter string, date string, code string, value string, type string")
    assert [r.value for r in observation_value_outliers(df).collect()] == [1000.0]
