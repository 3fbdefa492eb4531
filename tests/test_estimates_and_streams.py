"""Jobs without an exact SQL statement: checked against brute force, error
bounds, held-out accuracy, or the batch result they must equal."""

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from carestack.operators.approx import approx_distinct_patients_per_org, \
    approx_value_quantiles_by_code
from carestack.operators.analytics import numeric_readings
from carestack.operators.identity import patient_identity_clusters
from carestack.operators.model import encounter_cost_model
from carestack.streaming.hourly_counts import hourly_counts, start_hourly_counts
from carestack.tables import read_table
from tests.oracle import normalized


def test_distinct_estimates_within_bounds(spark, sf001):
    enc = read_table(spark, sf001, "encounters")
    got = {r.organization: (r.approx_patients, r.encounters)
           for r in approx_distinct_patients_per_org(enc).collect()}
    exact = {r.organization: (r.n, r.rows) for r in enc.groupBy("organization").agg(
        F.count_distinct("patient").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert got.keys() == exact.keys()
    for org, (n, rows) in exact.items():
        est, counted = got[org]
        assert counted == rows
        if n < 100:
            assert abs(est - n) <= 1
        else:
            assert abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    values = defaultdict(list)
    for r in numeric_readings(obs).select("code", "v").collect():
        values[r.code].append(r.v)
    for r in approx_value_quantiles_by_code(obs).collect():
        vs = values[r.code]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * len(vs)


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = {r[0] for r in rows if r[0] is not None}
    for i in ids:
        parent[i] = i
    owners = defaultdict(set)
    for pid, *vals in rows:
        if pid is None:
            continue
        for kind, v in zip(("ssn", "drivers", "passport"), vals):
            if v is not None and v.strip(" ") != "":
                owners[(kind, v.strip(" "))].add(pid)
            elif v is not None:
                owners[(kind, "")].add(pid)
    for members in owners.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_identity_clusters_match_union_find(spark, odd):
    patients = read_table(spark, odd, "patients")
    # Made-up shared identity numbers that chain three records together.
    extra = spark.createDataFrame(
        [("zz-1", "999-00-0001", None, None), ("zz-2", "999-00-0001", "D-LINK", None),
         ("zz-3", None, "D-LINK", None)], "id string, ssn string, drivers string, passport string")
    rows = patients.select("id", "ssn", "drivers", "passport").unionByName(extra)
    want = _brute_clusters([tuple(r) for r in rows.collect()])
    got = {r.id: (r.cluster_id, r.cluster_size) for r in patient_identity_clusters(rows).collect()}
    assert got == want
    assert got["zz-3"] == ("zz-1", 3)


def test_cost_model_beats_the_mean_on_held_out_encounters(spark, sf001):
    scored = encounter_cost_model(read_table(spark, sf001, "encounters"))
    train_mean = scored.where(~F.col("held_out")).agg(F.avg("total_claim_cost")).first()[0]
    held = scored.where(F.col("held_out"))
    err = held.agg(
        F.avg((F.col("predicted_cost") - F.col("total_claim_cost")) ** 2).alias("model"),
        F.avg((F.lit(train_mean) - F.col("total_claim_cost")) ** 2).alias("mean")).first()
    assert held.count() > 0
    assert err.model < 0.9 * err.mean


def test_hourly_stream_equals_batch_counts(spark, odd):
    obs = read_table(spark, odd, "observations")
    root = tempfile.mkdtemp(prefix="hourly-")
    for k in range(3):
        obs.where(F.pmod(F.xxhash64(*obs.columns), F.lit(3)) == k).write.mode("append") \
            .parquet(f"{root}/landing")
    q = start_hourly_counts(spark, f"{root}/landing", obs.schema, f"{root}/changes",
                            f"{root}/checkpoint", max_files=1)
    q.awaitTermination()
    got = hourly_counts(spark, f"{root}/changes")
    from carestack.functions.temporal import iso_instant

    d = obs.withColumn("d", iso_instant(F.col("date"))).where(F.col("d").isNotNull())
    want = d.groupBy("code", F.date_trunc("hour", "d").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("patient").alias("patients"))
    assert normalized(got.collect()) == normalized(want.collect())


def test_identity_clusters_follow_a_long_chain(spark):
    # Made-up identity numbers: record i shares an ssn with i+1 (even i) or a
    # passport with i+1 (odd i), making one chain of 300 records.
    n = 300
    rows = []
    for i in range(n):
        ssn = f"S{i // 2 * 2:04d}" if i % 2 == 0 else f"S{(i - 1):04d}"
        passport = f"P{(i - 1) // 2 * 2 + 1:04d}" if i % 2 == 0 and i > 0 else f"P{i:04d}"
        rows.append((f"r{i:04d}", ssn, None, passport))
    df = spark.createDataFrame(rows, "id string, ssn string, drivers string, passport string")
    want = _brute_clusters(rows)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in patient_identity_clusters(df).collect()}
    assert got == want
    assert set(got.values()) == {("r0000", n)}
