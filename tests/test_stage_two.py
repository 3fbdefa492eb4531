"""Stage two on snapshots as they come in: repeats across files, tables that
miss a run, new columns, and files that could not be ingested.  All rows are
made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from carestack.functions.numeric import decimal_number
from carestack.operators import analytics, scd2
from carestack.operators.identity import patient_identity_clusters
from carestack.operators.model import encounter_cost_model
from carestack.plans.sql import  mart_sql_over_exports
from carestack.streaming.patient_upserts import ARRIVAL, last_changes

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def payers(spark, name, ids=("a", "b")):
    return spark.createDataFrame([(i, name) for i in ids], "id string, name string")


def test_a_new_column_reaches_unchanged_keys(spark):
    def stamped(df, start):
        return df.withColumns({"effective_date": F.lit(start), "end_date": F.lit("2300-01-01").cast("timestamp"),
                               "is_current": F.lit(True)})
    history = stamped(payers(spark, "one", ("a", "b", "c")), START)
    batch = stamped(payers(spark, "one", ("a", "b", "c")).withColumn(
        "nick", F.when(F.col("id") == "a", "x").when(F.col("id") == "b", "null")), START + timedelta(days=1))
    merged = scd2.scd2_merge(history, batch, ["id"], START + timedelta(days=1))
    assert {(r.id, r.nick, r.is_current) for r in merged.collect()} == {
        ("a", None, False), ("a", "x", True), ("b", None, True), ("c", None, True)}
    assert [r.id for r in scd2.scd2_changed(history, batch, ["id"]).collect()] == ["a"]


@pytest.mark.parametrize("length", [300, 3000])
def test_shuffled_chains_form_one_cluster(spark, length):
    """Neighbours share an identity number; ids have no order along the chain."""
    names = [f"p{i:05d}" for i in range(length)]
    random.Random(length).shuffle(names)
    rows = [(name, f"s{i // 2}", f"d{(i + 1) // 2}", None) for i, name in enumerate(names)]
    found = patient_identity_clusters(spark.createDataFrame(rows, "id string, ssn string, drivers string, passport string"))
    assert {(r.cluster_id, r.cluster_size) for r in found.collect()} == {("p00000", length)}


def test_a_batch_takes_the_last_change_of_an_id(spark):
    rows = spark.createDataFrame([("a", "old", 1), ("a", "new", 2), ("b", None, 1)], f"id string, city string, {ARRIVAL} int")
    assert {tuple(r) for r in last_changes(rows).collect()} == {("a", "new"), ("b", None)}


def test_every_encounter_is_scored(spark, odd):
    encounters = spark.read.parquet(f"{odd}/encounters.parquet")
    scored = encounter_cost_model(encounters)
    assert scored.count() == encounters.select("id").distinct().count()
    assert scored.where("predicted_cost is null").count() == 0


def test_a_number_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",), (" -1.5e3 ",)], "v string")
    assert [r[0] for r in df.select(decimal_number(F.col("v"))).collect()] == [None, 12.0, -1500.0]


def test_panels_hold_the_latest_readings(spark):
    rows = [("e", "2024-01-01T00:00:00Z", "lab", "b", "mg", "1"), ("e", "2024-01-02T00:00:00Z", "lab", "b", "mg", "2"),
            ("e", "2024-01-02T00:00:00Z", "lab", "b", "mg", "3"), ("e", None, "lab", "a", None, "9"),
            ("e", None, "exam", "a", None, "x"), (None, None, "lab", "a", None, "1")]
    df = spark.createDataFrame([(*r, "numeric") for r in rows], "encounter string, date string, category string, "
                               "code string, units string, value string, type string")
    found = analytics.observation_panels_per_encounter(df).collect()
    assert [(r.encounter, r.panel, r.last_reading.day, [tuple(x) for x in r.readings]) for r in found] == [
        ("e", "lab", 2, [("a", None, 9.0), ("b", "mg", 3.0)])]


def test_mart_query_leaves_no_views(spark, sf0001):
    answer = mart_sql_over_exports(spark, sf0001)
    assert not [t.name for t in spark.catalog.listTables() if t.isTemporary]
    total = answer.agg(F.sum("fact_rows"), F.min(F.col("fact_rows") - F.col("observations"))).first()
    assert total[0] > 0 and total[1] >= 0
