"""Equal rows are collapsed after they are dealt out, not in the memory of the reading tasks."""

from __future__ import annotations

import pytest

from carestack.operators.cleanse import collapse_repeats, dedupe_records
from carestack.operators.quality import duplicate_row_report_table
from carestack.operators.release import Pseudonyms, released_events
from carestack.operators.repeats import count_copies, distinct_rows
from carestack.operators.scd2 import BatchKeyError, check_batch_keys


def readings(spark):
    rows = [("a", 0.0)] * 500 + [("a", -0.0)] * 3 + [("a", None), (None, 1.0), (None, 1.0), ("A", 1.0), ("", None)]
    return spark.createDataFrame(rows, "code string, value double").repartition(3)


def test_copies_are_counted_across_batches_and_partitions(spark):
    found = {(r.code, r.value): r.n for r in count_copies(readings(spark), "n").collect()}
    assert found == {("a", 0.0): 503, ("a", None): 1, (None, 1.0): 2, ("A", 1.0): 1, ("", None): 1}


def test_rows_without_text_or_with_nested_values(spark):
    numbers = spark.createDataFrame([(1,), (1,), (None,)], "n int")
    lists = spark.createDataFrame([("a", [1]), ("a", [1]), ("a", [2])], "code string, list array<int>")
    assert {tuple(r) for r in count_copies(numbers, "copies").collect()} == {(1, 2), (None, 1)}
    assert sorted(r.copies for r in count_copies(lists, "copies").collect()) == [1, 2]


def released(spark, df):
    events = df.selectExpr("code AS encounter", "code AS patient", "value")
    return released_events(events, Pseudonyms.of(spark, b"made up for a test"), {}, ("value",))


@pytest.mark.parametrize("job", [
    lambda spark, df: dedupe_records(df), released,
    lambda spark, df: duplicate_row_report_table("readings", df, None)], ids=["dedupe", "release", "report"])
def test_reading_tasks_do_not_hold_the_different_rows(spark, tmp_path, job):
    readings(spark).write.parquet(f"{tmp_path}/rows")
    plan = job(spark, spark.read.parquet(f"{tmp_path}/rows"))._jdf.queryExecution().executedPlan().toString()
    before_the_first_exchange = plan[:plan.index("FileScan")].rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_the_first_exchange


def test_collapsed_rows_are_joined_on_their_keys_where_they_are(spark):
    rows = spark.createDataFrame([("a", "x", "f2"), ("a", "x", "f1"), ("b", None, "f1")], "id string, name string, __file string")
    collapsed = collapse_repeats(rows, ["id"])
    assert sorted(map(tuple, collapsed.collect())) == [("a", "x", "f1"), ("b", None, "f1")]
    plan = collapsed.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_value_in_another_column_is_a_conflict(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", None, 1), ("b", 2, 2), ("b", 2, 2)], "id string, start int, stop int")
    check_batch_keys(rows.where("id = 'b'"), ["id"])
    with pytest.raises(BatchKeyError):
        check_batch_keys(rows, ["id"])


def test_rows_are_dealt_out_with_their_texts_joined(spark, tmp_path):
    spark.createDataFrame([("a", "x"), ("a", None), ("a", "x")], "id string, name string").write.parquet(f"{tmp_path}/rows")
    collapsed = distinct_rows(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted(collapsed.collect(), key=str) == [("a", "x"), ("a", None)]
    plan = collapsed._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Exchange hashpartitioning(", 1)[1].split(")")[0].count("#") == 1
