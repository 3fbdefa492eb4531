"""A streamed history writes only the buckets that a batch touches."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from carestack.operators.cleanse import cleanse_table, strip_commas
from carestack.operators.scd2 import business_columns, prepare_batch, scd2_initial_load, scd2_merge
from carestack.session import work_folder
from carestack.streaming.patient_upserts import apply_patient_batch, current_history, history_buckets
from carestack.tables import PATIENTS

DAY = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_batches_equal_whole_merges_and_write_few_buckets(spark, sf0001):
    root = f"{work_folder(spark, 'history')}/patients"
    patients = spark.read.parquet(f"{sf0001}/patients.parquet").dropDuplicates(["id"])
    ids = [r.id for r in patients.select("id").orderBy("id").limit(3).collect()]
    moved = lambda city: patients.where(F.col("id").isin(ids)).withColumn("city", F.lit(city))
    newcomer = moved("Old Town").limit(1).withColumn("id", F.lit("made-up-patient"))
    batches = [patients, moved("New Town").unionByName(newcomer), moved("Far Town"), moved("Last Town")]
    expected = None
    for number, rows in enumerate(batches):
        at = DAY + timedelta(days=number)
        apply_patient_batch(spark, rows, number, root, at, buckets=16, whole_every=3)
        apply_patient_batch(spark, rows.limit(0), number, root, at)  # a replay changes nothing
        batch = prepare_batch(cleanse_table(strip_commas(rows), PATIENTS, "x", at, dedupe=True), ["id"])
        merged = scd2_merge(expected, batch, ["id"], at) if expected else scd2_initial_load(batch, ["id"])
        expected = merged.checkpoint()
        count, folders, age = history_buckets(spark, root)
        assert count == 16 and age == number % 3
        written = [path for path in folders.values() if f"batch_{number:012d}" in path]
        assert len(written) == len(folders) if age == 0 else len(written) <= 4 < len(folders)

    columns = [*business_columns(expected), "effective_date", "end_date", "is_current"]
    rows_of = lambda df: sorted(map(str, df.select(*columns).collect()))
    assert rows_of(current_history(spark, root)) == rows_of(expected)
