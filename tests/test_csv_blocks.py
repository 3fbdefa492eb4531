"""Exports read by many tasks, and lines of very many quotes or commas."""

import random
import tempfile

import pytest

from carestack.plans.ingest import ingest_raw_exports
from carestack.sources.csv_blocks import export_scan
from tests.test_carry import START


def export(path, rows, rng, end="\n"):
    """Write rows of text with breaks, quotes and commas; some lines are blank."""
    with open(path, "w", newline="") as file:
        file.write(f"id,note,last one{end}")
        for row in rows:
            cells = ['"' + c.replace('"', '""') + '"' if set(c) & set(',"\n\r') or rng.random() < 0.1 else c for c in row]
            file.write(",".join(cells) + rng.choice([end, end, 2 * end]))


def test_ingest_splits_large_exports(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    export(tmp_path / "raw" / "a.csv", [("1", "x\ny", "1,200"), ("2", "", "z")], random.Random(2))
    status = ingest_raw_exports(spark, str(tmp_path / "raw"), str(tmp_path / "s1"), START, split_bytes=0).collect()
    assert [tuple(r) for r in status] == [("a", 2, "ok")]


def test_large_files_of_an_export_are_read_by_blocks(spark):
    """A folder with a long and a short file gives the rows of both, and no task reads the long file whole."""
    folder = tempfile.mkdtemp(prefix="export-")
    for name, rows in (("long.csv", range(2000)), ("short.csv", range(2000, 2003))):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("n,note\n" + "".join(f'{n},"a, b\nc"\n' for n in rows))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = export_scan(spark, folder, split_bytes=5000)
        assert sorted((int(r.n), r.note) for r in found.collect()) == [(n, "a, b\nc") for n in range(2003)]
        assert found.rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
