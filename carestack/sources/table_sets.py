"""Publish all tables of a run at once.

A publication is one small file that names a run; the newest one counts.  A
reader looks it up once and takes every table from that run, so it sees the
old set or the new one, never a mix.  Going back is one more publication of an
earlier run.  No file of a snapshot is changed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carestack.sources import storage
from carestack.sources.snapshots import is_complete, table_written

PUBLICATIONS = "publications"


class NotPublishable(ValueError):
    """The run is unfinished, or a table in it is."""


@dataclass(frozen=True)
class TableSet:
    """The tables of one run, read together."""

    run_id: str
    tables: dict[str, DataFrame]

    def register(self) -> None:
        """Let SQL of this session find every table by its name."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)


def _table_names(spark: SparkSession, run_path: str) -> list[str]:
    return sorted(name for name, is_dir in storage.list_children(spark, run_path)
                  if is_dir and not name.startswith(("_", ".")))


def publications(spark: SparkSession, root: str) -> list[str]:
    """Names of all publications below a stage-two root, oldest first."""
    return sorted(name for name, is_dir in storage.list_children(spark, f"{root.rstrip('/')}/{PUBLICATIONS}")
                  if not is_dir and name.isdigit())


def publish_table_set(spark: SparkSession, root: str, run_id: str) -> None:
    """Make a complete run of a stage-two root the one that readers get."""
    root = root.rstrip("/")
    run_path = f"{root}/{run_id}"
    if not is_complete(spark, run_path):
        raise NotPublishable(f"run {run_id} under {root} is not complete")
    partial = [name for name in _table_names(spark, run_path) if not table_written(spark, f"{run_path}/{name}")]
    if partial:
        raise NotPublishable(f"tables {partial} of run {run_id} were not written to their end")
    earlier = publications(spark, root)
    number = int(earlier[-1]) + 1 if earlier else 1
    storage.place_text_file(spark, f"{root}/{PUBLICATIONS}", f"{number:012d}", f"{run_id}\n", uuid.uuid4().hex)


def published_run(spark: SparkSession, root: str, back: int = 0) -> str:
    """The run that readers get, or got ``back`` publications ago."""
    names = publications(spark, root)
    if len(names) <= back:
        raise FileNotFoundError(f"no such publication under {root}")
    return spark.read.text(f"{root.rstrip('/')}/{PUBLICATIONS}/{names[-1 - back]}").first().value


def published_tables(spark: SparkSession, root: str) -> TableSet:
    """All tables of the published run."""
    run_id = published_run(spark, root)
    run_path = f"{root.rstrip('/')}/{run_id}"
    return TableSet(run_id, {name: spark.read.parquet(f"{run_path}/{name}") for name in _table_names(spark, run_path)})


def go_back(spark: SparkSession, root: str) -> str:
    """Publish the run again that was published before the present one."""
    present, back = published_run(spark, root), 1
    while (run_id := published_run(spark, root, back)) == present:
        back += 1
    publish_table_set(spark, root, run_id)
    return run_id
