"""Data-quality profiles of the raw exports, computed before cleansing.

Each profile is one aggregation per table; per-column answers are unpivoted
into rows with ``inline`` so that the output has a fixed schema whatever the
table's width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestack.functions.temporal import iso_instant, loose_timestamp
from carestack.functions.text import fill_and_trim_text, trim_spaces
from carestack.operators.cleanse import pattern_profile
from carestack.operators.repeats import count_copies
from carestack.tables import TABLES

# Blank text: empty, or only spaces, tabs and line breaks.
_BLANK = r"^[ \t\r\n]*$"

# Reference columns checked by the orphan report:
# (child table, child column, parent table); the parent key is always id.
REFERENCES = [
    ("observations", "patient", "patients"),
    ("observations", "encounter", "encounters"),
    ("procedures", "patient", "patients"),
    ("procedures", "encounter", "encounters"),
    ("conditions", "patient", "patients"),
    ("conditions", "encounter", "encounters"),
    ("encounters", "patient", "patients"),
    ("encounters", "provider", "providers"),
    ("encounters", "organization", "organizations"),
    ("encounters", "payer", "payers"),
    ("providers", "organization", "organizations"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _as_key(f: T.StructField) -> Column:
    """Text that is equal exactly when the values are equal (0.0 and -0.0
    are one value, as in a distinct count)."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
    return c.cast("string")


def null_profile_table(name: str, df: DataFrame) -> DataFrame:
    """Per column: type, rows, NULLs, blank strings and exact distinct values.

    Each row is unpivoted to (column, value) pairs and counted per pair in
    one aggregation (map-side partial counts first), so every column's
    distinct values come from a single shuffle of narrow rows.
    """
    fields = df.schema.fields
    pairs = F.array(*[F.struct(F.lit(i).alias("__i"), _as_key(f).alias("__v"))
                      for i, f in enumerate(fields)])
    counted = (df.select(F.inline(pairs)).groupBy("__i", "__v")
               .agg(F.count(F.lit(1)).alias("__n")))
    strings = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    is_string = F.col("__i").isin(strings) if strings else F.lit(False)
    per_column = counted.groupBy("__i").agg(
        F.sum("__n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_string & F.col("__v").rlike(_BLANK), F.col("__n"))),
                   F.lit(0)).alias("blanks"),
        F.count("__v").alias("distinct_values"))
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "__i int, column_name string, data_type string")
    j = F.broadcast(meta).join(per_column, "__i", "left")
    return j.select(F.lit(name).alias("table_name"), "column_name", "data_type",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "nulls", "blanks", "distinct_values")])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([null_profile_table(n, df) for n, df in tables.items()])


def duplicate_row_report_table(name: str, df: DataFrame, key: str | None) -> DataFrame:
    """rows, distinct rows, repeats and keys carried by two or more distinct
    rows, in one chain: distinct rows with their copy counts, then (for a
    keyed table) per key, then totals."""
    distinct = count_copies(df, "__copies")
    if key:
        per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("__versions"),
                                            F.sum("__copies").alias("__copies"))
        totals = per_key.agg(F.sum("__copies").alias("rows"),
                             F.sum("__versions").alias("distinct_rows"),
                             F.count_if(F.col("__versions") > 1).alias("conflicting_keys"))
    else:
        totals = distinct.agg(F.sum("__copies").alias("rows"),
                              F.count(F.lit(1)).alias("distinct_rows"),
                              F.lit(None).alias("conflicting_keys"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    distinct_rows = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint")
    conflicting = (F.coalesce(F.col("conflicting_keys"), F.lit(0)) if key
                   else F.lit(None)).cast("bigint")
    return totals.select(F.lit(name).alias("table_name"), rows.alias("rows"),
                         distinct_rows.alias("distinct_rows"),
                         (rows - distinct_rows).alias("repeated_rows"),
                         conflicting.alias("conflicting_keys"))


def duplicate_row_report(tables: dict[str, DataFrame], keys: dict[str, str | None]) -> DataFrame:
    return _union_all([duplicate_row_report_table(n, df, keys.get(n)) for n, df in tables.items()])


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """All references at once: each child table is scanned once and its
    reference columns unpivoted to (column, value) pairs that collapse to
    (value, rows); each parent table's trimmed ids are read once; one join
    matches every reference."""
    spark = next(iter(tables.values())).sparkSession
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in REFERENCES:
        by_child.setdefault(child, []).append((column, parent))
    values = _union_all([
        tables[child].select(F.inline(F.array(*[
            F.struct(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                     F.lit(parent).alias("parent_table"), F.col(column).alias("__v"))
            for column, parent in refs])))
        for child, refs in by_child.items()])
    values = (values.where(F.col("__v").isNotNull())
              .groupBy("child_table", "child_column", "parent_table", "__v")
              .agg(F.count(F.lit(1)).alias("__rows"))
              .withColumn("__t", trim_spaces(F.col("__v"))))
    parents = _union_all([
        tables[p].select(F.lit(p).alias("__parent"), trim_spaces(F.col("id")).alias("__id"))
        for p in sorted({parent for _, _, parent in REFERENCES})])
    parents = parents.where(F.col("__id").isNotNull()).distinct()
    j = values.join(parents, (values["parent_table"] == parents["__parent"])
                    & (values["__t"] == parents["__id"]), "left")
    orphan = F.col("__id").isNull()
    stats = j.groupBy("child_table", "child_column", "parent_table").agg(
        F.sum("__rows").alias("rows_checked"),
        F.sum(F.when(orphan, F.col("__rows"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))
    refs = spark.createDataFrame(REFERENCES, "child_table string, child_column string, "
                                             "parent_table string")
    out = refs.join(stats, ["child_table", "child_column", "parent_table"], "left")
    return out.select("child_table", "child_column", "parent_table",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("rows_checked", "orphan_rows", "orphan_keys")])


def cleanse_loss_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column that cleansing turns into a timestamp: how many non-NULL
    raw cells come out NULL."""
    frames = []
    for name, df in tables.items():
        rules = TABLES[name].cleanse
        columns = [(c, iso_instant) for c in rules.iso_columns] + \
                  [(c, loose_timestamp) for c in rules.day_columns]
        columns.sort(key=lambda item: df.columns.index(item[0]))
        if not columns:
            continue
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, (c, rule) in enumerate(columns):
            aggs += [F.count(F.col(c)).alias(f"r{i}"),
                     F.count(rule(fill_and_trim_text(F.col(c)))).alias(f"p{i}")]
        row = df.agg(*aggs)
        items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(f"r{i}").cast("bigint").alias("raw_values"),
                                   F.col(f"p{i}").cast("bigint").alias("parsed"))
                          for i, (c, _) in enumerate(columns)])
        long = row.select(F.col("rows").cast("bigint").alias("rows"), F.inline(items))
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "rows",
                                  "raw_values", "parsed",
                                  (F.col("raw_values") - F.col("parsed")).alias("lost")))
    return _union_all(frames)


def pattern_profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([pattern_profile(df).select(F.lit(n).alias("table_name"), "*")
                       for n, df in tables.items()])
