"""Equal rows, collapsed with memory that does not grow with the table.

A plain distinct first keeps all different rows of an input split in the memory
of one task, and splits grow with the table.  Here rows are dealt out by their
values before they are compared, so a task keeps only those of its partition.
Copies within a batch are collapsed before that, so a row that fills much of
the table is not sent to one task as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestack.operators.packing import pack_texts, packable, unpack_texts

_NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def _collapse_batches(batches):
    """One of equal rows of each batch, with the number of them."""
    import pyarrow as pa

    for batch in batches:
        names = batch.schema.names
        counted = pa.Table.from_batches([batch]).group_by(names, use_threads=False).aggregate([([], "count_all")])
        yield from counted.select([*names, "count_all"]).to_batches()


def deal_rows(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Rows with equal values of ``by`` in one partition, copies within a batch
    collapsed and their number given as ``name``."""
    if any(isinstance(f.dataType, _NESTED) for f in df.schema.fields):
        counted = df.withColumn(name, F.lit(1).cast("bigint"))
    else:
        counted = df.mapInArrow(_collapse_batches, T.StructType([*df.schema.fields, T.StructField(name, T.LongType())]))
    return counted.repartition(*by)


def count_copies(df: DataFrame, name: str) -> DataFrame:
    """One of equal rows (NULL equals NULL), with the number of them as ``name``."""
    # Equal numbers may differ in their bits (0.0 and -0.0), so only text decides where a row goes.
    text = packable(df)
    if not text:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
    packed = pack_texts(df, text, "__texts")
    counted = deal_rows(packed, ["__texts"], name).groupBy(*packed.columns).agg(F.sum(name).alias(name))
    return unpack_texts(counted, text, "__texts").select(*df.columns, name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One of equal rows (NULL equals NULL)."""
    return count_copies(df, "__copies").drop("__copies")


def has_copies(df: DataFrame) -> bool:
    """Whether any row occurs twice.  Rows are compared by two 64-bit hashes, so only those are moved."""
    # A hash passes over NULL, so it also takes in which values are missing.
    values = [v for c in df.columns for v in (F.col(c), F.col(c).isNull())]
    prints = [F.xxhash64(F.lit(n), *values).alias(f"__print{n}") for n in (1, 2)]
    return not df.select(*prints).groupBy("__print1", "__print2").count().where("count > 1").isEmpty()
