"""Carry values forward along an order, without a window for each key.

"The row before", "the version valid then" and "the group this row belongs
to" all ask for the last earlier row of a kind with the same key.  Rows that
``lay_out`` has range-partitioned by key and order are read once, in order, so
a key with very many rows spans many partitions.  What a partition hands on to
those after it is one row, and these rows, one for each partition, are joined
back to the few rows that look past the start of theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe_equal(a, b):
    import pyarrow.compute as pc

    return pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))


def carry(rows: DataFrame, keys: Sequence[str], values: Sequence[str], name: str,
          where: Column | None = None, inclusive: bool = False) -> DataFrame:
    """Add the struct ``name``: ``values`` of the last earlier row with equal
    ``keys`` that fulfils ``where``, or NULL when there is none.

    ``rows`` must come from ``lay_out`` with an order that starts with the
    keys, through filters, projections and ``carry`` only.  ``inclusive`` lets
    a row that fulfils ``where`` find itself.  NULL keys equal each other.
    """
    keys, values = list(keys), list(values)
    flagged = rows.withColumn("__source", F.lit(True) if where is None else F.coalesce(where, F.lit(False)))
    struct = T.StructType([rows.schema[c] for c in values])
    schema = T.StructType([*flagged.schema.fields, T.StructField(name, struct), T.StructField("__open", T.BooleanType()),
                           T.StructField("__pid", T.IntegerType())])

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        pid, held = TaskContext.get().partitionId(), None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            own = np.where(batch["__source"].to_numpy(zero_copy_only=False), np.arange(n), -1)
            last = np.maximum.accumulate(own)
            at = last if inclusive else np.append(-1, last[:-1])
            # Place 0 is the row that earlier batches hand on.
            before = batch.slice(0, 1) if held is None else held
            found = (at >= 0) | (held is not None)
            joined = pa.Table.from_batches([before, batch]).select(list(dict.fromkeys(keys + values))).combine_chunks()
            source = joined.take(pa.array(at + 1))
            same = found.copy()
            for key in keys:
                same &= _null_safe_equal(source[key].combine_chunks(), batch[key]).to_numpy(zero_copy_only=False)
            carried = pa.StructArray.from_arrays([source[c].combine_chunks() for c in values], fields=[
                batch.schema.field(c) for c in values], mask=pa.array(~same))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, carried, pa.array(~found), pa.array([pid] * n, pa.int32())],
                names=[*batch.schema.names, name, "__open", "__pid"])
            if last[-1] >= 0:
                held = batch.slice(int(last[-1]), 1)

    handed = F.struct(F.struct(*keys).alias("keys"), F.struct(*values).alias("values"))
    placed = flagged.select(handed.alias("__handed"), "__source", F.spark_partition_id().alias("__part"),
                            F.monotonically_increasing_id().alias("__at"))
    ends = placed.groupBy("__part").agg(F.max_by("__handed", F.when(F.col("__source"), F.col("__at"))).alias("__handed"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("__part", F.last("__handed", ignorenulls=True).over(earlier).alias("__handed"))
    out = flagged.mapInArrow(run, schema).join(F.broadcast(ends), F.col("__pid") == F.col("__part"), "left")
    past = F.when(F.col("__open") & (F.col("__handed.keys") == F.struct(*keys)), F.col("__handed.values"))
    return out.select(*rows.columns, F.when(F.col("__open"), past).otherwise(F.col(name)).alias(name))
