"""Dense row numbers without gathering rows in one task.

``Window.orderBy`` with no partition moves every row into a single task.
Instead rows are range-partitioned on the order, sorted inside each
partition, and numbered by their position; a table with one count per
partition (its size is bounded by the partition count, not by the data)
gives every partition its offset.  Rows equal in every ordering column may
take their numbers in either order.

Range bounds come from sampling, and two evaluations of the same plan may
sample differently; so the range-sorted rows are stored once as Parquet below
the shared checkpoint folder, each with its place, and both the counting pass
and the numbering pass read that one copy.  Sorted columns take little space
there, the counting pass reads only the places, and a lost executor does not
recompute the sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestack.operators.packing import pack_texts, packable, unpack_texts
from carestack.session import store_rows

_TAG = "__row_tag"
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _as_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def index_rows(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in their current partition order.

    Needs one extra pass to count rows per partition, and no shuffle of the
    rows themselves.  The input's partitioning must be fixed by a scan or an
    explicit ``repartition``/``repartitionByRange``: a global ``orderBy``
    may be dropped by the optimizer from the counting pass, so use
    ``number_rows`` to number by an order.
    """
    return _number_tagged(df.withColumn(_TAG, F.monotonically_increasing_id()), name, start)


def _number_tagged(tagged: DataFrame, name: str, start: int) -> DataFrame:
    """Number rows by their partition and position in it, which the tag holds."""
    part = F.shiftright(F.col(_TAG), _POSITION_BITS)
    pos = F.col(_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    value = (F.col("__offset") + pos + F.lit(start)).cast("bigint")
    return numbered.select(value.alias(name), *[F.col(c) for c in tagged.columns if c != _TAG])


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str,
                partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``name`` = 1..N by ascending ``order_by`` (NULLs first), as the
    first column.  Equal to ``row_number().over(Window.orderBy(...))``
    except that ties between rows equal in all order columns may fall either
    way."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed, cols, joined = _packed_order(df, order_by)
    # The place in the input as last key lets a long run of rows equal in every
    # order column spread over several partitions; such rows may be numbered in any order.
    ordered = packed.repartitionByRange(n, *cols, F.monotonically_increasing_id()).sortWithinPartitions(*cols)
    for key, columns in joined.items():
        ordered = unpack_texts(ordered, columns, key)
    ordered = ordered.select(*df.columns, F.monotonically_increasing_id().alias(_TAG))
    return _number_tagged(store_rows(ordered, "numbered"), name, start)


def _packed_order(df: DataFrame, order_by: Sequence[str | Column]) -> tuple[DataFrame, list[Column], dict[str, list[str]]]:
    """Neighbouring text columns of the order joined to one each: the rows, the
    columns that give the same order, and what was joined."""
    if not all(isinstance(c, str) for c in order_by):
        return df, _as_columns(order_by), {}
    texts, cols, joined = set(packable(df)), [], {}
    for is_text, run in groupby(order_by, texts.__contains__):
        run = list(run)
        if is_text and len(run) > 1:
            key = f"__order{len(joined)}"
            df, joined[key], run = pack_texts(df, run, key), run, [key]
        cols += run
    return df, _as_columns(cols), joined
