"""Text columns joined into one value while rows are moved.

A row with many text columns carries the place and length of each, which take
more room in a shuffle than the short texts themselves and hardly compress.
Joined, they take about a third less, and sort and compare as the columns do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Each value ends with _END; U+0000 inside a value is kept apart from the marks.
# By these marks a missing value sorts first and a value before its continuations.
_MISSING, _END, _ZERO = "\0\0", "\0\1", "\0\2"


def packable(df: DataFrame) -> list[str]:
    """The text columns that compare by their bytes."""
    return [f.name for f in df.schema.fields if f.dataType == T.StringType()]


def pack_texts(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Replace text ``columns`` by one text that sorts as they do in turn, NULLs first."""
    parts = [F.coalesce(F.replace(F.col(c), F.lit("\0"), F.lit(_ZERO)), F.lit(_MISSING)) for c in columns]
    return df.select(*[c for c in df.columns if c not in columns], F.concat_ws(_END, *parts, F.lit("")).alias(name))


def unpack_texts(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """The ``columns`` that ``pack_texts`` joined as ``name``, after all others."""
    parts = df.withColumn(name, F.split(name, _END, -1))
    values = [F.when(F.col(name)[i] != _MISSING, F.replace(F.col(name)[i], F.lit(_ZERO), F.lit("\0"))).alias(c)
              for i, c in enumerate(columns)]
    return parts.select(*[c for c in df.columns if c != name], *values)
