"""Cleanse operators: the column rules that turn an all-text export into a
typed, trimmed, split and stamped table.

Each rule is a single ``select`` over the input, so a whole cleanse is one
projection that Catalyst fuses into the scan's code-generated stage.  Where
a rule depends on the data (does any cell look like an instant?), one
aggregation answers it for every column at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestack.functions.numeric import decimal_number
from carestack.functions.temporal import END_OF_TIME, iso_instant, loose_timestamp, ts_literal
from carestack.functions.text import (
    ALTERNATIVE_SEPARATOR,
    DATE_PATTERN,
    ISO_INSTANT_PATTERN,
    NULL_TOKEN,
    alternative_part,
    delete_commas,
    fill_and_trim_text,
    trim_spaces,
)
from carestack.operators.keys import number_rows
from carestack.operators.packing import pack_texts, packable, unpack_texts
from carestack.operators.repeats import deal_rows, distinct_rows
from carestack.tables import AUDIT_COLUMNS, CleanseSpec, TableSpec


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _map_strings(df: DataFrame, fn) -> DataFrame:
    strings = set(string_columns(df))
    return df.select(*[fn(F.col(c)).alias(c) if c in strings else F.col(c) for c in df.columns])


def strip_commas(df: DataFrame) -> DataFrame:
    """Delete every comma from every string value; NULL and numbers unchanged."""
    return _map_strings(df, delete_commas)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names, nothing else."""
    return df.toDF(*[c.lower() for c in df.columns])


def fill_and_trim(df: DataFrame, null_token: str | None = NULL_TOKEN) -> DataFrame:
    """Trim outer spaces of every string and store a missing one as the token."""
    return _map_strings(df, lambda c: fill_and_trim_text(c, null_token))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim outer spaces of every string value; NULL stays NULL."""
    return _map_strings(df, trim_spaces)


# ---------------------------------------------------------------------------
# Pattern profile: one aggregation answers every per-column question.
# ---------------------------------------------------------------------------

def pattern_profile(df: DataFrame) -> DataFrame:
    """Per string column: does any trimmed cell contain an ISO instant, is
    any exactly a day, does any contain the alternatives separator?  NULL
    matches nothing.  One pass over the table for all columns."""
    cols = string_columns(df)
    schema = ("column_name string, has_iso_timestamp boolean, has_date boolean, "
              "has_separator boolean")
    if not cols:
        return df.sparkSession.createDataFrame([], schema)

    def any_match(c: str, pattern: str) -> Column:
        return F.coalesce(F.bool_or(trim_spaces(F.col(c)).rlike(pattern)), F.lit(False))

    aggs = []
    for i, c in enumerate(cols):
        aggs += [any_match(c, ISO_INSTANT_PATTERN).alias(f"i{i}"),
                 any_match(c, DATE_PATTERN).alias(f"d{i}"),
                 any_match(c, ALTERNATIVE_SEPARATOR).alias(f"s{i}")]
    flags = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"i{i}").alias("has_iso_timestamp"),
                 F.col(f"d{i}").alias("has_date"), F.col(f"s{i}").alias("has_separator"))
        for i, c in enumerate(cols)])
    return flags.select(F.inline(rows))


def infer_cleanse_spec(df: DataFrame) -> CleanseSpec:
    """Derive the column rules from the data, as an undeclared table needs.

    The answer is one small row per string column, so bringing it to the
    driver is bounded by the schema, not the data.
    """
    iso, day, split = [], [], []
    for r in pattern_profile(df).collect():
        if r.has_iso_timestamp:
            iso.append(r.column_name)
        elif r.has_date:
            day.append(r.column_name)
        if r.has_separator and not (r.has_iso_timestamp or r.has_date):
            split.append(r.column_name)
    order = {c: i for i, c in enumerate(df.columns)}

    def by_order(names: list[str]) -> tuple[str, ...]:
        return tuple(sorted(names, key=order.__getitem__))

    return CleanseSpec(iso_columns=by_order(iso), day_columns=by_order(day),
                       split_columns=by_order(split))


# ---------------------------------------------------------------------------
# Single-rule operators (each usable alone on an export).
# ---------------------------------------------------------------------------

def _detect(df: DataFrame, flag: str, unless: str | None = None) -> list[str]:
    profile = pattern_profile(df)
    cond = F.col(flag)
    if unless:
        cond = cond & ~F.col(unless)
    names = {r.column_name for r in profile.where(cond).select("column_name").collect()}
    return [c for c in df.columns if c in names]


def parse_iso_timestamps(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Read columns holding ISO instants as timestamps.  Without ``columns``,
    a string column qualifies when any cell contains an instant.  Cells not
    exactly an instant become NULL; other columns are untouched."""
    cols = set(_detect(df, "has_iso_timestamp") if columns is None else columns)
    return df.select(*[iso_instant(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def parse_date_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Read day columns loosely as timestamps.  Without ``columns``, a string
    column qualifies when no cell contains an ISO instant and some trimmed
    cell is exactly ``yyyy-MM-dd``."""
    cols = set(_detect(df, "has_date", unless="has_iso_timestamp") if columns is None
               else columns)
    return df.select(*[loose_timestamp(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def split_alternatives(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each column holding two alternatives by ``<c>_part1`` and
    ``<c>_part2``, appended in source order.  Without ``columns``, a string
    column qualifies when any cell contains the separator."""
    cols = _detect(df, "has_separator") if columns is None else list(columns)
    split = set(cols)
    kept = [F.col(c) for c in df.columns if c not in split]
    parts = []
    for c in (c for c in df.columns if c in split):
        parts += [alternative_part(F.col(c), 0).alias(f"{c}_part1"),
                  alternative_part(F.col(c), 1).alias(f"{c}_part2")]
    return df.select(*kept, *parts)


# ---------------------------------------------------------------------------
# The full column cleanse and audit stamping.
# ---------------------------------------------------------------------------

def cleanse_columns(df: DataFrame, spec: CleanseSpec | None = None,
                    null_token: str | None = NULL_TOKEN) -> DataFrame:
    """Apply the cleanse rules in one projection.

    Strings are trimmed and a missing one becomes ``null_token``; instant
    and day columns become timestamps; split columns become part columns
    appended after the surviving columns; date and timestamp columns widen to
    timestamps; numbers pass unchanged.  Internal columns (named ``__*``)
    pass through untouched at the end.
    """
    df = lowercase_columns(df)
    internal = [c for c in df.columns if c.startswith("__")]
    if spec is None:
        spec = infer_cleanse_spec(df.drop(*internal))
    strings = set(string_columns(df))
    iso, day, split = set(spec.iso_columns), set(spec.day_columns), set(spec.split_columns)
    kept, parts = [], []
    for f in df.schema.fields:
        c = f.name
        col = F.col(c)
        if c in internal:
            continue
        if c in strings:
            text = fill_and_trim_text(col, null_token)
            if c in iso:
                kept.append(iso_instant(text).alias(c))
            elif c in day:
                kept.append(loose_timestamp(text).alias(c))
            elif c in split:
                parts += [alternative_part(text, 0).alias(f"{c}_part1"),
                          alternative_part(text, 1).alias(f"{c}_part2")]
            else:
                kept.append(text.alias(c))
        elif isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            kept.append(col.cast("timestamp").alias(c))
        else:
            kept.append(col)
    return df.select(*kept, *parts, *[F.col(c) for c in internal])


def add_lineage(df: DataFrame, source_file: str | Column, run_ts: datetime) -> DataFrame:
    """Append ``source_file`` and ``ingestion_time`` = the run time."""
    src = F.lit(source_file) if isinstance(source_file, str) else source_file
    return df.withColumns({"source_file": src.cast("string"),
                           "ingestion_time": ts_literal(run_ts)})


def add_validity(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Append an open validity interval starting at the run time."""
    return df.withColumns({"effective_date": ts_literal(run_ts),
                           "end_date": ts_literal(END_OF_TIME),
                           "is_current": F.lit(True)})


def current_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose ``is_current`` is true."""
    return df.where(F.col("is_current"))


def _rename_audit_collisions(df: DataFrame) -> DataFrame:
    taken = set(AUDIT_COLUMNS)
    return df.select(*[F.col(c).alias(f"source_{c}") if c in taken else F.col(c)
                       for c in df.columns])


def collapse_repeats(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep one of equal rows, whichever files they came from.  Internal
    columns (named ``__*``) are not compared; the smallest value is kept.
    Rows move by ``keys``, if given, so that a later join on them moves none."""
    columns, internal = df.columns, [c for c in df.columns if c.startswith("__")]
    texts = [c for c in packable(df) if c not in internal and c not in keys]
    if texts:
        df = pack_texts(df, texts, "texts__")
    compared = [c for c in df.columns if c not in internal]
    if keys:
        df = deal_rows(df, keys, "__copies")
    if internal:
        df = df.groupBy(*compared).agg(*[F.min(c).alias(c) for c in internal])
    else:
        df = df.select(*compared).dropDuplicates()
    kept = [c for c in columns if c not in internal]
    return (unpack_texts(df, texts, "texts__") if texts else df).select(*kept, *internal)


def cleanse_table(df: DataFrame, spec: TableSpec | CleanseSpec | None, source_file: str | Column,
                  run_ts: datetime, null_token: str | None = NULL_TOKEN,
                  dedupe: bool = False, key_partitions: int | None = None) -> DataFrame:
    """Cleanse an export and stamp lineage and validity.

    ``source_file`` is a path, or a column such as ``_metadata.file_path``
    evaluated on the input rows.  A source column named like an audit column
    is kept as ``source_<name>``.  With ``dedupe``, exact repeated rows
    collapse before keys are assigned.  A table spec with a surrogate key
    gets it as its first column, numbered 1..N by the declared order.
    """
    rules = spec.cleanse if isinstance(spec, TableSpec) else spec
    lineage = F.lit(source_file) if isinstance(source_file, str) else source_file
    staged = _rename_audit_collisions(lowercase_columns(df)).withColumn("__lineage", lineage)
    out = cleanse_columns(staged, rules, null_token)
    if dedupe:
        out = collapse_repeats(out, spec.key if isinstance(spec, TableSpec) else ())
    if isinstance(spec, TableSpec) and spec.surrogate_key:
        out = number_rows(out, list(spec.surrogate_order), spec.surrogate_key,
                          partitions=key_partitions)
    out = add_lineage(out, F.col("__lineage"), run_ts).drop("__lineage")
    return add_validity(out, run_ts)


# ---------------------------------------------------------------------------
# Optional clean-up steps.
# ---------------------------------------------------------------------------

def drop_redundant_columns(df: DataFrame, names: Iterable[str] = (),
                           drop_all_null: bool = False) -> DataFrame:
    """Drop the named columns (unknown names are ignored) and, on request,
    every column that holds no value at all.  One aggregation finds the
    empty columns."""
    named = set(names)
    keep = [c for c in df.columns if c not in named]
    if drop_all_null and keep:
        counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(keep)]).first()
        keep = [c for i, c in enumerate(keep) if counts[f"c{i}"] > 0]
    return df.select(*keep)


def dedupe_records(df: DataFrame) -> DataFrame:
    """Trim every string, then keep one row per distinct row (NULL equals
    NULL, text compared exactly).  Applying it twice changes nothing."""
    return distinct_rows(trim_strings(df))


def standardize_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to declared types; a cell that does not fit becomes NULL.

    Text to ``timestamp`` accepts exact ISO instants; text to a number
    accepts a decimal number; other casts use ``try_cast``.
    """
    out = []
    for f in df.schema.fields:
        c, target = f.name, types.get(f.name)
        col = F.col(c)
        if target is None or target == f.dataType.simpleString():
            out.append(col)
        elif isinstance(f.dataType, T.StringType) and target == "timestamp":
            out.append(iso_instant(col).alias(c))
        elif isinstance(f.dataType, T.StringType) and target in ("double", "float"):
            out.append(decimal_number(col).cast(target).alias(c))
        else:
            out.append(trim_spaces(col).try_cast(target).alias(c)
                       if isinstance(f.dataType, T.StringType) else col.try_cast(target).alias(c))
    return df.select(*out)


OBSERVATION_TYPES = {"date": "timestamp", "value": "double"}
