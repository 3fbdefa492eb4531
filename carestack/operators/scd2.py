"""Type-2 history (SCD2) on plain Parquet.

A merge never rewrites its input: it reads the previous snapshot's history
and the cleansed batch, and returns the complete new history for a new
snapshot folder.  The comparison covers business columns only (lineage and
validity columns differ on every run), as text with NULL equal to ''.

The merge is a single full outer join of the current versions with the
batch on the key, so each side is shuffled once; closed versions pass
through untouched without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestack.functions.temporal import END_OF_TIME, ts_literal
from carestack.functions.text import NULL_TOKEN
from carestack.operators.carry import carry
from carestack.operators.prefix import lay_out, prefix_sum
from carestack.tables import AUDIT_COLUMNS


class BatchKeyError(ValueError):
    """A batch has a NULL key or two different rows for one key."""


def business_columns(df: DataFrame) -> list[str]:
    """Columns compared between versions: everything but lineage and validity."""
    return [c for c in df.columns if c not in AUDIT_COLUMNS]


def check_batch_keys(batch: DataFrame, keys: Sequence[str], compare: Sequence[str] | None = None) -> None:
    """Raise ``BatchKeyError`` when a key is NULL or one key carries two rows
    that differ in the columns ``compare`` (all, if not given).  Rows are
    compared by two 64-bit hashes, so only keys and hashes are moved."""
    # A hash passes over NULL, so it also takes in which values are missing.
    values = [v for c in compare or batch.columns for v in (F.col(c), F.col(c).isNull())]
    prints = [F.xxhash64(F.lit(n), *values) for n in (1, 2)]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    ends = [end(f"__print{n}").alias(f"__{end.__name__}{n}") for n in (1, 2) for end in (F.min, F.max)]
    differ = (F.col("__min1") != F.col("__max1")) | (F.col("__min2") != F.col("__max2"))
    bad = (batch.select(*keys, *[p.alias(f"__print{n}") for n, p in enumerate(prints, 1)])
           .groupBy(*keys).agg(*ends).where(differ | null_key).select(*keys).limit(1).collect())
    if bad:
        raise BatchKeyError(f"batch key {dict(bad[0].asDict())} is NULL or has conflicting rows")


def prepare_batch(batch: DataFrame, keys: Sequence[str], validate: bool = True) -> DataFrame:
    """Collapse exact repeated rows and check the keys."""
    out = batch.dropDuplicates()
    if validate:
        check_batch_keys(out, keys)
    return out


def _differs(columns: Sequence[str], stored: Collection[str], new_prefix: str = "",
             old_prefix: str = "") -> Column:
    """True when any column differs as text, NULL equal to ''.  A column that
    is not ``stored`` yet differs where the new row has a value for it."""
    cond = F.lit(False)
    for c in columns:
        if c not in stored:
            value = F.coalesce(F.col(f"{new_prefix}{c}").cast("string"), F.lit(""))
            cond = cond | ~value.isin("", NULL_TOKEN)
            continue
        a = F.coalesce(F.col(f"{new_prefix}{c}").cast("string"), F.lit(""))
        b = F.coalesce(F.col(f"{old_prefix}{c}").cast("string"), F.lit(""))
        cond = cond | (a != b)
    return cond


def _aligned(df_cols: dict[str, T.DataType], target: list[tuple[str, T.DataType]],
             prefix: str) -> Column:
    fields = []
    for name, dtype in target:
        if name in df_cols:
            fields.append(F.col(f"{prefix}{name}").cast(dtype).alias(name))
        else:
            fields.append(F.lit(None).cast(dtype).alias(name))
    return F.struct(*fields)


def _target_schema(history: DataFrame, batch: DataFrame) -> list[tuple[str, T.DataType]]:
    target = [(f.name, f.dataType) for f in history.schema.fields]
    seen = {n for n, _ in target}
    target += [(f.name, f.dataType) for f in batch.schema.fields if f.name not in seen]
    return target


def _compared(history: DataFrame, batch: DataFrame, keys: Sequence[str],
              compare: Sequence[str] | None) -> DataFrame:
    """Batch rows joined to the current version of their key: ``__matched``
    marks a current version, ``__differs`` a change."""
    cur = history.where(F.col("is_current"))
    cols = compare or business_columns(batch)
    old = cur.select(*[F.col(c).alias(f"__old_{c}") for c in (set(cols) & set(cur.columns)) | set(keys)],
                     F.lit(True).alias("__matched"))
    cond = None
    for k in keys:
        c = batch[k] == old[f"__old_{k}"]
        cond = c if cond is None else cond & c
    joined = batch.join(old, cond, "left")
    return joined.withColumn(
        "__differs", _differs(cols, cur.columns, old_prefix="__old_"))


def scd2_changed(history: DataFrame, batch: DataFrame, keys: Sequence[str],
                 compare: Sequence[str] | None = None) -> DataFrame:
    """Batch rows whose key has no current version, or whose values differ."""
    j = _compared(history, batch, keys, compare)
    return j.where(F.col("__matched").isNull() | F.col("__differs")).select(*batch.columns)


def scd2_expired(history: DataFrame, changed: DataFrame, keys: Sequence[str],
                 run_ts: datetime) -> DataFrame:
    """Current versions whose key changed, closed at the run time."""
    cur = history.where(F.col("is_current"))
    closed = cur.join(changed.select(*keys), list(keys), "left_semi")
    return closed.withColumns({"is_current": F.lit(False),
                               "end_date": ts_literal(run_ts)}).select(*history.columns)


def scd2_unchanged(history: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current versions whose key the batch leaves equal or does not mention."""
    cur = history.where(F.col("is_current"))
    return cur.join(changed.select(*keys), list(keys), "left_anti").select(*history.columns)


def scd2_initial_load(batch: DataFrame, keys: Sequence[str], validate: bool = True) -> DataFrame:
    """First load: every key becomes one current version (the batch is
    already stamped with the run's validity)."""
    return prepare_batch(batch, keys, validate)


def scd2_merge(history: DataFrame, batch: DataFrame, keys: Sequence[str], run_ts: datetime,
               compare: Sequence[str] | None = None) -> DataFrame:
    """Merge a stamped batch into a history.

    Closed versions stay; a current version whose key has a differing batch
    row is closed at ``run_ts`` and the batch row opens a new version; new
    keys open a version; keys missing from the batch stay current.  Columns
    added by the batch are appended (NULL in older versions).
    """
    target = _target_schema(history, batch)
    hist_types = {f.name: f.dataType for f in history.schema.fields}
    batch_types = {f.name: f.dataType for f in batch.schema.fields}
    cols = compare or business_columns(batch)

    cur = history.where(F.col("is_current")).select(
        *[F.col(k).alias(f"__hk_{k}") for k in keys],
        _aligned(hist_types, target, "").alias("__h"))
    new = batch.select(*[F.col(k).alias(f"__bk_{k}") for k in keys],
                       _aligned(batch_types, target, "").alias("__b"))
    cond = None
    for k in keys:
        c = F.col(f"__hk_{k}") == F.col(f"__bk_{k}")
        cond = c if cond is None else cond & c
    j = cur.join(new, cond, "full_outer")

    has_h, has_b = F.col("__h").isNotNull(), F.col("__b").isNotNull()
    differs = _differs(cols, hist_types, new_prefix="__b.", old_prefix="__h.")
    close = has_h & has_b & differs
    closed_h = F.col("__h").withField("is_current", F.lit(False)).withField(
        "end_date", ts_literal(run_ts))
    h_out = F.when(close, closed_h).when(has_h, F.col("__h"))
    b_out = F.when(has_b & (~has_h | differs), F.col("__b"))
    merged = j.select(F.inline(F.filter(F.array(h_out, b_out), lambda x: x.isNotNull())))

    closed_before = history.where(~F.coalesce(F.col("is_current"), F.lit(False))).select(
        _aligned(hist_types, target, "").alias("__r")).select("__r.*")
    return closed_before.unionByName(merged)


def history_from_snapshots(rows: DataFrame, keys: Sequence[str], run_time: str,
                           partitions: int | None = None) -> DataFrame:
    """Rebuild a history from full snapshots that were written without merging.

    ``rows`` holds the rows of all snapshots, each with the time of its run in
    ``run_time``.  A key's first row, and each later one that differs from the
    row before it, opens a version at its run; the version ends where the next
    one starts.  A key that a snapshot lacks stays as it was.  Two different
    rows of one key in one run stop the job.
    """
    keys = list(keys)
    cols = [c for c in business_columns(rows) if c != run_time]
    rows = rows.select(*cols, "source_file", F.col(run_time).alias("__run"))
    ordered = lay_out(rows, [*keys, "__run"], partitions)
    compared = carry(ordered, keys, [*cols, "__run"], "__before")
    opened = compared.where(F.col("__before").isNull() | _differs(cols, cols, old_prefix="__before."))
    conflict = F.col("__before.__run") == F.col("__run")
    start = F.when(conflict, F.raise_error(F.lit("a run has two different rows for one key")).cast("timestamp")
                   ).otherwise(F.col("__run"))
    opened = opened.withColumn("__run", start).drop("__before")

    latest_first = lay_out(opened, [*[F.col(k) for k in keys], F.col("__run").desc()], partitions)
    versions = carry(latest_first, keys, ["__run"], "__next")
    end = F.col("__next.__run")
    return versions.select(*cols, "source_file", F.col("__run").alias("ingestion_time"),
                           F.col("__run").alias("effective_date"),
                           F.coalesce(end, ts_literal(END_OF_TIME)).alias("end_date"),
                           end.isNull().alias("is_current"))


def current_versions(history: DataFrame) -> DataFrame:
    """Every version whose ``is_current`` is true, unchanged."""
    return history.where(F.col("is_current"))


def point_in_time(history: DataFrame, as_of: datetime) -> DataFrame:
    """Versions valid at ``as_of``: effective_date <= as_of < end_date."""
    t = ts_literal(as_of)
    return history.where((F.col("effective_date") <= t) & (t < F.col("end_date")))


def history_change_counts(history: DataFrame) -> DataFrame:
    """Per change time (an effective_date, or an end_date other than the open
    end): versions opened, closed, and opened-and-still-current then."""
    opened = (history.where(F.col("effective_date").isNotNull())
              .groupBy(F.col("effective_date").alias("change_time"))
              .agg(F.count(F.lit(1)).alias("opened"),
                   F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("current_opened")))
    closed = (history.where(F.col("end_date").isNotNull()
                            & (F.col("end_date") != ts_literal(END_OF_TIME)))
              .groupBy(F.col("end_date").alias("change_time"))
              .agg(F.count(F.lit(1)).alias("closed")))
    j = opened.join(closed, "change_time", "full_outer")
    return j.select("change_time",
                    F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
                    F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
                    F.coalesce("current_opened", F.lit(0)).cast("bigint").alias("current_opened"))


def scd2_integrity_check(history: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row of health counts for a history.

    Overlaps are counted by a sweep over interval starts and ends in
    (key, time) order: a running sum of +1 at each start and -1 at each end
    gives, at every start, the versions of that key still open.  Versions
    are never paired with each other, and the sweep runs across range
    partitions, so a key with very many versions is not one task.
    """
    keys = list(keys)
    open_end = ts_literal(END_OF_TIME)
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    totals = history.agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(is_cur).alias("current_rows"),
        F.count_if((is_cur & ~F.col("end_date").eqNullSafe(open_end))
                   | ((F.col("is_current") == F.lit(False)) & F.col("end_date").eqNullSafe(open_end))
                   ).alias("bad_current"))
    per_key = history.groupBy(*keys).agg(F.count_if(is_cur).alias("__cur"))
    key_counts = per_key.agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("__cur") == 0).alias("ids_without_current"),
        F.count_if(F.col("__cur") > 1).alias("ids_with_many_current"))

    valid = history.where(F.col("effective_date").isNotNull() & F.col("end_date").isNotNull()
                          & (F.col("effective_date") < F.col("end_date")))
    events = valid.select(*keys, F.col("effective_date").alias("__t"), F.lit(1).alias("__kind"),
                          F.lit(1).alias("__delta")).unionByName(
        valid.select(*keys, F.col("end_date").alias("__t"), F.lit(0).alias("__kind"),
                     F.lit(-1).alias("__delta")))
    active = prefix_sum(events, [*keys, "__t", "__kind"], "__delta", "__active",
                        inclusive=False)
    overlaps = active.where(F.col("__kind") == 1).agg(
        F.coalesce(F.sum("__active"), F.lit(0)).cast("bigint").alias("overlapping_pairs"))

    latest = history.groupBy(*keys).agg(F.max("effective_date").alias("__latest"))
    starts = history.select(*keys, F.col("effective_date").alias("__start")).where(
        F.col("__start").isNotNull()).distinct()
    h = history.alias("h")
    not_latest = h.join(latest.alias("l"), keys, "left").where(
        F.col("l.__latest").isNull() | (F.col("h.effective_date") != F.col("l.__latest"))
        | F.col("h.effective_date").isNull())
    cond = [not_latest[k] == starts[k] for k in keys] + [
        not_latest["end_date"] == starts["__start"]]
    gaps = not_latest.join(starts, cond, "left_anti").agg(F.count(F.lit(1)).alias("gaps"))

    # Four one-row aggregates, stacked and folded into one row.
    parts = key_counts.unionByName(totals, allowMissingColumns=True).unionByName(
        overlaps, allowMissingColumns=True).unionByName(gaps, allowMissingColumns=True)
    names = ("ids", "versions", "current_rows", "ids_without_current", "ids_with_many_current",
             "overlapping_pairs", "gaps", "bad_current")
    return parts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def changed_columns(history: DataFrame, batch: DataFrame, keys: Sequence[str],
                    compare: Sequence[str] | None = None) -> DataFrame:
    """Column-level change log of a merge: one row per key and business
    column whose batch value differs from the current stored version
    (compared as text, NULL equal to ''), with both values as text.  Keys
    new to the history are not listed; their whole row is new."""
    cur = history.where(F.col("is_current"))
    cols = [c for c in (compare or business_columns(batch)) if c in cur.columns and c not in keys]
    old = cur.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                     *[F.col(c).cast("string").alias(f"__old_{c}") for c in cols])
    new = batch.select(*keys, *[F.col(c).cast("string").alias(f"__new_{c}") for c in cols])
    cond = None
    for k in keys:
        c = new[k] == old[f"__k_{k}"]
        cond = c if cond is None else cond & c
    j = new.join(old, cond, "inner")
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__old_{c}").alias("stored_value"),
                 F.col(f"__new_{c}").alias("new_value")) for c in cols])
    differs = F.filter(items, lambda x: F.coalesce(x["stored_value"], F.lit(""))
                       != F.coalesce(x["new_value"], F.lit("")))
    return j.select(*keys, F.inline(differs))
