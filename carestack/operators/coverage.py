"""Type-2 history of payer coverage, from export rows that may overlap.

A coverage period ends where the next one of the patient starts, and periods
that touch and say the same are one version.  Both need the neighbour of a
row in time; periods are laid out newest first, so that neighbour is always
the row before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.functions.temporal import END_OF_TIME, iso_instant, ts_literal
from carestack.functions.text import NULL_TOKEN, trim_spaces
from carestack.operators.carry import carry
from carestack.operators.prefix import lay_out

COVERAGE_VALUES = ("memberid", "payer", "secondary_payer", "plan_ownership", "owner_name")


def coverage_history(periods: DataFrame, key: str = "patient", start: str = "start_date",
                     end: str = "source_end_date", values: Sequence[str] = COVERAGE_VALUES,
                     partitions: int | None = None) -> DataFrame:
    """Versions ``(key, values, effective_date, end_date, is_current)``.

    A period runs from ``start`` to the earlier of ``end`` and the next start
    of the same key, and is open when it has neither.  Periods without a start
    or with an end that is not after it are left out, as are those that the
    next one covers wholly.  Gaps stay gaps, and repeated rows and the order of
    rows change nothing.  Of periods that start together, the one last in the
    order of end (none last) and values counts.
    """
    values = list(values)
    sound = periods.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    rows = sound.select(key, *values, F.col(start).alias("__start"), F.col(end).alias("__end")).distinct()
    newest_first = [F.col(key), F.col("__start").desc(), F.col("__end").desc_nulls_first(),
                    *[F.col(c).desc() for c in values]]
    rows = carry(lay_out(rows, newest_first, partitions), [key], ["__start"], "__next")
    rows = rows.withColumn("__end", F.least("__end", "__next.__start")).where(
        F.col("__end").isNull() | (F.col("__end") > F.col("__start"))).drop("__next")

    rows = carry(rows, [key], ["__start", *values], "__later")
    joins = F.col("__later").isNotNull() & F.col("__end").eqNullSafe(F.col("__later.__start"))
    for c in values:
        joins = joins & F.col(c).eqNullSafe(F.col(f"__later.{c}"))
    # The last period of a version names the version's end for those before it.
    rows = carry(rows.withColumn("__last", ~joins).drop("__later"), [key], ["__end"], "__version",
                 where=F.col("__last"), inclusive=True)
    versions = rows.groupBy(key, *values, F.col("__version.__end").alias("__until")).agg(
        F.min("__start").alias("effective_date"))
    return versions.select(key, *values, "effective_date",
                           F.coalesce("__until", ts_literal(END_OF_TIME)).alias("end_date"),
                           F.col("__until").isNull().alias("is_current"))


def encounter_coverage_check(encounters: DataFrame, coverage: DataFrame, partitions: int | None = None) -> DataFrame:
    """Compare each encounter's billed payer with the coverage at its start.

    ``encounters`` is a raw export and ``coverage`` comes from
    ``coverage_history``.  One row per encounter id, with ``status``:
    ``undated`` without a start, ``uncovered`` without a coverage then,
    ``unbilled`` without a payer, ``primary`` or ``secondary`` by the payer of
    the coverage that was billed, and ``mismatch`` for any other.
    """
    billed = encounters.select("id", "patient", "payer", "payer_coverage", "start").dropDuplicates(["id"]).select(
        trim_spaces(F.col("patient")).alias("__patient"), iso_instant(F.col("start")).alias("__at"), F.lit(1).alias("__kind"),
        F.col("id").alias("encounter_id"), "patient", "payer", "payer_coverage")
    covered = coverage.where(F.col("patient") != NULL_TOKEN).select(
        F.col("patient").alias("__patient"), F.col("effective_date").alias("__at"), F.lit(0).alias("__kind"),
        F.struct("end_date", "memberid", "payer", "secondary_payer").alias("__coverage"))
    # In time order, the last coverage that began by the start of an encounter is the one that may hold.
    timeline = lay_out(billed.unionByName(covered, allowMissingColumns=True),
                       ["__patient", "__at", "__kind", "encounter_id"], partitions)
    seen = carry(timeline, ["__patient"], ["__coverage"], "__last", where=F.col("__kind") == 0).where("__kind = 1")
    seen = seen.withColumn("__valid", F.when(F.col("__at") < F.col("__last.__coverage.end_date"), F.col("__last.__coverage")))

    payer = trim_spaces(F.col("payer"))
    is_payer = lambda c: (payer == F.col(f"__valid.{c}")) & (payer != NULL_TOKEN)
    status = (F.when(F.col("__at").isNull(), "undated").when(F.col("__valid").isNull(), "uncovered")
              .when(payer.isNull(), "unbilled").when(is_payer("payer"), "primary")
              .when(is_payer("secondary_payer"), "secondary").otherwise("mismatch"))
    return seen.select("encounter_id", "patient", "payer", "payer_coverage", F.col("__valid.payer").alias("covering_payer"),
                       F.col("__valid.memberid").alias("memberid"), status.alias("status"))
