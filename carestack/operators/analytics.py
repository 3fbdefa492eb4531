"""Reports over the raw exports: volumes, costs, clinical summaries.

Every report reads whole tables.  Aggregations are partial (map-side) before
their shuffle, so a hot organization, provider or code is pre-aggregated
instead of landing in one task.  Sequence questions per patient (episodes,
readmissions) and exact medians use running sums over range partitions
(``carestack.operators.prefix``) instead of windows partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestack.functions.numeric import decimal_number
from carestack.functions.temporal import iso_instant
from carestack.functions.text import trim_spaces
from carestack.operators.prefix import prefix_sum


def one_row_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per key (rows sharing a key are copies in the exports)."""
    return df.dropDuplicates([key])


def numeric_readings(observations: DataFrame) -> DataFrame:
    """Observation rows typed 'numeric' whose value is a decimal number,
    with ``v`` = that number."""
    return (observations.where(trim_spaces(F.col("type")) == F.lit("numeric"))
            .withColumn("v", decimal_number(F.col("value")))
            .where(F.col("v").isNotNull()))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def encounters_by_org_month(encounters: DataFrame) -> DataFrame:
    enc = one_row_per_id(encounters).withColumn("__start", iso_instant(F.col("start")))
    enc = enc.where(F.col("__start").isNotNull())
    out = enc.groupBy("organization", F.trunc(F.col("__start"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient").alias("patients"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.sum("payer_coverage").alias("payer_coverage"))
    return out.withColumn("uncovered_cost", F.col("total_claim_cost") - F.col("payer_coverage"))


def payer_coverage_summary(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    enc = one_row_per_id(encounters)
    agg = enc.groupBy("payer").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.sum("payer_coverage").alias("payer_coverage"))
    names = payers.select(F.col("id").alias("__pid"),
                                             F.col("name").alias("payer_name")).dropDuplicates(["__pid"])
    j = agg.join(names, agg["payer"] == names["__pid"], "left")
    return j.select("payer", "payer_name", F.col("encounters").cast("bigint").alias("encounters"),
                    "total_claim_cost", "payer_coverage",
                    _safe_ratio(F.col("payer_coverage"), F.col("total_claim_cost"))
                    .alias("coverage_ratio"))


def observation_stats_by_code(observations: DataFrame) -> DataFrame:
    num = numeric_readings(observations)
    return num.groupBy("code", "units").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min_value"),
        F.max("v").alias("max_value"), F.stddev_samp("v").alias("stddev"))


def latest_observation_per_patient_code(observations: DataFrame) -> DataFrame:
    obs = observations.withColumn("__date", iso_instant(trim_spaces(F.col("date"))))
    obs = obs.where(F.col("__date").isNotNull())
    # Pre-aggregate per reading time, then pick the latest time per pair.
    per_time = obs.groupBy("patient", "code", "__date").agg(
        F.min(trim_spaces(F.col("value"))).alias("__value"),
        F.count(F.lit(1)).alias("__rows"))
    return per_time.groupBy("patient", "code").agg(
        F.max("__date").alias("latest_date"),
        F.max_by("__value", "__date").alias("value"),
        F.sum("__rows").cast("bigint").alias("readings"))


def patient_activity_summary(patients: DataFrame, encounters: DataFrame,
                             observations: DataFrame, procedures: DataFrame,
                             conditions: DataFrame) -> DataFrame:
    ids = patients.select("id").where(F.col("id").isNotNull()).distinct()
    enc = one_row_per_id(encounters).withColumn("__start", iso_instant(F.col("start")))
    enc_agg = enc.groupBy(F.col("patient").alias("id")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.min("__start").alias("first_encounter"), F.max("__start").alias("last_encounter"))

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("patient").alias("id")).agg(F.count(F.lit(1)).alias(name))

    j = (ids.join(enc_agg, "id", "left")
         .join(counted(observations, "observations"), "id", "left")
         .join(counted(procedures, "procedures"), "id", "left")
         .join(counted(conditions, "conditions"), "id", "left"))
    zero = F.lit(0).cast("bigint")
    return j.select("id", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in
                            ("encounters", "observations", "procedures", "conditions")],
                    "first_encounter", "last_encounter")


def readmissions_30_day(encounters: DataFrame) -> DataFrame:
    """For each inpatient stay A (start and stop known), the inpatient
    admission B of the same patient, B other than A, with the least
    (start, id) in [A.stop, A.stop + 30 days].

    An as-of lookup by ranks: admissions and discharges are put in one
    (patient, time) order, every admission gets its rank in that order, and
    a discharge followed by r admissions looks up ranks r+1 (and r+2, when
    r+1 is its own admission) by an equi-join.  No pairs of stays are formed
    and no patient is handled by a single task.
    """
    enc = one_row_per_id(encounters).select(
        "id", "patient", iso_instant(F.col("start")).alias("s"),
        iso_instant(F.col("stop")).alias("e"),
        (F.lower(trim_spaces(F.col("encounterclass"))) == F.lit("inpatient")).alias("inpatient"))
    inpatient = enc.where(F.col("inpatient") & F.col("s").isNotNull())
    admission = F.struct(F.col("s").alias("__t"), F.lit(1).alias("__kind"))
    discharge = F.when(F.col("e").isNotNull(),
                       F.struct(F.col("e").alias("__t"), F.lit(0).alias("__kind")))
    events = inpatient.select("patient", "id", F.inline(F.filter(
        F.array(admission, discharge), lambda x: x.isNotNull())))
    ranked = prefix_sum(events, ["patient", "__t", "__kind", "id"], "__kind", "__rank")
    adm = ranked.where(F.col("__kind") == 1).select(
        "__rank", F.col("patient").alias("__bp"), F.col("id").alias("__bid"),
        F.col("__t").alias("__bs"))
    dis = ranked.where(F.col("__kind") == 0).select("patient", "id", F.col("__t").alias("e"),
                                                    "__rank")
    first = adm.select(*[F.col(c).alias(f"{c}1") for c in adm.columns])
    second = adm.select(*[F.col(c).alias(f"{c}2") for c in adm.columns])
    j = (dis.join(first, F.col("__rank1") == F.col("__rank") + 1, "left")
         .join(second, F.col("__rank2") == F.col("__rank") + 2, "left"))
    use_first = (F.col("__bp1") == F.col("patient")) & (F.col("__bid1") != F.col("id"))
    use_second = ((F.col("__bid1") == F.col("id")) & (F.col("__bp2") == F.col("patient")))
    b_id = F.when(use_first, F.col("__bid1")).when(use_second, F.col("__bid2"))
    b_start = F.when(use_first, F.col("__bs1")).when(use_second, F.col("__bs2"))
    j = j.select("patient", "id", "e", b_id.alias("__b"), b_start.alias("__bs"))
    within = F.col("__b").isNotNull() & (F.col("__bs") <= F.col("e") + F.expr("INTERVAL 30 DAYS"))
    hours = F.floor((F.unix_seconds(F.col("__bs")) - F.unix_seconds(F.col("e"))) / 3600)
    return j.select(F.col("id").alias("encounter_id"), "patient",
                    F.when(within, F.col("__b")).alias("readmission_id"),
                    F.when(within, hours).cast("bigint").alias("hours_to_readmission"))


def condition_prevalence_by_county(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    people = patients.select("id", trim_spaces(F.col("county")).alias("county")).where(
        F.col("id").isNotNull()).dropDuplicates(["id"])
    in_county = people.groupBy("county").agg(F.count(F.lit(1)).alias("patients_in_county"))
    pairs = conditions.select(F.col("patient").alias("id"), "code").distinct()
    pairs = pairs.join(people, "id", "inner")
    with_code = pairs.groupBy("county", "code").agg(F.count(F.lit(1)).alias("patients_with"))
    j = with_code.join(in_county.withColumnRenamed("county", "__county"),
                       with_code["county"].eqNullSafe(F.col("__county")), "inner")
    return j.select("county", "code", F.col("patients_with").cast("bigint").alias("patients_with"),
                    F.col("patients_in_county").cast("bigint").alias("patients_in_county"),
                    (F.col("patients_with") / F.col("patients_in_county")).alias("prevalence"))


def top_codes_per_category(observations: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most frequent codes per category (a top-k report)."""
    counts = observations.groupBy("category", "code").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("category").orderBy(F.col("rows").desc(), F.col("code").asc())
    total = F.sum("rows").over(Window.partitionBy("category"))
    ranked = counts.select("category", "code", "rows",
                           F.row_number().over(w).alias("rank"), total.alias("__total"))
    return ranked.where(F.col("rank") <= top).select(
        "category", "code", F.col("rank").cast("int").alias("rank"),
        F.col("rows").cast("bigint").alias("rows"), (F.col("rows") / F.col("__total")).alias("share"))


def _join_with_null(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` in which NULL matches NULL."""
    named = other.withColumnRenamed(key, "__other")
    return df.join(named, F.col(key).eqNullSafe(F.col("__other"))).drop("__other")


def exact_median_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count).

    Rows collapse to (key, value, count) first; a running count over the
    (key, value) order then locates the middle positions of every key, so a
    key with many values spans many tasks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("__c"))
    cum = prefix_sum(counts, [key, value], "__c", "__cum")
    per_key = cum.groupBy(key).agg(F.min(F.col("__cum") - F.col("__c")).alias("__base"),
                                   F.sum("__c").alias("__n"))
    located = _join_with_null(cum, per_key, key).withColumn("__pos", F.col("__cum") - F.col("__base"))
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    return located.groupBy(key).agg(
        ((F.min(F.when(F.col("__pos") >= lo, F.col(value)))
          + F.min(F.when(F.col("__pos") >= hi, F.col(value)))) / 2).alias(name))


def observation_value_outliers(observations: DataFrame, threshold: float = 5.0) -> DataFrame:
    num = numeric_readings(observations)
    med = exact_median_by(num, "code", "v", "median")
    dev = _join_with_null(num, med, "code").withColumn("__d", F.abs(F.col("v") - F.col("median")))
    mad = exact_median_by(dev, "code", "__d", "mad")
    scored = _join_with_null(dev, mad, "code").where(
        (F.col("mad") > 0) & (F.col("__d") > threshold * F.col("mad")))
    return scored.select("patient", "encounter", "date", "code", F.col("v").alias("value"),
                         "median", "mad", (F.col("__d") / F.col("mad")).alias("score"))


def encounter_cost_by_class_year(encounters: DataFrame) -> DataFrame:
    enc = one_row_per_id(encounters).withColumn("__start", iso_instant(F.col("start")))
    enc = enc.where(F.col("__start").isNotNull())
    return enc.groupBy(F.lower(trim_spaces(F.col("encounterclass"))).alias("encounterclass"),
                       F.year("__start").alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.avg("base_encounter_cost").alias("mean_base_cost"),
        F.avg("total_claim_cost").alias("mean_total_claim_cost"),
        F.max("total_claim_cost").alias("max_total_claim_cost"),
        F.avg("payer_coverage").alias("mean_payer_coverage"))


def encounter_episodes(encounters: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Care episodes: per patient in (start, id) order, an encounter opens a
    new episode when it starts more than ``gap_hours`` after the greatest
    stop (a missing stop counts as the start) of the episode so far.

    Each encounter covers [start, stop + gap]; an encounter opens an episode
    exactly when no earlier encounter's cover is still open at its start.
    Open covers are counted by a running sum of +1/-1 events in
    (patient, time) order, and episodes are numbered by a running count of
    openings; both run across range partitions, so a patient with very many
    encounters is split over many tasks.
    """
    enc = one_row_per_id(encounters).select(
        "id", "patient", iso_instant(F.col("start")).alias("s"),
        iso_instant(F.col("stop")).alias("e"))
    enc = enc.where(F.col("s").isNotNull()).withColumn("e", F.coalesce("e", "s"))
    cover_end = F.col("e") + F.make_dt_interval(F.lit(0), F.lit(gap_hours))
    covers = F.col("__x") >= F.col("s")
    enc = enc.withColumn("__x", cover_end)
    opening = F.struct(F.col("s").alias("__t"), F.lit(0).alias("__kind"),
                       F.when(covers, 1).otherwise(0).alias("__delta"))
    closing = F.when(covers, F.struct(F.col("__x").alias("__t"), F.lit(1).alias("__kind"),
                                      F.lit(-1).alias("__delta")))
    events = enc.select("patient", "id", "s", "e", F.inline(F.filter(
        F.array(opening, closing), lambda x: x.isNotNull())))
    swept = prefix_sum(events, ["patient", "__t", "__kind", "id"], "__delta", "__open",
                       inclusive=False)
    starts = swept.where(F.col("__kind") == 0).select(
        "patient", "id", "s", "e", F.when(F.col("__open") == 0, 1).otherwise(0).alias("__new"))
    counted = prefix_sum(starts, ["patient", "s", "id"], "__new", "__episode")
    episodes = counted.groupBy("patient", "__episode").agg(
        F.min("s").alias("first_start"), F.max("e").alias("last_stop"),
        F.count(F.lit(1)).alias("encounters"))
    first = episodes.groupBy("patient").agg(F.min("__episode").alias("__first"))
    j = episodes.join(first, "patient")
    return j.select("patient", (F.col("__episode") - F.col("__first") + 1).cast("int")
                    .alias("episode_no"), "first_start", "last_stop",
                    F.col("encounters").cast("bigint").alias("encounters"))


def provider_encounter_reconciliation(providers: DataFrame, encounters: DataFrame) -> DataFrame:
    counted = (encounters.where(F.col("provider").isNotNull()).select("provider", "id").distinct()
               .groupBy("provider").agg(F.count(F.lit(1)).alias("__n")))
    j = providers.join(counted, providers["id"] == counted["provider"], "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return j.select(F.col("id").alias("provider_id"),
                    F.col("encounters").alias("declared_encounters"), n.alias("counted_encounters"),
                    (F.col("encounters").cast("bigint") - n).alias("difference"))


def encounter_patient_mismatch(children: dict[str, DataFrame], encounters: DataFrame) -> DataFrame:
    """Child rows whose patient differs from their encounter's patient.

    Child rows are first collapsed to (table, patient, encounter, rows), so
    an encounter with very many child rows is one row in the join; each
    mismatch is then expanded back to one output row per child row.
    """
    enc = one_row_per_id(encounters).select(F.col("id").alias("__eid"),
                                            F.col("patient").alias("encounter_patient"))
    rows = None
    for name, df in children.items():
        part = df.select(F.lit(name).alias("child_table"), "patient", "encounter")
        rows = part if rows is None else rows.unionByName(part)
    counted = (rows.where(F.col("encounter").isNotNull())
               .groupBy("child_table", "patient", "encounter")
               .agg(F.count(F.lit(1)).alias("__rows")))
    j = counted.join(enc, F.col("encounter") == F.col("__eid"))
    mismatched = j.where(~F.col("patient").eqNullSafe(F.col("encounter_patient")))
    return mismatched.select("child_table", "patient", "encounter", "encounter_patient",
                             F.explode(F.array_repeat(F.lit(1), F.col("__rows").cast("int")))
                             .alias("__copy")).drop("__copy")


def length_of_stay_by_class(encounters: DataFrame) -> DataFrame:
    """Per encounter class (trimmed, lower-case): encounters with a known
    start and a stop not before it, and their mean, exact median and
    longest stay in hours."""
    enc = one_row_per_id(encounters).select(
        F.lower(trim_spaces(F.col("encounterclass"))).alias("encounterclass"),
        iso_instant(F.col("start")).alias("s"), iso_instant(F.col("stop")).alias("e"))
    stays = enc.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") >= F.col("s")))
    stays = stays.withColumn(
        "hours", (F.unix_seconds(F.col("e")) - F.unix_seconds(F.col("s"))) / 3600.0)
    agg = stays.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("encounters"), F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"))
    med = exact_median_by(stays, "encounterclass", "hours", "median_hours")
    j = agg.join(med, agg["encounterclass"].eqNullSafe(med["encounterclass"])).drop(
        med["encounterclass"])
    return j.select("encounterclass", F.col("encounters").cast("bigint").alias("encounters"),
                    "mean_hours", "median_hours", "max_hours")


def daily_inpatient_census(encounters: DataFrame) -> DataFrame:
    """Inpatients in house at each UTC midnight, per organization.

    A stay counts on every day whose first moment lies in [start, stop);
    stays without a known start or stop are left out.
    """
    stays = one_row_per_id(encounters).where(
        F.lower(trim_spaces(F.col("encounterclass"))) == F.lit("inpatient"))
    moment = F.expr("INTERVAL 1 MICROSECOND")
    stays = stays.select("organization", "patient", (
        F.date_add(F.to_date(iso_instant(trim_spaces(F.col("start"))) - moment), 1)).alias("__first"),
        F.to_date(iso_instant(trim_spaces(F.col("stop"))) - moment).alias("__last"))
    days = stays.where(F.col("__first") <= F.col("__last")).select(
        "organization", "patient", F.explode(F.sequence("__first", "__last")).alias("census_date"))
    return days.groupBy("organization", "census_date").agg(
        F.count_distinct("patient").alias("inpatients"), F.count(F.lit(1)).alias("stays"))


def observation_panels_per_encounter(observations: DataFrame) -> DataFrame:
    """One row per encounter and category with its latest numeric readings.

    ``readings`` has one entry per code and unit, sorted: the value of the
    latest date (no date is the earliest; of equal dates the greatest value).
    """
    read = numeric_readings(observations).where(F.col("encounter").isNotNull())
    date = iso_instant(trim_spaces(F.col("date")))
    latest = read.groupBy("encounter", F.col("category").alias("panel"), "code", "units").agg(
        F.max(F.struct(date.alias("date"), F.col("v").alias("value"))).alias("__last"))
    entry = F.struct("code", "units", F.col("__last.value").alias("value"))
    return latest.groupBy("encounter", "panel").agg(
        F.max("__last.date").alias("last_reading"),
        F.sort_array(F.collect_list(entry)).alias("readings"))
