"""Stay-level analyses: readmissions, census, episodes, medication timing.

One patient (the placeholder for unidentified patients) can hold a large
share of all stays. Windows per patient therefore never run over raw stays:
stays are first collapsed to one row per (patient, date), which bounds a
patient's rows by the number of calendar days, and results are joined back
to the stays on (patient, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from carestar.functions.dates import lenient_date, utc_date
from carestar.operators.lookups import lookup
from carestar.plans.dimensions import DEFAULT_CATEGORY, DIAGNOSIS_CATEGORIES, diagnosis_category, diagnosis_member
from carestar.plans.silver import typed_encounters, valid_stay

STAY_COLUMNS = ["encounter_id", "patient_id", "admit_date", "discharge_date"]


def stays(silver_encounters: DataFrame) -> DataFrame:
    """Distinct (encounter_id, patient_id, admit_date, discharge_date)."""
    return silver_encounters.select(*STAY_COLUMNS).distinct()


def readmissions_30d(silver_encounters: DataFrame, days: int = 30) -> DataFrame:
    """Flag each stay followed by another stay of the same patient (a different
    encounter id) admitted from its discharge date to ``days`` days later.

    For every (patient, admission date) the admitted encounter ids are
    summarized as: several ids, or exactly one id. The earliest admission on
    or after a discharge date then comes from an as-of lookup over those
    per-day rows; when that day's only admission is the stay's own encounter
    id, the next day with any other id is taken instead.
    """
    s = stays(silver_encounters)
    per_day = (s.groupBy("patient_id", "admit_date")
               .agg(F.countDistinct("encounter_id").alias("_n"), F.min("encounter_id").alias("_id1"))
               .select("patient_id", F.col("admit_date").alias("_d"),
                       F.when(F.col("_n") == 1, F.col("_id1")).alias("_only")))
    # Runs of consecutive admission days whose only id is the same.
    by_day = Window.partitionBy("patient_id").orderBy("_d")
    prev_only = F.lag("_only").over(by_day)
    starts = (F.col("_only").isNull() | prev_only.isNull() | (F.col("_only") != prev_only)
              | (F.row_number().over(by_day) == 1))
    runs = per_day.withColumn("_run", F.sum(starts.cast("int")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run_first = runs.groupBy("patient_id", "_run").agg(F.min("_d").alias("_next_other"))
    runs = runs.join(run_first.withColumn("_run", F.col("_run") - 1), ["patient_id", "_run"], "left")

    # As-of lookup: for each (patient, discharge date), the first admission
    # day on or after it.
    asks = s.select("patient_id", F.col("discharge_date").alias("_d")).distinct()
    events = (asks.select("patient_id", "_d", F.lit(0).alias("_kind"),
                          F.lit(None).cast("struct<d:date,only:string,next_other:date>").alias("_a"))
              .unionByName(runs.select("patient_id", "_d", F.lit(1).alias("_kind"),
                                       F.struct(F.col("_d").alias("d"), F.col("_only").alias("only"),
                                                F.col("_next_other").alias("next_other")).alias("_a"))))
    ahead = Window.partitionBy("patient_id").orderBy("_d", "_kind").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    found = (events.withColumn("_first", F.first("_a", ignorenulls=True).over(ahead))
             .where(F.col("_kind") == 0)
             .select("patient_id", F.col("_d").alias("discharge_date"), "_first"))
    first = F.col("_first")
    candidate = F.when(first["only"].isNull() | (first["only"] != F.col("encounter_id")),
                       first["d"]).otherwise(first["next_other"])
    limit = F.date_add("discharge_date", days)
    nxt = F.when(candidate <= limit, candidate)
    return (s.join(found, ["patient_id", "discharge_date"], "left")
            .withColumn("next_admit_date", nxt)
            .select(*STAY_COLUMNS,
                    F.col("next_admit_date").isNotNull().alias("readmitted"),
                    "next_admit_date",
                    F.datediff("next_admit_date", "discharge_date").cast("int").alias("days_to_readmit")))


def daily_census(silver_encounters: DataFrame) -> DataFrame:
    """Stays in house and admissions for every date of the covered period.

    A stay is in house on admit_date <= d < discharge_date. Each stay adds +1
    on its admission date and -1 on its discharge date; the daily sums (one
    row per date) are accumulated over the calendar of the period.
    """
    s = silver_encounters.select("encounter_id", "admit_date", "discharge_date").distinct()
    moves = (s.select(F.col("admit_date").alias("date"), F.lit(1).alias("_delta"),
                      F.lit(1).alias("_admit"))
             .unionByName(s.select(F.col("discharge_date").alias("date"), F.lit(-1).alias("_delta"),
                                   F.lit(0).alias("_admit")))
             .groupBy("date").agg(F.sum("_delta").alias("_delta"), F.sum("_admit").alias("_admits")))
    bounds = silver_encounters.agg(F.min("admit_date").alias("_lo"), F.max("discharge_date").alias("_hi"))
    spine = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("date"))
    # One row per calendar day of the period: bounded by its length in days.
    upto = Window.partitionBy(F.lit(0)).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (spine.join(moves, "date", "left")
            .select("date",
                    F.coalesce(F.sum("_delta").over(upto), F.lit(0)).cast("long").alias("census"),
                    F.coalesce("_admits", F.lit(0)).cast("long").alias("admissions")))


def episodes_of_care(silver_encounters: DataFrame, gap_days: int = 1) -> DataFrame:
    """Merge each patient's overlapping or back-to-back stays into episodes.

    A stay joins the current episode when it is admitted at most
    ``gap_days`` after the greatest discharge so far in the episode.
    """
    s = stays(silver_encounters)
    per_day = s.groupBy("patient_id", "admit_date").agg(F.max("discharge_date").alias("_out"))
    by_day = Window.partitionBy("patient_id").orderBy("admit_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_out = F.max("_out").over(before)
    new_episode = prev_out.isNull() | (F.col("admit_date") > F.date_add(prev_out, gap_days))
    marked = per_day.withColumn("_new", new_episode.cast("int"))
    marked = marked.withColumn("_ep", F.sum("_new").over(upto))
    starts = marked.withColumn(
        "episode_start", F.min("admit_date").over(Window.partitionBy("patient_id", "_ep")))
    return (s.join(starts.select("patient_id", "admit_date", "episode_start"),
                   ["patient_id", "admit_date"], "inner")
            .groupBy("patient_id", "episode_start")
            .agg(F.max("discharge_date").alias("episode_end"),
                 F.count(F.lit(1)).alias("stays"),
                 F.countDistinct("encounter_id").alias("encounters")))


def first_administration_delay(silver_encounters: DataFrame,
                               silver_medications: DataFrame) -> DataFrame:
    """Hours from admission midnight (UTC) to the first administration."""
    admitted = silver_encounters.groupBy("encounter_id").agg(
        F.min("admit_date").alias("_admit"))
    given = (silver_medications.where(F.col("admin_time").isNotNull()
                                      & F.col("encounter_id").isNotNull())
             .groupBy("encounter_id").agg(F.min("admin_time").alias("first_given")))
    admitted_at = F.timestamp_seconds(F.unix_date("_admit").cast("long") * 86400)
    return (admitted.join(given, "encounter_id", "inner")
            .select("encounter_id", admitted_at.alias("admitted_at"), "first_given")
            .withColumn("delay_hours",
                        (F.unix_micros("first_given") - F.unix_micros("admitted_at")) / F.lit(3.6e9)))


def encounter_spans(encounters: DataFrame) -> DataFrame:
    """Per encounter id: earliest admission and latest discharge of kept rows."""
    return (typed_encounters(encounters).where(valid_stay()).groupBy("encounter_id")
            .agg(F.min("admit_date").alias("admit_date"),
                 F.max("discharge_date").alias("discharge_date")))


def medication_outside_stay(medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """Administrations dated before admission or after discharge of their stay."""
    given = medications.select("medication_admin_id", "encounter_id",
                               lenient_date("admin_timestamp").alias("admin_date")).where(
        F.col("admin_date").isNotNull())
    d, a, o = F.col("admin_date"), F.col("admit_date"), F.col("discharge_date")
    return (given.join(encounter_spans(encounters), "encounter_id", "inner")
            .where((d < a) | (d > o))
            .select("medication_admin_id", "encounter_id", "admin_date", "admit_date",
                    "discharge_date",
                    F.when(d > o, F.datediff(d, o)).otherwise(F.datediff(d, a))
                    .cast("int").alias("days_outside")))


def orphan_medications(medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """Administrations that cannot be tied to a kept encounter, with the reason."""
    ids = (typed_encounters(encounters).groupBy("encounter_id")
           .agg(F.max(valid_stay().cast("int")).alias("_kept"))
           .withColumnRenamed("encounter_id", "_enc"))
    m = medications.select("medication_admin_id", "encounter_id", "patient_id", "received_at")
    reason = (F.when(F.col("encounter_id").isNull(), "no_encounter_id")
              .when(F.col("_kept").isNull(), "unknown_encounter")
              .when(F.col("_kept") == 0, "encounter_rejected"))
    return (lookup(m, ids, "encounter_id", "_enc", ["_kept"])
            .select("medication_admin_id", "encounter_id", "patient_id", "received_at",
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def late_arriving_encounters(encounters: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Encounter rows landing more than ``max_lag_days`` after the stay ended."""
    ref = F.coalesce(lenient_date("discharge_date"), lenient_date("admit_date"))
    return (encounters.select("encounter_id", ref.alias("reference_date"), "received_at")
            .where(F.col("reference_date").isNotNull())
            .withColumn("lag_days", F.datediff(utc_date("received_at"), "reference_date").cast("int"))
            .where(F.col("lag_days") > max_lag_days))


def census_by_category(silver_encounters: DataFrame) -> DataFrame:
    """Stays in house per diagnosis category for every date of the period.

    Categories come from the diagnosis dimension as for the encounter fact
    (NULL for a code that is not a member). A stay is a distinct
    (encounter_id, admit_date, discharge_date, category) and is in house on
    admit_date <= d < discharge_date. Every category of the classification
    and NULL get a row for every date, 0 allowed. Daily +1/-1 moves per category are
    accumulated over the calendar of the period, so each window holds one
    category's days, not its stays.
    """
    code = diagnosis_member("diagnosis_code")
    category = F.when(code.isNotNull(), diagnosis_category(code)).alias("diagnosis_category")
    s = silver_encounters.select("encounter_id", "admit_date", "discharge_date", category).distinct()
    moves = (s.select("diagnosis_category", F.col("admit_date").alias("date"), F.lit(1).alias("_d"))
             .unionByName(s.select("diagnosis_category", F.col("discharge_date").alias("date"),
                                   F.lit(-1).alias("_d")))
             .groupBy("diagnosis_category", "date").agg(F.sum("_d").alias("_d")))
    bounds = silver_encounters.agg(F.min("admit_date").alias("_lo"), F.max("discharge_date").alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("date"))
    # Every category of the classification plus NULL (codes that are not
    # members), on every day of the period.
    names = [name for _, name in DIAGNOSIS_CATEGORIES] + [DEFAULT_CATEGORY]
    every = F.array(*[F.lit(n) for n in names], F.lit(None).cast("string"))
    spine = days.select(F.explode(every).alias("diagnosis_category"), "date")
    upto = Window.partitionBy("diagnosis_category").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = spine.join(moves, [spine["diagnosis_category"].eqNullSafe(moves["diagnosis_category"]),
                                spine["date"] == moves["date"]], "left")
    return (joined.select(spine["diagnosis_category"], spine["date"], moves["_d"])
            .select("diagnosis_category", "date",
                    F.coalesce(F.sum("_d").over(upto), F.lit(0)).cast("long").alias("census")))
