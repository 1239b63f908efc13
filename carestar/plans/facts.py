"""Fact builders: left lookups from events to dimension keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from carestar.functions.calendar import CALENDAR_END, CALENDAR_START, date_key
from carestar.functions.dates import lenient_date
from carestar.functions.ids import restore, shorten
from carestar.functions.text import normalize_lower, normalize_upper
from carestar.operators.lookups import lookup
from carestar.plans.dimensions import diagnosis_member


def encounter_measures(silver_encounters: DataFrame,
                       start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                       normalize_diagnosis: bool = False) -> DataFrame:
    """The encounter fact without its patient and provider keys.

    Same rows and values as fact_encounter for every other column, plus the
    natural patient_id and provider_id. Reports that only aggregate measures
    by diagnosis or date use it, so they need no dense dimension keys.
    diagnosis_code is the raw code when it is a dim_diagnosis member exactly
    as written, else NULL; with ``normalize_diagnosis`` it is the member that
    the code stands for.
    """
    code = normalize_upper("diagnosis_code") if normalize_diagnosis else diagnosis_member("diagnosis_code")
    return silver_encounters.select(
        "encounter_id", "patient_id", "provider_id",
        date_key(F.col("admit_date"), start, end).alias("admit_date_key"),
        date_key(F.col("discharge_date"), start, end).alias("discharge_date_key"),
        F.col("length_of_stay").cast("int").alias("length_of_stay_days"),
        (F.col("length_of_stay") * F.lit(24.0)).cast("double").alias("length_of_stay_hours"),
        "total_cost", code.alias("diagnosis_code"),
        F.lit(1).cast("int").alias("encounter_count"))


FACT_ENCOUNTER_COLUMNS = ["encounter_id", "patient_key", "provider_key", "admit_date_key",
                          "discharge_date_key", "length_of_stay_days", "length_of_stay_hours",
                          "total_cost", "diagnosis_code", "encounter_count"]


def fact_encounter(silver_encounters: DataFrame, dim_patient: DataFrame,
                   dim_provider: DataFrame,
                   start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   normalize_diagnosis: bool = False) -> DataFrame:
    """One row per silver encounter with patient, provider and date keys.

    Keys come from plain left equi-joins, so a miss (or a NULL provider) keeps
    the row with a NULL key. Date keys are days since the calendar start,
    which equals a lookup in dim_time without a join.
    """
    m = shorten(encounter_measures(silver_encounters, start, end, normalize_diagnosis), "encounter_id", "patient_id", "provider_id")
    providers = shorten(dim_provider, "provider_id").select(F.col("provider_id").alias("_pr_id"), "provider_key")
    found = (lookup(m, shorten(dim_patient, "patient_id"), "patient_id", "patient_id", ["patient_key"])
             .join(providers, F.col("provider_id") == F.col("_pr_id"), "left")
             .select(*FACT_ENCOUNTER_COLUMNS))
    return restore(found, "encounter_id")


def medication_measures(silver_medications: DataFrame, encounter_ids: DataFrame,
                        start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                        distinct_encounters: bool = False, repeat: bool = True) -> DataFrame:
    """The medication fact without its patient and medication keys.

    Same rows as fact_medication_admin (one per administration and matching
    encounter row), with the natural patient_id and the normalized drug and
    route that med_key stands for: ``member_med_name`` and ``member_route``
    are set exactly when the row has a med_key, i.e. when both are present.
    An encounter id joins once, with the number of its rows; ``repeat`` tells
    whether the administration then stands in as many rows or counts as many
    in admin_count.
    """
    stays = (encounter_ids.where(F.col("encounter_id").isNotNull()).groupBy(F.col("encounter_id").alias("_enc"))
             .agg((F.lit(1) if distinct_encounters else F.count("*")).cast("int").alias("_rows")))
    times = F.coalesce("_rows", F.lit(1))
    name, route = normalize_lower(F.col("med_name")), normalize_lower(F.col("route"))
    member = name.isNotNull() & route.isNotNull()
    found = lookup(silver_medications, stays, "encounter_id", "_enc", ["_enc", "_rows"]).select(
        "medication_admin_id",
        F.col("_enc").alias("encounter_id"),
        "patient_id",
        F.when(member, name).alias("member_med_name"),
        F.when(member, route).alias("member_route"),
        date_key(lenient_date(F.col("admin_timestamp")), start, end).alias("admin_date_key"),
        "dose", "route", times.alias("admin_count"))
    if not repeat or distinct_encounters:
        return found
    return found.withColumn("admin_count", F.explode(F.array_repeat(F.lit(1), F.col("admin_count"))))


FACT_MEDICATION_COLUMNS = ["medication_admin_id", "encounter_id", "patient_key", "med_key",
                           "admin_date_key", "dose", "route", "admin_count"]


def fact_medication_admin(silver_medications: DataFrame, dim_medication: DataFrame,
                          dim_patient: DataFrame, encounters: DataFrame,
                          start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                          distinct_encounters: bool = False) -> DataFrame:
    """One row per administration and matching row of encounters, which are those of the encounter fact.

    A repeated encounter id repeats the administration (unless
    ``distinct_encounters``); no match gives one row with encounter_id NULL.
    The patient comes from the administration itself. The medication key
    matches the normalized (name, route) pair; the date key is the date of
    admin_timestamp as written, ignoring any zone.
    """
    m = medication_measures(shorten(silver_medications, "medication_admin_id", "encounter_id", "patient_id"),
                            shorten(encounters, "encounter_id"), start, end, distinct_encounters)
    meds = dim_medication.select(F.col("med_name").alias("_mn"), F.col("route").alias("_mr"),
                                 F.col("medication_key").alias("med_key"))
    found = (lookup(m, shorten(dim_patient, "patient_id"), "patient_id", "patient_id", ["patient_key"])
             .join(meds, (F.col("member_med_name") == F.col("_mn")) & (F.col("member_route") == F.col("_mr")),
                   "left")
             .select(*FACT_MEDICATION_COLUMNS))
    return restore(found, "medication_admin_id", "encounter_id")
