"""Dimension builders: distinct members plus a dense surrogate key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carestar.functions.calendar import (CALENDAR_END, CALENDAR_START, is_weekend,
                                         month_name, weekday_name)
from carestar.functions.dates import as_timestamp_literal, utc_date
from carestar.functions.text import normalize_lower, normalize_upper
from carestar.operators.keys import dense_key

# Diagnosis category by the first letter of the normalized code; any other
# letter (or an empty code) is General.
DIAGNOSIS_CATEGORIES = [("I", "Cardiology"), ("E", "Endocrinology"), ("J", "Respiratory")]
DEFAULT_CATEGORY = "General"


def diagnosis_category(code):
    expr = None
    for prefix, name in DIAGNOSIS_CATEGORIES:
        cond = F.substring(code, 1, 1) == prefix
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(DEFAULT_CATEGORY)


def diagnosis_member(code) -> Column:
    """The code as written if dim_diagnosis has it, else NULL.

    Members are the normalized codes of the same encounters, and normalizing
    twice changes nothing, so a code is a member exactly when it equals its
    own normalized form. No lookup is needed.
    """
    return F.when(F.col(code) == normalize_upper(code), F.col(code))


def survivor_per_key(df: DataFrame, key: str, order: list[str],
                     keep: list[str]) -> DataFrame:
    """One row per ``key``: the first by ``order``, each ascending, NULLs last.

    A min over a struct, so the work is a partial (map-side) aggregation and
    a hot key never gathers its rows in one task.
    """
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    extra = [c for c in keep if c not in order]
    best = F.min(F.struct(*parts, *[F.col(c) for c in extra])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def patient_members(silver_patients: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """dim_patient without its key: one row per patient_id with gender, dob,
    zip and age.

    The surviving row of an id is the first by dob, gender, zip (NULLs last);
    age is year(as_of) - year(dob), ignoring the birthday.
    """
    members = survivor_per_key(silver_patients, "patient_id",
                               ["dob", "gender", "zip"], ["gender", "dob", "zip"])
    as_of_year = F.year(utc_date(as_timestamp_literal(run_ts)))
    return members.withColumn("age", (as_of_year - F.year("dob")).cast("int"))


def dim_patient(silver_patients: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """One member per patient_id with gender, dob, zip, age and patient_key."""
    keyed = dense_key(patient_members(silver_patients, run_ts), ["patient_id"], "patient_key")
    return keyed.select("patient_id", "gender", "dob", "zip", "age", "patient_key")


def dim_provider(silver_encounters: DataFrame) -> DataFrame:
    """Distinct provider_id of kept encounters (NULL is one member), NULL first."""
    members = silver_encounters.select("provider_id").distinct()
    return dense_key(members, ["provider_id"], "provider_key").select(
        "provider_id", "provider_key")


def diagnosis_members(silver_encounters: DataFrame) -> DataFrame:
    """Distinct upper-cased, trimmed non-NULL codes with their category: the
    members of dim_diagnosis without their key."""
    return (silver_encounters.where(F.col("diagnosis_code").isNotNull())
            .select(normalize_upper("diagnosis_code").alias("diagnosis_code"))
            .distinct()
            .withColumn("diagnosis_category", diagnosis_category(F.col("diagnosis_code"))))


def dim_diagnosis(silver_encounters: DataFrame) -> DataFrame:
    """Distinct upper-cased, trimmed non-NULL codes with their category."""
    members = diagnosis_members(silver_encounters)
    return dense_key(members, ["diagnosis_code"], "diagnosis_key").select(
        "diagnosis_code", "diagnosis_category", "diagnosis_key")


def medication_member(med_name="med_name", route="route"):
    """The normalized (med_name, route) pair that identifies a medication."""
    return [normalize_lower(med_name).alias("med_name"), normalize_lower(route).alias("route")]


def dim_medication(silver_medications: DataFrame) -> DataFrame:
    """Distinct normalized (med_name, route) pairs, NULL equal to NULL."""
    members = silver_medications.select(*medication_member()).distinct()
    return dense_key(members, ["med_name", "route"], "medication_key").select(
        "medication_key", "med_name", "route")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date,
               name: str = "date") -> DataFrame:
    """One row per date from start to end, both included."""
    days = (end - start).days + 1
    parts = max(1, min(days // 4096 + 1, 64))
    return spark.range(0, max(days, 0), numPartitions=parts).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def dim_time(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar: one row per day with key, parts, names and weekend flag.

    date_key = days since ``start``, so it is dense and ordered by date.
    """
    d = F.col("date")
    return date_spine(spark, start, end).select(
        d,
        F.datediff(d, F.lit(start)).cast("long").alias("date_key"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), F.quarter(d).alias("quarter"),
        F.year(d).alias("year"), weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"))
