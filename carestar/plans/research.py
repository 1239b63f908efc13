"""Comparisons between alike stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carestar.functions.text import normalize_lower, normalize_upper
from carestar.operators.lookups import lookup


def latest_rows(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The latest-landed row of each key; a grouped maximum, so that a frequent key is reduced before the shuffle."""
    return (rows.groupBy(key).agg(F.max_by(F.struct(*columns), "received_at").alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns]))


def drug_stay_comparison(silver_encounters: DataFrame, patient_members: DataFrame, silver_medications: DataFrame) -> DataFrame:
    """Mean stay length with each drug, and without it among alike stays.

    Stays are alike when diagnosis code, gender and age decade at admission are
    equal, missing values included. Only stays with an alike one without the
    drug are compared; each weighs its alike stays' mean once. Both means are
    NULL for a drug without compared stays.

    No two stays are paired: what alike stays without a drug add up to is the
    sum over all alike stays less that of those with the drug.
    """
    stays = latest_rows(silver_encounters, "encounter_id", ["patient_id", "diagnosis_code", "admit_date", "length_of_stay"])
    alike = F.struct(normalize_upper("diagnosis_code").alias("code"), F.col("gender"),
                     F.floor((F.year("admit_date") - F.year("dob")) / 10).alias("decade"))
    stays = (lookup(stays, patient_members, "patient_id", "patient_id", ["gender", "dob"])
             .select("encounter_id", F.to_json(alike).alias("alike"), F.col("length_of_stay").cast("long").alias("days")))
    given = (latest_rows(silver_medications, "medication_admin_id", ["encounter_id", "med_name"])
             .select("encounter_id", normalize_lower("med_name").alias("drug")).where("drug IS NOT NULL").distinct())
    every = stays.groupBy("alike").agg(F.count(F.lit(1)).alias("all_stays"), F.sum("days").alias("all_days"))
    having = (given.join(stays, "encounter_id").groupBy("drug", "alike")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days")))
    others = F.col("all_stays") - F.col("n")
    compared = others > 0
    return (having.join(every, "alike").groupBy("drug").agg(
        F.sum("n").alias("stays"),
        F.coalesce(F.sum(F.when(compared, F.col("n"))), F.lit(0)).alias("compared_stays"),
        F.sum(F.when(compared, F.col("days"))).alias("_with"),
        F.sum(F.when(compared, F.col("n") * (F.col("all_days") - F.col("days")) / others)).alias("_without"))
        .select("drug", "stays", "compared_stays",
                F.when(F.col("compared_stays") > 0, F.col("_with") / F.col("compared_stays")).alias("days_with"),
                F.when(F.col("compared_stays") > 0, F.col("_without") / F.col("compared_stays")).alias("days_without")))
