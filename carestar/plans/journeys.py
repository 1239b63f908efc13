"""What happened to a patient in which order, and which drugs met in a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carestar.functions.dates import utc_date
from carestar.functions.text import normalize_lower
from carestar.operators.positions import number_in_group
from carestar.plans.history import latest_per_key

MICROS_PER_DAY = 24 * 3600 * 1_000_000


def _midnight(date: str):
    """The instant a date begins in UTC, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY))


def patient_timeline(silver_encounters: DataFrame, silver_medications: DataFrame) -> DataFrame:
    """Admissions, administrations and discharges of each patient as one numbered history.

    Stays and administrations count through their latest-landed row. Events at
    the same time stand in the order admit, medication, discharge, then by id.
    Administrations without patient or time are left out.
    """
    stays = latest_per_key(silver_encounters.select("encounter_id", "patient_id", "admit_date", "discharge_date",
                                                    "received_at"), "encounter_id")
    given = latest_per_key(silver_medications.select("medication_admin_id", "patient_id", "admin_time",
                                                     "received_at"), "medication_admin_id")

    def event(time, rank: int, name: str):
        return F.struct(time.alias("event_time"), F.lit(rank).alias("_rank"), F.lit(name).alias("event"))

    both = F.explode(F.array(event(_midnight("admit_date"), 0, "admit"), event(_midnight("discharge_date"), 2, "discharge")))
    events = (stays.select("patient_id", F.col("encounter_id").alias("event_id"), both.alias("_e"))
              .select("patient_id", "event_id", "_e.*")
              .unionByName(given.where(F.col("admin_time").isNotNull())
                           .select("patient_id", F.col("medication_admin_id").alias("event_id"),
                                   event(F.col("admin_time"), 1, "medication").alias("_e"))
                           .select("patient_id", "event_id", "_e.*"))
              .where(F.col("patient_id").isNotNull()))
    placed = number_in_group(events, "patient_id", ["event_time", "_rank", "event_id"], "position", "event_time",
                             "previous_time")
    hours = (F.unix_micros("event_time") - F.unix_micros("previous_time")) / F.lit(3.6e9)
    return placed.select("patient_id", "position", "event_time", "event", "event_id",
                         hours.alias("hours_since_previous"))


def drugs_given_together(silver_medications: DataFrame) -> DataFrame:
    """Pairs of drugs given at most 24 hours apart in the same stay, and how much more often than chance.

    Each drug of a stay keeps only its first and last time on every UTC day:
    two drugs on the same day always lie within 24 hours, and on neighbouring
    days exactly when the later one's first time follows the earlier one's
    last by no more. So single administrations are never paired.
    """
    latest = latest_per_key(silver_medications.select("medication_admin_id", "encounter_id", "med_name", "admin_time",
                                                      "received_at"), "medication_admin_id")
    days = (latest.select("encounter_id", normalize_lower("med_name").alias("drug"), "admin_time")
            .where("encounter_id IS NOT NULL AND drug IS NOT NULL AND admin_time IS NOT NULL")
            .groupBy("encounter_id", "drug", F.unix_date(utc_date("admin_time")).alias("day"))
            .agg(F.min(F.unix_micros("admin_time")).alias("first"), F.max(F.unix_micros("admin_time")).alias("last")))
    later = days.select("encounter_id", F.col("drug").alias("other"), F.col("day").alias("other_day"),
                        F.col("first").alias("other_first"),
                        F.explode(F.array(F.col("day"), F.col("day") - 1)).alias("day"))
    together = (days.join(later, ["encounter_id", "day"])
                .where((F.col("drug") != F.col("other"))
                       & ((F.col("day") == F.col("other_day"))
                          | (F.col("other_first") - F.col("last") <= MICROS_PER_DAY)))
                .select("encounter_id", F.least("drug", "other").alias("drug_a"),
                        F.greatest("drug", "other").alias("drug_b"))
                .distinct().groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("stays")))
    per_drug = days.select("encounter_id", "drug").distinct().groupBy("drug").agg(F.count(F.lit(1)).alias("n"))
    all_stays = days.select(F.count_distinct("encounter_id")).scalar()
    return (together
            .join(per_drug.select(F.col("drug").alias("drug_a"), F.col("n").alias("stays_a")), "drug_a")
            .join(per_drug.select(F.col("drug").alias("drug_b"), F.col("n").alias("stays_b")), "drug_b")
            .select("drug_a", "drug_b", "stays", "stays_a", "stays_b",
                    (F.col("stays").cast("double") * all_stays / (F.col("stays_a").cast("double") * F.col("stays_b")))
                    .alias("lift")))
