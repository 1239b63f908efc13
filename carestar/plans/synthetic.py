"""Reproducible synthetic feeds generated from existing tables.

Random draws come from a 64-bit hash of (seed, field, row identity), not
from ``rand``, so the same input and seed give the same rows whatever the
partitioning or the number of executors. Rows fan out with
``explode(sequence(...))``, which stays within each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from carestar.functions.dates import lenient_date

# (first name, last name) pairs drawn for synthetic patients.
SYNTHETIC_NAMES = [("John", "Doe"), ("Jane", "Smith"), ("Alice", "Wong"), ("Bob", "Patel"),
                   ("Carlos", "Garcia"), ("Fatima", "Khan")]

# Genders drawn for synthetic patients.
SYNTHETIC_GENDERS = ["M", "F", "Other"]

# Synthetic patients are born this many days before the generation date.
AGE_DAYS_MIN, AGE_DAYS_MAX = 18 * 365, 90 * 365

# Diagnosis codes drawn for synthetic stays.
SYNTHETIC_DIAGNOSIS_CODES = ["I10", "E11.9", "J18.9", "K21.9", "N39.0"]

# (drug, dose) pairs drawn for synthetic administrations.
SYNTHETIC_MEDICATIONS = [
    ("Amlodipine", "5 mg"), ("Amoxicillin", "500 mg"), ("Atorvastatin", "10 mg"),
    ("Ibuprofen", "400 mg"), ("Insulin", "10 units"), ("Lisinopril", "20 mg"),
    ("Metformin", "500 mg"),
]

# Routes drawn independently of the drug.
SYNTHETIC_ROUTES = ["Oral", "IV", "Subcutaneous"]

ADMIT_FIRST = dt.date(2022, 1, 1)
ADMIT_LAST = dt.date(2025, 12, 31)


def draw(seed: int, field: str, *ident: Column) -> Column:
    """A non-negative 63-bit integer drawn from (seed, field, identity)."""
    return F.xxhash64(F.lit(seed), F.lit(field), *ident).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform_int(seed: int, field: str, lo: int, hi: int, *ident: Column) -> Column:
    """An integer from lo to hi, both included."""
    return (F.lit(lo) + F.pmod(draw(seed, field, *ident), F.lit(hi - lo + 1))).cast("long")


def uuid_text(seed: int, field: str, *ident: Column) -> Column:
    """A UUID-shaped lower-case hex id from the SHA-256 of (seed, field, identity)."""
    h = F.sha2(F.concat_ws("\u0001", F.lit(str(seed)), F.lit(field), *[i.cast("string") for i in ident]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _pick(options: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (index + 1).cast("int"))


def generate_patients(ids: DataFrame, factor: int = 1, seed: int = 7,
                      as_of: dt.date = dt.date(2026, 1, 15)) -> DataFrame:
    """``factor`` synthetic patients per distinct patient_id of ``ids``, in the patient feed's text columns.

    Each row is drawn from hashes of (seed, id, number), so the rows depend
    neither on partitioning nor on repeats of an id. The encounter and
    medication generators build on the output.
    """
    rows = (ids.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
            .select("patient_id", F.explode(F.sequence(F.lit(1), F.lit(factor))).alias("_i")))
    ident = (F.col("patient_id"), F.col("_i"))
    pick = uniform_int(seed, "name", 0, len(SYNTHETIC_NAMES) - 1, *ident)
    dob = F.date_sub(F.lit(as_of), uniform_int(seed, "age", AGE_DAYS_MIN, AGE_DAYS_MAX, *ident).cast("int"))
    return rows.select(
        uuid_text(seed, "patient", *ident).alias("patient_id"),
        _pick([f for f, _ in SYNTHETIC_NAMES], pick).alias("first_name"),
        _pick([last for _, last in SYNTHETIC_NAMES], pick).alias("last_name"),
        F.date_format(dob, "yyyy-MM-dd").alias("dob"),
        _pick(SYNTHETIC_GENDERS, uniform_int(seed, "gender", 0, 2, *ident)).alias("gender"),
        uniform_int(seed, "zip", 10000, 99999, *ident).cast("string").alias("zip"))


def generate_encounters(patients: DataFrame, seed: int = 7) -> DataFrame:
    """1 to 5 stays per distinct patient, in the encounter feed's text columns."""
    pid = F.col("patient_id")
    base = patients.select("patient_id").where(pid.isNotNull()).distinct()
    rows = base.select("patient_id", F.explode(F.sequence(
        F.lit(1), uniform_int(seed, "stays", 1, 5, pid).cast("int"))).alias("_i"))
    i = F.col("_i")
    days = (ADMIT_LAST - ADMIT_FIRST).days
    admit = F.date_add(F.lit(ADMIT_FIRST), uniform_int(seed, "admit", 0, days, pid, i).cast("int"))
    stay = uniform_int(seed, "stay", 1, 14, pid, i).cast("int")
    cents = uniform_int(seed, "cost", 50000, 1500000, pid, i)
    return rows.select(
        uuid_text(seed, "encounter", pid, i).alias("encounter_id"),
        "patient_id",
        uuid_text(seed, "provider", pid, i).alias("provider_id"),
        _pick(SYNTHETIC_DIAGNOSIS_CODES, uniform_int(seed, "code", 0, 4, pid, i)).alias("diagnosis_code"),
        F.date_format(admit, "yyyy-MM-dd").alias("admit_date"),
        F.date_format(F.date_add(admit, stay), "yyyy-MM-dd").alias("discharge_date"),
        F.format_string("%d.%02d", F.floor(cents / 100).cast("long"), F.pmod(cents, F.lit(100)))
        .alias("total_cost"))


def generate_medications(encounters: DataFrame, seed: int = 7) -> DataFrame:
    """1 to 3 administrations per encounter, at a whole minute within its stay.

    Each encounter id uses its earliest-landed row; ids without both dates or
    with discharge before admission are skipped.
    """
    first = (encounters.groupBy("encounter_id")
             .agg(F.min_by(F.struct("patient_id", "admit_date", "discharge_date"),
                           F.col("received_at")).alias("_r"))
             .select("encounter_id", F.col("_r.patient_id").alias("patient_id"),
                     lenient_date("_r.admit_date").alias("_admit"),
                     lenient_date("_r.discharge_date").alias("_out"))
             .where(F.col("_admit").isNotNull() & F.col("_out").isNotNull()
                    & (F.col("_out") >= F.col("_admit"))))
    eid = F.col("encounter_id")
    rows = first.select("*", F.explode(F.sequence(
        F.lit(1), uniform_int(seed, "given", 1, 3, eid).cast("int"))).alias("_i"))
    i = F.col("_i")
    minutes = F.datediff("_out", "_admit") * 1440
    offset = F.pmod(draw(seed, "minute", eid, i), minutes + 1)
    day = F.date_add("_admit", F.floor(offset / 1440).cast("int"))
    at = F.format_string("%sT%02d:%02d:00", F.date_format(day, "yyyy-MM-dd"),
                         F.floor(F.pmod(offset, F.lit(1440)) / 60).cast("int"),
                         F.pmod(offset, F.lit(60)).cast("int"))
    drug = uniform_int(seed, "drug", 0, len(SYNTHETIC_MEDICATIONS) - 1, eid, i)
    return rows.select(
        uuid_text(seed, "administration", eid, i).alias("medication_admin_id"),
        "encounter_id", "patient_id",
        _pick([m for m, _ in SYNTHETIC_MEDICATIONS], drug).alias("med_name"),
        _pick([d for _, d in SYNTHETIC_MEDICATIONS], drug).alias("dose"),
        _pick(SYNTHETIC_ROUTES, uniform_int(seed, "route", 0, 2, eid, i)).alias("route"),
        at.alias("admin_timestamp"))
