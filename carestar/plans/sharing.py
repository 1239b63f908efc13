"""A copy of the star schema for research: no identities, but links, intervals and measures intact."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carestar import schemas
from carestar.functions.calendar import CALENDAR_END, CALENDAR_START
from carestar.functions.ids import id_text, shorten
from carestar.operators.keys import dense_key
from carestar.plans.dimensions import dim_time
from carestar.sources.parquet import write_table

# A patient's dates move back by 1 to this many days.
MAX_SHIFT_DAYS = 365

# Codes and drugs of fewer patients than this are left out.
MIN_PATIENTS = 11

# Ages above this are given as one year more.
OLDEST_AGE = 89


def keyed_hash(secret: str, text: Column) -> Column:
    """HMAC-SHA256 of the text in hexadecimal; NULL for NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def _common(facts: DataFrame, value: str) -> DataFrame:
    """The values that occur in facts of enough different patients."""
    return (facts.where(F.col(value).isNotNull() & F.col("patient_key").isNotNull())
            .select(value, "patient_key").distinct().groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= MIN_PATIENTS).select(value))


def _as_bytes(df: DataFrame, *pseudonyms: str) -> DataFrame:
    """Pseudonyms as bytes, in the same order and half as long as their digits."""
    return df.withColumns({c: F.unhex(c) for c in pseudonyms})


def _as_digits(df: DataFrame, *pseudonyms: str) -> DataFrame:
    return df.withColumns({c: F.lower(F.hex(c)) for c in pseudonyms})


def _shuffled(df: DataFrame, pseudonym: str, *others: str) -> DataFrame:
    """Rows dealt out and ordered by a pseudonym, which tells nothing about where they stood.

    Ranges of pseudonyms would do as well, but to find them Spark computes all rows once more.
    """
    short = _as_bytes(df, pseudonym, *others).repartition(pseudonym).sortWithinPartitions(pseudonym)
    return _as_digits(short, pseudonym, *others)


def deidentified_warehouse(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, secret: str,
                           start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> dict[str, DataFrame]:
    """Write a copy of the seven gold ``tables`` without identities and return it read back.

    Ids become keyed hashes, equal in all tables; surrogate keys are numbered
    anew in the order of these. All dates of a patient's facts move back by the
    same number of days, drawn from the keyed hash of the id; facts without a
    patient lose their dates. Birth dates go, ages above 89 become 90 and zips
    keep three digits. Diagnosis codes and drugs of fewer than 11 patients are
    left out. ``start`` and ``end`` are the bounds of the warehouse's calendar.

    The copy holds no link back to the ids. The secret enters the query plans,
    so plans and event logs of this job need the same care as the secret.
    """
    def pseudonym(id_: Column | str) -> Column:
        return keyed_hash(secret, F.concat(F.lit("id:"), id_))

    def of_short(column: str) -> Column:
        return pseudonym(id_text(F.col(column)))

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{out_root.rstrip('/')}/{name}", df.schema)

    patients, providers, drugs = tables["dim_patient"], tables["dim_provider"], tables["dim_medication"]
    stays, given = tables["fact_encounter"], tables["fact_medication_admin"]
    zip_ = F.trim("zip")
    copy = {
        "dim_time": write("dim_time", dim_time(spark, start - dt.timedelta(days=MAX_SHIFT_DAYS), end)),
        "dim_patient": write("dim_patient", dense_key(patients.select(
            pseudonym("patient_id").alias("patient_id"), "gender",
            F.when(F.col("age") > OLDEST_AGE, OLDEST_AGE + 1).otherwise(F.col("age")).alias("age"),
            F.when(F.length(zip_) >= 3, F.substring(zip_, 1, 3)).alias("zip3")), ["patient_id"], "patient_key")),
        "dim_provider": write("dim_provider", dense_key(
            providers.select(pseudonym("provider_id").alias("provider_id")), ["provider_id"], "provider_key")),
    }

    codes = _common(stays, "diagnosis_code").persist(StorageLevel.DISK_ONLY)
    copy["dim_diagnosis"] = write("dim_diagnosis", dense_key(
        tables["dim_diagnosis"].drop("diagnosis_key").join(codes, "diagnosis_code", "left_semi"),
        ["diagnosis_code"], "diagnosis_key"))
    named = given.join(drugs.select(F.col("medication_key").alias("med_key"), "med_name"), "med_key")
    names = _common(named, "med_name")
    copy["dim_medication"] = write("dim_medication", dense_key(
        drugs.select("med_name", "route").join(names, "med_name", "left_semi"), ["med_name", "route"],
        "medication_key"))

    # From old keys to new ones; these are joined and stay in no table. Both facts need those of patients.
    draw = F.conv(F.substring(keyed_hash(secret, F.concat(F.lit("days:"), F.col("patient_id"))), 1, 15), 16, 10)
    new_patients = (patients.select(F.col("patient_key").alias("_old"), pseudonym("patient_id").alias("patient_id"),
                                    (F.pmod(draw.cast("long"), F.lit(MAX_SHIFT_DAYS)) + 1).alias("_shift"))
                    .join(copy["dim_patient"].select("patient_id", F.col("patient_key").alias("_patient")), "patient_id")
                    .drop("patient_id").persist(StorageLevel.DISK_ONLY))
    member = copy["dim_provider"].select(F.col("provider_id").alias("_pseudonym"), F.col("provider_key").alias("_provider"))
    new_providers = (providers.select(F.col("provider_key").alias("_old_provider"), pseudonym("provider_id").alias("_id"))
                     .join(member, F.col("_id").eqNullSafe(F.col("_pseudonym"))).select("_old_provider", "_provider"))
    new_drugs = (drugs.select(F.col("medication_key").alias("_old_drug"), "med_name", "route")
                 .join(copy["dim_medication"].select("med_name", "route", F.col("medication_key").alias("_drug")),
                       ["med_name", "route"]).select("_old_drug", "_drug"))

    def moved(key: str) -> Column:
        # Keys count days from a calendar start that lies MAX_SHIFT_DAYS earlier.
        return (F.col(key) + MAX_SHIFT_DAYS - F.col("_shift")).cast("long")

    def recoded(fact: DataFrame, name: str, changed: dict[str, Column]) -> DataFrame:
        columns = schemas.WAREHOUSE_TABLES[name].fieldNames()
        return fact.select(*[changed.get(c, F.col(c)).alias(c) for c in columns])

    kept = codes.select(F.col("diagnosis_code").alias("_code"))
    try:
        copy["fact_encounter"] = write("fact_encounter", _shuffled(recoded(
            shorten(stays, "encounter_id").join(new_patients, F.col("patient_key") == F.col("_old"), "left")
            .join(new_providers, F.col("provider_key") == F.col("_old_provider"), "left")
            .join(kept, F.col("diagnosis_code") == F.col("_code"), "left"),
            "fact_encounter", {
                "encounter_id": of_short("encounter_id"), "patient_key": F.col("_patient"),
                "provider_key": F.col("_provider"), "diagnosis_code": F.col("_code"),
                "admit_date_key": moved("admit_date_key"), "discharge_date_key": moved("discharge_date_key")}),
            "encounter_id"))
        copy["fact_medication_admin"] = write("fact_medication_admin", _shuffled(recoded(
            shorten(given, "medication_admin_id", "encounter_id").join(new_patients, F.col("patient_key") == F.col("_old"), "left")
            .join(new_drugs, F.col("med_key") == F.col("_old_drug"), "left"),
            "fact_medication_admin", {
                "medication_admin_id": of_short("medication_admin_id"), "encounter_id": of_short("encounter_id"),
                "patient_key": F.col("_patient"), "med_key": F.col("_drug"), "admin_date_key": moved("admin_date_key")}),
            "medication_admin_id", "encounter_id"))
    finally:
        codes.unpersist()
        new_patients.unpersist()
    return copy


def shared_encounters(copy: dict[str, DataFrame]) -> DataFrame:
    """The encounter fact of a copy with its keys resolved."""
    days = copy["dim_time"]
    admitted = days.select(F.col("date_key").alias("admit_date_key"), F.col("date").alias("admit_date"))
    discharged = days.select(F.col("date_key").alias("discharge_date_key"), F.col("date").alias("discharge_date"))
    ids = ["encounter_id", "patient_id", "provider_id"]
    stays = (_as_bytes(copy["fact_encounter"], "encounter_id").join(_as_bytes(copy["dim_patient"], "patient_id"), "patient_key", "left")
            .join(_as_bytes(copy["dim_provider"], "provider_id"), "provider_key", "left")
            .join(admitted, "admit_date_key", "left").join(discharged, "discharge_date_key", "left")
            .select("encounter_id", "patient_id", "provider_id", "gender", "age", "zip3", "admit_date", "discharge_date",
                    "length_of_stay_days", "diagnosis_code", "total_cost"))
    return _as_digits(stays, *ids)
