"""Stays as nested documents for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carestar.plans.research import latest_rows

STAY = ["patient_id", "provider_id", "diagnosis_code", "admit_date", "discharge_date", "total_cost"]
PERSON = ["first_name", "last_name", "gender", "dob", "zip"]
GIVEN = ["medication_admin_id", "med_name", "dose", "route", "admin_time"]

# Fields without a value are written as null, and instants to the microsecond.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}


def stay_documents(silver_patients: DataFrame, silver_encounters: DataFrame, silver_medications: DataFrame) -> DataFrame:
    """One row per kept encounter with its patient and the medications given in it.

    Every id counts through its latest-landed row. patient is NULL for an
    unknown patient; medications are those that name the encounter, by
    time (unknown last) and id, and an empty list where there are none. A
    document holds all medications of its stay, so one stay must fit in memory.
    """
    stays = latest_rows(silver_encounters, "encounter_id", STAY)
    people = (latest_rows(silver_patients, "patient_id", PERSON)
              .select(F.col("patient_id").alias("_person"), F.struct(*PERSON).alias("patient")))
    order = F.struct(F.col("admin_time").isNull(), "admin_time", "medication_admin_id", F.struct(*GIVEN).alias("given"))
    given = (latest_rows(silver_medications, "medication_admin_id", ["encounter_id", *GIVEN[1:]])
             .where("encounter_id IS NOT NULL").groupBy("encounter_id")
             .agg(F.transform(F.sort_array(F.collect_list(order)), lambda m: m["given"]).alias("medications")))
    nothing = F.array().cast(given.schema["medications"].dataType)
    return (stays.join(people, F.col("patient_id") == F.col("_person"), "left").join(given, "encounter_id", "left")
            .select("encounter_id", *STAY, "patient", F.coalesce("medications", nothing).alias("medications")))


def write_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per line to a folder that doesn't exist yet, and return them read back."""
    documents.write.options(**JSON_OPTIONS).json(path)
    return documents.sparkSession.read.schema(documents.schema).options(mode="FAILFAST", **JSON_OPTIONS).json(path)
