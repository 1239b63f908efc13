"""Column definitions of the feeds and of every warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, I, L, DB, B = (T.StringType(), T.DateType(), T.TimestampType(),
                         T.IntegerType(), T.LongType(), T.DoubleType(),
                         T.BooleanType())
MONEY = T.DecimalType(18, 2)

# Text columns of each raw feed, in feed order.
FEED_COLUMNS = {
    "patients": ["patient_id", "first_name", "last_name", "dob", "gender", "zip"],
    "encounters": ["encounter_id", "patient_id", "provider_id", "diagnosis_code",
                   "admit_date", "discharge_date", "total_cost"],
    "medications": ["medication_admin_id", "encounter_id", "patient_id", "med_name",
                    "dose", "route", "admin_timestamp"],
}

# Id column of each feed.
FEED_ID = {"patients": "patient_id", "encounters": "encounter_id",
           "medications": "medication_admin_id"}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def feed_schema(feed: str, landed: bool = True) -> T.StructType:
    """All feed columns as text, plus the landing time when ``landed``."""
    fields = [(c, S) for c in FEED_COLUMNS[feed]]
    if landed:
        fields.append(("received_at", TS))
    return _struct(fields)


SILVER_PATIENTS = _struct([
    ("patient_id", S), ("first_name", S), ("last_name", S), ("dob", D),
    ("gender", S), ("zip", S), ("received_at", TS), ("ingested_at", TS)])

SILVER_ENCOUNTERS = _struct([
    ("encounter_id", S), ("patient_id", S), ("provider_id", S),
    ("diagnosis_code", S), ("admit_date", D), ("discharge_date", D),
    ("total_cost", DB), ("received_at", TS), ("length_of_stay", I),
    ("ingested_at", TS), ("ingest_year", I), ("ingest_month", I)])

SILVER_MEDICATIONS = _struct([
    ("medication_admin_id", S), ("encounter_id", S), ("patient_id", S),
    ("med_name", S), ("dose", S), ("route", S), ("admin_timestamp", S),
    ("received_at", TS), ("admin_time", TS), ("ingested_at", TS),
    ("ingest_year", I), ("ingest_month", I)])

CURRENT_PATIENTS = _struct([
    ("patient_id", S), ("first_name", S), ("last_name", S), ("dob", D),
    ("gender", S), ("zip", S), ("received_at", TS)])

DIM_PATIENT = _struct([("patient_id", S), ("gender", S), ("dob", D), ("zip", S),
                       ("age", I), ("patient_key", L)])
DIM_PROVIDER = _struct([("provider_id", S), ("provider_key", L)])
DIM_DIAGNOSIS = _struct([("diagnosis_code", S), ("diagnosis_category", S),
                         ("diagnosis_key", L)])
DIM_MEDICATION = _struct([("medication_key", L), ("med_name", S), ("route", S)])
DIM_TIME = _struct([("date", D), ("date_key", L), ("day", I), ("month", I),
                    ("month_name", S), ("quarter", I), ("year", I),
                    ("day_of_week", S), ("is_weekend", B)])

FACT_ENCOUNTER = _struct([
    ("encounter_id", S), ("patient_key", L), ("provider_key", L),
    ("admit_date_key", L), ("discharge_date_key", L), ("length_of_stay_days", I),
    ("length_of_stay_hours", DB), ("total_cost", DB), ("diagnosis_code", S),
    ("encounter_count", I)])

FACT_MEDICATION_ADMIN = _struct([
    ("medication_admin_id", S), ("encounter_id", S), ("patient_key", L),
    ("med_key", L), ("admin_date_key", L), ("dose", S), ("route", S),
    ("admin_count", I)])

# State that merges keep between runs.
PATIENT_OBSERVATIONS = _struct([("patient_id", S), ("received_at", TS), ("gender", S), ("dob", D), ("zip", S)])
PATIENT_VERSIONS = _struct([
    ("patient_id", S), ("version", I), ("gender", S), ("dob", D), ("zip", S),
    ("valid_from", TS), ("valid_to", TS), ("is_current", B)])

# The ten warehouse tables, in build order, with their column definitions.
WAREHOUSE_TABLES = {
    "silver_patients": SILVER_PATIENTS,
    "silver_encounters": SILVER_ENCOUNTERS,
    "silver_medications": SILVER_MEDICATIONS,
    "dim_patient": DIM_PATIENT,
    "dim_provider": DIM_PROVIDER,
    "dim_diagnosis": DIM_DIAGNOSIS,
    "dim_medication": DIM_MEDICATION,
    "dim_time": DIM_TIME,
    "fact_encounter": FACT_ENCOUNTER,
    "fact_medication_admin": FACT_MEDICATION_ADMIN,
}

GOLD_TABLES = ["dim_patient", "dim_provider", "dim_diagnosis", "dim_medication",
               "dim_time", "fact_encounter", "fact_medication_admin"]

SILVER_PARTITIONS = ["ingest_year", "ingest_month"]
