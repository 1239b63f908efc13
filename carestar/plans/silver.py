"""Raw feeds to typed silver tables (no shuffle: one projection each)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from carestar.functions.dates import (as_timestamp_literal, days_between, lenient_date,
                                      lenient_timestamp, strict_date, utc_month, utc_year)
from carestar.functions.numbers import decimal_numeral
from carestar.functions.text import trim_spaces
from carestar.schemas import FEED_COLUMNS


def ingest_stamp(run_ts: dt.datetime | str, partitioned: bool) -> list[Column]:
    """ingested_at = run time and, for partitioned tables, its UTC year and month."""
    ts = as_timestamp_literal(run_ts)
    cols = [ts.alias("ingested_at")]
    if partitioned:
        cols += [utc_year(ts).alias("ingest_year"), utc_month(ts).alias("ingest_month")]
    return cols


def silver_patients(patients: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Trim names (U+0020 only), read dob strictly as yyyy-MM-dd, stamp the run.

    One row per input row: no filter and no deduplication.
    """
    return patients.select(
        "patient_id",
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        strict_date("dob").alias("dob"),
        "gender", "zip", "received_at",
        *ingest_stamp(run_ts, partitioned=False))


def typed_encounters(encounters: DataFrame, *more: str) -> DataFrame:
    """Encounter feed with dates, cost and stay length typed; nothing dropped. Columns named in `more` stay too."""
    return encounters.select(
        "encounter_id", "patient_id", "provider_id", "diagnosis_code",
        lenient_date("admit_date").alias("admit_date"),
        lenient_date("discharge_date").alias("discharge_date"),
        decimal_numeral("total_cost").alias("total_cost"),
        "received_at", *more,
    ).withColumn("length_of_stay", days_between("admit_date", "discharge_date"))


def valid_stay() -> Column:
    """Both dates present and discharge not before admission, as a non-NULL
    flag (the stay length is NULL when either date is missing)."""
    return F.coalesce(F.col("length_of_stay") >= 0, F.lit(False))


def silver_encounters(encounters: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Type the encounter feed and keep stays with both dates, not reversed.

    Repeated rows and ids stay; a bad or negative cost does not drop a row.
    """
    return (typed_encounters(encounters).where(valid_stay())
            .select("*", *ingest_stamp(run_ts, partitioned=True)))


def rejected_encounters(encounters: DataFrame) -> DataFrame:
    """The encounter rows silver cleaning drops, unchanged, with the reason."""
    admit = lenient_date("admit_date")
    discharge = lenient_date("discharge_date")
    reason = (F.when(admit.isNull(), "bad_admit_date")
              .when(discharge.isNull(), "bad_discharge_date")
              .when(F.datediff(discharge, admit) < 0, "discharge_before_admit"))
    return (encounters.select(*FEED_COLUMNS["encounters"], "received_at",
                              reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def silver_medications(medications: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Add admin_time parsed from admin_timestamp (kept as text) and stamp the run."""
    return medications.select(
        *FEED_COLUMNS["medications"], "received_at",
        lenient_timestamp("admin_timestamp").alias("admin_time"),
        *ingest_stamp(run_ts, partitioned=True))
