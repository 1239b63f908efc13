"""The whole warehouse as one set of lazily built tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.functions.calendar import CALENDAR_END, CALENDAR_START
from carestar.plans import dimensions, facts, silver
from carestar.sources.feeds import read_feed

# Run time used when a job is not given one.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


@dataclass
class Feeds:
    patients: DataFrame
    encounters: DataFrame
    medications: DataFrame


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    """The three landed feeds stored as ``<root>/<feed>.parquet``."""
    return Feeds(*(read_feed(spark, root, f) for f in ("patients", "encounters", "medications")))


class Star:
    """The ten warehouse tables of one run, each built on first use.

    Building is lazy per table, so a report pays only for the dimensions it
    reads; dimension keys are numbered (and checkpointed) once per Star.
    """

    TABLES = ("silver_patients", "silver_encounters", "silver_medications", "dim_patient",
              "dim_provider", "dim_diagnosis", "dim_medication", "dim_time",
              "fact_encounter", "fact_medication_admin")

    def __init__(self, spark: SparkSession, feeds: Feeds, run_ts=DEFAULT_RUN_TS,
                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
        self.spark, self.feeds, self.run_ts, self.start, self.end = spark, feeds, run_ts, start, end

    @cached_property
    def silver_patients(self) -> DataFrame:
        return silver.silver_patients(self.feeds.patients, self.run_ts)

    @cached_property
    def silver_encounters(self) -> DataFrame:
        return silver.silver_encounters(self.feeds.encounters, self.run_ts)

    @cached_property
    def silver_medications(self) -> DataFrame:
        return silver.silver_medications(self.feeds.medications, self.run_ts)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return dimensions.dim_patient(self.silver_patients, self.run_ts)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return dimensions.dim_provider(self.silver_encounters)

    @cached_property
    def dim_diagnosis(self) -> DataFrame:
        return dimensions.dim_diagnosis(self.silver_encounters)

    @cached_property
    def encounter_measures(self) -> DataFrame:
        """fact_encounter without patient and provider keys; needs no dense keys."""
        return facts.encounter_measures(self.silver_encounters, self.start, self.end)

    @cached_property
    def patient_members(self) -> DataFrame:
        """dim_patient without its key."""
        return dimensions.patient_members(self.silver_patients, self.run_ts)

    @cached_property
    def encounters_by_patient(self) -> DataFrame:
        """encounter_measures with the patient member's id (NULL when the
        fact's patient_key would be NULL), gender and zip."""
        people = self.patient_members.select(F.col("patient_id").alias("patient_member"),
                                             "gender", "zip")
        m = self.encounter_measures
        return m.join(people, m["patient_id"] == people["patient_member"], "left")

    @cached_property
    def medication_measures(self) -> DataFrame:
        """fact_medication_admin without patient and medication keys, its repeated rows added up in admin_count."""
        return facts.medication_measures(self.silver_medications, self.silver_encounters,
                                         self.start, self.end, repeat=False)

    @cached_property
    def dim_medication(self) -> DataFrame:
        return dimensions.dim_medication(self.silver_medications)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.spark, self.start, self.end)

    @cached_property
    def fact_encounter(self) -> DataFrame:
        return facts.fact_encounter(self.silver_encounters, self.dim_patient, self.dim_provider,
                                    self.start, self.end)

    @cached_property
    def fact_medication_admin(self) -> DataFrame:
        return facts.fact_medication_admin(self.silver_medications, self.dim_medication,
                                           self.dim_patient, self.silver_encounters,
                                           self.start, self.end)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.TABLES}


def build_star(spark: SparkSession, feeds: Feeds, run_ts=DEFAULT_RUN_TS,
               start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Star:
    """All ten tables from the three feeds for one run time (built on use)."""
    return Star(spark, feeds, run_ts, start, end)
