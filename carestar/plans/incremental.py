"""The star schema kept current at a lasting location, run by run.

Each run writes what landed since the run before as its own batch of every
table. Dimension members keep their keys; new ones get the next free numbers.
Facts are written for new rows, and again for earlier rows whose patient or
encounter landed only now: a small table names the ids that a later batch
replaces. The run's record, written last, holds how far it has read each feed, so a
run that stopped midway does not count, and running again overwrites its batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from carestar import schemas
from carestar.functions.calendar import CALENDAR_END, CALENDAR_START
from carestar.functions.dates import as_timestamp_literal, utc_date, within
from carestar.functions.ids import restore, shorten
from carestar.operators.keys import dense_key
from carestar.plans import dimensions, facts, silver
from carestar.plans.star import DEFAULT_RUN_TS, Feeds
from carestar.session import ensure_checkpoint_dir
from carestar.sources.batches import finished_batches, newest_rows, read_batches, write_batch
from carestar.sources.parquet import write_table

FEEDS = ("patients", "encounters", "medications")
#: One row for each run: how far it has read each feed (microseconds since 1970 UTC) and its run time.
RUNS = T.StructType([T.StructField(feed, T.LongType()) for feed in FEEDS] + [T.StructField("run_ts", T.TimestampType())])
MEMBERS = T.StructType([field for field in schemas.DIM_PATIENT if field.name != "age"])
REPLACED = T.StructType([T.StructField("id", T.StringType())])
#: The id by which rows of a fact are replaced.
FACT_IDS = {"fact_encounter": "encounter_id", "fact_medication_admin": "medication_admin_id"}


class StoredWarehouse:
    """The tables below ``root`` as the finished runs left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.runs = finished_batches(spark, f"{self.root}/runs")

    def batches(self, name: str, schema: T.StructType | None = None, runs: set[str] | None = None) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/{name}", schema or schemas.WAREHOUSE_TABLES[name], self.runs if runs is None else runs)

    def last_run(self):
        """Marks and run time of the last run, or None."""
        record = self.batches("runs", RUNS)
        return record.orderBy(F.col("batch").cast("int").desc()).first()

    def patient_members(self) -> DataFrame:
        return newest_rows(self.batches("dim_patient", MEMBERS), "patient_id", single=True).drop("batch")

    def fact(self, name: str) -> DataFrame:
        """Rows of a fact that no later run has replaced."""
        rows, key = self.batches(name), FACT_IDS[name]
        replaced = (self.batches(f"{name}_replaced", REPLACED).groupBy("id")
                    .agg(F.max(F.col("batch").cast("int")).alias("_by")))
        gone = (rows[key] == replaced["id"]) & (rows["batch"].cast("int") < replaced["_by"])
        return rows.join(replaced, gone, "left_anti").drop("batch")

    def tables(self) -> dict[str, DataFrame]:
        """The ten warehouse tables as of the last run."""
        last = self.last_run()
        if last is None:
            return {name: self.spark.createDataFrame([], schema) for name, schema in schemas.WAREHOUSE_TABLES.items()}
        age = (F.year(utc_date(as_timestamp_literal(last.run_ts.astimezone(dt.timezone.utc)))) - F.year("dob")).cast("int")
        special = {"dim_patient": lambda: self.patient_members().withColumn("age", age),
                   "dim_time": lambda: self.spark.read.schema(schemas.DIM_TIME).parquet(f"{self.root}/dim_time"),
                   **{name: lambda name=name: self.fact(name) for name in FACT_IDS}}
        return {name: special.get(name, lambda: self.batches(name))().select(*schema.fieldNames())
                for name, schema in schemas.WAREHOUSE_TABLES.items()}


def _next_key(members: DataFrame, key: str) -> int:
    return members.agg(F.coalesce(F.max(key) + 1, F.lit(0))).first()[0]


def _with_new_members(known: DataFrame, found: DataFrame, natural: list[str], key: str, used: int) -> DataFrame:
    """The members of found that known lacks, with keys from used on."""
    same = [known[c].eqNullSafe(found[c]) for c in natural]
    new = found.join(known, same, "left_anti").select(*found.columns)
    return dense_key(new, natural, key).withColumn(key, (F.col(key) + used).cast("long"))


def advance_warehouse(spark: SparkSession, feeds: Feeds, root: str, cutoff: dt.datetime,
                      run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                      start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> dict[str, DataFrame]:
    """Take the rows landed by the cutoff that no earlier run took; returns the ten tables.

    They equal those of a full refresh over all rows taken so far, except for
    ingest times and the numbers that surrogate keys have. A run without new
    rows writes nothing. A cutoff without zone is UTC; calendar bounds stay
    those of the first run.
    """
    ensure_checkpoint_dir(spark)
    stored = StoredWarehouse(spark, root)
    last, run = stored.last_run(), str(len(stored.runs) + 1)
    landed = F.unix_micros("received_at")
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
    until = (cutoff - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    new, marks = {}, {}
    for feed in FEEDS:
        new[feed] = getattr(feeds, feed).where(within("received_at", last[feed] if last else None, until))
        marks[feed] = new[feed].agg(F.max(landed)).first()[0]
    if not any(mark is not None for mark in marks.values()):
        return stored.tables()

    def keep(name: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """This run's batch of a table, written and read again."""
        schema = schema or schemas.WAREHOUSE_TABLES[name]
        write_batch(df.select(*schema.fieldNames()), f"{stored.root}/{name}", run)
        return stored.batches(name, schema, {run}).drop("batch")

    if last is None:
        write_table(dimensions.dim_time(spark, start, end), f"{stored.root}/dim_time")
    fresh = {f"silver_{feed}": keep(f"silver_{feed}", getattr(silver, f"silver_{feed}")(new[feed], run_ts)) for feed in FEEDS}
    earlier = {name: stored.batches(name).drop("batch") for name in fresh}

    # A patient's member may change with a new delivery; its key stays.
    order, kept = ["dob", "gender", "zip"], ["gender", "dob", "zip"]
    known, delivered = stored.patient_members(), fresh["silver_patients"].select("patient_id", *kept)
    touched = known.join(delivered, known["patient_id"].eqNullSafe(delivered["patient_id"]), "left_semi")
    if last is not None:
        touched = touched.checkpoint()  # looked up once for the steps below
    members = dimensions.survivor_per_key(touched.select("patient_id", *kept).unionByName(delivered), "patient_id", order, kept)
    used = _next_key(stored.batches("dim_patient", MEMBERS), "patient_key")
    added = _with_new_members(touched, members, ["patient_id"], "patient_key", used)
    changed = members.join(touched.select("patient_id", "patient_key"), "patient_id")
    arrived = keep("dim_patient", added.unionByName(changed), MEMBERS).where(F.col("patient_key") >= used)
    for name, found, natural, key in (
            ("dim_provider", fresh["silver_encounters"].select("provider_id").distinct(), ["provider_id"], "provider_key"),
            ("dim_diagnosis", dimensions.diagnosis_members(fresh["silver_encounters"]), ["diagnosis_code"], "diagnosis_key"),
            ("dim_medication", fresh["silver_medications"].select(*dimensions.medication_member()).distinct(), ["med_name", "route"],
             "medication_key")):
        members = stored.batches(name)
        keep(name, _with_new_members(members, found, natural, key, _next_key(members, key)))

    now = StoredWarehouse(spark, root)
    now.runs = stored.runs | {run}

    def with_replaced(name: str, source: str, late: DataFrame) -> DataFrame:
        """New rows, and all earlier ones of the ids that late holds."""
        ids = keep(f"{name}_replaced", late.select(F.col(FACT_IDS[name]).alias("id")).distinct(), REPLACED)
        return fresh[source].unionByName(earlier[source].join(ids, F.col(FACT_IDS[name]) == ids["id"], "left_semi"))

    late = earlier["silver_encounters"].join(arrived, "patient_id", "left_semi")
    rows = with_replaced("fact_encounter", "silver_encounters", late)
    keep("fact_encounter", facts.fact_encounter(rows, now.patient_members(), now.batches("dim_provider"), start, end))
    given = shorten(earlier["silver_medications"], "medication_admin_id", "patient_id", "encounter_id")
    named = given.select("medication_admin_id", F.explode(F.array("patient_id", "encounter_id")).alias("id"))
    landed_now = arrived.select(F.col("patient_id").alias("id")).union(fresh["silver_encounters"].select("encounter_id"))
    late = named.join(shorten(landed_now, "id"), "id", "left_semi").select("medication_admin_id")
    rows = with_replaced("fact_medication_admin", "silver_medications", restore(late, "medication_admin_id"))
    keep("fact_medication_admin", facts.fact_medication_admin(
        rows, now.batches("dim_medication"), now.patient_members(), now.batches("silver_encounters"), start, end))

    record = [*(marks[feed] if marks[feed] is not None else last and last[feed] for feed in FEEDS)]
    write_batch(spark.createDataFrame([tuple(record)], ", ".join(f"{feed} long" for feed in FEEDS))
                .withColumn("run_ts", as_timestamp_literal(run_ts)), f"{stored.root}/runs", run)
    return StoredWarehouse(spark, root).tables()


def administrations_by_name(tables: dict[str, DataFrame]) -> DataFrame:
    """fact_medication_admin with patient, medication and date in place of their keys."""
    people = tables["dim_patient"].select("patient_id", "patient_key")
    drugs = tables["dim_medication"].select(F.col("medication_key").alias("med_key"), "med_name", F.col("route").alias("med_route"))
    days = F.broadcast(tables["dim_time"].select(F.col("date_key").alias("admin_date_key"), F.col("date").alias("admin_date")))
    ids = ["medication_admin_id", "encounter_id"]
    named = (shorten(tables["fact_medication_admin"], *ids).join(people, "patient_key", "left").join(drugs, "med_key", "left")
            .join(days, "admin_date_key", "left")
            .select("medication_admin_id", "encounter_id", "patient_id", "med_name", "med_route", "admin_date", "dose", "route", "admin_count"))
    return restore(named, *ids)
