"""Ready-to-run jobs over a folder of landed feed tables.

Every job takes a Spark session and the folder that holds the landed tables
(``patients.parquet``, ``encounters.parquet``, ``medications.parquet`` and
``landed_files.parquet``) and returns a DataFrame. Jobs that write tables
put them in a fresh folder below the session's ``spark.checkpoint.dir`` and
return what they read back; given an ``out_root``, those that have one keep
their tables there, and another call with the same one continues from them.
Reports build the star schema lazily from the feeds, so Catalyst prunes
whatever a report does not use.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar import schemas
from carestar.plans import care, quality, reports, silver, warehouse
from carestar.plans.star import DEFAULT_RUN_TS, Star, build_star, read_feeds
from carestar.session import scratch_path
from carestar.sources import catalog
from carestar.sources.feeds import read_feed, read_table
from carestar.sources.parquet import write_table


def star_of(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> Star:
    return build_star(spark, read_feeds(spark, root), run_ts)


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {f: read_feed(spark, root, f) for f in ("patients", "encounters", "medications")}


def _output(spark: SparkSession, name: str, out_root: str | None) -> str:
    return f"{out_root.rstrip('/')}/{name}" if out_root else scratch_path(spark, name)


# ---- tables of the warehouse ------------------------------------------------

def _refresh_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    out = scratch_path(spark, "warehouse")
    return warehouse.refresh_warehouse(spark, read_feeds(spark, root), out, tables=[name])[name]


def silver_patients(spark: SparkSession, root: str) -> DataFrame:
    """Typed, tidied patient feed written as the unpartitioned silver table."""
    return _refresh_one(spark, root, "silver_patients")


def silver_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Typed encounter feed with valid stays, partitioned by ingest month."""
    return _refresh_one(spark, root, "silver_encounters")


def silver_medications(spark: SparkSession, root: str) -> DataFrame:
    """Medication feed with a parsed administration time, partitioned by ingest month."""
    return _refresh_one(spark, root, "silver_medications")


def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    """Patient dimension: one member per patient id with a dense key."""
    return _refresh_one(spark, root, "dim_patient")


def dim_provider(spark: SparkSession, root: str) -> DataFrame:
    """Provider dimension of the providers of kept encounters."""
    return _refresh_one(spark, root, "dim_provider")


def dim_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis dimension of normalized codes with their category."""
    return _refresh_one(spark, root, "dim_diagnosis")


def dim_medication(spark: SparkSession, root: str) -> DataFrame:
    """Medication dimension of normalized (drug, route) pairs."""
    return _refresh_one(spark, root, "dim_medication")


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension, 2010-01-01 to 2035-12-31."""
    return _refresh_one(spark, root, "dim_time")


def fact_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Encounter fact, rebuilt together with the dimensions it references."""
    return _refresh_one(spark, root, "fact_encounter")


def fact_medication_admin(spark: SparkSession, root: str) -> DataFrame:
    """Medication administration fact, rebuilt after fact_encounter and the dimensions."""
    return _refresh_one(spark, root, "fact_medication_admin")


def refresh_warehouse(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One full refresh; returns the row count of each of the ten tables."""
    out = _output(spark, "warehouse", out_root)
    return warehouse.row_counts(warehouse.refresh_warehouse(spark, read_feeds(spark, root), out))


def register_tables(spark: SparkSession, root: str, database: str = "carestar_gold") -> DataFrame:
    """Refresh, then expose the seven gold tables to SQL in ``database``."""
    out = scratch_path(spark, "warehouse")
    warehouse.refresh_warehouse(spark, read_feeds(spark, root), out)
    locations = {t: warehouse.table_location(out, t) for t in schemas.GOLD_TABLES}
    return catalog.register_tables(spark, database, locations)


def star_schema_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, then check key uniqueness, key resolution and completeness."""
    out = scratch_path(spark, "warehouse")
    tables = warehouse.refresh_warehouse(spark, read_feeds(spark, root), out)
    return warehouse.star_schema_integrity(tables)


def deidentified_warehouse(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Refresh, then write a copy of the star schema without identities; returns its encounters.

    Copies made with the same secret can be linked; by default each gets a
    secret of its own that is not kept.
    """
    from carestar.plans.sharing import deidentified_warehouse as share, shared_encounters
    tables = warehouse.refresh_warehouse(spark, read_feeds(spark, root), scratch_path(spark, "warehouse"))
    return shared_encounters(share(spark, tables, scratch_path(spark, "shared_warehouse"),
                                   secret or secrets.token_hex(32)))


def quarantine_rejected_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Write the encounter rows silver cleaning drops, with the reason,
    to a quarantine table beside silver encounters."""
    out = scratch_path(spark, "silver")
    enc = read_feed(spark, root, "encounters")
    write_table(silver.silver_encounters(enc, DEFAULT_RUN_TS), f"{out}/silver_encounters",
                schemas.SILVER_ENCOUNTERS, schemas.SILVER_PARTITIONS)
    rejected = silver.rejected_encounters(enc)
    return write_table(rejected, f"{out}/silver_encounters_rejected", rejected.schema)


# ---- reports over the star ---------------------------------------------------

def diagnosis_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Encounter count, bed days and total cost per diagnosis category."""
    s = star_of(spark, root)
    return reports.diagnosis_category_summary(s.encounter_measures)


def cost_by_diagnosis_code(spark: SparkSession, root: str) -> DataFrame:
    """Volume, patients, stay and cost statistics per diagnosis code."""
    return reports.cost_by_diagnosis_code(star_of(spark, root).encounters_by_patient, "patient_member")


def monthly_encounter_trend(spark: SparkSession, root: str) -> DataFrame:
    """Encounters, patients, bed days and cost per admission month."""
    s = star_of(spark, root)
    return reports.monthly_encounter_trend(s.encounters_by_patient, s.dim_time, "patient_member")


def length_of_stay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per stay length with shares and cumulative shares."""
    return reports.length_of_stay_distribution(star_of(spark, root).encounter_measures)


def weekend_admission_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of weekend admissions per diagnosis category."""
    s = star_of(spark, root)
    return reports.weekend_admission_share(s.encounter_measures, s.dim_time)


def quarterly_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and cost by year, quarter and category with subtotals."""
    s = star_of(spark, root)
    return reports.quarterly_cost_rollup(s.encounter_measures, s.dim_time)


def provider_workload(spark: SparkSession, root: str) -> DataFrame:
    """Encounters, patients, bed days and cost per provider."""
    s = star_of(spark, root)
    return reports.provider_workload(s.encounters_by_patient, patient="patient_member")


def top_providers_by_cost(spark: SparkSession, root: str) -> DataFrame:
    """The ten providers with the highest total encounter cost."""
    s = star_of(spark, root)
    return reports.top_providers_by_cost(
        reports.provider_workload(s.encounters_by_patient, patient="patient_member"))


def patient_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: encounters, bed days, cost, administrations, first and last admission."""
    s = star_of(spark, root)
    return reports.patient_utilization(s.encounter_measures, s.medication_measures,
                                       s.patient_members, s.dim_time, key="patient_id")


def patients_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Patient counts by age band and gender."""
    return reports.patients_by_age_band(star_of(spark, root).patient_members)


def cost_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of encounter cost per category."""
    s = star_of(spark, root)
    return reports.cost_percentiles_by_category(s.encounter_measures)


def cost_outlier_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters billed above their category's 99th percentile cost."""
    s = star_of(spark, root)
    return reports.cost_outlier_encounters(s.encounter_measures)


def month_over_month_cost_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost against the calendar month before."""
    s = star_of(spark, root)
    return reports.month_over_month_cost_change(s.encounter_measures, s.dim_time)


def running_cost_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative cost and encounter number per patient in admission order."""
    s = star_of(spark, root)
    return reports.running_cost_per_patient(s.fact_encounter, s.dim_time)


def medication_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Administrations per normalized drug, route and month."""
    s = star_of(spark, root)
    return reports.medication_usage_by_month(s.medication_measures, None, s.dim_time)


def route_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mix of administration routes within each diagnosis category."""
    s = star_of(spark, root)
    return reports.route_mix_by_category(s.medication_measures, s.encounter_measures)


def polypharmacy_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters during which at least five different drugs were given."""
    s = star_of(spark, root)
    return reports.polypharmacy_encounters(s.medication_measures, None)


def zip3_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Patients, encounters and cost per three-digit postal prefix."""
    s = star_of(spark, root)
    return reports.zip3_utilization(s.patient_members, s.encounter_measures, key="patient_id")


def weekday_admission_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and mean stay by weekday of admission."""
    s = star_of(spark, root)
    return reports.weekday_admission_pattern(s.encounter_measures, s.dim_time)


def admissions_cube(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and bed days over every subset of (gender, category)."""
    return reports.admissions_cube(star_of(spark, root).encounters_by_patient)


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cost quantiles per category."""
    s = star_of(spark, root)
    return reports.approx_cost_quantiles(s.encounter_measures)


def approx_distinct_providers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct providers per category."""
    s = star_of(spark, root)
    return reports.approx_distinct_providers_by_category(s.encounter_measures,
                                                         provider="provider_id")


def approx_distinct_patients_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients admitted per month."""
    enc = read_feed(spark, root, "encounters")
    return reports.approx_distinct_patients_by_month(silver.silver_encounters(enc, DEFAULT_RUN_TS))


# ---- stays and administrations -------------------------------------------------

def _silver_encounters(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_encounters(read_feed(spark, root, "encounters"), DEFAULT_RUN_TS)


def readmissions_30d(spark: SparkSession, root: str) -> DataFrame:
    """Stays followed by another admission of the patient within 30 days."""
    return care.readmissions_30d(_silver_encounters(spark, root))


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Patients in house and admissions for every day of the covered period."""
    return care.daily_census(_silver_encounters(spark, root))


def census_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Stays in house per diagnosis category for every day of the covered period."""
    s = star_of(spark, root)
    return care.census_by_category(s.silver_encounters)


def episodes_of_care(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's overlapping or back-to-back stays merged into episodes."""
    return care.episodes_of_care(_silver_encounters(spark, root))


def first_administration_delay(spark: SparkSession, root: str) -> DataFrame:
    """Hours from admission to the first medication, per encounter."""
    meds = silver.silver_medications(read_feed(spark, root, "medications"), DEFAULT_RUN_TS)
    return care.first_administration_delay(_silver_encounters(spark, root), meds)


def medication_outside_stay(spark: SparkSession, root: str) -> DataFrame:
    """Administrations dated outside their encounter's stay."""
    return care.medication_outside_stay(read_feed(spark, root, "medications"),
                                        read_feed(spark, root, "encounters"))


def orphan_medications(spark: SparkSession, root: str) -> DataFrame:
    """Administrations not tied to a kept encounter, with the reason."""
    return care.orphan_medications(read_feed(spark, root, "medications"),
                                   read_feed(spark, root, "encounters"))


def late_arriving_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounter rows landing more than 30 days after the stay ended."""
    return care.late_arriving_encounters(read_feed(spark, root, "encounters"))


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's admissions, administrations and discharges as one numbered history."""
    from carestar.plans.journeys import patient_timeline as timeline
    meds = silver.silver_medications(read_feed(spark, root, "medications"), DEFAULT_RUN_TS)
    return timeline(_silver_encounters(spark, root), meds)


def drugs_given_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drugs given within a day of each other in the same stay, with their lift."""
    from carestar.plans.journeys import drugs_given_together as together
    return together(silver.silver_medications(read_feed(spark, root, "medications"), DEFAULT_RUN_TS))


def drug_stay_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean stay length with and without each drug, among stays alike in diagnosis, gender and age."""
    from carestar.plans.research import drug_stay_comparison as comparison
    s = star_of(spark, root)
    return comparison(s.silver_encounters, s.patient_members, s.silver_medications)


def stay_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each stay with its patient and medications, written as one JSON document per line and read back."""
    from carestar.plans.exchange import stay_documents as documents, write_documents
    s = star_of(spark, root)
    return write_documents(documents(s.silver_patients, s.silver_encounters, s.silver_medications),
                           scratch_path(spark, "stay_documents"))


# ---- billing -------------------------------------------------------------------

def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Why the cost in the encounter fact differs from what is billed now, line by line."""
    from carestar.plans.billing import billing_reconciliation as reconciliation
    return reconciliation(read_feed(spark, root, "encounters"))


def cost_development(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each admission month as known at the end of that month and of every later one."""
    from carestar.plans.billing import cost_development as development
    return development(read_feed(spark, root, "encounters"))


# ---- feed quality --------------------------------------------------------------

def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and unparseable values per column of the three feeds."""
    return quality.feed_quality_report(_feeds(spark, root))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies and re-sent or changed versions per feed."""
    return quality.repeated_rows_report(_feeds(spark, root))


def landing_lag_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile hours from event to landing per feed and month."""
    return quality.landing_lag_by_feed(read_feed(spark, root, "encounters"), read_feed(spark, root, "medications"))


def medication_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings per normalized drug name."""
    return quality.medication_name_variants(read_feed(spark, root, "medications"))


def patient_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids delivered with conflicting attribute versions."""
    sp = silver.silver_patients(read_feed(spark, root, "patients"), DEFAULT_RUN_TS)
    return quality.patient_version_conflicts(sp)


# ---- stored tables --------------------------------------------------------------

def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Column types, row count, files and bytes of each landed feed table."""
    from functools import reduce
    return reduce(DataFrame.unionByName, [
        catalog.profile_table(read_table(spark, root, t), t)
        for t in ("patients", "encounters", "medications")])


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """First three medication rows by landing time and id."""
    return catalog.preview_rows(read_feed(spark, root, "medications"),
                                ["received_at", "medication_admin_id"], 3)


# ---- history, merges and incremental loads ---------------------------------------

def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids linked into clusters through shared name, birth date and zip."""
    from carestar.plans.identity import patient_identity_clusters as clusters
    return clusters(silver.silver_patients(read_feed(spark, root, "patients"), DEFAULT_RUN_TS))


def golden_patients(spark: SparkSession, root: str) -> DataFrame:
    """One best record per person with the stays of all their ids; the map from
    patient ids to persons is written as a table."""
    from carestar.plans.identity import golden_patients as golden, person_map
    sp = silver.silver_patients(read_feed(spark, root, "patients"), DEFAULT_RUN_TS)
    persons = person_map(sp)
    persons = write_table(persons, scratch_path(spark, "person_map"), persons.schema)
    return golden(sp, persons, _silver_encounters(spark, root))


def scd2_dim_patient(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Patient history: one version per change of gender, birth date or zip."""
    from carestar.plans.history import merge_scd2
    sp = silver.silver_patients(read_feed(spark, root, "patients"), DEFAULT_RUN_TS)
    return merge_scd2(spark, sp, _output(spark, "scd2_dim_patient", out_root))


def upsert_silver_patients(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge patient deliveries, one batch per landing year, into the latest
    cleaned version of each patient."""
    from carestar.plans.history import apply_patient_batches, landing_cutoffs
    patients = read_feed(spark, root, "patients")
    return apply_patient_batches(spark, patients, _output(spark, "current_patients", out_root),
                                 landing_cutoffs(patients), DEFAULT_RUN_TS)


def incremental_silver_encounters(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Append landed encounter rows to silver encounters, one run per landing year."""
    from carestar.plans.history import append_encounter_runs, landing_cutoffs
    enc = read_feed(spark, root, "encounters")
    return append_encounter_runs(spark, enc, _output(spark, "silver_encounters", out_root),
                                 landing_cutoffs(enc))


def merge_fact_medication_admin(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Upsert administration batches (one per landing year) into a medication
    fact holding each administration once."""
    from carestar.plans.history import landing_cutoffs, merge_administrations
    s = star_of(spark, root)
    meds = read_feed(spark, root, "medications")
    return merge_administrations(spark, meds, s.dim_medication, s.dim_patient, s.encounter_measures,
                                 _output(spark, "merged_administrations", out_root), landing_cutoffs(meds), DEFAULT_RUN_TS)


def incremental_warehouse(spark: SparkSession, root: str, out_root: str | None = None,
                          cutoffs: list[dt.datetime] | None = None) -> DataFrame:
    """Bring the star schema up to date with what landed since the last run, one
    run for each cutoff (by default the last two new years and the last landing);
    returns the medication fact with names in place of keys."""
    from carestar.plans.history import landing_cutoffs
    from carestar.plans.incremental import StoredWarehouse, administrations_by_name, advance_warehouse
    feeds, out = read_feeds(spark, root), _output(spark, "current_warehouse", out_root)
    if cutoffs is None:
        landings = feeds.patients.select("received_at").unionAll(feeds.encounters.select("received_at")).unionAll(
            feeds.medications.select("received_at"))
        cutoffs = landing_cutoffs(landings)[-3:]
    for cutoff in cutoffs:
        advance_warehouse(spark, feeds, out, cutoff)
    return administrations_by_name(StoredWarehouse(spark, out).tables())


# ---- CSV feeds ---------------------------------------------------------------------

def read_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Records of the landed encounter CSV files, bound by each file's header."""
    from carestar.sources.csv_feed import parse_feed_files
    files = read_table(spark, root, "landed_files").where(F.col("feed") == "encounters")
    return parse_feed_files(files, "encounters")


def land_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Land the encounter feed as a headered CSV folder and read it back."""
    from carestar.sources.csv_feed import land_feed_csv as land
    enc = read_feed(spark, root, "encounters")
    text = enc.withColumn("received_at",
                          F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return land(text, scratch_path(spark, "landed_encounters"))


# ---- synthetic feeds -----------------------------------------------------------------

def generate_patients(spark: SparkSession, root: str, seed: int = 7, factor: int = 10) -> DataFrame:
    """Reproducible synthetic patients, ``factor`` for each id of the patient feed."""
    from carestar.plans.synthetic import generate_patients as gen
    return gen(read_feed(spark, root, "patients"), factor, seed, dt.date(2025, 12, 31))


def generate_encounters(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Reproducible synthetic stays for the patients of the patient feed."""
    from carestar.plans.synthetic import generate_encounters as gen
    return gen(read_feed(spark, root, "patients"), seed)


def generate_medications(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Reproducible synthetic administrations within the encounter feed's stays."""
    from carestar.plans.synthetic import generate_medications as gen
    return gen(read_feed(spark, root, "encounters"), seed)


# ---- models ------------------------------------------------------------------------------

def length_of_stay_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted stay length for the holdout encounters."""
    from carestar.plans.models import length_of_stay_model as model
    s = star_of(spark, root)
    return model(s.fact_encounter, s.dim_patient, s.dim_time)


def readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission risk score for every discharge."""
    from carestar.plans.models import readmission_features, readmission_risk_model as model
    s = star_of(spark, root)
    feats = readmission_features(care.readmissions_30d(s.silver_encounters), s.silver_encounters,
                                 s.patient_members, s.silver_medications)
    return model(feats)


# ---- streams -----------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, out_root: str | None) -> tuple[str, str]:
    base = _output(spark, name, out_root)
    return f"{base}/table", f"{base}/checkpoint"


def stream_silver_medications(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Continuous ingest of the medication feed into silver medications."""
    from carestar.streaming import jobs as streams
    return streams.stream_silver_medications(spark, root, *_stream_paths(spark, "stream_silver", out_root))


def stream_dedupe_administrations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The administration stream with re-sent messages dropped."""
    from carestar.streaming import jobs as streams
    return streams.stream_dedupe_administrations(spark, root, *_stream_paths(spark, "stream_dedupe", out_root))


def stream_hourly_administrations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Administrations per clock hour and route from the stream."""
    from carestar.streaming import jobs as streams
    return streams.stream_hourly_administrations(spark, root, *_stream_paths(spark, "stream_hourly", out_root))


def stream_late_administrations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Administrations that landed more than a day after they were given."""
    from carestar.streaming import jobs as streams
    return streams.stream_late_administrations(spark, root, *_stream_paths(spark, "stream_late", out_root))


def stream_encounter_costs_by_day(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Daily encounter counts and cost kept current from the encounter stream."""
    from carestar.streaming import jobs as streams
    return streams.stream_encounter_costs_by_day(spark, root, *_stream_paths(spark, "stream_costs", out_root))


def stream_patient_upserts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The patient feed applied as a stream of upserts."""
    from carestar.streaming import jobs as streams
    return streams.stream_patient_upserts(spark, root, *_stream_paths(spark, "stream_patients", out_root))


def stream_fact_medication_admin(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The medication fact kept current from the medication and encounter streams."""
    from carestar.streaming import jobs as streams
    out, ck = _stream_paths(spark, "stream_fact", out_root)
    return streams.stream_fact_medication_admin(spark, root, read_feed(spark, root, "patients"),
                                                out, ck)
