"""Keeping tables current across deliveries: upserts, appends and history.

Merges are expressed as set operations: the stored rows and a new batch are
unioned and the surviving row of each key is picked with an aggregate
(``max_by`` on the landing time), which combines partially on every executor
before the shuffle. The choice depends only on the rows, never on batch
order, so re-applying a batch changes nothing. A merge writes its batch alone;
the choice is made on reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from carestar import schemas
from carestar.functions.dates import within
from carestar.functions.ids import restore, shorten
from carestar.plans import facts
from carestar.plans.silver import silver_encounters, silver_medications, silver_patients
from carestar.session import ensure_checkpoint_dir
from carestar.sources.batches import finished_batches, newest_rows, read_batches, write_batch

CURRENT_PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "dob", "gender", "zip",
                           "received_at"]


def latest_per_key(df: DataFrame, key: str, order: str = "received_at") -> DataFrame:
    """The row with the greatest ``order`` for each ``key`` (ties are identical rows)."""
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*cols), F.col(order)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def earliest_per_key(df: DataFrame, key: str, order: str = "received_at") -> DataFrame:
    cols = [c for c in df.columns if c != key]
    best = F.min_by(F.struct(*cols), F.col(order)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in cols])


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Merge a batch into a table holding the latest row per key."""
    merged = batch if current is None else current.unionByName(batch)
    return latest_per_key(merged, key)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(value: dt.datetime) -> int:
    """Microseconds since 1970 UTC; a time without zone is UTC."""
    value = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return (value - _EPOCH) // dt.timedelta(microseconds=1)


def landing_cutoffs(df: DataFrame, column: str = "received_at") -> list[dt.datetime]:
    """Run cutoffs at each new year (UTC) of landing time, ending at the last landing."""
    row = df.agg(F.min(F.unix_micros(column)).alias("lo"), F.max(F.unix_micros(column)).alias("hi")).first()
    if row.lo is None:
        return []
    lo, hi = (_EPOCH + dt.timedelta(microseconds=m) for m in row)
    return [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in range(lo.year + 1, hi.year + 1)] + [hi]


def _merge_batches(spark: SparkSession, rows: DataFrame, root: str, schema: T.StructType, key: str,
                   cutoffs: list[dt.datetime]) -> DataFrame:
    """Merge rows into a table of the latest row per key, one batch for each span of landing time
    that ends at a cutoff.

    Batches may come in any order, older ones too. A batch is named by the
    count and hash sum of its rows, so one that was merged already is not
    written again.
    """
    ends = sorted(set(map(_micros, cutoffs)))
    landed = F.unix_micros("received_at")
    span = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < landed)) if ends else F.lit(0)
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    found = rows.where(span < len(ends)).groupBy(span.alias("span")).agg(F.count("*").alias("n"), digest.alias("digest"))
    merged = finished_batches(spark, root)
    ids = [c for c in schema.fieldNames() if c.endswith("_id")]

    def latest(some: DataFrame) -> DataFrame:
        return restore(latest_per_key(shorten(some, *ids), key), *ids).select(*schema.fieldNames())

    for batch in sorted(found.collect()):  # one row for each cutoff
        name = f"{batch.n}_{batch.digest}"
        if name not in merged:
            taken = (within("received_at", ends[batch.span - 1], ends[batch.span]) if batch.span
                     else F.isnull("received_at") | within("received_at", None, ends[0]))
            write_batch(latest(rows.where(taken)), root, name)
    return latest(read_batches(spark, root, schema).drop("batch"))


def apply_patient_batches(spark: SparkSession, patients: DataFrame, table_root: str,
                          cutoffs: list[dt.datetime], run_ts) -> DataFrame:
    """Merge the patient feed into the current-patient table batch by batch.

    Batches may come in any order; running again after a stop continues with
    those that are not merged yet.
    """
    cleaned = silver_patients(patients, run_ts).select(*CURRENT_PATIENT_COLUMNS)
    return _merge_batches(spark, cleaned, table_root, schemas.CURRENT_PATIENTS, "patient_id", cutoffs)


def append_encounter_runs(spark: SparkSession, encounters: DataFrame, table_root: str,
                          cutoffs: list[dt.datetime]) -> DataFrame:
    """Append newly landed encounter rows to silver encounters, run by run.

    Each run cleans the rows landed after the stored mark and up to its
    cutoff and writes them as a batch named by its own mark, the greatest
    landing time it took. A run that stops midway is redone in full, so no row
    is lost or doubled.
    """
    landed = F.unix_micros("received_at")
    for cutoff in map(_micros, cutoffs):
        mark = max(map(int, finished_batches(spark, table_root)), default=None)
        taken = encounters.where(landed <= cutoff)
        if mark is not None:
            taken = taken.where(landed > mark)
        greatest = taken.agg(F.max(landed)).first()[0]
        if greatest is not None:
            write_batch(silver_encounters(taken, dt.datetime.now(dt.timezone.utc)), table_root, greatest)
    return read_batches(spark, table_root, schemas.SILVER_ENCOUNTERS).drop("batch")


def scd2_versions(observations: DataFrame) -> DataFrame:
    """Versions from distinct (patient_id, received_at, gender, dob, zip) rows.

    A version is a maximal run of consecutive rows (in landing order) with
    equal attributes, NULL equal to NULL. The scan is segmented by landing
    day so that no window holds more than one patient-day of rows: runs are
    found inside each (patient, day), a day's first row is compared with the
    previous day's last row through a table with one row per (patient, day),
    and version numbers add each day's running count of versions before it.
    """
    attrs = F.struct("gender", "dob", "zip")
    obs = observations.withColumn("_day", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))
    in_day = Window.partitionBy("patient_id", "_day").orderBy("received_at")
    by_day = Window.partitionBy("patient_id").orderBy("_day")
    obs = obs.withColumn("_prev_in_day", F.lag(attrs).over(in_day))
    day_last = (obs.groupBy("patient_id", "_day")
                .agg(F.max_by(attrs, F.col("received_at")).alias("_last"))
                .withColumn("_prev_day_last", F.lag("_last").over(by_day))
                .select("patient_id", "_day", "_prev_day_last"))
    prev = F.when(F.col("_prev_in_day").isNull(), F.col("_prev_day_last")).otherwise(F.col("_prev_in_day"))
    starts = (obs.join(day_last, ["patient_id", "_day"], "inner")
              .where(prev.isNull() | ~prev.eqNullSafe(attrs))
              .select("patient_id", "_day", "gender", "dob", "zip",
                      F.col("received_at").alias("valid_from")))
    in_day_starts = Window.partitionBy("patient_id", "_day").orderBy("valid_from")
    starts = starts.withColumn("_k", F.row_number().over(in_day_starts)) \
                   .withColumn("_next_in_day", F.lead("valid_from").over(in_day_starts))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = (starts.groupBy("patient_id", "_day")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("valid_from").alias("_first"))
            .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("_next_day_first", F.lead("_first").over(by_day))
            .select("patient_id", "_day", "_offset", "_next_day_first"))
    return (starts.join(days, ["patient_id", "_day"], "inner")
            .select("patient_id", (F.col("_offset") + F.col("_k")).cast("int").alias("version"),
                    "gender", "dob", "zip", "valid_from",
                    F.coalesce("_next_in_day", "_next_day_first").alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def patient_observations(silver: DataFrame) -> DataFrame:
    return silver.select("patient_id", "received_at", "gender", "dob", "zip").distinct()


def merge_scd2(spark: SparkSession, silver: DataFrame, table_root: str) -> DataFrame:
    """Keep the patient history across runs.

    Two tables are stored: the distinct deliveries and the versions. A run
    adds the deliveries not seen before and derives anew the versions of their
    patients alone, so a rerun on the same input writes nothing and late
    deliveries land in their place in time. Versions are written first: a run
    that stops between the two is repaired by running again.
    """
    ensure_checkpoint_dir(spark)
    seen, history = f"{table_root}/observations", f"{table_root}/versions"
    done = finished_batches(spark, seen)
    known = read_batches(spark, seen, schemas.PATIENT_OBSERVATIONS).drop("batch")
    new = patient_observations(silver).subtract(known).checkpoint()
    if not new.isEmpty():
        changed, number = new.select("patient_id").distinct(), str(len(done) + 1)
        write_batch(scd2_versions(known.join(changed, "patient_id", "left_semi").unionByName(new)), history, number)
        write_batch(new, seen, number)
        done.add(number)
    versions = read_batches(spark, history, schemas.PATIENT_VERSIONS, done)
    return newest_rows(versions, "patient_id").select(*schemas.PATIENT_VERSIONS.fieldNames())


def merge_administrations(spark: SparkSession, medications: DataFrame, dim_medication: DataFrame,
                          dim_patient: DataFrame, encounters: DataFrame, table_root: str,
                          cutoffs: list[dt.datetime], run_ts) -> DataFrame:
    """Merge the medication feed batch by batch into a stored table that holds
    each administration once, from its copy that landed last, and return its fact.

    Columns are those of fact_medication_admin. Batches may come in any order;
    one that was merged already changes nothing, so a stopped merge simply runs
    again. The table keeps natural ids and the keys are looked up on reading,
    so dimensions may be numbered anew between runs.
    """
    merged = _merge_batches(spark, medications, table_root, schemas.feed_schema("medications"), "medication_admin_id", cutoffs)
    return facts.fact_medication_admin(silver_medications(merged, run_ts), dim_medication, dim_patient, encounters,
                                       distinct_encounters=True)
