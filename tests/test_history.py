"""Upserts, appends and history tables: any split, reapplied batches, restarts."""

import datetime as dt
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carestar.plans import history
from carestar.plans.silver import silver_encounters, silver_patients
from carestar.sources.batches import finished_batches
from carestar.sources.feeds import read_feed
from conftest import data_dir

RUN = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def rows(df, order):
    return Counter(tuple(r) for r in df.select(*order).collect())


def test_patient_upserts_independent_of_split_and_reapply(spark):
    feed = read_feed(spark, data_dir("odd"), "patients")
    cols = history.CURRENT_PATIENT_COLUMNS
    expected = rows(history.latest_per_key(silver_patients(feed, RUN).select(*cols), "patient_id"), cols)
    yearly = history.landing_cutoffs(feed)
    few = [dt.datetime(2024, 6, 1, tzinfo=UTC), yearly[-1]]
    for cutoffs in (yearly, few, [yearly[-1]]):
        root = tempfile.mkdtemp(prefix="upsert-")
        got = history.apply_patient_batches(spark, feed, root, cutoffs, RUN)
        assert rows(got, cols) == expected
        # Running again (a restart after the last batch) changes nothing.
        again = history.apply_patient_batches(spark, feed, root, cutoffs, RUN)
        assert rows(again, cols) == expected
    assert len(expected) == feed.select("patient_id").distinct().count()


def test_upsert_ignores_older_batch(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "patients")
    cols = history.CURRENT_PATIENT_COLUMNS
    cleaned = silver_patients(feed, RUN).select(*cols)
    late = history.upsert_latest(None, cleaned, "patient_id")
    older = cleaned.where(F.col("received_at") < F.lit(dt.datetime(2023, 1, 1)))
    assert rows(history.upsert_latest(late, older, "patient_id"), cols) == rows(late, cols)


def test_incremental_runs_resume_without_loss_or_doubling(spark):
    feed = read_feed(spark, data_dir("odd"), "encounters")
    keep = ["encounter_id", "patient_id", "admit_date", "discharge_date", "total_cost", "received_at"]
    expected = rows(silver_encounters(feed, RUN), keep)
    cutoffs = history.landing_cutoffs(feed)
    root = tempfile.mkdtemp(prefix="appends-")
    # A first job stops after two runs; the restarted job finishes the rest.
    history.append_encounter_runs(spark, feed, root, cutoffs[:2])
    got = history.append_encounter_runs(spark, feed, root, cutoffs)
    assert rows(got, keep) == expected
    assert rows(history.append_encounter_runs(spark, feed, root, cutoffs), keep) == expected


def test_scd2_rerun_adds_no_version(spark):
    feed = read_feed(spark, data_dir("odd"), "patients")
    sp = silver_patients(feed, RUN)
    root = tempfile.mkdtemp(prefix="scd2-")
    first = rows(history.merge_scd2(spark, sp, root), ["patient_id", "version", "valid_from"])
    second = history.merge_scd2(spark, sp, root)
    assert rows(second, ["patient_id", "version", "valid_from"]) == first
    current = second.where("is_current").groupBy("patient_id").count()
    assert current.where("count <> 1").count() == 0
    assert current.count() == feed.select("patient_id").distinct().count()


def test_scd2_versions_match_brute_force_with_hot_patient(spark):
    import random
    rnd = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        pid = "HOT" if i % 2 else f"P{rnd.randint(0, 20)}"
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 40), minutes=rnd.randint(0, 59))
        rows.append((pid, ts, rnd.choice(["M", "F", None]), rnd.choice([dt.date(1990, 1, 1), None]),
                     rnd.choice(["02139", "10001"])))
    # Deliveries of one id at one instant are identical, as in the feeds.
    rows = list({(r[0], r[1]): r for r in rows}.values())
    obs = spark.createDataFrame(rows, "patient_id string, received_at timestamp, gender string, "
                                      "dob date, zip string").distinct()
    got = {(r.patient_id, r.version): (r.valid_from, r.valid_to, r.gender, r.dob, r.zip, r.is_current)
           for r in history.scd2_versions(obs).collect()}
    expected = {}
    for pid in {r[0] for r in rows}:
        mine = sorted({r for r in rows if r[0] == pid}, key=lambda r: r[1])
        starts = [r for k, r in enumerate(mine) if k == 0 or mine[k - 1][2:] != r[2:]]
        for v, r in enumerate(starts):
            nxt = starts[v + 1][1] if v + 1 < len(starts) else None
            expected[(pid, v + 1)] = (r[1], nxt, r[2], r[3], r[4], nxt is None)
    assert got == expected


def test_older_batch_after_a_newer_one_loses_nobody(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "patients")
    cols = history.CURRENT_PATIENT_COLUMNS
    expected = rows(history.latest_per_key(silver_patients(feed, RUN).select(*cols), "patient_id"), cols)
    last, middle = history.landing_cutoffs(feed)[-1], F.lit("2024-06-01").cast("timestamp")
    root = tempfile.mkdtemp(prefix="upsert-")
    history.apply_patient_batches(spark, feed.where(F.col("received_at") > middle), root, [last], RUN)
    got = history.apply_patient_batches(spark, feed.where(F.col("received_at") <= middle), root, [last], RUN)
    assert rows(got, cols) == expected


def test_cutoff_ahead_of_the_data_skips_no_later_rows(spark):
    feed = read_feed(spark, data_dir("sf0.001"), "encounters")
    keep = ["encounter_id", "admit_date", "total_cost", "received_at"]
    ahead = dt.datetime(2100, 1, 1, tzinfo=UTC)
    root = tempfile.mkdtemp(prefix="appends-")
    history.append_encounter_runs(spark, feed.where("received_at <= timestamp'2024-06-01'"), root, [ahead])
    got = history.append_encounter_runs(spark, feed, root, [ahead])
    assert rows(got, keep) == rows(silver_encounters(feed, RUN), keep)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_incremental_loads_in_any_driver_time_zone(spark, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        feed = read_feed(spark, data_dir("odd"), "encounters")
        got = history.append_encounter_runs(spark, feed, tempfile.mkdtemp(prefix="appends-"), history.landing_cutoffs(feed))
        assert got.count() == silver_encounters(feed, RUN).count()
        patients = read_feed(spark, data_dir("odd"), "patients")
        current = history.apply_patient_batches(spark, patients, tempfile.mkdtemp(prefix="upsert-"),
                                                history.landing_cutoffs(patients), RUN)
        assert current.count() == patients.select("patient_id").distinct().count()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_scd2_history_takes_late_deliveries_in_their_place(spark):
    sp = silver_patients(read_feed(spark, data_dir("odd"), "patients"), RUN)
    cols = ["patient_id", "version", "gender", "dob", "zip", "valid_from", "valid_to", "is_current"]
    root, early = tempfile.mkdtemp(prefix="scd2-"), F.col("received_at") < F.lit("2024-06-01").cast("timestamp")
    history.merge_scd2(spark, sp.where(~early), root)
    got = history.merge_scd2(spark, sp.where(early), root)
    assert rows(got, cols) == rows(history.scd2_versions(history.patient_observations(sp)), cols)


def test_merged_administrations_resume_and_add_nothing_twice(spark):
    from carestar.plans.star import build_star, read_feeds
    s = build_star(spark, read_feeds(spark, data_dir("odd")))
    meds = read_feed(spark, data_dir("odd"), "medications")
    root, cutoffs = tempfile.mkdtemp(prefix="fact-"), history.landing_cutoffs(meds)[-2:]

    def merge(cutoffs):
        return history.merge_administrations(spark, meds, s.dim_medication, s.dim_patient, s.encounter_measures, root,
                                             cutoffs, RUN)

    merge(cutoffs[:1])  # a first job stops here
    got = merge(cutoffs)
    assert got.count() == meds.select("medication_admin_id").distinct().count()
    before = finished_batches(spark, root)
    assert rows(merge(cutoffs), got.columns) == rows(got, got.columns)
    assert finished_batches(spark, root) == before and len(before) == 2


def test_rows_of_a_batch_are_chosen_in_the_scan(spark, monkeypatch):
    # Made-up deliveries, one file for each year; the first has rows without an id or a landing time.
    from carestar.schemas import feed_schema
    schema, folder, root, read = feed_schema("medications"), tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="merge-"), []
    blank = dict.fromkeys(schema.fieldNames())
    landings = [dt.datetime(year, 6, 1, tzinfo=UTC) for year in (2022, 2023, 2024)]
    for landed in landings:
        some = [blank | {"medication_admin_id": id_, "dose": str(landed.year), "received_at": landed} for id_ in ("m", "m", f"n{landed.year}")]
        if landed == landings[0]:
            some += [blank | {"dose": "a", "received_at": landed}, blank | {"medication_admin_id": "o", "dose": "b"}]
        spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(folder)
    write = history.write_batch

    def counting(df, path, name):
        write(df, path, name)
        text = df._jdf.queryExecution().executedPlan().toString()
        read.append("LessThanOrEqual(received_at" in text.partition("PushedFilters")[2])

    monkeypatch.setattr(history, "write_batch", counting)
    got = history._merge_batches(spark, spark.read.schema(schema).parquet(folder), root, schema, "medication_admin_id", landings)
    assert read == [True] * 3
    assert Counter((r.medication_admin_id, r.dose) for r in got.collect()) == Counter(
        [("m", "2024"), ("n2022", "2022"), ("n2023", "2023"), ("n2024", "2024"), (None, "a"), ("o", None)])
