"""The star schema advanced run by run against one full build of everything landed."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carestar.functions.dates import within
from carestar.plans import incremental
from carestar.plans.star import build_star, read_feeds
from conftest import data_dir

UTC = dt.timezone.utc
END = dt.datetime(2100, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def feeds(spark):
    return read_feeds(spark, data_dir("odd"))


def encounters_by_name(tables):
    return (tables["fact_encounter"].join(tables["dim_patient"].select("patient_id", "patient_key"), "patient_key", "left")
            .join(tables["dim_provider"], "provider_key", "left").drop("patient_key", "provider_key"))


def contents(tables):
    """Rows of every table, with names in place of surrogate keys and without ingest times."""
    views = {name: df.drop("ingested_at", "ingest_year", "ingest_month", "patient_key", "provider_key", "diagnosis_key", "medication_key")
             for name, df in tables.items() if name not in incremental.FACT_IDS}
    views |= {"encounters": encounters_by_name(tables), "administrations": incremental.administrations_by_name(tables)}
    return {name: Counter(map(tuple, df.select(*sorted(df.columns)).collect())) for name, df in views.items()}


@pytest.fixture(scope="module")
def expected(spark, feeds):
    return contents(build_star(spark, feeds).tables())


def files_below(folder):
    return {os.path.join(d, name) for d, _, names in os.walk(folder) for name in names}


def test_stopped_run_is_repaired_by_running_again(spark, feeds, expected, monkeypatch):
    root, write = tempfile.mkdtemp(prefix="current-"), incremental.write_batch
    incremental.advance_warehouse(spark, feeds, root, dt.datetime(2024, 1, 1, tzinfo=UTC))
    for stop in (3, 8, 11):
        left = [stop]

        def stopping(df, path, name):
            if not left[0]:
                raise RuntimeError("stopped by the test")
            left[0] -= 1
            write(df, path, name)

        monkeypatch.setattr(incremental, "write_batch", stopping)
        with pytest.raises(RuntimeError):
            incremental.advance_warehouse(spark, feeds, root, END if stop != 3 else dt.datetime(2024, 9, 1, tzinfo=UTC))
    monkeypatch.undo()
    assert contents(incremental.advance_warehouse(spark, feeds, root, END)) == expected


def test_patient_and_encounter_that_land_after_the_administration(spark, feeds):
    # Made-up rows: the stay lands a day after its medication, the patient a day after that.
    def landed(df, day, **values):
        given = [F.lit(values.get(c)).cast("string").alias(c) for c in df.columns if c != "received_at"]
        return spark.range(1).select(*given, F.lit(dt.datetime(2024, 1, day, tzinfo=UTC)).alias("received_at"))

    late = incremental.Feeds(
        landed(feeds.patients, 3, patient_id="p", dob="1980-01-01"),
        landed(feeds.encounters, 2, encounter_id="e", patient_id="p", admit_date="2024-01-01", discharge_date="2024-01-02"),
        landed(feeds.medications, 1, medication_admin_id="m", encounter_id="e", patient_id="p"))
    root, seen = tempfile.mkdtemp(prefix="current-"), []
    for day in (1, 2, 3):
        tables = incremental.advance_warehouse(spark, late, root, dt.datetime(2024, 1, day, tzinfo=UTC))
        row = incremental.administrations_by_name(tables).collect()
        seen.append([(r.encounter_id, r.patient_id) for r in row])
    assert seen == [[(None, None)], [("e", None)], [("e", "p")]]
    assert [r.patient_id for r in encounters_by_name(tables).collect()] == ["p"]


def test_members_keep_their_keys_when_their_patients_land_again(spark, feeds):
    # Made-up rows: a patient without id and one with a changed birth date land twice, then a new one; a stay has no patient.
    def landed(df, *rows):
        names = [c for c in df.columns if c != "received_at"]
        text = [(*(values.get(c) for c in names), dt.datetime(2024, 1, day, tzinfo=UTC)) for day, values in rows]
        return spark.createDataFrame(text, ", ".join(f"{c} string" for c in names) + ", received_at timestamp")

    some = incremental.Feeds(
        landed(feeds.patients, (1, {"gender": "F"}), (1, {"patient_id": "p", "dob": "1980-01-01"}), (1, {"patient_id": "q"}),
               (2, {"gender": "A"}), (2, {"patient_id": "p", "dob": "1970-01-01"}), (2, {"patient_id": "p", "dob": "1970-01-01"}),
               (3, {"patient_id": "r"})),
        landed(feeds.encounters, *[(1, {"encounter_id": e, "patient_id": p, "admit_date": "2024-01-01", "discharge_date": "2024-01-02"})
                                   for e, p in (("e", "p"), ("e", "r"), ("f", None))]),
        landed(feeds.medications, (1, {"medication_admin_id": "m", "encounter_id": "e", "patient_id": "r"}),
               (1, {"medication_admin_id": "n"}), (2, {"medication_admin_id": "n", "encounter_id": "f", "patient_id": "p"})))
    root, keys = tempfile.mkdtemp(prefix="current-"), []
    for day in (1, 2, 3):
        tables = incremental.advance_warehouse(spark, some, root, dt.datetime(2024, 1, day, tzinfo=UTC))
        keys.append({r.patient_id: r.patient_key for r in tables["dim_patient"].collect()})
    assert keys == [{None: 0, "p": 1, "q": 2}, {None: 0, "p": 1, "q": 2}, {None: 0, "p": 1, "q": 2, "r": 3}]
    members = {r.patient_id: (r.gender, r.dob) for r in tables["dim_patient"].collect()}
    assert members == {None: ("F", None), "p": (None, dt.date(1970, 1, 1)), "q": (None, None), "r": (None, None)}
    whole = contents(build_star(spark, some).tables())
    assert {name: rows for name, rows in contents(tables).items() if name != "dim_patient"} == {
        name: rows for name, rows in whole.items() if name != "dim_patient"}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_members_are_found_in_one_scan(spark, feeds):
    root = tempfile.mkdtemp(prefix="current-")
    incremental.advance_warehouse(spark, feeds, root, dt.datetime(2023, 5, 1))
    assert plan(incremental.StoredWarehouse(spark, root).patient_members()).count("FileScan") == 1


def test_tables_without_batches_cost_no_join(spark, feeds):
    stored = incremental.StoredWarehouse(spark, tempfile.mkdtemp(prefix="current-"))
    later = feeds.encounters.join(stored.batches("dim_patient"), "patient_id", "left_semi")
    assert "Join" not in plan(later) and later.count() == 0


def test_rows_of_a_run_are_chosen_in_the_scan(feeds):
    rows = feeds.medications.where(within("received_at", 0, 1_700_000_000_000_000))
    pushed = plan(rows).partition("PushedFilters")[2]
    assert "GreaterThan(received" in pushed and "LessThanOrEqual(received_at" in pushed
