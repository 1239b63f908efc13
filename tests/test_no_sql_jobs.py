"""Jobs without reference SQL: approximations within their bounds, profiles,
previews, drifted batches and the risk model on held-out discharges."""

import tempfile

from pyspark.sql import functions as F

from carestar import jobs, schemas
from carestar.plans import reports
from carestar.plans.star import build_star, read_feeds
from carestar.sources import catalog
from carestar.sources.feeds import read_feed
from carestar.sources.parquet import read_conformed
from conftest import data_dir


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    s = build_star(spark, read_feeds(spark, root))
    approx = {(r.year, r.month): r.approx_patients
              for r in jobs.approx_distinct_patients_by_month(spark, root).collect()}
    exact = {(r.y, r.m): r.n for r in s.silver_encounters.groupBy(
        F.year("admit_date").alias("y"), F.month("admit_date").alias("m"))
        .agg(F.countDistinct("patient_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    prov = {r.diagnosis_category: r for r in jobs.approx_distinct_providers_by_category(spark, root).collect()}
    exact_prov = {r.diagnosis_category: (r.e, r.p) for r in reports.with_category(
        s.fact_encounter).groupBy("diagnosis_category")
        .agg(F.count(F.lit(1)).alias("e"), F.countDistinct("provider_key").alias("p")).collect()}
    for cat, (e, p) in exact_prov.items():
        assert prov[cat].encounters == e and abs(prov[cat].approx_providers - p) <= 0.05 * p


def test_approx_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    s = build_star(spark, read_feeds(spark, root))
    costs = {}
    for r in reports.with_category(s.fact_encounter).select(
            "diagnosis_category", "total_cost").collect():
        if r.total_cost is not None:
            costs.setdefault(r.diagnosis_category, []).append(r.total_cost)
    for r in jobs.approx_cost_quantiles(spark, root).collect():
        vals = sorted(costs.get(r.diagnosis_category, []))
        assert r.costed == len(vals)
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            target = q * (n - 1)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_profile_and_preview(spark):
    root = data_dir("odd")
    prof = {r.column_name: r for r in jobs.profile_table(spark, root).where("table_name = 'medications'").collect()}
    assert [prof[c].position for c in schemas.feed_schema("medications").fieldNames()] == list(range(1, 9))
    assert prof["received_at"].data_type == "timestamp" and prof["dose"].data_type == "string"
    n = read_feed(spark, root, "medications").count()
    assert {r.row_count for r in prof.values()} == {n}
    assert all(r.file_count >= 1 and r.byte_count > 0 for r in prof.values())
    meds = read_feed(spark, root, "medications")
    expected = sorted(meds.collect(), key=lambda r: (r.received_at is not None, r.received_at,
                                                     r.medication_admin_id is not None, r.medication_admin_id))[:3]
    for df in (meds, meds.repartition(7)):
        assert catalog.preview_rows(df, ["received_at", "medication_admin_id"], 3).collect() == expected


def test_read_conformed_drifted_batches(spark):
    out = tempfile.mkdtemp(prefix="drift-")
    base = {c: None for c in schemas.SILVER_ENCOUNTERS.fieldNames()}
    rows_text = [("E1", "2025", " 7"), ("E2", "x", ""), ("E3", " 2024 ", "12")]
    spark.createDataFrame(rows_text, "encounter_id string, ingest_year string, ingest_month string") \
        .write.parquet(f"{out}/a")
    spark.createDataFrame([("E4", 2025, 1)], "encounter_id string, ingest_year bigint, ingest_month int") \
        .write.parquet(f"{out}/b")
    got = read_conformed(spark, [f"{out}/a", f"{out}/b"], schemas.SILVER_ENCOUNTERS)
    assert got.columns == list(base)
    assert got.schema == schemas.SILVER_ENCOUNTERS
    assert sorted((r.encounter_id, r.ingest_year, r.ingest_month) for r in got.collect()) == [
        ("E1", 2025, 7), ("E2", None, None), ("E3", 2024, 12), ("E4", 2025, 1)]


def test_readmission_risk_scores_every_discharge_and_separates(spark):
    root = data_dir("sf0.01")
    scored = jobs.readmission_risk_model(spark, root)
    stays = jobs.readmissions_30d(spark, root)
    assert scored.count() == stays.count()
    assert scored.where("risk < 0 OR risk > 1 OR risk IS NULL").count() == 0
    # In-sample check: readmitted discharges score higher on average. (The
    # last 30 days are scored but not trained on; their labels are censored.)
    means = {r.readmitted: r.r for r in scored.groupBy("readmitted").agg(F.avg("risk").alias("r")).collect()}
    assert means[True] > means[False]
