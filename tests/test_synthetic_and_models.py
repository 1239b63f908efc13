"""Synthetic feeds are reproducible and in range; the stay model beats its baseline."""

import datetime as dt

from pyspark.sql import functions as F

from carestar.plans import models, synthetic
from carestar.plans.star import build_star, read_feeds
from carestar.sources.feeds import read_feed
from conftest import data_dir


def test_generated_patients(spark):
    ids = spark.range(100).select(F.col("id").cast("string").alias("patient_id"))
    a = synthetic.generate_patients(ids, 5, seed=4)
    b = synthetic.generate_patients(ids.union(ids).repartition(6), 5, seed=4)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len({r.patient_id for r in rows}) == 500
    other = synthetic.generate_patients(ids, 5, seed=5)
    assert not {r.patient_id for r in rows} & {r.patient_id for r in other.collect()}
    for r in rows:
        assert (r.first_name, r.last_name) in synthetic.SYNTHETIC_NAMES
        assert r.gender in synthetic.SYNTHETIC_GENDERS and 10000 <= int(r.zip) <= 99999
        age_days = (dt.date(2026, 1, 15) - dt.date.fromisoformat(r.dob)).days
        assert synthetic.AGE_DAYS_MIN <= age_days <= synthetic.AGE_DAYS_MAX
    assert synthetic.generate_encounters(a.withColumn("received_at", F.current_timestamp())).count() >= 500


def test_generated_encounters_reproducible_and_in_range(spark):
    patients = read_feed(spark, data_dir("odd"), "patients")
    a = synthetic.generate_encounters(patients, seed=11)
    b = synthetic.generate_encounters(patients.repartition(7), seed=11)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("encounter_id").distinct().count() == a.count()
    per_patient = a.groupBy("patient_id").count()
    assert per_patient.agg(F.min("count"), F.max("count")).first() in [(1, 5), (1, 4), (2, 5)]
    assert per_patient.count() == patients.select("patient_id").distinct().count()
    rows = a.collect()
    for r in rows:
        admit, out = dt.date.fromisoformat(r.admit_date), dt.date.fromisoformat(r.discharge_date)
        assert dt.date(2022, 1, 1) <= admit <= dt.date(2025, 12, 31)
        assert 1 <= (out - admit).days <= 14
        assert 500 <= float(r.total_cost) <= 15000 and len(r.total_cost.split(".")[1]) == 2
        assert r.diagnosis_code in synthetic.SYNTHETIC_DIAGNOSIS_CODES


def test_generated_medications_within_stay(spark):
    enc = read_feed(spark, data_dir("odd"), "encounters")
    meds = synthetic.generate_medications(enc, seed=3)
    again = synthetic.generate_medications(enc.repartition(5), seed=3)
    assert sorted(meds.collect()) == sorted(again.collect())
    from carestar.functions.dates import lenient_date
    from carestar.plans.history import earliest_per_key
    firsts = earliest_per_key(enc, "encounter_id").select(
        "encounter_id", lenient_date("admit_date").alias("a"), lenient_date("discharge_date").alias("d"))
    at = F.to_timestamp("admin_timestamp")
    outside = meds.join(firsts, "encounter_id").where(
        (at < F.col("a").cast("timestamp")) | (at > F.col("d").cast("timestamp")) | F.col("a").isNull())
    assert outside.count() == 0
    kept = firsts.where(F.col("a").isNotNull() & F.col("d").isNotNull() & (F.col("d") >= F.col("a")))
    assert meds.select("encounter_id").distinct().count() == kept.count()
    for r in meds.collect():
        assert (r.med_name, r.dose) in synthetic.SYNTHETIC_MEDICATIONS
        assert r.route in synthetic.SYNTHETIC_ROUTES


def test_readmission_features_ignore_the_future_and_risk_ranks_later_discharges(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from carestar.plans import care
    s = build_star(spark, read_feeds(spark, data_dir("sf0.01")))

    def features(encounters):
        return models.readmission_features(care.readmissions_30d(encounters), encounters, s.patient_members,
                                           s.silver_medications)

    until = "discharge_date <= '2024-06-30'"
    everything = features(s.silver_encounters)
    early = features(s.silver_encounters.where(until)).drop("readmitted")  # only the label may look ahead
    assert early.count() > 1000
    assert early.exceptAll(everything.where(until).drop("readmitted")).count() == 0
    held_out = models.readmission_risk_model(everything).where("held_out").select(
        F.col("readmitted").cast("double").alias("label"), F.col("risk").alias("rawPrediction"))
    assert BinaryClassificationEvaluator().evaluate(held_out) > 0.55


def test_stay_model_not_worse_than_code_median(spark):
    s = build_star(spark, read_feeds(spark, data_dir("sf0.01")))
    ex = models.stay_examples(s.fact_encounter, s.dim_patient, s.dim_time)
    pred = models.length_of_stay_model(s.fact_encounter, s.dim_patient, s.dim_time)
    first = F.lower(F.substring("encounter_id", 1, 1))
    hold = ex.where(first.isin("e", "f"))
    train = ex.where(~first.isin("e", "f"))
    med = train.groupBy("diagnosis_code").agg(F.percentile("label", 0.5).alias("m"))
    base = hold.join(med, hold["diagnosis_code"].eqNullSafe(med["diagnosis_code"]), "left") \
        .agg(F.avg(F.abs(F.coalesce("m", F.lit(0.0)) - F.col("label")))).first()[0]
    labels = hold.select("encounter_id", "label").distinct()
    assert pred.count() == hold.count()
    err = pred.join(labels, "encounter_id").agg(F.avg(F.abs(F.col("predicted_days") - F.col("label")))).first()[0]
    assert err <= 1.02 * base
