"""Predictive models trained and scored with Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from carestar.functions.dates import utc_date
from carestar.functions.text import normalize_upper
from carestar.plans.dimensions import diagnosis_category
from carestar.plans.reports import age_band, with_admit_calendar, with_category
from carestar.session import ensure_checkpoint_dir

# Candidate feature groups for the length-of-stay median model.
STAY_GROUPINGS = [
    ["diagnosis_code"],
    ["diagnosis_code", "age_band"],
    ["diagnosis_code", "gender"],
    ["diagnosis_code", "weekday"],
    ["diagnosis_code", "month"],
    ["diagnosis_category", "age_band"],
]


def stay_examples(fact_encounter: DataFrame, dim_patient: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Fact rows with an admission date, their label and allowed features."""
    f = with_category(fact_encounter.where(F.col("admit_date_key").isNotNull()))
    f = with_admit_calendar(f, dim_time, ["month", "day_of_week"], how="inner")
    f = f.join(dim_patient.select("patient_key", "age", "gender"), "patient_key", "left")
    return f.select("encounter_id", "diagnosis_code", "diagnosis_category",
                    age_band(F.col("age")).alias("age_band"), "gender", "month",
                    F.col("day_of_week").alias("weekday"),
                    F.col("length_of_stay_days").cast("double").alias("label"))


def _medians(train: DataFrame, grouping: list[str], name: str) -> DataFrame:
    """Rows and median label per group, the latter from a bounded-memory
    sketch (rank error under 1/10000 of the group)."""
    return train.groupBy(*[F.col(c).alias(f"_{name}_{c}") for c in grouping]).agg(
        F.count(F.lit(1)).alias(f"_{name}_n"), F.percentile_approx("label", 0.5, 10000).alias(f"_{name}"))


def _median(train: DataFrame) -> float:
    return train.agg(F.percentile_approx("label", 0.5, 10000)).first()[0] or 0.0


def _predict(rows: DataFrame, train: DataFrame, grouping: list[str], overall: float, prior_rows: float) -> DataFrame:
    """The group's median, drawn towards the code's median (``overall`` for an
    unseen code) as if ``prior_rows`` more rows had that value."""
    out = rows
    for name, columns in (("group", grouping), ("code", ["diagnosis_code"])):
        medians = _medians(train, columns, name)
        same = [F.col(c).eqNullSafe(F.col(f"_{name}_{c}")) for c in columns]
        out = out.join(medians, reduce(lambda a, b: a & b, same), "left")
    prior = F.coalesce("_code", F.lit(overall))
    weight = F.coalesce(F.col("_group_n") / (F.col("_group_n") + prior_rows), F.lit(0.0))
    guess = prior + weight * (F.coalesce("_group", prior) - prior)
    return out.select(*rows.columns, F.greatest(F.lit(0.0), guess).alias("predicted_days"))


def length_of_stay_model(fact_encounter: DataFrame, dim_patient: DataFrame, dim_time: DataFrame,
                         prior_rows: float = 20.0) -> DataFrame:
    """Predict stay length on the holdout (ids starting with hex 'e' or 'f').

    The model is a median regression over one feature grouping: medians
    minimize absolute error. The grouping is chosen on a validation split of
    the training rows (ids starting with 'c' or 'd'); a candidate must beat
    the per-code median there by one percent to be chosen.
    """
    ensure_checkpoint_dir(fact_encounter)
    ex = stay_examples(fact_encounter, dim_patient, dim_time).checkpoint()
    first = F.lower(F.substring("encounter_id", 1, 1))
    train = ex.where(~first.isin("e", "f"))
    fit, valid = train.where(~first.isin("c", "d")), train.where(first.isin("c", "d"))
    overall = _median(fit)
    # All candidates are scored in one job; it returns one row for each.
    errors = reduce(DataFrame.unionByName, [
        _predict(valid, fit, g, overall, prior_rows).agg(F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("error"))
        .select(F.lit(k).alias("k"), "error") for k, g in enumerate(STAY_GROUPINGS)])
    error = {row.k: row.error for row in errors.collect() if row.error is not None}
    best = min(error, key=error.get, default=0)
    if error and error[best] >= 0.99 * error[0]:
        best = 0
    return _predict(ex.where(first.isin("e", "f")), train, STAY_GROUPINGS[best], _median(train), prior_rows).select(
        "encounter_id", "predicted_days")


def readmission_features(readmissions: DataFrame, silver_encounters: DataFrame, patient_members: DataFrame,
                         silver_medications: DataFrame) -> DataFrame:
    """One row per discharge with the label and what was known at discharge.

    Later stays, later bills and drugs charted after the discharge day leave
    the features of a discharge unchanged.
    """
    first_bill = silver_encounters.groupBy("encounter_id").agg(
        F.min_by(F.struct("total_cost", "diagnosis_code"), "received_at").alias("_bill"))
    first_bill = first_bill.select("encounter_id", F.col("_bill.total_cost").alias("cost"),
                                   diagnosis_category(normalize_upper(F.col("_bill.diagnosis_code"))).alias("category"))
    stay = ["encounter_id", "discharge_date"]
    given = (silver_medications.select("encounter_id", "medication_admin_id", utc_date("admin_time").alias("_given"))
             .join(readmissions.select(*stay).distinct(), "encounter_id")
             .where(F.col("_given") <= F.col("discharge_date"))
             .groupBy(*stay).agg(F.countDistinct("medication_admin_id").alias("administrations")))
    # Windows run over days, so a patient with very many stays stays bounded.
    before = Window.partitionBy("patient_id").orderBy("discharge_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (readmissions.groupBy("patient_id", "discharge_date").agg(F.count(F.lit(1)).alias("_stays"))
               .select("patient_id", "discharge_date", F.coalesce(F.sum("_stays").over(before), F.lit(0)).alias("earlier_stays")))
    people = patient_members.select("patient_id", "dob", "gender")
    return (readmissions.join(first_bill, "encounter_id", "left").join(given, stay, "left")
            .join(earlier, ["patient_id", "discharge_date"], "left").join(people, "patient_id", "left")
            .select("encounter_id", "patient_id", "discharge_date", "readmitted",
                    F.datediff("discharge_date", "admit_date").cast("double").alias("stay_days"),
                    F.log1p(F.greatest(F.coalesce("cost", F.lit(0.0)), F.lit(0.0))).alias("log_cost"),
                    F.coalesce("administrations", F.lit(0)).cast("double").alias("administrations"),
                    F.log1p(F.coalesce("earlier_stays", F.lit(0))).alias("log_earlier_stays"),
                    F.coalesce(F.year("discharge_date") - F.year("dob"), F.lit(-1)).cast("double").alias("age"),
                    F.coalesce("gender", F.lit("?")).alias("gender"),
                    F.coalesce("category", F.lit("?")).alias("category")))


def readmission_risk_model(features: DataFrame, horizon_days: int = 30, held_out_days: int = 180) -> DataFrame:
    """Logistic regression of 30-day readmission, scored on every discharge.

    The last ``held_out_days`` of discharges are ``held_out``: the model is
    trained only on those whose ``horizon_days`` had passed before.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # The fit makes many passes over the rows: store them instead of joining
    # the features anew each time.
    ensure_checkpoint_dir(features)
    features = features.checkpoint()
    until = F.lit(features.agg(F.date_sub(F.max("discharge_date"), held_out_days)).first()[0])
    data = (features.withColumn("label", F.col("readmitted").cast("double"))
            .withColumn("held_out", F.col("discharge_date") > until))
    train = data.where(F.date_add("discharge_date", horizon_days) <= until)
    stages = [StringIndexer(inputCols=["gender", "category"], outputCols=["_gi", "_ci"],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=["_gi", "_ci"], outputCols=["_gv", "_cv"]),
              VectorAssembler(inputCols=["stay_days", "log_cost", "administrations",
                                         "log_earlier_stays", "age", "_gv", "_cv"],
                              outputCol="features"),
              LogisticRegression(maxIter=50, regParam=0.01)]
    scored = Pipeline(stages=stages).fit(train).transform(data)
    return scored.select("encounter_id", "patient_id", "discharge_date",
                         vector_to_array("probability")[1].alias("risk"), "readmitted", "held_out")
