"""Analytic reports over the star schema.

Each report is a grouped aggregation with map-side partial aggregation, so a
hot group (the placeholder patient, a busy provider) is combined on every
executor before the shuffle and never gathers its raw rows in one task.
Lookups into dim_time are joins to a calendar whose size is fixed by its
bounds, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from carestar.functions.numbers import money_sum
from carestar.plans.dimensions import diagnosis_category


def with_category(fact: DataFrame) -> DataFrame:
    """Add the diagnosis_category of the fact's code, NULL without a code.

    The category depends on the code alone, so no lookup is needed.
    """
    code = F.col("diagnosis_code")
    return fact.withColumn("diagnosis_category", F.when(code.isNotNull(), diagnosis_category(code)))


def with_admit_calendar(fact: DataFrame, dim_time: DataFrame, cols: list[str],
                        how: str = "left") -> DataFrame:
    """Add calendar columns of the admission date through admit_date_key."""
    cal = dim_time.select(F.col("date_key").alias("_dk"), *cols)
    return fact.join(F.broadcast(cal), fact["admit_date_key"] == F.col("_dk"), how).drop("_dk")


def diagnosis_category_summary(fact_encounter: DataFrame) -> DataFrame:
    """Encounters, bed days and total cost per diagnosis category."""
    return (with_category(fact_encounter)
            .groupBy("diagnosis_category")
            .agg(F.sum("encounter_count").cast("long").alias("encounters"),
                 F.sum("length_of_stay_days").cast("long").alias("bed_days"),
                 money_sum("total_cost").alias("total_cost")))


# Reports below count patients and providers through a column that is NULL
# exactly when the fact's key is NULL. On the stored star that is
# patient_key / provider_key; on the key-free views of a star being built
# it is the member's natural id (dimension members come from the same rows
# as the facts), which gives identical counts without numbering keys.


def cost_by_diagnosis_code(fact_encounter: DataFrame, patient: str = "patient_key") -> DataFrame:
    """Volume, patients, stay and cost statistics per fact diagnosis code."""
    return (fact_encounter.groupBy("diagnosis_code")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.countDistinct(patient).alias("patients"),
                 F.avg("length_of_stay_days").cast("double").alias("avg_stay_days"),
                 money_sum("total_cost").alias("total_cost"),
                 F.avg("total_cost").cast("double").alias("avg_cost")))


def monthly_encounter_trend(fact_encounter: DataFrame, dim_time: DataFrame,
                            patient: str = "patient_key") -> DataFrame:
    """Encounters, patients, bed days and cost per admission month."""
    return (with_admit_calendar(fact_encounter, dim_time, ["year", "month"])
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.countDistinct(patient).alias("patients"),
                 F.sum("length_of_stay_days").cast("long").alias("bed_days"),
                 money_sum("total_cost").alias("total_cost")))


def length_of_stay_distribution(fact_encounter: DataFrame) -> DataFrame:
    """Encounters per stay length with their share and cumulative share.

    The window runs over the distinct stay lengths only (a few hundred values
    at most), after the rows have been counted per length.
    """
    counts = fact_encounter.groupBy("length_of_stay_days").agg(
        F.count(F.lit(1)).alias("encounters"))
    everything = Window.partitionBy(F.lit(0))
    upto = Window.partitionBy(F.lit(0)).orderBy("length_of_stay_days").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.sum("encounters").over(everything)
    return counts.select(
        "length_of_stay_days", "encounters",
        (F.col("encounters") / total).alias("share"),
        (F.sum("encounters").over(upto) / total).alias("cumulative_share"))


def weekend_admission_share(fact_encounter: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Share of admissions on Saturday or Sunday per diagnosis category."""
    f = with_admit_calendar(fact_encounter, dim_time, ["is_weekend"], how="inner")
    return (with_category(f).groupBy("diagnosis_category")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.sum(F.col("is_weekend").cast("long")).alias("weekend_admissions"))
            .withColumn("weekend_share", F.col("weekend_admissions") / F.col("admissions")))


def quarterly_cost_rollup(fact_encounter: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Encounters and cost by (year, quarter, category) with rollup subtotals."""
    f = with_category(with_admit_calendar(fact_encounter, dim_time, ["year", "quarter"],
                                          how="inner"))
    level = (F.grouping("year") + F.grouping("quarter") + F.grouping("diagnosis_category"))
    return (f.rollup("year", "quarter", "diagnosis_category")
            .agg(level.cast("int").alias("rollup_level"),
                 F.count(F.lit(1)).alias("encounters"),
                 money_sum("total_cost").alias("total_cost")))


def provider_workload(fact_encounter: DataFrame, dim_provider: DataFrame | None = None,
                      patient: str = "patient_key") -> DataFrame:
    """Encounters, patients, bed days and cost per provider.

    Aggregated per provider first (partial aggregation absorbs busy
    providers). With ``dim_provider`` the fact's provider_key is named
    through it; without, the rows carry provider_id themselves.
    """
    provider = "provider_key" if dim_provider is not None else "provider_id"
    per_key = (fact_encounter.where(F.col(provider).isNotNull())
               .groupBy(provider)
               .agg(F.count(F.lit(1)).alias("encounters"),
                    F.countDistinct(patient).alias("patients"),
                    F.sum("length_of_stay_days").cast("long").alias("bed_days"),
                    money_sum("total_cost").alias("total_cost")))
    if dim_provider is not None:
        per_key = per_key.join(dim_provider, "provider_key", "inner")
    return per_key.select("provider_id", "encounters", "patients", "bed_days", "total_cost")


def top_providers_by_cost(workload: DataFrame, k: int = 10) -> DataFrame:
    """The k providers with the greatest total cost (NULL cost last, ties by id)."""
    order = [F.col("total_cost").desc_nulls_last(), F.col("provider_id").asc_nulls_first()]
    top = workload.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "provider_id", "encounters", "patients", "bed_days", "total_cost")


def patient_utilization(fact_encounter: DataFrame, fact_medication_admin: DataFrame,
                        dim_patient: DataFrame, dim_time: DataFrame,
                        key: str = "patient_key") -> DataFrame:
    """Per patient: encounters, bed days, cost, administrations, first and last admission.

    ``key`` names the patient column shared by both facts and ``dim_patient``
    (which also carries patient_id).
    """
    stays = (fact_encounter.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("encounters"),
                  F.sum("length_of_stay_days").cast("long").alias("bed_days"),
                  money_sum("total_cost").alias("total_cost"),
                  F.min("admit_date_key").alias("_first"), F.max("admit_date_key").alias("_last")))
    given = (fact_medication_admin.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.sum("admin_count").alias("administrations")))
    cal = F.broadcast(dim_time.select("date_key", "date"))
    both = stays.join(given, key, "full")
    names = dim_patient.select(key, F.col("patient_id").alias("_pid"))
    return (both.join(names, key, "inner").drop(key).withColumnRenamed("_pid", "patient_id")
            .join(cal.select(F.col("date_key").alias("_first"), F.col("date").alias("first_admit")),
                  "_first", "left")
            .join(cal.select(F.col("date_key").alias("_last"), F.col("date").alias("last_admit")),
                  "_last", "left")
            .select("patient_id",
                    F.coalesce("encounters", F.lit(0)).cast("long").alias("encounters"),
                    F.coalesce("bed_days", F.lit(0)).cast("long").alias("bed_days"),
                    "total_cost",
                    F.coalesce("administrations", F.lit(0)).cast("long").alias("administrations"),
                    "first_admit", "last_admit"))


# Age bands as (label, lowest age, highest age); a negative age falls in the
# first band and the last band is open-ended.
AGE_BANDS = [("0-17", None, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64),
             ("65-79", 65, 79), ("80+", 80, None)]


def age_band(age):
    expr = None
    for label, _lo, hi in AGE_BANDS:
        cond = age <= hi if hi is not None else age.isNotNull()
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def patients_by_age_band(dim_patient: DataFrame) -> DataFrame:
    """Patient counts by age band and gender."""
    return (dim_patient.groupBy(age_band(F.col("age")).alias("age_band"), "gender")
            .agg(F.count(F.lit(1)).alias("patients")))


def cost_percentiles_by_category(fact_encounter: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of encounter cost per category."""
    from carestar.operators.quantiles import exact_percentiles
    f = with_category(fact_encounter)
    return (exact_percentiles(f, ["diagnosis_category"], "total_cost", {"p50": 0.5, "p90": 0.9})
            .select("diagnosis_category", F.col("count").alias("costed"), "p50", "p90"))


def cost_outlier_encounters(fact_encounter: DataFrame) -> DataFrame:
    """Encounters billed above the exact 99th percentile cost of their category."""
    from carestar.operators.quantiles import exact_percentiles
    f = with_category(fact_encounter)
    p99 = exact_percentiles(f, ["diagnosis_category"], "total_cost", {"category_p99": 0.99})
    p99 = p99.select(F.col("diagnosis_category").alias("_cat"), "category_p99")
    return (f.join(p99, f["diagnosis_category"].eqNullSafe(F.col("_cat")), "inner")
            .where(F.col("total_cost") > F.col("category_p99"))
            .select("encounter_id", "diagnosis_category", "total_cost", "category_p99",
                    F.when(F.col("category_p99") != 0,
                           F.col("total_cost") / F.col("category_p99")).alias("ratio")))


def _month_index(year, month):
    return year * 12 + month - 1


def month_over_month_cost_change(fact_encounter: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Monthly cost next to the cost of the calendar month before."""
    monthly = (with_admit_calendar(fact_encounter, dim_time, ["year", "month"], how="inner")
               .groupBy("year", "month").agg(money_sum("total_cost").alias("total_cost"))
               .withColumn("_idx", _month_index(F.col("year"), F.col("month"))))
    prev = monthly.select((F.col("_idx") + 1).alias("_idx"),
                          F.col("total_cost").alias("previous_total_cost"))
    return (monthly.join(prev, "_idx", "left")
            .select("year", "month", "total_cost", "previous_total_cost",
                    (F.col("total_cost") - F.col("previous_total_cost")).cast("decimal(18,2)")
                    .alias("change")))


def running_cost_per_patient(fact_encounter: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Cumulative cost and encounter number per patient in admission order.

    Rows are first totalled per (patient, admission date), which bounds the
    rows of any one patient by the number of calendar days; the running sum
    runs over those totals and is joined back to the rows.
    """
    f = (fact_encounter.where(F.col("patient_key").isNotNull() & F.col("admit_date_key").isNotNull())
         .select("patient_key", "encounter_id", "admit_date_key", "total_cost"))
    daily = f.groupBy("patient_key", "admit_date_key").agg(
        F.sum(F.col("total_cost").try_cast("decimal(18,2)")).alias("_day_cost"),
        F.count(F.lit(1)).alias("_day_n"))
    upto = Window.partitionBy("patient_key").orderBy("admit_date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = daily.select("patient_key", "admit_date_key",
                           F.sum("_day_cost").over(upto).cast("decimal(18,2)").alias("cumulative_cost"),
                           F.sum("_day_n").over(upto).cast("long").alias("encounter_number"))
    cal = F.broadcast(dim_time.select(F.col("date_key").alias("admit_date_key"),
                                      F.col("date").alias("admit_date")))
    return (f.join(running, ["patient_key", "admit_date_key"], "inner").join(cal, "admit_date_key", "left")
            .select("patient_key", "encounter_id", "admit_date", "cumulative_cost", "encounter_number"))


def _named_medications(fact_medication_admin: DataFrame,
                       dim_medication: DataFrame | None) -> DataFrame:
    """Fact rows with a medication member, with its med_name and route.

    Without ``dim_medication`` the rows carry the member's names themselves
    (member_med_name, member_route), as the key-free view does."""
    if dim_medication is None:
        return (fact_medication_admin.where(F.col("member_med_name").isNotNull())
                .drop("route").withColumnRenamed("member_med_name", "med_name")
                .withColumnRenamed("member_route", "route"))
    fm = fact_medication_admin.where(F.col("med_key").isNotNull())
    meds = dim_medication.select(F.col("medication_key").alias("med_key"), "med_name", "route")
    return fm.drop("route").join(meds, "med_key", "inner")


def medication_usage_by_month(fact_medication_admin: DataFrame, dim_medication: DataFrame | None,
                              dim_time: DataFrame) -> DataFrame:
    """Administrations per normalized drug, route and calendar month."""
    fm = _named_medications(fact_medication_admin, dim_medication).where(
        F.col("admin_date_key").isNotNull())
    cal = F.broadcast(dim_time.select(F.col("date_key").alias("admin_date_key"), "year", "month"))
    return (fm.join(cal, "admin_date_key", "inner")
            .groupBy("med_name", "route", "year", "month")
            .agg(F.sum("admin_count").alias("administrations"),
                 F.countDistinct("medication_admin_id").alias("distinct_administrations"),
                 F.countDistinct("encounter_id").alias("encounters")))


def route_mix_by_category(fact_medication_admin: DataFrame, fact_encounter: DataFrame) -> DataFrame:
    """Share of each administration route within each diagnosis category."""
    from carestar.functions.text import normalize_lower
    cats = (with_category(fact_encounter)
            .select(F.col("encounter_id").alias("_enc"), "diagnosis_category").distinct())
    given = (fact_medication_admin.where(F.col("encounter_id").isNotNull())
             .select("medication_admin_id", normalize_lower("route").alias("route"), "encounter_id")
             .distinct())
    counted = (given.join(cats, given["encounter_id"] == cats["_enc"], "inner")
               .select("medication_admin_id", "route", "diagnosis_category").distinct()
               .groupBy("diagnosis_category", "route")
               .agg(F.count(F.lit(1)).alias("administrations")))
    per_cat = Window.partitionBy("diagnosis_category")
    return counted.withColumn("share", F.col("administrations")
                              / F.sum("administrations").over(per_cat))


def polypharmacy_encounters(fact_medication_admin: DataFrame, dim_medication: DataFrame | None,
                            min_drugs: int = 5) -> DataFrame:
    """Encounters during which at least ``min_drugs`` different drugs were given."""
    fm = fact_medication_admin.where(F.col("encounter_id").isNotNull())
    if dim_medication is None:
        named = fm.withColumn("med_name", F.col("member_med_name"))
    else:
        meds = dim_medication.select(F.col("medication_key").alias("med_key"), "med_name")
        named = fm.join(meds, "med_key", "left")
    return (named.groupBy("encounter_id")
            .agg(F.countDistinct("med_name").alias("drugs"),
                 F.countDistinct("medication_admin_id").alias("administrations"))
            .where(F.col("drugs") >= min_drugs))


def zip3_utilization(dim_patient: DataFrame, fact_encounter: DataFrame,
                     key: str = "patient_key") -> DataFrame:
    """Patients, encounters and cost per three-digit postal prefix."""
    trimmed = F.trim(F.col("zip"))
    members = dim_patient.select(
        key, F.when(F.length(trimmed) >= 3, F.substring(trimmed, 1, 3)).alias("zip3"))
    per_patient = (fact_encounter.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("_n"), money_sum("total_cost").alias("_cost")))
    return (members.join(per_patient, key, "left").groupBy("zip3")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("encounters"),
                 F.sum("_cost").cast("decimal(18,2)").alias("total_cost")))


def weekday_admission_pattern(fact_encounter: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Admissions and mean stay length by weekday of admission."""
    return (with_admit_calendar(fact_encounter, dim_time, ["day_of_week"], how="inner")
            .groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.avg("length_of_stay_days").cast("double").alias("avg_stay_days")))


def admissions_cube(fact_encounter: DataFrame) -> DataFrame:
    """Encounters and bed days over every subset of (gender, category), from
    encounters that carry their patient's gender."""
    f = with_category(fact_encounter)
    return (f.cube("gender", "diagnosis_category")
            .agg(F.grouping("gender").cast("boolean").alias("gender_rolled"),
                 F.grouping("diagnosis_category").cast("boolean").alias("category_rolled"),
                 F.count(F.lit(1)).alias("encounters"),
                 F.sum("length_of_stay_days").cast("long").alias("bed_days"))
            .select("gender", "diagnosis_category", "gender_rolled", "category_rolled",
                    "encounters", "bed_days"))


def approx_cost_quantiles(fact_encounter: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate cost quantiles per category from a bounded-memory sketch.

    Each value is one of the category's costs, with rank error at most
    n / accuracy.
    """
    f = with_category(fact_encounter)
    q = F.percentile_approx("total_cost", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (f.groupBy("diagnosis_category")
            .agg(F.count("total_cost").alias("costed"), q.alias("_q"))
            .select("diagnosis_category", "costed",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def approx_distinct_providers_by_category(fact_encounter: DataFrame,
                                          provider: str = "provider_key") -> DataFrame:
    """Exact encounters and a HyperLogLog++ estimate of distinct providers."""
    return (with_category(fact_encounter).groupBy("diagnosis_category")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.approx_count_distinct(provider, 0.01).alias("approx_providers")))


def approx_distinct_patients_by_month(silver_encounters: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients admitted per month."""
    return (silver_encounters
            .groupBy(F.year("admit_date").alias("year"), F.month("admit_date").alias("month"))
            .agg(F.approx_count_distinct("patient_id", 0.01).alias("approx_patients")))
