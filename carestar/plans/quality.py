"""Data-quality reports over the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from carestar.functions.dates import lenient_date, lenient_timestamp, strict_date, utc_month, utc_year
from carestar.functions.numbers import decimal_numeral
from carestar.functions.text import is_blank, normalize_lower
from carestar.operators.quantiles import exact_percentiles
from carestar.schemas import FEED_COLUMNS, FEED_ID

# How the silver layer reads each parsed feed column.
PARSERS = {
    ("patients", "dob"): strict_date,
    ("encounters", "admit_date"): lenient_date,
    ("encounters", "discharge_date"): lenient_date,
    ("encounters", "total_cost"): decimal_numeral,
    ("medications", "admin_timestamp"): lenient_timestamp,
}


def _single_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two one-row aggregates side by side."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def feed_quality(feed_name: str, feed: DataFrame) -> DataFrame:
    """Missing, blank and unparseable values per column of one feed, from a
    single aggregation pass over the feed."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in FEED_COLUMNS[feed_name]:
        v = F.col(c)
        parse = PARSERS.get((feed_name, c))
        unparsed = (v.isNotNull() & ~is_blank(v) & parse(v).isNull()) if parse else F.lit(False)
        aggs += [F.sum(v.isNull().cast("long")).alias(f"{c}__null"),
                 F.sum((v.isNotNull() & is_blank(v)).cast("long")).alias(f"{c}__blank"),
                 F.sum(F.coalesce(unparsed, F.lit(False)).cast("long")).alias(f"{c}__unparsed")]
    wide = feed.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                 F.col(f"{c}__blank").alias("blank_count"),
                 F.col(f"{c}__unparsed").alias("unparsed_count"))
        for c in FEED_COLUMNS[feed_name]])).alias("_c")
    return wide.select(F.lit(feed_name).alias("feed"), "rows", per_col).select(
        "feed", "_c.column_name", "rows",
        *[F.coalesce(F.col(f"_c.{k}"), F.lit(0)).cast("long").alias(k)
          for k in ("null_count", "blank_count", "unparsed_count")])


def feed_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, column) of the given feeds."""
    return reduce(DataFrame.unionByName, [feed_quality(n, df) for n, df in feeds.items()])


def repeated_rows(feed_name: str, feed: DataFrame) -> DataFrame:
    """Exact copies and re-sent or changed versions in one feed."""
    ident = FEED_ID[feed_name]
    total = feed.agg(F.count(F.lit(1)).alias("rows"))
    per_id = feed.distinct().groupBy(ident).agg(F.count(F.lit(1)).alias("_n"))
    ids = per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("distinct_rows"),
                     F.count(F.lit(1)).alias("distinct_ids"),
                     F.coalesce(F.sum((F.col("_n") >= 2).cast("long")), F.lit(0)).alias("repeated_ids"))
    return _single_row_join(total, ids).select(
        F.lit(feed_name).alias("feed"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        "distinct_ids", F.col("repeated_ids").cast("long"))


def repeated_rows_report(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [repeated_rows(n, df) for n, df in feeds.items()])


def medication_name_variants(medications: DataFrame) -> DataFrame:
    """Raw spellings per normalized drug name, with administration counts."""
    named = medications.where(F.col("med_name").isNotNull()).select(
        normalize_lower("med_name").alias("_norm"), F.col("med_name").alias("_raw"),
        "medication_admin_id")
    return (named.groupBy(F.col("_norm").alias("med_name"))
            .agg(F.countDistinct("_raw").alias("raw_variants"),
                 F.count(F.lit(1)).alias("administrations"),
                 F.countDistinct("medication_admin_id").alias("distinct_ids")))


def patient_version_conflicts(silver_patients: DataFrame) -> DataFrame:
    """Patient ids delivered with two or more distinct cleaned attribute tuples."""
    version = F.struct("first_name", "last_name", "dob", "gender", "zip")
    return (silver_patients.groupBy("patient_id")
            .agg(F.countDistinct(version).alias("versions"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("versions") >= 2))


def landing_lag_by_feed(encounters: DataFrame, medications: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of the hours from event to landing, per feed and landing month.

    The event is the start (UTC) of the discharge date or the time of
    administration. ``rows`` counts all rows, ``timed`` those with a readable
    event. A row that landed before its event has a negative lag.
    """
    discharged = F.unix_date(lenient_date("discharge_date")).cast("long") * F.lit(24 * 3600 * 1_000_000)
    events = (encounters.select(F.lit("encounters").alias("feed"), "received_at", discharged.alias("_event"))
              .unionByName(medications.select(F.lit("medications").alias("feed"), "received_at",
                                              F.unix_micros(lenient_timestamp("admin_timestamp")).alias("_event"))))
    month = ["feed", "year", "month"]
    lags = events.select("feed", utc_year("received_at").alias("year"), utc_month("received_at").alias("month"),
                         ((F.unix_micros("received_at") - F.col("_event")) / F.lit(3.6e9)).alias("hours"))
    found = exact_percentiles(lags, month, "hours", {"median_hours": 0.5, "p95_hours": 0.95})
    return (lags.groupBy(*month).agg(F.count(F.lit(1)).alias("rows"), F.count("hours").alias("timed"))
            .join(found.drop("count"), month, "left"))
