"""Reading landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.schemas import FEED_COLUMNS


def bind_feed(df: DataFrame, feed: str) -> DataFrame:
    """Select a feed's columns by name, each as text, plus received_at.

    Columns bind by name, never by position; a missing required column
    fails with its name.
    """
    missing = [c for c in FEED_COLUMNS[feed] + ["received_at"] if c not in df.columns]
    if missing:
        raise ValueError(f"{feed} feed lacks required column(s): {', '.join(missing)}")
    cols = [F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[feed]]
    return df.select(*cols, F.col("received_at").cast("timestamp").alias("received_at"))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A landed raw feed (patients, encounters or medications) as text."""
    return bind_feed(read_table(spark, root, feed), feed)
