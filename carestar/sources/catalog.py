"""Exposing stored tables to SQL, and profiling them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F


def register_tables(spark: SparkSession, database: str, locations: dict[str, str]) -> DataFrame:
    """Create ``database`` if absent and register each table as an external
    Parquet table over its folder. Registering again replaces the definition
    and leaves the data alone (dropping an external table keeps its files).

    Returns table_name, column_count and the row count a SQL query returns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name, location in locations.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        ncols = len(spark.table(qualified).columns)
        counts.append(spark.sql(
            f"SELECT '{name}' AS table_name, CAST({ncols} AS INT) AS column_count, "
            f"COUNT(*) AS row_count FROM {qualified}"))
    return reduce(DataFrame.unionByName, counts)


def table_ddl(spark: SparkSession, database: str, name: str) -> str:
    """The definition of a registered table, as DDL text."""
    return spark.sql(f"SHOW CREATE TABLE `{database}`.`{name}`").first()[0]


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, Spark SQL type, and the table's row count,
    data files and bytes (from the scan's file metadata)."""
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(table_name, f.name, i + 1, f.dataType.simpleString())
         for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, position int, data_type string")
    per_file = (df.select(F.col("_metadata.file_path").alias("_f"),
                          F.col("_metadata.file_size").alias("_s"))
                .groupBy("_f").agg(F.count(F.lit(1)).alias("_rows"), F.max("_s").alias("_bytes")))
    totals = per_file.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
                          F.count(F.lit(1)).alias("file_count"),
                          F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("byte_count"))
    return (columns.withColumn("_one", F.lit(1))
            .join(totals.withColumn("_one", F.lit(1)), "_one").drop("_one"))


def preview_rows(df: DataFrame, order: list[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in ascending ``order`` (NULLs first): a
    distributed top-n, the same on every run."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
