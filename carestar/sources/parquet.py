"""Parquet sinks and tolerant Parquet readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` and return it read back.

    Partitioned tables are overwritten statically: partitions of an earlier
    run do not survive. Reading back with the table's schema keeps the full
    schema even when the table is empty.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, schema or df.schema)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def whole_number_text(c) -> F.Column:
    """Text holding a whole decimal number (outer white space ignored) as int."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring one stored batch to ``schema``: numbers keep their value, text
    becomes a number only when it spells a whole number, anything else and
    missing columns are NULL."""
    cols = []
    types = dict(df.dtypes)
    for field in schema.fields:
        name, target = field.name, field.dataType
        if name not in types:
            cols.append(F.lit(None).cast(target).alias(name))
        elif types[name] == "string" and isinstance(target, (T.IntegerType, T.LongType)):
            cols.append(whole_number_text(F.col(name)).cast(target).alias(name))
        else:
            cols.append(F.col(name).try_cast(target).alias(name))
    return df.select(*cols)


def read_conformed(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Union Parquet batches whose column types drifted into one typed table.

    Each batch is scanned with its own stored schema and conformed on its
    own, so a text batch and an integer batch never need a merged schema.
    """
    parts = [conform(spark.read.parquet(p), schema) for p in paths]
    return reduce(DataFrame.unionByName, parts)
