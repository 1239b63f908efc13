"""Tables that grow batch by batch.

Each batch is one folder, ``batch=<name>``, below the table: an ordinary
Parquet partition. Writing a batch again replaces that folder alone, and a
batch counts once Spark has finished it, so a job that stops midway is repaired by running
it again. What changes a row already stored is written as a further batch, and
readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def write_batch(df: DataFrame, root: str, name: str | int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={name}")


def finished_batches(spark: SparkSession, root: str) -> set[str]:
    """Names of the batches that were written to their end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return {status.getPath().getParent().getName().removeprefix("batch=") for status in found or []}


def read_batches(spark: SparkSession, root: str, schema: T.StructType, names: set[str] | None = None) -> DataFrame:
    """Rows of the finished batches (of those named, if any are) with a text column ``batch``."""
    done = finished_batches(spark, root)
    paths = [f"{root}/batch={name}" for name in sorted(done if names is None else done & names)]
    stored = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    if not paths:
        return spark.createDataFrame([], stored).limit(0)  # the optimizer sees that it is empty and drops joins with it
    return spark.read.schema(stored).option("basePath", root).parquet(*paths)


def newest_rows(df: DataFrame, key: str, single: bool = False) -> DataFrame:
    """The rows of each key that its last batch holds; batches are numbered.

    ``single`` says that no batch holds a key twice: then one pass over the rows finds them.
    """
    if single:
        newest = [F.max_by(c, F.col("batch").cast("long")).alias(c) for c in df.columns if c != key]
        return df.groupBy(key).agg(*newest).select(*df.columns)
    last = df.groupBy(F.col(key).alias("_key")).agg(F.max(F.col("batch").cast("long")).alias("_last"))
    return (df.join(last, F.col(key).eqNullSafe(F.col("_key")) & (F.col("batch").cast("long") == F.col("_last")), "left_semi"))
