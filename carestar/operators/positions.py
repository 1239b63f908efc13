"""Places of rows within their group, however large a group is.

A window per group sends the whole group through one task. Here the rows are
range-partitioned by group and order, so a large group spreads over several
ranges; a row's place in its range is added to the rows of its group in the
ranges before, known from a table with one row per group and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from carestar.session import ensure_checkpoint_dir


def number_in_group(df: DataFrame, group: str, order: list[str], position: str, value: str, previous: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``position``, the 1-based place of each row in its group by ascending ``order``, and
    ``previous``, the ``value`` of the row one place before (NULL for the first).

    ``group`` is never NULL and no two rows are equal in ``group`` and
    ``order``. ``partitions`` fixes the number of ranges; by default Spark
    chooses it.
    """
    keys = [group, *order]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ensure_checkpoint_dir(df)
    # Both passes below must see the same ranges.
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    in_group = Window.partitionBy(group).orderBy("_range")
    parts = (ranged.groupBy(group, "_range")
             .agg(F.count(F.lit(1)).alias("_n"), F.max_by(value, F.struct(*order)).alias("_last"))
             .select(group, "_range",
                     F.coalesce(F.sum("_n").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                     .alias("_before"),
                     F.lag("_last").over(in_group).alias("_before_value")))
    in_range = Window.partitionBy(group, "_range").orderBy(*order)
    return (ranged.withColumn("_place", F.row_number().over(in_range))
            .withColumn("_previous", F.lag(value).over(in_range))
            .join(parts, [group, "_range"])
            .withColumn(position, F.col("_before") + F.col("_place"))
            .withColumn(previous, F.when(F.col("_place") == 1, F.col("_before_value")).otherwise(F.col("_previous")))
            .drop("_range", "_place", "_previous", "_before", "_before_value"))
