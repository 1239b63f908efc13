"""Exact percentiles per group without gathering a group in one task.

Spark's ``percentile`` merges every distinct value of a group into one
buffer, which fails when one group holds a third of the data. Here the rows
are counted per distinct (group, value), these counts are sorted over the
cluster by ranges, and a value's ranks follow from the counts before it in its
own range and in the ranges before. The method is the same at every size.

The percentile p is the value at 0-based position p * (n - 1), interpolated
linearly between the two neighbouring values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from carestar.session import ensure_checkpoint_dir


def exact_percentiles(df: DataFrame, groups: list[str], value: str, ps: dict[str, float],
                      partitions: int | None = None) -> DataFrame:
    """One row per group with ``count`` (non-NULL values) and one column per
    entry of ``ps`` (name -> fraction), NULL when the group has no value.

    ``partitions`` fixes the number of ranges; by default Spark chooses it.
    """
    # One struct key per group: struct equality treats NULL fields as equal,
    # so a NULL group value joins to itself.
    counted = (df.select(F.struct(*groups).alias("_g"), F.col(value).cast("double").alias("_v"))
               .groupBy("_g", "_v").agg(F.count("_v").alias("_m")))
    ranged = (counted.repartitionByRange(partitions, "_g", "_v") if partitions
              else counted.repartitionByRange("_g", "_v"))
    ensure_checkpoint_dir(df)
    # Both passes below must see the same ranges.
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    group = Window.partitionBy("_g")
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("_g", "_range").agg(F.sum("_m").alias("_c"))  # one row per group in a range
             .select("_g", "_range", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
                     F.sum("_c").over(group).alias("_n")))
    in_range = Window.partitionBy("_g", "_range").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # A value covers the positions from _end - _m to _end - 1.
    placed = (ranged.withColumn("_upto", F.sum("_m").over(in_range)).join(parts, ["_g", "_range"])
              .withColumn("_end", F.col("_before") + F.col("_upto")))

    def value_at(position):
        return F.max(F.when((position >= F.col("_end") - F.col("_m")) & (position < F.col("_end")), F.col("_v")))

    positions = {name: (F.col("_n") - 1) * F.lit(p) for name, p in ps.items()}
    found = placed.groupBy("_g").agg(
        F.max("_n").alias("_n"),
        *[value_at(F.floor(at)).alias(f"_lo_{name}") for name, at in positions.items()],
        *[value_at(F.ceil(at)).alias(f"_hi_{name}") for name, at in positions.items()])
    return found.select(
        *[F.col("_g")[c].alias(c) for c in groups], F.col("_n").alias("count"),
        *[(F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * (at - F.floor(at))).alias(name)
          for name, at in positions.items()])
