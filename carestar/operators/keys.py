"""Dense surrogate keys without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from carestar.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low bits


def _sort_exprs(order: list[str], nulls_first: bool) -> list[Column]:
    return [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last()
            for c in order]


def dense_key(df: DataFrame, order: list[str], key: str, nulls_first: bool = True,
              partitions: int | None = None) -> DataFrame:
    """Add ``key`` = 0-based position of each row in ascending ``order``.

    The rows must be distinct in ``order``. Strings compare by code point.
    The rows are range-partitioned and sorted within each range; each row's
    position inside its range is combined with the running row count of the
    ranges before it, taken from a table with one row per range. No step sends
    the whole table through one task. The numbered rows are checkpointed to
    the session's checkpoint folder so both passes see the same layout.
    """
    sort = _sort_exprs(order, nulls_first)
    mask = (1 << _POSITION_BITS) - 1
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small dimension; merged ranges stay ordered and contiguous.
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    numbered = (ranged
                .sortWithinPartitions(*sort)
                .withColumn("_range", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(mask))))
    ensure_checkpoint_dir(numbered)
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per range: bounded by the partition count, so safe to broadcast.
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(key, (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_range", "_pos", "_off"))
