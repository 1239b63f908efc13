"""Dimension lookups by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def lookup(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, values: list[str]) -> DataFrame:
    """Left equi-join ``left[left_key] = dim[dim_key]`` adding ``values``.

    NULL never matches, and a key repeated in ``dim`` multiplies the matching
    rows. One patient id can carry a large share of all stays: adaptive
    execution (on in every session that ``build_session`` makes) measures the
    join partitions and splits those that a frequent or NULL key makes large.
    """
    found = dim.select(F.col(dim_key).alias("_dk"), *values)
    return left.join(found, left[left_key] == found["_dk"], "left").drop("_dk")
