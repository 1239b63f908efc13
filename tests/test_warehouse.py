"""Full refresh: reruns reproduce tables, empty feeds keep schemas, the star is sound."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans import dimensions
from carestar.plans.star import Feeds

RUN = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_default_calendar(spark):
    cal = dimensions.dim_time(spark)
    assert cal.count() == 9496
    assert cal.where("is_weekend").count() == 2714
    assert cal.where((F.col("month") == 2) & (F.col("day") == 29)).count() == 6
    first = cal.orderBy("date_key").first()
    assert first.date == dt.date(2010, 1, 1) and first.day_of_week == "Friday" and first.month_name == "January"
