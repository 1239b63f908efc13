"""Distributed operators against brute-force versions computed in Python."""

import random

import numpy as np
import pytest

from carestar.operators.keys import dense_key
from carestar.operators.quantiles import exact_percentiles


def _order_key(v):
    return (0, "") if v is None else (1, v)


@pytest.mark.parametrize("partitions", [None, 1, 3, 7])
def test_dense_key_is_sorted_position(spark, partitions):
    rnd = random.Random(partitions)
    names = sorted({rnd.choice(["a", "B", "é", "z", "Ω"]) + str(rnd.randint(0, 50)) for _ in range(300)})
    rows = [(n, r) for n in names for r in (None, "iv", "oral")] + [(None, None), (None, "iv")]
    df = spark.createDataFrame(rows, "m string, r string").repartition(5)
    got = {(r.m, r.r): r.k for r in dense_key(df, ["m", "r"], "k", partitions=partitions).collect()}
    expected = sorted(rows, key=lambda t: (_order_key(t[0]), _order_key(t[1])))
    assert got == {t: i for i, t in enumerate(expected)}


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_exact_percentiles_match_numpy(spark, partitions):
    rnd = np.random.default_rng(3)
    rows = [("hot", float(rnd.integers(0, 40))) for _ in range(3000)]
    rows += [(None, float(v)) for v in rnd.normal(100, 30, 500)] + [("one", 5.0), ("none", None)]
    # Heavy ties plus a thin spread of other values.
    rows += [("ties", 7.0)] * 400 + [("ties", float(v)) for v in range(60)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", ps, partitions).collect()}
    for g in ["hot", None, "one", "none", "ties"]:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["count"] == len(vals)
        for name, p in ps.items():
            if vals:
                assert got[g][name] == pytest.approx(float(np.quantile(vals, p)))
            else:
                assert got[g][name] is None


def test_lookup_matches_each_key_and_keeps_misses(spark):
    from carestar.operators.lookups import lookup
    rows = [(i, "HOT" if i % 3 else f"k{i % 17}") for i in range(600)] + [(1000, None), (1001, "missing")]
    left = spark.createDataFrame(rows, "id int, k string")
    dim = spark.createDataFrame([(f"k{i}", i) for i in range(17)] + [("HOT", 99), (None, -1)], "k string, key int")
    got = sorted(tuple(r) for r in lookup(left, dim, "k", "k", ["key"]).select("id", "k", "key").collect())
    plain = {k: v for k, v in [(f"k{i}", i) for i in range(17)] + [("HOT", 99)]}
    assert got == sorted((i, k, plain.get(k)) for i, k in rows)
    # A key repeated on the looked-up side multiplies the rows, as a join does.
    twice = dim.unionByName(dim.where("k = 'HOT'"))
    assert lookup(left, twice, "k", "k", ["key"]).count() == len(rows) + sum(1 for _, k in rows if k == "HOT")


def test_lookup_splits_a_hot_key_over_several_tasks(spark):
    from carestar.operators.lookups import lookup
    # Small limits, so that the few rows of the test already count as skewed.
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        left = spark.range(0, 60000, 1, 8).selectExpr("id", "if(id % 10 < 8, 'HOT', concat('k', id % 997)) AS k", "uuid() AS x")
        dim = spark.range(998).selectExpr("if(id = 997, 'HOT', concat('k', id)) AS k", "id AS key")
        found = lookup(left, dim, "k", "k", ["key"])
        assert found.count() == 60000
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
