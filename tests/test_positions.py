"""Numbering inside groups against a plain sort, with one group over many ranges."""

import random

import pytest

from carestar.operators.positions import number_in_group


@pytest.mark.parametrize("ranges", [1, 7, None])
def test_positions_match_a_plain_sort(spark, ranges):
    rnd = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 8}", rnd.randint(0, 40), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = {(r.g, r.position): (r.t, r.id, r.before)
           for r in number_in_group(df, "g", ["t", "id"], "position", "t", "before", ranges).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        before = None
        for n, (t, i) in enumerate(sorted((t, i) for h, t, i in rows if h == g), 1):
            expected[g, n], before = (t, i, before), t
    assert got == expected
