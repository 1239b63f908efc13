"""Identity clusters against a union-find over every pair of rows."""

import datetime as dt
import random

from carestar.plans.identity import patient_identity_clusters
from carestar.plans.silver import silver_patients
from carestar.schemas import feed_schema


def brute(rows):
    def norm(s):
        return None if s is None else s.strip().lower()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    keys = {}
    for pid, first, last, dob, zip_ in rows:
        f, l, z = norm(first), norm(last), None if zip_ is None else zip_.strip(" ")
        find(pid)
        for k in ([("n", f, l, dob)] if None not in (f, l, dob) else []) + \
                 ([("z", l, dob, z)] if None not in (l, dob, z) else []):
            if k in keys:
                parent[find(pid)] = find(keys[k])
            else:
                keys[k] = pid
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), set()).add(pid)
    return {p: (min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g}


def test_clusters_match_union_find(spark):
    rnd = random.Random(5)
    # Made-up names, dates and zips for the test; chains link transitively.
    rows = []
    for i in range(200):
        rows.append((f"id{i:03d}", rnd.choice(["Ana", "ana ", "Bo", "\tBo", None]),
                     rnd.choice(["Lee", "LEE", "Kim", None]),
                     rnd.choice(["1990-01-01", "1985-05-05", "x", None]),
                     rnd.choice(["02139", " 02139", "10001", None])))
    feed = spark.createDataFrame([r + ("M", dt.datetime(2024, 1, 1)) for r in rows],
                                 "patient_id string, first_name string, last_name string, dob string,"
                                 " zip string, gender string, received_at timestamp")
    feed = feed.select(*feed_schema("patients").fieldNames())
    sp = silver_patients(feed, dt.datetime(2026, 1, 1))
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in patient_identity_clusters(sp).collect()}
    cleaned = [(p, f, l, d if d and len(d) == 10 and d[4] == "-" else None, z) for p, f, l, d, z in rows]
    cleaned = [(p, None if f is None else f.strip(" "), None if l is None else l.strip(" "), d, z)
               for p, f, l, d, z in cleaned]
    assert got == brute(cleaned)


def test_long_chain_converges_in_few_rounds(spark):
    from carestar.plans.identity import connected_components
    n = 200
    # A chain id000 - k0 - id001 - k1 - ... numbered against its order, and a
    # separate pair; the smallest id of the chain is at its far end.
    edges = [(f"id{n - i:03d}", f"k{i}") for i in range(n)] + \
            [(f"id{n - i - 1:03d}", f"k{i}") for i in range(n)] + [("zz1", "q"), ("zz2", "q")]
    df = spark.createDataFrame(edges, "node string, grp string")
    rounds = []
    got = {r.node: r.label for r in connected_components(df, "node", "grp", rounds).collect()}
    assert {v for k, v in got.items() if k.startswith("id")} == {"id000"}
    assert got["zz1"] == got["zz2"] == "zz1"
    assert rounds[0] <= 20
