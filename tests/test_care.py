"""Stay analyses against brute-force versions on small, awkward stays."""

import datetime as dt
import random

from carestar.plans import care, silver
from carestar.schemas import feed_schema

RUN = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def encounter_feed(spark, stays):
    rows = [(e, p, "D1", "I10", a, d, "100.00", dt.datetime(2024, 1, 1)) for e, p, a, d in stays]
    return spark.createDataFrame(rows, feed_schema("encounters"))


def random_stays(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        p = "HOT" if rnd.random() < 0.35 else f"P{rnd.randint(0, 30)}"
        e = f"E{rnd.randint(0, n // 2)}"  # ids repeat, sometimes with other dates
        a = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 120))
        d = a + dt.timedelta(days=rnd.choice([0, 0, 1, 2, 5, 14]))
        out.append((e, p, a.isoformat(), d.isoformat()))
    out += [("X1", "Q", "2024-01-01", "2024-01-01"), ("X1", "Q", "2024-01-01", "2024-01-01"),
            ("X2", "Q", "2024-01-31", "2024-02-02"), ("X3", "Q", "2024-01-05", "2024-01-03")]
    return out


def brute_readmissions(stays):
    kept = {(e, p, dt.date.fromisoformat(a), dt.date.fromisoformat(d)) for e, p, a, d in stays
            if dt.date.fromisoformat(d) >= dt.date.fromisoformat(a)}
    out = {}
    for e, p, a, d in kept:
        cands = [a2 for e2, p2, a2, _ in kept
                 if p2 == p and e2 != e and d <= a2 <= d + dt.timedelta(days=30)]
        nxt = min(cands) if cands else None
        out[(e, p, a, d)] = (nxt is not None, nxt, (nxt - d).days if nxt else None)
    return out


def test_readmissions_match_brute_force(spark):
    for seed in (1, 2):
        stays = random_stays(seed)
        se = silver.silver_encounters(encounter_feed(spark, stays), RUN)
        got = {(r.encounter_id, r.patient_id, r.admit_date, r.discharge_date):
               (r.readmitted, r.next_admit_date, r.days_to_readmit)
               for r in care.readmissions_30d(se).collect()}
        assert got == brute_readmissions(stays)


def brute_episodes(stays):
    kept = sorted({(p, dt.date.fromisoformat(a), dt.date.fromisoformat(d), e) for e, p, a, d in stays
                   if dt.date.fromisoformat(d) >= dt.date.fromisoformat(a)})
    out, cur = {}, None
    for p, a, d, e in kept:
        if cur and cur["p"] == p and a <= cur["end"] + dt.timedelta(days=1):
            cur["end"] = max(cur["end"], d)
            cur["stays"] += 1
            cur["ids"].add(e)
        else:
            cur = {"p": p, "start": a, "end": d, "stays": 1, "ids": {e}}
            out[(p, a)] = cur
    return {k: (v["end"], v["stays"], len(v["ids"])) for k, v in out.items()}


def test_episodes_match_brute_force(spark):
    stays = random_stays(3)
    se = silver.silver_encounters(encounter_feed(spark, stays), RUN)
    got = {(r.patient_id, r.episode_start): (r.episode_end, r.stays, r.encounters)
           for r in care.episodes_of_care(se).collect()}
    assert got == brute_episodes(stays)


def test_daily_census_counts_nights(spark):
    stays = [("A", "P", "2024-01-01", "2024-01-03"), ("B", "P", "2024-01-02", "2024-01-02"),
             ("C", "Q", "2024-01-02", "2024-01-04"), ("C", "Q", "2024-01-02", "2024-01-04")]
    se = silver.silver_encounters(encounter_feed(spark, stays), RUN)
    got = {r.date.isoformat(): (r.census, r.admissions) for r in care.daily_census(se).collect()}
    assert got == {"2024-01-01": (1, 1), "2024-01-02": (2, 2), "2024-01-03": (1, 0), "2024-01-04": (0, 0)}


def test_census_by_category_matches_brute_force(spark):
    # Made-up stays for the test, with a same-day stay, a repeated stay and
    # codes of several categories (one not normalized, so its category is NULL).
    rows = [("A", "P", "2024-01-01", "2024-01-04", "I10"), ("B", "P", "2024-01-02", "2024-01-02", "E11.9"),
            ("C", "Q", "2024-01-02", "2024-01-05", "I10"), ("C", "Q", "2024-01-02", "2024-01-05", "I10"),
            ("D", "R", "2024-01-03", "2024-01-04", " i10 "), ("E", "R", "2024-01-01", "2024-01-03", None)]
    feed = spark.createDataFrame(
        [(e, p, "D1", c, a, d, "1.00", dt.datetime(2024, 2, 1)) for e, p, a, d, c in rows],
        feed_schema("encounters"))
    se = silver.silver_encounters(feed, RUN)
    got = {(r.diagnosis_category, r.date.isoformat()): r.census
           for r in care.census_by_category(se).collect()}
    cat = {"I10": "Cardiology", "E11.9": "Endocrinology"}
    stays = {(e, a, d, cat.get(c)) for e, _, a, d, c in rows}
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    cats = {"Cardiology", "Endocrinology", "Respiratory", "General", None}
    expected = {(c, day.isoformat()): sum(1 for _, a, d, sc in stays if sc == c
                                          and dt.date.fromisoformat(a) <= day < dt.date.fromisoformat(d))
                for c in cats for day in days}
    assert got == expected
