"""Restatement audit against a brute-force pick over every accepted row."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cumulus import schema as S
from cumulus.operators.merge import current_reports, restatement_audit


def brute(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), []).append(r)
    out = {}
    for key, versions in by_key.items():
        pairs = {(v[4], v[5]) for v in versions}
        if len(pairs) < 2:
            continue

        # Order by (received_at, cases, deaths) with a missing arrival time first.
        def order(v):
            return (v[6] is not None, v[6] or dt.datetime.min, v[4], v[5])

        first, last = min(versions, key=order), max(versions, key=order)
        out[key] = (len(pairs), first[4], last[4], first[5], last[5], last[4] - first[4])
    return out


@pytest.mark.parametrize("seed", range(5))
def test_restatement_audit_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    base = dt.datetime(2021, 1, 2)
    rows = []
    for loc in range(1, 6):
        for day in range(4):
            d = dt.date(2021, 1, 1) + dt.timedelta(days=day)
            for _ in range(rng.randint(1, 5)):
                arrival = None if rng.random() < 0.2 else base + dt.timedelta(hours=rng.randint(0, 3))
                rows.append((loc, d, "N", "AA", Decimal(rng.choice([10, 11, 12])), rng.choice([1, 2]), arrival))
    # Exact repeats count once.
    rows += rows[:7]
    got = {(r[S.KEY], r[S.DATE]): (r["n_versions"], r["first_cases"], r["last_cases"], r["first_deaths"],
                                   r["last_deaths"], r["cases_change"])
           for r in restatement_audit(spark.createDataFrame(rows, S.REPORTS_SCHEMA)).collect()}
    assert got == brute(rows)


def test_copies_in_mass_count_once_and_ordinary_reports_move_once(spark):
    day, moment = dt.date(2021, 1, 1), dt.datetime(2021, 1, 2)
    rows = [(1, day, "N", "AA", Decimal(5), 1, moment)] * 40 + [(1, day, "N", "AA", Decimal(6), 1, None)] * 2
    rows += [(k, day, "N", "AA", Decimal(k), 0, moment) for k in (2, 3, 3)] + [(None, day, "N", "AA", Decimal(1), 0, moment)] * 2
    reports = spark.createDataFrame(rows, S.REPORTS_SCHEMA)
    for crowd in (10, 1000):
        merged = {r[S.KEY]: (r[S.CASES], r["n_versions"]) for r in current_reports(reports, crowd=crowd).collect()}
        assert merged == {1: (Decimal(5), 2), 2: (Decimal(2), 1), 3: (Decimal(3), 1), None: (Decimal(1), 1)}
