"""Queries without a SQL statement: checked against brute force, laws or error bounds."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from cumulus.plans import queries as q


def brute_isotonic(y):
    # Least-squares non-decreasing fit: yhat_i = max_{j<=i} min_{k>=i} mean(y_j..y_k).
    n = len(y)
    out = []
    for i in range(n):
        out.append(max(min(Fraction(sum(y[j:k + 1]), k + 1 - j) for k in range(i, n)) for j in range(i + 1)))
    return [float(v) for v in out]


def brute_spikes(cases, factor=5.0):
    alive = list(range(len(cases)))
    removed = {}
    rnd = 0
    while True:
        rnd += 1
        hits = [alive[i] for i in range(1, len(alive) - 1)
                if cases[alive[i - 1]] > 0 and cases[alive[i + 1]] > 0
                and cases[alive[i]] > factor * cases[alive[i - 1]] and cases[alive[i]] > factor * cases[alive[i + 1]]]
        if not hits:
            return removed
        for h in hits:
            removed[h] = rnd
        alive = [a for a in alive if a not in hits]


def test_delay_quantiles_small_feed(spark):
    import datetime as dt

    from cumulus import schema as S
    from cumulus.operators import audits

    ts = dt.datetime
    rows = [
        # Locality 1: delays of -2, 6, 10 and 30 hours after the day ends.
        (1, dt.date(2021, 1, 1), "N", "AA", None, None, ts(2021, 1, 1, 22)),
        (1, dt.date(2021, 1, 2), "N", "AA", None, None, ts(2021, 1, 3, 6)),
        (1, dt.date(2021, 1, 3), "N", "AA", None, None, ts(2021, 1, 4, 10)),
        (1, dt.date(2021, 1, 4), "N", "AA", None, None, ts(2021, 1, 6, 6)),
        # A repeat counts again; undated rows and rows without arrival time are left out.
        (2, dt.date(2021, 1, 1), "S", "BB", None, None, ts(2021, 1, 2, 12)),
        (2, dt.date(2021, 1, 1), "S", "BB", None, None, ts(2021, 1, 2, 12)),
        (2, None, "S", "BB", None, None, ts(2021, 1, 2, 12)),
        (2, dt.date(2021, 1, 5), "S", "BB", None, None, None),
    ]
    raw = spark.createDataFrame(rows, S.REPORTS_SCHEMA)
    got = {r["locality_id"]: r for r in audits.locality_delay_quantiles(raw).collect()}
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert one["n_reports"] == 4 and one["median_delay_hours"] == 6.0 and one["p90_delay_hours"] == 30.0
    assert one["max_delay_hours"] == 30.0
    assert two["n_reports"] == 2 and two["median_delay_hours"] == 12.0 and two["p90_delay_hours"] == 12.0


def test_delay_quantiles_rank_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/locality_reports.parquet") \
        .where("report_date IS NOT NULL AND received_at IS NOT NULL")
    hours = raw.select("locality_id", ((F.unix_micros("received_at")
                                        - (F.unix_date("report_date").cast("long") + 1) * 86_400_000_000)
                                       / 3_600_000_000.0).alias("h"))
    by_loc = {}
    for r in hours.collect():
        by_loc.setdefault(r["locality_id"], []).append(r["h"])
    got = {r["locality_id"]: r for r in q.locality_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_loc)
    for loc, values in by_loc.items():
        values.sort()
        n = len(values)
        row = got[loc]
        assert row["n_reports"] == n and row["max_delay_hours"] == values[-1]
        for col, p in (("median_delay_hours", 0.5), ("p90_delay_hours", 0.9)):
            target = int(np.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= n / 10000 + 1, (loc, col)
