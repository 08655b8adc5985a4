"""Dense panel, report history, dashboard cube, repaired quarantine and rank correlations, against plain Python on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest

from cumulus import schema as S
from cumulus.operators import correlation, cube, dense, panel, wave_lags
from cumulus.operators.merge import current_reports
from cumulus.operators.united import unified_panel

FIRST = dt.date(2020, 12, 20)


def day(i):
    return FIRST + dt.timedelta(days=i)


def arrived(i, hours=30):
    return dt.datetime.combine(day(i), dt.time()) + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def reports():
    """Made-up reports of nine localities in four states over 60 days, with gaps, falls and repeated reports."""
    draw, rows = random.Random(5), []
    for place in range(9):
        cases = deaths = 0
        for i in range(place, 60 - place % 3):
            cases, deaths = max(0, cases + draw.randint(-2, 20)), max(0, deaths + draw.randint(-1, 2))
            for again in range(draw.choice([0, 1, 1, 1, 1, 2, 3])):
                late = 30 + 5 * draw.randint(0, 2 * again)
                rows.append((place, day(i), "NS"[place % 2], "ABCD"[place % 4], Decimal(cases + draw.randint(0, again)), deaths, arrived(i, late)))
    return rows


def test_dense_panel_has_every_day_from_the_first_report_on(spark, reports):
    current = current_reports(spark.createDataFrame(reports, S.REPORTS_SCHEMA)).cache()
    known = {(r.locality_id, r.report_date): r for r in current.collect()}
    days = sorted({d for _, d in known})
    rows = dense.dense_panel(current).collect()
    got = {(r.locality_id, r.report_date): r for r in rows}
    want = {}
    for place in {p for p, _ in known}:
        last = None
        for d in days:
            last = known.get((place, d), last)
            if last:
                want[place, d] = (last.region, last.state, last.cases, last.deaths, (place, d) not in known)
    assert len(rows) == len(got) and any(r.filled for r in rows)
    assert {k: (r.region, r.state, r.cases, r.deaths, r.filled) for k, r in got.items()} == want
    own = [tuple(r)[:-1] for r in rows if not r.filled]
    assert sorted(own) == sorted(map(tuple, panel.clean_panel(current).collect()))
    assert all((r.new_cases, r.new_deaths, r.quality_status) == (0, 0, "no_report") for r in rows if r.filled)
    assert dense.dense_panel(current.limit(0)).count() == 0


def rounded(top, bottom, times):
    """Two decimals, half away from zero."""
    return None if top is None or not bottom else int(Fraction(top) * times * 100 / Fraction(bottom) + Fraction(1, 2)) / 100


def test_cube_equals_plain_sums(spark, reports):
    clean = panel.clean_panel(current_reports(spark.createDataFrame(reports, S.REPORTS_SCHEMA))).cache()
    people = {"A": 5000, "B": None, "C": 700}  # D is not listed
    cells, rows = defaultdict(list), clean.collect()
    for r in rows:
        for area in (("nation", "all"), ("region", r.region), ("state", r.state)):
            for period in (("all", min(x.report_date for x in rows)), ("year", r.report_date.replace(month=1, day=1)),
                           ("month", r.report_date.replace(day=1))):
                cells[*area, *period].append(r)
    closing = defaultdict(lambda: FIRST)
    for key, found in cells.items():
        closing[key[2:]] = max(closing[key[2:]], *(r.report_date for r in found))
    want = set()
    for key, found in cells.items():
        last = [r for r in found if r.report_date == closing[key[2:]]]
        cases, deaths = (sum(r[c] for r in last) if last else None for c in ("cases", "deaths"))
        listed = {r.state for r in last} & set(people)
        want.add((*key, *(sum(r[c] for r in found) for c in ("new_cases", "new_deaths", "correction_flag")), cases, deaths,
                  rounded(deaths, cases, 100), rounded(sum(r.cases for r in last if r.state in listed), sum(people[s] or 0 for s in listed), 100000)))
    states = spark.createDataFrame(list(people.items()), S.STATE_POPULATION_SCHEMA)
    assert {tuple(r) for r in cube.dashboard_cube(cube.area_days(clean), states).collect()} == want


def spearman(a, b):
    value = pd.Series(a).astype(float).rank().corr(pd.Series(b).astype(float).rank()) if len(set(a)) > 1 and len(set(b)) > 1 else None
    return value


def test_population_correlation_equals_plain_ranks(spark):
    draw = random.Random(2)
    people = {i: draw.choice([None, 0, 50, 50, 300, draw.randint(1, 10**6)]) for i in range(150)}
    totals = [(i, day(d), Decimal(draw.randint(0, 9) * (d != 2)), 0 if draw.random() < 0.6 else draw.randint(0, 5))
              for d in range(4) for i in (range(170) if d else [7, 8])]
    clean = spark.createDataFrame(totals, "locality_id long, report_date date, cases decimal(20,1), deaths long")
    places = spark.createDataFrame(list(people.items()), "locality_id long, population long")
    got = {r[0]: r[1:] for r in correlation.population_rate_correlation(clean, places, parts=5).collect()}
    for d in {r[1] for r in totals}:
        rows = [(people[i], c, n) for i, at, c, n in totals if at == d and people.get(i)]
        if not rows:
            assert d not in got
            continue
        size = [p for p, _, _ in rows]
        assert got[d][0] == len(rows)
        assert got[d][1] == pytest.approx(spearman(size, [float(c) / p for p, c, _ in rows]))
        assert got[d][2] == pytest.approx(spearman(size, [n / p for p, _, n in rows]))


def test_wave_lags_equal_a_plain_search(spark):
    draw = random.Random(4)
    wave = [max(0, 40 - abs(i - 30)) + draw.randint(0, 3) for i in range(90)]
    late = {"A": 0, "B": 6, "C": -4}
    cases = {s: {i: wave[i - k] for i in range(80) if i >= k and (i + len(s) * k) % 17} for s, k in late.items()}
    rows = [(s, day(i), Decimal(n)) for s, values in cases.items() for i, n in values.items()]
    rows += [("Z", day(40), Decimal(0))]
    got = {r.state: (r.lag_days, r.correlation) for r in wave_lags.state_wave_lags(
        spark.createDataFrame(rows, "state string, report_date date, new_cases decimal(30,1)"), reach=12).collect()}
    dates = sorted({i for values in cases.values() for i in values})
    assert got.pop("Z") == (None, None)
    for s, values in cases.items():
        own = [values.get(i, 0) for i in dates]
        others = [sum(v.get(i, 0) for k, v in cases.items() if k != s) for i in dates]
        a, b = ([sum(x[i - 6:i + 1]) for i in range(6, len(x))] for x in (own, others))
        found = {}
        for lag in range(-12, 13):
            pairs = [(a[i + lag], b[i]) for i in range(len(b)) if 0 <= i + lag < len(a)]
            found[lag] = spearman(*zip(*pairs))
        lag = min((k for k, v in found.items() if v >= max(found.values()) - 1e-9), key=lambda k: (abs(k), k))
        assert got[s] == (lag, pytest.approx(found[lag]))
    assert got["B"][0] > 0 > got["C"][0]


def test_dates_with_many_localities_are_ranked_in_parts(spark):
    draw = random.Random(3)
    clean = spark.createDataFrame([(i, day(d), Decimal(draw.randint(0, 30)), draw.randint(0, 5)) for d in range(3) for i in range(80)],
                                  "locality_id long, report_date date, cases decimal(20,1), deaths long")
    places = spark.createDataFrame([(i, draw.randint(1, 40)) for i in range(80)], "locality_id long, population long")
    whole, cut = (sorted(map(tuple, correlation.population_rate_correlation(clean, places, parts=5, task_rows=n).collect())) for n in (80, 79))
    assert whole == cut and len(whole) == 3
