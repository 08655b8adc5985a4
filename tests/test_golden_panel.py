"""Golden values on a 45-row edge-case panel: five localities over nine days.

Each locality sits alone in its state, so state and locality results agree.
AA has a cases-only and a deaths-only correction and daily values of exactly
50,000 and 50,001; BB starts at zero and falls on the last day; CC has a tied
peak and a fatality of exactly 3.125%; DD has zero divisors; EE has no
population row.  ISO week 53 crosses the new year.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cumulus.operators import audits, entities, panel, trends
from cumulus.operators.merge import current_reports
from cumulus.operators.validation import accepted_reports

DAYS = [dt.date(2020, 12, 28) + dt.timedelta(days=i) for i in range(9)]
SERIES = {
    # state: (locality_id, region, cases, deaths)
    "AA": (1, "North", [10, 20, 15, 30, 30, 50030, 100031, 100041, 100051], [0, 1, 1, 2, 2, 2, 12, 11, 13]),
    "BB": (2, "North", [0, 0, 5, 10, 20, 30, 40, 50, 45], [0, 0, 0, 0, 1, 1, 1, 2, 2]),
    "CC": (3, "South", [4, 8, 16, 24, 24, 28, 30, 31, 32], [0, 0, 0, 1, 1, 1, 1, 1, 1]),
    "DD": (4, "South", [0] * 9, [0] * 9),
    "EE": (5, "South", [1] * 9, [0] * 9),
}
POPULATION = [("AA", 10_000_000), ("BB", 3_000_000), ("CC", 2_999_999), ("DD", 500_000)]


@pytest.fixture(scope="module")
def clean(spark):
    rows = []
    for state, (loc, region, cases, deaths) in SERIES.items():
        for day, c, d in zip(DAYS, cases, deaths):
            received = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(9))
            rows.append((loc, day, region, state, Decimal(c), d, received))
    raw = spark.createDataFrame(
        rows, "locality_id long, report_date date, region string, state string, "
              "cases decimal(20,1), deaths long, received_at timestamp")
    return panel.clean_panel(current_reports(accepted_reports(raw))).cache()


@pytest.fixture(scope="module")
def pop(spark):
    return spark.createDataFrame(POPULATION, "state string, population long")


def by_state(df, col):
    return {r["state"]: r[col] for r in df.collect()}


def test_daily_values_and_flags(clean):
    got = {}
    for r in clean.orderBy("report_date").collect():
        got.setdefault(r["state"], []).append(int(r["new_cases"]))
    assert got["AA"] == [10, 10, 0, 15, 0, 50000, 50001, 10, 10]
    assert got["BB"] == [0, 0, 5, 5, 10, 10, 10, 10, 0]
    assert got["CC"] == [4, 4, 8, 8, 0, 4, 2, 1, 1]
    assert got["DD"] == [0] * 9
    assert got["EE"] == [1] + [0] * 8
    flagged = sorted((r["state"], r["report_date"]) for r in audits.correction_log(clean).collect())
    assert flagged == [("AA", dt.date(2020, 12, 30)), ("AA", dt.date(2021, 1, 4)), ("BB", dt.date(2021, 1, 5))]


def test_correction_rate_and_status(clean):
    r = audits.correction_rate(clean).first()
    assert (r["correction_rows"], r["n_rows"], r["correction_pct"]) == (3, 45, 6.667)
    status = {r["quality_status"]: r["n_rows"] for r in audits.status_counts(clean).collect()}
    assert status == {"no_report": 23, "valid": 21, "check_cases": 1}
    assert audits.official_corrections(clean).count() == 0
    flagged = panel.clean_panel(clean.select("locality_id", "report_date", "region", "state", "cases", "deaths"),
                                corrections="flag")
    status = {r["quality_status"]: r["n_rows"] for r in audits.status_counts(flagged).collect()}
    assert status == {"no_report": 21, "valid": 20, "official_correction": 3, "check_cases": 1}


def test_entity_summaries(clean, pop):
    fat = {r["locality_id"]: r["fatality_pct"] for r in entities.locality_fatality(clean).collect()}
    assert fat == {1: 0.01, 2: 4.44, 3: 3.13, 4: None, 5: 0.0}
    growth = {r["locality_id"]: r["growth_pct"] for r in entities.locality_growth(clean).collect()}
    assert growth == {1: 1000410.0, 2: None, 3: 700.0, 4: None, 5: 0.0}
    mean = {r["locality_id"]: r["mean_new_cases"] for r in entities.locality_daily_mean(clean).collect()}
    assert mean == {1: 11117.0, 2: 6.0, 3: 4.0, 4: 0.0, 5: 0.0}
    vol = {r["locality_id"]: r["volatility"] for r in entities.locality_volatility(clean).collect()}
    assert vol == {1: 20784.0, 2: 4.0, 3: 3.0, 4: 0.0, 5: 0.0}
    share = {r["locality_id"]: r["share_pct"] for r in entities.locality_share(clean).collect()}
    assert share == {1: 99.92, 2: 0.05, 3: 0.03, 4: 0.0, 5: 0.0}
    snap = by_state(entities.state_snapshot_view(clean, pop), "cases_per_100k")
    assert snap == {"AA": 1000.51, "BB": 1.5, "CC": 1.07, "DD": 0.0}


def test_last_seven_report_mean(clean):
    last = (trends.locality_moving_average(clean).where("report_date = '2021-01-05'")
            .select("locality_id", "cases_ma").collect())
    assert {r["locality_id"]: r["cases_ma"] for r in last} == {1: 14291.0, 2: 7.0, 3: 3.0, 4: 0.0, 5: 0.0}


def test_national_series(clean):
    rows = trends.national_moving_average(clean).orderBy("report_date").collect()
    assert [int(r["new_cases"]) for r in rows] == [15, 14, 13, 28, 10, 50014, 50013, 21, 11]
    assert [r["cases_ma"] for r in rows] == [15.0, 14.5, 14.0, 17.5, 16.0, 8349.0, 14301.0, 14301.9, 14301.4]
    months = {(r["year"], r["month"]): (int(r["new_cases"]), r["new_deaths"])
              for r in trends.monthly_totals(clean).collect()}
    assert months == {(2020, 12): (70, 3), (2021, 1): (100069, 14)}


def test_monthly_growth(clean):
    rows = trends.monthly_growth(clean).orderBy("year", "month").collect()
    assert rows[0]["growth_pct"] is None
    assert (int(rows[1]["previous_month_cases"]), int(rows[1]["month_end_cases"]), rows[1]["growth_pct"]) == \
        (30, 100051, 333403.33)
    summed = trends.monthly_growth(clean, across="sum").orderBy("year", "month").collect()
    assert (int(summed[1]["previous_month_cases"]), int(summed[1]["month_end_cases"]), summed[1]["growth_pct"]) == \
        (65, 100134, 153952.31)


def test_weeks_keep_the_calendar_year(clean):
    got = [(r["year"], r["iso_week"], int(r["new_cases"]), r["new_deaths"]) for r in trends.top_weeks(clean).collect()]
    assert got == [(2021, 53, 100037, 11), (2020, 53, 70, 3), (2021, 1, 32, 3)]
    iso = [(r["year"], r["iso_week"], int(r["new_cases"])) for r in trends.top_weeks(clean, week_year="iso").collect()]
    assert iso == [(2020, 53, 100107), (2021, 1, 32)]


def test_region_peaks_keep_ties(clean):
    cases = sorted((r["region"], str(r["peak_date"]), int(r["peak_new_cases"]))
                   for r in trends.region_case_peaks(clean).collect())
    assert cases == [("North", "2021-01-03", 50011), ("South", "2020-12-30", 8), ("South", "2020-12-31", 8)]
    deaths = sorted((r["region"], str(r["peak_date"]), r["peak_new_deaths"])
                    for r in trends.region_death_peaks(clean).collect())
    assert deaths == [("North", "2021-01-03", 10), ("South", "2020-12-31", 1)]


def test_population_tiers_boundaries(clean, pop):
    tiers = {r["tier"]: r["n_states"] for r in entities.population_tiers(clean, pop).collect()}
    # AA sits on 10,000,000 (large), BB on 3,000,000 (medium), CC one below (small).
    assert tiers == {"large": 1, "medium": 1, "small": 2}
    small = sorted(r["state"] for r in entities.small_state_rates(clean, pop).collect())
    assert small == ["CC", "DD"]


def test_growth_from_first_positive(clean):
    got = {r["locality_id"]: (r["start_cases"], r["growth_pct"])
           for r in entities.locality_growth(clean, base="first_positive").collect()}
    assert got[2] == (Decimal("5.0"), 900.0)   # BB starts at 0, first positive is 5, max 50
    assert got[1][1] == 1000410.0
    assert got[4] == (None, None)              # DD never reports a positive total
