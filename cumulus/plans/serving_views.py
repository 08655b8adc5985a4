"""The serving datasets as SQL views, for readers that know nothing of this library.

A catalog keeps a view as text and works it out anew at every read, its files included.  So a view shows the newest
stored tables for as long as it exists, and with a lasting catalog any later session or dashboard reads it by name.
"""

from __future__ import annotations


def _ratio(top: str, bottom: str, times: int, places: int) -> str:
    """top * times / bottom, rounded half away from zero with whole-number arithmetic; null without a divisor."""
    scale = 10**places
    return (f"sign({top}) * CAST((2 * abs(CAST({top} AS DECIMAL(30,1))) * {times * scale} + {bottom})"
            f" DIV nullif(2 * {bottom}, 0) AS DOUBLE) / {scale}.0D")


def _rank(top: str, bottom: str) -> str:
    return f"rank() OVER (ORDER BY try_divide(CAST({top} AS DOUBLE), CAST({bottom} AS DOUBLE)) DESC NULLS LAST)"


def _rates(places: int) -> str:
    return (f"{_ratio('cases', 'population', 100000, places)} AS cases_per_100k, "
            f"{_ratio('deaths', 'population', 100000, places)} AS deaths_per_100k")


_SUMS = "sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, sum(cases) AS total_cases, sum(deaths) AS total_deaths"
_CALENDAR = "year(report_date) AS year, month(report_date) AS month, weekofyear(report_date) AS iso_week"

#: Each view as a query over the relations `panel`, `places` (the localities) and `states` (the states' population).
VIEWS = {
    "fact_view": f"""
        SELECT locality_id, report_date, region, panel.state, cases, deaths, new_cases, new_deaths, correction_flag,
               year, month, iso_week, population, {_rates(2)}
        FROM panel JOIN (SELECT locality_id, population FROM places) USING (locality_id)""",
    "state_snapshot_view": f"""
        SELECT state, region, cases, deaths, population, {_rates(2)}, {_ratio("deaths", "cases", 100, 2)} AS fatality_pct,
               {_rank("cases", "population")} AS cases_rank, {_rank("deaths", "population")} AS deaths_rank,
               {_rank("deaths", "cases")} AS fatality_rank
        FROM (SELECT state, min(region) AS region, sum(cases) AS cases, sum(deaths) AS deaths FROM panel
              WHERE report_date = (SELECT max(report_date) FROM panel) GROUP BY state)
        JOIN (SELECT trim(state) AS state, population FROM states) USING (state)""",
    "national_daily_view": f"""
        SELECT report_date, {_CALENDAR}, new_cases, new_deaths, total_cases, total_deaths,
               {_ratio("week_cases", "n_cases", 1, 1)} AS cases_ma, {_ratio("week_deaths", "n_deaths", 1, 1)} AS deaths_ma
        FROM (SELECT *, sum(new_cases) OVER week AS week_cases, count(new_cases) OVER week AS n_cases,
                     sum(new_deaths) OVER week AS week_deaths, count(new_deaths) OVER week AS n_deaths
              FROM (SELECT report_date, {_SUMS} FROM panel GROUP BY report_date)
              WINDOW week AS (ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))""",
    "region_daily_view": f"""
        SELECT report_date, region, {_CALENDAR}, new_cases, new_deaths, total_cases, total_deaths
        FROM (SELECT report_date, region, {_SUMS} FROM panel GROUP BY report_date, region)""",
    "region_peaks_view": """
        SELECT region, report_date, new_cases, new_deaths,
               rank() OVER (PARTITION BY region ORDER BY new_cases DESC NULLS LAST) AS cases_peak_rank,
               rank() OVER (PARTITION BY region ORDER BY new_deaths DESC NULLS LAST) AS deaths_peak_rank
        FROM (SELECT region, report_date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths FROM panel GROUP BY region, report_date)""",
    "correction_log": """
        SELECT report_date, locality_id, state, region, new_cases, new_deaths, correction_flag FROM panel WHERE correction_flag = 1""",
    "daily_deltas": """
        SELECT locality_id, report_date, region, state, cases, deaths, cases_delta, deaths_delta FROM panel""",
}


def statement(name: str, panel: str, places: str, states: str, lasting: bool) -> str:
    """The statement that creates a view over three sources, each a query in text."""
    kind = "VIEW" if lasting else "TEMPORARY VIEW"
    return f"CREATE OR REPLACE {kind} {name} AS WITH panel AS ({panel}), places AS ({places}), states AS ({states}) {VIEWS[name]}"
