"""DuckDB SQL that restates what each named query returns, for checking them.

The statements run over the input tables registered as views under their own
names (locality_reports, localities, state_population, report_lines).  They
are written independently of the Spark code, in plain SQL with window
functions, and exact rounding is done in integer arithmetic (HUGEINT) so the
comparison does not depend on floating-point division.
"""

from __future__ import annotations


def _ratio(num: str, den: str, k: int, places: int) -> str:
    """round(num * k / den, places) half away from zero, exact; NULL on a zero divisor.

    Operands carry at most one decimal place; both are scaled by 10 first.
    """
    n = f"CAST(round(({num}) * 10) AS HUGEINT)"
    d = f"CAST(round(({den}) * 10) AS HUGEINT)"
    s = 10 ** places
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"sign({n}) * sign({d}) * CAST(((2 * abs({n}) * {k * s} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {s} END)")


ACCEPTED = """
accepted AS (
  SELECT locality_id, report_date, region, trim(state) AS state, cases, deaths, received_at
  FROM locality_reports
  WHERE report_date IS NOT NULL AND region IS NOT NULL AND region <> ''
    AND state IS NOT NULL AND trim(state) <> '' AND cases IS NOT NULL AND deaths IS NOT NULL
)"""

CURRENT = ACCEPTED + """,
versions AS (SELECT DISTINCT * FROM accepted),
ranked_versions AS (
  SELECT *,
    row_number() OVER (PARTITION BY locality_id, report_date
                       ORDER BY received_at DESC, cases DESC, deaths DESC, region DESC, state DESC) AS rn,
    count(*) OVER (PARTITION BY locality_id, report_date) AS n_versions
  FROM versions
),
current_reports AS (
  SELECT locality_id, report_date, region, state, cases, deaths, received_at, n_versions
  FROM ranked_versions WHERE rn = 1
)"""

DELTAS = CURRENT + """,
deltas AS (
  SELECT locality_id, report_date, region, state, cases, deaths,
    cases - lag(cases) OVER w AS cases_delta,
    deaths - lag(deaths) OVER w AS deaths_delta
  FROM current_reports
  WINDOW w AS (PARTITION BY locality_id ORDER BY report_date)
)"""

CLEAN = DELTAS + """,
clean0 AS (
  SELECT locality_id, report_date, region, state, cases, deaths,
    CASE WHEN cases_delta IS NULL THEN cases WHEN cases_delta < 0 THEN 0 ELSE cases_delta END AS new_cases,
    CASE WHEN deaths_delta IS NULL THEN deaths WHEN deaths_delta < 0 THEN 0 ELSE deaths_delta END AS new_deaths,
    CASE WHEN cases_delta < 0 OR deaths_delta < 0 THEN 1 ELSE 0 END AS correction_flag,
    year(report_date) AS year, month(report_date) AS month, weekofyear(report_date) AS iso_week
  FROM deltas
),
clean AS (
  SELECT *,
    CASE WHEN new_cases < 0 OR new_deaths < 0 THEN 'official_correction'
         WHEN new_cases IS NULL OR new_deaths IS NULL THEN 'missing'
         WHEN new_cases > 50000 THEN 'check_cases'
         WHEN new_cases = 0 AND new_deaths = 0 THEN 'no_report'
         ELSE 'valid' END AS quality_status
  FROM clean0
),
latest AS (SELECT * FROM clean WHERE report_date = (SELECT max(report_date) FROM clean)),
state_daily AS (
  SELECT state, report_date, min(region) AS region, sum(cases) AS cases, sum(deaths) AS deaths,
    sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, count(*) AS n_localities
  FROM clean GROUP BY state, report_date
),
latest_states AS (
  SELECT * FROM state_daily WHERE report_date = (SELECT max(report_date) FROM state_daily)
),
pop AS (SELECT trim(state) AS state, population FROM state_population),
latest_states_pop AS (SELECT s.*, p.population FROM latest_states s JOIN pop p USING (state)),
corrections AS (SELECT * FROM clean WHERE correction_flag = 1)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


FEED_PROFILE = """
SELECT count(*) AS n_rows, min(report_date) AS first_date, max(report_date) AS last_date,
  count(DISTINCT locality_id) AS n_localities, count(DISTINCT report_date) AS n_dates
FROM locality_reports
"""

MISSING_COUNTS = """
SELECT
  count(*) FILTER (WHERE report_date IS NULL) AS date_missing,
  count(*) FILTER (WHERE state IS NULL OR state = '') AS state_missing,
  count(*) FILTER (WHERE region IS NULL OR region = '') AS region_missing,
  count(*) FILTER (WHERE cases IS NULL) AS cases_missing,
  count(*) FILTER (WHERE deaths IS NULL) AS deaths_missing
FROM locality_reports
"""

DUPLICATE_KEYS = """
SELECT locality_id, report_date, count(*) AS n_rows
FROM locality_reports GROUP BY locality_id, report_date HAVING count(*) > 1
"""

GRID_COMPLETENESS = """
SELECT count(DISTINCT report_date) * count(DISTINCT locality_id) AS expected_rows, count(*) AS actual_rows
FROM locality_reports
"""

LATE_ARRIVALS = """
WITH d AS (
  SELECT report_date,
    CAST(floor(epoch_us(received_at) / 86400000000) AS BIGINT)
      - CAST(date_diff('day', DATE '1970-01-01', report_date) AS BIGINT) AS delay_days
  FROM locality_reports WHERE report_date IS NOT NULL
)
SELECT report_date, count(*) AS n_rows, count(*) FILTER (WHERE delay_days > 2) AS n_late,
  CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM d GROUP BY report_date
"""

VALIDATE_REPORTS = """
WITH r AS (
  SELECT locality_id, report_date, region, trim(state) AS state, cases, deaths, received_at,
    CASE WHEN report_date IS NULL THEN 'missing_date'
         WHEN region IS NULL OR region = '' THEN 'missing_region'
         WHEN state IS NULL OR trim(state) = '' THEN 'missing_state'
         WHEN cases IS NULL THEN 'missing_cases'
         WHEN deaths IS NULL THEN 'missing_deaths' END AS reason
  FROM locality_reports
)
SELECT locality_id, report_date, region, state, cases, deaths, received_at,
  reason IS NULL AS accepted, reason
FROM r
"""

CURRENT_REPORTS = _with(CURRENT, "SELECT * FROM current_reports")

RESTATEMENT_AUDIT = _with(ACCEPTED, """
, ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY locality_id, report_date ORDER BY received_at ASC, cases ASC, deaths ASC) AS first_rn,
    row_number() OVER (PARTITION BY locality_id, report_date ORDER BY received_at DESC, cases DESC, deaths DESC) AS last_rn
  FROM accepted
), g AS (
  SELECT locality_id, report_date, count(DISTINCT (cases, deaths)) AS n_versions
  FROM accepted GROUP BY locality_id, report_date HAVING count(DISTINCT (cases, deaths)) >= 2
)
SELECT g.locality_id, g.report_date, g.n_versions,
  f.cases AS first_cases, l.cases AS last_cases, f.deaths AS first_deaths, l.deaths AS last_deaths,
  l.cases - f.cases AS cases_change
FROM g
JOIN ordered f ON f.locality_id = g.locality_id AND f.report_date = g.report_date AND f.first_rn = 1
JOIN ordered l ON l.locality_id = g.locality_id AND l.report_date = g.report_date AND l.last_rn = 1
""")

DAILY_DELTAS = _with(DELTAS, "SELECT * FROM deltas")

NEGATIVE_DELTAS = _with(DELTAS, """
SELECT locality_id, report_date, cases_delta, deaths_delta FROM deltas
WHERE cases_delta < 0 OR deaths_delta < 0
""")

CORRECTION_DAYS = _with(DELTAS, """
SELECT locality_id, count(*) FILTER (WHERE cases_delta < 0) AS case_correction_days,
  count(*) FILTER (WHERE deaths_delta < 0) AS death_correction_days
FROM deltas GROUP BY locality_id
HAVING count(*) FILTER (WHERE cases_delta < 0 OR deaths_delta < 0) > 0
""")

GAP_REPORT = _with(CURRENT, """
SELECT * FROM (
  SELECT locality_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS n_reports,
    date_diff('day', min(report_date), max(report_date)) + 1 - count(*) AS n_missing_days
  FROM current_reports GROUP BY locality_id
) WHERE n_missing_days > 0
""")

ORPHAN_REPORTS = _with(CURRENT, """
, o AS (SELECT * FROM current_reports WHERE locality_id NOT IN (SELECT locality_id FROM localities))
SELECT locality_id, arg_max(state, report_date) AS state, count(*) AS n_reports,
  arg_max(cases, report_date) AS last_cases
FROM o GROUP BY locality_id
""")

BUILD_CLEAN_PANEL = _with(CLEAN, "SELECT * FROM clean")

RECONCILE_ROWS = _with(CLEAN, """
SELECT (SELECT count(*) FROM clean) AS clean_rows, (SELECT count(*) FROM current_reports) AS raw_rows
""")

CORRECTION_RATE = _with(CLEAN, f"""
SELECT correction_rows, n_rows, {_ratio('correction_rows', 'n_rows', 100, 3)} AS correction_pct
FROM (SELECT coalesce(sum(correction_flag), 0) AS correction_rows, count(*) AS n_rows FROM clean)
""")

LARGEST_INCREMENTS = _with(CLEAN, """
SELECT locality_id, state, report_date, new_cases FROM clean
ORDER BY new_cases DESC NULLS LAST, report_date ASC, locality_id ASC LIMIT 15
""")

STATUS_COUNTS = _with(CLEAN, "SELECT quality_status, count(*) AS n_rows FROM clean GROUP BY quality_status")

OFFICIAL_CORRECTIONS = _with(CLEAN, """
SELECT locality_id, count(*) AS n_corrections FROM clean
WHERE quality_status = 'official_correction' GROUP BY locality_id
""")

CORRECTION_LOG = _with(CLEAN, """
SELECT report_date, locality_id, state, region, new_cases, new_deaths, correction_flag FROM corrections
""")

CORRECTIONS_BY_LEVEL = _with(CLEAN, """
SELECT 'state' AS level, state AS name, count(*) AS n_corrections FROM corrections GROUP BY state
UNION ALL
SELECT 'region' AS level, region AS name, count(*) AS n_corrections FROM corrections GROUP BY region
""")

CORRECTION_FOOTPRINT = _with(CLEAN, """
SELECT count(*) AS correction_rows, count(DISTINCT locality_id) AS n_localities, count(DISTINCT state) AS n_states
FROM corrections
""")

STATE_QUALITY_SCORECARD = _with(CLEAN, f"""
SELECT state, n_rows, n_check_cases, n_no_report, n_valid, correction_rows,
  {_ratio('correction_rows', 'n_rows', 100, 3)} AS correction_pct, n_localities
FROM (
  SELECT state, count(*) AS n_rows,
    count(*) FILTER (WHERE quality_status = 'check_cases') AS n_check_cases,
    count(*) FILTER (WHERE quality_status = 'no_report') AS n_no_report,
    count(*) FILTER (WHERE quality_status = 'valid') AS n_valid,
    sum(correction_flag) AS correction_rows, count(DISTINCT locality_id) AS n_localities
  FROM clean GROUP BY state
)
""")

LOCALITY_LAST_REPORT = _with(CLEAN, """
SELECT locality_id, max(report_date) AS last_date, arg_max(cases, report_date) AS cases,
  arg_max(deaths, report_date) AS deaths,
  CAST(date_diff('day', max(report_date), (SELECT max(report_date) FROM clean)) AS INTEGER) AS days_behind
FROM clean GROUP BY locality_id
""")

MONTHLY_TOTALS = _with(CLEAN, """
SELECT year, month, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths FROM clean GROUP BY year, month
""")

MONTHLY_CASES = _with(CLEAN, "SELECT year, month, sum(new_cases) AS new_cases FROM clean GROUP BY year, month")

_NATIONAL = """
, daily AS (
  SELECT report_date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
    sum(cases) AS total_cases, sum(deaths) AS total_deaths
  FROM clean GROUP BY report_date
), daily_ma AS (
  SELECT *,
    sum(new_cases) OVER w AS sc, count(new_cases) OVER w AS nc,
    sum(new_deaths) OVER w AS sd, count(new_deaths) OVER w AS nd
  FROM daily WINDOW w AS (ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

NATIONAL_MOVING_AVERAGE = _with(CLEAN + _NATIONAL, f"""
SELECT report_date, new_cases, new_deaths, {_ratio('sc', 'nc', 1, 1)} AS cases_ma,
  {_ratio('sd', 'nd', 1, 1)} AS deaths_ma
FROM daily_ma
""")

NATIONAL_DAILY_VIEW = _with(CLEAN + _NATIONAL, f"""
SELECT report_date, year(report_date) AS year, month(report_date) AS month,
  weekofyear(report_date) AS iso_week, new_cases, new_deaths, total_cases, total_deaths,
  {_ratio('sc', 'nc', 1, 1)} AS cases_ma, {_ratio('sd', 'nd', 1, 1)} AS deaths_ma
FROM daily_ma
""")

SMOOTHED_PEAK = _with(CLEAN + _NATIONAL, f"""
, m AS (SELECT report_date, {_ratio('sd', 'nd', 1, 1)} AS deaths_ma FROM daily_ma)
SELECT report_date AS peak_date, deaths_ma AS peak_ma FROM m WHERE deaths_ma = (SELECT max(deaths_ma) FROM m)
""")

LOCALITY_MOVING_AVERAGE = _with(CLEAN, f"""
, w AS (
  SELECT report_date, locality_id, new_cases,
    sum(new_cases) OVER win AS s, count(new_cases) OVER win AS n
  FROM clean WINDOW win AS (PARTITION BY locality_id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT report_date, locality_id, new_cases, {_ratio('s', 'n', 1, 0)} AS cases_ma FROM w
""")

MONTHLY_GROWTH = _with(CLEAN, f"""
, per_loc AS (SELECT year, month, locality_id, max(cases) AS m FROM clean GROUP BY ALL),
monthly AS (SELECT year, month, max(m) AS month_end_cases FROM per_loc GROUP BY year, month),
g AS (SELECT *, lag(month_end_cases) OVER (ORDER BY year, month) AS previous_month_cases FROM monthly)
SELECT year, month, month_end_cases, previous_month_cases,
  {_ratio('month_end_cases - previous_month_cases', 'previous_month_cases', 100, 2)} AS growth_pct
FROM g
""")

DAYS_BY_VOLUME = _with(CLEAN, "SELECT report_date, sum(new_cases) AS new_cases FROM clean GROUP BY report_date")

TOP_DAYS = _with(CLEAN, """
SELECT report_date, sum(new_cases) AS new_cases FROM clean GROUP BY report_date
ORDER BY new_cases DESC NULLS LAST, report_date ASC LIMIT 10
""")

TOP_WEEKS = _with(CLEAN, """
SELECT year, iso_week, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths FROM clean
GROUP BY year, iso_week ORDER BY new_cases DESC NULLS LAST, year, iso_week LIMIT 10
""")

_REGION_DAY = """
, rd AS (SELECT region, report_date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
         FROM clean GROUP BY region, report_date)"""

REGION_CASE_PEAKS = _with(CLEAN + _REGION_DAY, """
SELECT region, report_date AS peak_date, new_cases AS peak_new_cases FROM rd
WHERE new_cases = (SELECT max(new_cases) FROM rd r2 WHERE r2.region IS NOT DISTINCT FROM rd.region)
""")

REGION_DEATH_PEAKS = _with(CLEAN + _REGION_DAY, """
SELECT region, report_date AS peak_date, new_deaths AS peak_new_deaths FROM rd
WHERE new_deaths = (SELECT max(new_deaths) FROM rd r2 WHERE r2.region IS NOT DISTINCT FROM rd.region)
""")

REGION_PEAKS_VIEW = _with(CLEAN + _REGION_DAY, """
SELECT region, report_date, new_cases, new_deaths,
  CAST(rank() OVER (PARTITION BY region ORDER BY new_cases DESC NULLS LAST) AS INTEGER) AS cases_peak_rank,
  CAST(rank() OVER (PARTITION BY region ORDER BY new_deaths DESC NULLS LAST) AS INTEGER) AS deaths_peak_rank
FROM rd
""")

REGION_DAILY_VIEW = _with(CLEAN, """
SELECT report_date, region, year(report_date) AS year, month(report_date) AS month,
  weekofyear(report_date) AS iso_week, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
  sum(cases) AS total_cases, sum(deaths) AS total_deaths
FROM clean GROUP BY report_date, region
""")

STATE_DAILY_PANEL = _with(CLEAN, "SELECT * FROM state_daily")

CORRECTION_TIMELINE = _with(CLEAN, """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS period, sum(new_cases) AS new_cases,
  sum(correction_flag) AS n_corrections
FROM clean GROUP BY 1
""")

REGION_RANKING = _with(CLEAN, """
SELECT region, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths FROM clean GROUP BY region
""")

REGION_TOTALS = _with(CLEAN, """
SELECT region, sum(cases) AS total_cases, sum(deaths) AS total_deaths FROM latest GROUP BY region
""")

REGION_SHARE = _with(CLEAN, f"""
, t AS (SELECT region, sum(cases) AS total_cases FROM latest GROUP BY region)
SELECT region, {_ratio('total_cases', '(SELECT sum(total_cases) FROM t)', 100, 2)} AS share_pct FROM t
""")

REGION_PER_CAPITA = _with(CLEAN, f"""
, g AS (SELECT region, sum(cases) AS total_cases, sum(deaths) AS total_deaths, sum(population) AS population
        FROM latest_states_pop GROUP BY region)
SELECT region, total_cases, total_deaths, population,
  {_ratio('total_cases', 'population', 100000, 1)} AS cases_per_100k,
  {_ratio('total_deaths', 'population', 100000, 1)} AS deaths_per_100k
FROM g
""")

STATE_PER_CAPITA = _with(CLEAN, f"""
SELECT state, region, cases, deaths, population,
  {_ratio('cases', 'population', 100000, 1)} AS cases_per_100k,
  {_ratio('deaths', 'population', 100000, 1)} AS deaths_per_100k,
  CAST(rank() OVER (ORDER BY CAST(cases AS DOUBLE) / nullif(population, 0) DESC NULLS LAST) AS INTEGER) AS cases_rank,
  CAST(rank() OVER (ORDER BY CAST(deaths AS DOUBLE) / nullif(population, 0) DESC NULLS LAST) AS INTEGER) AS deaths_rank
FROM latest_states_pop
""")

STATE_SNAPSHOT_VIEW = _with(CLEAN, f"""
SELECT state, region, cases, deaths, population,
  {_ratio('cases', 'population', 100000, 2)} AS cases_per_100k,
  {_ratio('deaths', 'population', 100000, 2)} AS deaths_per_100k,
  {_ratio('deaths', 'cases', 100, 2)} AS fatality_pct,
  CAST(rank() OVER (ORDER BY CAST(cases AS DOUBLE) / nullif(population, 0) DESC NULLS LAST) AS INTEGER) AS cases_rank,
  CAST(rank() OVER (ORDER BY CAST(deaths AS DOUBLE) / nullif(population, 0) DESC NULLS LAST) AS INTEGER) AS deaths_rank,
  CAST(rank() OVER (ORDER BY CAST(deaths AS DOUBLE) / nullif(cases, 0) DESC NULLS LAST) AS INTEGER) AS fatality_rank
FROM latest_states_pop
""")

NATIONAL_KPIS = _with(CLEAN, f"""
, t AS (SELECT sum(cases) AS total_cases, sum(deaths) AS total_deaths, sum(population) AS pop FROM latest_states_pop)
SELECT total_cases, total_deaths, {_ratio('total_deaths', 'total_cases', 100, 2)} AS fatality_pct,
  {_ratio('total_cases', 'pop', 100000, 2)} AS cases_per_100k,
  {_ratio('total_deaths', 'pop', 100000, 2)} AS deaths_per_100k
FROM t
""")

POPULATION_TIERS = _with(CLEAN, """
, r AS (
  SELECT CASE WHEN population >= 10000000 THEN 'large' WHEN population >= 3000000 THEN 'medium'
              ELSE 'small' END AS tier,
    CAST(cases AS DOUBLE) * 100000 / nullif(population, 0) AS cr,
    CAST(deaths AS DOUBLE) * 100000 / nullif(population, 0) AS dr
  FROM latest_states_pop
)
SELECT tier, count(*) AS n_states, round(avg(cr), 1) AS avg_cases_per_100k, round(avg(dr), 1) AS avg_deaths_per_100k
FROM r GROUP BY tier
""")

SMALL_STATE_RATES = _with(CLEAN, f"""
SELECT state, region, population, {_ratio('cases', 'population', 100000, 1)} AS cases_per_100k
FROM latest_states_pop WHERE population < 3000000
""")

WEEKLY_STATE_REPORT = _with(CLEAN, f"""
, w AS (
  SELECT state, yearweek(report_date) // 100 AS week_year, weekofyear(report_date) AS iso_week,
    min(region) AS region, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
  FROM state_daily GROUP BY 1, 2, 3
)
SELECT w.state, CAST(week_year AS INTEGER) AS week_year, iso_week, region, new_cases, new_deaths, p.population,
  {_ratio('new_cases', 'p.population', 100000, 2)} AS cases_per_100k,
  CAST(rank() OVER (PARTITION BY week_year, iso_week ORDER BY new_cases DESC NULLS LAST) AS INTEGER) AS week_rank
FROM w LEFT JOIN pop p USING (state)
""")

LOCALITY_FATALITY = _with(CLEAN, f"""
SELECT locality_id, cases, deaths, {_ratio('deaths', 'cases', 100, 2)} AS fatality_pct FROM latest
""")

FATALITY_RANKING = _with(CLEAN, f"""
SELECT locality_id, state, region, cases, deaths, {_ratio('deaths', 'cases', 100, 2)} AS fatality_pct,
  CAST(rank() OVER (ORDER BY CAST(deaths AS DOUBLE) / nullif(CAST(cases AS DOUBLE), 0) DESC NULLS LAST) AS INTEGER)
    AS fatality_rank
FROM latest
""")

NATIONAL_FATALITY = _with(CLEAN, f"""
SELECT {_ratio('d', 'c', 100, 2)} AS fatality_pct FROM (SELECT sum(deaths) AS d, sum(cases) AS c FROM latest)
""")

LOCALITY_MAX_TOTALS = _with(CLEAN, "SELECT locality_id, max(cases) AS total_cases FROM clean GROUP BY locality_id")

LOCALITY_GROWTH = _with(CLEAN, f"""
SELECT locality_id, start_cases, end_cases, {_ratio('end_cases - start_cases', 'start_cases', 100, 2)} AS growth_pct
FROM (SELECT locality_id, min(cases) AS start_cases, max(cases) AS end_cases FROM clean GROUP BY locality_id)
""")

LOCALITY_DAILY_MEAN = _with(CLEAN, f"""
SELECT locality_id, {_ratio('s', 'n', 1, 0)} AS mean_new_cases
FROM (SELECT locality_id, sum(new_cases) AS s, count(new_cases) AS n FROM clean GROUP BY locality_id)
""")

LOCALITY_VOLATILITY = _with(CLEAN, """
SELECT locality_id, round_even(stddev_pop(CAST(new_cases AS DOUBLE)), 0) AS volatility FROM clean GROUP BY locality_id
""")

LOCALITY_SHARE = _with(CLEAN, f"""
, t AS (SELECT locality_id, max(cases) AS total_cases FROM clean GROUP BY locality_id)
SELECT locality_id, {_ratio('total_cases', '(SELECT sum(total_cases) FROM t)', 100, 2)} AS share_pct FROM t
""")

LOCALITY_PER_CAPITA_RANKING = _with(CLEAN, f"""
, j AS (SELECT l.locality_id, l.state, d.population, l.cases, l.deaths FROM latest l JOIN localities d USING (locality_id))
SELECT locality_id, state, population,
  {_ratio('cases', 'population', 100000, 1)} AS cases_per_100k,
  {_ratio('deaths', 'population', 100000, 1)} AS deaths_per_100k,
  CAST(rank() OVER (ORDER BY CAST(cases AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0) DESC NULLS LAST) AS INTEGER) AS cases_rank,
  CAST(rank() OVER (ORDER BY CAST(deaths AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0) DESC NULLS LAST) AS INTEGER) AS deaths_rank
FROM j
""")

FACT_VIEW = _with(CLEAN, f"""
SELECT c.locality_id, report_date, region, c.state, cases, deaths, new_cases, new_deaths, correction_flag,
  year, month, iso_week, d.population,
  {_ratio('cases', 'd.population', 100000, 2)} AS cases_per_100k,
  {_ratio('deaths', 'd.population', 100000, 2)} AS deaths_per_100k
FROM clean c JOIN localities d USING (locality_id)
""")

HEADLINE_RECORDS = _with(CLEAN, f"""
, rt AS (SELECT region, sum(cases) AS total_cases FROM latest GROUP BY region),
fat AS (SELECT state, deaths, cases, CAST(deaths AS DOUBLE) / CAST(cases AS DOUBLE) AS r
        FROM latest_states WHERE cases > 0),
days AS (SELECT report_date, sum(new_cases) AS new_cases FROM clean GROUP BY report_date)
SELECT 'region_most_cases' AS record, region AS holder, CAST(total_cases AS DOUBLE) AS value
FROM rt WHERE total_cases = (SELECT max(total_cases) FROM rt)
UNION ALL
SELECT 'state_most_cases', state, CAST(cases AS DOUBLE) FROM latest_states
WHERE cases = (SELECT max(cases) FROM latest_states)
UNION ALL
SELECT 'state_highest_fatality', state, {_ratio('deaths', 'cases', 100, 2)} FROM fat
WHERE r = (SELECT max(r) FROM fat)
UNION ALL
SELECT 'day_most_new_cases', strftime(report_date, '%Y-%m-%d'), CAST(new_cases AS DOUBLE) FROM days
WHERE new_cases = (SELECT max(new_cases) FROM days)
""")

LOAD_POPULATION = """
WITH k AS (
  SELECT 'state' AS level, trim(state) AS entity, population FROM state_population
  UNION ALL
  SELECT 'locality', CAST(locality_id AS VARCHAR), population FROM localities
), g AS (
  SELECT level, entity, count(*) AS n_rows, min(population) AS p FROM k GROUP BY level, entity
)
SELECT level, entity, CASE WHEN n_rows = 1 THEN p END AS population, n_rows,
  CASE WHEN n_rows > 1 THEN 'duplicate_key' WHEN p IS NULL THEN 'null_population'
       WHEN p = 0 THEN 'zero_population' END AS issue
FROM g
"""

INGEST_REPORT_LINES = r"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM report_lines),
body AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM lines
  WHERE NOT starts_with(regexp_replace(line, '^' || chr(65279), ''), 'report_date,')
),
f AS (
  SELECT file_name, line_no,
    list_transform(string_split(text, ','),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN substr(x, 2, length(x) - 2) ELSE x END) AS f
  FROM body
),
t AS (
  SELECT file_name, line_no,
    CASE WHEN len(f) = 6 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f[1] AS DATE) END AS report_date,
    CASE WHEN len(f) = 6 AND f[2] <> '' THEN f[2] END AS region,
    CASE WHEN len(f) = 6 AND trim(f[3]) <> '' THEN trim(f[3]) END AS state,
    CASE WHEN len(f) = 6 AND regexp_full_match(f[4], '[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS locality_id,
    CASE WHEN len(f) = 6 AND regexp_full_match(f[5], '[0-9]+(\.[0-9])?') THEN try_cast(f[5] AS DECIMAL(20,1)) END AS cases,
    CASE WHEN len(f) = 6 AND regexp_full_match(f[6], '[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS deaths
  FROM f
),
a AS (
  SELECT *, (report_date IS NOT NULL AND region IS NOT NULL AND state IS NOT NULL AND locality_id IS NOT NULL
             AND cases IS NOT NULL AND deaths IS NOT NULL) AS accepted
  FROM t
)
SELECT file_name, line_no,
  CASE WHEN accepted THEN report_date END AS report_date, CASE WHEN accepted THEN region END AS region,
  CASE WHEN accepted THEN state END AS state, CASE WHEN accepted THEN locality_id END AS locality_id,
  CASE WHEN accepted THEN cases END AS cases, CASE WHEN accepted THEN deaths END AS deaths, accepted
FROM a
"""

PUBLISH_VIEWS = _with(CLEAN, f"""
SELECT 'fact_view' AS view_name, (SELECT count(*) FROM clean JOIN localities USING (locality_id)) AS n_rows
UNION ALL SELECT 'state_snapshot_view', (SELECT count(*) FROM latest_states_pop)
UNION ALL SELECT 'national_daily_view', (SELECT count(DISTINCT report_date) FROM clean)
UNION ALL SELECT 'region_daily_view', (SELECT count(*) FROM (SELECT DISTINCT report_date, region FROM clean))
UNION ALL SELECT 'region_peaks_view', (SELECT count(*) FROM (SELECT DISTINCT report_date, region FROM clean))
UNION ALL SELECT 'correction_log', (SELECT count(*) FROM corrections)
UNION ALL SELECT 'daily_deltas', (SELECT count(*) FROM current_reports)
""")

LOCALITY_REPORTING_LATENCY = f"""
WITH d AS (
  SELECT locality_id,
    CAST(floor(epoch_us(received_at) / 86400000000) AS BIGINT)
      - CAST(date_diff('day', DATE '1970-01-01', report_date) AS BIGINT) AS delay_days
  FROM locality_reports WHERE report_date IS NOT NULL
), g AS (
  SELECT locality_id, count(*) AS n_reports, count(*) FILTER (WHERE delay_days = 0) AS n_same_day,
    count(*) FILTER (WHERE delay_days > 2) AS n_late, CAST(max(delay_days) AS INTEGER) AS max_delay_days
  FROM d GROUP BY locality_id
)
SELECT *, {_ratio('n_late', 'n_reports', 100, 2)} AS late_pct FROM g
"""

REGION_WEEKLY_GROWTH = _with(CLEAN, f"""
, w AS (
  SELECT region, yearweek(report_date) // 100 AS week_year, weekofyear(report_date) AS iso_week,
    sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
  FROM clean GROUP BY 1, 2, 3
), g AS (
  SELECT *, lag(new_cases) OVER (PARTITION BY region ORDER BY week_year, iso_week) AS previous_week_cases FROM w
)
SELECT region, CAST(week_year AS INTEGER) AS week_year, iso_week, new_cases, new_deaths, previous_week_cases,
  {_ratio('new_cases - previous_week_cases', 'previous_week_cases', 100, 2)} AS growth_pct
FROM g
""")

STATE_TOTALS_BY_AGE = _with(CURRENT + ",", f"""
ages AS (SELECT unnest([1, 7, 14, 30]) AS age_days),
known AS (
  SELECT a.age_days, v.locality_id, v.report_date, v.cases, v.deaths,
    row_number() OVER (PARTITION BY a.age_days, v.locality_id, v.report_date
                       ORDER BY v.received_at DESC, v.cases DESC, v.deaths DESC) AS rn
  FROM versions v, ages a
  WHERE v.received_at < CAST(v.report_date AS TIMESTAMP) + to_days(CAST(1 + a.age_days AS INTEGER))
),
t AS (
  SELECT c.state, c.report_date, a.age_days, count(k.rn) AS n_localities, coalesce(sum(k.cases), 0) AS cases,
    coalesce(sum(k.deaths), 0) AS deaths, sum(c.cases) AS final_cases
  FROM current_reports c CROSS JOIN ages a
  LEFT JOIN known k ON k.rn = 1 AND k.age_days = a.age_days AND k.locality_id = c.locality_id AND k.report_date = c.report_date
  GROUP BY ALL
)
SELECT *, {_ratio('cases', 'final_cases', 100, 2)} AS known_pct FROM t
WHERE CAST(report_date AS TIMESTAMP) + to_days(CAST(1 + age_days AS INTEGER)) <= (SELECT max(received_at) FROM accepted)
""")

UNIFIED_PANEL = _with(CURRENT.replace("current_reports AS", "feed_reports AS") + f""",
typed_lines AS ({INGEST_REPORT_LINES.strip()}),
best_lines AS (
  SELECT DISTINCT ON (locality_id, report_date) * FROM typed_lines WHERE accepted
  ORDER BY locality_id, report_date, string_split(file_name, '/')[-1] DESC, file_name DESC, line_no DESC
),
current_reports AS (
  SELECT locality_id, report_date, region, state, cases, deaths, 'feed' AS source FROM feed_reports
  UNION ALL
  SELECT locality_id, report_date, region, state, cases, deaths, 'lines' FROM best_lines
  ANTI JOIN feed_reports USING (locality_id, report_date)
)""" + CLEAN.removeprefix(CURRENT), """
SELECT clean.*, source FROM clean JOIN current_reports USING (locality_id, report_date)
""")

BY_QUERY = {
    "locality_reporting_latency": LOCALITY_REPORTING_LATENCY,
    "region_weekly_growth": REGION_WEEKLY_GROWTH,
    "feed_profile": FEED_PROFILE,
    "missing_counts": MISSING_COUNTS,
    "duplicate_keys": DUPLICATE_KEYS,
    "grid_completeness": GRID_COMPLETENESS,
    "late_arrivals": LATE_ARRIVALS,
    "validate_reports": VALIDATE_REPORTS,
    "current_reports": CURRENT_REPORTS,
    "restatement_audit": RESTATEMENT_AUDIT,
    "daily_deltas": DAILY_DELTAS,
    "negative_deltas": NEGATIVE_DELTAS,
    "correction_days": CORRECTION_DAYS,
    "gap_report": GAP_REPORT,
    "orphan_reports": ORPHAN_REPORTS,
    "build_clean_panel": BUILD_CLEAN_PANEL,
    "reconcile_rows": RECONCILE_ROWS,
    "correction_rate": CORRECTION_RATE,
    "largest_increments": LARGEST_INCREMENTS,
    "status_counts": STATUS_COUNTS,
    "official_corrections": OFFICIAL_CORRECTIONS,
    "correction_log": CORRECTION_LOG,
    "corrections_by_level": CORRECTIONS_BY_LEVEL,
    "correction_footprint": CORRECTION_FOOTPRINT,
    "state_quality_scorecard": STATE_QUALITY_SCORECARD,
    "locality_last_report": LOCALITY_LAST_REPORT,
    "monthly_totals": MONTHLY_TOTALS,
    "monthly_cases": MONTHLY_CASES,
    "national_moving_average": NATIONAL_MOVING_AVERAGE,
    "national_daily_view": NATIONAL_DAILY_VIEW,
    "smoothed_peak": SMOOTHED_PEAK,
    "locality_moving_average": LOCALITY_MOVING_AVERAGE,
    "monthly_growth": MONTHLY_GROWTH,
    "days_by_volume": DAYS_BY_VOLUME,
    "top_days": TOP_DAYS,
    "top_weeks": TOP_WEEKS,
    "region_case_peaks": REGION_CASE_PEAKS,
    "region_death_peaks": REGION_DEATH_PEAKS,
    "region_peaks_view": REGION_PEAKS_VIEW,
    "region_daily_view": REGION_DAILY_VIEW,
    "state_daily_panel": STATE_DAILY_PANEL,
    "correction_timeline": CORRECTION_TIMELINE,
    "region_ranking": REGION_RANKING,
    "region_totals": REGION_TOTALS,
    "region_share": REGION_SHARE,
    "region_per_capita": REGION_PER_CAPITA,
    "state_per_capita": STATE_PER_CAPITA,
    "state_snapshot_view": STATE_SNAPSHOT_VIEW,
    "national_kpis": NATIONAL_KPIS,
    "population_tiers": POPULATION_TIERS,
    "small_state_rates": SMALL_STATE_RATES,
    "weekly_state_report": WEEKLY_STATE_REPORT,
    "locality_fatality": LOCALITY_FATALITY,
    "fatality_ranking": FATALITY_RANKING,
    "national_fatality": NATIONAL_FATALITY,
    "locality_max_totals": LOCALITY_MAX_TOTALS,
    "locality_growth": LOCALITY_GROWTH,
    "locality_daily_mean": LOCALITY_DAILY_MEAN,
    "locality_volatility": LOCALITY_VOLATILITY,
    "locality_share": LOCALITY_SHARE,
    "locality_per_capita_ranking": LOCALITY_PER_CAPITA_RANKING,
    "fact_view": FACT_VIEW,
    "headline_records": HEADLINE_RECORDS,
    "load_population": LOAD_POPULATION,
    "ingest_report_lines": INGEST_REPORT_LINES,
    "publish_views": PUBLISH_VIEWS,
}
