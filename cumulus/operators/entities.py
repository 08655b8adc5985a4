"""Analyses across entities: latest snapshots, per-capita rates, fatality, shares.

"Latest" is one date for the whole table (its greatest report_date), never a
per-entity latest row: a locality or state without a row that day drops out.
Rates divide exactly and round half away from zero; ranks use the unrounded
value.  Dimension joins are plain equi-joins, so Spark broadcasts the state
dimension by its measured size and sort-merges the locality dimension against
the panel, which is already partitioned by locality_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.functions import exact_mean, exact_ratio
from cumulus.operators.panel import latest_rows, state_daily_panel
from cumulus.operators.ranking import add_ranks

PER_100K = 100_000
# Sums of running totals keep the type of a first-level sum of decimal(20, 1).
TOTAL_TYPE = "decimal(30,1)"


def _rate_key(num: str, den: str):
    # Unrounded ratio used to rank; null when the divisor is null or 0.
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _small_rank(key, name: str):
    # Rank over a dimension-sized table (one row per state): a single task is fine.
    return F.rank().over(Window.partitionBy().orderBy(key.desc_nulls_last())).alias(name)


def clean_state_population(state_population: DataFrame) -> DataFrame:
    """State dimension with the key trimmed of surrounding spaces."""
    return state_population.select(F.trim(F.col(S.STATE)).alias(S.STATE), "population")


def latest_state_rows(clean: DataFrame) -> DataFrame:
    """state_daily_panel at the table's greatest report_date."""
    return latest_rows(state_daily_panel(clean))


def _latest_states_with_population(clean: DataFrame, state_population: DataFrame) -> DataFrame:
    return latest_state_rows(clean).join(clean_state_population(state_population), S.STATE, "inner")


def region_totals(clean: DataFrame) -> DataFrame:
    """Latest running totals summed per region (no population join)."""
    return latest_rows(clean).groupBy(S.REGION).agg(
        F.sum(S.CASES).alias("total_cases"), F.sum(S.DEATHS).alias("total_deaths"))


def region_share(clean: DataFrame) -> DataFrame:
    """Each region's share of the latest national running case total."""
    totals = region_totals(clean)
    national = totals.agg(F.sum("total_cases")).scalar()
    return totals.select(S.REGION, exact_ratio(F.col("total_cases"), national, 100, 2).alias("share_pct"))


def region_per_capita(clean: DataFrame, state_population: DataFrame) -> DataFrame:
    """Latest regional totals and rates per 100,000 as a ratio of sums over states."""
    g = _latest_states_with_population(clean, state_population).groupBy(S.REGION).agg(
        F.sum(S.CASES).cast(TOTAL_TYPE).alias("total_cases"), F.sum(S.DEATHS).alias("total_deaths"),
        F.sum("population").alias("population"))
    return g.select(S.REGION, "total_cases", "total_deaths", "population",
                    exact_ratio("total_cases", "population", PER_100K, 1).alias("cases_per_100k"),
                    exact_ratio("total_deaths", "population", PER_100K, 1).alias("deaths_per_100k"))


def state_per_capita(clean: DataFrame, state_population: DataFrame, places: int = 1) -> DataFrame:
    """Latest per-state rates per 100,000 with descending ranks on the unrounded rates."""
    j = _latest_states_with_population(clean, state_population)
    return j.select(
        S.STATE, S.REGION, S.CASES, S.DEATHS, "population",
        exact_ratio(S.CASES, "population", PER_100K, places).alias("cases_per_100k"),
        exact_ratio(S.DEATHS, "population", PER_100K, places).alias("deaths_per_100k"),
        _small_rank(_rate_key(S.CASES, "population"), "cases_rank"),
        _small_rank(_rate_key(S.DEATHS, "population"), "deaths_rank"))


def state_snapshot_view(clean: DataFrame, state_population: DataFrame) -> DataFrame:
    """Serving scorecard: latest totals, 2-decimal rates, fatality and three ranks per state."""
    j = _latest_states_with_population(clean, state_population)
    return j.select(
        S.STATE, S.REGION, S.CASES, S.DEATHS, "population",
        exact_ratio(S.CASES, "population", PER_100K, 2).alias("cases_per_100k"),
        exact_ratio(S.DEATHS, "population", PER_100K, 2).alias("deaths_per_100k"),
        exact_ratio(S.DEATHS, S.CASES, 100, 2).alias("fatality_pct"),
        _small_rank(_rate_key(S.CASES, "population"), "cases_rank"),
        _small_rank(_rate_key(S.DEATHS, "population"), "deaths_rank"),
        _small_rank(_rate_key(S.DEATHS, S.CASES), "fatality_rank"))


def national_kpis(clean: DataFrame, state_population: DataFrame) -> DataFrame:
    """Headline figures at the latest date as ratios of sums (2 decimals)."""
    snap = _latest_states_with_population(clean, state_population)
    g = snap.agg(F.sum(S.CASES).cast(TOTAL_TYPE).alias("total_cases"), F.sum(S.DEATHS).alias("total_deaths"),
                 F.sum("population").alias("_pop"))
    return g.select("total_cases", "total_deaths",
                    exact_ratio("total_deaths", "total_cases", 100, 2).alias("fatality_pct"),
                    exact_ratio("total_cases", "_pop", PER_100K, 2).alias("cases_per_100k"),
                    exact_ratio("total_deaths", "_pop", PER_100K, 2).alias("deaths_per_100k"))


def population_tiers(clean: DataFrame, state_population: DataFrame,
                     bounds: tuple[int, int] = S.TIER_BOUNDS) -> DataFrame:
    """States in population tiers with the unweighted mean of their latest rates.

    A null population falls in the small tier; its null rates are ignored by
    the mean.  Regions elsewhere use a ratio of sums; tiers use a mean of ratios.
    """
    low, high = bounds
    pop = F.col("population")
    tier = (F.when(pop >= high, F.lit(S.TIER_LARGE)).when(pop >= low, F.lit(S.TIER_MEDIUM))
            .otherwise(F.lit(S.TIER_SMALL)))
    j = _latest_states_with_population(clean, state_population).select(
        tier.alias("tier"),
        (_rate_key(S.CASES, "population") * PER_100K).alias("_cr"),
        (_rate_key(S.DEATHS, "population") * PER_100K).alias("_dr"))
    return j.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.round(F.avg("_cr"), 1).alias("avg_cases_per_100k"),
        F.round(F.avg("_dr"), 1).alias("avg_deaths_per_100k"))


def small_state_rates(clean: DataFrame, state_population: DataFrame,
                      below: int = S.TIER_BOUNDS[0]) -> DataFrame:
    """Latest case rate of every state with fewer than `below` people (null excluded)."""
    small = clean_state_population(state_population).where(F.col("population") < below)
    j = latest_state_rows(clean).join(small, S.STATE, "inner")
    return j.select(S.STATE, S.REGION, "population",
                    exact_ratio(S.CASES, "population", PER_100K, 1).alias("cases_per_100k"))


def locality_fatality(clean: DataFrame) -> DataFrame:
    """Latest case fatality percentage of each locality (2 decimals)."""
    return latest_rows(clean).select(S.KEY, S.CASES, S.DEATHS,
                                     exact_ratio(S.DEATHS, S.CASES, 100, 2).alias("fatality_pct"))


def fatality_ranking(clean: DataFrame) -> DataFrame:
    """Latest locality fatality with state, region and a rank over all localities."""
    latest = latest_rows(clean).select(
        S.KEY, S.STATE, S.REGION, S.CASES, S.DEATHS,
        exact_ratio(S.DEATHS, S.CASES, 100, 2).alias("fatality_pct"),
        _rate_key(S.DEATHS, S.CASES).alias("_ratio"))
    ranked = add_ranks(latest, fatality_rank="_ratio")
    return ranked.select(S.KEY, S.STATE, S.REGION, S.CASES, S.DEATHS, "fatality_pct", "fatality_rank")


def national_fatality(clean: DataFrame) -> DataFrame:
    """National case fatality percentage at the latest date."""
    g = latest_rows(clean).agg(F.sum(S.DEATHS).alias("d"), F.sum(S.CASES).alias("c"))
    return g.select(exact_ratio("d", "c", 100, 2).alias("fatality_pct"))


def locality_max_totals(clean: DataFrame) -> DataFrame:
    """Greatest running case total each locality ever reported."""
    return clean.groupBy(S.KEY).agg(F.max(S.CASES).alias("total_cases"))


def locality_growth(clean: DataFrame, base: str = "min") -> DataFrame:
    """Growth from each locality's least to its greatest running case total.

    base="min" starts from the least total, so any locality that ever
    reported 0 has no growth; base="first_positive" starts from the earliest
    positive total in date order.
    """
    if base == "min":
        start = F.min(S.CASES)
    elif base == "first_positive":
        start = F.min_by(S.CASES, F.when(F.col(S.CASES) > 0, F.col(S.DATE)))
    else:
        raise ValueError(f"base must be 'min' or 'first_positive', not {base!r}")
    g = clean.groupBy(S.KEY).agg(start.alias("start_cases"), F.max(S.CASES).alias("end_cases"))
    return g.withColumn("growth_pct", exact_ratio(F.col("end_cases") - F.col("start_cases"),
                                                  F.col("start_cases"), 100, 2))


def locality_daily_mean(clean: DataFrame) -> DataFrame:
    """Mean daily new cases per locality, zero days included (0 decimals)."""
    g = clean.groupBy(S.KEY).agg(F.sum("new_cases").alias("_s"), F.count("new_cases").alias("_n"))
    return g.select(S.KEY, exact_mean("_s", "_n", 0).alias("mean_new_cases"))


def locality_volatility(clean: DataFrame) -> DataFrame:
    """Population standard deviation of daily new cases, rounded half to even."""
    return clean.groupBy(S.KEY).agg(
        F.bround(F.stddev_pop(F.col("new_cases").cast("double")), 0).alias("volatility"))


def locality_share(clean: DataFrame) -> DataFrame:
    """Each locality's greatest running total as a share of the sum of all such maxima."""
    totals = locality_max_totals(clean)
    overall = totals.agg(F.sum("total_cases")).scalar()
    return totals.select(S.KEY, exact_ratio(F.col("total_cases"), overall, 100, 2).alias("share_pct"))


def locality_per_capita_ranking(clean: DataFrame, localities: DataFrame) -> DataFrame:
    """Latest locality rates per 100,000, ranked across all localities."""
    dims = localities.select(S.KEY, F.col("population"))
    j = latest_rows(clean).select(S.KEY, S.STATE, S.CASES, S.DEATHS).join(dims, S.KEY, "inner")
    rated = j.select(
        S.KEY, S.STATE, "population",
        exact_ratio(S.CASES, "population", PER_100K, 1).alias("cases_per_100k"),
        exact_ratio(S.DEATHS, "population", PER_100K, 1).alias("deaths_per_100k"),
        _rate_key(S.CASES, "population").alias("_cr"),
        _rate_key(S.DEATHS, "population").alias("_dr"))
    ranked = add_ranks(rated, cases_rank="_cr", deaths_rank="_dr")
    return ranked.select(S.KEY, S.STATE, "population", "cases_per_100k", "deaths_per_100k",
                         "cases_rank", "deaths_rank")


def fact_view(clean: DataFrame, localities: DataFrame) -> DataFrame:
    """Serving fact table: every clean locality-day with population and 2-decimal rates."""
    dims = localities.select(S.KEY, "population")
    j = clean.drop("quality_status").join(dims, S.KEY, "inner")
    return j.select(
        S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS, "new_cases", "new_deaths",
        "correction_flag", "year", "month", "iso_week", "population",
        exact_ratio(S.CASES, "population", PER_100K, 2, many_rows=True).alias("cases_per_100k"),
        exact_ratio(S.DEATHS, "population", PER_100K, 2, many_rows=True).alias("deaths_per_100k"))


def weekly_state_report(clean: DataFrame, state_population: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per state with the weekly case rate and a rank per week.

    Weeks are ISO weeks with their ISO week-numbering year; partial weeks at
    the ends are kept.  A week's rank partition holds one row per state.
    """
    from cumulus.functions import iso_week_year
    panel = state_daily_panel(clean).select(
        S.STATE, S.REGION, "new_cases", "new_deaths",
        iso_week_year(S.DATE).alias("week_year"), F.weekofyear(S.DATE).cast("int").alias("iso_week"))
    weekly = panel.groupBy(S.STATE, "week_year", "iso_week").agg(
        F.min(S.REGION).alias(S.REGION), F.sum("new_cases").cast(TOTAL_TYPE).alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"))
    j = weekly.join(clean_state_population(state_population), S.STATE, "left")
    w = Window.partitionBy("week_year", "iso_week").orderBy(F.col("new_cases").desc_nulls_last())
    return j.select(S.STATE, "week_year", "iso_week", S.REGION, "new_cases", "new_deaths", "population",
                    exact_ratio("new_cases", "population", PER_100K, 2).alias("cases_per_100k"),
                    F.rank().over(w).alias("week_rank"))


def headline_records(clean: DataFrame) -> DataFrame:
    """Dashboard records, ties kept: region and state with most latest cases,
    state with the highest fatality, and the day with most new cases."""
    from cumulus.operators.trends import days_by_volume

    regions = region_totals(clean)
    top_region = regions.where(F.col("total_cases") == regions.agg(F.max("total_cases")).scalar())
    states = latest_state_rows(clean)
    top_state = states.where(F.col(S.CASES) == states.agg(F.max(S.CASES)).scalar())
    fat = states.where(F.col(S.CASES) > 0).withColumn("_r", _rate_key(S.DEATHS, S.CASES))
    top_fat = fat.where(F.col("_r") == fat.agg(F.max("_r")).scalar())
    days = days_by_volume(clean)
    top_day = days.where(F.col("new_cases") == days.agg(F.max("new_cases")).scalar())
    return (
        top_region.select(F.lit("region_most_cases").alias("record"), F.col(S.REGION).alias("holder"),
                          F.col("total_cases").cast("double").alias("value"))
        .unionByName(top_state.select(F.lit("state_most_cases").alias("record"),
                                      F.col(S.STATE).alias("holder"),
                                      F.col(S.CASES).cast("double").alias("value")))
        .unionByName(top_fat.select(F.lit("state_highest_fatality").alias("record"),
                                    F.col(S.STATE).alias("holder"),
                                    exact_ratio(S.DEATHS, S.CASES, 100, 2).alias("value")))
        .unionByName(top_day.select(F.lit("day_most_new_cases").alias("record"),
                                    F.date_format(S.DATE, "yyyy-MM-dd").alias("holder"),
                                    F.col("new_cases").cast("double").alias("value"))))
