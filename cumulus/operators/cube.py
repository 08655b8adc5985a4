"""Dashboard figures for every choice of area and period, so that a filter needs no further sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.functions import exact_ratio
from cumulus.operators.entities import PER_100K, clean_state_population

_SUMS = ["new_cases", "new_deaths", "correction_flag", S.CASES, S.DEATHS]


def area_days(clean: DataFrame) -> DataFrame:
    """Sums per region, state and day: the only pass over the panel that the cube needs."""
    return clean.groupBy(S.REGION, S.STATE, S.DATE).agg(*[F.sum(c).alias(c) for c in _SUMS])


def _periods(first_day: Column) -> Column:
    kinds = {"all": first_day, "year": F.trunc(S.DATE, "year"), "month": F.trunc(S.DATE, "month")}
    return F.inline(F.array(*[F.struct(F.lit(k).alias("period_level"), start.alias("period_start")) for k, start in kinds.items()]))


def dashboard_cube(days: DataFrame, state_population: DataFrame) -> DataFrame:
    """One row per area (nation, region, state) and period (all, year, month) with rows; `days` comes from `area_days`.

    Daily values are summed over the period.  Running totals and rates are those of its closing date, the last date on which
    any area has rows; an area without rows that day has none.  The rate per 100,000 covers states whose
    population table has a row; a null population adds no people, but its cases count.
    """
    areas = F.inline(F.array(*[F.struct(F.lit(k).alias("area_level"), a.alias("area")) for k, a in (
        ("nation", F.lit("all")), ("region", F.col(S.REGION)), ("state", F.col(S.STATE)))]))
    # A state whose rows name two regions still brings its population once to the nation.
    by_area = days.select(areas, S.STATE, S.DATE, *_SUMS).groupBy("area_level", "area", S.STATE, S.DATE).agg(
        *[F.sum(c).alias(c) for c in _SUMS])
    people = clean_state_population(state_population).groupBy(S.STATE).agg(F.max("population").alias("population")).withColumn("listed", F.lit(True))
    periods = _periods(days.agg(F.min(S.DATE)).scalar())
    closing = days.select(S.DATE).distinct().select(S.DATE, periods).groupBy("period_level", "period_start").agg(F.max(S.DATE).alias("closing"))
    rows = by_area.join(people, S.STATE, "left").select("*", periods).join(closing, ["period_level", "period_start"])
    last = F.col(S.DATE) == F.col("closing")
    cube = rows.groupBy("area_level", "area", "period_level", "period_start").agg(
        F.sum("new_cases").cast("decimal(30,1)").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum("correction_flag").alias("n_corrections"), F.sum(F.when(last, F.col(S.CASES))).cast("decimal(30,1)").alias(S.CASES),
        F.sum(F.when(last, F.col(S.DEATHS))).alias(S.DEATHS),
        F.sum(F.when(last & F.col("listed"), F.col(S.CASES))).cast("decimal(30,1)").alias("_cases"),
        F.sum(F.when(last & F.col("listed"), F.col("population"))).alias("_people"))
    return cube.select(
        "area_level", "area", "period_level", "period_start", "new_cases", "new_deaths", "n_corrections", S.CASES, S.DEATHS,
        exact_ratio(S.DEATHS, S.CASES, 100, 2).alias("fatality_pct"), exact_ratio("_cases", "_people", PER_100K, 2).alias("cases_per_100k"))
