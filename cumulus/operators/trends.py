"""Analyses over time: national and regional series, moving means, peaks, waves.

Series are first reduced to one row per day (or month, or week) with partial
aggregation, and only then windowed.  A window with no partition key runs in
one task, so it only ever sees the reduced series, which is bounded by the
calendar, never by the number of localities or reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.functions import calendar_columns, exact_mean, exact_ratio, iso_week_year


def _trailing(order_col: str, window: int, partition: str | None = None):
    w = Window.partitionBy(partition) if partition else Window.partitionBy()
    return w.orderBy(order_col).rowsBetween(-(window - 1), Window.currentRow)


def _with_trailing_means(df: DataFrame, measures: dict[str, str], w, places: int) -> DataFrame:
    # Window sums and counts are computed once as columns; the exact rounding
    # then reads those columns instead of repeating the window aggregates.
    staged = df
    for measure in measures:
        staged = staged.withColumns({f"_s_{measure}": F.sum(measure).over(w),
                                     f"_n_{measure}": F.count(measure).over(w)})
    for measure, out in measures.items():
        staged = staged.withColumn(out, exact_mean(f"_s_{measure}", f"_n_{measure}", places))
    return staged.drop(*[f"_{p}_{m}" for m in measures for p in ("s", "n")])


def monthly_totals(clean: DataFrame) -> DataFrame:
    """National sums of daily values per calendar month."""
    return clean.groupBy("year", "month").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))


def monthly_cases(clean: DataFrame) -> DataFrame:
    """National daily case sums per calendar month, without deaths."""
    return monthly_totals(clean).select("year", "month", "new_cases")


def days_by_volume(clean: DataFrame) -> DataFrame:
    """Every day's national total of new cases."""
    return clean.groupBy(S.DATE).agg(F.sum("new_cases").alias("new_cases"))


def top_days(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k days with the most national new cases (earlier date first on ties)."""
    return (days_by_volume(clean)
            .orderBy(F.col("new_cases").desc_nulls_last(), F.col(S.DATE).asc()).limit(k))


def top_weeks(clean: DataFrame, k: int = 10, week_year: str = "calendar") -> DataFrame:
    """Waves: the k (year, ISO week) groups with the most new cases.

    week_year="calendar" groups by the panel's calendar year, so early-January
    days of week 52 or 53 form their own group; "iso" uses the ISO week year.
    """
    if week_year == "iso":
        src = clean.withColumn("year", iso_week_year(S.DATE))
    elif week_year == "calendar":
        src = clean
    else:
        raise ValueError(f"week_year must be 'calendar' or 'iso', not {week_year!r}")
    return (src.groupBy("year", "iso_week")
            .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
            .orderBy(F.col("new_cases").desc_nulls_last(), "year", "iso_week").limit(k))


def national_moving_average(clean: DataFrame, window: int = 7) -> DataFrame:
    """National daily sums with trailing means over up to `window` rows (1 decimal)."""
    daily = clean.groupBy(S.DATE).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    w = _trailing(S.DATE, window)
    return _with_trailing_means(daily, {"new_cases": "cases_ma", "new_deaths": "deaths_ma"}, w, 1)


def locality_moving_average(clean: DataFrame, window: int = 7) -> DataFrame:
    """Each locality's trailing mean of daily cases over up to `window` reports (0 decimals)."""
    w = _trailing(S.DATE, window, S.KEY)
    return _with_trailing_means(clean.select(S.DATE, S.KEY, "new_cases"),
                                {"new_cases": "cases_ma"}, w, 0)


def monthly_growth(clean: DataFrame, across: str = "max") -> DataFrame:
    """Month-over-month growth of the month-end running case total.

    The greatest running total of the month over all localities (across="max",
    following the largest locality), or the sum of each locality's greatest
    (across="sum", the national figure).
    """
    if across == "max":
        monthly = clean.groupBy("year", "month").agg(F.max(S.CASES).alias("month_end_cases"))
    elif across == "sum":
        per_loc = clean.groupBy("year", "month", S.KEY).agg(F.max(S.CASES).alias("m"))
        monthly = per_loc.groupBy("year", "month").agg(F.sum("m").alias("month_end_cases"))
    else:
        raise ValueError(f"across must be 'max' or 'sum', not {across!r}")
    prev = F.lag("month_end_cases").over(Window.partitionBy().orderBy("year", "month"))
    out = monthly.withColumn("previous_month_cases", prev)
    growth = exact_ratio(F.col("month_end_cases") - F.col("previous_month_cases"),
                         F.col("previous_month_cases"), 100, 2)
    return out.select("year", "month", "month_end_cases", "previous_month_cases",
                      growth.alias("growth_pct"))


def _region_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy(S.REGION, S.DATE).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))


def _peaks(clean: DataFrame, measure: str, out_name: str) -> DataFrame:
    # Peak days per region, ties kept: rank() == 1 within the region.  Spark
    # plans this as a WindowGroupLimit on both sides of the shuffle, and a
    # region's partition holds one row per day, bounded by the calendar.
    series = _region_day(clean).select(S.REGION, S.DATE, measure)
    w = Window.partitionBy(S.REGION).orderBy(F.col(measure).desc_nulls_last())
    top = series.withColumn("_rank", F.rank().over(w)).where(
        (F.col("_rank") == 1) & F.col(measure).isNotNull())
    return top.select(S.REGION, F.col(S.DATE).alias("peak_date"), F.col(measure).alias(out_name))


def region_case_peaks(clean: DataFrame) -> DataFrame:
    """Each region's day or days with the most new cases."""
    return _peaks(clean, "new_cases", "peak_new_cases")


def region_death_peaks(clean: DataFrame) -> DataFrame:
    """Each region's day or days with the most new deaths."""
    return _peaks(clean, "new_deaths", "peak_new_deaths")


def correction_timeline(clean: DataFrame, grain: str = "month") -> DataFrame:
    """Corrections next to case volume per period (first day of the period)."""
    period = F.date_trunc(grain, F.col(S.DATE)).cast("date")
    return clean.groupBy(period.alias("period")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.coalesce(F.sum("correction_flag"), F.lit(0)).cast("long").alias("n_corrections"))


def national_daily_view(clean: DataFrame, window: int = 7) -> DataFrame:
    """National series: daily sums, summed running totals, trailing means, calendar."""
    cal = calendar_columns(S.DATE)
    daily = clean.groupBy(S.DATE).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum(S.CASES).alias("total_cases"), F.sum(S.DEATHS).alias("total_deaths"))
    w = _trailing(S.DATE, window)
    series = daily.select(
        S.DATE, cal["year"].alias("year"), cal["month"].alias("month"),
        cal["iso_week"].alias("iso_week"),
        "new_cases", "new_deaths", "total_cases", "total_deaths")
    return _with_trailing_means(series, {"new_cases": "cases_ma", "new_deaths": "deaths_ma"}, w, 1)


def region_daily_view(clean: DataFrame) -> DataFrame:
    """Regional series: the four daily sums per (report_date, region), with calendar."""
    cal = calendar_columns(S.DATE)
    g = clean.groupBy(S.DATE, S.REGION).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum(S.CASES).alias("total_cases"), F.sum(S.DEATHS).alias("total_deaths"))
    return g.select(S.DATE, S.REGION, cal["year"].alias("year"), cal["month"].alias("month"),
                    cal["iso_week"].alias("iso_week"),
                    "new_cases", "new_deaths", "total_cases", "total_deaths")


def region_peaks_view(clean: DataFrame) -> DataFrame:
    """Every region-day with its rank by new cases and by new deaths within the region.

    A region's partition holds one row per day, bounded by the calendar.
    """
    by_region = Window.partitionBy(S.REGION)
    return _region_day(clean).select(
        S.REGION, S.DATE, "new_cases", "new_deaths",
        F.rank().over(by_region.orderBy(F.col("new_cases").desc_nulls_last())).alias("cases_peak_rank"),
        F.rank().over(by_region.orderBy(F.col("new_deaths").desc_nulls_last())).alias("deaths_peak_rank"))


def smoothed_peak(clean: DataFrame, measure: str = "new_deaths") -> DataFrame:
    """The day or days on which the national seven-day mean of `measure` is highest."""
    ma = {"new_deaths": "deaths_ma", "new_cases": "cases_ma"}[measure]
    series = national_daily_view(clean).select(S.DATE, ma)
    top = series.agg(F.max(ma)).scalar()
    return series.where(F.col(ma) == top).select(F.col(S.DATE).alias("peak_date"),
                                                 F.col(ma).alias("peak_ma"))


def region_ranking(clean: DataFrame) -> DataFrame:
    """Regions by their summed daily values over the whole period."""
    return clean.groupBy(S.REGION).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))


def region_weekly_growth(clean: DataFrame) -> DataFrame:
    """Week-over-week growth of regional new cases, to follow waves per region.

    Weeks are ISO weeks with their ISO week-numbering year.  One row per
    (region, week_year, iso_week) present: new_cases, new_deaths (sums),
    previous_week_cases (the region's preceding present week) and growth_pct
    = (new_cases - previous) x 100 / previous, exact, 2 decimals, null when
    the previous week is missing or 0.  A region's partition holds one row per
    week, bounded by the calendar.
    """
    weekly = (clean.select(S.REGION, iso_week_year(S.DATE).alias("week_year"),
                           F.weekofyear(S.DATE).cast("int").alias("iso_week"), "new_cases", "new_deaths")
              .groupBy(S.REGION, "week_year", "iso_week")
              .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")))
    prev = F.lag("new_cases").over(Window.partitionBy(S.REGION).orderBy("week_year", "iso_week"))
    out = weekly.withColumn("previous_week_cases", prev)
    growth = exact_ratio(F.col("new_cases") - F.col("previous_week_cases"), F.col("previous_week_cases"), 100, 2)
    return out.withColumn("growth_pct", growth)
