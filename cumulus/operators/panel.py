"""From current reports to the clean panel: differences, clamping, flags, status.

The previous row of a locality is its previous *present* report date (rows,
not calendar days).  One window over locality_id serves both measures; its
partitions hold at most one row per calendar day, so the window never meets
a hot group however skewed the feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.functions import calendar_columns


def by_locality():
    """Window over one locality's rows in report_date order."""
    return Window.partitionBy(S.KEY).orderBy(S.DATE)


def daily_deltas(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Signed change of each running total since the locality's previous row, with the columns in `keep` at the end."""
    return current.select(
        S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS,
        (F.col(S.CASES) - F.lag(S.CASES).over(by_locality())).cast(S.CASES_TYPE).alias("cases_delta"),
        (F.col(S.DEATHS) - F.lag(S.DEATHS).over(by_locality())).alias("deaths_delta"), *keep,
    )


def _clamped(measure: str, delta: str):
    # A first row takes its running total; a fall becomes 0.  A missing value
    # stays missing instead of turning into 0.
    m = F.col(measure)
    d = F.col(delta)
    return (F.when(m.isNull(), F.lit(None))
            .when(d.isNull(), m)
            .when(d < 0, F.lit(0))
            .otherwise(d))


def quality_status(spike: int = S.SPIKE_THRESHOLD, corrections: str = "value"):
    """Quality status rules, first match wins.

    With corrections="value" (the default) the official_correction rule tests
    the clamped daily values, which are never negative, so it never fires;
    corrections="flag" tests the correction flag instead.
    """
    nc, nd = F.col("new_cases"), F.col("new_deaths")
    if corrections == "flag":
        correction = F.col("correction_flag") == 1
    elif corrections == "value":
        correction = (nc < 0) | (nd < 0)
    else:
        raise ValueError(f"corrections must be 'value' or 'flag', not {corrections!r}")
    return (
        F.when(correction, F.lit(S.OFFICIAL_CORRECTION))
        .when(nc.isNull() | nd.isNull(), F.lit(S.MISSING))
        .when(nc > spike, F.lit(S.CHECK_CASES))
        .when((nc == 0) & (nd == 0), F.lit(S.NO_REPORT))
        .otherwise(F.lit(S.VALID))
    )


def clean_panel(current: DataFrame, spike: int = S.SPIKE_THRESHOLD,
                corrections: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily values, correction flag, calendar columns and quality status per row; `keep` names columns to carry along.

    Row count and running totals are those of the input; daily values are
    never negative, so their sum can exceed the last running total.
    """
    return classified(daily_deltas(current, keep), spike, corrections, keep)


def classified(deltas: DataFrame, spike: int = S.SPIKE_THRESHOLD,
               corrections: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean panel from `daily_deltas` rows: a narrow projection."""
    flag = F.when((F.col("cases_delta") < 0) | (F.col("deaths_delta") < 0), 1).otherwise(0)
    cal = calendar_columns(S.DATE)
    staged = deltas.select(
        S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS,
        _clamped(S.CASES, "cases_delta").cast(S.CASES_TYPE).alias("new_cases"),
        _clamped(S.DEATHS, "deaths_delta").cast("long").alias("new_deaths"),
        flag.cast("int").alias("correction_flag"),
        cal["year"].alias("year"), cal["month"].alias("month"), cal["iso_week"].alias("iso_week"), *keep,
    )
    done = staged.withColumn("quality_status", quality_status(spike, corrections))
    return done.select(*[c for c in done.columns if c not in keep], *keep)


def state_daily_panel(clean: DataFrame) -> DataFrame:
    """One row per (state, report_date): official running totals and daily values summed.

    Sums are taken per region first, because the least of a text column can't be kept in a hash table: Spark would
    sort every input split for it.
    """
    sums = [S.CASES, S.DEATHS, "new_cases", "new_deaths"]
    by_region = clean.groupBy(S.STATE, S.DATE, S.REGION).agg(*[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("n_localities"))
    return by_region.groupBy(S.STATE, S.DATE).agg(
        F.min(S.REGION).alias(S.REGION),
        *[F.sum(c).cast(by_region.schema[c].dataType).alias(c) for c in [*sums, "n_localities"]])


def latest_rows(df: DataFrame, date_col: str = S.DATE) -> DataFrame:
    """Rows at the table's greatest date: one date for the whole table.

    The date is a scalar subquery, planned once and pushed to the scan when
    the input allows it; an entity without a row that day is left out.
    """
    return df.where(F.col(date_col) == df.agg(F.max(date_col)).scalar())
