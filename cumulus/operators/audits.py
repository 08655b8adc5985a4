"""Data-quality audits of the raw feed and of the clean panel.

All are aggregates with partial (map-side) combining; the single-row results
are global aggregates whose final step merges one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.functions import exact_ratio, utc_date


def feed_profile(raw: DataFrame) -> DataFrame:
    """Volume and period of the feed in one row, repeats and invalid rows included."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(S.DATE).alias("first_date"),
        F.max(S.DATE).alias("last_date"),
        F.count_distinct(S.KEY).alias("n_localities"),
        F.count_distinct(S.DATE).alias("n_dates"),
    )


def _count_when(cond):
    # sum(when) is null over no rows; counts here must be 0 instead.
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def missing_counts(raw: DataFrame) -> DataFrame:
    """Missing values per column; for state and region the empty string counts too."""
    return raw.agg(
        _count_when(F.col(S.DATE).isNull()).alias("date_missing"),
        _count_when(F.col(S.STATE).isNull() | (F.col(S.STATE) == "")).alias("state_missing"),
        _count_when(F.col(S.REGION).isNull() | (F.col(S.REGION) == "")).alias("region_missing"),
        _count_when(F.col(S.CASES).isNull()).alias("cases_missing"),
        _count_when(F.col(S.DEATHS).isNull()).alias("deaths_missing"),
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """(locality, day) keys present more than once; nothing is removed."""
    return (raw.groupBy(S.KEY, S.DATE).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def grid_completeness(raw: DataFrame) -> DataFrame:
    """Full locality-by-date grid size next to the rows present.

    A repeat can hide a gap, so read it together with duplicate_keys.
    """
    return raw.agg(
        (F.count_distinct(S.DATE) * F.count_distinct(S.KEY)).cast("long").alias("expected_rows"),
        F.count(F.lit(1)).alias("actual_rows"),
    )


def negative_deltas(deltas: DataFrame) -> DataFrame:
    """Locality-days on which either running total fell, with both signed changes."""
    return deltas.where((F.col("cases_delta") < 0) | (F.col("deaths_delta") < 0)).select(
        S.KEY, S.DATE, "cases_delta", "deaths_delta")


def correction_days(deltas: DataFrame) -> DataFrame:
    """Per locality with at least one fall: days each running total fell."""
    return (deltas.groupBy(S.KEY)
            .agg(F.count_if(F.col("cases_delta") < 0).alias("case_correction_days"),
                 F.count_if(F.col("deaths_delta") < 0).alias("death_correction_days"))
            .where((F.col("case_correction_days") > 0) | (F.col("death_correction_days") > 0)))


def correction_rate(clean: DataFrame) -> DataFrame:
    """Flagged share of all clean rows, in percent with 3 decimals."""
    agg = clean.agg(
        F.coalesce(F.sum("correction_flag"), F.lit(0)).cast("long").alias("correction_rows"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.withColumn("correction_pct", exact_ratio("correction_rows", "n_rows", 100, 3))


def largest_increments(clean: DataFrame, k: int = 15) -> DataFrame:
    """The k locality-days with the largest daily case counts (deterministic ties)."""
    return (clean.select(S.KEY, S.STATE, S.DATE, "new_cases")
            .orderBy(F.col("new_cases").desc_nulls_last(), F.col(S.DATE).asc(), F.col(S.KEY).asc())
            .limit(k))


def status_counts(classified: DataFrame) -> DataFrame:
    """Rows per quality status; an unused status has no row."""
    return classified.groupBy("quality_status").agg(F.count(F.lit(1)).alias("n_rows"))


def official_corrections(classified: DataFrame) -> DataFrame:
    """Rows per locality whose status is official_correction."""
    return (classified.where(F.col("quality_status") == S.OFFICIAL_CORRECTION)
            .groupBy(S.KEY).agg(F.count(F.lit(1)).alias("n_corrections")))


def correction_log(clean: DataFrame) -> DataFrame:
    """Every flagged correction row with its clamped daily values (the quality view)."""
    return clean.where(F.col("correction_flag") == 1).select(
        S.DATE, S.KEY, S.STATE, S.REGION, "new_cases", "new_deaths", "correction_flag")


def orphan_reports(current: DataFrame, localities: DataFrame) -> DataFrame:
    """Reporting localities absent from the locality dimension.

    The anti-join keeps only the dimension's keys on the build side; the
    summary is a per-locality aggregate, so a hot locality folds map-side.
    """
    keys = localities.select(S.KEY).where(F.col(S.KEY).isNotNull())
    orphans = current.join(keys, S.KEY, "left_anti")
    last = F.max(F.struct(S.DATE, S.STATE, S.CASES))
    return orphans.groupBy(S.KEY).agg(
        last.alias("last"), F.count(F.lit(1)).alias("n_reports")).select(
        S.KEY, F.col("last.state").alias(S.STATE), "n_reports",
        F.col("last.cases").alias("last_cases"))


def gap_report(current: DataFrame) -> DataFrame:
    """Localities whose reports skip days between their first and last date."""
    g = current.groupBy(S.KEY).agg(
        F.min(S.DATE).alias("first_date"), F.max(S.DATE).alias("last_date"),
        F.count(F.lit(1)).alias("n_reports"))
    span = F.datediff("last_date", "first_date").cast("long") + 1
    return (g.withColumn("n_missing_days", span - F.col("n_reports"))
            .where(F.col("n_missing_days") > 0))


def late_arrivals(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per report date: rows, rows arriving more than two days late, longest delay."""
    delay = F.datediff(utc_date(S.RECEIVED), F.col(S.DATE))
    return (raw.where(F.col(S.DATE).isNotNull())
            .select(S.DATE, delay.alias("delay_days"))
            .groupBy(S.DATE).agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("delay_days") > late_after_days).alias("n_late"),
                F.max("delay_days").cast("int").alias("max_delay_days")))


def reconcile_rows(current: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean row count next to the merged input's; the two must be equal."""
    clean_rows = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
    return clean_rows.select("clean_rows", current.agg(F.count(F.lit(1))).scalar().alias("raw_rows"))


def corrections_by_level(clean: DataFrame) -> DataFrame:
    """Flagged correction rows per state and per region (a level column says which)."""
    log = correction_log(clean)
    by_state = log.groupBy(F.col(S.STATE).alias("name")).agg(F.count(F.lit(1)).alias("n_corrections"))
    by_region = log.groupBy(F.col(S.REGION).alias("name")).agg(F.count(F.lit(1)).alias("n_corrections"))
    return (by_state.select(F.lit("state").alias("level"), "name", "n_corrections")
            .unionByName(by_region.select(F.lit("region").alias("level"), "name", "n_corrections")))


def correction_footprint(clean: DataFrame) -> DataFrame:
    """How many correction rows, in how many localities and states."""
    return correction_log(clean).agg(
        F.count(F.lit(1)).alias("correction_rows"),
        F.count_distinct(S.KEY).alias("n_localities"),
        F.count_distinct(S.STATE).alias("n_states"))


def state_quality_scorecard(clean: DataFrame) -> DataFrame:
    """Per-state status mix, correction count and rate, and locality count."""
    status = F.col("quality_status")
    g = clean.groupBy(S.STATE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(status == S.CHECK_CASES).alias("n_check_cases"),
        F.count_if(status == S.NO_REPORT).alias("n_no_report"),
        F.count_if(status == S.VALID).alias("n_valid"),
        F.coalesce(F.sum("correction_flag"), F.lit(0)).cast("long").alias("correction_rows"),
        F.count_distinct(S.KEY).alias("n_localities"))
    return g.select(S.STATE, "n_rows", "n_check_cases", "n_no_report", "n_valid", "correction_rows",
                    exact_ratio("correction_rows", "n_rows", 100, 3).alias("correction_pct"),
                    "n_localities")


def locality_last_report(clean: DataFrame) -> DataFrame:
    """Each locality's newest report and how many days it trails the newest date."""
    last = clean.groupBy(S.KEY).agg(F.max(F.struct(S.DATE, S.CASES, S.DEATHS)).alias("last"))
    newest = clean.agg(F.max(S.DATE)).scalar()
    return last.select(
        S.KEY, F.col("last.report_date").alias("last_date"),
        F.col("last.cases").alias(S.CASES), F.col("last.deaths").alias(S.DEATHS),
        F.datediff(newest, F.col("last.report_date")).cast("int").alias("days_behind"))




def locality_reporting_latency(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per locality: how fast its reports arrive, to find slow relays.

    Over all dated rows, repeats included: n_reports, n_same_day (delay 0),
    n_late (delay above two days), max_delay_days and late_pct, the late
    share in percent with 2 decimals.  Delay is the UTC arrival date minus
    the report date, in days.
    """
    delay = F.datediff(utc_date(S.RECEIVED), F.col(S.DATE))
    g = (raw.where(F.col(S.DATE).isNotNull()).select(S.KEY, delay.alias("d"))
         .groupBy(S.KEY).agg(
             F.count(F.lit(1)).alias("n_reports"),
             F.count_if(F.col("d") == 0).alias("n_same_day"),
             F.count_if(F.col("d") > late_after_days).alias("n_late"),
             F.max("d").cast("int").alias("max_delay_days")))
    return g.withColumn("late_pct", exact_ratio("n_late", "n_reports", 100, 2))


def locality_delay_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per locality: approximate median and 90th percentile arrival delay in hours.

    Delay is the time from the end of the report day (midnight UTC after
    report_date) to received_at, so a report sent on its own day has a
    negative delay.  Over all dated rows with an arrival time, repeats
    included.  The percentiles come from a quantile sketch whose state per
    locality is bounded by `accuracy`, so a locality holding a large share of
    the feed never materializes its delays in one buffer; the rank error is at
    most n_reports / accuracy.  Columns: locality_id, n_reports,
    median_delay_hours, p90_delay_hours, max_delay_hours.
    """
    day_end_us = (F.unix_date(F.col(S.DATE)).cast("long") + 1) * F.lit(86_400_000_000)
    delay = (F.unix_micros(F.col(S.RECEIVED)) - day_end_us) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(F.col("h"), [0.5, 0.9], accuracy)
    g = (raw.where(F.col(S.DATE).isNotNull() & F.col(S.RECEIVED).isNotNull())
         .select(S.KEY, delay.alias("h"))
         .groupBy(S.KEY).agg(F.count(F.lit(1)).alias("n_reports"), q.alias("q"),
                             F.max("h").alias("max_delay_hours")))
    return g.select(S.KEY, "n_reports", F.col("q")[0].alias("median_delay_hours"),
                    F.col("q")[1].alias("p90_delay_hours"), "max_delay_hours")
