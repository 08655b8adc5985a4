"""Named queries over a folder of input tables.

Every function takes (spark, folder), where folder holds locality_reports,
localities, state_population and report_lines as Parquet, and returns a
DataFrame.  Analytical queries compose the clean panel lazily from the feed,
so Catalyst prunes columns and pushes filters through the whole chain.  Jobs
that must store tables (validation, merge, cleaning, dimensions, line
ingestion, views, export, refresh) write under a fresh run folder in the
shared folder (spark.checkpoint.dir) and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators import (audits, correlation, cube, dense, entities, merge, panel, trends, united,
                               wave_lags)
from cumulus.plans import deliveries, jobs, repairs, serving
from cumulus.plans.storage import (input_fingerprint, is_complete, list_complete, mark_complete, new_run_dir,
                                    read_stage, shared_root, write_stage)
from cumulus.plans.versioned import VersionedTable, lasting_path
from cumulus.sources import tables


# ---------------------------------------------------------------- shared inputs

def _raw(spark, folder):
    return tables.read_reports(spark, folder)


def _accepted(spark, folder):
    return _stored(spark, folder).accepted


def _current(spark, folder):
    return _stored(spark, folder).current


def _clean(spark, folder):
    return _stored(spark, folder).clean


def _deltas(spark, folder):
    return _stored(spark, folder).deltas


_STORED: dict[str, jobs.CleanTables] = {}


def _stored(spark: SparkSession, folder: str) -> jobs.CleanTables:
    """Validated, merged and clean tables for this input, stored once and reused.

    The clean panel is materialized the way a data team serves it: built once
    into the shared folder, then read by every analysis.  Builds are keyed by
    a fingerprint of the input files, so a changed input gets new tables; the
    latest complete build for the same input is read back instead of redone.
    """
    fp = input_fingerprint(spark, [tables.table_path(folder, "locality_reports")])
    key = f"{spark.sparkContext.applicationId}:{fp}"
    if key not in _STORED:
        done = [d for d in list_complete(spark, _builds_dir(spark, fp)) if is_complete(spark, f"{d}/clean_panel")]
        if done:
            run = done[-1]
            _STORED[key] = jobs.CleanTables(
                *jobs.read_validated(spark, run), *jobs.read_merged(spark, run), read_stage(spark, f"{run}/clean_panel"))
        else:
            _STORED[key] = _build(spark, folder, fp)
    return _STORED[key]


def _builds_dir(spark: SparkSession, fp: str) -> str:
    return f"{shared_root(spark)}/cumulus/panel-{fp}"


def _build(spark: SparkSession, folder: str, fp: str) -> jobs.CleanTables:
    """Run the cleaning job into a new build folder and mark the build complete."""
    run = f"{_builds_dir(spark, fp)}/{new_run_dir(spark, label='build').rsplit('/', 1)[-1]}"
    built = jobs.build_clean_tables(_raw(spark, folder), run)
    # The build folder is marked complete last, after all its tables.
    mark_complete(spark, run)
    serving.follow(lasting_path(spark, folder, "serving"), built.clean)
    _STORED[f"{spark.sparkContext.applicationId}:{fp}"] = built
    return built


def _written(rows: DataFrame, name: str) -> DataFrame:
    """`rows` stored in a new run folder, for steps that read them more than once."""
    path = f"{new_run_dir(rows.sparkSession, label=name)}/rows"
    write_stage(rows, path)
    return read_stage(rows.sparkSession, path, rows.schema)


def _localities(spark, folder):
    return tables.read_localities(spark, folder)


def _state_population(spark, folder):
    return tables.read_state_population(spark, folder)


# ---------------------------------------------------------------- feed audits

def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.feed_profile(_raw(spark, folder))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_counts(_raw(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_keys(_raw(spark, folder))


def grid_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return audits.grid_completeness(_raw(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(_raw(spark, folder))


def locality_reporting_latency(spark: SparkSession, folder: str) -> DataFrame:
    return audits.locality_reporting_latency(_raw(spark, folder))


def locality_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.locality_delay_quantiles(_raw(spark, folder))


def restatement_audit(spark: SparkSession, folder: str) -> DataFrame:
    return merge.restatement_audit(_accepted(spark, folder))


def negative_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return audits.negative_deltas(_deltas(spark, folder))


def correction_days(spark: SparkSession, folder: str) -> DataFrame:
    return audits.correction_days(_deltas(spark, folder))


def daily_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return _deltas(spark, folder)


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.gap_report(_current(spark, folder))


def orphan_reports(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_reports(_current(spark, folder), _localities(spark, folder))


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reconcile_rows(_current(spark, folder), _clean(spark, folder))


# ---------------------------------------------------------------- clean-panel audits

def correction_rate(spark: SparkSession, folder: str) -> DataFrame:
    return audits.correction_rate(_clean(spark, folder))


def largest_increments(spark: SparkSession, folder: str) -> DataFrame:
    return audits.largest_increments(_clean(spark, folder), k=15)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.status_counts(_clean(spark, folder))


def official_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return audits.official_corrections(_clean(spark, folder))


def correction_log(spark: SparkSession, folder: str) -> DataFrame:
    return audits.correction_log(_clean(spark, folder))


def corrections_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return audits.corrections_by_level(_clean(spark, folder))


def correction_footprint(spark: SparkSession, folder: str) -> DataFrame:
    return audits.correction_footprint(_clean(spark, folder))


def state_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audits.state_quality_scorecard(_clean(spark, folder))


def locality_last_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.locality_last_report(_clean(spark, folder))


# ---------------------------------------------------------------- time series

def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_totals(_clean(spark, folder))


def monthly_cases(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_cases(_clean(spark, folder))


def national_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return trends.national_moving_average(_clean(spark, folder), window=7)


def locality_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return trends.locality_moving_average(_clean(spark, folder), window=7)


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_growth(_clean(spark, folder), across="max")


def days_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trends.days_by_volume(_clean(spark, folder))


def top_days(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_days(_clean(spark, folder), k=10)


def top_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_weeks(_clean(spark, folder), k=10)


def region_case_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_case_peaks(_clean(spark, folder))


def region_death_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_death_peaks(_clean(spark, folder))


def correction_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return trends.correction_timeline(_clean(spark, folder), grain="month")


def smoothed_peak(spark: SparkSession, folder: str) -> DataFrame:
    return trends.smoothed_peak(_clean(spark, folder), measure="new_deaths")


def region_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_weekly_growth(_clean(spark, folder))


def region_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_ranking(_clean(spark, folder))


def national_daily_view(spark: SparkSession, folder: str) -> DataFrame:
    return trends.national_daily_view(_clean(spark, folder))


def region_daily_view(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_daily_view(_clean(spark, folder))


def region_peaks_view(spark: SparkSession, folder: str) -> DataFrame:
    return trends.region_peaks_view(_clean(spark, folder))


def state_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.state_daily_panel(_clean(spark, folder))


# ---------------------------------------------------------------- across entities

def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    return entities.region_totals(_clean(spark, folder))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    return entities.region_share(_clean(spark, folder))


def region_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    return entities.region_per_capita(_clean(spark, folder), _state_population(spark, folder))


def state_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    return entities.state_per_capita(_clean(spark, folder), _state_population(spark, folder))


def state_snapshot_view(spark: SparkSession, folder: str) -> DataFrame:
    return entities.state_snapshot_view(_clean(spark, folder), _state_population(spark, folder))


def national_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return entities.national_kpis(_clean(spark, folder), _state_population(spark, folder))


def population_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return entities.population_tiers(_clean(spark, folder), _state_population(spark, folder))


def small_state_rates(spark: SparkSession, folder: str) -> DataFrame:
    return entities.small_state_rates(_clean(spark, folder), _state_population(spark, folder))


def weekly_state_report(spark: SparkSession, folder: str) -> DataFrame:
    return entities.weekly_state_report(_clean(spark, folder), _state_population(spark, folder))


def locality_fatality(spark: SparkSession, folder: str) -> DataFrame:
    return entities.locality_fatality(_clean(spark, folder))


def fatality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return entities.fatality_ranking(_clean(spark, folder))


def national_fatality(spark: SparkSession, folder: str) -> DataFrame:
    return entities.national_fatality(_clean(spark, folder))


def locality_max_totals(spark: SparkSession, folder: str) -> DataFrame:
    return entities.locality_max_totals(_clean(spark, folder))


def locality_growth(spark: SparkSession, folder: str) -> DataFrame:
    return entities.locality_growth(_clean(spark, folder))


def locality_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    return entities.locality_daily_mean(_clean(spark, folder))


def locality_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return entities.locality_volatility(_clean(spark, folder))


def locality_share(spark: SparkSession, folder: str) -> DataFrame:
    return entities.locality_share(_clean(spark, folder))


def locality_per_capita_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return entities.locality_per_capita_ranking(_clean(spark, folder), _localities(spark, folder))


def fact_view(spark: SparkSession, folder: str) -> DataFrame:
    return entities.fact_view(_clean(spark, folder), _localities(spark, folder))


def headline_records(spark: SparkSession, folder: str) -> DataFrame:
    # Sums per region, state and day give the same records, so the panel is read once.
    return entities.headline_records(_written(cube.area_days(_clean(spark, folder)), "area-days"))


# ---------------------------------------------------------------- stored-table jobs

def validate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into stored accepted and quarantined tables; return every row."""
    run = new_run_dir(spark, label="validate")
    accepted, quarantined = jobs.validate_and_store(_raw(spark, folder), run)
    cols = [S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS, S.RECEIVED]
    ok = accepted.select(*cols, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    bad = quarantined.select(*cols, F.lit(False).alias("accepted"), "reason")
    return ok.unionByName(bad)


def current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, then merge restatements into the stored current table."""
    run = new_run_dir(spark, label="current")
    accepted, _ = jobs.validate_and_store(_raw(spark, folder), run)
    return jobs.merge_and_store(accepted, run)[0]


def build_clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Whole cleaning job; returns the stored clean panel.

    Every run builds anew; its tables replace the previous build for this
    input as the ones later analyses read.
    """
    fp = input_fingerprint(spark, [tables.table_path(folder, "locality_reports")])
    return _build(spark, folder, fp).clean


def load_population(spark: SparkSession, folder: str) -> DataFrame:
    """Check and store both population dimensions; returns the per-key check."""
    run = new_run_dir(spark, label="population")
    checked, _, _ = jobs.load_dimensions(_state_population(spark, folder), _localities(spark, folder),
                                         run, fail_on_duplicates=True)
    return checked


def ingest_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Type the uploaded CSV lines into stored accepted and quarantine tables."""
    run = new_run_dir(spark, label="lines")
    parsed, _ = jobs.ingest_lines_and_store(tables.read_report_lines(spark, folder), run)
    return parsed


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the serving datasets over the stored clean panel."""
    t = _stored(spark, folder)
    return jobs.publish_views(t.clean, _localities(spark, folder), _state_population(spark, folder),
                              current=t.current)


def export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored clean panel, the dimensions and the serving views."""
    run = new_run_dir(spark, label="export")
    t = _stored(spark, folder)
    _, states, locs = jobs.load_dimensions(_state_population(spark, folder), _localities(spark, folder),
                                           run, fail_on_duplicates=False)
    datasets = {"clean_panel": t.clean, "localities": _localities(spark, folder),
                "state_population": _state_population(spark, folder)}
    datasets.update(jobs.serving_datasets(t.clean, _localities(spark, folder),
                                          _state_population(spark, folder)))
    return jobs.export_tables(datasets, f"{run}/export")


def merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed month by month into the lasting current table; returns what each merge did."""
    staged = f"{new_run_dir(spark, label='deliveries')}/staged"
    deliveries.split_deliveries(_accepted(spark, folder)).write.partitionBy("delivery").parquet(staged)
    table = deliveries.CurrentTable(spark, lasting_path(spark, folder, "current_reports"))
    return deliveries.merge_deliveries(table, spark.read.parquet(staged))


def serving_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the serving datasets and describe their columns as a new session reads them."""
    path = lasting_path(spark, folder, "serving")
    serving.publish(path, _clean(spark, folder), _localities(spark, folder), _state_population(spark, folder))
    return serving.describe(serving.attach(spark.newSession(), path))


def dense_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean panel without missing days, replacing the previous one."""
    return VersionedTable(spark, lasting_path(spark, folder, "dense_panel")).replace(dense.dense_panel(_current(spark, folder)))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's figures for every area and period, replacing the previous ones."""
    days = _written(cube.area_days(_clean(spark, folder)), "area-days")
    return VersionedTable(spark, lasting_path(spark, folder, "dashboard_cube")).replace(
        cube.dashboard_cube(days, _state_population(spark, folder)))


# ---------------------------------------------------------------- waves and completeness


def state_wave_lags(spark: SparkSession, folder: str) -> DataFrame:
    return wave_lags.state_wave_lags(_written(panel.state_daily_panel(_clean(spark, folder)), "state-days"))


def population_rate_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.population_rate_correlation(_clean(spark, folder), _localities(spark, folder))


# ---------------------------------------------------------------- models and sketches
