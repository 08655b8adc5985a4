"""Stored-table jobs: validation with quarantine, merge, clean panel, views, export.

Each job reads its inputs, writes its outputs under a run folder and returns
DataFrames over what it wrote, so that later stages read stored tables
instead of recomputing the lineage.  Checks that must stop a run (an empty
accepted table, a repeated dimension key, a row count that changed) are cheap
aggregates over stored data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schema as S
from cumulus.operators import audits, entities, merge, panel, trends, validation
from cumulus.plans.storage import read_stage, write_stage
from cumulus.plans.versioned import VersionedTable
from cumulus.sources import lines as line_parser
from cumulus.sources.panel_csv import read_panel_csv
from cumulus.sources.population import population_check


# Columns of the merge that the daily deltas lack.
_MERGED = (S.RECEIVED, "n_versions")


class CheckFailed(RuntimeError):
    """A data check that must stop the run failed."""


@dataclass(frozen=True)
class CleanTables:
    accepted: DataFrame
    quarantined: DataFrame
    current: DataFrame
    deltas: DataFrame
    clean: DataFrame


def validate_and_store(raw: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted reports as the raw typed table and rejected ones to quarantine.

    Each side is written as one partition of the validated table and read back by
    partition pruning.  Two narrow passes over the feed do that without sorting every
    input split by the flag.  The run fails when no row is accepted.
    """
    spark = raw.sparkSession
    checked = validation.validate_reports(raw)
    for side, rows in (("true", F.col("accepted")), ("false", ~F.col("accepted"))):
        write_stage(checked.where(rows).drop("accepted"), f"{run_dir}/validated/accepted={side}")
    accepted, quarantined = read_validated(spark, run_dir)
    if accepted.isEmpty():
        raise CheckFailed("no report passed validation; the accepted table would be empty")
    return accepted, quarantined


def read_validated(spark: SparkSession, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted and quarantined sides of a stored validation, by partition pruning."""
    schema = T.StructType(S.REPORTS_SCHEMA.fields + [T.StructField("reason", T.StringType()),
                                                    T.StructField("accepted", T.BooleanType())])
    validated = read_stage(spark, f"{run_dir}/validated", schema=schema)
    return (validated.where(F.col("accepted")).drop("accepted", "reason"),
            validated.where(~F.col("accepted")).drop("accepted"))


def merge_and_store(accepted: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Upsert by key: the stored current table holds each key's latest version.

    The daily deltas are stored with it, because the merge has sorted each locality's days already.
    Returns the current reports and the deltas.
    """
    write_stage(panel.daily_deltas(merge.current_reports(accepted), keep=_MERGED), f"{run_dir}/current")
    return read_merged(accepted.sparkSession, run_dir)


def read_merged(spark: SparkSession, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current reports and daily deltas of a stored merge."""
    merged = read_stage(spark, f"{run_dir}/current")
    return merged.drop("cases_delta", "deaths_delta"), merged.drop(*_MERGED)


def clean_and_store(current: DataFrame, deltas: DataFrame, run_dir: str, corrections: str = "value") -> DataFrame:
    """Write the clean panel; its row count must equal the current table's."""
    spark = current.sparkSession
    write_stage(panel.classified(deltas, corrections=corrections), f"{run_dir}/clean_panel")
    clean = read_stage(spark, f"{run_dir}/clean_panel")
    counts = audits.reconcile_rows(current, clean).first()
    if counts["clean_rows"] != counts["raw_rows"]:
        raise CheckFailed(f"cleaning changed the row count: {counts['raw_rows']} -> {counts['clean_rows']}")
    return clean


def build_clean_tables(raw: DataFrame, run_dir: str) -> CleanTables:
    """Validate, quarantine, merge restatements and store the clean panel."""
    accepted, quarantined = validate_and_store(raw, run_dir)
    current, deltas = merge_and_store(accepted, run_dir)
    clean = clean_and_store(current, deltas, run_dir)
    return CleanTables(accepted, quarantined, current, deltas, clean)


def load_dimensions(state_population: DataFrame, localities: DataFrame, run_dir: str,
                    fail_on_duplicates: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check both dimensions, fail on a repeated key, and store them."""
    spark = localities.sparkSession
    write_stage(population_check(state_population, localities), f"{run_dir}/population_check")
    checked = read_stage(spark, f"{run_dir}/population_check")
    if fail_on_duplicates and not checked.where(F.col("issue") == "duplicate_key").isEmpty():
        raise CheckFailed("a population dimension repeats a key")
    write_stage(entities.clean_state_population(state_population), f"{run_dir}/state_population")
    write_stage(localities.withColumn(S.STATE, F.trim(S.STATE)), f"{run_dir}/localities")
    return (checked, read_stage(spark, f"{run_dir}/state_population"),
            read_stage(spark, f"{run_dir}/localities"))


def ingest_lines_and_store(lines: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Type the uploaded lines; accepted rows and rejected lines go to separate tables.

    One parse, written once partitioned by the accepted flag: accepted/ is the
    typed table and the rejected side, with raw text and reason, is the
    quarantine.  Returns the parsed rows and the quarantine.
    """
    spark = lines.sparkSession
    checked = line_parser.check_lines(line_parser.distinct_lines(lines))
    write_stage(checked, f"{run_dir}/lines_checked", partitionBy="accepted")
    stored = read_stage(spark, f"{run_dir}/lines_checked", schema=checked.schema)
    return stored.select(*line_parser.PARSED_COLUMNS), line_parser.quarantine(stored)


def serving_datasets(clean: DataFrame, localities: DataFrame,
                     state_population: DataFrame) -> dict[str, DataFrame]:
    """The serving datasets by name; none exposes quality_status."""
    return {
        "fact_view": entities.fact_view(clean, localities),
        "state_snapshot_view": entities.state_snapshot_view(clean, state_population),
        "national_daily_view": trends.national_daily_view(clean),
        "region_daily_view": trends.region_daily_view(clean),
        "region_peaks_view": trends.region_peaks_view(clean),
        "correction_log": audits.correction_log(clean),
    }


def publish_views(clean: DataFrame, localities: DataFrame, state_population: DataFrame,
                  current: DataFrame | None = None) -> DataFrame:
    """Register the serving datasets (and daily_deltas) as views, replacing older ones.

    Returns (view_name, n_rows), counted lazily from the registered views.
    """
    spark = clean.sparkSession
    views = serving_datasets(clean, localities, state_population)
    if current is not None:
        views["daily_deltas"] = panel.daily_deltas(current)
    else:
        views["daily_deltas"] = clean.select(
            S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS).transform(panel.daily_deltas)
    counts = None
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("view_name"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def export_tables(datasets: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write each dataset to its own folder (CSV with a header, or Parquet) and
    report rows read back from the files, with the column count.

    A dataset exported before into the same folder is overwritten.
    """
    out = None
    for name, df in datasets.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        opts = dict(S.CSV_EXACT_OPTIONS) if fmt == "csv" else {}
        write_stage(df, path, fmt=fmt, resume=False, **opts)
        back = read_stage(df.sparkSession, path, schema=df.schema if fmt == "csv" else None,
                          fmt=fmt, **opts)
        one = back.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))
        out = one if out is None else out.unionByName(one)
    return out


def load_panel_csv(path: str, table: VersionedTable) -> DataFrame:
    """Load CSV files into a typed table whose columns are all required, replacing the table.

    The load fails, and the table stays as it was, when a header lacks a column or a value is missing
    or doesn't fit its type.
    """
    rows = read_panel_csv(table.spark, path)
    unusable = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns]).first().asDict()
    if any(unusable.values()):
        raise CheckFailed(f"missing or unfit values in {path}: {unusable}")
    return table.replace(rows)
