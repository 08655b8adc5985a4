"""Typed readers for the stored input tables.

Each reader takes the folder that holds the tables and reads one Parquet table
with an explicit schema, so nothing is inferred and column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The typed report feed: one row per delivered report, as delivered."""
    return spark.read.schema(S.REPORTS_SCHEMA).parquet(table_path(folder, "locality_reports"))


def read_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Locality dimension: name, state and resident population."""
    return spark.read.schema(S.LOCALITIES_SCHEMA).parquet(table_path(folder, "localities"))


def read_state_population(spark: SparkSession, folder: str) -> DataFrame:
    """State dimension: resident population per state code."""
    return spark.read.schema(S.STATE_POPULATION_SCHEMA).parquet(
        table_path(folder, "state_population"))


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV files as text lines: file name, line number and text."""
    return spark.read.schema(S.REPORT_LINES_SCHEMA).parquet(table_path(folder, "report_lines"))


def read_reports_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Load a CSV export of the report feed with the typed schema and a header.

    Columns stand in the order of the feed's schema, which the header is checked against
    (panel_csv reads files with other orders); cases are decimal(20,1), so `12.0` stays a number.  With strict=True a
    malformed row stops the read, and a missing required value (report date,
    region, state, cases, deaths) fails the load; with strict=False malformed
    values become nulls, for validate_reports to quarantine.
    """
    reader = (spark.read.schema(S.REPORTS_SCHEMA).options(**S.CSV_EXACT_OPTIONS)
              .option("enforceSchema", "false").option("mode", "FAILFAST" if strict else "PERMISSIVE"))
    df = reader.csv(path)
    if strict:
        from cumulus.operators.audits import missing_counts

        counts = missing_counts(df).first().asDict()
        if any(counts.values()):
            raise ValueError(f"required values missing in {path}: {counts}")
    return df
