"""Keep the current reports, the clean panel and the national series current
while reports stream in.

One streaming job reads the report feed (Parquet files landing in a folder)
and maintains these stored tables:

* quarantine: rejected rows with their reason (a file sink, exactly once);
* reports: the accepted reports of each batch, as they came;
* panel: one row per (locality_id, report_date) with the latest version's
  values, the number of distinct versions and the clean panel's columns.  Each
  batch merges and cleans the days from its earliest report date on, starting
  from each locality's last row before them;
* national: the sums of those days are taken anew; the days whose sums changed
  are written, and the six present days after each of them, whose seven-day
  means they feed.

The stream itself keeps no state but its offsets: each batch starts from the
tables as they stood before it.  A replayed micro-batch rewrites only its own
output, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cumulus import schema as S
from cumulus.functions import calendar_columns, exact_mean
from cumulus.operators import merge, panel, validation
from cumulus.streaming.changelog import BATCH, Changelog, locality_bucket
from cumulus.streaming.tails import TailTable, day

CURRENT_SCHEMA = T.StructType(S.REPORTS_SCHEMA.fields + [T.StructField("n_versions", T.LongType())])

CLEAN_SCHEMA = T.StructType([
    T.StructField(S.KEY, T.LongType()), T.StructField(S.DATE, T.DateType()),
    T.StructField(S.REGION, T.StringType()), T.StructField(S.STATE, T.StringType()),
    T.StructField(S.CASES, S.CASES_TYPE), T.StructField(S.DEATHS, T.LongType()),
    T.StructField("new_cases", S.CASES_TYPE), T.StructField("new_deaths", T.LongType()),
    T.StructField("correction_flag", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("iso_week", T.IntegerType()),
    T.StructField("quality_status", T.StringType()),
])

_MERGED = [S.RECEIVED, "n_versions"]
PANEL_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [CURRENT_SCHEMA[c] for c in _MERGED])

SUM_TYPE = T.DecimalType(30, 1)

NATIONAL_SCHEMA = T.StructType([
    T.StructField(S.DATE, T.DateType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("iso_week", T.IntegerType()),
    T.StructField("new_cases", SUM_TYPE), T.StructField("new_deaths", T.LongType()),
    T.StructField("total_cases", SUM_TYPE), T.StructField("total_deaths", T.LongType()),
    T.StructField("cases_ma", T.DoubleType()), T.StructField("deaths_ma", T.DoubleType()),
])


@dataclass(frozen=True)
class ReportTables:
    """Locations of the tables the report stream maintains."""
    root: str
    buckets: int = 64
    compact_every: int = 50

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    @property
    def panel(self) -> TailTable:
        return TailTable(f"{self.root}/panel", PANEL_SCHEMA, self.buckets)

    @property
    def national(self) -> Changelog:
        return Changelog(f"{self.root}/national", [S.DATE], NATIONAL_SCHEMA, bucketed=False)

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"


def read_report_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The report feed as a stream of Parquet files landing under `landing`."""
    reader = spark.readStream.schema(S.REPORTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _stage(df: DataFrame, path: str) -> DataFrame:
    # Write a batch's intermediate result once and read it back: the batch's
    # later steps (and their retries) reuse it instead of recomputing lineage.
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _last_rows(panel_rows: DataFrame) -> DataFrame:
    """Each locality's last day with its running totals, in the report feed's columns."""
    last = panel_rows.groupBy(S.KEY).agg(
        F.max(S.DATE).alias(S.DATE), F.max_by(S.CASES, S.DATE).alias(S.CASES), F.max_by(S.DEATHS, S.DATE).alias(S.DEATHS))
    return last.select(*[F.col(f.name) if f.name in last.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in S.REPORTS_SCHEMA])


def _apply_batch(tables: ReportTables, accepted: DataFrame, batch_id: int) -> None:
    spark = accepted.sparkSession
    arrived = _stage(accepted.select(*S.REPORTS_SCHEMA.names), f"{tables.reports_path}/{BATCH}={batch_id}")
    if arrived.isEmpty():
        return
    stored = spark.read.schema(T.StructType(S.REPORTS_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])).parquet(
        tables.reports_path).where(F.col(BATCH) <= batch_id).drop(BATCH)
    # Every so often the whole table goes into one folder, so that later reads need none of the older ones.
    compact = batch_id > 0 and batch_id % tables.compact_every == 0
    start, groups = (stored if compact else arrived).agg(
        F.min(F.unix_date(S.DATE)), F.collect_set(locality_bucket(tables.buckets))).first()
    touched = tables.panel.in_groups(groups)
    before = tables.panel.read(spark, before_batch=batch_id)
    last = _stage(_last_rows(before.where(touched & (F.col(S.DATE) < day(start)))),
                  f"{tables.staging}/{BATCH}={batch_id}/last")
    versions = stored.where(touched & (F.col(S.DATE) >= day(start)))
    clean = panel.clean_panel(merge.current_reports(versions.unionByName(last)), keep=tuple(_MERGED))
    tables.panel.write(clean.where(F.col(S.DATE) >= day(start)), batch_id, start, groups)
    _update_national(tables, spark, batch_id, start)


def _update_national(tables: ReportTables, spark: SparkSession, batch_id: int, start: int) -> None:
    """Sum the days from day number `start` on anew and store those that changed, with the means they feed."""
    measures = ["new_cases", "new_deaths", "total_cases", "total_deaths"]
    old = tables.national.latest(spark, before_batch=batch_id).select(S.DATE, *measures)
    days = tables.panel.read(spark, before_batch=batch_id + 1).where(F.col(S.DATE) >= day(start)).groupBy(S.DATE).agg(
        F.sum("new_cases").cast(SUM_TYPE).alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum(S.CASES).cast(SUM_TYPE).alias("total_cases"), F.sum(S.DEATHS).alias("total_deaths"))
    same = old.select(S.DATE, F.struct(*measures).alias("_old"))
    changed = days.join(same, S.DATE, "left").select(
        S.DATE, *measures, (~F.struct(*measures).eqNullSafe(F.col("_old"))).alias("_touched"))
    sums = changed.unionByName(old.where(F.col(S.DATE) < day(start)).withColumn("_touched", F.lit(False)))
    cal = calendar_columns(S.DATE)
    # One row per calendar day present: a series bounded by the calendar.
    w = Window.partitionBy().orderBy(S.DATE)
    trailing = w.rowsBetween(-6, Window.currentRow)
    touched_recently = F.max(F.col("_touched").cast("int")).over(trailing) == 1
    series = sums.select(
        S.DATE, cal["year"].alias("year"), cal["month"].alias("month"), cal["iso_week"].alias("iso_week"),
        "new_cases", "new_deaths", "total_cases", "total_deaths",
        exact_mean(F.sum("new_cases").over(trailing), F.count("new_cases").over(trailing), 1).alias("cases_ma"),
        exact_mean(F.sum("new_deaths").over(trailing), F.count("new_deaths").over(trailing), 1).alias("deaths_ma"),
        touched_recently.alias("_update"))
    tables.national.append(series.where("_update").drop("_update"), batch_id)
    if batch_id > 0 and batch_id % tables.compact_every == 0:
        tables.national.compact(spark, batch_id)


def start_report_stream(reports: DataFrame, tables: ReportTables, checkpoint_dir: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the quarantine and merge streams over a streaming report DataFrame."""
    checked = validation.validate_reports(reports)
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    q1 = (rejected.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
          .option("path", tables.quarantine_path))
    q2 = (validation.accepted_reports(reports).writeStream
          .option("checkpointLocation", f"{checkpoint_dir}/panel")
          .foreachBatch(lambda df, bid: _apply_batch(tables, df, bid)))
    if trigger:
        q1, q2 = q1.trigger(**trigger), q2.trigger(**trigger)
    return [q1.start(), q2.start()]


def read_current(spark: SparkSession, tables: ReportTables) -> DataFrame:
    """The stored current table: one row per (locality_id, report_date)."""
    return tables.panel.read(spark).select(*[f.name for f in CURRENT_SCHEMA.fields])


def read_clean(spark: SparkSession, tables: ReportTables) -> DataFrame:
    """The stored clean panel."""
    return tables.panel.read(spark).select(*[f.name for f in CLEAN_SCHEMA.fields])


def read_national(spark: SparkSession, tables: ReportTables) -> DataFrame:
    """The served national daily series."""
    return tables.national.latest(spark).select(*[f.name for f in NATIONAL_SCHEMA.fields])
