"""Event-time counts of reports per report date, with a lateness limit.

A report is too late when it arrives more than `lateness_days` after 00:00 UTC
of its report date.  That rule depends only on the row, so the split is the
same in any batch split.  Too-late rows go to a side table (a file sink,
exactly once).  On-time rows are counted per report date by a stateful
aggregation that keeps one small row per date, so its state is bounded by the
calendar.  It has no watermark: that would follow the greatest report date seen, and a
single report dated in the future would discard all that follow.  Each batch
appends the counts it changed to a Changelog; the served table joins the
latest on-time counts with the too-late counts.

An on-time count is final once any report has arrived after its date's limit; the newest arrival is kept with the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cumulus import schema as S
from cumulus.functions.calendar import day_start_micros
from cumulus.streaming.changelog import Changelog

COUNT_SCHEMA = T.StructType([T.StructField(S.DATE, T.DateType()), T.StructField("n_on_time", T.LongType()),
                             T.StructField("newest", T.TimestampType())])
_MICROS_PER_DAY = 86_400_000_000


def too_late(lateness_days: int, arrival: str = S.RECEIVED):
    """True when `arrival` lies after the date's lateness limit."""
    limit = day_start_micros(S.DATE) + F.lit(lateness_days * _MICROS_PER_DAY)
    return F.unix_micros(F.col(arrival)) > limit


def start_daily_count_stream(reports: DataFrame, root: str, checkpoint_dir: str,
                             lateness_days: int = 14, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the too-late side table and the on-time count streams."""
    dated = reports.where(F.col(S.DATE).isNotNull()).withColumn("_late", too_late(lateness_days))
    late = dated.where("_late").drop("_late")
    on_time = (dated.where(~F.coalesce("_late", F.lit(False)))
               .groupBy(S.DATE).agg(F.count(F.lit(1)).alias("n_on_time"), F.max(S.RECEIVED).alias("newest")))
    counts = Changelog(f"{root}/on_time", [S.DATE], COUNT_SCHEMA, bucketed=False)
    q1 = (late.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/too_late")
          .option("path", f"{root}/too_late"))
    q2 = (on_time.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint_dir}/on_time")
          .foreachBatch(lambda df, bid: counts.append(df, bid)))
    if trigger:
        q1, q2 = q1.trigger(**trigger), q2.trigger(**trigger)
    return [q1.start(), q2.start()]


def read_daily_counts(spark: SparkSession, root: str, lateness_days: int = 14) -> DataFrame:
    """One row per report date: on-time and too-late report counts, and whether the on-time count is `final`."""
    counts = Changelog(f"{root}/on_time", [S.DATE], COUNT_SCHEMA, bucketed=False).latest(spark)
    late = (spark.read.schema(S.REPORTS_SCHEMA).parquet(f"{root}/too_late")
            .groupBy(S.DATE).agg(F.count(F.lit(1)).alias("n_too_late"), F.max(S.RECEIVED).alias("newest_late")))
    both = counts.join(late, S.DATE, "full_outer").withColumn(  # one row per date, so the window is small
        "newest", F.max(F.greatest("newest", "newest_late")).over(Window.partitionBy()))
    return both.select(S.DATE, F.coalesce("n_on_time", F.lit(0)).alias("n_on_time"), F.coalesce("n_too_late", F.lit(0)).alias("n_too_late"),
                       F.coalesce(too_late(lateness_days, "newest"), F.lit(False)).alias("final"))
