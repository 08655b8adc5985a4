"""Merging the report feed delivery by delivery into one lasting current table.

A delivery is a calendar month of arrivals.  Each merge appends the rows that it adds or replaces;
the table is the latest version of every key.  A delivery counts as merged once its marker is
written, so a run that stopped goes on where it was, and merging twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schema as S
from cumulus.functions import utc_date
from cumulus.plans.storage import list_complete, mark_complete
from cumulus.streaming.changelog import BATCH, Changelog

_KEYS = [S.KEY, S.DATE]
_ORDER = [S.RECEIVED, S.CASES, S.DEATHS, S.REGION, S.STATE]
_HELD = [T.StructField("held", T.BooleanType()), T.StructField("changed", T.BooleanType())]


class CurrentTable:
    """The current reports under `path`, with what every merge did to them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.changes = Changelog(f"{path}/changes", _KEYS, T.StructType(S.REPORTS_SCHEMA.fields + _HELD), bucketed=False)

    def read(self) -> DataFrame:
        return self.changes.latest(self.spark).select(*S.REPORTS_SCHEMA.names)

    def held(self, rows: DataFrame, number: int) -> DataFrame:
        """The table as lower numbers left it, on the days that `rows` report on; no other day can change."""
        days = [r[0] for r in rows.select(F.unix_date(S.DATE)).distinct().collect()]  # bounded by the calendar
        return self.changes.latest(self.spark, before_batch=number).where(
            F.col(S.DATE).isin([F.date_from_unix_date(F.lit(d)) for d in days]))

    def merge(self, rows: DataFrame, number: int) -> None:
        """Merge one delivery: accepted reports, at most one row per key, on top of all lower numbers."""
        before = self.held(rows, number).select(*_KEYS, F.struct(*_ORDER).alias("old"))
        new = rows.select(*_KEYS, F.struct(*_ORDER).alias("new"))
        best = F.greatest("old", "new")
        merged = new.join(before, _KEYS, "left").select(*_KEYS, "old", best.alias("best"))
        changed = (F.col(f"old.{S.CASES}") != F.col(f"best.{S.CASES}")) | (F.col(f"old.{S.DEATHS}") != F.col(f"best.{S.DEATHS}"))
        self.changes.append(merged.select(
            *_KEYS, *[F.col(f"best.{c}").alias(c) for c in _ORDER], F.col("old").isNotNull().alias("held"),
            F.coalesce(changed, F.lit(False)).alias("changed")), number)

    def merged(self) -> set[str]:
        return {folder.rsplit("/", 1)[-1] for folder in list_complete(self.spark, f"{self.path}/merged")}

    def mark(self, delivery: str) -> None:
        mark_complete(self.spark, f"{self.path}/merged/{delivery}")


def split_deliveries(accepted: DataFrame) -> DataFrame:
    """The winning row of every key within each month of arrival (yyyymm), with the number of rows it stands for."""
    month = utc_date(S.RECEIVED)
    best = F.max(F.struct(*_ORDER)).alias("best")
    return (accepted.groupBy((F.year(month) * 100 + F.month(month)).alias("delivery"), *_KEYS)
            .agg(best, F.count(F.lit(1)).alias("n"))
            .select("delivery", *_KEYS, *[F.col(f"best.{c}").alias(c) for c in _ORDER], "n"))


def merge_deliveries(table: CurrentTable, staged: DataFrame) -> DataFrame:
    """Merge all deliveries of a stored `split_deliveries` result in order; one log row for each.

    A delivery that the table holds already is skipped, unless its rows are others than
    those merged; then it and all later ones are merged again.
    """
    sums = staged.groupBy("delivery").agg(
        F.sum("n").alias("n_accepted"),
        F.sum(F.xxhash64(*_KEYS, *_ORDER, "n").cast("decimal(38,0)")).alias("digest"))
    found = sums.orderBy("delivery").collect()  # one row per calendar month
    done, stale = table.merged(), False
    for row in found:
        marker = f"{row.delivery}_{row.n_accepted}_{row.digest}"
        stale = stale or marker not in done
        if stale:
            table.merge(staged.where(F.col("delivery") == row.delivery), row.delivery)
            table.mark(marker)
    accepted = table.spark.createDataFrame([(r.delivery, r.n_accepted) for r in found], "number long, n_accepted long")
    effects = table.changes.versions(table.spark).groupBy(F.col(BATCH).alias("number")).agg(
        F.count_if(~F.col("held")).alias("n_inserted"), F.count_if("held").alias("n_updated"),
        F.count_if("changed").alias("n_changed"))
    months = Window.partitionBy().orderBy("number")  # one row per calendar month
    first = F.make_date(F.floor(F.col("number") / 100).cast("int"), (F.col("number") % 100).cast("int"), F.lit(1))
    return accepted.join(effects, "number").select(
        first.alias("delivery"), "n_accepted", "n_inserted", "n_updated", "n_changed",
        F.sum("n_inserted").over(months).alias("n_keys"))
