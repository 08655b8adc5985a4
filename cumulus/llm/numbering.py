"""Gapless numbers within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, by: Column, name: str, parts: int = 256) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each `group`, in the order of a hash of `by`.

    There may be some thousand groups, without nulls, and a group may hold any share of the rows: they are numbered within
    `parts` hash ranges of their group, and each range starts where the counts of the ranges before it end.  Only those
    counts are sent to every task.  `by` should tell the rows of a group apart, so that a rerun gives the same numbers.
    """
    ranged = rows.withColumn("_hash", F.xxhash64(by)).withColumn("_part", F.pmod("_hash", F.lit(parts)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy(group, "_part").orderBy("_hash", by)
    return (ranged.withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(starts), [group, "_part"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_hash", "_part", "_start", "_row"))
