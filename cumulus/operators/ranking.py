"""rank() over a whole table without funnelling it through one task.

A window with an ORDER BY and no PARTITION BY sorts every row in a single task.  For
entity-level rankings (one row per locality) that task grows with the data.  Here rows are stored once, sorted
into ranges of similar size, and ranked within their range; the ranges' row counts then say where each range starts.

A row number takes part in the sort, so a value that a third of all rows share spreads over several ranges.
Its rows all get the place of the first of them, which may lie in an earlier range.  What is sent to every
task is one row per range.  The result equals rank() ordered by the value descending with nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.plans.storage import new_run_dir


def add_ranks(df: DataFrame, **ranks: str) -> DataFrame:
    """Add a column for each of `ranks` (name=value column): the value's rank over all rows, descending, nulls last.

    `df` is read once and stored in the shared folder, where the sorted rows are kept too.
    """
    folder = new_run_dir(df.sparkSession, label="ranks")
    rows = _stored(df.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/rows")
    for name, value in ranks.items():
        rows = _ranked(rows, value, name, f"{folder}/by-{name}")
    return rows.drop("_row")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _ranked(rows: DataFrame, value: str, name: str, path: str) -> DataFrame:
    falling = F.col(value).desc_nulls_last()
    ranges = _stored(rows.repartitionByRange(falling, F.col("_row")).withColumn("_range", F.spark_partition_id()), path)
    inside = ranges.withColumn("_inside", F.rank().over(Window.partitionBy("_range").orderBy(falling)))
    key = F.struct(F.col(value).isNotNull(), F.col(value))
    edges = inside.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.max(key).alias("first"), F.min(key).alias("last"),
                                         F.max("_inside").alias("last_inside"))
    # One row per range, so these windows are small by construction.
    order = Window.partitionBy().orderBy("_range")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select("_range", "first", "last", "last_inside", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"),
                         F.coalesce(F.col("first") == F.lag("last").over(order), F.lit(False)).alias("goes_on"))
    begun = F.when(~(F.col("goes_on") & (F.col("first") == F.col("last"))), F.col("_start") + F.col("last_inside"))
    edges = edges.withColumn("begun", begun).select(
        "_range", "_start", F.when(F.col("goes_on"), F.last("begun", ignorenulls=True).over(before)).otherwise(F.col("_start") + 1).alias("_first"))
    place = F.when(F.col("_inside") == 1, F.col("_first")).otherwise(F.col("_start") + F.col("_inside"))
    return inside.join(F.broadcast(edges), "_range").select(*rows.columns, place.cast("int").alias(name))
