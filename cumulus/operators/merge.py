"""Merging restated reports into one current row per locality and day.

Plan shape: reports are hash-partitioned by locality_id once and sorted once.  That serves the merge, the
count of distinct versions and any later window over a locality's days.  A partition holds a bounded number of rows, however
many reports there are, except for copies sent in mass: localities with very many rows lose their copies in a partial
(map-side) aggregation first, so a key repeated millions of times costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators.spread import by_key


def _by_locality(accepted: DataFrame, crowd: int) -> DataFrame:
    """Accepted reports clustered by locality; those with more than `crowd` rows without exact repeats.

    Searching all reports for repeats before they move would keep whole input splits in memory and
    remove next to nothing.
    """
    sizes = accepted.groupBy(S.KEY).count()
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    if (largest or 0) <= crowd:
        return by_key(accepted, total or 0)
    crowded = F.broadcast(sizes.where(F.col("count") > crowd).select(S.KEY))
    folded = accepted.join(crowded, S.KEY, "left_semi").dropDuplicates()
    return by_key(accepted.join(crowded, S.KEY, "left_anti").unionByName(folded), total)


def current_reports(accepted: DataFrame, crowd: int = 50_000) -> DataFrame:
    """One row per (locality_id, report_date): the latest accepted version.

    The winner has the greatest received_at; ties go to the greatest cases,
    then deaths (then region and state, so the choice is total).  n_versions
    counts the distinct accepted rows of the key.  The result does not depend
    on input order or partitioning, nor on `crowd`, the rows of a locality above which
    its repeats are removed before they move.  Reports are counted when this is called.
    """
    # One group for each locality: a group for each of its days would hold a single row most of the time.
    versions = Window.partitionBy(S.KEY).orderBy(S.DATE, S.RECEIVED, S.CASES, S.DEATHS, S.REGION, S.STATE)
    last = F.lead(F.lit(True)).over(versions).isNull() | ~F.lead(S.DATE).over(versions).eqNullSafe(F.col(S.DATE))
    values = [S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS, S.RECEIVED]
    ranked = _by_locality(accepted, crowd).select(*values, F.dense_rank().over(versions).alias("_rank"), last.alias("_last"))
    # Equal versions share a rank, so ranks grow by a day's number of distinct ones.
    earlier = F.lag("_rank", 1, 0).over(Window.partitionBy(S.KEY).orderBy(S.DATE))
    return ranked.where("_last").select(*values, (F.col("_rank") - earlier).cast("long").alias("n_versions"))


def restatement_audit(accepted: DataFrame) -> DataFrame:
    """Locality-days sent again with different totals, first and last version side by side.

    First and last order the versions by (received_at, cases, deaths), a
    missing arrival time first.  The first aggregation, per distinct
    (cases, deaths) pair, has only numeric buffers, so it hashes map-side and
    folds repeats before the shuffle; the ordered pick per key then runs on
    the shuffled pairs.
    """
    pairs = accepted.groupBy(S.KEY, S.DATE, S.CASES, S.DEATHS).agg(
        F.min(S.RECEIVED).alias("_lo"), F.max(S.RECEIVED).alias("_hi"),
        F.max(F.col(S.RECEIVED).isNull().cast("int")).alias("_any_null"))
    lo = F.when(F.col("_any_null") == 1, F.lit(None)).otherwise(F.col("_lo"))
    grouped = pairs.groupBy(S.KEY, S.DATE).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct(lo.alias(S.RECEIVED), S.CASES, S.DEATHS)).alias("first"),
        F.max(F.struct(F.col("_hi").alias(S.RECEIVED), S.CASES, S.DEATHS)).alias("last"),
    )
    return grouped.where(F.col("n_versions") >= 2).select(
        S.KEY, S.DATE, "n_versions",
        F.col("first.cases").alias("first_cases"),
        F.col("last.cases").alias("last_cases"),
        F.col("first.deaths").alias("first_deaths"),
        F.col("last.deaths").alias("last_deaths"),
        (F.col("last.cases") - F.col("first.cases")).cast(S.CASES_TYPE).alias("cases_change"),
    )
