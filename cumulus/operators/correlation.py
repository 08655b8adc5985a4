"""Rank correlations per group, exact up to the last division.

Ranks are kept doubled, so that the mean rank of equal values is a whole number.  Their mean is then the
group's size plus one, and sums of products stay exact in decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators.spread import TASK_ROWS, by_key
from cumulus.plans.storage import new_run_dir, read_stage, write_stage


def doubled_rank(group: list[str], value: str) -> Column:
    """Twice the mean rank of `value` among the rows of its group."""
    rising = Window.partitionBy(*group).orderBy(value)
    return F.rank().over(rising).cast("long") + F.count(F.lit(1)).over(rising)


def rank_correlation(x: str, y: str) -> Column:
    """Aggregate: Spearman's correlation from two columns of doubled ranks; null where either side is constant."""
    n = F.count(F.lit(1))
    level = n.cast("decimal(12,0)") * (n + 1).cast("decimal(12,0)") * (n + 1).cast("decimal(12,0)")

    def spread(a: str, b: str) -> Column:
        return (F.sum((F.col(a) * F.col(b)).cast("decimal(20,0)")) - level).cast("double")

    value = F.try_divide(spread(x, y), F.sqrt(spread(x, x) * spread(y, y)))
    return F.when(value.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def _rank_in_groups(rows: DataFrame, group: str, values: list[str], parts: int, task_rows: int) -> DataFrame:
    """Replace each of `values` by its doubled rank in its group."""
    sizes = rows.groupBy(group).count()
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    if (largest or 0) > task_rows:
        return _rank_in_parts(rows, group, values, parts)
    # Groups that fit a task move once, for all values.
    others = [c for c in rows.columns if c not in values]
    return by_key(rows, total or 0, group).select(*others, *[doubled_rank([group], v).alias(v) for v in values])


def _rank_in_parts(rows: DataFrame, group: str, values: list[str], parts: int) -> DataFrame:
    """Replace each of `values` by its doubled rank in the group, without bringing a whole group into one task.

    A sketch per group gives cut points for every value.  Rows are ranked between cuts, and the
    counts of the lower parts are added.  Equal values always share a part.
    """
    def below(value: str):
        return lambda cut: cut < F.col(value)

    shares = [i / parts for i in range(1, parts)]
    cuts = rows.groupBy(group).agg(*[F.percentile_approx(v, shares, 1000).alias(f"_cuts_{v}") for v in values])
    rows = rows.join(cuts, group).select(*rows.columns, *[
        F.size(F.filter(f"_cuts_{v}", below(v))).alias(f"_part_{v}") for v in values])
    unranked = rows  # counted for every value, so that no ranking is done again for the next
    for v in values:
        lower = Window.partitionBy(group).orderBy(f"_part_{v}").rowsBetween(Window.unboundedPreceding, -1)
        starts = unranked.groupBy(group, f"_part_{v}").agg(F.count(F.lit(1)).alias("_n")).select(
            group, f"_part_{v}", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_start"))
        inside = rows.withColumn("_inside", doubled_rank([group, f"_part_{v}"], v))
        rows = inside.join(starts, [group, f"_part_{v}"]).withColumn(v, F.col("_inside") + 2 * F.col("_start")).drop(
            "_inside", "_start", f"_part_{v}")
    return rows


def population_rate_correlation(clean: DataFrame, localities: DataFrame, parts: int = 32,
                                task_rows: int = 2 * TASK_ROWS) -> DataFrame:
    """Per report date, how population and the rates per inhabitant go together across localities.

    Localities without a positive population are left out.  Negative values mean that smaller localities have higher rates.
    A date with more than `task_rows` localities is ranked in `parts` parts.
    """
    places = localities.where(F.col("population") > 0).select(S.KEY, "population")
    people = F.col("population").cast("double")
    rated = clean.select(S.KEY, S.DATE, S.CASES, S.DEATHS).join(places, S.KEY).select(
        S.DATE, "population", (F.col(S.CASES).cast("double") / people).alias("case_rate"),
        (F.col(S.DEATHS).cast("double") / people).alias("death_rate"))
    path = f"{new_run_dir(clean.sparkSession, label='rates')}/rated"
    write_stage(rated, path)
    ranked = _rank_in_groups(read_stage(clean.sparkSession, path, rated.schema), S.DATE, ["population", "case_rate", "death_rate"], parts, task_rows)
    return ranked.groupBy(S.DATE).agg(
        F.count(F.lit(1)).alias("n_localities"), rank_correlation("population", "case_rate").alias("cases_correlation"),
        rank_correlation("population", "death_rate").alias("deaths_correlation"))
