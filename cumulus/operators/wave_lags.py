"""How far each state's waves run ahead of or behind the rest of the country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators.correlation import doubled_rank, rank_correlation

_EQUAL = 1e-9  # correlations this close count as equal


def state_wave_lags(states: DataFrame, span: int = 7, reach: int = 60) -> DataFrame:
    """Per state, the shift in days at which its new cases follow those of all other states most closely.

    `states` has one row per state and day and is read several times, so it should be stored.  Both series are sums over
    `span` report dates, with 0 where a state has no row.  Shifts from -`reach` to `reach` are tried; a positive one means
    that the state runs behind.  Of equal correlations the shift nearest 0 wins, then the negative one.  All tables here
    are bounded by states, calendar days and shifts, however many localities report.
    """
    days = states.select(S.DATE).distinct().withColumn("i", F.row_number().over(Window.partitionBy().orderBy(S.DATE)))
    cases = states.join(days, S.DATE).select(S.STATE, "i", F.coalesce("new_cases", F.lit(0)).alias("own"))
    names = states.select(S.STATE).distinct()
    grid = names.select(S.STATE, F.explode(F.sequence(F.lit(1), days.agg(F.max("i")).scalar())).alias("i"))
    both = (grid.join(cases, [S.STATE, "i"], "left").join(cases.groupBy("i").agg(F.sum("own").alias("every")), "i")
            .withColumn("own", F.coalesce("own", F.lit(0))).withColumn("others", F.col("every") - F.col("own")))
    last = Window.partitionBy(S.STATE).orderBy("i").rowsBetween(1 - span, 0)
    sums = both.select(S.STATE, "i", F.sum("own").over(last).alias("own"), F.sum("others").over(last).alias("others")).where(F.col("i") >= span)
    shifts = F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("lag_days")
    others = sums.select(S.STATE, "i", "others", shifts).withColumn("i", F.col("i") + F.col("lag_days"))
    pairs = others.join(sums.select(S.STATE, "i", "own"), [S.STATE, "i"])
    group = [S.STATE, "lag_days"]
    found = (pairs.select(*group, doubled_rank(group, "own").alias("x"), doubled_rank(group, "others").alias("y"))
             .groupBy(*group).agg(rank_correlation("x", "y").alias("correlation")).where("correlation IS NOT NULL"))
    greatest = F.max("correlation").over(Window.partitionBy(S.STATE))
    best = found.withColumn("greatest", greatest).where(F.col("correlation") >= F.col("greatest") - _EQUAL).groupBy(S.STATE).agg(
        F.min(F.struct(F.abs("lag_days").alias("distance"), "lag_days", "correlation")).alias("best"))
    return names.join(best, S.STATE, "left").select(S.STATE, "best.lag_days", "best.correlation")
