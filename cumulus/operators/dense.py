"""A clean panel without missing days: a locality that fails to report keeps its last totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators.panel import by_locality, clean_panel


def dense_panel(current: DataFrame) -> DataFrame:
    """The clean panel with a row for every locality on every report date from its first one on.

    Report dates are those on which any locality reports.  On a day without its own report a locality has the region,
    state and totals of its latest earlier one, and `filled` is true.  Each report brings the rows up to the next
    one itself, so localities are never paired with the calendar, and the daily values need no further exchange.
    """
    days = current.select(S.DATE).distinct()
    numbered = days.withColumn("_day", F.row_number().over(Window.partitionBy().orderBy(S.DATE)))
    calendar = days.agg(F.sort_array(F.collect_set(S.DATE))).scalar()
    spans = current.join(numbered, S.DATE).select(
        S.KEY, F.col(S.DATE).alias("_own"), S.REGION, S.STATE, S.CASES, S.DEATHS, "_day",
        F.lead("_day").over(by_locality()).alias("_next"))
    length = F.coalesce("_next", F.size(calendar) + 1) - F.col("_day")
    rows = spans.select("*", F.explode(F.slice(calendar, F.col("_day"), length)).alias(S.DATE))
    return clean_panel(rows.withColumn("filled", F.col(S.DATE) != F.col("_own")), keep=("filled",))
