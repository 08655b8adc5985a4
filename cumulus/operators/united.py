"""One panel from two feeds: typed reports and uploaded CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators.panel import clean_panel
from cumulus.operators.spread import by_key

_KEYS = [S.KEY, S.DATE]
_VALUES = [S.REGION, S.STATE, S.CASES, S.DEATHS]


def unified_panel(reports: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """The clean panel of both feeds; where both report a locality's day, the typed feed counts.

    Of several reports for a day the latest counts, as in `merge.current_reports`.  Of several lines the one delivered last
    counts: files are dated in their names, so the greatest last part of file_name wins, then the greatest whole name, then the
    last line.  Both feeds are brought together by locality once, which also serves the panel's daily values.
    """
    feed = reports.select(*_KEYS, *_VALUES, S.RECEIVED, F.lit("feed").alias("source"))
    lines = accepted_lines.select(*_KEYS, *_VALUES, F.lit("lines").alias("source"), "file_name", "line_no",
                                  F.substring_index("file_name", "/", -1).alias("part"))
    rows = feed.unionByName(lines, allowMissingColumns=True)
    newest = Window.partitionBy(*_KEYS).orderBy("source", *[F.desc(c) for c in (
        S.RECEIVED, "part", "file_name", "line_no", S.CASES, S.DEATHS, S.REGION, S.STATE)])
    chosen = by_key(rows, rows.count()).withColumn("_place", F.row_number().over(newest)).where("_place = 1")
    return clean_panel(chosen, keep=("source",))
