"""Repairing rejected reports and lines whose meaning is clear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators.validation import validate_reports
from cumulus.sources.lines import check_lines

_KEYS = [S.KEY, S.DATE]

# A day-first date in the first field and a decimal death count in the last, each with or without quotes.
_DAY_FIRST = r'^("?)([0-9]{2})/([0-9]{2})/([0-9]{4})("?),'
_DECIMAL_DEATHS = r',("?)([0-9]+)\.0("?\r?)\z'


def fill_places(rejected: DataFrame, unified: DataFrame) -> DataFrame:
    """Check rejected reports again after giving those that lack only region or state the ones of their locality's latest row.

    Returns all of them as `validate_reports` does, with `accepted` and a reason for those that stay rejected.
    """
    def blank(column: str):
        return F.coalesce(F.trim(column) == "", F.lit(True)) if column == S.STATE else F.coalesce(F.col(column) == "", F.lit(True))

    whole = F.col(S.DATE).isNotNull() & F.col(S.CASES).isNotNull() & F.col(S.DEATHS).isNotNull()
    wanted = rejected.where(whole).select(S.KEY).distinct()
    homes = unified.join(wanted, S.KEY, "left_semi").groupBy(S.KEY).agg(
        F.max_by(F.struct(S.REGION, S.STATE), S.DATE).alias("_home"))
    return validate_reports(rejected.join(homes, S.KEY, "left").withColumns({
        c: F.when(whole & blank(c), F.coalesce(f"_home.{c}", c)).otherwise(F.col(c)) for c in (S.REGION, S.STATE)}))


def rewrite_lines(rejected: DataFrame) -> DataFrame:
    """Typed rows of rejected lines that are accepted once their date is in ISO form and their deaths have no decimal place."""
    text = F.regexp_replace("line", _DAY_FIRST, "$1$4-$3-$2$5,")
    text = F.regexp_replace(text, _DECIMAL_DEATHS, ",$1$2$3")
    return check_lines(rejected.select("file_name", "line_no", text.alias("line"))).where("accepted").drop("line", "reason")


def changed_rows(before: DataFrame, after: DataFrame, repaired: DataFrame) -> DataFrame:
    """Rows of the panel `after` that are new or have other totals than `before`; only keys in `repaired` are compared."""
    old = before.select(*_KEYS, F.col(S.CASES).alias("_cases"), F.col(S.DEATHS).alias("_deaths"), F.lit(True).alias("_known"))
    new = after.join(repaired.select(*_KEYS).distinct(), _KEYS, "left_semi").join(old, _KEYS, "left")
    outcome = F.when(F.col("_known").isNull(), "added").when(
        (F.col(S.CASES) != F.col("_cases")) | (F.col(S.DEATHS) != F.col("_deaths")), "changed")
    return new.select(*_KEYS, S.REGION, S.STATE, S.CASES, S.DEATHS, "source", outcome.alias("outcome")).where("outcome IS NOT NULL")
