"""Row-by-row validation of the typed report feed.

Validation is a narrow projection: no shuffle, one pass, and it keeps every
input row so that accepted plus quarantined rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus import schema as S


def reject_reason():
    """The first rule a report breaks, or null for a usable report."""
    state = F.trim(F.col(S.STATE))
    region = F.col(S.REGION)
    return (
        F.when(F.col(S.DATE).isNull(), F.lit("missing_date"))
        .when(region.isNull() | (region == ""), F.lit("missing_region"))
        .when(state.isNull() | (state == ""), F.lit("missing_state"))
        .when(F.col(S.CASES).isNull(), F.lit("missing_cases"))
        .when(F.col(S.DEATHS).isNull(), F.lit("missing_deaths"))
    )


def validate_reports(raw: DataFrame) -> DataFrame:
    """Every raw report with a trimmed state, an accepted flag and a reject reason.

    Falling or negative totals are not rejected here; they are corrections the
    clean panel flags later.
    """
    reason = reject_reason()
    return raw.select(
        F.col(S.KEY),
        F.col(S.DATE),
        F.col(S.REGION),
        F.trim(F.col(S.STATE)).alias(S.STATE),
        F.col(S.CASES),
        F.col(S.DEATHS),
        F.col(S.RECEIVED),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def accepted_reports(raw: DataFrame) -> DataFrame:
    """Usable reports only, in the raw feed's columns (state trimmed)."""
    checked = validate_reports(raw)
    return checked.where(F.col("accepted")).drop("accepted", "reason")


def quarantined_reports(raw: DataFrame) -> DataFrame:
    """Rejected reports with the reason they were set apart."""
    return validate_reports(raw).where(~F.col("accepted")).drop("accepted")
