"""Serving datasets that outlast the session that published them.

Published are the tables that the datasets are made from.  The datasets are SQL views over them, which look for the newest
tables at every read: a view that is open while the clean panel is built anew shows the new panel from then on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus import schema as S
from cumulus.operators import panel
from cumulus.operators.spread import by_key
from cumulus.plans.serving_views import VIEWS, statement
from cumulus.plans.versioned import VersionedTable

# The stored panel holds the daily deltas too, so that readers need not sort each locality's days.
TABLES = ("clean_panel", "localities", "state_population")


def _with_deltas(clean: DataFrame) -> DataFrame:
    measures = [c for c in clean.columns if c not in (S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS)]
    return panel.daily_deltas(by_key(clean, clean.count()), keep=tuple(measures))


def publish(path: str, clean: DataFrame, localities: DataFrame, state_population: DataFrame) -> None:
    """Store the tables behind the datasets under `path`, replacing older ones."""
    for name, rows in zip(TABLES, (_with_deltas(clean), localities, state_population)):
        VersionedTable(rows.sparkSession, f"{path}/{name}").replace(rows)


def follow(path: str, clean: DataFrame) -> None:
    """Give the views over `path`, if there are any, a newly built panel."""
    table = VersionedTable(clean.sparkSession, f"{path}/{TABLES[0]}")
    if table.exists():
        table.replace(_with_deltas(clean))


def attach(spark: SparkSession, path: str, lasting: bool = False) -> dict[str, DataFrame]:
    """Create the views over the tables published under `path`, and return them by name.

    They belong to this session, or with `lasting` to the catalog's current database: where the catalog outlasts
    the session, later ones and other programs read them by name without calling anything here.
    """
    sources = [VersionedTable(spark, f"{path}/{name}").query() for name in TABLES]
    for name in VIEWS:
        spark.sql(statement(name, *sources, lasting=lasting))
    return {name: spark.table(name) for name in VIEWS}


def describe(views: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset and column: its type, the dataset's rows, and the rows without a value."""
    def one(name: str, rows: DataFrame) -> DataFrame:
        counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_{c}") for c in rows.columns])
        return counts.select("n_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"_{c}").alias("n_nulls"))
            for c, kind in rows.dtypes])).alias("c")).select(
                F.lit(name).alias("view_name"), "c.column_name", "c.data_type", "n_rows", "c.n_nulls")

    return reduce(DataFrame.unionByName, (one(name, rows) for name, rows in views.items()))
