"""Partitions by key whose size does not grow with the table.

Spark merges small shuffle partitions until about one is left for each core, so the rows that one task sorts grow with
the table.  Their number is set here instead: more rows give more tasks, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cumulus import schema as S

TASK_ROWS = 500_000
_LEAST_ROWS = 10_000


def task_count(n_rows: int, cores: int, task_rows: int = TASK_ROWS) -> int:
    """Tasks for so many rows: none gets many more than `task_rows`, and all cores have work unless the table is tiny."""
    return max(1, -(-n_rows // task_rows), min(cores, n_rows // _LEAST_ROWS))


def by_key(rows: DataFrame, n_rows: int, key: str = S.KEY) -> DataFrame:
    """`rows`, of which there are about `n_rows`, with all rows of a key (a locality, unless named) in one partition."""
    return rows.repartition(task_count(n_rows, rows.sparkSession.sparkContext.defaultParallelism), key)
