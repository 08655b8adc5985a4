"""A table of locality-days that each batch rewrites from its earliest day on.

A late report changes its own day and the next one of its locality, so nothing before a batch's
earliest day can change.  Each batch therefore stores the rows from that day on, for the groups of
localities that it touches, in a folder of its own; the folder's name says which.  Reading takes
every row from the newest folder that covers it: a filter on day and group, without comparing
versions.  Replaying a batch rewrites only its own folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schema as S
from cumulus.plans.storage import fs_path, is_complete
from cumulus.streaming.changelog import locality_bucket


def day(number: int) -> Column:
    """The date of a day number; days count from 1970-01-01."""
    return F.date_from_unix_date(F.lit(number))


class TailTable:
    """Rows of (locality_id, report_date) under `path`, with localities in `buckets` groups."""

    def __init__(self, path: str, schema: T.StructType, buckets: int):
        self.path = path.rstrip("/")
        self.schema = schema
        self.buckets = buckets

    def in_groups(self, groups: list[int]):
        """True for the localities of these groups."""
        return F.lit(True) if len(groups) == self.buckets else locality_bucket(self.buckets).isin(groups)

    def write(self, rows: DataFrame, batch_id: int, start: int, groups: list[int]) -> None:
        """Store all rows of these groups from day number `start` on, as they are after this batch."""
        mask = sum(1 << g for g in groups)
        rows.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/{batch_id:012d}_{start}_{mask:x}")

    def _folders(self, spark: SparkSession, before_batch: int | None) -> list[tuple[str, int, list[int]]]:
        """Folder, first day and groups of each batch before `before_batch`, newest first."""
        p, fs = fs_path(spark, self.path)
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        found = []
        for name in sorted(names, reverse=True):
            batch, start, mask = name.split("_")
            if before_batch is None or int(batch) < before_batch:
                groups = [g for g in range(self.buckets) if int(mask, 16) >> g & 1]
                found.append((f"{self.path}/{name}", int(start), groups))
        return found

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The table, or with `before_batch` the table as it stood before that batch."""
        covered: dict[int, int] = {}  # by group: newer folders hold the days from here on
        tables = []
        for folder, start, groups in self._folders(spark, before_batch):
            ends: dict[int | None, list[int]] = {}
            for g in groups:
                if g not in covered or start < covered[g]:
                    ends.setdefault(covered.get(g), []).append(g)
            if not ends or not is_complete(spark, folder):
                continue
            current = [self.in_groups(gs) & (F.lit(True) if end is None else F.col(S.DATE) < day(end))
                       for end, gs in ends.items()]
            tables.append(spark.read.schema(self.schema).parquet(folder).where(reduce(Column.__or__, current)))
            covered.update({g: start for gs in ends.values() for g in gs})
        return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], self.schema)
