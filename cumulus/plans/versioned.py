"""Stored tables that are replaced as a whole.

Every replacement is written beside the older ones and named complete only afterwards.  Readers take the newest
complete one, so a write that stops halfway leaves the table as it was.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.plans.storage import is_complete, qualified, shared_root

VERSION = "table_version"


class VersionedTable:
    """A table under `path`: its replacements as partitions of `rows`, and the numbers of complete ones in `complete`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _newest(self) -> int:
        if not self.exists():
            return 0
        return self.spark.read.schema(f"{VERSION} long").parquet(f"{self.path}/complete").agg(F.max(VERSION)).first()[0] or 0

    def exists(self) -> bool:
        return is_complete(self.spark, f"{self.path}/complete")

    def read(self) -> DataFrame:
        newest = self._newest()
        if not newest:
            raise FileNotFoundError(f"no complete table under {self.path}")
        return self.spark.read.parquet(f"{self.path}/rows/{VERSION}={newest}")

    def query(self) -> str:
        """SQL text that reads the table as it is whenever the text is run."""
        rows, complete = (f"parquet.`{qualified(self.spark, self.path)}{part}`" for part in ("rows", "complete"))
        return f"SELECT * EXCEPT ({VERSION}) FROM {rows} WHERE {VERSION} = (SELECT max({VERSION}) FROM {complete})"

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store `rows` as the table and return them as read back."""
        number = self._newest() + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/rows/{VERSION}={number}")
        self.spark.range(1, numPartitions=1).select(F.lit(number).cast("long").alias(VERSION)).write.mode("append").parquet(f"{self.path}/complete")
        return self.read()


def lasting_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the table `name` made from an input folder lasts across sessions."""
    source = hashlib.sha1(qualified(spark, folder).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/cumulus/tables-{source}/{name}"
