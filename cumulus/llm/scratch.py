"""Intermediate tables in the shared folder, so that a lost executor costs one step and not the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.plans.storage import fs_path, new_run_dir


class Scratch:
    """Tables that one operator run writes for itself, in a folder of its own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_dir(spark, label=label)
        self._written = 0

    def store(self, df: DataFrame, partitionBy: str | None = None) -> DataFrame:
        """Write `df` once and return it as read back from storage."""
        self._written += 1
        path = f"{self.folder}/{self._written:04d}"
        writer = df.write.option("compression", "zstd")
        if partitionBy:
            writer = writer.partitionBy(partitionBy)
        writer.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that `store` wrote in this run and that no later step reads."""
        for table in tables:
            path = getattr(table, "scratch_path", None)
            if path and path.startswith(self.folder + "/"):
                target, fs = fs_path(self.spark, path)
                fs.delete(target, True)
