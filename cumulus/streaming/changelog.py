"""Row versions appended per micro-batch; readers see the latest version of each key.

A stream that upserts into Parquet needs somewhere to put changed rows without
rewriting the table.  Each micro-batch appends only the rows it changed,
under its own batch_id partition (and a locality bucket when the table is
keyed by locality).  Replaying a batch after a failure rewrites exactly that
batch's partition, so a batch is applied once however often it runs.  The
served table is the latest version of every key: an aggregate with partial
combining, pruned to the touched buckets when a batch needs only some keys.
Every so many batches the latest versions are compacted into a snapshot, and
reads start from the newest snapshot plus the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schema as S
from cumulus.plans.storage import fs_path, is_complete, list_complete

BUCKET = "bucket"
BATCH = "batch_id"


def locality_bucket(buckets: int):
    """Stable bucket of a locality, used to prune reads to the touched localities."""
    return F.pmod(F.xxhash64(F.col(S.KEY)), F.lit(buckets)).cast("int")


class Changelog:
    """An append-only versioned table under `path`, keyed by `keys`."""

    def __init__(self, path: str, keys: list[str], schema: T.StructType, bucketed: bool):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.bucketed = bucketed

    def _full_schema(self) -> T.StructType:
        extra = [T.StructField(BUCKET, T.IntegerType())] if self.bucketed else []
        return T.StructType(self.schema.fields + extra + [T.StructField(BATCH, T.LongType())])

    def exists(self, spark: SparkSession) -> bool:
        p, fs = fs_path(spark, self.path)
        return bool(fs.exists(p))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write this batch's changed rows; a replayed batch replaces its own partition."""
        cols = [c.name for c in self.schema.fields] + ([BUCKET] if self.bucketed else [])
        parts = ([BUCKET] if self.bucketed else []) + [BATCH]
        (rows.select(*cols).withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path))

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}_snapshots"

    def _snapshot_before(self, spark: SparkSession, before_batch: int | None) -> int | None:
        """Newest complete snapshot usable for reads before `before_batch`."""
        found = []
        for folder in list_complete(spark, self.snapshots_path):
            upto = int(folder.rstrip("/").rsplit("upto=", 1)[-1])
            if before_batch is None or upto < before_batch:
                found.append(upto)
        return max(found) if found else None

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self._full_schema()).parquet(path)

    def versions(self, spark: SparkSession, buckets: list[int] | None = None,
                 before_batch: int | None = None) -> DataFrame:
        """Stored versions, pruned to `buckets` and to batches before `before_batch`.

        Reads the newest compacted snapshot and only the batches after it.
        """
        if not self.exists(spark):
            return spark.createDataFrame([], self._full_schema())
        df = self._read(spark, self.path)
        upto = self._snapshot_before(spark, before_batch)
        if upto is not None:
            df = (self._read(spark, f"{self.snapshots_path}/upto={upto}")
                  .unionByName(df.where(F.col(BATCH) > upto)))
        if buckets is not None and self.bucketed:
            df = df.where(F.col(BUCKET).isin(buckets))
        if before_batch is not None:
            df = df.where(F.col(BATCH) < before_batch)
        return df

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the latest version of every key up to batch `upto` as a snapshot.

        Later reads start from the snapshot instead of every older batch.  A
        compaction that stopped halfway is redone; a finished one is kept.
        """
        target = f"{self.snapshots_path}/upto={upto}"
        if is_complete(spark, target):
            return
        newest = self.versions(spark, before_batch=upto + 1)
        order = F.struct(F.col(BATCH), *[F.col(c) for c in newest.columns if c not in self.keys + [BATCH]])
        rows = newest.groupBy(*self.keys).agg(F.max(order).alias("_v")).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in newest.columns if c not in self.keys])
        writer = rows.select(*newest.columns).write.mode("overwrite")
        if self.bucketed:
            writer = writer.partitionBy(BUCKET)
        writer.parquet(target)

    def latest(self, spark: SparkSession, buckets: list[int] | None = None,
               before_batch: int | None = None) -> DataFrame:
        """The newest version of every key, without the bookkeeping columns.

        With `before_batch`, the table as it stood before that batch: a replayed
        batch then sees the same starting point as its first attempt.
        """
        df = self.versions(spark, buckets, before_batch)
        values = [c.name for c in self.schema.fields if c.name not in self.keys]
        extra = [BUCKET] if self.bucketed else []
        newest = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values + extra])).alias("_v")
        g = df.groupBy(*self.keys).agg(newest)
        return g.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values + extra])
