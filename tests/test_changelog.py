"""Changelog: latest version per key, replayed batches, compaction snapshots."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.streaming.changelog import BUCKET, Changelog, locality_bucket

SCHEMA = T.StructType([T.StructField("locality_id", T.LongType()), T.StructField("v", T.LongType())])


def _rows(spark, pairs, buckets=4):
    return spark.createDataFrame(pairs, SCHEMA).withColumn(BUCKET, locality_bucket(buckets))


def _latest(log, spark, **kw):
    return sorted((r["locality_id"], r["v"]) for r in log.latest(spark, **kw).collect())


def test_latest_replay_and_compaction(spark):
    log = Changelog(tempfile.mkdtemp(prefix="cumulus-log-") + "/t", ["locality_id"], SCHEMA, bucketed=True)
    assert log.latest(spark).count() == 0
    log.append(_rows(spark, [(1, 10), (2, 20)]), 0)
    log.append(_rows(spark, [(2, 21), (3, 30)]), 1)
    # A replay of batch 1 with the same rows replaces its own partition only.
    log.append(_rows(spark, [(2, 21), (3, 30)]), 1)
    assert _latest(log, spark) == [(1, 10), (2, 21), (3, 30)]
    assert _latest(log, spark, before_batch=1) == [(1, 10), (2, 20)]
    log.compact(spark, 1)
    log.append(_rows(spark, [(1, 11)]), 2)
    assert _latest(log, spark) == [(1, 11), (2, 21), (3, 30)]
    # Reads before the snapshot's batch still see the older state.
    assert _latest(log, spark, before_batch=1) == [(1, 10), (2, 20)]
    assert _latest(log, spark, before_batch=2) == [(1, 10), (2, 21), (3, 30)]
    # Compacting again is a no-op; bucket pruning keeps only the asked buckets.
    log.compact(spark, 1)
    b1 = spark.range(1).select(F.pmod(F.xxhash64(F.lit(1).cast("long")), F.lit(4)).cast("int")).first()[0]
    assert (1, 11) in _latest(log, spark, buckets=[b1])
