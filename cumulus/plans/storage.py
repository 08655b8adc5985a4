"""Where jobs keep their stored tables, and how they write and find them.

Stored tables live under a shared folder that every executor can reach: the
caller names it, or the session's spark.checkpoint.dir is used.  A job run
writes into a run folder it creates itself; a stage that finished (its
_SUCCESS marker exists) is not written again when the run is resumed, and a
stage that did not finish is rewritten in place.  Nothing outside the run
folder is ever replaced or removed.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_root(spark: SparkSession, base: str | None = None) -> str:
    """The shared folder for stored tables.

    `base` if given, else the session's spark.checkpoint.dir.  Only a local
    session (master local[...]) without that setting falls back to a private
    temporary folder; on a cluster the setting is required, because a
    machine-local folder is not visible to the other executors.
    """
    root = base or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "no shared folder for stored tables: pass one, or set spark.checkpoint.dir")
        if "dir" not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK["dir"] = tempfile.mkdtemp(prefix="cumulus-local-")
        root = _LOCAL_FALLBACK["dir"]
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, base: str | None = None, label: str = "run") -> str:
    """A fresh folder name for one job run under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark, base)}/cumulus/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def fs_path(spark: SparkSession, path: str):
    """Hadoop path and file system for `path` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at `path` (Spark's _SUCCESS marker)."""
    p, fs = fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", resume: bool = True,
                partitionBy: str | None = None, **options) -> None:
    """Write one stage output; skip it if a resumed run already completed it."""
    spark = df.sparkSession
    if resume and is_complete(spark, path):
        return
    writer = df.write.mode("overwrite").format(fmt)
    if partitionBy:
        writer = writer.partitionBy(partitionBy)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def read_stage(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", **options) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def list_complete(spark: SparkSession, folder: str) -> list[str]:
    """Complete tables directly under `folder`, oldest name first."""
    p, fs = fs_path(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory():
            child = str(st.getPath().toString())
            if is_complete(spark, child):
                out.append(child)
    return sorted(out)


# Raised whenever validating, merging or cleaning gives other results than before, or stores them otherwise.
RULES_VERSION = 3


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times, at any depth, and of the rules' version.

    Spark lists the files without opening them; a changed or replaced input, or a
    change of the cleaning rules, gives a new value, so tables stored before are not read for it.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    n, total, mixed = files.agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)")), F.bit_xor("h")).first()
    return hashlib.sha1(f"{RULES_VERSION}:{n}:{total}:{mixed}".encode()).hexdigest()[:16]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder of tables complete, after everything in it was written."""
    p, fs = fs_path(spark, folder.rstrip("/") + "/_SUCCESS")
    fs.create(p, False).close()


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a folder path, ending in a slash."""
    p, fs = fs_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/") + "/"
