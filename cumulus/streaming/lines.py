"""Ingest uploaded CSV files as they land.

The file source lists new files under the landing folder; each file arrives
whole (binaryFile), is split into numbered lines and parsed with the same
expressions as the batch ingestion.  Each micro-batch appends accepted rows
to the typed table and rejected lines (raw text and reason) to the
quarantine table under its own batch_id partition, and records the file
names it ingested; a file whose name was already ingested is skipped, so a
redelivered file is never ingested twice and a restart resumes from the
stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cumulus.plans.storage import fs_path, qualified
from cumulus.sources import lines as line_parser
from cumulus.streaming.changelog import BATCH


BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def read_line_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed CSV files as (file_name, line_no, line); file_name is relative to `landing`."""
    prefix = qualified(spark, landing)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(landing)
    name = F.col("path").substr(F.lit(len(prefix) + 1), F.length("path"))
    # One final newline ends the last line; it does not start another one.
    text = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), r"\n\z", "")
    return files.select(name.alias("file_name"), F.posexplode(F.split(text, "\n", -1)).alias("_pos", "line")) \
        .select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def _ingest_batch(root: str, lines: DataFrame, batch_id: int) -> None:
    spark = lines.sparkSession
    seen_path = f"{root}/ingested_files"
    seen_schema = T.StructType([T.StructField("file_name", T.StringType()),
                                T.StructField(BATCH, T.LongType())])
    p, fs = fs_path(spark, seen_path)
    if fs.exists(p):
        seen = spark.read.schema(seen_schema).parquet(seen_path).where(F.col(BATCH) < batch_id)
    else:
        seen = spark.createDataFrame([], seen_schema)
    fresh = lines.join(seen.select("file_name"), "file_name", "left_anti")
    checked = line_parser.check_lines(fresh)
    stage = f"{root}/_staging/{BATCH}={batch_id}"
    checked.write.mode("overwrite").parquet(stage)
    checked = spark.read.schema(checked.schema).parquet(stage)

    def put(df: DataFrame, name: str) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{root}/{name}"))

    put(line_parser.accepted_lines(checked.select(*line_parser.PARSED_COLUMNS)), "accepted")
    put(line_parser.quarantine(checked), "quarantine")
    put(fresh.select("file_name").distinct(), "ingested_files")


def start_line_stream(lines: DataFrame, root: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a stream of (file_name, line_no, line) rows."""
    w = (lines.writeStream.option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda df, bid: _ingest_batch(root, df, bid)))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected lines together, typed as the batch ingestion returns them."""
    acc = spark.read.parquet(f"{root}/accepted").drop(BATCH)
    rej = spark.read.parquet(f"{root}/quarantine").drop(BATCH).select("file_name", "line_no")
    typed = [c for c in acc.columns if c not in ("file_name", "line_no")]
    nulls = [F.lit(None).cast(acc.schema[c].dataType).alias(c) for c in typed]
    return (acc.withColumn("accepted", F.lit(True))
            .unionByName(rej.select("file_name", "line_no", *nulls, F.lit(False).alias("accepted"))))
