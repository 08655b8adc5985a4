"""The panel of running totals from CSV files whose headers name the columns, in any order."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schema as S
from cumulus.sources.lines import DATE_PATTERN

PANEL_SCHEMA = T.StructType([S.REPORTS_SCHEMA[c] for c in (S.KEY, S.DATE, S.REGION, S.STATE, S.CASES, S.DEATHS)])

# Quotes inside text are doubled; text keeps its spaces and line breaks.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _typed(name: str, kind: T.DataType) -> Column:
    """The column as its type, or null where the text doesn't fit it whole."""
    text = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), value)
    if isinstance(kind, T.DecimalType):
        return F.when(text.try_cast("decimal(38,9)") == value, value)
    return value


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each file; `at` rises with the lines, and `block` is 0 for a file's first block.

    Only places are compared: picking the text itself would sort all lines.
    """
    first = lines.where("block = 0").groupBy("file").agg(F.min("at").alias("at"))
    return lines.join(F.broadcast(first), ["file", "at"]).select("file", F.col("value").alias("header"))


def read_panel_csv(spark: SparkSession, path: str, schema: T.StructType = PANEL_SCHEMA) -> DataFrame:
    """All data rows of the CSV files under `path`; a value that is missing or doesn't fit its type is null.

    Files are grouped by their header line, and every group is read with its own column order.  Raises
    ValueError when a header lacks a column.  Further columns are ignored.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))
    headers = (first_lines(lines)
               .groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect())  # file names only
    rows = spark.createDataFrame([], schema)
    for layout in headers:
        found = spark.read.options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv([unquote(f) for f in layout.files])
        lacking = [c for c in schema.names if c not in found.columns]
        if lacking:
            raise ValueError(f"{layout.files[0]} has no column {', '.join(lacking)}")
        rows = rows.unionByName(found.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema]))
    return rows
