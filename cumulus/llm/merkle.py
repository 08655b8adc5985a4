"""A Merkle manifest: one root digest for a whole table, and a path to it for every row.

Rows are leaves, ordered within their group; every `fanout` consecutive nodes become one node, up to the
group's subroot, and the subroots become the root in the same way.  A node is labelled with the interval of
leaf ranks that it covers, so that the labels alone tell how nodes nest:

- a node's parent is the node one level up whose interval contains its own.  Intervals of a level never cross
  a multiple of the level's width, so the containment join is an equality on that bucket;
- a node's siblings are the parts of its parent outside its own interval.

Paths are built from the root down.  Each level takes over what its parents know, so a leaf is joined once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.scratch import Scratch


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or `-` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof(path: Column) -> Column:
    """Digest of all siblings along a path, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def manifest(rows: DataFrame, digest: Column, group: str, order: str, keep: list[str], fanout: int = 3) -> DataFrame:
    """(row, leaf, subroot, root, path) for every row; `row` holds the columns `keep`.

    `digest` is the leaf's digest, as text.  Groups are ordered as text, bytewise, with null as a group of its own
    and first; leaves by `order`, nulls first, then by digest.  Repeated rows are leaves of their own.  `path` lists the
    siblings on each level, joined before and after the node.  An empty table gives an empty result.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    named = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    # A row number makes every sort key unique, so that no value is too frequent for one range.
    leaves = scratch.store(rows.select(named.alias("key"), F.col(order).alias("order"), digest.alias("digest"), F.struct(*keep).alias("row"),
                                       F.monotonically_increasing_id().alias("id")))
    levels = _levels(_ranked(leaves, ["key", "order", "digest", "id"], scratch), fanout, scratch)
    subroots = _tops(levels).select(F.lit("").alias("key"), F.col("key").alias("order"), "digest", F.struct("key").alias("row"))
    upper = _levels(_ranked(subroots, ["key", "order"], scratch), fanout, scratch)
    start = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    root = _tops(upper).select("key", F.col("digest").alias("root"), start.alias("path"))
    above = scratch.store(_with_paths(upper, root, fanout).select("row.key", F.col("digest").alias("subroot"), "root", "path"))
    return _with_paths(levels, above, fanout).select("row", F.col("digest").alias("leaf"), "subroot", "root", "path")


def _ranked(rows: DataFrame, by: list[str], scratch: Scratch) -> DataFrame:
    """Leaves with their interval (`lo`, `hi`) in the order of their key, and `n`, the number of leaves there."""
    ranges = scratch.store(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                           .withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)))
    whole = Window.partitionBy("key")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("key", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
              .select("key", "range", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("size").over(whole).alias("n")))
    placed = ranges.join(starts, ["key", "range"]).withColumn("lo", F.col("at") + F.col("shift"))
    return placed.select("key", "lo", (F.col("lo") + 1).alias("hi"), "n", "digest", "row")


def _levels(leaves: DataFrame, fanout: int, scratch: Scratch, together: int = 4) -> list[DataFrame]:
    """The nodes of every level, leaves first.  A key takes part until one node covers all its leaves.

    Each shuffle brings the nodes below a node `together` levels up into one row, which holds all levels between.
    """
    def joined(run: Column) -> Column:
        parts = F.transform(run, lambda part: F.struct(part["lo"].alias("lo"), part["hi"].alias("hi"), part["digest"].alias("digest")))
        digest = F.sha2(F.concat_ws("", F.transform(run, lambda part: part["digest"])), 256)
        return F.struct(run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"), digest.alias("digest"), parts.alias("parts"))

    levels, width = [leaves], 1
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while width < largest:
        rows = (levels[-1].where(f"n > {width}").groupBy("key", _bucket(width * fanout ** together))
                .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("level0")))
        for i in range(together):
            starts = F.sequence(F.lit(1), F.size(f"level{i}"), F.lit(fanout))
            rows = rows.withColumn(f"level{i + 1}", F.transform(F.transform(starts, lambda at: F.slice(f"level{i}", at, fanout)), joined))
        stored = scratch.store(rows.drop("level0"))
        for i in range(together):
            if width < largest:
                levels.append(stored.where(f"n > {width}").select("key", "n", F.inline(f"level{i + 1}")))
                width *= fanout
    return levels


def _bucket(width: int) -> Column:
    return F.expr(f"lo div {width}L").alias("bucket")


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [nodes.where("hi - lo = n").select("key", "digest") for nodes in levels])


def _with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Leaves with the columns of `above`, whose `path` for each key is continued down to every leaf."""
    siblings = lambda outside: F.concat_ws("", F.transform(F.filter("among", outside), lambda part: part["digest"]))
    step = F.struct(siblings(lambda part: part["hi"] <= F.col("lo")).alias("before"),
                    siblings(lambda part: part["lo"] >= F.col("hi")).alias("after"))
    found = _tops_with(levels[-1], above)
    for level in reversed(range(len(levels) - 1)):
        bucket = _bucket(fanout ** (level + 1))
        known = [c for c in above.columns if c != "key"]
        parents = found.select("key", bucket, F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("parts").alias("among"), *known)
        inside = (levels[level].where("hi - lo < n").withColumn("bucket", bucket)
                  .join(parents, ["key", "bucket"]).where("from <= lo and hi <= to")
                  .withColumn("path", F.concat(F.array(step), "path")))
        here = _tops_with(levels[level], above)
        found = here.unionByName(inside.select(here.columns))
    return found


def _tops_with(nodes: DataFrame, above: DataFrame) -> DataFrame:
    return nodes.where("hi - lo = n").join(above, "key")
