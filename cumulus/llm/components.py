"""Connected components of a link table, as a sequence of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.scratch import Scratch


def smallest_reachable(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For each linked node that is not the smallest of its component: (node, component).

    `links` has integer columns `a` and `b`; order, repeats and self links do
    not matter, and null ends are ignored.  Nodes absent from the result are their own smallest.

    Every round first ties the larger neighbours of each node to the smallest
    one, then ties all smaller neighbours of a node together.  Both steps keep
    connectivity and end in one star per component after about log(size)
    rounds.  Links stay distributed; the only values that reach the caller's
    process are a row count and a checksum per round.
    """
    stars = scratch.store(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("node") != F.col("component")))
        .distinct())
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        large = scratch.store(
            both.join(least, "node").where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct())
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(low, "node").where(F.col("component") != F.col("low")).select(
            F.col("component").alias("node"), F.col("low").alias("component"))
        following = scratch.store(
            small.unionByName(low.select("node", F.col("low").alias("component"))).distinct())
        scratch.drop(stars, large)
        stars, before = following, seen
        seen = _fingerprint(stars)
        if seen == before:
            break
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component")),
                           F.bit_xor(F.xxhash64("component", "node"))).first())
