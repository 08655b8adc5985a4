"""Resharding that moves the fewest bytes.

Old shard sizes and new capacities form a flow problem in which a byte that stays costs nothing and a byte that moves costs one.  Its
cheapest flow keeps in each shard all that fits and sends every surplus byte once, to a shard with room.
Inside a shard large rows stay and small ones go, so that the flow is met nearly to the byte.

Only shards that give rows away are rewritten.  The files of the others stay where they are, and
arriving rows lie beside them.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICES = 256


def cheapest_flow(sizes: dict[int, int], shards: int) -> dict[int, list[tuple[int, int]]]:
    """For each old shard, the new shards that take its bytes and how many, itself first.  New sizes differ by one byte at most."""
    total = sum(sizes.values())
    room = {s: total // shards + (s < total % shards) for s in range(shards)}
    flow: dict[int, list[tuple[int, int]]] = {}
    for s, size in sizes.items():
        stays = min(size, room.get(s, 0))
        flow[s] = [(s, stays)] if stays else []
        if stays:
            room[s] -= stays
    gaps = [[s, n] for s, n in room.items() if n]
    for s, size in sizes.items():
        left = size - sum(n for _, n in flow[s])
        while left:
            taken = min(left, gaps[-1][1])
            flow[s].append((gaps[-1][0], taken))
            left -= taken
            gaps[-1][1] -= taken
            if not gaps[-1][1]:
                gaps.pop()
    return flow


def _cuts(placed: DataFrame, shards: int) -> list[tuple]:
    """(shard, targets, bounds): where each old shard's order is cut, and the new shard of each part.

    A shard's rows are ordered by `scale` (large sizes first), `slice` and `hash`.
    """
    grains = placed.groupBy("shard", "scale", "slice").agg(F.sum("size").alias("n")).orderBy("shard", "scale", "slice").collect()
    by_shard = {s: list(g) for s, g in groupby(grains, lambda r: r["shard"])}
    flow = cheapest_flow({s: sum(r["n"] for r in g) for s, g in by_shard.items()}, shards)
    asked = []
    for s, parts in flow.items():
        at, cut, inside = 0, 0, iter(by_shard[s])
        grain = next(inside)
        for i, (_, n) in enumerate(parts[:-1]):
            cut += n
            while at + grain["n"] < cut:
                at += grain["n"]
                grain = next(inside)
            asked.append((s, grain["scale"], grain["slice"], i, cut - at))
    spark = placed.sparkSession
    wanted = spark.createDataFrame(asked, "shard int, scale long, slice int, i int, goal long")
    within = F.sum("size").over(Window.partitionBy("shard", "scale", "slice").orderBy("hash"))
    found = (placed.join(F.broadcast(wanted.select("shard", "scale", "slice").distinct()), ["shard", "scale", "slice"])
             .select("shard", "scale", "slice", "hash", "size", within.alias("sum"))
             .join(F.broadcast(wanted), ["shard", "scale", "slice"])
             .groupBy("shard", "scale", "slice", "i")
             .agg(F.max(F.when(F.col("sum") - F.col("size") / 2 < F.col("goal"), F.col("hash"))).alias("hash")).collect())
    bounds = {(r["shard"], r["i"]): (r["scale"], r["slice"], r["hash"] if r["hash"] is not None else -2**63) for r in found}
    return [(s, [t for t, _ in parts], [bounds[s, i] for i in range(len(parts) - 1)]) for s, parts in flow.items()]


def reshard(spark: SparkSession, folder: str, out: str, shards: int, size: Column, by: list[str],
            schema: T.StructType | None = None) -> DataFrame:
    """Spread the rows of `folder` over shards 0 to shards - 1 of nearly equal `size`, moving as little as possible.

    `folder` holds Parquet files by `shard=<number>`; rows of shards that give rows away are written to `out` in the same
    layout.  Returns all rows with their new `shard`, read from both folders; nothing in `folder` is changed.
    `by` names columns that tell rows apart; rows equal in all of them move together.  Sizes are positive whole numbers.
    With a `schema`, which a folder without files can't tell, an empty folder gives an empty table.
    """
    old = (spark.read.schema(schema) if schema else spark.read).parquet(folder)
    whole = F.struct(*[c for c in old.columns if c != "shard"])
    placed = old.select(whole.alias("row"), "shard", size.cast("long").alias("size"), F.xxhash64(*by).alias("hash")).withColumns({
        "scale": -F.floor(F.log2(F.greatest("size", F.lit(1)))), "slice": F.pmod("hash", F.lit(SLICES)).cast("int")})
    cuts = _cuts(placed.select("shard", "size", "hash", "scale", "slice"), shards)
    givers = [(s, targets, bounds) for s, targets, bounds in cuts if targets != [s]]
    place = T.StructType([T.StructField("scale", T.LongType()), T.StructField("slice", T.IntegerType()), T.StructField("hash", T.LongType())])
    table = spark.createDataFrame(givers, T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("targets", T.ArrayType(T.IntegerType())),
        T.StructField("bounds", T.ArrayType(place))]))
    gone = [s for s, _, _ in givers]
    here = F.struct("scale", "slice", "hash")
    moved = (placed.where(F.col("shard").isin(gone)).join(F.broadcast(table), "shard")
             .select("row", F.get("targets", F.size(F.filter("bounds", lambda b: b < here))).alias("target")))
    moved.hint("rebalance", "target").select("row.*", F.col("target").alias("shard")).write.partitionBy("shard").parquet(out)
    stayed = old.where(~F.col("shard").isin(gone))
    return stayed.unionByName(spark.read.schema(old.schema).parquet(out)) if gone else old
