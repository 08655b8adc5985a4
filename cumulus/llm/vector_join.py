"""Near-duplicate embeddings by an exact metric range join.

On unit vectors, cosine >= c means Euclidean distance <= r = sqrt(2 - 2c).
Pivot vectors split the vectors of a label into cells, each vector going to its nearest pivot.
If x lives in pivot p's cell and y in q's, the plane halfway between p and q lies between them,
so a vector farther than r from that plane has no link in the other cell.  Cells are blocks of rows (large
ones several), and every pair of blocks is compared once, with only those vectors that may have a
link there.  A vector is thus copied at most once for each block of its label, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import smallest_reachable
from cumulus.llm.scratch import Scratch


def _usable(vector: str):
    """Vectors with a direction: not null or empty, no null or non-finite component, not all zero."""
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.93, cell_rows: int = 32768, max_pivots: int = 1024) -> DataFrame:
    """(node, n_links, component) for every row of `vectors`.

    Two rows link when their labels are equal and not null, their vectors have the same length and
    the cosine is at least `cosine` in double precision.  `n_links` counts the other rows a row links
    with, and `component` is the smallest id reachable over links, the row itself included.
    Unusable vectors (null, empty, all zero, or with null or non-finite components) and rows with a null
    label have no links and are their own component.  Equal vectors are compared once and counted in full.
    Ids are expected to be unique and not null.

    `max_pivots` bounds the pivots over all labels, the only vectors sent to every task; with more
    data, cells are split into more blocks of about `cell_rows` rows.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    # Single precision moves half the bytes; tasks compare in double precision all the same.
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("node"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast(kind).alias("vector"))
    good = rows.where(F.col("label").isNotNull() & _usable("vector")).withColumn("digest", F.sha2(F.col("vector").cast("string"), 256))
    groups = scratch.store(good.groupBy("label", "digest").agg(
        F.min("node").alias("first"), F.count("node").alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("space", F.struct("label", F.size("vector").alias("size"))))
    pivots = _pivots(groups, cell_rows, max_pivots)
    pairs = _block_pairs(groups, pivots, np.sqrt(2 - 2 * cosine), cell_rows, kind)
    found = scratch.store(pairs.groupBy("space", "left", "right").applyInPandas(
        _comparer(cosine), "first long, links long, low long"))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    stars = smallest_reachable(found.select(F.col("first").alias("a"), F.col("low").alias("b")), scratch)
    classes = (groups.join(counts, "first", "left").join(stars.withColumnRenamed("node", "first"), "first", "left")
               .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "first").alias("component")))
    linked = good.join(classes, ["label", "digest"]).select("node", "links", "component")
    return rows.select("node").join(linked, "node", "left").select(
        "node", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "node").alias("component"))


def _pivots(groups: DataFrame, cell_rows: int, max_pivots: int) -> dict:
    """Pivot vectors per label and vector length: about one per `cell_rows` rows, `max_pivots` in all.

    Any choice gives the same links; only the work depends on it.  Vectors with small
    hashes serve, at a rate that keeps their number near `max_pivots` however many rows there are.
    """
    sizes = {r["space"]: r["n"] for r in groups.groupBy("space").agg(F.count("first").alias("n"))
             .where(F.col("n") > cell_rows).orderBy(F.desc("n")).limit(max_pivots).collect()}
    every = max(cell_rows, sum(sizes.values()) // max_pivots)
    drawn = groups.where(F.pmod(F.xxhash64("first", F.lit("pivot")), F.lit(every)) < 4).select(
        "space", "vector").orderBy(F.xxhash64("vector")).limit(4 * max_pivots).collect()
    pivots: dict = {}
    for row in drawn:
        some = pivots.setdefault((row["space"]["label"], row["space"]["size"]), [])
        if len(some) * every < sizes.get(row["space"], 0):
            some.append(row["vector"])
    return {space: np.array(some) for space, some in pivots.items() if len(some) > 1}


def _block_pairs(groups: DataFrame, pivots: dict, radius: float, cell_rows: int, kind: str) -> DataFrame:
    """(space, left, right, block, first, copies, vector): each vector once for every pair of blocks in which it may have links."""
    units, reach = {}, {}
    for space, x in pivots.items():
        x = x / np.abs(x).max(axis=1, keepdims=True)
        units[space] = x = x / np.linalg.norm(x, axis=1, keepdims=True)
        reach[space] = radius * np.sqrt(np.maximum(0, 2 - 2 * (x @ x.T))) + 1e-6

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for space, part in frame.groupby(["label", "size"], sort=False):
                if space in units:
                    yield pd.DataFrame({"space": f"{space[0]}/{space[1]}", "cell": (_unit(part["vector"]) @ units[space].T).argmax(1)})

    rows = groups.select("label", F.size("vector").alias("size"), "first", "copies", "vector")
    parts = {}
    if pivots:
        sizes = rows.mapInPandas(nearest, "space string, cell int").groupBy("space", "cell").count().collect()  # one row per pivot
        parts = {(r["space"], r["cell"]): max(1, round(r["count"] / cell_rows)) for r in sizes}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for space, part in frame.groupby(["label", "size"], sort=False):
                name, first = f"{space[0]}/{space[1]}", part["first"].to_numpy()
                if space not in units:
                    yield pd.DataFrame({"space": name, "left": 0, "right": 0, "block": 0, "first": first,
                                        "copies": part["copies"].to_numpy(), "vector": part["vector"].to_numpy()})
                    continue
                blocks = np.array([parts.get((name, c), 1) for c in range(len(units[space]))])
                near = _unit(part["vector"]) @ units[space].T
                cell = near.argmax(1)
                mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                own = (blocks.cumsum() - blocks)[cell] + (mixed % blocks[cell].astype(np.uint64)).astype(np.int64)
                near = near.max(1)[:, None] - near <= reach[space][cell]
                row, other = np.nonzero(np.repeat(near, blocks, axis=1))
                for s in range(0, len(row), 16384):
                    at, to = row[s:s + 16384], other[s:s + 16384]
                    one = part.iloc[at]
                    yield pd.DataFrame({"space": name, "left": np.minimum(own[at], to), "right": np.maximum(own[at], to), "block": own[at],
                                        "first": first[at], "copies": one["copies"].to_numpy(), "vector": one["vector"].to_numpy()})

    return rows.mapInPandas(place, f"space string, left int, right int, block int, first long, copies long, vector {kind}")


def _comparer(cosine: float):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        """Per vector of two blocks: its links between them (or within one), and the smallest id connected here."""
        frame = frame.sort_values("first", ignore_index=True)
        first, copies, block = (frame[c].to_numpy() for c in ("first", "copies", "block"))
        left, right = np.flatnonzero(block == frame["left"]), np.flatnonzero(block == frame["right"])
        links, low = np.zeros(len(frame)), np.arange(len(frame))
        if len(left) and len(right):
            unit, same = _unit(frame["vector"]), block[left[0]] == block[right[0]]
            # Single precision decides all pairs but those within its rounding error of the limit.
            rough, error = unit.astype(np.float32), 2e-7 * (unit.shape[1] + 8)
            offered, step = rough[right].T, max(1, 2**22 // len(right))
            for s in range(0, len(left), step):
                start = s if same else 0
                close = rough[left[s:s + step]] @ offered[:, start:]
                row, column = np.nonzero(close >= cosine - error)
                a, b, sure = left[s + row], right[start + column], close[row, column] >= cosine + error
                unsure = np.flatnonzero(~sure)
                sure[unsure] = np.einsum("ij,ij->i", unit[a[unsure]], unit[b[unsure]]) >= cosine
                if same:
                    sure &= a < b
                a, b = a[sure], b[sure]
                links += np.bincount(a, copies[b], len(frame)) + np.bincount(b, copies[a], len(frame))
                while (apart := low[a] != low[b]).any():
                    a, b = a[apart], b[apart]
                    tied = np.arange(len(frame))
                    np.minimum.at(tied, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
                    while (tied != tied[tied]).any():
                        tied = tied[tied]
                    low = tied[low]
        used = links > 0
        return pd.DataFrame({"first": first[used], "links": links[used].astype(np.int64), "low": first[low[used]]})

    return compare
