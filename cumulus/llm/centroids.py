"""Clusters of vectors around centroids, in whole numbers, so that every run and every split of the data agree.

A vector finds its centroid in a tournament.  Between centroids a < b runs a plane of equal distance: x is at least as
close to a as to b exactly when x . 2(b - a) <= |b|^2 - |a|^2.  These normals and thresholds are computed
once for all pairs; k - 1 sign tests then leave one centroid, and a test that comes out at zero keeps the smaller number.
Only the winner's distance is computed.

Numbers are held as doubles while every sum stays below 2^53 and is therefore exact, and as Python's integers beyond that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT, _LONG = 2**53, 2**63


@dataclass
class Centroids:
    """Centroids as lists of integers, and the summed squared distance of each one's vectors."""

    at: list[list[int]]
    inertia: list[int]


def usable(vector: str, dims: int) -> Column:
    """Whether a vector has `dims` components, none of them null, infinite or not a number."""
    finite = lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    return F.coalesce((F.size(vector) == dims) & F.forall(vector, finite), F.lit(False))


def whole(x: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x), exactly, for a power of two as scale."""
    if np.abs(x).max(initial=0) * scale < _EXACT:
        return np.floor(x * scale)
    return np.frompyfunc(lambda v: math.floor(Fraction(v) * scale), 1, 1)(x)


class Tournament:
    """Normals and thresholds between all pairs of centroids."""

    def __init__(self, centroids: list[list[int]]):
        at = np.array(centroids, object)
        self.most = int(np.abs(at).max(initial=0))
        self.exact = at, 2 * (at[None] - at[:, None]), (at**2).sum(1)[None] - (at**2).sum(1)[:, None]
        self.fast = tuple(a.astype(float) for a in self.exact) if self.most < _EXACT else None

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid, and its squared distance from it."""
        small = x.dtype != object and 8 * x.shape[1] * max(self.most, int(np.abs(x).max(initial=0))) ** 2 < _EXACT
        at, normals, thresholds = self.fast if small else self.exact
        if not small and x.dtype != object:
            x = np.frompyfunc(int, 1, 1)(x)
        best = np.zeros(len(x), np.int64)
        for rival in range(1, len(at)):
            lost = (x * normals[best, rival]).sum(1) > thresholds[best, rival]
            best[lost] = rival
        return best, ((x - at[best]) ** 2).sum(1)


def _matrices(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, (1 << 19) // dims)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            yield part, whole(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale)


def _summed(rows: Iterator[tuple[int, list[int]]]) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for cluster, sums in rows:
        found[cluster] = [a + b for a, b in zip(found[cluster], sums)] if cluster in found else sums
    return found


def _rows(found: dict[int, list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"cluster": pa.array(list(found), pa.int32()),
                                       "sums": pa.array([" ".join(map(str, s)) for s in found.values()], pa.string())})


def _parsed(clusters: list[int], sums: list[str]) -> Iterator[tuple[int, list[int]]]:
    return ((c, [int(v) for v in s.split()]) for c, s in zip(clusters, sums))


def _totals(vectors: DataFrame, centroids: list[list[int]], scale: int, combiners: int = 8) -> dict[int, list[int]]:
    """For each centroid that has vectors: their sums by component, squared distances and number.

    A task sends one row per centroid, a fixed number of tasks adds those up, and their few rows are added here.
    """
    dims, tournament = len(centroids[0]), Tournament(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[int]] = {}
        for _, x in _matrices(batches, dims, scale):
            best, distance = tournament.nearest(x)
            groups = ((int(c), best == c) for c in np.unique(best))
            new = ((c, [*map(int, x[own].sum(0)), sum(map(int, distance[own])), int(own.sum())]) for c, own in groups)
            found = _summed(iter([*found.items(), *new]))
        yield _rows(found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _rows(_summed(row for b in batches for row in _parsed(b.column(0).to_pylist(), b.column(1).to_pylist())))

    schema = "cluster int, sums string"
    rows = vectors.mapInArrow(measure, schema).repartition(combiners).mapInArrow(add, schema).collect()
    return _summed(_parsed([r["cluster"] for r in rows], [r["sums"] for r in rows]))


def _table(df: DataFrame, id_col: str, vector_col: str, dims: int) -> DataFrame:
    return df.where(usable(vector_col, dims)).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def fit(df: DataFrame, start: Column, k: int, dims: int, rounds: int, id_col: str = "vec_id", vector_col: str = "embedding",
        scale: int = 1024) -> Centroids:
    """Move the `k` vectors that come first by `start` to the middle of their vectors, `rounds` times.

    Components count as floor(scale * x), and a middle is the floor of the mean.  Vectors that are null, of another length
    or not finite take no part; rows that repeat count each time; equal `start` values are told apart by the vector, and null
    ones come last.  A centroid without vectors stays.  With fewer than `k` vectors there are fewer centroids.
    """
    vectors = _table(df, id_col, vector_col, dims)
    first = vectors.select("vector", start.alias("start")).orderBy(F.col("start").asc_nulls_last(), "vector").limit(k).collect()
    at = [[int(v) for v in whole(np.array(r["vector"]), scale)] for r in first]
    for _ in range(rounds if at else 0):
        for c, sums in _totals(vectors, at, scale).items():
            at[c] = [total // sums[-1] for total in sums[:dims]]
    last = _totals(vectors, at, scale) if at else {}
    return Centroids(at, [last[c][dims] if c in last else 0 for c in range(len(at))])


def assign(df: DataFrame, centroids: list[list[int]], dims: int, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024) -> DataFrame:
    """(id, cluster, distance) of every usable vector; a squared distance that no long can hold is null."""
    tournament = Tournament(centroids or [[0] * dims])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, dims, scale):
            best, distance = tournament.nearest(x)
            kept = pa.array([int(d) if d < _LONG else None for d in distance], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(best, pa.int32()), kept], ["id", "cluster", "distance"])

    fields = [("id", df.schema[id_col].dataType), ("cluster", T.IntegerType()), ("distance", T.LongType())]
    return _table(df, id_col, vector_col, dims).mapInArrow(place, T.StructType([T.StructField(*f) for f in fields]))
