"""Exact top-k search by inner product, through distributed score histograms.

Queries are taken in blocks of bounded size, and every block is scored against all candidates where they lie.
Instead of sorting scores, each round counts them in bins.  The counts of all tasks add up to one
histogram per query, which shows the bin that holds its k-th best score; the next round
splits that bin, until bins are single scores.  A last pass keeps the scores that reach the
k-th, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.scratch import Scratch

BINS = 4096


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """(id, vector) with every component x turned into floor(scale * x), computed in double precision.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): each query's k best candidates other than itself, ties to the smaller id.

    Both tables come from `whole_vectors`; vectors of different lengths are not compared.  A query with fewer
    than k candidates gets all of them.  Ids should be unique.  Candidates never move: a block of queries, `query_block`
    vectors of one length, is sent to them, and what comes back per task is at most k bins or scores for each query.
    """
    spark = candidates.sparkSession
    scratch = Scratch(spark, "top-k")
    found = None
    sized = scratch.store(candidates.select("id", "vector", F.size("vector").alias("dim")))
    reach = {r["dim"]: r["most"] for r in sized.groupBy("dim").agg(F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).collect()}
    asks = queries.select("id", "vector", F.size("vector").alias("dim"))
    numbers = asks.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / query_block).cast("int").alias("blocks"))
    asks = scratch.store(asks.join(F.broadcast(numbers), "dim").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    for dim, blocks in sorted((r["dim"], r["blocks"]) for r in numbers.collect()):
        for block in range(blocks) if dim in reach else []:
            some = asks.where((F.col("dim") == dim) & (F.col("block") == block)).select("id", "vector").toPandas()
            if len(some):
                best = scratch.store(_search(some, sized.where(F.col("dim") == dim), k, reach[dim]))
                found = best if found is None else found.unionByName(best)
    return found if found is not None else spark.createDataFrame([], "query_id long, rank int, id long, score long")


def _search(asks: pd.DataFrame, offers: DataFrame, k: int, reach: int) -> DataFrame:
    """The result for one block of queries; `reach` is the largest component of the candidates."""
    spark = offers.sparkSession
    ids, x = asks["id"].to_numpy(), np.stack(asks["vector"].to_numpy()).astype(np.int64)
    bound = int(np.abs(x).max()) * int(reach) * x.shape[1]
    if bound >= 2**62:
        raise OverflowError("inner products do not fit 64-bit integers; scale the vectors down")
    kind = np.float64 if bound < 2**53 else np.int64  # floats are exact here, and faster
    shared = spark.sparkContext.broadcast((ids, x.astype(kind)))
    width = 1
    while width * BINS < 2 * bound + 2:
        width *= BINS
    low, above = np.full(len(ids), -(width * BINS // 2)), np.zeros(len(ids), np.int64)
    while width:
        counts = (offers.mapInPandas(_counter(shared, low, above, width, k), "query int, bin long, n long")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        edge = (counts.withColumn("sum", F.sum("n").over(down)).join(
            F.broadcast(spark.createDataFrame(pd.DataFrame({"query": np.arange(len(ids), dtype=np.int32), "above": above}))), "query")
            .where(F.col("above") + F.col("sum") - F.col("n") < k)
            .groupBy("query").agg(F.min_by(F.struct("bin", (F.col("above") + F.col("sum") - F.col("n")).alias("above")), "bin").alias("e"))
            .select("query", "e.*").toPandas())
        at = edge["query"].to_numpy()
        low, above = low.copy(), above.copy()
        low[at], above[at] = low[at] + edge["bin"].to_numpy() * width, edge["above"].to_numpy()
        width //= BINS
    kept = offers.mapInPandas(_keeper(shared, low, k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _scores(frames: Iterator[pd.DataFrame], ids: np.ndarray, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first query, candidate ids, scores) for every block of scores, with a query's own row far below all others."""
    for frame in frames:
        for s in range(0, len(frame), 4096):
            part = frame.iloc[s:s + 4096]
            others, y = part["id"].to_numpy(), np.stack(part["vector"].to_numpy()).astype(x.dtype)
            for q in range(0, len(ids), 256):
                scores = (x[q:q + 256] @ y.T).astype(np.int64)
                scores[ids[q:q + 256, None] == others] = -2**63
                yield q, others, scores


def _counter(shared, low: np.ndarray, above: np.ndarray, width: int, k: int):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of each query's current bin, split into BINS bins: the counts from the top down to where k is reached here."""
        ids, x = shared.value
        total = np.zeros((len(ids), BINS), np.int32)
        for q, _, scores in _scores(frames, ids, x):
            bins = (scores - low[q:q + 256, None]) // width
            row, column = np.nonzero((scores > -2**63) & (bins >= 0) & (bins < BINS))
            np.add.at(total, (row + q, bins[row, column]), 1)
        after = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, place = np.nonzero((total > 0) & (after + above[:, None] < k))
        yield pd.DataFrame({"query": query, "bin": place, "n": total[query, place]})

    return count


def _keeper(shared, low: np.ndarray, k: int):
    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scores that reach the query's k-th, at most k per query and block of candidates."""
        ids, x = shared.value
        for q, others, scores in _scores(frames, ids, x):
            row, column = np.nonzero((scores >= low[q:q + 256, None]) & (scores > -2**63))
            found = pd.DataFrame({"query_id": ids[q + row], "id": others[column], "score": scores[row, column]})
            yield found.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)

    return keep
