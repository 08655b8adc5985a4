"""Mixing sources to target weights by fair scheduling: earliest deadline first.

Each source's documents form units of half a block, and the output has one place for every unit.  In an ideal mix all
sources flow at once at rates of their weights, and when one runs out the others speed up.  A unit is released when the ideal
mix begins it, and due when the ideal mix has finished it.  Of the released units the one due first takes the next place.

Long outputs are scheduled in ranges, each in a task of its own.  How many units of a source lie before a
range's border is its ideal number there, rounded down or up; up for those whose next unit is due first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_NEAR = 1e-6  # ideal times this close to a whole number are that number


@dataclass(frozen=True)
class Flow:
    """The ideal mix of sources with `units` units each and target `weights`."""

    units: np.ndarray
    weights: np.ndarray
    level: np.ndarray  # units per weight when a source runs out, rising from 0
    place: np.ndarray  # units of all sources at that level

    @classmethod
    def of(cls, units, weights) -> Flow:
        units, weights = np.asarray(units, np.int64), np.asarray(weights, float)
        ends = units / weights
        order = np.argsort(ends, kind="stable")
        level = np.concatenate([[0.0], ends[order]])
        left = np.concatenate([np.cumsum(weights[order][::-1])[::-1], [0.0]])[:-1]
        place = np.concatenate([[0.0], np.cumsum(np.diff(level) * left)])
        return cls(units, weights, level, place)

    def at(self, place: int) -> np.ndarray:
        """Units of each source in the first `place` units of the ideal mix."""
        return np.minimum(self.units, self.weights * np.interp(place, self.place, self.level))

    def time(self, source: np.ndarray, number: np.ndarray) -> np.ndarray:
        """When the ideal mix has `number` units of `source`."""
        return np.interp(number / self.weights[source], self.level, self.place)

    def borders(self, length: int) -> list[tuple[int, np.ndarray]]:
        """(place, units of each source before it) for every range of `length` places, and at the end."""
        total, before = int(self.units.sum()), np.zeros(len(self.units), np.int64)
        found = [(0, before)]
        for place in range(length, total, length):
            whole = np.floor(self.at(place) + _NEAR).astype(np.int64)
            due = self.time(np.arange(len(whole)), whole + 1.0)
            due[before > whole] = -1  # a unit placed already stays
            due[whole >= self.units] = np.inf
            more = place - int(whole.sum())
            before = whole.copy()
            before[np.lexsort((np.arange(len(whole)), due))[:more]] += 1
            found.append((place, before))
        return [*found, (total, self.units)]

    def order(self, start: int, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Source and number of the unit at each place from `start` on, for units `first` to `last` of each source."""
        count = last - first
        source = np.repeat(np.arange(len(count)), count)
        number = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + first[source]
        release = np.floor(self.time(source, number) + _NEAR).astype(np.int64)
        due = np.minimum(np.ceil(self.time(source, number + 1) - _NEAR).astype(np.int64), start + len(source))
        by_release = np.lexsort((due, release))
        waiting = list(zip(release[by_release].tolist(), due[by_release].tolist(), by_release.tolist()))
        ready, taken, k = [], [], 0
        for place in range(start, start + len(source)):
            while k < len(waiting) and (waiting[k][0] <= place or not ready):
                heapq.heappush(ready, waiting[k][1:])
                k += 1
            taken.append(heapq.heappop(ready)[1])
        return source[taken], number[taken]


def _weights(sizes: dict[str | None, int], weights: dict[str | None, float] | None, temperature: float) -> list[float]:
    if weights is None:
        return [n ** temperature for n in sizes.values()]
    if any(weights[s] <= 0 for s in sizes if s in weights):
        raise ValueError("weights must be positive; leave out rows that are not wanted before mixing")
    known = [weights[s] for s in sizes if s in weights] or [1.0]
    others = sum(n for s, n in sizes.items() if s not in weights)
    return [weights[s] if s in weights else sum(known) / len(known) * n / others for s, n in sizes.items()]


def _schedule(spark: SparkSession, flow: Flow, starts: dict[int, np.ndarray], unit: int, length: int) -> DataFrame:
    """For each part of a source: the number of its first document, and the places of the units that it has documents of."""
    borders = flow.borders(length)
    ranges = spark.createDataFrame([(a[0], a[1].tolist(), b[1].tolist()) for a, b in zip(borders, borders[1:])],
                                   "start long, first array<long>, last array<long>").repartition(min(len(borders), 1000), "start")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, first, last in zip(frame["start"], frame["first"], frame["last"]):
                source, number = flow.order(start, np.asarray(first), np.asarray(last))
                at = start + np.arange(len(source))
                for s in np.unique(source):
                    mine = source == s
                    begin = starts[s]  # of each part, and the source's end
                    low = np.searchsorted(begin, number[mine] * unit, side="right") - 1
                    high = np.searchsorted(begin, np.minimum(number[mine] * unit + unit, begin[-1]) - 1, side="right") - 1
                    times = high - low + 1
                    part = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    yield pd.DataFrame({"_source": s, "_part": part, "_start": begin[part],
                                        "unit": np.repeat(number[mine], times), "place": np.repeat(at[mine], times)})

    placed = ranges.mapInPandas(place, "_source int, _part int, _start long, unit long, place long")
    return placed.groupBy("_source", "_part").agg(
        F.min("_start").alias("_start"), F.sort_array(F.collect_list(F.struct("unit", "place"))).alias("_units"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, source_col: str = "source",
        by: tuple[str, ...] = ("doc_id", "text"), block: int = 16, temperature: float = 0.5, range_units: int = 4096) -> DataFrame:
    """Every document with its place in the mix: adds `mix_slot` (a block of the output) and `mix_place` (within the block).

    `weights` maps sources to target weights, of any scale.  Without it a source weighs its number of documents to the
    power `temperature`, which lifts small sources.  Sources that `weights` does not name share one more part of the mix, of
    mean weight, by their sizes.  A null source is a source like any other.  Within a range each source stays less than a
    unit from the ideal mix; near borders between ranges it can be somewhat more, which tests hold below two.  Columns named `mix_slot` or `mix_place` give way to the new ones.  Nothing is dropped or
    repeated.  The order inside a source is that of a hash of `by`.  The last unit of a source may leave a gap in `mix_place`.

    The driver sees one row per source and one per some thousand documents.  Documents move once, to be numbered.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.drop("mix_slot", "mix_place")
    sizes = {r["source"]: r["n"] for r in docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.count(F.lit(1)).alias("n")).orderBy("source").collect()}
    if not sizes:
        return docs.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_place": F.lit(0)})
    unit = max(1, block // 2)
    flow = Flow.of([-(-n // unit) for n in sizes.values()], _weights(sizes, weights, temperature))
    groups = spark.createDataFrame([(s, i, max(min(256, n // 2000), n // 50000) + 1) for i, (s, n) in enumerate(sizes.items())],
                                   "_name string, _source int, _parts int")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(source_col).cast("string").alias("_from"),
                       F.xxhash64(*by).alias("_hash"), F.xxhash64(F.lit("b"), *by).alias("_second"))
    parted = rows.join(F.broadcast(groups), F.col("_from").eqNullSafe(F.col("_name"))).select(
        "row", "_source", F.pmod("_hash", "_parts").cast("int").alias("_part"), "_hash", "_second")
    counts = parted.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("n")).toPandas()
    starts = {}
    for source, found in counts.groupby("_source"):
        of_part = np.zeros(found["_part"].max() + 2, np.int64)
        of_part[found["_part"].to_numpy() + 1] = found["n"]
        starts[source] = np.cumsum(of_part)
    places = _schedule(spark, flow, starts, unit, max(range_units, 16 * len(sizes), int(flow.units.sum()) * len(sizes) // 5_000_000))
    within = Window.partitionBy("_source", "_part").orderBy("_hash", "_second")
    numbered = parted.withColumn("_row", F.row_number().over(within)).join(places, ["_source", "_part"]).withColumn(
        "_n", F.col("_start") + F.col("_row") - 1)
    number = F.floor(F.col("_n") / unit) - F.col("_units")[0]["unit"]
    placed = numbered.select("row", "_n", F.get("_units", number.cast("int"))["place"].alias("_place"))
    units = block // unit
    return placed.select("row.*", F.floor(F.col("_place") / units).alias("mix_slot"),
                         (F.col("_place") % units * unit + F.col("_n") % unit).cast("int").alias("mix_place"))
