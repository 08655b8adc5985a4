"""Harmonic packing of tokenised documents into sequences of fixed capacity.

Class k holds pieces that fit k times into a sequence, so each of its sequences takes
exactly k pieces, whatever else is packed elsewhere.  A document is cut so that
every piece nearly fills its place: first into whole sequences, then the rest into the largest
place below it, until what is left is within `slack` of a place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.numbering import number_within
from cumulus.llm.scratch import Scratch
from cumulus.llm.tokens import encode
from cumulus.llm.words import slices


@lru_cache(maxsize=1 << 16)
def cut(length: int, capacity: int, slack: float = 1 / 64) -> tuple[int, ...]:
    """Lengths of the pieces of a document of `length` tokens; they sum to `length`."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        times = capacity // rest
        place = capacity // times
        piece = rest if place - rest <= place * slack else capacity // (times + 1)
        pieces.append(piece)
        rest -= piece
    return tuple(pieces)


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """(doc, start, length, doc_tokens, ids): every document's token ids, cut into pieces for packing.

    `ids` holds little-endian unsigned 32-bit ids.  Each document is closed by `end_id`, so that
    null and empty texts have one token.  `vocabulary` is the path of a rank file that every executor can open.
    """
    kind = docs.schema[id_col].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                ids, starts = encode(part.column(1), vocabulary, end_id)
                totals = np.diff(starts)
                cuts = [cut(n, capacity) for n in totals.tolist()]
                row = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
                lengths = np.fromiter((n for c in cuts for n in c), np.int64, len(row))
                ends = np.cumsum(lengths)
                bounds = np.append(0, ends * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(ends - lengths - starts[row]), pa.array(lengths),
                     pa.array(totals[row]), pa.Array.from_buffers(
                         pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])],
                    ["doc", "start", "length", "doc_tokens", "ids"])

    fields = [("doc", kind), ("start", T.LongType()), ("length", T.LongType()), ("doc_tokens", T.LongType()),
              ("ids", T.BinaryType())]
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        read, T.StructType([T.StructField(*f) for f in fields]))


def pack(pieces: DataFrame, by: list[str], capacity: int = 2048) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there; other columns stay.

    `pieces` has a column `length` from 1 to `capacity`.  Pieces of a class are numbered without
    gaps and every k of them form a sequence.  At most k - 1 pieces of a class are left over; those
    of all classes, a number bounded by the capacity alone, are packed together, longest first.
    `by` names columns that tell pieces apart, so that a rerun packs alike.  The order of a class is that of a hash.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    classed = scratch.store(pieces.withColumn("_times", F.floor(F.lit(capacity) / F.col("length"))))
    before = Window.orderBy("_times").rowsBetween(Window.unboundedPreceding, -1)
    classes = (classed.groupBy("_times").agg(F.floor(F.count(F.lit(1)) / F.col("_times")).alias("_full"))
               .withColumn("_first", F.coalesce(F.sum("_full").over(before), F.lit(0))))
    numbered = number_within(classed, "_times", F.struct(*by), "_number").join(F.broadcast(classes), "_times")
    numbered = scratch.store(numbered.withColumn("_bin", F.floor(F.col("_number") / F.col("_times"))))
    whole = numbered.where("_bin < _full").withColumn("sequence_id", F.col("_first") + F.col("_bin"))
    there = Window.partitionBy("sequence_id").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.withColumn("offset", F.coalesce(F.sum("length").over(there), F.lit(0)))
    left = numbered.where("_bin >= _full")
    places = left.select("_times", "_number", "length", F.lit(0).alias("_all")).groupBy("_all").applyInPandas(
        lambda frame: _longest_first(frame, capacity), "_times long, _number long, _place long, offset long")
    made = classes.agg(F.coalesce(F.sum("_full"), F.lit(0)).alias("_made"))
    rest = (left.join(places, ["_times", "_number"]).crossJoin(F.broadcast(made))
            .withColumn("sequence_id", F.col("_made") + F.col("_place")))
    columns = [*pieces.columns, "sequence_id", "offset"]
    return whole.select(columns).unionByName(rest.select(columns))


def pack_in_order(pieces: DataFrame, stretch: str, order: list[str], capacity: int = 2048) -> DataFrame:
    """Like `pack`, for pieces whose order is to be kept: sequences follow the order of their first pieces.

    Pieces share a sequence only with others of their `stretch`, a column of consecutive numbers of the order, so that
    none moves further than that.  A stretch is packed in one task and should hold some hundred documents.
    """
    schema = T.StructType([*pieces.schema, T.StructField("_sequence", T.LongType()), T.StructField("offset", T.LongType())])

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in order])
        length = table["length"].to_numpy()
        times, index = capacity // length, np.arange(len(length))
        by_class = np.argsort(times, kind="stable")
        ranked = times[by_class]
        begin, end = np.searchsorted(ranked, ranked), np.searchsorted(ranked, ranked, side="right")
        number = index - begin
        first = np.empty(len(length), np.int64)  # the first piece of each piece's sequence
        first[by_class] = by_class[begin + number // ranked * ranked]
        left = by_class[number >= (end - begin) // ranked * ranked]
        if len(left):
            frame = pd.DataFrame({"length": length[left], "_times": times[left], "_number": left}, index=left)
            places = _longest_first(frame, capacity)["_place"]
            first[places.index] = places.index.to_series().groupby(places).transform("min")
        sequence = np.unique(first, return_inverse=True)[1]
        together = np.argsort(sequence, kind="stable")
        starts = np.cumsum(length[together]) - length[together]
        offset = np.empty(len(length), np.int64)
        offset[together] = starts - starts[np.searchsorted(sequence[together], sequence[together])]
        return table.append_column("_sequence", pa.array(sequence.astype(np.int64))).append_column("offset", pa.array(offset))

    packed = Scratch(pieces.sparkSession, "packing").store(pieces.groupBy(stretch).applyInArrow(place, schema))
    before = Window.orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    starts = packed.groupBy(stretch).agg((F.max("_sequence") + 1).alias("_made")).select(
        stretch, F.coalesce(F.sum("_made").over(before), F.lit(0)).alias("_start"))
    return packed.join(starts, stretch).withColumn("sequence_id", F.col("_start") + F.col("_sequence")).select(
        *pieces.columns, "sequence_id", "offset")


def _longest_first(frame: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """First-fit decreasing over the few pieces that fill no sequence of their class."""
    frame = frame.sort_values(["length", "_times", "_number"], ascending=[False, True, True])
    room = np.full(len(frame), capacity)
    places, offsets = [], []
    for length in frame["length"]:
        place = int(np.argmax(room >= length))
        places.append(place)
        offsets.append(capacity - room[place])
        room[place] -= length
    return frame[["_times", "_number"]].assign(_place=places, offset=offsets)
