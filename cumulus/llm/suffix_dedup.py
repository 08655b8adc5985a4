"""Passages that repeat across or within documents, found with a sparse suffix array.

A suffix array sorts every suffix of a corpus, so that repeated passages become
neighbours.  Here only some suffixes enter it: those at word positions where the
hash of the next `HEAD` words is the smallest of a sliding window.  The choice
depends on the words alone, so two copies of a passage select the same
positions, and the window is sized so that every passage of `min_words` words
has a selected position with its whole head inside.

Steps: select positions and drop heads that occur once; attach the words
on both sides of those that repeat; sort by head and following words, and again by head
and preceding words; compare neighbours; extend each match left and right.  A
position needs to see no further than one window each way, because a longer passage
holds further selected positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.scratch import Scratch
from cumulus.llm.words import Words, range_hashes, slices

_NONE = np.uint64(2**64 - 1)


def _head(min_words: int) -> int:
    return max(1, min_words // 2)


def _slide(pick, values: np.ndarray, width: int) -> np.ndarray:
    """pick over every run of `width` values, in about log2(width) passes."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def _positions(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected word indexes of a slice, and the hashes of their heads."""
    head, n = _head(min_words), len(words.starts)
    window = min_words - head + 1
    if n < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins = np.arange(n - head + 1)
    heads = range_hashes(words.hashes(), begins, begins + head)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    heads[left[:len(heads)] < head] = _NONE
    least = _slide(np.minimum, heads, window)
    least[left[:len(least)] < min_words] = 0
    around = np.concatenate((np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)))
    chosen = np.flatnonzero((_slide(np.maximum, around, window) == heads) & (heads != _NONE))
    return chosen, heads[chosen]


def _select(docs: DataFrame, min_words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column(2))
                chosen, heads = _positions(words, min_words)
                row = np.searchsorted(words.first, chosen, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads.view(np.int64)), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)),
                     pa.array((chosen - words.first[row]).astype(np.int32))], ["head", "doc", "version", "at"])

    return docs.mapInArrow(read, "head long, doc long, version long, at int")


def _attach(found: DataFrame, min_words: int) -> DataFrame:
    """Around each position of (doc, version, text, ats): the hashes of the words before, nearest first, and after the head."""
    head = _head(min_words)
    reach = min_words - head + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column(2))
                lists = part.column(3)
                row = np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths()))
                at = np.asarray(lists.flatten()).astype(np.int64)
                place, low, high = at + words.first[row], words.first[row], words.first[row + 1]
                hashes = words.hashes()
                heads = range_hashes(hashes, place, place + head)
                short = np.concatenate(((hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), [np.uint32(0)]))
                steps = np.arange(reach)
                for s in range(0, len(at), 1 << 14):
                    k = slice(s, s + (1 << 14))
                    back, on = place[k, None] - 1 - steps, place[k, None] + head + steps
                    sides = [short[np.where((x >= low[k, None]) & (x < high[k, None]), x, -1)] for x in (back, on)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(heads[k].view(np.int64)), part.column(0).take(pa.array(row[k])),
                         part.column(1).take(pa.array(row[k])), pa.array(at[k].astype(np.int32)), *map(_binary, sides)],
                        ["head", "doc", "version", "at", "before", "after"])

    return found.mapInArrow(read, "head long, doc long, version long, at int, before binary, after binary")


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * 4
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _compare(suffixes: DataFrame, min_words: int, order: str) -> DataFrame:
    """Matches of neighbours in one sorted order.

    Every suffix is compared with its predecessor, and with the earliest
    document position seen in the current run of matching neighbours.  Each match of
    `min_words` or more is reported for the later position, with the earlier as its
    source; so every reported passage has a copy at an earlier position, and the earliest copy of all
    is never reported.  A row that comes before the earliest so far is compared with it too, since
    that one now has an earlier copy.
    """
    head = _head(min_words)
    width = min_words - head + 1

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = (a == b) & (a != 0)
        return np.where(equal.all(1), width, np.argmin(equal, axis=1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            rows += [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, width) for i in (4, 5)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            key, doc, version, at, before, after = rows
            n, carried = len(key), held is not None

            def extend(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                back, on = same(before[i], before[j]), same(after[i], after[j])
                return back, on, (key[i] == key[j]) & (back + on + head >= min_words)

            index = np.arange(n)
            back, on, linked = extend(index[1:], index[:-1])
            if carried:
                linked[0] = True  # the earliest of the run so far, then the last row
            run = np.concatenate(([0], np.cumsum(~linked)))
            rank = np.empty(n, np.int64)
            rank[np.lexsort((at, version, doc))] = index
            earliest = np.argsort(rank)[np.minimum.accumulate(rank - run * n) + run * n]
            out = []
            ousted = np.flatnonzero((earliest[1:] != earliest[:-1]) & (run[1:] == run[:-1]))
            pairs = [(index[1:], index[:-1]), (index, earliest), (earliest[ousted], earliest[ousted + 1])]
            for i, j in pairs:
                # A repeated row, or one carried over from the last batch, is the same place and no copy.
                other = (doc[i] != doc[j]) | (version[i] != version[j]) | (at[i] != at[j])
                i, j = i[other], j[other]
                back, on, match = extend(i, j)
                i, j, back, on = i[match], j[match], back[match], on[match]
                late = rank[i] > rank[j]
                i, j = np.where(late, i, j), np.where(late, j, i)
                out.append((doc[i], version[i], at[i] - back, at[i] + head + on, doc[j], at[j] - back))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).astype(kind)) for x, kind in
                 zip(zip(*out), (np.int64, np.int64, np.int32, np.int32, np.int64, np.int32))],
                ["doc", "version", "start", "end", "source", "source_start"])
            held = [x[[earliest[-1], n - 1]] for x in rows]

    return (suffixes.sortWithinPartitions("head", order, "doc", "version", "at")
            .mapInArrow(read, "doc long, version long, start int, end int, source long, source_start int"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """Every passage of at least `min_words` words that also stands at an earlier place.

    Returns (doc, start, end, source): words start to end (exclusive, counted from 0) of `doc` have
    an earlier copy, at least in parts, in `source`, the smallest such document.  Overlapping
    finds are merged.  Earlier means a smaller document id, or the same document and a smaller
    position; the first copy of a passage is not listed.

    Null, empty and short texts hold no passage.  Rows without an id are left out.  A row that is there twice, with
    equal id and text, is one document; different texts under one id are compared like different documents.
    A passage that fills a third of all documents costs one small row per document and selected position.
    """
    return _passages(docs, id_col, text_col, min_words).drop("version")


def _version(text: Column) -> Column:
    """Tells texts under one id apart; never 0."""
    return F.coalesce(F.nullif(F.xxhash64(text.cast("string")), F.lit(0)), F.lit(1))


def _passages(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """repeated_passages with the `version` of the text that each row is about: 0 where its id stands in one row only."""
    scratch = Scratch(docs.sparkSession, "suffixes")
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    # Stored, so that its size is known and an empty or small table is sent to the documents.
    twice = scratch.store(rows.groupBy("doc").count().where("count > 1").select("doc", F.lit(True).alias("again")))
    texts = rows.join(twice, "doc", "left").select("doc", F.when(F.col("again"), _version(F.col("text"))).otherwise(0).alias("version"), "text")
    selected = scratch.store(_select(texts, min_words))
    # Stored, so that the join below reads plain rows on both sides and Spark can split a head that fills many of them.
    frequent = scratch.store(selected.groupBy("head").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("head"))
    places = selected.join(frequent, "head").groupBy("doc", "version").agg(F.collect_set("at").alias("ats"))
    suffixes = _attach(texts.join(places, ["doc", "version"]).select("doc", "version", "text", "ats"), min_words).repartition("head")
    matches = scratch.store(_compare(suffixes, min_words, "after").unionByName(
        _compare(suffixes, min_words, "before")).distinct())
    scratch.drop(selected, frequent)
    in_doc = Window.partitionBy("doc", "version").orderBy("start", "end")
    past = in_doc.rowsBetween(Window.unboundedPreceding, -1)
    return (matches.groupBy("doc", "version", "start", "end").agg(F.min("source").alias("source"))
            .withColumn("new", F.coalesce(F.col("start") > F.max("end").over(past), F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("new").over(in_doc))
            .groupBy("doc", "version", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("source").alias("source"))
            .drop("passage"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The documents without the passages that already stand at an earlier place.

    White space around a removed passage stays.  A document of which nothing but white
    space is left had only repeated text and goes; a document that was empty or null before stays.
    Other columns are untouched.
    """
    spans = _passages(docs, id_col, text_col, min_words).groupBy("doc", "version").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return texts.combine(spans, without)

    rows = docs.select(F.struct("*").alias("row"))  # one column, so that no name can clash
    text = F.col("row")[text_col]
    same = (F.col("row")[id_col] == F.col("doc")) & F.col("version").isin(F.lit(0), _version(text))
    joined = rows.join(spans, same, "left")
    left = F.when(F.col("spans").isNull(), text).otherwise(cut(text, F.col("spans")))
    return (joined.withColumn("left", left)
            .where(F.col("spans").isNull() | F.col("left").rlike(r"[^ \t\n\x0B\f\r]"))
            .select(*[(F.col("left") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]))


def without(text: str | None, spans) -> str | None:
    """`text` without the words in `spans`, which are sorted and apart."""
    if spans is None or text is None:
        return text
    words = Words(pa.array([text]))
    data, out, at = words.data.tobytes(), [], 0
    for span in spans:
        out.append(data[at:words.starts[span["start"]]])
        at = words.ends[span["end"] - 1]
    return b"".join([*out, data[at:]]).decode("utf-8")
