"""SimHash near-duplicates through covering locality-sensitive hashing.

A document's fingerprint has 64 bits: a bit is set when it is set in more than
half of the hashes of the document's word shingles.  Two documents link when
their fingerprints differ in at most `radius` bits.

Candidates come from 2**(radius+1) - 1 tables.  Each table keeps a fixed set of
bits and ignores the others.  Every bit position carries a nonzero vector of
radius+1 binary digits, and table v ignores the positions whose vector has an
even product with v.  Any `radius` vectors leave some v with even products for all of them, so
every pair within the radius agrees on all kept bits of at least one table: no
pair is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.components import smallest_reachable
from cumulus.llm.scratch import Scratch

BITS = 64


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Fingerprint of one UTF-8 text; a text with no words has fingerprint zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()
    ends = ends[shingle - 1:] or ends[-1:]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), 1 << 16):
        part = [digest(line[a:b], 42) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])]
        hashes = np.array(part, ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(hashes, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(node, bits): the fingerprint of every document as a signed 64-bit integer."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["node", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").cast("binary").alias("text")).mapInArrow(
        read, T.StructType([T.StructField("node", T.LongType()), T.StructField("bits", T.LongType())]))


def covering_masks(radius: int) -> list[int]:
    """The kept bits of each table, as signed 64-bit integers."""
    tables = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, tables + 1):
        kept = sum(1 << i for i in range(BITS) if bin((1 + i % tables) & v).count("1") % 2)
        masks.append(kept - (1 << BITS) if kept >> (BITS - 1) else kept)
    return masks


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """(node, bits, component): each document with the smallest id reachable over links.

    Equal fingerprints are one node of the search, so a group of copies costs one
    row however large it is.  Dense groups of similar fingerprints are joined
    in two steps.  First, neighbours in each table's sorted order are compared,
    which connects most of a group with one link per member.  Then rows that
    share a bucket without being connected yet are joined; the links left out
    cannot change a component.

    Null and empty texts have fingerprint zero and link like any other text.
    Rows with a repeated id stay separate rows with the same component; rows
    without an id get the component of their fingerprint.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.store(fingerprints(docs, id_col, text_col, shingle))
    classes = scratch.store(prints.groupBy("bits").agg(F.min("node").alias("id")).where("id is not null"))
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m).alias("mask"))
                      for i, m in enumerate(covering_masks(radius))])

    def tables(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("t", F.explode(masks)).withColumn(
            "key", F.xxhash64("t.table", F.col("bits").bitwiseAND(F.col("t.mask")))).drop("t")

    def close(a: str, b: str):
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= radius

    first = _sorted_neighbours(tables(classes), radius)
    grown = smallest_reachable(first, scratch).withColumnsRenamed({"node": "id", "component": "part"})
    parts = scratch.store(classes.join(grown, "id", "left").withColumn("part", F.coalesce("part", "id")))
    # Only buckets that hold several parts can connect more, and only through a row outside the bucket's largest part.
    placed = scratch.store(tables(parts))
    mixed = (placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("key").agg(F.count(F.lit(1)).alias("parts"), F.max_by("part", "n").alias("largest"))
             .where("parts > 1").select("key", "largest"))
    open_rows = scratch.store(placed.join(mixed, "key"))
    left = open_rows.where("part <> largest").select("key", "bits", "part")
    right = open_rows.select("key", F.col("bits").alias("bits2"), F.col("part").alias("part2"))
    rest = left.join(right, "key").where((F.col("part") != F.col("part2")) & close("bits", "bits2")).select("part", "part2").distinct()
    joined = smallest_reachable(rest.select(F.col("part").alias("a"), F.col("part2").alias("b")), scratch)
    groups = parts.join(joined.withColumnsRenamed({"node": "part"}), "part", "left").select(
        "bits", F.coalesce("component", "part").alias("component"))
    return prints.join(groups, "bits", "left").select("node", "bits", "component")


def _sorted_neighbours(rows: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between rows that are adjacent in a partition sorted by table key and fingerprint."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, bits, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if last is not None:
                key, bits, node = (np.concatenate(([x], y)) for x, y in zip(last, (key, bits, node)))
            last = key[-1], bits[-1], node[-1]
            near = (key[1:] == key[:-1]) & (np.bitwise_count((bits[1:] ^ bits[:-1]).view(np.uint64)) <= radius)
            yield pa.RecordBatch.from_arrays([pa.array(node[:-1][near]), pa.array(node[1:][near])], ["a", "b"])

    return (rows.select("key", "bits", "id").repartition("key").sortWithinPartitions("key", "bits")
            .mapInArrow(compare, "a long, b long").distinct())


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that stay when each near-duplicate group keeps only its smallest id.

    Columns and values are untouched.  Rows without an id cannot be compared by
    it and stay.  Of rows with equal id and text one stays; an id with different texts goes
    only if each of them has a near-duplicate with a smaller id.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    away = found.groupBy(F.col("node").alias("_away")).agg(F.max("component").alias("_to")).where("_away <> _to")
    # Stored, so that its size is known and an empty or small table is sent to the documents.
    twice = Scratch(docs.sparkSession, "repeated-ids").store(
        found.where("node is not null").groupBy(F.col("node").alias("_twice")).count().where("count > 1").select("_twice"))
    again = docs.join(twice, docs[id_col] == twice["_twice"], "left_semi").dropDuplicates([id_col, text_col])
    single = docs.join(twice, docs[id_col] == twice["_twice"], "left_anti").unionByName(again)
    return single.join(away, single[id_col] == away["_away"], "left_anti")
