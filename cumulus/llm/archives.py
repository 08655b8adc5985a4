"""Legacy ARC web archives converted to WARC.

An ARC file starts with a version block, which says whether the header lines that follow have the five
fields of version 1 or the ten of version 2.  Each header line ends with the declared length of its record.
Conversion makes up what WARC has and ARC lacks: record ids (from the place in the archive, so
that a rerun gives the same), ISO timestamps, record types and digests.  Of equal payloads, one stays
a response and the others become revisits that refer to it.

Archives are read and written as gzip text, one stream per file, so a file of any size passes
through a task line by line; only single records are held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {1: 5, 2: 10}
ARC = "archive long, at long, version int, url string, ip string, captured string, content_type string, head binary, payload binary"
WARC = "record_id string, warc_type string, date string, url string, digest string, refers_to string, head binary, payload binary"


def _stream(spark: SparkSession, folder: str, schema: str, parse: Callable) -> DataFrame:
    """Rows of `parse(buffer, state, last)` over the bytes of every file of a folder.

    parse returns complete records and how many bytes they took; the rest waits for more lines.
    """
    names = [f.split()[0] for f in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    kinds = [types[f.split()[1]] for f in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, file, state = b"", None, {}
        for batch in batches:
            files = batch.column(1).to_numpy(zero_copy_only=False)
            if batch.column(1).null_count:
                raise ValueError("an archive was split between tasks; compress it with gzip")
            lines = batch.column(0).to_pylist()
            edges = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(lines)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if files[a] != file:
                    if held and (rows := parse(held, state, True)[0]):
                        yield batch_of(rows)
                    held, file, state = b"", files[a], {"archive": int(files[a]), "at": 0}
                held = b"\n".join([held + lines[a], *lines[a + 1:b], b""])
                if len(held) >= state.get("need", 0):
                    rows, used = parse(held, state, False)
                    held, state["at"] = held[used:], state["at"] + used
                    if rows:
                        yield batch_of(rows)
        if held and (rows := parse(held, state, True)[0]):
            yield batch_of(rows)

    whole = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path"))
    return (spark.read.option("lineSep", "\n").text(folder)
            .select(F.col("value").cast("binary").alias("line"), whole.alias("file")).mapInArrow(read, schema))


def _http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP status and header lines with the blank line after them, and the payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end > 3 else (b"", block)


def _arc_records(data: bytes, state: dict, last: bool) -> tuple[list[tuple], int]:
    rows, at = [], 0
    while (end := data.find(b"\n", at)) >= 0:
        line = data[at:end]
        version = state.get("version", 1)
        fields = line.rstrip(b"\r").rsplit(b" ", FIELDS[version] - 1)
        if line.startswith(b"filedesc://"):
            fields = line.rstrip(b"\r").split(b" ")
        if len(fields) < 5 or not fields[-1].isdigit() or not fields[2].isdigit():
            at = end + 1  # a blank line between records, or one that is no header
            continue
        stop = end + 1 + int(fields[-1])
        if stop > len(data) - (not last):
            state["need"] = stop - at + 1
            break
        block = data[end + 1:stop]
        if line.startswith(b"filedesc://"):
            state["version"] = 2 if block.startswith(b"2") else 1
        else:
            url, ip, captured, kind = (f.decode("utf-8", "replace") for f in fields[:4])
            rows.append((state["archive"], state["at"] + at, version, url, ip, captured, kind, *_http(block)))
        at = stop
        state["need"] = 0
    return rows, at


def _warc_records(data: bytes, state: dict, last: bool) -> tuple[list[tuple], int]:
    rows, at = [], 0
    while (begin := data.find(b"WARC/", at)) >= 0 and (end := data.find(b"\r\n\r\n", begin)) >= 0:
        lines = [x.partition(":") for x in data[begin:end].decode("utf-8", "replace").split("\r\n")[1:]]
        named = {name.lower(): value.strip() for name, _, value in lines}
        stop = end + 4 + int(named["content-length"])
        if stop > len(data):
            state["need"] = stop - at
            break
        get = lambda name: named.get(name)
        rows.append((get("warc-record-id"), get("warc-type"), get("warc-date"), get("warc-target-uri"),
                     get("warc-payload-digest"), get("warc-refers-to"), *_http(data[end + 4:stop])))
        at = min(stop + 4, len(data))
        state["need"] = 0
    return rows, at


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC files (.gz) of a folder; `head` is the HTTP header of `payload`, if it has one.

    Lines that are no header where one should stand are skipped, as is a record cut off by the end of its file.
    """
    return _stream(spark, folder, ARC, _arc_records)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files (.gz) of a folder."""
    return _stream(spark, folder, WARC, _warc_records)


def convert(arc: DataFrame, prefer: Column, least_bytes: int = 1000) -> DataFrame:
    """WARC records made from ARC records, with the columns of `read_warc`.

    Of records with equal payloads of at least `least_bytes`, the one with the greatest `prefer` stays a
    response (ties: any one); the others become revisits without payload.  Records without
    an HTTP header become resources instead of responses.
    """
    place = F.sha1(F.concat_ws(" ", "archive", "at", "url", "captured").cast("binary"))
    record_id = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        place, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"), F.lit(">"))
    date = F.regexp_replace(F.rpad("captured", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    records = arc.select(record_id.alias("record_id"), date.alias("date"), "url", F.sha1("payload").alias("digest"),
                         prefer.alias("prefer"), "head", "payload")
    first = (records.where(F.length("payload") >= least_bytes).groupBy("digest")
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("prefer", "record_id")).alias("first"))
             .where("n > 1").select("digest", F.col("first.record_id").alias("original")))
    again = F.col("original") != F.col("record_id")
    return records.join(first, "digest", "left").select(
        "record_id", F.when(again, "revisit").when(F.length("head") > 0, "response").otherwise("resource").alias("warc_type"),
        "date", "url", F.concat(F.lit("sha1:"), "digest").alias("digest"), F.when(again, F.col("original")).alias("refers_to"),
        "head", F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzip WARC files, one per partition."""
    block = F.concat("head", "payload")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), "warc_type"), F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: "), "digest"), F.concat(F.lit("WARC-Block-Digest: sha1:"), F.sha1(block)),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to"),
        F.when(F.col("warc_type") == "revisit", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.when(F.length("head") > 0, F.concat(F.lit("Content-Type: application/http; msgtype=response")))
        .otherwise("Content-Type: application/octet-stream"),
        F.concat(F.lit("Content-Length: "), F.length(block)), F.lit("\r\n"))
    # The writer adds the last line feed of the record.
    record = F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string")
    records.select(record).write.option("compression", "gzip").text(folder)
