"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file starts with a version block that says which fields its record headers have. Each record
is one header line, whose last field declares the length, and that many bytes. The converter gives
every record a WARC identifier, time, type and digests; payloads that were already captured become
revisits of their first capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.batches import map_batches
from meteoflux.llm.staging import staged

# Fields of a record's header line by the version number in the archive's version block.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename",
          "length"],
}
BETWEEN_RECORDS = "\r\n\r\n"
HTTP_TYPE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes of content in one batch of parsed records.
BATCH_BYTES = 4 << 20

ARC_RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("ip", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("content_type", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("http_header", T.BinaryType()), T.StructField("payload", T.BinaryType())])
WARC_RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("http_header", T.BinaryType()), T.StructField("payload", T.BinaryType())])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """(status line and headers with their blank line, body); no headers if it isn't HTTP."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := content.find(mark)) >= 0]
    if not ends:
        return content, b""
    at, size = min(ends)
    return content[:at + size], content[at + size:]


def read_declared(stream: BinaryIO, length: str, where: str) -> bytes:
    data = stream.read(int(length))
    if len(data) != int(length):
        raise ValueError(f"{where}: a record ends before its declared length")
    return data


def arc_records(path: str, stream: BinaryIO) -> Iterator[tuple]:
    """The records of one ARC file, as rows of ARC_RECORDS. An empty file has none."""
    fields, number = None, 0
    while line := stream.readline():
        if line in (b"\n", b"\r\n"):
            continue
        header = line.decode("utf-8", "replace").rstrip("\r\n")
        if fields is None:  # the version block has the fields of version 1 in any version
            if not header.startswith("filedesc:"):
                raise ValueError(f"{path}: not an ARC file")
            block = read_declared(stream, header.rsplit(" ", 1)[-1], path)
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"{path}: unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        values = dict(zip(fields, header.rsplit(" ", len(fields) - 1)))
        if len(values) != len(fields):
            raise ValueError(f"{path}: a record header lacks fields")
        http, payload = split_http(read_declared(stream, values["length"], path))
        when = datetime.strptime(values["date"], "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}", values["url"],
               values["ip"], f"{when:%Y-%m-%dT%H:%M:%SZ}", values["type"], sha1_base32(payload),
               http, payload)
        number += 1


def warc_records(path: str, stream: BinaryIO) -> Iterator[tuple]:
    """The records of one WARC file, as rows of WARC_RECORDS. An empty file has none.

    The digest of a stored payload is computed anew; a revisit's is the one in its header.
    """
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: a record does not start with its version")
        named = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.lower()] = value.strip()
        http, payload = split_http(read_declared(stream, named["content-length"], path))
        revisit = named["warc-type"] == "revisit"
        digest = named.get("warc-payload-digest", "").removeprefix("sha1:") if revisit \
            else sha1_base32(payload)
        refers_to = named.get("warc-refers-to")
        yield (named["warc-record-id"].strip("<>"), named["warc-type"],
               named.get("warc-target-uri"), named.get("warc-date"),
               refers_to and refers_to.strip("<>"), digest, http, None if revisit else payload)


def parse_archives(archives: DataFrame, schema: T.StructType,
                   parse: Callable[[str, BinaryIO], Iterator[tuple]],
                   keep: list[str] | None = None) -> DataFrame:
    """Parse whole archive files (path, content), plain or gzipped, one record at a time.

    `keep` names the columns that are wanted, so that payloads stay in the task if they are not.
    """
    columns = [(i, f) for i, f in enumerate(schema.fields) if keep is None or f.name in keep]
    kinds = {T.StringType(): pa.string(), T.BinaryType(): pa.binary()}

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kinds[f.dataType]) for i, f in columns],
            [f.name for _, f in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for b in batches for row in zip(b.column(0), b.column(1))):
            path, content = archive[0].as_py(), io.BytesIO(archive[1].as_buffer())
            if content.getbuffer()[:2] == b"\x1f\x8b":
                content = io.BufferedReader(gzip.GzipFile(fileobj=content))
            rows, size = [], 0
            for record in parse(path, content):
                rows.append(record)
                size += len(record[-1] or b"")
                if size >= BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            yield batch(rows)

    return map_batches(archives.select("path", "content"), run,
                       T.StructType([f for _, f in columns]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archive files of a folder as (path, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)


def with_first_captures(archives: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """The records of ARC archives with `first`: the (date, record_id) of the earliest capture of
    the same payload, for payloads of at least `revisit_from_bytes` that were captured again."""
    keys = parse_archives(archives, ARC_RECORDS, arc_records,
                          ["record_id", "date", "payload_digest"])
    again = staged(keys.groupBy("payload_digest").agg(
        F.min(F.struct("date", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "first-captures")
    records = parse_archives(archives, ARC_RECORDS, arc_records)
    return records.join(again, "payload_digest", "left").withColumn(
        "first", F.when(F.octet_length("payload") >= revisit_from_bytes, F.col("first")))


def warc_bytes() -> Column:
    """One WARC record from the columns of `with_first_captures`, without the final blank lines."""
    revisit = F.col("first.record_id") != F.col("record_id")
    http = F.octet_length("http_header") > 0
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    length = F.octet_length("http_header") + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(
            F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <"), "first.record_id",
            F.lit(">\r\nWARC-Refers-To-Date: "), "first.date")),
        F.concat(F.lit("Content-Type: "), F.when(http, HTTP_TYPE).otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), length.cast("string")), F.lit("\r\n"))
    return F.concat(lines.cast("binary"), "http_header",
                    F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))


def convert_archives(archives: DataFrame, folder: str, revisit_from_bytes: int = 0) -> None:
    """Write the records of ARC archives (path, content) as gzipped WARC files in a new folder.

    Of captures with equal payloads of at least `revisit_from_bytes` the earliest (ties: smallest
    record id) is stored and the others become revisits without a payload. A broken archive raises
    an error that names it.
    """
    records = with_first_captures(archives, revisit_from_bytes)
    records.select(warc_bytes().cast("string").alias("value")) \
        .write.option("lineSep", BETWEEN_RECORDS).option("compression", "gzip").text(folder)


def read_warc(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """The records of the WARC files in a folder. A revisit's payload is null."""
    return parse_archives(read_archives(spark, folder), WARC_RECORDS, warc_records, keep)
