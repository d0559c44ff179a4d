"""Converting legacy ARC web archives to WARC, and reading WARC files.

An ARC file opens with a version block, which says how many fields its header
lines have; each record is a header line and as many bytes as it declares.
The converter keeps those bytes and derives what WARC wants besides: record
ids, ISO dates, record types and payload digests.  Records that repeat a
payload become revisits of one response and leave the payload out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.tables import brief_shuffles, stored
from finmart.sources.storage import scratch_dir

#: Fields of a header line, by the version that the first block declares.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    offset: int
    fields: dict[str, str]
    block: bytes


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """The records of one ARC file, its version block first.

    Lines that are no header are passed over, so a damaged record costs only
    itself; a block that ends early is given as far as it goes.
    """
    at, names = 0, ARC_FIELDS[1]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        parts = content[at:end].rstrip(b"\r").decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        fields = dict(zip(names, parts))
        if len(parts) == len(names) and fields["length"].isdecimal() and fields["date"].isdecimal():
            size = int(fields["length"])
            block = content[end + 1:end + 1 + size]
            if fields["url"].startswith("filedesc:"):
                names = ARC_FIELDS[2 if block.split(b" ", 1)[0].strip() == b"2" else 1]
            yield ArcRecord(at, fields, block)
            at = end + 1 + size
        else:
            at = end + 1


def warc_date(digits: str) -> str:
    """ISO date of an ARC date of up to 14 digits; missing parts count from their start."""
    full = digits[:14] + "00000101000000"[len(digits[:14]):]
    return re.sub(r"(....)(..)(..)(..)(..)(..)", r"\1-\2-\3T\4:\5:\6Z", full)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def converted(arcs: DataFrame, key_col: str, content_col: str = "content") -> DataFrame:
    """WARC fields, HTTP head and payload of every record in rows of ARC file contents.

    ``key_col`` names the files' rows and is carried along.  Version blocks
    become no record of their own.  A null content has no records.
    """
    key_type = arcs.schema[key_col].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 7 + [pa.int64(), pa.binary(), pa.binary()]
        names = ["record_id", "type", "uri", "date", "ip", "content_type", "digest", "payload_bytes", "head", "payload"]
        for batch in batches:
            rows, keys = [], []
            for i, content in enumerate(batch.column(1)):
                for offset, fields, block in arc_records(content.as_py() or b""):
                    if fields["url"].startswith("filedesc:"):
                        continue
                    http = block.startswith(b"HTTP/")
                    cut = block.find(b"\r\n\r\n") + 4 if http else 0
                    cut = len(block) if http and cut == 3 else cut
                    digest = sha1(block[cut:])
                    name = f"{batch.column(0)[i]} {offset} {fields['url']} {fields['date']} {digest}"
                    keys.append(i)
                    rows.append((f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", "response" if http else "resource",
                                 fields["url"], warc_date(fields["date"]), fields["ip"],
                                 "application/http; msgtype=response" if http else fields["type"],
                                 digest, len(block) - cut, block[:cut], block[cut:]))
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([batch.column(0).take(pa.array(keys, pa.int64())), *map(pa.array, columns, kinds)], names=["key", *names])

    return arcs.select(key_col, content_col).mapInArrow(
        convert, f"key {key_type}, record_id string, type string, uri string, date string, ip string, content_type string, "
                 "digest string, payload_bytes bigint, head binary, payload binary")


def write_warc(arcs: DataFrame, path: str, key_col: str, min_repeated: int = 0, file_bytes: int = 32 << 20, compression: str = "gzip") -> None:
    """Convert rows of ARC contents to WARC files at ``path``.

    Of records with equal payloads of ``min_repeated`` bytes or more, the one
    with the largest key stays whole and the others refer to it, copies of its own
    row included.  Each file is compressed as a whole; ``compression`` "none" leaves
    it plain.  ``arcs`` must give its rows in the same order each time, as stored
    tables do.
    """
    records = converted(arcs, key_col).withColumn("number", F.monotonically_increasing_id())
    marks = stored(records.select("key", "record_id", "number", "digest", "payload_bytes", F.octet_length("head").alias("head_bytes")), "payloads")
    size = marks.agg(F.avg(F.col("payload_bytes") + F.col("head_bytes") + 600)).first()[0] or 1
    repeated = (
        marks.where(F.col("payload_bytes") >= min_repeated).groupBy(F.col("digest").alias("_digest"))
        .agg(F.max(F.struct("key", "record_id", "number")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    joined = records.join(repeated, F.col("digest") == F.col("_digest"), "left")
    revisit = F.coalesce(F.col("first.number") != F.col("number"), F.lit(False))
    # Copies of a row come to the same id; a revisit's own number tells them apart.
    own = F.regexp_replace(F.md5(F.concat_ws(" ", "record_id", "number")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")

    def field(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    only = lambda value: F.when(revisit, value)
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        field("WARC-Record-ID", F.when(revisit, own).otherwise(F.col("record_id"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", only(F.col("first.record_id"))),
        field("WARC-Profile", only(F.lit(REVISIT_PROFILE))),
        field("Source-Key", F.col("key")),
        field("Source-Refers-To", only(F.col("first.key"))),
        field("Payload-Length", F.col("payload_bytes")),
        field("Content-Type", F.col("content_type")),
        field("Content-Length", F.octet_length(block)))
    value = F.concat(head, F.lit("\r\n\r\n"), block.cast("string"))
    with brief_shuffles(arcs.sparkSession):
        # The text writer ends every row with the two empty lines that end a WARC record.
        joined.select(value.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression).option(
            "maxRecordsPerFile", max(1, int(file_bytes / size))).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of every record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4:at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``key, record_type, payload_bytes, payload_digest, refers_to`` of every record at ``path``.

    Payloads that are there are measured and digested anew; a revisit has what
    its fields say of the payload it left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "record_type", "payload_bytes", "payload_digest", "refers_to"]
        for batch in batches:
            for content in batch.column(0):
                raw, rows = content.as_py(), []
                for fields, block in warc_records(gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw):
                    kind = fields["warc-type"]
                    size, digest = int(fields["payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind != "revisit":
                        payload = block[block.find(b"\r\n\r\n") + 4:] if block.startswith(b"HTTP/") else block
                        size, digest = len(payload), sha1(payload)
                    rows.append((fields.get("source-key"), kind, size, digest, fields.get("source-refers-to")))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.record_batch([pa.array(c, pa.int64() if n == "payload_bytes" else pa.string()) for n, c in zip(names, columns)], names=names)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(read, "key string, record_type string, payload_bytes bigint, payload_digest string, refers_to string")


def convert(arcs: DataFrame, key_col: str) -> DataFrame:
    """Convert rows of ARC contents to WARC files in the shared folder and list what these hold."""
    path = scratch_dir(arcs.sparkSession, "warc")
    write_warc(arcs, path, key_col)
    return read_warc(arcs.sparkSession, path)
