"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own. The reader gives each task a byte range
of a file. A task looks for the gzip magic bytes from the start of its range,
takes a place for a member only if it decodes to its end as a WARC record and is
followed by another member or the end of the file, and then reads on to the last
record that starts inside its range. So every record is read by one task,
however the ranges fall.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm.storage import binary_values, new_file, new_folder, open_store, row_slices

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 18
FEED_BYTES = 1 << 14
#: Payloads from this size on are stored once.
LEAST_SHARED = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:record:"


class ArchiveFile(NamedTuple):
    path: str
    size: int


def http_record(record_id: str, url: str | None, date: str, sha1: str, payload_bytes: int, payload: bytes | None, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the response's headers alone."""
    headers = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
    }
    if url is not None:
        headers["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: datetime | None = None
) -> list[ArchiveFile]:
    """Write one record per page; returns the files.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with
    the largest id is a response and the others revisit it. A null payload is
    empty; a null url leaves the target out. Ids are integers and unique. An empty table
    gives no files. Equal payloads meet as digests, and hot ones aggregate before the shuffle.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = rows.select("id", F.octet_length("payload").alias("size"), F.sha1(F.col("payload").cast("binary")).alias("sha1"))
    large = digests.filter(F.col("size") >= LEAST_SHARED)
    shared = large.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = large.join(shared, "sha1").filter("id <> refers_to").select("id", "refers_to")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0
        with new_file(folder, ".warc.gz") as (path, out):
            for part in row_slices(batches):
                ids, urls, targets = (part.column(name).to_pylist() for name in ("id", "url", "refers_to"))
                for page, url, target, body in zip(ids, urls, targets, binary_values(part.column("payload"))):
                    record = http_record(page, url, stamp, hashlib.sha1(body).hexdigest(), len(body), body, target)
                    size += out.write(record)
        if size:
            yield pa.RecordBatch.from_pylist([{"path": path, "size": size}])

    return [ArchiveFile(*row) for row in rows.join(revisits, "id", "left").mapInArrow(write, "path string, size long").collect()]


class _Members:
    """Gzip members of an open file."""

    def __init__(self, stream: pa.NativeFile, size: int):
        self.stream, self.size, self.at, self.held = stream, size, 0, b""

    def bytes_from(self, place: int, length: int) -> bytes:
        if not self.at <= place <= place + length <= self.at + len(self.held):
            self.stream.seek(place)
            self.at, self.held = place, self.stream.read(max(READ_BYTES, length))
        return self.held[place - self.at : place - self.at + length]

    def decode(self, place: int) -> tuple[bytes, int] | None:
        """The WARC record of a member that starts at ``place``, and where the member ends; None if there is none."""
        reader, parts, seen = zlib.decompressobj(wbits=31), [], place
        try:
            while not reader.eof:
                chunk = self.bytes_from(seen, FEED_BYTES)
                if not chunk:
                    return None
                parts.append(reader.decompress(chunk))
                if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                    return None
                seen += len(chunk)
        except zlib.error:
            return None
        return b"".join(parts), seen - len(reader.unused_data)

    def first(self, start: int, end: int) -> int | None:
        """Where the first record in the range starts."""
        place = start
        while place < end:
            found = self.bytes_from(place, READ_BYTES).find(MAGIC)
            if found < 0:
                place += READ_BYTES - len(MAGIC) + 1
                continue
            place += found
            if place < end and (record := self.decode(place)) and self.bytes_from(record[1], len(MAGIC)) in (b"", MAGIC):
                return place
            place += 1
        return None

    def records(self, start: int, end: int) -> Iterator[bytes]:
        place = self.first(start, min(end, self.size))
        while place is not None and place < min(end, self.size):
            record = self.decode(place)
            if record is None:
                raise ValueError(f"damaged archive record at byte {place}")
            yield record[0]
            place = record[1]


def parse_record(record: bytes) -> dict:
    """Type, ids, url, digest and payload of a record; raises ``ValueError`` if a payload differs from its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    sha1 = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if "WARC-Payload-Digest" in headers else None
    response = headers["WARC-Type"] == "response"
    if response and sha1 and hashlib.sha1(payload).hexdigest() != sha1:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} differs from its digest")
    return {
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"].strip("<>").removeprefix(RECORD_ID),
        "url": headers.get("WARC-Target-URI"),
        "refers_to": headers["WARC-Refers-To"].strip("<>").removeprefix(RECORD_ID) if "WARC-Refers-To" in headers else None,
        "payload_digest": sha1,
        "payload_bytes": sizes[0] if sizes else len(payload),
        "payload": payload if response else None,
    }


RECORD_SCHEMA = "record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_ARROW_SCHEMA = pa.schema(
    [(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in (x.split() for x in RECORD_SCHEMA.split(", "))]
)


def read_archives(spark: SparkSession, files: list[ArchiveFile], split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives, each file read by as many tasks as it has ranges of ``split_bytes``."""
    ranges = [(file, start) for file in files for start in range(0, file.size, split_bytes)]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            file, start = ranges[number]
            store, inner = open_store(file.path)
            out, size = [], 0
            with store.open_input_file(inner) as stream:
                for record in _Members(stream, file.size).records(start, start + split_bytes):
                    out.append(parse_record(record))
                    size += len(record)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(out, _ARROW_SCHEMA)
                        out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, _ARROW_SCHEMA)

    return spark.range(0, len(ranges), 1, max(1, len(ranges))).mapInArrow(read, RECORD_SCHEMA)
