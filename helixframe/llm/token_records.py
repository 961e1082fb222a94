"""Token ids as length-delimited binary records with an offset index.

A data file is a run of records. Each record is framed as

    length of the payload, unsigned 64-bit
    masked CRC-32 of those 8 bytes, unsigned 32-bit
    payload: document id (signed 64-bit), bytes per token id (1 byte: 2 or 4), token ids
    masked CRC-32 of the payload, unsigned 32-bit

in little-endian order. The mask rotates a checksum by 15 bits and adds a
constant, so that checksums of data that itself holds checksums stay useful.
The index file beside it has 24 bytes per record: document id, offset of the
record, number of token ids. It lets a reader fetch records in any order
without scanning the data.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm.storage import new_file, new_folder, open_store, row_slices
from helixframe.llm.tokens import IDS, word_tokenizer

MASK_DELTA = 0xA282EAD8
HEAD = struct.Struct("<QI")
START = struct.Struct("<qB")
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u8")])


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """One record; ids below 65,536 take two bytes each."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = START.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_crc(length).to_bytes(4, "little"), payload, masked_crc(payload).to_bytes(4, "little")))


def read_record(stream) -> tuple[int, np.ndarray] | None:
    """The next record's document id and token ids; None at the end. Damage raises ``ValueError``."""
    head = stream.read(HEAD.size)
    if not head:
        return None
    if len(head) < HEAD.size or masked_crc(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    payload = stream.read(HEAD.unpack(head)[0])
    if masked_crc(payload) != int.from_bytes(stream.read(4), "little"):
        raise ValueError("damaged record payload")
    doc_id, width = START.unpack_from(payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=START.size).astype(IDS)


class RecordFile(NamedTuple):
    """One data file and its index, with the tokens written to all files before it."""

    data: str
    index_path: str
    first_id: int
    tokens: int
    start: int = 0


def write_token_records(
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> list[RecordFile]:
    """Encode every whole text and write the records in ascending id order; returns the files in that order.

    ``end_id`` is appended to each document's ids; a null text is empty. Ids of
    documents are integers without null; rows that repeat one are all written.
    An empty table gives no files. One task writes one pair of files, and only a
    row per file comes back to the driver.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-records")

    def write(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(tokenizer), np.array([end_id], IDS).tobytes()
        entries, at, first = [], 0, None
        with new_file(folder, ".records") as (data, out):
            for part in row_slices(rows, 1024):
                ids = part.column(0).to_pylist()
                first = ids[0] if first is None else first
                for doc_id, raw in zip(ids, encoder.encode([text or "" for text in part.column(1).to_pylist()])):
                    tokens = np.frombuffer(raw + end, IDS)
                    record = frame(doc_id, tokens)
                    out.write(record)
                    entries.append((doc_id, at, len(tokens)))
                    at += len(record)
        table = np.array(entries, INDEX)
        with new_file(folder, ".index") as (index, out):
            out.write(table.tobytes())
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"data": data, "index": index, "first_id": first, "tokens": int(table["n_tokens"].sum())}])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(parts, "id")
        .sortWithinPartitions("id")
    )
    written = ordered.mapInArrow(write, "data string, index string, first_id long, tokens long").collect()
    files, start = [], 0
    for data, index, first_id, tokens in sorted(written, key=lambda row: row["first_id"]):
        files.append(RecordFile(data, index, first_id, tokens, start))
        start += tokens
    return files


def read_token_records(spark: SparkSession, files: list[RecordFile]) -> DataFrame:
    """``(doc_id, start, ids)`` of every record: ``ids`` as little-endian unsigned 32-bit bytes, ``start`` the ids before it."""
    schema = "doc_id long, start long, ids binary"

    def read(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in rows for n in batch.column(0).to_pylist()):
            file, out, size = files[number], [], 0
            start = file.start
            store, inner = open_store(file.data)
            with store.open_input_stream(inner, buffer_size=1 << 20) as stream:
                while record := read_record(stream):
                    out.append((record[0], start, record[1].tobytes()))
                    start, size = start + len(record[1]), size + 4 * len(record[1])
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["doc_id", "start", "ids"])
                        out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["doc_id", "start", "ids"])

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(read, schema)


def read_by_index(file: RecordFile, positions: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Records of one file at the given positions, in that order, found through the index."""
    store, inner = open_store(file.index_path)
    with store.open_input_stream(inner) as stream:
        table = np.frombuffer(stream.read(), INDEX)
    store, inner = open_store(file.data)
    with store.open_input_file(inner) as stream:
        for position in positions:
            stream.seek(int(table["offset"][position]))
            yield read_record(stream)
