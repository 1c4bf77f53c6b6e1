"""Web archives (WARC files) compressed record by record with a Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary; then
each record is a frame of its own, so one record can be read without the others.  The
files are written by Spark's own text writer, whose commits leave no half-written
files behind on any file system when an executor is lost.  The writer ends each row with a
newline, which is made the content of a one-byte skippable frame: decoders pass over it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
NEWLINE_FRAME = b"\x50\x2a\x4d\x18" + struct.pack("<I", 1)  # the newline follows
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record.  ``original`` is the page that holds the payload, or null for a full response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if original is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on these records, or none if they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        return None


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    dictionary_bytes: int = 64 << 10,
    training_bytes: int = 4 << 20,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new folder ``path``.

    Of pages with equal html of at least ``min_bytes`` UTF-8 bytes, that with the
    largest id becomes a response and the others revisit it; shorter pages are all
    responses.  Null html counts as empty.  Rows that repeat the largest id are responses too.  Each
    task writes one archive, so archives are as large as Spark's partitions.
    An archive's dictionary is trained on its own first ``training_bytes`` of records.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("_key", F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256)))
    groups = rows.where(F.col("_key").isNotNull()).groupBy("_key")
    repeated = groups.agg(F.max("page_id").alias("keeper"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("original")
    jobs = rows.join(repeated, "_key", "left").select("page_id", "url", "payload", original)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor: zstandard.ZstdCompressor | None = None
        waiting: list[bytes] = []
        held = 0

        def frames(records: list[bytes]) -> pa.RecordBatch:
            values = [compressor.compress(record) + NEWLINE_FRAME for record in records]
            return pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])

        def start() -> Iterator[pa.RecordBatch]:
            nonlocal compressor
            trained = _dictionary(waiting, dictionary_bytes)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
            if trained is not None:
                content = zstandard.ZstdCompressor().compress(trained.as_bytes())
                frame = DICTIONARY_MAGIC + struct.pack("<I", len(content)) + content + NEWLINE_FRAME
                yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["value"])
            for at in range(0, len(waiting), 256):
                yield frames(waiting[at : at + 256])
            waiting.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256).to_pydict()
                records = [_record(*row, date) for row in zip(*(part[c] for c in ("page_id", "url", "payload", "original")))]
                if compressor is not None:
                    yield frames(records)
                    continue
                waiting += records
                held += sum(map(len, records))
                if held >= training_bytes:
                    yield from start()
        if waiting:
            yield from start()

    # the text writer takes strings; the cast leaves the bytes as they are
    jobs.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive in order.  Revisits have no payload; their size and digest come from the headers."""
    at, dictionary = 0, None
    if content[:4] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", content[4:8])[0]
        raw = content[8 : 8 + size]
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.ZstdDecompressor().decompress(raw) if raw[:4] == ZSTD_MAGIC else raw
        )
        at = 8 + size
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(
        decompressor.stream_reader(memoryview(content)[at:], read_across_frames=True), buffer_size=1 << 16
    )
    number = re.compile(r"<urn:page:(-?\d*)>")
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        full = headers["warc-type"] == "response"
        length = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
        uri = headers.get("warc-target-uri")
        refers = headers.get("warc-refers-to")
        own = number.fullmatch(headers["warc-record-id"])[1]
        yield {
            "page_id": int(own) if own else None,
            "url": None if uri is None else re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), uri),
            "record_type": headers["warc-type"],
            "refers_to": int(number.fullmatch(refers)[1]) if refers else None,
            "payload_bytes": len(payload) if full else length,
            "payload_digest": payload_digest(payload) if full else headers["warc-payload-digest"].removeprefix("sha1:"),
            "payload": payload if full else None,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``path``; without ``payloads`` that column is null.

    Digests and sizes of responses are computed from the payload that was read.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[dict] = []
                for record in parse_archive(content.as_py()):
                    rows.append(record if payloads else record | {"payload": None})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("content").mapInArrow(run, RECORD)
