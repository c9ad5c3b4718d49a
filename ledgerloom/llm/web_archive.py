"""Web archives (WARC) compressed record by record with a shared dictionary.

A Zstandard dictionary is built from a sample of the records. Each archive file leads
with it in a skippable frame, then has one frame for each record, so a record can be
read alone. Of pages with the same payload the one with the smallest page_id is stored
as a response, and the others as revisits that refer to it.

Nulls count as empty payloads. Rows that repeat the smallest page_id are responses
too. Pages without an id are responses where no page with the payload has one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.binary_files import FILE_CHUNKS, new_folder, read_files, write_chunks

SKIPPABLE = 0x184D2A50
DICTIONARY = 0x184D2A5D
#: A skippable frame of one byte; the writer adds that byte.
LINE_END = struct.pack("<II", SKIPPABLE, 1)
DICTIONARY_BYTES = 64 * 1024
#: Records that the dictionary is built from, and the largest payload among them.
SAMPLE = 400
SAMPLE_BYTES = 64 * 1024
#: Compressed records that are written at once.
CHUNK_BYTES = 2**23
RECORD_ID = "<urn:page:{}>"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response with its payload, or a revisit with the headers alone."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date, "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": RECORD_ID.format(refers_to)}
    else:
        block += payload
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse(found: bytes) -> dict[str, object]:
    """What a record says: page_id, url, type, refers_to, digest, and the length and bytes of its payload."""
    head, _, rest = found.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    page = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": length, "payload": payload if fields["WARC-Type"] == "response" else None}


def records(archive: memoryview) -> Iterator[bytes]:
    """The records of an archive file, one after another."""
    known, at = None, 0
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == SKIPPABLE:
            if magic == DICTIONARY:
                known = zstandard.ZstdCompressionDict(bytes(archive[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        frame, found = zstandard.ZstdDecompressor(dict_data=known).decompressobj(), []
        while not frame.eof:
            piece = archive[at : at + 16384]
            if not len(piece):
                raise ValueError("the archive ends within a record")
            found.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(found)


def dictionary(pages: DataFrame, date: str) -> bytes:
    """Built from a bounded random sample of records, the same in each run; empty if they are too few or too short."""
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(max(1, pages.count()))) < 4 * SAMPLE
    sample = (pages.where(drawn & (F.octet_length("html") <= SAMPLE_BYTES)).select("page_id", "url", "html")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [record(i, url, html.encode(), None, False, date) for i, url, html in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   chunk_bytes: int = CHUNK_BYTES, file_chunks: int = FILE_CHUNKS) -> None:
    """Writes ``pages`` (page_id, url, html). Payloads under ``least_bytes`` are stored each time; ``date`` is that of the capture."""
    shared = dictionary(pages, date)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(shared) if shared else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=known)
        lead = struct.pack("<II", DICTIONARY, len(shared)) + shared if shared else b""
        made, size, written = [lead], 0, 0
        for batch in batches:
            for r in batch.to_pylist():
                made.append(writer.compress(record(r["page_id"], r["url"], (r["html"] or "").encode(), r["first"], r["revisit"], date)))
                size += len(made[-1])
                if size >= chunk_bytes:
                    yield pa.RecordBatch.from_pydict({"chunk": pa.array([b"".join(made) + LINE_END], pa.binary())})
                    written += 1
                    made, size = [] if written % file_chunks else [lead], 0
        if size:
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([b"".join(made) + LINE_END], pa.binary())})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = (F.octet_length("html") >= least_bytes) & F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")), F.lit(False))
    write_chunks(rows.join(firsts, "digest").select("page_id", "url", "html", "first", revisit.alias("revisit")).mapInArrow(compress, "chunk binary"),
                 folder, file_chunks)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record; revisits have no payload."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"].cast(pa.large_binary()):
                rows, size = [], 0
                for found in records(memoryview(archive.as_buffer())):
                    rows.append(parse(found))
                    size += len(found)
                    if size >= 2**24:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return read_files(spark, folder).mapInArrow(read, schema)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in a new shared folder and returns what the archives hold."""
    archives = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
