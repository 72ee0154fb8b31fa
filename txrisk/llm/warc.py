"""Web archives as seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each with some WARC records, and a
table of the frames' sizes at its end, itself a frame that decoders skip. Any record can
thus be read by decompressing one frame. Tasks write bundles under names of their own and
report what they hold; a bundle that no finished task reported is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.components import stored
from txrisk.session import ship_package, work_path

#: Bytes of records in a frame, and of frames in a bundle, before the next is begun.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
#: Marks of the Zstandard seekable format: a frame to skip, and the end of a seek table.
SKIPPED_FRAME, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1
#: What a revisit record says of itself: its payload is equal to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "page_id long, bundle string, frame int, start long, length long"


def opened(path: str, write: bool = False):
    """A file of any storage that Arrow knows by its address."""
    from pyarrow import fs

    storage, name = fs.FileSystem.from_uri(path)
    return storage.open_output_stream(name, compression=None) if write else storage.open_input_file(name)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A response holds the page as a server would send it. A revisit has no body; its headers keep digest and size of the payload."""
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = b"" if revisit else answer + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date),
        ("WARC-Target-URI", " ".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), *[("WARC-Profile", REVISIT_PROFILE)] * revisit,
        ("X-Payload-Length", len(payload)), ("X-Page-ID", "" if page_id is None else page_id), ("X-Refers-To-Page-ID", "" if refers_to is None else refers_to),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block)),
    ]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of the record that `data` begins with."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


class BundleWriter:
    """Writes records into one bundle; each gets its frame and its place there."""

    def __init__(self, path: str):
        import zstandard

        self.path, self.file, self.compressor = path, opened(path, write=True), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.held, self.size, self.written = [], 0, 0

    def add(self, data: bytes) -> tuple[int, int]:
        place = len(self.frames), self.size
        self.held.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.held:
            frame = self.compressor.compress(b"".join(self.held))
            self.file.write(frame)
            self.frames.append((len(frame), self.size))
            self.written += len(frame)
            self.held, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_END)
        self.file.write(struct.pack("<II", SKIPPED_FRAME, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        self.file = opened(path)
        size = self.file.size()
        self.file.seek(size - 9)
        n, _, end = struct.unpack("<IBI", self.file.read(9))
        if end != SEEK_TABLE_END:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(size - 9 - 8 * n)
        sizes = list(struct.iter_unpack("<II", self.file.read(8 * n)))
        self.starts = [0]
        for packed, _ in sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, i: int) -> bytes:
        import zstandard

        self.file.seek(self.starts[i])
        return zstandard.ZstdDecompressor().decompress(self.file.read(self.starts[i + 1] - self.starts[i]))

    def record(self, frame: int, start: int, length: int) -> tuple[dict[str, str], bytes]:
        return parse_record(self.frame(frame)[start : start + length])

    def close(self) -> None:
        self.file.close()


def with_references(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, html, refers_to, revisit): of equal payloads the one with the largest page_id is kept, the others refer to it.

    Payloads below `least_bytes`, and groups without any page_id, are all kept. If rows
    repeat the largest page_id, each of them is kept.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    # Only payloads that occur twice need a look-up, so this table is short.
    repeated = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null").select("digest", "kept")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("kept")) & F.col("kept").isNotNull(), F.lit(False))
    return rows.join(repeated, "digest", "left").select("page_id", "url", "html", F.when(revisit, F.col("kept")).alias("refers_to"), revisit.alias("revisit"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) into bundles below `folder`, which all executors share.

    Returns the index: page_id, bundle, frame, start and length of each record in its frame.
    """
    spark = pages.sparkSession
    ship_package(spark)
    spark.range(0).write.mode("append").parquet(f"{folder}/index-of-none")  # makes the folder

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []

        def finish():
            bundle.close()
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)], ["page_id", "bundle", "frame", "start", "length"])

        for batch in batches:
            for page_id, url, html, refers_to, revisit in zip(*batch.columns, strict=True):
                bundle = bundle or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                data = record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes() if html.as_buffer() else b"", refers_to.as_py(), revisit.as_py(), date)
                rows.append((page_id.as_py(), bundle.path, *bundle.add(data), len(data)))
                if bundle.written >= BUNDLE_BYTES:
                    yield finish()
                    bundle, rows = None, []
        if bundle:
            yield finish()

    return stored(with_references(pages, least_bytes).mapInArrow(write, _MANIFEST), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that `index` lists, read frame by frame: page_id, url, record_type, refers_to, payload_bytes, payload_digest and body.

    A body that doesn't match its digest fails the read.
    """
    ship_package(index.sparkSession)
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "body"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame, starts, lengths in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                reader, rows = BundleReader(path), []
                data = reader.frame(frame)
                reader.close()
                for start, length in zip(starts, lengths, strict=True):
                    headers, body = parse_record(data[start : start + length])
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and payload_digest(body) != digest:
                        raise ValueError(f"{path}, frame {frame}: a record doesn't match its digest")
                    number = lambda name: int(headers[name]) if headers[name] else None
                    rows.append((number("X-Page-ID"), headers["WARC-Target-URI"], kind, number("X-Refers-To-Page-ID"), number("X-Payload-Length"), digest, body))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("start", "length")).alias("records"))  # FRAME_BYTES at most
    frames = frames.select("bundle", "frame", "records.start", "records.length").repartition("bundle", "frame")
    return frames.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, body binary")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for bundles in the shared work folder."""
    path = work_path(spark, "llm", "archives", fresh=True)
    return path if "://" in path or path.startswith("/") else path.replace("file:", "file://", 1)
