"""Web pages in WARC archives that can be read record by record.

Each archive is a bundle of Zstandard frames of about a megabyte of records. A frame can be
unpacked without the others, and a table at the bundle's end lists the size of every frame (the
seekable format; any Zstandard reader unpacks the whole file and skips the table). An index
maps each record to its bundle, its frame and its place in the unpacked frame.

Of pages with equal content only the first is stored as a ``response``; the others are ``revisit``
records that refer to it.

Tasks write bundles straight to a shared folder, under new names. The index is written by Spark
and names only the bundles of tasks that succeeded, so a bundle that a lost executor left half
written is never read.
"""

from __future__ import annotations

import re
import struct
import sys
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import slices
from ledgerflow.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast
from ledgerflow.session import fresh_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Shorter contents are stored each time.
LEAST_SHARED_BYTES = 100
#: Groups of equal pages above one in so many of all rows are joined without a shuffle.
HEAVY_SHARE = 10_000

# The seekable format: a skippable frame of (packed size, unpacked size) pairs and a footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = "<IBI"
FOOTER_BYTES = struct.calcsize(FOOTER)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "id BIGINT, bundle STRING, frame INT, offset BIGINT, length BIGINT"
RECORD = ("id BIGINT, record_type STRING, target STRING, refers_to BIGINT, payload_bytes BIGINT,"
          " payload_digest STRING, payload BINARY")


def _opened(path: str):
    """The file system of a path or URI, and the path there."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


# ---------------------------------------------------------------- records

def warc_record(page: int, target: str | None, digest: str, size: int, refers_to: int | None,
                payload: bytes, written: str) -> bytes:
    """One record; a revisit has no payload but carries its size and digest."""
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", written),
               # a header is one line
               ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", _escaped, target) if target else None),
               ("WARC-Payload-Digest", f"sha256:{digest}"), ("Payload-Length", size)]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
        payload = b""
    headers += [("Content-Type", "text/html"), ("Content-Length", len(payload))]
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers if v is not None), "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def _escaped(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"


def parse_record(record: bytes) -> tuple:
    """A record's fields in the order of the ``RECORD`` schema."""
    head, payload = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = payload[:int(fields["Content-Length"])]
    page, first = (int(fields[k][10:-1]) if k in fields else None
                   for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (page, fields["WARC-Type"], fields.get("WARC-Target-URI"), first,
            int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].partition(":")[2],
            payload if first is None else None)


# ---------------------------------------------------------------- bundles

class BundleWriter:
    """Writes records to bundles below a folder and tells where each one lies."""

    def __init__(self, folder: str, frame_bytes: int, bundle_bytes: int) -> None:
        import zstandard
        self.system, self.path = _opened(folder)
        self.folder, self.compressor = folder, zstandard.ZstdCompressor(level=3)
        self.frame_bytes, self.bundle_bytes = frame_bytes, bundle_bytes
        self.file, self.name, self.frames = None, "", []
        self.held: list[bytes] = []
        self.held_bytes = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, offset in the frame and length of the record."""
        if self.file is None:
            self.name = f"{uuid.uuid4().hex}.warc.zst"
            self.file, self.frames = self.system.open_output_stream(f"{self.path}/{self.name}",
                                                                    compression=None), []
        place = (f"{self.folder}/{self.name}", len(self.frames), self.held_bytes, len(record))
        self.held.append(record)
        self.held_bytes += len(record)
        if self.held_bytes >= self.frame_bytes:
            self.end_frame()
            if sum(packed for packed, _ in self.frames) >= self.bundle_bytes:
                self.close()
        return place

    def end_frame(self) -> None:
        if self.held:
            packed = self.compressor.compress(b"".join(self.held))
            self.file.write(packed)
            self.frames.append((len(packed), self.held_bytes))
            self.held, self.held_bytes = [], 0

    def close(self) -> None:
        """Ends the bundle with its table of frames."""
        self.end_frame()
        if self.file is not None:
            table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
            table += struct.pack(FOOTER, len(self.frames), 0, SEEKABLE)
            self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            self.file.close()
            self.file = None


class BundleReader:
    """Unpacks single frames of bundles; the last bundle and frame stay at hand."""

    def __init__(self) -> None:
        import zstandard
        self.unpacker = zstandard.ZstdDecompressor()
        self.bundle = self.frame = self.file = None

    def open(self, bundle: str) -> None:
        if self.file is not None:
            self.file.close()
        system, path = _opened(bundle)
        self.file, self.bundle, self.frame = system.open_input_file(path), bundle, None
        end = self.file.size()
        count, _, magic = struct.unpack(
            FOOTER, self.file.read_at(FOOTER_BYTES, end - FOOTER_BYTES))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no table of frames")
        table = self.file.read_at(8 * count, end - FOOTER_BYTES - 8 * count)
        self.starts, at = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.starts.append((at, packed))
            at += packed

    def record(self, bundle: str, frame: int, offset: int, length: int) -> bytes:
        if bundle != self.bundle:
            self.open(bundle)
        if frame != self.frame:
            start, packed = self.starts[frame]
            self.content = self.unpacker.decompress(self.file.read_at(packed, start))
            self.frame = frame
        return self.content[offset:offset + length]


# ---------------------------------------------------------------- jobs

def _write(folder: str, written: str, frame_bytes: int, bundle_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = BundleWriter(folder, frame_bytes, bundle_bytes)
        for batch in batches:
            for part in slices(batch, "payload"):
                ids = part.column("id").to_pylist()
                rows = zip(ids, *(part.column(c).to_pylist() for c in
                                  ("target", "digest", "size", "refers_to", "payload")))
                places = [bundles.add(warc_record(*row, written)) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *map(pa.array, zip(*places))],
                    ["id", "bundle", "frame", "offset", "length"]).cast(pa.schema(
                        [("id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                         ("offset", pa.int64()), ("length", pa.int64())]))
        bundles.close()
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORD.split(", ")]
    bundles = BundleReader()
    for batch in batches:
        rows, size = [], 0
        for place in zip(*(batch.column(c).to_pylist()
                           for c in ("bundle", "frame", "offset", "length"))):
            rows.append(parse_record(bundles.record(*place)))
            size += place[-1]
            if size >= FRAME_BYTES:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)


def _first_of_equals(pages: DataFrame, max_rows: int) -> DataFrame:
    """The pages with the id of the first one of equal content (``first``, null for unique ones).

    The join needs no shuffle of the contents while the repeated ones fit a broadcast. Beyond
    that only large groups do, of which there are at most ``HEAVY_SHARE``.
    """
    groups = (pages.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    if fits_broadcast(groups, max_rows):
        return pages.join(F.broadcast(groups.drop("copies")), "digest", "left")
    heavy = F.col("copies") > pages.count() // HEAVY_SHARE
    large = groups.where(heavy).select("digest", F.col("first").alias("of_large"))
    small = groups.where(~heavy).select(F.col("digest").alias("key"), "first")
    # members of large groups are settled; their ids spread them over the second join's tasks
    settled = pages.join(F.broadcast(large), "digest", "left").withColumn(
        "key", F.when(F.col("of_large").isNull(), F.col("digest"))
        .otherwise(F.col("id").cast("string")))
    return (settled.join(small, "key", "left")
            .withColumn("first", F.coalesce("of_large", "first")).drop("key", "of_large"))


def write_archives(pages: DataFrame, folder: str | None = None, id_column: str = "page_id",
                   payload_column: str = "html", target_column: str | None = "url",
                   frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Writes one record a page and returns the index of all records.

    ``folder`` must be new and shared by all executors; by default it lies in the shared work
    folder. Null payloads count as empty. Ids must differ. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = folder or fresh_work_dir(spark, "archives")
    system, path = _opened(folder)
    system.create_dir(path)
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary")
    target = F.col(target_column).cast("string") if target_column else F.lit(None).cast("string")
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), target.alias("target"),
                        payload.alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload").cast("bigint")).withColumn(
        "digest", F.sha2("payload", 256))
    repeats = F.when(F.col("first") != F.col("id"), F.col("first"))
    placed = _first_of_equals(rows, max_rows).withColumn("refers_to", repeats)
    records = placed.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = fresh_work_dir(spark, "archive-index")
    (records.select("id", "target", "digest", "size", "refers_to", "payload")
     .mapInArrow(_write(folder, written, frame_bytes, bundle_bytes), INDEX)
     .write.parquet(index))
    return spark.read.schema(INDEX).parquet(index).withColumnRenamed("id", id_column)


def read_records(index: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The records that an index, or any selection of its rows, points to.

    Each frame is unpacked once for neighbouring rows; sort a scattered selection by bundle and
    frame. Revisits have no ``payload``, but the size and digest of the one they refer to.
    """
    return (index.select("bundle", "frame", "offset", "length").mapInArrow(_read, RECORD)
            .withColumnRenamed("id", id_column))
