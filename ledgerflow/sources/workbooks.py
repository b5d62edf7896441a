"""Landed workbooks as Spark DataFrames.

Landed files arrive as a table of ``path, modification_time, length, content``
(the shape ``spark.read.format("binaryFile")`` produces). A zip archive cannot
be split, so a workbook is the unit of parallelism: the file rows are spread
over tasks and decoded on executors with ``mapInArrow``, in bounded Arrow
batches. Everything after decoding — gating, quarantine, typing, loading —
is ordinary DataFrame work.

Decoding binds cells to columns per file, in the same task that reads the
file, so the 0-based row position within the file comes out without a
shuffle or a window over all of a file's rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources import xlsx
from ledgerflow.sources.xlsx import (
    NOT_A_WORKBOOK,
    WRONG_WIDTH,
    Workbook,
    WorkbookError,
    repair_archive,
)

# Executors need the decoder but need not have this package installed: its
# functions travel with each task, pickled by value.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCK_FILE_PREFIX = "~$"
REPAIR_OUTPUT_SUFFIX = "_temp.xlsx"
# Output rows per Arrow batch. Input files per batch follow
# spark.sql.execution.arrow.maxRecordsPerBatch; lower it when landed files are large.
BATCH_ROWS = 4096
# Bytes of text and file contents from which a batch is sent on.
BATCH_BYTES = 64 << 20

# Call-log export layout: sheet, 1-based header row, and the columns bound by position.
CALL_SHEET = "TDSheet"
CALL_HEADER_ROW = 8
CALL_COLUMNS = ["link", "importance", "incoming", "description", "topic", "comment", "number",
                "product_amount"]

# Partner-list layout: sheet, header row, and columns A and B bound by position.
PARTNER_SHEET = "Sheet1"
PARTNER_HEADER_ROW = 1
PARTNER_COLUMNS = ["partner", "partner_code"]

DECODED_SCHEMA = ("path string, accepted boolean, reason string, named_columns bigint, "
                  "index bigint, cells array<string>")
CELLS_SCHEMA = "path string, sheet string, row bigint, col bigint, value string"
REPAIRED_SCHEMA = "path string, repaired boolean, error string, content binary"
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


# ---------------------------------------------------------------- names and manifests

def file_name(path: str | Column = "path") -> Column:
    """The text after the last ``/`` of a path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"[^/]*$", 0)


def folder_of(path: str | Column = "path") -> Column:
    """The path up to (not including) its last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def is_lock_file(path: str | Column = "path") -> Column:
    """True for editor lock files (``~$…``), which are never workbooks."""
    return file_name(path).startswith(LOCK_FILE_PREFIX)


def is_loadable(path: str | Column = "path") -> Column:
    """False for editor lock files (``~$…``) and earlier repair outputs (``…_temp.xlsx``)."""
    name = file_name(path)
    return ~name.startswith(LOCK_FILE_PREFIX) & ~name.endswith(REPAIR_OUTPUT_SUFFIX)


def file_discovery(files: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """Loadable files whose name ends with the suffix (any case), with folder and name."""
    name = file_name("path")
    return (files.where(F.lower(name).endswith(suffix.lower()) & is_loadable("path"))
            .select("path", folder_of("path").alias("folder"), name.alias("name"),
                    "length", "modification_time"))


def landed_files(spark, folder: str, name_glob: str = "*.xlsx",
                 recursive: bool = True) -> DataFrame:
    """Files under a landing folder as rows of ``path, modification_time, length, content``.

    Spark's ``binaryFile`` source lists the folder (and its batch subfolders
    when ``recursive``) on the driver and reads each file's bytes in the
    tasks; only the names matching ``name_glob`` are read. Lock files and
    repair outputs are filtered later by the loads.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", name_glob)
            .option("recursiveFileLookup", str(recursive).lower())
            .load(folder)
            .select("path", F.col("modificationTime").cast("timestamp_ntz")
                    .alias("modification_time"), "length", "content"))


def landing_stream(spark, folder: str, name_glob: str = "*.xlsx", recursive: bool = True,
                   max_files_per_trigger: int = 64) -> DataFrame:
    """A landing folder watched as a stream of ``path, modification_time, length, content``.

    The stream's checkpoint records which files were read, so each landed file
    is taken once across restarts; the streaming loads accept this directly.
    """
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", name_glob)
            .option("recursiveFileLookup", str(recursive).lower())
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "36500d")  # files that land with an old date count too
            .load(folder)
            .select("path", F.col("modificationTime").cast("timestamp_ntz")
                    .alias("modification_time"), "length", "content"))


def workbook_manifest(call_exports: DataFrame, partner_workbooks: DataFrame) -> DataFrame:
    """The landed workbooks a load would read, labelled by source; contents are not opened."""
    calls = file_discovery(call_exports).withColumn("source", F.lit("calls"))
    partners = file_discovery(partner_workbooks).withColumn("source", F.lit("partners"))
    return (calls.unionByName(partners)
            .select("source", "path", "folder", "name", "length", "modification_time"))


def spread_files(files: DataFrame) -> DataFrame:
    """Spreads file rows over at least as many tasks as the cluster has cores.

    Decoding is CPU-bound per file. A file table already split into enough scan
    partitions is left as it is; a small one is hash-partitioned by path.
    """
    slots = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= slots:
        return files
    return files.repartition(slots, "path")


# ---------------------------------------------------------------- executor-side decoding

def _batches(rows: Iterator[tuple], schema: pa.Schema, max_bytes: int = BATCH_BYTES
             ) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``BATCH_ROWS`` rows that end once they hold ``max_bytes``."""
    buf: list[tuple] = []
    held = 0
    for row in rows:
        buf.append(row)
        held += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if len(buf) >= BATCH_ROWS or held >= max_bytes:
            held = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(zip(*buf), schema)], schema=schema)
            buf = []
    if buf:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(zip(*buf), schema)], schema=schema)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """``(path, content)`` of each file, converting one file's bytes at a time."""
    for batch in batches:
        paths, contents = batch.column("path"), batch.column("content")
        for i in range(batch.num_rows):
            yield paths[i].as_py(), contents[i].as_py()


_DECODED_ARROW = pa.schema([("path", pa.string()), ("accepted", pa.bool_()),
                            ("reason", pa.string()), ("named_columns", pa.int64()),
                            ("index", pa.int64()), ("cells", pa.list_(pa.string()))])
_CELLS_ARROW = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("row", pa.int64()),
                          ("col", pa.int64()), ("value", pa.string())])
_REPAIRED_ARROW = pa.schema([("path", pa.string()), ("repaired", pa.bool_()),
                             ("error", pa.string()), ("content", pa.binary())])


def _sheet_rows(book: Workbook, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """Non-blank rows of a sheet as ``(row number, {col: text})``."""
    current, cells = None, {}
    for row, col, text in book.cells(sheet):
        if row != current:
            if cells:
                yield current, cells
            current, cells = row, {}
        cells[col] = text
    if cells:
        yield current, cells


def decode_file(path: str, data: bytes | None, sheet: str, header_row: int, width: int,
                by_header: bool) -> Iterator[tuple]:
    """Verdict row and, when accepted, data rows of one workbook (see ``decode_sheet``)."""
    try:
        if data is None:
            raise WorkbookError(NOT_A_WORKBOOK, "no content")
        book = Workbook(data)
        rows = _sheet_rows(book, sheet)
        header: dict[int, str] = {}
        pending = None
        for row_no, cells in rows:
            if row_no == header_row:
                header = cells
            if row_no > header_row:
                pending = (row_no, cells)
                break
        named = sorted(header)
        if by_header:
            positions = named
            if len(positions) != width:
                yield (path, False, WRONG_WIDTH, len(named), None, None)
                return
        else:
            positions = list(range(1, width + 1))
        out = []
        index = 0
        if pending is not None:
            for _, cells in _chain_one(pending, rows):
                out.append((path, True, None, len(named), index,
                            [cells.get(p) for p in positions]))
                index += 1
        yield (path, True, None, len(named), None, None)
        yield from out
    except WorkbookError as e:
        yield (path, False, e.reason, None, None, None)


def _chain_one(first, rest):
    yield first
    yield from rest


def _decode_batches(sheet: str, header_row: int, width: int, by_header: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for path, data in _files(batches)
                for r in decode_file(path, data, sheet, header_row, width, by_header))
        yield from _batches(rows, _DECODED_ARROW)
    return run


def _cells_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for path, data in _files(batches):
            try:
                book = Workbook(data)
                sheets = book.sheets
            except (WorkbookError, TypeError):
                continue  # a file that does not open gives no cells
            for sheet in sheets:
                try:
                    for row, col, text in book.cells(sheet):
                        yield path, sheet, row, col, text
                except WorkbookError:
                    continue  # a damaged sheet ends there; the other sheets still count
    yield from _batches(rows(), _CELLS_ARROW)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for path, data in _files(batches):
            try:
                fixed, renamed = repair_archive(data)
                yield path, renamed, None, fixed
            except Exception as e:  # any unreadable archive is reported, not raised
                yield path, False, f"{type(e).__name__}: {e}", None
    yield from _batches(rows(), _REPAIRED_ARROW)


# ---------------------------------------------------------------- DataFrame operators

def decode_sheet(files: DataFrame, sheet: str, header_row: int, width: int,
                 by_header: bool) -> DataFrame:
    """Decodes one sheet of every file into a verdict row plus bound data rows.

    Output (``DECODED_SCHEMA``): one row per file with ``index`` NULL carrying
    ``accepted``, ``reason`` and ``named_columns`` (non-empty header cells);
    for an accepted file, one row per non-blank sheet row below the header,
    with its 0-based ``index`` and ``cells`` bound by position. With
    ``by_header`` the columns are the non-empty header cells, which must be
    exactly ``width``; otherwise they are the first ``width`` columns.
    """
    return (spread_files(files.select("path", "content"))
            .mapInArrow(_decode_batches(sheet, header_row, width, by_header), DECODED_SCHEMA))


def workbook_sheet_cells(files: DataFrame) -> DataFrame:
    """One row per non-empty cell of every sheet of every readable workbook."""
    return spread_files(files.select("path", "content")).mapInArrow(_cells_batches, CELLS_SCHEMA)


def workbook_repair(files: DataFrame) -> DataFrame:
    """Loadable files with the misspelt shared-strings member renamed, in memory.

    Originals are untouched. A file that is not a zip gets NULL content and an
    error message.
    """
    loadable = files.where(is_loadable("path")).select("path", "content")
    return spread_files(loadable).mapInArrow(_repair_batches, REPAIRED_SCHEMA)


def bind_columns(decoded: DataFrame, names: list[str], source_col: str = "source_path") -> DataFrame:
    """Data rows of a decode as named columns, with the source path and row index."""
    return (decoded.where(F.col("index").isNotNull())
            .select(F.col("path").alias(source_col), "index",
                    *[F.col("cells")[i].alias(n) for i, n in enumerate(names)]))


def file_verdicts(decoded: DataFrame) -> DataFrame:
    """The per-file verdict rows of a decode."""
    return (decoded.where(F.col("index").isNull())
            .select("path", "accepted", "reason", "named_columns"))


def decode_call_exports(call_exports: DataFrame, width: int = len(CALL_COLUMNS)) -> DataFrame:
    """Decode of every loadable call-log export with ``width`` columns that have a header."""
    return decode_sheet(call_exports.where(is_loadable("path")), CALL_SHEET, CALL_HEADER_ROW,
                        width, by_header=True)


def decode_partner_workbooks(partner_workbooks: DataFrame) -> DataFrame:
    """Decode of every partner-list workbook but editor lock files, with the list's layout."""
    return decode_sheet(partner_workbooks.where(~is_lock_file("path")), PARTNER_SHEET,
                        PARTNER_HEADER_ROW, len(PARTNER_COLUMNS), by_header=False)
