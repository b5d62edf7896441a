"""Packs tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. What is left of a document after its
full windows goes to the fullest window that can take it. When none can, the fullest window
is topped up with a first part of the piece, or closed as it is if the gap is very small.
The windows still open at a partition's end are packed together in a second, much smaller
pass, whose last windows are poured into each other.

Every document ends in ``end_id``, null and empty texts too, so each has one token at least.
Every token lies in exactly one piece. Only the last sequence of each task of the second pass
can hold much padding. Memory per task is the open windows and one slice of texts. Ids may
repeat; columns other than the two named ones are ignored.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import slices
from ledgerflow.session import fresh_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ID_BYTES = 4
OPEN_WINDOWS = 64
#: A gap below this many tokens is left as padding.
SMALL_GAP = 8
#: Left-over windows that one task of the second pass takes, at most about.
MERGED_WINDOWS = 20_000
PIECES = ("id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT,"
          " sequence_id BIGINT, offset BIGINT, open BOOLEAN")
COLUMNS = [x.split()[0] for x in PIECES.split(", ")]


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers.

    Special tokens that a text spells out, such as crawled end-of-text marks, get their own ids.
    """

    #: How byte-level BPE cuts a text before merging.
    PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
               r"|\s+(?!\S)|\s+")

    def __init__(self, path: str) -> None:
        import tiktoken
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        # the file spells printable bytes as themselves and the others from U+0100 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain}
        byte |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - {*plain}))}
        # ids grow in the order of merging, so they serve as ranks
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in tokenizer["model"]["vocab"].items()
                 if token not in special and all(c in byte for c in token)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=self.PATTERN,
                                          mergeable_ranks=ranks, special_tokens=special)

    def of(self, texts: list[str]) -> list[bytes]:
        encode = self.encoding.encode_to_numpy
        return [encode(t, allowed_special="all").astype("<u4", copy=False).tobytes()
                for t in texts]


class Packer:
    """Best-fit placing into a fixed number of open windows."""

    def __init__(self, length: int, windows: int, sequence: int) -> None:
        self.length, self.most, self.sequence = length, windows, sequence
        self.windows: list[list] = []  # [used, pieces]
        self.out: list[tuple] = []

    def close(self, pieces: list[tuple], is_open: bool = False) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // ID_BYTES
            self.out.append((doc, start, n, ids, total, self.sequence, offset, is_open))
            offset += n
        self.sequence += 1

    def add(self, doc: int, start: int, ids: bytes, total: int) -> None:
        full = self.length * ID_BYTES
        while len(ids) >= full:
            self.close([(doc, start, ids[:full], total)])
            start, ids = start + self.length, ids[full:]
        while ids:
            n = len(ids) // ID_BYTES
            fitting = [w for w in self.windows if w[0] + n <= self.length]
            if fitting:
                window = max(fitting, key=lambda w: w[0])
            elif len(self.windows) < self.most:
                window = [0, []]
                self.windows.append(window)
            else:
                window = max(self.windows, key=lambda w: w[0])
                n = self.length - window[0]
                if n < SMALL_GAP:
                    self.windows.remove(window)
                    self.close(window[1])
                    continue
            window[0] += n
            window[1].append((doc, start, ids[:n * ID_BYTES], total))
            start, ids = start + n, ids[n * ID_BYTES:]
            if window[0] == self.length:
                self.windows.remove(window)
                self.close(window[1])

    def pour(self) -> None:
        """Closes all windows, each filled from the next ones."""
        pieces = [p for w in sorted(self.windows, key=lambda w: -w[0]) for p in w[1]]
        self.windows, self.most = [], 1
        for piece in pieces:
            while piece:
                room = self.length - (self.windows[0][0] if self.windows else 0)
                doc, start, ids, total = piece
                self.add(doc, start, ids[:room * ID_BYTES], total)
                rest = ids[room * ID_BYTES:]
                piece = (doc, start + room, rest, total) if rest else None
        for window in self.windows:
            self.close(window[1])
        self.windows = []

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.out)) or [()] * len(COLUMNS)
        self.out = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                 pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          COLUMNS)


def _pack_texts(tokenizer: str, length: int, windows: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TokenIds(tokenizer), end_id.to_bytes(ID_BYTES, "little")
        packer = Packer(length, windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("id").to_pylist(), encoder.of(texts)):
                    packer.add(doc, 0, ids + end, len(ids) // ID_BYTES + 1)
                yield packer.taken()
        for _, pieces in packer.windows:
            packer.close(pieces, is_open=True)
        yield packer.taken()
    return run


def _pack_pieces(length: int, windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # numbers above those of the first pass
        packer = Packer(length, windows, (1 << 56) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist()
                             for c in ("id", "start", "ids", "doc_tokens"))):
                packer.add(*row)
            yield packer.taken()
        packer.pour()
        yield packer.taken()
    return run


def pack_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id",
                   text_column: str = "text", length: int = 2048, end_id: int = 1,
                   windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece: its document, first token, length, ids, sequence and offset there.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every executor.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).alias("text"))
    path = fresh_work_dir(spark, "packed-pieces")
    (texts.mapInArrow(_pack_texts(tokenizer, length, windows, end_id), PIECES)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.schema(PIECES).parquet(path)
    left = pieces.where("open")
    count = left.select("sequence_id").distinct().count()
    merged = (left.repartition(1 + count // MERGED_WINDOWS, "sequence_id")
              .sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(_pack_pieces(length, windows), PIECES))
    return (pieces.where("not open").union(merged).drop("open")
            .withColumnRenamed("id", id_column))
