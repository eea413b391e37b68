"""Packing of tokenized documents into sequences of one length, in one pass and bounded memory.

Each partition keeps a fixed number of open windows.  A document's last piece
(what is left after its full windows) goes where it fits best.  When it fits
nowhere, the fullest window is filled up with the start of the piece and
emitted, and the rest opens a new window.  The windows still open at the end of
the partitions are merged in groups, so each group leaves one short sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.byte_tokens import load
from starcast.llm.shared import written

LENGTH = 2048
OPEN_WINDOWS = 16
END_ID = 1
#: Texts tokenized and rows emitted at a time.
CHUNK = 256
#: Partitions whose last windows are merged by one task.
MERGED = 64
#: Sequences made by merging are numbered from here.
MERGED_ID = 1 << 60

FIELDS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens)``, ids being 4 bytes each."""

    def __init__(self, length: int, open_windows: int, first_id: int) -> None:
        self.length, self.open_windows, self.next_id = length, open_windows, first_id
        self.windows: list[tuple[int, list]] = []

    def add(self, doc_id: object, start: int, ids: bytes, doc_tokens: int) -> Iterator[tuple]:
        """Place a piece of any length; yield the pieces of windows that are now full."""
        size = len(ids) // 4
        while size >= self.length:
            yield from self._emit([(doc_id, start, ids[: 4 * self.length], doc_tokens)])
            ids, start, size = ids[4 * self.length :], start + self.length, size - self.length
        if not size:
            return
        fitting = [w for w in self.windows if w[0] + size <= self.length]
        if fitting:
            used, pieces = best = max(fitting, key=lambda w: w[0])
            self.windows.remove(best)
        elif len(self.windows) < self.open_windows:
            used, pieces = 0, []
        else:
            used, pieces = fullest = max(self.windows, key=lambda w: w[0])
            self.windows.remove(fullest)
            room = self.length - used
            yield from self._emit([*pieces, (doc_id, start, ids[: 4 * room], doc_tokens)])
            ids, start, size, used, pieces = ids[4 * room :], start + room, size - room, 0, []
        pieces.append((doc_id, start, ids, doc_tokens))
        if used + size == self.length:
            yield from self._emit(pieces)
        else:
            self.windows.append((used + size, pieces))

    def _emit(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids) // 4, ids, doc_tokens, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def rest(self) -> Iterator[tuple]:
        """The pieces of the windows still open, as sequences of their own."""
        for _, pieces in self.windows:
            yield from self._emit(pieces)
        self.windows = []


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, f.type) for values, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema
        )

    for row in rows:
        held.append(row)
        if len(held) >= CHUNK * 4:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _schema(id_type: pa.DataType) -> pa.Schema:
    long = pa.int64()
    types = [id_type, long, long, pa.binary(), long, long, long]
    return pa.schema(list(zip(("doc_id", *(f.split()[0] for f in FIELDS.split(", "))), types, strict=True)))


def pack(
    docs: DataFrame, tokenizer: str, length: int = LENGTH, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID
) -> DataFrame:
    """The pieces of all documents with their ids and their places in the sequences.

    Each row is one piece: ``start`` and ``length`` count its document's tokens,
    ``ids`` holds 32-bit little-endian integers.  A document's tokens are those
    of its whole text (none if null) and then ``end_id``.  Repeated rows are
    packed as often as they occur; an empty table gives no sequence.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 32)
        coder, end = load(tokenizer), np.array([end_id], "<u4").tobytes()

        def rows(first: pa.RecordBatch) -> Iterator[tuple]:
            for batch in chain([first], batches):
                for at in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(at, CHUNK)
                    texts = pc.fill_null(part.column(1), "").to_pylist()
                    for doc_id, ids in zip(part.column(0).to_pylist(), coder.encode(texts), strict=True):
                        yield from packer.add(doc_id, 0, ids + end, len(ids) // 4 + 1)
            for piece in packer.rest():
                yield (*piece[:5], None, None)

        first = next(batches, None)
        if first is not None:
            yield from _batches(rows(first), _schema(first.schema.field(0).type))

    def merge(table: pa.Table) -> pa.Table:
        group = table.column("group")[0].as_py()
        packer = Packer(length, 1, MERGED_ID + (group << 32))
        schema = _schema(table.schema.field("doc_id").type)
        pieces = zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")), strict=True)
        # A generator, so that the last window is read only after all pieces are placed.
        rows = (row for source in (chain.from_iterable(packer.add(*p) for p in pieces), packer.rest()) for row in source)
        return pa.Table.from_batches(_batches(rows, schema), schema)

    texts = docs.select("doc_id", F.col("text").cast("string"))
    placed = texts.mapInArrow(place, f"doc_id {kind}, {FIELDS}").withColumn("part", F.spark_partition_id())
    placed = written(placed, "packed")
    left = placed.where("sequence_id is null").withColumn("group", F.floor(F.col("part") / MERGED).cast("long"))
    merged = left.groupBy("group").applyInArrow(merge, f"doc_id {kind}, {FIELDS}")
    return placed.where("sequence_id is not null").drop("part").unionByName(merged)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
