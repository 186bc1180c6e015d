"""Write documents as packed token-id matrices for training.

Each task packs the documents it reads with best-fit decreasing: pieces go,
longest first, into the fullest sequence that still has room, which a segment
tree over free capacities finds in logarithmic time.  Documents longer than a
sequence are split, never cut short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.packing import cut_points
from tidemark.llm.tokens import read_tokenizer, text_encoder
from tidemark.llm.words import short_batches, text_slices
from tidemark.session import scratch_path

#: Tokens a task holds before it packs and writes them.
GROUP_TOKENS = 2_000_000
SCHEMA = ("doc_ids array<bigint>, starts array<bigint>, cu_lengths array<int>, n_tokens int, "
          "ids binary, positions binary")


class CapacityTree:
    """Sequences by free capacity; finds the least capacity that is enough."""

    def __init__(self, capacity: int):
        self.base = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.base)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, room: int) -> None:
        node = self.base + room
        self.filled[node] = bool(self.sequences[room])
        while node > 1:
            node >>= 1
            self.filled[node] = self.filled[2 * node] | self.filled[2 * node + 1]

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        if len(self.sequences[room]) == 1:
            self._refresh(room)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room >= size, or None."""
        node = self.base + size
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.base:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.base
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self._refresh(room)
        return room, sequence


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack sizes into sequences; returns the indices of the pieces in each."""
    tree, packed = CapacityTree(capacity), []
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        if (found := tree.take(sizes[piece])) is None:
            found = capacity, len(packed)
            packed.append([])
        room, sequence = found
        packed[sequence].append(piece)
        if room > sizes[piece]:
            tree.add(room - sizes[piece], sequence)
    return packed


def _pack(length: int, end_id: int, pad_id: int, tokenizer):
    def rows(pieces):
        out = []
        for members in best_fit_decreasing([len(ids) for _, _, ids in pieces], length):
            sizes = [len(pieces[k][2]) for k in members]
            matrix, positions = np.full(length, pad_id, "<u4"), np.zeros(length, "<u4")
            ends = np.cumsum([0, *sizes])
            for k, at, size in zip(members, ends, sizes):
                matrix[at:at + size] = pieces[k][2]
                positions[at:at + size] = np.arange(size)
            out.append(([pieces[k][0] for k in members], [pieces[k][1] for k in members], ends.tolist(),
                        int(ends[-1]), matrix.tobytes(), positions.tobytes()))
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary()]
        names = ["doc_ids", "starts", "cu_lengths", "n_tokens", "ids", "positions"]
        columns = list(zip(*out))
        for at in range(0, len(out), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 1000], t) for c, t in zip(columns, kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer.value), np.array([end_id], np.uint32).tobytes()
        pieces, held = [], 0
        for batch in text_slices(batches, 1):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, np.uint32)
                for start, size in cut_points(len(ids), length):
                    pieces.append((doc_id, start, ids[start:start + size]))
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield from rows(pieces)
                    pieces, held = [], 0
        if pieces:
            yield from rows(pieces)

    return pack


def write_packed_sequences(docs: DataFrame, path: str | None = None, length: int = 2048, end_id: int = 1,
                           pad_id: int = 0, tokenizer: str | None = None, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Tokenize, pack and write documents; returns the written table.

    One row per sequence: the documents in it (doc_ids) with the tokens each
    had in earlier sequences (starts), cumulative segment lengths from 0
    (cu_lengths), tokens without padding (n_tokens), and two rows of `length`
    little-endian unsigned 32-bit numbers: token ids, padded with `pad_id`,
    and positions, which restart at 0 with each segment.  Every document ends
    with `end_id`; null and empty texts are that id alone.  Files go to `path`
    or to the session's shared scratch folder.
    """
    spark = docs.sparkSession
    short_batches(spark)
    path = path or scratch_path(spark, "packed-sequences")
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    packed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _pack(length, end_id, pad_id, content), SCHEMA)
    packed.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)
