"""Pack documents into fixed-length sequences as a cutting-stock problem.

Documents are cut at the sequence length; what remains of each is a piece
shorter than a sequence.  Packing the pieces depends only on how many there
are of each length, so a linear program chooses how often to use each
pattern (a multiset of lengths that fits).  Its columns are generated: a
knapsack over the current prices finds the pattern that would help most,
until none does.  Whole uses are kept, the rest is packed greedily, and the
ranked pieces of each length take the patterns' places in order.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import read_tokenizer, text_encoder
from tidemark.llm.words import short_batches, text_slices
from tidemark.session import materialize

#: Length classes per sequence; pieces count as the upper end of their class.
CLASSES = 256
#: Relative distance to the linear program's bound at which column generation stops.
GAP = 2e-3
#: Pieces ranked together, and the most parts into which one length class is cut for ranking.
RANKED_ROWS, RANKED_PARTS = 1_000, 1_000


def cut_points(n_tokens: int, length: int) -> list[tuple[int, int]]:
    """(start, size) of the pieces of a document: full sequences and the rest."""
    return [(at, min(length, n_tokens - at)) for at in range(0, n_tokens, length)]


def _cut(length: int, end_id: int, tokenizer):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer.value), np.array([end_id], np.uint32).tobytes()
        for batch in text_slices(batches, 1):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for start, size in cut_points(len(ids) // 4, length):
                    rows.append((doc_id, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]), len(ids) // 4))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable multiset of sizes within the capacity, and its value."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        n = np.searchsorted(sizes, room, side="right")
        if n:
            gains = value[room - sizes[:n]] + prices[:n]
            k = int(gains.argmax())
            if gains[k] > value[room] + 1e-12:
                value[room], choice[room] = gains[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def solve_patterns(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns (uses, {size: pieces}) that hold exactly the demanded pieces of each size.

    Revised simplex on the covering program, started from one-size patterns.
    Any basis on the way is a feasible packing.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    wanted = np.array([demand[s] for s in sizes], float)
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1.0 / (capacity // sizes))
    uses = (inverse * wanted).sum(axis=1)
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + GAP:  # uses.sum() / value bounds the optimum from below
            break
        step = (inverse * pattern).sum(axis=1)
        rows = np.flatnonzero(step > 1e-9)
        out = rows[np.argmin(uses[rows] / step[rows])]
        columns[:, out] = pattern
        inverse[out] /= step[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        uses = np.maximum((inverse * wanted).sum(axis=1), 0)
    whole = np.floor(uses + 1e-6)
    while ((over := (columns * whole).sum(axis=1) - wanted) > 0.5).any():  # rounding let one use too many in
        whole[np.argmax(columns[np.argmax(over)] * (whole > 0))] -= 1
    found = [(int(n), {int(s): int(k) for s, k in zip(sizes, columns[:, j]) if k}) for j, n in enumerate(whole) if n]
    return found + pack_greedily(dict(zip(sizes.tolist(), np.rint(wanted - (columns * whole).sum(axis=1)).astype(int).tolist())), capacity)


def pack_greedily(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns for few pieces: fill each sequence with the largest that still fit, as often as supplies last."""
    found, left = [], {s: n for s, n in left.items() if n}
    while left:
        room, pattern = capacity, Counter()
        for size in sorted(left, reverse=True):
            if n := min(left[size], room // size):
                pattern[size] = n
                room -= n * size
        times = min(left[s] // n for s, n in pattern.items())
        found.append((times, dict(pattern)))
        left = {s: n for s, c in left.items() if (n := c - times * pattern[s])}
    return found


def pattern_places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (size, first rank, end rank, pieces per sequence, first sequence): where ranked pieces go."""
    places, taken, sequence = [], Counter(), 0
    for uses, pattern in patterns:
        for size, n in pattern.items():
            places.append((size, taken[size], taken[size] + uses * n, n, sequence))
            taken[size] += uses * n
        sequence += uses
    return places


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document's token ids to sequences of at most `length` tokens.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (CRC-32 of its ids as little-endian unsigned 32-bit
    numbers), doc_tokens (with the end id), sequence_id and offset (the
    piece's place in the sequence; the pieces of a sequence leave no gap).
    Null and empty texts are the end id alone.  `length` must be a multiple
    of CLASSES; `tokenizer` names a byte-level BPE file.
    """
    if length % CLASSES:
        raise ValueError(f"length must be a multiple of {CLASSES}")
    spark = docs.sparkSession
    short_batches(spark)
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    pieces = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            _cut(length, end_id, content),
            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
        .withColumn("size", F.ceil(F.col("length") / (length // CLASSES)).cast("int")), "pieces")
    demand = {r["size"]: r["n"] for r in pieces.groupBy("size").agg(F.count("*").alias("n")).collect()}
    parts = min(RANKED_PARTS, max(demand.values(), default=0) // RANKED_ROWS + 1)
    places = spark.createDataFrame(pattern_places(solve_patterns(demand, CLASSES)),
                                   "size int, low long, high long, per_sequence long, first_sequence long")

    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (parted.groupBy("size", "part").agg(F.count("*").alias("n"))
              .select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    inside = F.row_number().over(Window.partitionBy("size", "part").orderBy("doc_id", "start"))
    ranked = parted.withColumn("rank", inside - 1).join(counts, ["size", "part"]).withColumn(
        "rank", F.col("rank") + F.col("ahead"))
    placed = (ranked.join(F.broadcast(places), "size").filter("rank >= low and rank < high")
              .withColumn("sequence_id", F.col("first_sequence") + F.expr("(rank - low) div per_sequence")))
    earlier = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
