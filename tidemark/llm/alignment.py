"""Align the tokens of two tokenizers over the same texts, and weigh the links by corpus-wide counts.

Both tokenizers cover the same bytes, so offsets where tokens of both end cut
a text into groups: the keys that two dictionaries from end offset to token
index have in common.  Inside a group every pair of tokens whose bytes
overlap is a link.

No token of either tokenizer spans a space that follows another character,
so a text is aligned unit by unit (a space and what follows it), and frequent
units are looked up instead of aligned again.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import TextEncoder, read_tokenizer
from tidemark.llm.words import short_batches, text_slices
from tidemark.session import materialize

#: Unit alignments that a worker keeps before it starts afresh.
CACHED_UNITS = 300_000
#: Most frequent links whose counts every task holds; the others are joined.
KNOWN_LINKS = 1_000_000
#: Links a task gathers before it counts them.
FLUSH_LINKS = 4_000_000
_UNIT_END = re.compile(r"(?<=\S) ")


def shared_groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups (first, end) of tokens of both lists between offsets where tokens of both end."""
    index_a, index_b = ({end: i + 1 for i, end in enumerate(ends)} for ends in (ends_a, ends_b))
    groups, a, b = [], 0, 0
    for end in sorted(index_a.keys() & index_b.keys()):
        groups.append((a, index_a[end], b, index_b[end]))
        a, b = index_a[end], index_b[end]
    return groups


def overlapping(ends_a: list[int], ends_b: list[int], group: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """Index pairs of a group's tokens whose byte ranges overlap, in text order."""
    a, a_end, b, b_end = group
    pairs = []
    while a < a_end and b < b_end:
        pairs.append((a, b))
        step_a, step_b = ends_a[a] <= ends_b[b], ends_b[b] <= ends_a[a]
        a, b = a + step_a, b + step_b
    return pairs


class UnitAligner:
    """Aligns texts and remembers alignments of units.

    A unit's alignment is (tokens of A, of B, groups, groups as text, links
    as packed 64-bit id pairs), or None if B doesn't give its bytes back.  (A
    always does.)
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        self.model = TextEncoder(vocabulary).model
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.size_a = [len(self.model.decode_single_token_bytes(i)) for i in range(self.model.n_vocab)]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.pieces.get_piece_size()) for piece in [self.pieces.id_to_piece(i)]]
        if any(b" " in piece.lstrip(b" ") for piece in self.bytes_b):
            raise ValueError("pieces must not run over the end of a word")
        self.known: dict[str, tuple[int, int, int, bytes, bytes] | None] = {}

    def align_unit(self, unit: str, a: list[int], b: list[int]) -> tuple[int, int, int, bytes, bytes] | None:
        raw, covered = unit.encode(), [self.bytes_b[i] for i in b]
        if b"".join(covered) != raw:
            return None
        ends_a = list(accumulate(map(self.size_a.__getitem__, a)))
        ends_b = list(accumulate(map(len, covered)))
        groups = shared_groups(ends_a, ends_b)
        text = ";".join([f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:n]))}" for i, j, k, n in groups])
        links = array("q", [a[i] << 32 | b[k] for g in groups for i, k in overlapping(ends_a, ends_b, g)])
        return len(a), len(b), len(groups), text.encode(), links.tobytes()

    def align_texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Each text's tokens of A and of B, groups, digest of the groups and packed links."""
        cuts = [_UNIT_END.split(" " + text) if text else [] for text in texts]
        for units in cuts:
            units[1:] = [" " + unit for unit in units[1:]]
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        new = list({unit for units in cuts for unit in units} - self.known.keys())
        # B puts a space first itself, except before nothing
        space = [self.pieces.piece_to_id("▁")]
        pieces = [ids or space for ids in self.pieces.encode([unit[1:] for unit in new], num_threads=1)]
        self.known.update(zip(new, map(self.align_unit, new, map(self.model.encode_ordinary, new), pieces)))
        for units in cuts:
            found = list(map(self.known.__getitem__, units))
            if not found or None in found:
                yield 0, 0, 0, "", b""
                continue
            a, b, groups, text, links = zip(*found)
            yield sum(a), sum(b), sum(groups), hashlib.sha256(b";".join(text)).hexdigest(), b"".join(links)


@functools.lru_cache(maxsize=1)
def _aligner(vocabulary: str, pieces: bytes) -> UnitAligner:
    return UnitAligner(vocabulary, pieces)


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _align(tokenizers):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers.value)
        for batch in text_slices(batches, 2):
            rows = []
            for n_a, n_b, n_groups, digest, links in aligner.align_texts(batch.column(2).to_pylist()):
                kinds, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                rows.append((n_a, n_b, n_groups, len(links) // 8, digest, kinds, times.astype(np.int32)))
            *numbers, digests, kinds, times = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(x, pa.int64()) for x in numbers], pa.array(digests, pa.string()),
                 pa.array(kinds, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])

    return align


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (link, n): documents that hold each link, counted within the task as far as memory is bounded."""

    def flush(parts):
        links, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n"])

    parts, held = [], 0
    for batch in batches:
        parts.append(batch.column(0).flatten().to_numpy(zero_copy_only=False))
        held += len(parts[-1])
        if held >= FLUSH_LINKS:
            yield flush(parts)
            parts, held = [], 0
    if parts:
        yield flush(parts)


def _score(known_value):
    """Rows (row, n_best, count_sum, rest): sums over known links, and the other links with their times."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = known_value.value
        for batch in batches:
            links, times = batch.column(1), batch.column(2)
            sizes = np.diff(links.offsets.to_numpy())
            links, times = (x.flatten().to_numpy(zero_copy_only=False) for x in (links, times))
            row = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.minimum(np.searchsorted(known, links), max(0, len(known) - 1))
            found = known[at] == links if len(known) else np.zeros(len(links), bool)

            def total(of):
                out = np.zeros(batch.num_rows, np.int64)
                np.add.at(out, row[found], of)
                return pa.array(out)

            rest = pa.StructArray.from_arrays([pa.array(links[~found]), pa.array(times[~found])], ["link", "times"])
            ends = np.append(0, np.cumsum(np.bincount(row[~found], minlength=batch.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), total(times[found] * best[at[found]]), total(times[found] * counts[at[found]]),
                 pa.ListArray.from_arrays(pa.array(ends), rest)], ["row", "n_best", "count_sum", "rest"])

    return score


def align_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a SentencePiece model (B) over every text, a space put first.

    `vocabulary` and `pieces` name their files; by default both come from the
    folder that TOKENIZER_DIR names.  Returns one row per input row: doc_id,
    n_a and n_b (tokens), n_groups (runs between offsets where tokens of both
    end), n_links (pairs of tokens whose bytes overlap), groups_sha256
    (digest of the groups' ids, `a1,a2|b1;a3|b2`), count_sum (over links: how
    many documents hold that id pair linked) and n_best (links whose count is
    the highest that their A id has with any B id).

    Null and empty texts have no tokens, nor have texts whose bytes a
    tokenizer doesn't give back (such as those holding U+2581): zeros and an
    empty digest.  A repeated row is one more document.
    """
    spark = docs.sparkSession
    short_batches(spark)
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        tokenizers = spark.sparkContext.broadcast((read_tokenizer(vocabulary), f.read()))
    aligned = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                    F.col(text_col).alias("text"))
        .mapInArrow(_align(tokenizers), ALIGNED + ", links array<long>, times array<int>"), "aligned")

    counts = materialize(aligned.select("links").mapInArrow(_count_links, "link long, n long")
                         .groupBy("link").agg(F.sum("n").alias("n")), "link-counts")
    highest = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("n").alias("highest"))  # one row per id of A
    counts = materialize(counts.join(F.broadcast(highest), F.shiftright("link", 32) == F.col("a")).select(
        "link", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "weighed-links")
    top = counts.orderBy(F.desc("n"), "link").limit(KNOWN_LINKS).toArrow().sort_by("link")
    known = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("link", "n", "best")))

    sums = materialize(aligned.select("row", "links", "times").mapInArrow(
        _score(known), "row long, n_best long, count_sum long, rest array<struct<link: long, times: int>>"), "link-sums")
    rest = (sums.select("row", F.inline("rest")).join(counts, "link").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    sums = sums.drop("rest").union(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "row").drop("row")
