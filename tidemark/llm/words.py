"""Vectorised word and shingle hashing over Arrow string columns.

Words are maximal runs of bytes other than ASCII white space, with A-Z
lower-cased.  Every word becomes a 64-bit hash, so later steps work on NumPy
arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
TEXT_ROWS = 1_000
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Separators that leave only ASCII letters, digits and non-ASCII characters in words.
PUNCTUATION = np.arange(256) < 128
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False

_U = np.uint64
_ROOT = 0x9E3779B97F4A7C13
_random = np.random.RandomState(20240229)
_BYTE_CODE = _random.randint(0, 2**63 - 1, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_SLOT_CODE = _random.randint(0, 2**63 - 1, 64, dtype=np.int64).astype(_U) * _U(2) + _U(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U(27))
    h = h * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the root and of its inverse modulo 2**64, for n places at least."""
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        up = np.full(size, _ROOT, _U)
        down = np.full(size, pow(_ROOT, -1, 1 << 64), _U)
        up[0] = down[0] = 1
        _powers[size] = np.cumprod(up), np.cumprod(down)
    return _powers[size]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string array and the offsets of its rows; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[offsets[0]:offsets[-1]], offsets - offsets[0]


def short_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python at most TEXT_ROWS at a time, as whole texts are long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXT_ROWS:
        spark.conf.set(setting, str(TEXT_ROWS))


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most SLICE_BYTES of text in a column, or one row.

    This bounds the arrays made for a batch however long the texts are on average.
    """
    for batch in batches:
        offsets, at = string_buffers(batch.column(column))[1], 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
            end = min(batch.num_rows, max(end, at + 1))
            yield batch.slice(at, end - at)
            at = end


def word_hashes(texts: pa.Array, between: np.ndarray = WHITE_SPACE,
                letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and for each row the index of its first word (one more at the end).

    `between` marks the bytes that separate words.  With `letters`, only so
    many characters at the start of each word are hashed.
    """
    body, offsets = string_buffers(texts)
    n = len(body)
    if not n:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    hashes, firsts, at = [], [], 0
    while at < n:
        end = min(n, at + SLICE_BYTES)
        while end < n:  # end a slice where a word ends
            stops = np.flatnonzero(between[body[at:end]] | cut[at:end])
            if len(stops) and stops[-1] > 0:
                end = at + int(stops[-1])
                break
            end = min(n, end + SLICE_BYTES)
        part = body[at:end]
        inside = ~between[part]
        before = np.empty(len(part), bool)
        before[0] = False
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | cut[at:end]))
        if len(starts):
            after = np.empty(len(part), bool)
            after[-1] = False
            after[:-1] = inside[1:]
            ends = np.flatnonzero(inside & (~after | cut[at + 1:end + 1])) + 1
            if letters:
                heads = np.flatnonzero((part & 0xC0) != 0x80)  # bytes that begin a UTF-8 character
                limit = np.searchsorted(heads, starts) + letters
                ends = np.minimum(ends, np.append(heads, len(part))[np.minimum(limit, len(heads))])
            up, down = power_tables(len(part))
            sums = np.zeros(len(part) + 1, _U)
            np.cumsum(_BYTE_CODE[part] * up[:len(part)], out=sums[1:])
            hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
            firsts.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a string array, and first and end byte of every white-space word in it."""
    body, offsets = string_buffers(texts)
    inside = ~WHITE_SPACE[body]
    edge = np.zeros(len(body) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    return body, starts, ends


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words; a shorter list is one shingle, an empty one has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, _U)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _SLOT_CODE[k]
    return mix(total + _U(width))
