"""Find and remove text that an earlier document already holds, by merging Burrows-Wheeler transforms.

Every string of `length` bytes contains grams of GRAM bytes; the one with the
smallest hash is its key.  Neighbouring strings mostly have the same key and
form a run.  Equal strings have equal keys, so runs can be compared key by
key, spread over all tasks:

1. Equal runs are resolved by their hashes: all but the smallest document
   hold repeated text.
2. Different runs of one key may still overlap.  Their bytes are gathered in
   buckets.  Shards of a bucket are sorted and transformed one by one, then
   merged by refining their interleaving one leading byte at a time, which
   also yields where neighbours differ.  Suffixes that still agree after
   `length` bytes are a repeated string, and its smallest document keeps it.

A key with very many runs (the end of a passage that a third of all documents
share, say) would overload a task.  Runs of such keys are cut into single
strings keyed by their own hash, which step 1 resolves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, power_tables, short_batches, string_buffers, text_slices
from tidemark.session import materialize

GRAM = 16
#: Strings in a run at most, so that a 64-bit mask has a bit for each.
RUN = 64
#: A key with more than this share of all runs, and more than so many, is cut up; there are fewer such keys than 1 / share.
HOT_SHARE, HOT_RUNS = 1 / 20_000, 100
#: Runs a task holds before it hands them on.
FLUSH_RUNS = 1_000_000
#: Runs in a bucket on average; merging one takes memory in proportion, and several tasks share an executor.
BUCKET_RUNS = 100_000
#: Bytes transformed at once, and the bits that hold a place among them.
SHARD_BYTES, PLACE_BITS = 1 << 20, 21
#: Stands after each run; no UTF-8 text has it.
END = 0xFF

_U = np.uint64
_BYTE_HASH = mix(np.arange(1, 257, dtype=_U)) | _U(1)


@dataclass
class Runs:
    """Runs of strings in a batch of texts: row, first byte, number of strings, key and hash of the run's bytes."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    content: np.ndarray


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def find_runs(body: np.ndarray, offsets: np.ndarray, length: int, hot: np.ndarray) -> Runs:
    """Cut all strings of `length` bytes that lie within one row into runs of equal key; `hot` keys are sorted."""
    n = len(body)
    if n < length:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.view(_U), none.view(_U))
    up, down = power_tables(n + 1)
    sums = np.zeros(n + 1, _U)
    np.cumsum(_BYTE_HASH[body] * up[:n], out=sums[1:])

    keys = _sliding(mix((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1]), length - GRAM + 1)
    left = np.zeros(n + 1, np.int64)  # rows' ends, each closing the strings that would run over it
    np.add.at(left, np.maximum(offsets[1:-1] - length + 1, 0), 1)
    np.add.at(left, offsets[1:-1], -1)
    inside = np.cumsum(left)[:len(keys)] == 0
    change = np.append(True, (keys[1:] != keys[:-1]) | ~inside[:-1])
    start = np.flatnonzero(inside & change)
    count = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True)) - start + 1

    single = np.isin(keys[start], hot) if len(hot) else np.zeros(len(start), bool)
    size = np.where(single, 1, RUN)
    parts = -(-count // size)
    whole = np.repeat(np.arange(len(start)), parts)
    nth = np.arange(len(whole)) - np.repeat(np.cumsum(parts) - parts, parts)
    first = start[whole] + nth * size[whole]
    count = np.minimum(size[whole], count[whole] - nth * size[whole])
    total = count + (length - 1)
    content = mix((sums[first + total] - sums[first]) * down[first] + total.astype(_U))
    return Runs(np.searchsorted(offsets, first, side="right") - 1, first, count,
                np.where(single[whole], content, keys[first]), content)


def _group_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for values in columns:
        fresh[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def _first_holders(key: np.ndarray, content: np.ndarray, doc: np.ndarray):
    """One entry per distinct run, with its smallest document; and (content, doc) of runs that repeat an earlier one."""
    by = np.lexsort((doc, content, key))
    key, content, doc = key[by], content[by], doc[by]
    starts = _group_starts(key, content)
    first = np.repeat(doc[starts], np.diff(starts, append=len(doc)))
    later = doc > first
    return key[starts], content[starts], doc[starts], content[later], doc[later]


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False)


def _count_keys(length: int):
    """Rows (key, n): keys with several runs in a task; under key null the task's number of runs."""

    def flush(parts):
        key, content = (np.concatenate(x) for x in zip(*parts))
        distinct = _first_holders(key, content, np.zeros(len(key), np.int64))[0]
        starts = _group_starts(distinct)
        n = np.diff(starts, append=len(distinct))
        often = n > 1
        keys = np.append(_U(0), distinct[starts][often]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys, mask=np.arange(len(keys)) == 0),
                                           pa.array(np.append(len(key), n[often]))], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in text_slices(batches, 1):
            runs = find_runs(*string_buffers(batch.column(1)), length, np.zeros(0, _U))
            parts.append((runs.key, runs.content))
            held += len(runs.key)
            if held >= FLUSH_RUNS:
                yield flush(parts)
                parts, held = [], 0
        if held:
            yield flush(parts)

    return count


def _post(length: int, plan):
    """Distinct runs of a task in blocks by bucket, and (in blocks without keys) runs that repeat within the task."""

    def flush(parts, buckets):
        key, content, doc, *later = _first_holders(*(np.concatenate(x) for x in zip(*parts)))
        bucket = (key % _U(buckets)).astype(np.int64)
        by = np.argsort(bucket, kind="stable")
        edges = _group_starts(bucket[by])
        cuts = [by[a:b] for a, b in zip(edges, np.append(edges[1:], len(by)))]
        rows = [(int(bucket[c[0]]), (key[c] >> _U(32)).astype(np.uint32).tobytes(), content[c].tobytes(), doc[c].tobytes())
                for c in cuts]
        if len(later[0]):
            rows.append((int(later[0][0] % _U(buckets)), b"", later[0].tobytes(), later[1].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "keys", "contents", "docs"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, buckets = plan.value
        parts, held = [], 0
        for batch in text_slices(batches, 1):
            runs = find_runs(*string_buffers(batch.column(1)), length, hot)
            parts.append((runs.key, runs.content, _doc_ids(batch)[runs.row]))
            held += len(runs.key)
            if held >= FLUSH_RUNS:
                yield flush(parts, buckets)
                parts, held = [], 0
        if held:
            yield flush(parts, buckets)

    return post


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, content, bucket): runs that repeat an earlier one (no bucket), and runs to compare byte by byte."""

    def rows(doc, content, bucket=None):
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(content.view(np.int64)), pa.array([bucket] * len(doc), pa.int64())],
            ["doc_id", "content", "bucket"])

    def compared(bucket, blocks):
        key, content, doc, later, later_doc = _first_holders(*(np.concatenate(x) for x in zip(*blocks)))
        yield rows(later_doc, later)
        starts = _group_starts(key)
        sizes = np.diff(starts, append=len(key))
        apart = np.repeat(np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts), sizes)
        yield rows(doc[apart], content[apart], bucket)

    current, blocks = None, []
    for batch in batches:
        for bucket, keys, content, doc in zip(*[c.to_pylist() for c in batch.columns]):
            content, doc = np.frombuffer(content, _U), np.frombuffer(doc, np.int64)
            if not keys:
                yield rows(doc, content)
                continue
            if bucket != current and blocks:
                yield from compared(current, blocks)
                blocks = []
            current = bucket
            blocks.append((np.frombuffer(keys, np.uint32), content, doc))
    if blocks:
        yield from compared(current, blocks)


def _matches(runs: Runs, lists: pa.ListArray, row_count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run the place of its content in its row's list (flattened), and whether it is there."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(_U) + mix(np.repeat(np.arange(row_count, dtype=_U), sizes))
    if not len(listed):
        return np.zeros(len(runs.row), np.int64), np.zeros(len(runs.row), bool)
    by = np.argsort(listed)
    sought = runs.content + mix(runs.row.astype(_U))
    at = by[np.minimum(np.searchsorted(listed, sought, sorter=by), len(listed) - 1)]
    return at, listed[at] == sought


def _gather(length: int, plan):
    """Bytes of the runs to compare, by bucket: rows (bucket, text, docs, contents)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            body, offsets = string_buffers(batch.column(1))
            runs = find_runs(body, offsets, length, plan.value[0])
            at, found = _matches(runs, batch.column(2), batch.num_rows)
            chosen = np.flatnonzero(found)
            chosen = chosen[np.unique(at[chosen], return_index=True)[1]]
            if not len(chosen):
                continue
            bucket = batch.column(3).flatten().to_numpy(zero_copy_only=False)[at[chosen]]
            by = np.argsort(bucket, kind="stable")
            chosen, bucket = chosen[by], bucket[by]
            doc, raw, end = _doc_ids(batch)[runs.row[chosen]], body.tobytes(), bytes([END])
            spans = list(zip(runs.start[chosen].tolist(), (runs.start + runs.count + length - 1)[chosen].tolist()))
            edges = _group_starts(bucket).tolist()
            rows = [(int(bucket[a]), b"".join([raw[i:j] + end for i, j in spans[a:b]]), doc[a:b].tobytes(),
                     runs.content[chosen[a:b]].tobytes()) for a, b in zip(edges, [*edges[1:], len(bucket)])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "text", "docs", "contents"])

    return gather


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rotations of a text (their first positions) and its Burrows-Wheeler transform, by prefix doubling.

    Equal rotations (of a periodic text) stay in text order.  Places and
    ranks take PLACE_BITS, so that whole sort keys fit in 64 bits.
    """
    n, known, place = len(text), 5, np.arange(len(text), dtype=_U)
    if n >> PLACE_BITS:
        raise ValueError("the text is too long to transform at once")
    key = np.zeros(n, _U)
    for k in range(known):
        key = key << _U(8) | np.roll(text, -k)
    while True:
        ordered = np.sort(key << _U(PLACE_BITS) | place)
        order, key = ordered & _U((1 << PLACE_BITS) - 1), ordered >> _U(PLACE_BITS)
        rank = np.empty(n, _U)
        rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
        if rank[order[-1]] == n - 1 or known >= n:
            return order.astype(np.int64), text[order.astype(np.int64) - 1]
        key = rank << _U(PLACE_BITS) | np.roll(rank, -known)
        known *= 2


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms so that their suffixes are sorted by their first `depth` bytes.

    Returns the merged order (places in the concatenated transforms) and
    flags that mark where a suffix differs from the one before it within
    `depth` bytes.  Each round moves every suffix a few bytes back in its
    text, which sorts by as many more leading bytes; nothing is compared
    again.
    """
    size = np.cumsum([0, *map(len, transforms)])
    before = np.concatenate(transforms)
    back = np.empty(len(before), np.int32)  # place of each suffix's predecessor, within its own transform
    for part, low in zip(transforms, size):
        back[low + np.argsort(part, kind="stable")] = np.arange(low, low + len(part), dtype=np.int32)
    bits = len(before).bit_length()
    place = np.arange(len(before), dtype=_U)
    order, block, done, stride = np.arange(len(before), dtype=np.int32), np.zeros(len(before), np.int32), 0, 0
    while done < depth:
        if stride != min((64 - bits) // 8, depth - done):  # the bytes before each suffix, and the suffix they begin
            stride = min((64 - bits) // 8, depth - done)
            symbols, target = before.astype(_U), back
            for k in range(1, stride):
                symbols |= before[target].astype(_U) << _U(8 * k)
                target = back[target]
        ordered = np.sort(symbols[order] << _U(bits) | place)
        by, leading = (ordered & _U((1 << bits) - 1)).astype(np.int64), ordered >> _U(bits)
        source, order = block[by], target[order[by]]
        fresh = np.append(True, (leading[1:] != leading[:-1]) | (source[1:] != source[:-1]))
        block = np.cumsum(fresh, dtype=np.int32)
        done += stride
    return order, fresh


def earlier_strings(text: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each run of a text (closed by END, `docs` naming their documents) a mask of its strings that an
    earlier document's run holds."""
    ends = np.flatnonzero(text == END)
    cuts = [0]
    while cuts[-1] < len(text):  # shards end where a run ends
        cuts.append(int(ends[min(len(ends) - 1, np.searchsorted(ends, cuts[-1] + SHARD_BYTES))]) + 1)
    shards = [transform(text[a:b]) for a, b in zip(cuts, cuts[1:])]
    order, fresh = merge_transforms([t for _, t in shards], length)
    place = np.concatenate([positions + low for (positions, _), low in zip(shards, cuts)])[order]

    run = np.searchsorted(ends, place)
    whole = place + length <= ends[run]  # the others run over a run's end
    block = np.cumsum(fresh)[whole]
    run, place = run[whole], place[whole]
    masks = np.zeros(len(docs), _U)
    if len(run):
        starts = _group_starts(block)
        first = np.repeat(np.minimum.reduceat(docs[run], starts), np.diff(starts, append=len(run)))
        hit = first < docs[run]
        at = place - np.append(0, ends[:-1] + 1)[run]
        np.bitwise_or.at(masks, run[hit], _U(1) << at[hit].astype(_U))
    return masks


def _merge(length: int):
    """Rows (doc_id, content, mask): strings of compared runs that an earlier document holds."""

    def merged(blocks):
        text, doc, content = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*blocks), (np.uint8, np.int64, np.int64)))
        masks = earlier_strings(text, doc, length)
        hit = masks > 0
        return pa.RecordBatch.from_arrays([pa.array(doc[hit]), pa.array(content[hit]), pa.array(masks[hit].view(np.int64))],
                                          ["doc_id", "content", "mask"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks = None, []
        for batch in batches:
            for bucket, *block in zip(*[c.to_pylist() for c in batch.columns]):
                if bucket != current and blocks:
                    yield merged(blocks)
                    blocks = []
                current = bucket
                blocks.append(block)
        if blocks:
            yield merged(blocks)

    return merge


def _remove(length: int, plan):
    """Remove the marked strings from every text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            body, offsets = string_buffers(batch.column(1))
            runs = find_runs(body, offsets, length, plan.value[0])
            at, found = _matches(runs, batch.column(2), batch.num_rows)
            masks = batch.column(3).flatten().to_numpy(zero_copy_only=False).view(_U)
            mask = masks[at[found]] if len(masks) else np.zeros(0, _U)
            start, count = runs.start[found], runs.count[found]
            change = np.zeros(len(body) + 1, np.int64)
            for k in range(int(count.max(initial=0))):
                hit = start[(mask >> _U(k) & _U(1) == 1) & (count > k)] + k
                change[hit] += 1
                change[hit + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            total = np.append(0, np.cumsum(gone))[offsets]
            opens = gone & ~np.append(False, gone[:-1])
            first = offsets[:-1][np.diff(offsets) > 0]
            opens[first] = gone[first]
            spans = np.append(0, np.cumsum(opens))[offsets]
            kept = [body[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(np.diff(x)) for x in (offsets, total, spans)], pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def remove_repeated_text(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts in a document of smaller id.

    Texts are compared as UTF-8 bytes, and strings are judged on the texts as
    given, not on what is left of them.  Returns one row per input row:
    doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept
    (the remaining bytes; a cut may fall inside a character).

    `length` must be above GRAM.  Null texts are empty; texts shorter than
    `length` stay whole, as does the text of a row without id.  Rows with
    equal ids don't count as earlier than each other.  A task's memory grows
    with its longest text.
    """
    if length <= GRAM:
        raise ValueError(f"length must be above {GRAM}")
    spark = docs.sparkSession
    short_batches(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = docs.filter("doc_id is not null")

    counts = materialize(named.mapInArrow(_count_keys(length), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                         "run-keys")
    runs = counts.filter("key is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = counts.filter((F.col("key").isNotNull()) & (F.col("n") > max(HOT_RUNS, runs * HOT_SHARE))).select("key").toArrow()
    plan = spark.sparkContext.broadcast((np.sort(hot["key"].to_numpy().view(_U)), int(runs // BUCKET_RUNS) + 1))

    compared = materialize(
        named.mapInArrow(_post(length, plan), "bucket long, keys binary, contents binary, docs binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_compare, "doc_id long, content long, bucket long"), "compared-runs")
    wanted = compared.filter("bucket is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("content", "bucket")).alias("runs"))
    merged = (named.join(wanted, "doc_id").select("doc_id", "text", "runs.content", "runs.bucket")
              .mapInArrow(_gather(length, plan), "bucket long, text binary, docs binary, contents binary")
              .repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_merge(length), "doc_id long, content long, mask long"))
    marks = materialize(compared.filter("bucket is null").select("doc_id", "content", F.lit(-1).cast("long").alias("mask"))
                        .union(merged), "repeated-runs")
    by_doc = marks.groupBy("doc_id", "content").agg(F.bit_or("mask").alias("mask")).groupBy("doc_id").agg(
        F.collect_list(F.struct("content", "mask")).alias("runs"))
    return docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "runs.content", "runs.mask").mapInArrow(
        _remove(length, plan), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
