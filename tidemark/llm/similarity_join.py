"""Exact Jaccard self-join of documents on word shingles, and the groups its links form.

The join is size-aware.  Two sets whose Jaccard similarity reaches the
threshold share at least ``ceil(threshold * size)`` shingles, so, with all
shingles in one global order, they share k of them within a short prefix of
each set.  Small sets are matched on fixed-size subsets (pairs, k = 2) of
their prefix, which few unrelated sets have in common; for large sets the
pairs would be too many, so they scan inverted lists of single shingles
(k = 1).  The size that divides the two is where the estimated number of
postings and partners is least.  The global order puts frequent shingles
last, which keeps common passages out of the prefixes.

Links are only needed up to connectivity: members of a shared list are first
compared with the list's leader, the set whose shingles are most widespread,
and connected sets are merged.  Pairs are then formed only between sets that
are still apart and whose places in the list allow the threshold: what stands
before the first shared shingle is not shared.  An altered copy that misses
the leader has many shingles of its own, which stand first, so it is ruled
out here.  So a large group of near copies costs comparisons in proportion to
its size, and no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import mix, shingle_hashes, short_batches, text_slices, word_hashes
from tidemark.session import materialize

#: Shingles kept in the frequency order; the rest count as rare. A fixed bound on what is broadcast.
ORDERED_SHINGLES = 200_000
#: Copies within one task from which a shingle is reported as frequent.
LOCAL_COPIES = 4
#: Shingles (or postings) a task holds before it hands them on.
FLUSH_ROWS = 1_000_000
#: Postings a sieve bucket holds on average.
BUCKET_ROWS = 500_000
_SALT = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Order:
    """Frequent shingles with their counts, the largest set matched on pairs, and the number of sieve buckets."""

    shingles: np.ndarray
    counts: np.ndarray
    light_size: int
    buckets: int


def least_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a set of this size shares with any set it links to."""
    return -(-size * percent // 100)


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every row that has words."""
    words, first = word_hashes(batch.column(1))
    for row in np.flatnonzero(np.diff(first)):
        yield int(row), np.unique(shingle_hashes(words[first[row]:first[row + 1]], width))


def _set_id(shingles: np.ndarray) -> int:
    """Identity of a set: equal sets have equal ids (64 bits, independent of order)."""
    total = np.add.reduce(mix(shingles + _SALT), keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits set by the shingles' hashes, in 64-bit words; a power of two of bits, two to four per shingle."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flags = np.zeros(bits, np.uint8)
    flags[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").view(np.int64)


def _count_batches(width: int):
    """Rows (kind, key, n): locally frequent shingles (0), documents by number of shingles (1)."""

    def rows(kind, keys, counts):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts.astype(np.int64))],
            ["kind", "key", "n"])

    def flush(parts):
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        often = counts >= LOCAL_COPIES
        return rows(0, keys[often].view(np.int64), counts[often])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, sizes = [], 0, {}
        for batch in text_slices(batches, 1):
            words, first = word_hashes(batch.column(1))
            for n, docs in zip(*np.unique(np.diff(first), return_counts=True)):
                if n:
                    size = max(1, int(n) - width + 1)
                    sizes[size] = sizes.get(size, 0) + int(docs)
            if len(words) >= width:  # runs over a document's end are few and only touch the order
                parts.append(shingle_hashes(words, width))
                held += len(parts[-1])
            if held >= FLUSH_ROWS:
                yield flush(parts)
                parts, held = [], 0
        if parts:
            yield flush(parts)
        if sizes:
            yield rows(1, np.array(list(sizes), np.int64), np.array(list(sizes.values())))

    return count


def light_boundary(sizes: dict[int, int], partners: float, percent: int) -> int:
    """Largest set size to match on shingle pairs: least estimated work over all boundaries.

    A posting costs one unit, and one more for each partner in its list.
    Pairs are taken to have no chance partners and single shingles
    `partners`: frequent shingles stand last in the order, so prefixes hold
    rare ones.  Sets near the boundary are in both indexes.
    """
    best, choice, light = math.inf, 1, 0.0
    order = sorted(sizes)
    single = {s: sizes[s] * (s - least_overlap(s, percent) + 1) * (1 + partners) for s in order}
    heavy, low = sum(single.values()), 0
    for size in [1, *[s for s in order if s > 1]]:
        prefix = size - least_overlap(size, percent) + 2
        light += sizes.get(size, 0) * prefix * (prefix - 1) / 2 if size > 1 else 0
        while low < len(order) and order[low] < least_overlap(size + 1, percent):
            heavy -= single[order[low]]
            low += 1
        if light + heavy < best:
            best, choice = light + heavy, size
    return choice


def shingle_order(docs: DataFrame, width: int, percent: int) -> Order:
    """Count shingles and set sizes over all documents; fix the global order and the boundary."""
    counted = docs.mapInArrow(_count_batches(width), "kind int, key long, n long")
    totals = materialize(counted.groupBy("kind", "key").agg(F.sum("n").alias("n")), "shingle-counts")
    sizes = {r["key"]: r["n"] for r in totals.filter("kind = 1").groupBy(
        F.when(F.col("key") < 1000, F.col("key")).otherwise(F.floor(F.col("key") / 1000) * 1000).alias("key")
    ).agg(F.sum("n").alias("n")).collect()}
    top = totals.filter("kind = 0").orderBy(F.desc("n"), "key").select("key", "n").limit(ORDERED_SHINGLES).toArrow()
    keys, counts = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    by_key = np.argsort(keys)
    total = sum(s * n for s, n in sizes.items())
    postings = total * (100 - percent) / 100
    return Order(keys[by_key], counts[by_key], light_boundary(sizes, LOCAL_COPIES - 1, percent),
                 max(1, int(postings // BUCKET_ROWS)))


def _prefix(shingles: np.ndarray, size: int, order: Order) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` shingles in the global order, and which of them are frequent."""
    at = np.searchsorted(order.shingles, shingles)
    at[at == len(order.shingles)] = 0
    often = order.shingles[at] == shingles if len(order.shingles) else np.zeros(len(shingles), bool)
    rare = shingles[~often]
    if len(rare) >= size:
        return rare[:size], np.zeros(size, bool)
    common = shingles[often]
    common = common[np.argsort(order.counts[at[often]], kind="stable")][:size - len(rare)]
    return np.concatenate([rare, common]), np.arange(len(rare) + len(common)) >= len(rare)


def _centrality(shingles: np.ndarray, order: Order) -> float:
    """Average number of documents that share a shingle of the set, as far as counted.

    Of a text and its altered copies, the text itself ranks first: its copies
    hold shingles that no other set has.
    """
    if not len(order.shingles):
        return 0.0
    at = np.minimum(np.searchsorted(order.shingles, shingles), len(order.shingles) - 1)
    return float(order.counts[at][order.shingles[at] == shingles].sum() / len(shingles))


def _describe(width: int, order_value):
    """Rows (doc_id, size, set_id, bitmap, centrality), one per document; an empty set has no id and no bitmap."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = order_value.value
        for batch in text_slices(batches, 1):
            n = batch.num_rows
            size, ids, empty, central = np.zeros(n, np.int64), np.zeros(n, np.int64), np.ones(n, bool), np.zeros(n)
            bitmaps = [None] * n
            for row, shingles in _sets(batch, width):
                size[row], ids[row], empty[row] = len(shingles), _set_id(shingles), False
                bitmaps[row] = _bitmap(shingles)
                central[row] = _centrality(shingles, order)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(ids, mask=empty), pa.array(bitmaps, pa.list_(pa.int64())),
                 pa.array(central)], ["doc_id", "size", "set_id", "bitmap", "centrality"])

    return describe


def _post(width: int, percent: int, order_value):
    """Postings (key, set, skipped) of all prefixes, packed in blocks by sieve bucket.

    `skipped` counts the set's shingles that stand before the key in the
    global order, as far as 16 bits go.  If the key is the first that two
    sets share, neither shares the ones it skipped.
    """

    def pack(posts):
        keys, sets, skipped, known = (np.concatenate(x) for x in zip(*posts))
        order = order_value.value
        bucket = np.where(known, sets.view(np.uint64) % np.uint64(order.buckets),
                          keys % np.uint64(order.buckets)).astype(np.int64) * 2 + known
        by = np.argsort(bucket, kind="stable")
        keys, sets, skipped, bucket = keys[by], sets[by], skipped[by], bucket[by]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        blocks = [keys[a:b].tobytes() + sets[a:b].tobytes() + skipped[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]]), pa.array(blocks, pa.binary())],
                                          ["bucket", "block"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, posts, held, seen = order_value.value, [], 0, set()
        for batch in text_slices(batches, 1):
            for _, shingles in _sets(batch, width):
                s, set_id = len(shingles), _set_id(shingles)
                if set_id in seen:  # a copy's postings are there already
                    continue
                seen.add(set_id)
                keys, skipped, known = [], [], []
                if 1 < s <= order.light_size:
                    part, often = _prefix(shingles, s - least_overlap(s, percent) + 2, order)
                    a, b = np.triu_indices(len(part), 1)
                    low, high = np.minimum(part[a], part[b]), np.maximum(part[a], part[b])
                    keys.append(mix(low * _SALT + high))
                    skipped.append(b - 1)
                    known.append(np.zeros(len(a), bool))
                if s >= least_overlap(order.light_size + 1, percent):
                    part, often = _prefix(shingles, s - least_overlap(s, percent) + 1, order)
                    keys.append(part)
                    skipped.append(np.arange(len(part)))
                    known.append(often)
                if keys:
                    keys, skipped, known = np.concatenate(keys), np.concatenate(skipped), np.concatenate(known)
                    posts.append((keys, np.full(len(keys), set_id), np.minimum(skipped, 0xFFFF).astype(np.uint16), known))
                    held += len(keys)
            if held >= FLUSH_ROWS:
                yield pack(posts)
                posts, held, seen = [], 0, set()
        if held:
            yield pack(posts)

    return post


def _sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack postings bucket by bucket; drop those of repeated sets, and rare keys that only one set has."""

    def unpack(block):
        n = len(block) // 18
        return (np.frombuffer(block, np.int64, n), np.frombuffer(block, np.int64, n, 8 * n),
                np.frombuffer(block, np.uint16, n, 16 * n))

    def rows(keys, sets, skipped):
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets), pa.array(skipped.astype(np.int32))],
                                          ["key", "set_id", "skipped"])

    def sifted(blocks):
        keys, sets, skipped = (np.concatenate(x) for x in zip(*map(unpack, blocks)))
        by = np.lexsort((sets, keys))
        keys, sets, skipped = keys[by], sets[by], skipped[by]
        same = keys[1:] == keys[:-1]
        fresh = np.append(True, ~(same & (sets[1:] == sets[:-1])))
        keys, sets, skipped = keys[fresh], sets[fresh], skipped[fresh]
        same = keys[1:] == keys[:-1]
        shared = np.append(same, False) | np.append(False, same)
        return rows(keys[shared], sets[shared], skipped[shared])

    bucket, held, met = None, [], np.zeros(0, np.int64)
    for batch in batches:
        for b, block in zip(batch.column(0).to_pylist(), batch.column(1)):
            if b != bucket:
                if held:
                    yield sifted(held)
                bucket, held, met = b, [], np.zeros(0, np.int64)
            if b % 2:  # frequent shingles: a set's postings are in one block, and those of its copies in others
                keys, sets, skipped = unpack(block.as_py())
                new = ~np.isin(sets, met)
                met = np.union1d(met, sets)
                yield rows(keys[new], sets[new], skipped[new])
            else:
                held.append(block.as_py())
    if held:
        yield sifted(held)


def _read_sets(width: int, wanted):
    """Rows (set_id, shingles) of the documents whose id may be in the wanted filter."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in text_slices(batches, 1):
            batch = batch.filter(pa.array(_in_filter(bits, batch.column(2).to_numpy(zero_copy_only=False))))
            ids, sets = [], []
            for row, shingles in _sets(batch, width):
                ids.append(row)
                sets.append(pa.array(shingles.view(np.int64)))
            if ids:
                offsets = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.concat_arrays(sets))],
                    ["doc_id", "shingles"])

    return read


#: Bits of the filter that names documents to read again; a fixed bound on what is collected and broadcast.
FILTER_BITS = 1 << 23


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _filter_of(ids: DataFrame) -> np.ndarray:
    """One-hash Bloom filter of a column of ids: at most FILTER_BITS / 64 words come to the driver."""
    place = F.xxhash64(ids[0]).bitwiseAND(FILTER_BITS - 1)
    words = (ids.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"),
                        place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def _folded(long: Column, short: Column) -> Column:
    """The bitmap `long`, halved if it is longer than `short`; sets that may link differ by one doubling at most."""
    half = (F.size(long) / 2).cast("int")
    halves = F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda x, y: x.bitwiseOR(y))
    return F.when(F.size(long) > F.size(short), halves).otherwise(long)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow the threshold; no pair that reaches it is lost.

    Every bit that only one bitmap has stands for a shingle that only one set
    has, which bounds the shingles they share from above.
    """
    side = sets.select("doc_id", "size", "bitmap")
    both = pairs.join(side.toDF("a", "a_size", "a_bits"), "a").join(side.toDF("b", "b_size", "b_bits"), "b")
    differ = F.aggregate(
        F.zip_with(_folded(F.col("a_bits"), F.col("b_bits")), _folded(F.col("b_bits"), F.col("a_bits")),
                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    total = F.col("a_size") + F.col("b_size")
    shared = F.floor((total - differ) / 2)
    return both.filter(100 * shared >= percent * (total - shared)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose shingle sets reach the threshold.

    Bitmaps rule out most pairs, so that whole sets are shuffled for few.
    """
    spark = pairs.sparkSession
    pairs = materialize(_possible(pairs, sets, percent), "candidate-pairs")
    wanted = spark.sparkContext.broadcast(
        _filter_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    whole = (docs.withColumn("hash", F.xxhash64("doc_id"))
             .mapInArrow(_read_sets(width, wanted), "doc_id long, shingles array<bigint>"))
    both = (pairs.join(whole.toDF("a", "a_shingles"), "a").join(whole.toDF("b", "b_shingles"), "b"))
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - shared
    return materialize(both.filter(100 * shared >= percent * union).select("a", "b"), "links")


def _near_sizes(a: str, b: str, percent: int):
    """Whether two set sizes allow the threshold at all."""
    return (100 * F.least(a, b)) >= (percent * F.greatest(a, b))


def _enough(shared: Column | str, a: Column | str, b: Column | str, percent: int) -> Column:
    """Whether sets of sizes a and b reach the threshold if they share so many shingles."""
    shared, a, b = (F.col(x) if isinstance(x, str) else x for x in (shared, a, b))
    return (100 + percent) * shared >= percent * (a + b)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents connected by links of Jaccard similarity >= percent / 100 over word shingles.

    `id_col` holds distinct whole numbers.  Returns (doc_id, n_shingles,
    component_id): the size of the document's set of distinct shingles and
    the smallest id it reaches over links, its own included.  A text of fewer
    words than `width` is one shingle; null and blank texts have none and
    link with nothing.  Sets are compared by 64-bit shingle hashes.
    """
    spark = docs.sparkSession
    short_batches(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = spark.sparkContext.broadcast(shingle_order(docs, width, percent))
    sets = materialize(docs.mapInArrow(
        _describe(width, order), "doc_id long, size long, set_id long, bitmap array<bigint>, centrality double"), "sets")
    first = materialize(sets.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.max("size").alias("size"), F.max("centrality").alias("centrality")), "distinct-sets")
    postings = materialize(
        docs.mapInArrow(_post(width, percent, order), "bucket long, block binary").repartition("bucket")
        .sortWithinPartitions("bucket").mapInArrow(_sieve, "key long, set_id long, skipped int")
        .join(first, "set_id").select("key", "node", "size", "centrality", (F.col("size") - F.col("skipped")).alias("most")),
        "shared-keys")

    leaders = postings.groupBy("key").agg(
        F.max_by(F.struct("node", "size"), F.struct("centrality", "node")).alias("leader"))
    stars = (postings.join(leaders, "key").filter(F.col("node") != F.col("leader.node"))
             .filter(_near_sizes("size", "leader.size", percent))
             .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct())
    stars = materialize(stars, "leader-pairs")
    links = _verified(stars, sets, docs, width, percent)
    groups = connected_components(links)

    named = materialize(postings.drop("centrality").join(groups, "node", "left")
                        .withColumn("component", F.coalesce("component", "node")), "named-keys")
    split = (named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min("size").alias("least_size"))
             .filter("low < high").select("key", "least_size"))
    apart = named.join(split, "key").filter(_enough("most", "size", "least_size", percent))
    left, right = (apart.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "most", "component")])
                   for side in "ab")
    rest = (left.join(right, "key").filter("component_a < component_b").filter(_near_sizes("size_a", "size_b", percent))
            .filter(_enough(F.least("most_a", "most_b"), "size_a", "size_b", percent))
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())
    more = _verified(rest.join(stars, ["a", "b"], "left_anti"), sets, docs, width, percent)
    groups = connected_components(links.union(more))

    named_sets = first.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return (sets.join(named_sets, "set_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))
