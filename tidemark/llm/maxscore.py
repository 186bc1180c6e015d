"""Exact top-k search by inner product over sharded vectors with MaxScore.

Components are the terms of a query.  Within a shard, the least and greatest
value of each component bound what it can add to a score.  The components
with the widest bounds are essential: they are summed for every vector of the
shard.  The others are probed only for vectors whose partial score plus the
rest's upper bound still competes with the k-th best score known so far.
Shard results are merged by a ranked window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard and queries per block, on average.
SHARD_ROWS, BLOCK_QUERIES = 4_000, 500
#: Share of the total width of the bounds that essential components cover.
ESSENTIAL = 0.7


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as one matrix; short rows end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def search_shard(query: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of all vectors that reach the k-th best score of the shard."""
    upper, lower = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    by_width = np.argsort(lower - upper, kind="stable")
    width = np.cumsum((upper - lower)[by_width])
    n = int(np.searchsorted(width, ESSENTIAL * width[-1])) + 1 if len(width) else 0
    essential, other = by_width[:n], by_width[n:]
    partial = vectors[:, essential] @ query[essential]
    if len(partial) <= k:
        return np.arange(len(partial)), partial + vectors[:, other] @ query[other]
    seeds = np.argpartition(partial, -k)[-k:]
    threshold = (partial[seeds] + vectors[np.ix_(seeds, other)] @ query[other]).min()
    rows = np.flatnonzero(partial + upper[other].sum() >= threshold)
    scores = partial[rows] + vectors[np.ix_(rows, other)] @ query[other]
    if len(rows) > k:
        threshold = np.partition(scores, -k)[-k]
        rows, scores = rows[scores >= threshold], scores[scores >= threshold]
    return rows, scores


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        asked = table["asked"].to_numpy()
        ids, matrix = table["id"].to_numpy(), _matrix(table["terms"])
        own, vectors = ids[~asked], matrix[~asked]
        found = []
        if len(own):
            low, high = vectors.min(axis=0), vectors.max(axis=0)
            for query_id, query in zip(ids[asked], matrix[asked]):
                rows, scores = search_shard(query, vectors, low, high, k + 1)
                others = own[rows] != query_id
                rows, scores = rows[others], scores[others]
                best = np.lexsort((own[rows], -scores))[:k]
                found.append((np.full(len(best), query_id), own[rows[best]], np.rint(scores[best]).astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the greatest inner product for every query, its own row left out.

    Both tables hold (id, terms): a distinct whole number and a list of whole
    numbers.  Returns (query_id, rank, vec_id, score), rank from 1; ties go to
    the smaller id.  Fewer than k vectors give as many rows as there are.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    place, every = F.xxhash64("id"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = (vectors.select("id", "terms", F.lit(False).alias("asked"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"))
            .withColumn("block", every(blocks))
            .unionByName(queries.select("id", "terms", F.lit(True).alias("asked"),
                                        F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
                         .withColumn("shard", every(shards))))
    found = both.groupBy("block", "shard").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_terms(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (id, terms) with every component times `scale`, rounded down; vectors with gaps are left out."""
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x * scale)).alias("terms"))
