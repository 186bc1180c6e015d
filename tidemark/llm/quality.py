"""Select documents that resemble good text, by importance resampling.

Two generative models over hashed n-grams, one fitted on text marked good and
one on all text, give every document a log ratio: its importance weight.
Gumbel noise turns the k largest noisy weights into a sample without
replacement in proportion to the weights.  The n-grams are runs of one to
three word shapes (case, symbols, digits, length, repetition), so the models
judge how a text is written, whatever its language or topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import labelled_sample
from tidemark.llm.words import mix, short_batches, text_slices, word_hashes, word_spans
from tidemark.session import materialize

#: Buckets of hashed n-grams.
BUCKETS = 1 << 14
#: Labelled documents used for fitting, at most.
FIT_ROWS = 20_000
#: Bins in which the k-th largest weight is searched, per pass.
BINS = 2_000
_UPPER, _DIGIT, _MARK = (np.zeros(256, np.int64) for _ in range(3))
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'"]] = 1


def shape_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of all rows, and the row number of each."""
    hashes, first = word_hashes(texts)
    body, starts, ends = word_spans(texts)

    def count(marks):
        total = np.concatenate([[0], np.cumsum(marks[body])])
        return total[ends] - total[starts]

    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    repeated = np.zeros(len(hashes), np.int64)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    shape = np.minimum(count(_UPPER), 2)
    for part, size in ((count(_DIGIT) > 0, 2), (np.minimum(count(_MARK), 3), 4),
                       (np.searchsorted([3, 6, 10, 15, 30], ends - starts, side="right"), 6), (repeated, 2)):
        shape = shape * size + part
    grams, owners, run = [], [], np.zeros(len(shape), np.uint64)
    for n in range(1, 4):
        run = mix(run[:len(shape) - n + 1] * np.uint64(1009) + shape[n - 1:].astype(np.uint64) + np.uint64(n))
        whole = rows[:len(run)] == rows[n - 1:]
        grams.append((run[whole] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(rows[:len(run)][whole])
        if not len(run):
            break
        run = run if n == 3 else run[:max(0, len(shape) - n)]
    return np.concatenate(grams), np.concatenate(owners)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches, 0):
        counts += np.bincount(shape_buckets(batch.column(0))[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """N-grams per bucket in all rows of a one-column table of texts."""
    found = texts.mapInArrow(_count_grams, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def fit_ratio(good: DataFrame, everything: DataFrame) -> np.ndarray:
    """Log ratio of the good-text model to the all-text model for every bucket, from two tables of texts.

    The counts of all text are scaled to the amount of good text, so that a
    bucket too rare to be expected there weighs nothing, however large the
    corpus is.
    """
    found, total = gram_counts(good), gram_counts(everything)
    return np.log(found + 0.1) - np.log(total * (found.sum() / max(1, total.sum())) + 0.1)


def _weigh(ratio):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            grams, rows = shape_buckets(batch.column(1))
            total = np.bincount(rows, ratio.value[grams], minlength=batch.num_rows)
            n = np.bincount(rows, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total / np.maximum(n, 1))], ["id", "weight"])

    return weigh


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """Weight between the good and the other sample rows that misjudges fewest; good ones count tenfold."""
    if not len(weights) or good.all():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    w, g = weights[order], good[order]
    errors = 10 * np.concatenate([[0], np.cumsum(g)]) + np.concatenate([np.cumsum((~g)[::-1])[::-1], [0]])
    k = int(errors.argmin())
    if k == 0:
        return -np.inf
    return float(w[k - 1] + w[k]) / 2 if k < len(w) else float(np.nextafter(w[-1], np.inf))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest number of a one-column table, found by repeated histograms."""
    column = F.col(values.columns[0])
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((column - low) / width), F.lit(BINS - 1))
        bins = {r["bin"]: (r["n"], r["low"], r["high"]) for r in values.filter((column >= low) & (column <= high)).groupBy(
            place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                    F.max(column).alias("high")).collect()} if width > 0 else {}
        for b in sorted(bins, reverse=True):
            if k <= bins[b][0]:
                low, high = bins[b][1:]
                break
            k -= bins[b][0]
        if len(bins) < 2:
            break
    return low


def select_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, noise: float = 1e-3,
                   keep: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Sample the documents that resemble the ones labelled good.

    `labels` marks some documents (1 good, 0 not).  At most `fit_rows` of them
    give the good-text model and the cut; the all-text model counts every
    document.  Weights are mean log
    ratios per n-gram; `noise` scales the Gumbel noise that is added before
    the top k are taken (1 samples in proportion to the mean ratio, small
    values select almost surely by weight).  k is `keep`, or as many
    documents as weigh more than the cut that best separates the labelled
    ones.  Returns (doc_id, weight) of the selected documents.  Texts without
    words weigh 0.  Without labelled rows every document is kept.
    """
    spark = docs.sparkSession
    short_batches(spark)
    sample = materialize(labelled_sample(docs, labels, label_col, fit_rows, id_col, text_col), "quality-sample")
    ratio = spark.sparkContext.broadcast(fit_ratio(sample.filter("label > 0").select("text"), docs.select(text_col)))
    known = sample.select("label", "text").mapInArrow(_weigh(ratio), "id long, weight double").toArrow()
    cut = best_cut(known["weight"].to_numpy(), known["id"].to_numpy() > 0)
    uniform = (F.pmod(F.xxhash64("id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = materialize(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_weigh(ratio), "id long, weight double")
        .withColumn("key", F.col("weight") - noise * F.log(-F.log(uniform))), "quality-weights")
    k = keep if keep is not None else weighed.filter(F.col("weight") >= F.lit(cut)).count()
    chosen = weighed.filter(F.col("key") >= kth_largest(weighed.select("key"), k)) if k else weighed.limit(0)
    return chosen.select(F.col("id").alias("doc_id"), "weight")
