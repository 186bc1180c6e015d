"""Find toxic passages as maximum-scoring segments of word log-odds.

Log-odds with a Dirichlet prior compare how many labelled toxic and clean
texts hold a word.  Words that stand out score their log-odds; a word that
doesn't by itself scores those of its first letters if they do, so inflected
forms share their evidence.  All others score slightly less than nothing, so a
toxic passage is a stretch of text whose total is higher than that of any
stretch around it.  How far a word must stand out is chosen by
cross-validation on the labelled texts.  One linear scan finds
all such segments.  Extreme-value statistics tell how many segments of that
score chance would put into a clean text of the same length; this turns the
passages of a text into one score between 0 and 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import labelled_sample
from tidemark.llm.words import PUNCTUATION, mix, shingle_hashes, short_batches, text_slices, word_hashes
from tidemark.session import materialize

#: Labelled documents used for fitting, at most.
FIT_ROWS = 12_000
#: Prior texts of each class that hold a word.
PRIOR = 0.5
#: Standard deviations by which a word's log-odds must exceed zero: the choices, and the parts of the labelled texts
#: that are scored in turn by models of the others to choose one.
LEAST_Z, FOLDS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0), 4
#: First letters that inflected forms of a word share.
STEM_LETTERS = 5
#: Passages that chance gives a clean text this often or less are reported.
SIGNIFICANT = 0.5


@dataclass(frozen=True)
class WordOdds:
    """Hashes and log-odds of toxic words and stems, the score of any other word, extreme-value parameters, toxic share."""

    words: np.ndarray
    odds: np.ndarray
    other: float
    decay: float
    rate: float
    prior: float


def words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their stems, and for each row the index of its first word (one more at the end)."""
    words, first = word_hashes(texts, PUNCTUATION)
    return words, mix(word_hashes(texts, PUNCTUATION, STEM_LETTERS)[0] + np.uint64(1)), first


def _family(words: np.ndarray) -> np.uint64:
    """A hash that near copies of a text mostly share."""
    return shingle_hashes(words, 5).min()


def _word_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word, stem, toxic, family, n): a text's distinct words and stems with their counts; stems have a null stem."""
    for batch in text_slices(batches, 0):
        words, stems, first = words_and_stems(batch.column(0))
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(np.diff(first)):
            own, heads = (x[first[row]:first[row + 1]] for x in (words, stems))
            distinct, at, n = np.unique(own, return_index=True, return_counts=True)
            shared, n_shared = np.unique(heads, return_counts=True)
            size = len(distinct) + len(shared)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([distinct, shared]).view(np.int64)),
                 pa.array(np.concatenate([heads[at], shared]).view(np.int64), mask=np.arange(size) >= len(distinct)),
                 pa.array(np.full(size, labels[row])), pa.array(np.full(size, _family(own)).view(np.int64)),
                 pa.array(np.concatenate([n, n_shared]))], ["word", "stem", "toxic", "family", "n"])


def word_odds(words: np.ndarray, stems: np.ndarray, counts: np.ndarray, texts: np.ndarray, tokens: np.ndarray,
              least_z: float) -> WordOdds:
    """The model of sorted words and stems that stand out by `least_z`.

    `stems` has the place of each word's stem, or -1.  Rows of `counts` are
    clean and toxic texts with the word, then its clean and toxic tokens;
    `texts` and `tokens` are the clean and toxic totals.
    """
    if not texts.all():
        return WordOdds(np.zeros(0, np.uint64), np.zeros(0), -0.01, 1.0, 1.0, 0.5)
    held, lacking = counts[:2] + PRIOR, texts[:, None] - counts[:2] + PRIOR
    odds = np.log(held[1] / lacking[1]) - np.log(held[0] / lacking[0])
    listed = (counts[1] > 1) & (odds > least_z * np.sqrt((1 / held).sum(0)))
    own = counts[2:].copy()
    apart = np.flatnonzero(listed & (stems >= 0))  # these words don't score as their stems
    for k in range(2):
        np.subtract.at(own[k], stems[apart], counts[2 + k][apart])
    scores, (clean_n, toxic_n) = odds[listed], own[:, listed]
    other = math.log1p(-max(min(0.5, toxic_n.sum() / tokens[1]), 1e-3))
    chance = (clean_n + PRIOR) / (tokens[0] + PRIOR * max(1, len(scores)))
    return WordOdds(words[listed], scores, other, *extreme_value_parameters(scores, chance, other), texts[1] / texts.sum())


def _squared_errors(models):
    """Squared errors of the scores that each model gives the texts of the part it was not fitted on."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = np.zeros(len(LEAST_Z))
        for batch in text_slices(batches, 0):
            words, stems, first = words_and_stems(batch.column(0))
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for row in np.flatnonzero(np.diff(first)):
                own, heads = (x[first[row]:first[row + 1]] for x in (words, stems))
                for k, model in enumerate(models.value[int(_family(own) % np.uint64(FOLDS))]):
                    errors[k] += (text_score(model, own, heads)[0] - labels[row]) ** 2
        yield pa.RecordBatch.from_arrays([pa.array(range(len(LEAST_Z))), pa.array(errors)], ["choice", "error"])

    return compare


def fit_word_odds(sample: DataFrame) -> WordOdds:
    """Fit the word scores on rows (text, label)."""
    seen = materialize(sample.mapInArrow(_word_presence, "word long, stem long, toxic long, family long, n long"), "word-presence")
    fold = F.pmod("family", F.lit(FOLDS))  # FOLDS being a power of two, the hash's sign doesn't matter
    texts, tokens = np.zeros((FOLDS, 2)), np.zeros((FOLDS, 2))
    for r in seen.filter("stem is not null").groupBy(fold.alias("fold"), "toxic").agg(
            F.count_distinct("family").alias("texts"), F.sum("n").alias("tokens")).collect():
        texts[r["fold"], r["toxic"]], tokens[r["fold"], r["toxic"]] = r["texts"], r["tokens"]
    cells = [F.sum(F.when((F.col("toxic") == toxic) & (fold == k), x).otherwise(0)).cast("double").alias(f"{name}{toxic}_{k}")
             for k in range(FOLDS) for name, x in (("texts", F.lit(1)), ("tokens", F.col("n"))) for toxic in (0, 1)]
    table = (seen.groupBy("word", "toxic", "family").agg(F.sum("n").alias("n"), F.first("stem").alias("stem"))
             .groupBy("word").agg(F.first("stem").alias("stem"), F.sum("toxic").alias("n_toxic"), *cells)
             .filter("n_toxic > 1").drop("n_toxic").toArrow())
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words = words[order]
    stems = table["stem"].fill_null(0).to_numpy().view(np.uint64)[order]
    whole = table["stem"].is_valid().to_numpy()[order]
    stems = np.where(whole, np.searchsorted(words, stems), -1)  # a word in two toxic texts has its stem there too
    counts = np.array([c.to_numpy() for c in table.columns[2:]]).reshape(FOLDS, 4, -1)[:, :, order]
    total = counts.sum(0), texts.sum(0), tokens.sum(0)
    models = [[word_odds(words, stems, total[0] - counts[k], total[1] - texts[k], total[2] - tokens[k], z)
               for z in LEAST_Z] for k in range(FOLDS)]
    errors = sample.mapInArrow(_squared_errors(sample.sparkSession.sparkContext.broadcast(models)), "choice long, error double")
    best = errors.groupBy("choice").agg(F.sum("error").alias("error")).orderBy("error", F.desc("choice")).first()
    return word_odds(words, stems, *total, LEAST_Z[best["choice"]] if best else LEAST_Z[-1])


def extreme_value_parameters(scores: np.ndarray, chance: np.ndarray, other: float) -> tuple[float, float]:
    """Decay of the chance of a segment with its score, and segments that begin per word of clean text.

    The decay is the positive root of E[exp(decay * score)] = 1.  It exists
    while the mean score of clean text is below zero; else scores count as 1:1.
    """
    if not len(scores) or (chance * scores).sum() + (1 - chance.sum()) * other >= 0:
        return 1.0, 1.0
    low, high = 0.0, 20.0
    for _ in range(80):
        at = (low + high) / 2
        excess = (chance * np.exp(at * scores)).sum() + (1 - chance.sum()) * math.exp(at * other) - 1
        low, high = (at, high) if excess < 0 else (low, at)
    return low, -math.expm1(low * other)


def maximal_segments(places: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first place, last place, score) of a text, in one scan.

    `places` are the words with positive `scores`; every other word scores `other`.
    """
    segments: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        before = total + other * (place - last - 1)
        total, last = before + score, place
        first, begin = place, before
        while True:
            k = len(segments) - 1
            while k >= 0 and segments[k][2] >= begin:
                k -= 1
            if k < 0 or segments[k][3] >= total:
                segments.append((first, place, begin, total))
                break
            first, begin = segments[k][0], segments[k][2]
            del segments[k:]
    return [(a, b, after - before) for a, b, before, after in segments]


def text_score(model: WordOdds, words: np.ndarray, stems: np.ndarray) -> tuple[float, list[dict]]:
    """Score of one text, given its words and their stems, and its significant passages."""
    if not len(model.words) or not len(words):
        return 0.0, []
    at = np.searchsorted(model.words, [words, stems])
    at[at == len(model.words)] = 0
    own, shared = model.words[at] == [words, stems]
    places = np.flatnonzero(own | shared)
    scores = model.odds[np.where(own, *at)[places]]
    chance, best, found = math.log(max(1.0, model.rate * len(words))), model.other, []
    for start, end, total in maximal_segments(places, scores, model.other):
        best = max(best, total)
        if math.exp(chance - model.decay * total) <= SIGNIFICANT:
            found.append({"start": start, "end": end + 1, "score": total})
    return model.prior / (model.prior + (1 - model.prior) * math.exp(min(700.0, chance - model.decay * best))), found


def _score(model):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            words, stems, first = words_and_stems(batch.column(1))
            results = [text_score(model.value, words[a:b], stems[a:b]) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], kind)],
                ["doc_id", "score", "passages"])

    return score


def toxic_passages(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every text for toxicity and list its toxic passages.

    `labels` marks some documents as toxic (1) or not (0); at most `fit_rows`
    of them are used for fitting.  Returns (doc_id, score, passages): score
    weighs the share of toxic texts against the passages as toxic as the worst
    one of this text, significant or not, that chance puts into a clean text
    of its length; null and empty texts score 0.  Passages hold first
    word, end word and summed log-odds, words being runs of letters, digits
    and non-ASCII characters.
    """
    short_batches(docs.sparkSession)
    sample = materialize(labelled_sample(docs, labels, label_col, fit_rows, id_col, text_col), "toxicity-sample")
    model = docs.sparkSession.sparkContext.broadcast(fit_word_odds(sample))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _score(model), "doc_id long, score double, passages array<struct<start: bigint, end: bigint, score: double>>")
