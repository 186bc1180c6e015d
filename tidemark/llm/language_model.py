"""Score texts with a hierarchical Pitman-Yor language model learned from the corpus.

Words are drawn from Chinese restaurants, one for each preceding word; all of
them share one parent restaurant, whose base is uniform over the known words
and one unknown word.  Gibbs sweeps sample at how many tables the customers of
each word sit, given how full the restaurants are and how likely the parent is
to serve the word.  Predictive probabilities are averaged over the last
seatings.

Pairs of a word and the one before it are rows of a table, and so are the
totals per word and per restaurant, which are joined to the pairs before each
sweep.  Documents meet the probabilities of their pairs in a join, except for
the most frequent pairs, which every task has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, short_batches, text_slices, word_hashes
from tidemark.session import materialize

#: Pairs that make up at least one in so many tokens are shared with every task; there can't be more of them.
COMMON_PAIRS = 500_000
#: Tokens a task counts before it hands them on.
FLUSH_TOKENS = 1_000_000
#: Sweeps of sampling; the last two seatings are averaged.
SWEEPS = 6
STRENGTH = 1.0
_U = np.uint64
_END = mix(np.array([7], _U))[0]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair, word and word before of all tokens, the end included, and their rows."""
    hashes, first = word_hashes(texts)
    n = len(first) - 1
    words = np.insert(hashes, first[1:], _END)
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[first[:-1] + np.arange(n)] = _END
    return mix(words + mix(before + _U(1))), words, before, np.repeat(np.arange(n), np.diff(first) + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (pair, word, before, n, seen): n counts training tokens, seen all tokens."""
    def flush():
        pairs, words, before, training = (np.concatenate(c) for c in zip(*parts))
        pairs, first, at = np.unique(pairs, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c.view(np.int64)) for c in (pairs, words[first], before[first])),
             pa.array(np.bincount(at, training).astype(np.int64)), pa.array(np.bincount(at))],
            ["pair", "word", "before", "n", "seen"])

    parts, held = [], 0
    for batch in text_slices(batches, 0):
        *keys, rows = _tokens(batch.column(0))
        parts.append((*keys, batch.column(1).to_numpy(zero_copy_only=False)[rows]))
        held += len(rows)
        if held >= FLUSH_TOKENS:
            yield flush()
            parts, held = [], 0
    if held:
        yield flush()


def draw_binomial(trials: np.ndarray, odds: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Binomial numbers by inversion of the given uniform ones; trials * odds should not exceed a few hundred."""
    odds = np.clip(odds, 0, 1 - 1e-12)
    drawn, chance = np.zeros(len(trials)), np.exp(trials * np.log1p(-odds))
    below, live = chance.copy(), np.flatnonzero(uniform > chance)
    while len(live):
        chance[live] *= (trials[live] - drawn[live]) / (drawn[live] + 1) * odds[live] / (1 - odds[live])
        drawn[live] += 1
        below[live] += chance[live]
        live = live[(uniform[live] > below[live]) & (drawn[live] < trials[live])]
    return drawn


def seat(pairs: np.ndarray, counts: np.ndarray, fresh: np.ndarray, discount: float, sweep: int) -> np.ndarray:
    """Sample the number of tables of every pair; `fresh` weighs a new table against the customers seated.

    The random numbers depend on pair and sweep alone, not on the order of rows.
    """
    tables, sat, live = np.ones(len(pairs)), np.ones(len(pairs)), np.flatnonzero(counts > 1)
    state = mix(pairs + _U(sweep))
    while len(live):  # seat customers one by one, and large parties in growing steps
        odds = fresh[live] / (sat[live] - discount * tables[live] + fresh[live])
        step = np.minimum(np.clip(sat[live] // 32, 1, np.maximum(1, 100 // odds)), counts[live] - sat[live])
        state[live] = mix(state[live] + _U(0x9E3779B97F4A7C15))
        tables[live] += draw_binomial(step, odds, (state[live] >> _U(11)) / 2.0 ** 53)
        sat[live] += step
        live = live[sat[live] < counts[live]]
    return tables


def _seat_rows(discount: float, sweep: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = seat(batch["pair"].to_numpy().view(_U), batch["n"].to_numpy(), batch["fresh"].to_numpy(), discount, sweep)
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(tables)],
                                             ["pair", "word", "before", "n", "seen", "earlier", "tables"])

    return rows


def pair_odds(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Fit the model to rows (pair, word, before, n, seen); pairs with n = 0 are only scored.

    Returns rows (pair, seen, known, base, score) and the number of training
    tokens: known is 1 if training texts hold the word; base and score are
    log10 probabilities by word frequencies and by the model.
    """
    once = F.when(F.col("n") == 1, 1).otherwise(0)
    words = materialize(pairs.filter("n > 0").groupBy("word").agg(
        F.sum("n").alias("word_n"), F.sum(once).alias("single")), "words")
    contexts = materialize(pairs.filter("n > 0").groupBy("before").agg(
        F.sum("n").alias("customers"), F.sum(once).alias("single")), "contexts")
    n_words = words.count()
    tokens, single, double = (x or 0 for x in pairs.agg(
        F.sum("n"), F.sum(once), F.sum(F.when(F.col("n") == 2, 1).otherwise(0))).first())
    discount = min(0.95, max(0.05, single / max(1, single + 2 * double)))

    def totals(table, key, seats, name):
        """Tables per word or restaurant; a pair seen once has one table always."""
        seated = seats.groupBy(key).agg(F.sum("tables").alias("t"), F.sum("earlier").alias("e"))
        return table.join(seated, key, "left").select(
            *[c for c in table.columns if c != "single"], (F.col("single") + F.coalesce("t", F.lit(0.0))).alias(f"{name}_tables"),
            (F.col("single") + F.coalesce("e", F.lit(0.0))).alias(f"{name}_earlier"))

    def parent(tables, below):
        base = (STRENGTH + discount * n_words) / (n_words + 1)
        return (F.greatest(tables - discount, F.lit(0.0)) + base) / (STRENGTH + below)

    def with_totals(rows, seats):
        joined = (rows.join(totals(words, "word", seats, "word"), "word", "left")
                  .join(totals(contexts, "before", seats, "context"), "before", "left"))
        return joined.na.fill(0, ["word_n", "customers", *(f"{a}_{b}" for a in ("word", "context") for b in ("tables", "earlier"))])

    def fresh(when, below):
        return (STRENGTH + discount * F.col(f"context_{when}")) * parent(F.col(f"word_{when}"), below)

    def all_tables(seats):
        return [single + (x or 0) for x in seats.agg(F.sum("tables"), F.sum("earlier")).first()]

    several = pairs.filter("n > 1").select("pair", "word", "before", "n", "seen")
    seats = materialize(several.withColumns({"earlier": F.lit(1.0), "tables": F.lit(1.0)}), "seats")
    for sweep in range(1, SWEEPS + 1):
        rows = with_totals(seats, seats).select("pair", "word", "before", "n", "seen", F.col("tables").alias("earlier"),
                                                fresh("tables", all_tables(seats)[0]).alias("fresh"))
        seats = materialize(rows.mapInArrow(_seat_rows(discount, sweep), seats.schema), "seats")
    few = pairs.filter("n <= 1").select("pair", "word", "before", "n", "seen").withColumns(
        {"earlier": F.col("n").cast("double"), "tables": F.col("n").cast("double")})
    odds = sum((F.col("n") - discount * F.col(when) + fresh(when, below)) / (STRENGTH + F.col("customers"))
               for when, below in zip(("tables", "earlier"), all_tables(seats))) / 2
    return with_totals(few.unionByName(seats), seats).select(
        "pair", "seen", (F.col("word_n") > 0).cast("long").alias("known"),
        F.log10((F.col("word_n") + 0.5) / (tokens + 0.5 * (n_words + 1))).alias("base"), F.log10(odds).alias("score")), tokens


PART = "doc_id long, pair long, n_tokens long, known long, base double, score double"


def _score_common(common):
    """Per document the sums over its common pairs; its other pairs are rows of their own."""
    names = [c.split()[0] for c in PART.split(", ")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, *values = common.value
        for batch in text_slices(batches, 1):
            keys, _, _, rows = _tokens(batch.column(1))
            n = batch.num_rows
            at = np.minimum(np.searchsorted(pairs, keys), max(0, len(pairs) - 1))
            found = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            known, base, odds = (np.bincount(rows[found], v[at[found]], n) for v in values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.nulls(n, pa.int64()), pa.array(np.bincount(rows, minlength=n)),
                 pa.array(known.astype(np.int64)), pa.array(base), pa.array(odds)], names)
            rest, n = keys[~found], int((~found).sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[~found])), pa.array(rest.view(np.int64)), *[pa.nulls(n, pa.int64())] * 2,
                 *[pa.nulls(n, pa.float64())] * 2], names)

    return score


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts with a model of those for which `training` holds.

    A text's tokens are its words (runs without ASCII white space, A-Z
    lower-cased) and one end.  Returns per document: doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability under add-half smoothed word frequencies) and score (under
    the Pitman-Yor model).  Null and empty texts are the end alone.
    """
    spark = docs.sparkSession
    short_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(training, F.lit(False)).cast("long").alias("training"))
    pairs = materialize(
        texts.select("text", "training").mapInArrow(_count, "pair long, word long, before long, n long, seen long")
        .groupBy("pair", "word", "before").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "word-pairs")
    odds, tokens = pair_odds(pairs)
    odds = materialize(odds, "pair-odds")
    least = (odds.agg(F.sum("seen")).first()[0] or 0) / COMMON_PAIRS
    table = odds.filter(F.col("seen") >= least).select("pair", "known", "base", "score").toArrow()
    keys = table["pair"].to_numpy().view(_U)
    order = np.argsort(keys)
    common = spark.sparkContext.broadcast([keys[order], *(table[c].to_numpy()[order] for c in ("known", "base", "score"))])
    parts = materialize(texts.select("doc_id", "text").mapInArrow(_score_common(common), PART), "common-scores")
    rest = (parts.filter("pair is not null").select("doc_id", "pair")
            .join(odds.filter(F.col("seen") < least).select("pair", "known", "base", "score"), "pair")
            .select("doc_id", F.lit(0).cast("long").alias("n_tokens"), "known", "base", "score"))
    return parts.filter("pair is null").drop("pair").unionByName(rest).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))
