"""Find benchmark passages in documents with a prefix-filtered set join.

An item is cut into windows of consecutive words, and a window into shingles
of three words.  A document holds a window exactly if it holds all its
shingles at the right places, so it holds the window's rarest shingle: only
that one (the prefix of a set that must be contained whole) is joined.
Length and position rule out windows that would stick out of the document,
and the remaining shingles confirm the rest.  Everything is DataFrame
operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Everything that separates words: ASCII without letters and digits.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
SHINGLE = 3


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _shingle(width: int, *words: Column) -> Column:
    """Hash of the first `width` of the given words; null if one is missing."""
    return F.when(words[width - 1].isNotNull(), F.xxhash64(F.lit(width), *words[:width]))


def _placed_shingles(table: DataFrame, keep: list[str], words: str, widths: list[int]) -> DataFrame:
    """Rows (keep..., pos, shingle): every run of consecutive words, for each width."""
    n = F.size(words)
    runs = F.arrays_zip(F.col(words).alias("w1"), F.slice(words, F.lit(2), n).alias("w2"),
                        F.slice(words, F.lit(3), n).alias("w3"))
    rows = table.select(*keep, F.posexplode(runs).alias("pos", "run"))
    hashes = [_shingle(w, F.col("run.w1"), F.col("run.w2"), F.col("run.w3")) for w in widths]
    one = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return rows.select(*keep, "pos", one.alias("shingle")).filter("shingle is not null")


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (item_id, window_id, words): every run of `window` words; a shorter item is one window."""
    words = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    return (words.select("item_id", "w", F.explode(starts).alias("at"))
            .select("item_id", F.slice("w", F.col("at"), F.lit(window)).alias("words"))
            .withColumn("window_id", F.xxhash64(F.size("words"), F.concat_ws(" ", "words"))).distinct())


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """Every place where a document holds a window of a benchmark item.

    Returns distinct rows (doc_id, start, length, item_id): the first word's
    number (from 0) and the number of words.  Null and wordless texts match
    nothing on either side; repeated items are all reported, and repeated
    document rows match like a single one.
    """
    windows = materialize(item_windows(items, window, item_col, item_text_col), "windows")
    sets = windows.select("window_id", "words").distinct()
    full = sets.filter(F.size("words") >= SHINGLE)
    short = sets.filter(F.size("words") < SHINGLE)
    parts = _placed_shingles(full.withColumn("length", F.size("words")), ["window_id", "length"], "words", [SHINGLE])
    widths = [SHINGLE]
    for width in sorted({r[0] for r in short.select(F.size("words")).distinct().collect()}):
        widths.append(width)
        parts = parts.union(_placed_shingles(
            short.filter(F.size("words") == width).withColumn("length", F.size("words")),
            ["window_id", "length"], "words", [width]))
    parts = materialize(parts, "window-shingles")
    vocabulary = materialize(parts.select("shingle").distinct(), "benchmark-shingles")

    texts = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("w"))
    places = _placed_shingles(texts.withColumn("n", F.size("w")), ["doc_id", "n"], "w", widths)
    found = materialize(places.join(vocabulary, "shingle"), "found-shingles")

    rarity = found.groupBy("shingle").agg(F.count("*").alias("n_found"))
    prefix = materialize(
        parts.join(rarity, "shingle").groupBy("window_id", "length")
        .agg(F.count("*").alias("n_parts"), F.min_by(F.struct("shingle", "pos"), F.struct("n_found", "shingle", "pos"))
             .alias("rare"))
        .filter(F.col("n_parts") == F.greatest(F.lit(1), F.col("length") - SHINGLE + 1))
        .select("window_id", "length", "n_parts", "rare.shingle", F.col("rare.pos").alias("at")), "prefixes")
    candidates = (found.join(prefix, "shingle").withColumn("start", F.col("pos") - F.col("at"))
                  .filter("start >= 0 and start + length <= n")
                  .select("doc_id", "start", "length", "window_id", "n_parts").distinct())
    expected = (candidates.join(parts.select("window_id", "shingle", F.col("pos").alias("at")), "window_id")
                .withColumn("pos", F.col("start") + F.col("at")))
    held = (expected.join(found.select("doc_id", "pos", "shingle"), ["doc_id", "pos", "shingle"], "left_semi")
            .groupBy("doc_id", "start", "length", "window_id", "n_parts").agg(F.count("*").alias("n_held"))
            .filter("n_held = n_parts"))
    return (held.join(windows.select("window_id", "item_id").distinct(), "window_id")
            .select("doc_id", "start", "length", "item_id").distinct())


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text") -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and which items they come from.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (SHA-256 of the
    item ids sorted as strings and joined by commas), contaminated.
    """
    matches = materialize(benchmark_matches(docs, items, window, id_col, text_col, item_col, item_text_col), "matches")
    hit = (matches.select("doc_id", "start", "length").distinct()
           .select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")).distinct()
           .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    named = (matches.select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("doc_id").agg(F.count("*").alias("n_items"), F.array_sort(F.collect_list("item")).alias("items")))
    report = (docs.select(F.col(id_col).alias("doc_id"), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
              .join(hit.join(named, "doc_id"), "doc_id", "left"))
    return report.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>"))), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
