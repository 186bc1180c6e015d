"""Cleaning of vendor price bars.

Bars arrive out of order, repeated, re-delivered with corrections, with
zero-volume prints and null fields.  ``clean_bars`` turns them into one
clean bar per (symbol, freq, ts); the other operators here impute, screen
and standardize series for the models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import PRICE_COLS, SERIES_KEYS, no_nan, norm_symbol
from tidemark.operators.series import (
    BUCKET,
    DEFAULT_CHUNK_ROWS,
    forward_fill,
    number_rows,
    time_bucket,
)

BAR_COLUMNS = ["symbol", "freq", "ts", *PRICE_COLS]


def dedupe_deliveries(bars: DataFrame, keys: Sequence[str] = ("symbol", "freq", "ts")) -> DataFrame:
    """One row per bar key: the latest delivery wins, then the larger close.

    Copies that still tie keep the most complete row (fewest nulls), then
    the larger values, so the choice never depends on file order.
    The symbol is trimmed and upper-cased first and NaN prices count as
    missing (null).  A hash aggregate on the
    full key (fine-grained, so no hot group) with map-side partial merge.
    """
    keys = list(keys)
    b = bars.withColumns({"symbol": norm_symbol("symbol"), **{c: no_nan(c) for c in PRICE_COLS[:4]}})
    filled = sum(F.col(c).isNotNull().cast("int") for c in PRICE_COLS)
    order = F.struct("ingested_at", "close", filled.alias("_n"), *[F.col(c) for c in PRICE_COLS])
    winner = F.max_by(F.struct(*[F.col(c) for c in PRICE_COLS]), order)
    return b.groupBy(*keys).agg(winner.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in PRICE_COLS])


def fill_and_drop(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "ts",
                  cols: Sequence[str] = PRICE_COLS) -> DataFrame:
    """Drop zero-volume rows (null volume stays), forward-fill ``cols``, drop incomplete rows.

    ``rows`` must carry the time bucket column.
    """
    kept = rows.filter(~F.col("volume").eqNullSafe(0))
    filled = forward_fill(kept, keys, order, cols)
    return filled.dropna(subset=list(cols))


def clean_bars_bucketed(bars: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Clean bars with the series time bucket still attached (for numbering rows next)."""
    return fill_and_drop(dedupe_deliveries(bars).withColumn(BUCKET, time_bucket("ts", "freq", chunk_rows)))


def numbered_series(deliveries: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Clean and number bars whose re-deliveries are resolved."""
    filled = fill_and_drop(deliveries.withColumn(BUCKET, time_bucket("ts", "freq", chunk_rows)))
    return number_rows(filled, SERIES_KEYS, "ts")


def clean_bars(bars: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One clean bar per (symbol, freq, ts).

    Re-deliveries resolve to the latest arrival; per series in time order,
    zero-volume bars are dropped, nulls take the latest earlier value of
    their column and rows still incomplete are dropped.  Swapped high/low
    and split jumps are left alone.
    """
    return clean_bars_bucketed(bars, chunk_rows).select(*BAR_COLUMNS)


def clean_series(bars: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 freq: str | None = None) -> DataFrame:
    """Clean bars numbered 0, 1, ... per series in time order (``row_no``).

    ``freq`` keeps one frequency only; the filter runs before cleaning so it
    reaches the scan.
    """
    if freq is not None:
        bars = bars.filter(F.col("freq") == F.lit(freq))
    return numbered_series(dedupe_deliveries(bars), chunk_rows)


def medians(rows: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact median of each column per key, in long form (keys, column, median).

    Equal values are counted first, then a running count over the distinct
    values, which Spark can spill, finds the middle ranks.  So a long series
    is never held in an aggregation buffer.
    """
    keys = [*keys, "column"]
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols])
    counts = rows.select(*keys[:-1], F.inline(cells)).filter("x is not null").groupBy(*keys, "x").agg(
        F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("upto", upto).join(counts.groupBy(*keys).agg(F.sum("n").alias("total")), keys)

    def at(rank):
        return F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("x")))

    low, high = at(F.floor((F.col("total") + 1) / 2)), at(F.floor(F.col("total") / 2) + 1)
    return ranked.groupBy(*keys).agg((low + (high - low) / 2).alias("median"))


def impute_median(rows: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Nulls in ``cols`` take the exact median of the non-null values of their series."""
    keys = list(keys)
    med = medians(rows, keys, cols).groupBy(*keys).agg(
        *[F.max(F.when(F.col("column") == c, F.col("median"))).alias(f"_med_{c}") for c in cols])
    out = rows.join(med, keys, "left")
    return out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")) for c in cols}).drop(
        *[f"_med_{c}" for c in cols]
    )


def screen_features(rows: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    min_present: float | None = 0.5) -> DataFrame:
    """Per series and column: counts, and why a column is unusable as a model input.

    ``reason`` is ``all_null``, ``all_zero``, ``constant`` (one distinct value,
    null counting as a value) or ``sparse`` (fewer than ``floor(min_present*n)``
    values), first match wins; ``keep`` is true when no reason applies.  Needs
    only counts, min and max, so the aggregate merges map-side.
    """
    keys = list(keys)
    long = rows.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_f"),
    ).select(*keys, "_f.feature", "_f.x")
    g = long.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("x").alias("n_present"),
        F.count_if(F.col("x") == 0).alias("_zeros"),
        F.min("x").alias("_lo"),
        F.max("x").alias("_hi"),
    )
    one_value = (F.col("n_present") == 0) | ((F.col("n_present") == F.col("n_rows")) & (F.col("_lo") == F.col("_hi")))
    reason = (
        F.when(F.col("n_present") == 0, "all_null")
        .when(F.col("_zeros") == F.col("n_rows"), "all_zero")
        .when(one_value, "constant")
    )
    if min_present is not None:
        reason = reason.when(F.col("n_present") < F.floor(F.lit(min_present) * F.col("n_rows")), "sparse")
    return g.select(*keys, "feature", "n_rows", "n_present", reason.isNull().alias("keep"), reason.alias("reason"))


def standardize(rows: DataFrame, keys: Sequence[str], cols: Sequence[str], fit_filter=None,
                ddof: int = 0, suffix: str = "_z") -> DataFrame:
    """z = (x - mean)/std per series, statistics fitted on rows passing ``fit_filter``.

    A zero std becomes 1; series without fitting rows get null.  ``ddof`` 0
    is the population std used for models, 1 the sample std.
    """
    keys = list(keys)
    fit = rows if fit_filter is None else rows.filter(fit_filter)
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = fit.groupBy(*keys).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[sd(c).alias(f"_s_{c}") for c in cols]
    )
    out = rows.join(stats, keys, "left")
    z = {}
    for c in cols:
        s = F.col(f"_s_{c}")
        s = F.when(s == 0, F.lit(1.0)).otherwise(s)
        z[f"{c}{suffix}"] = (F.col(c) - F.col(f"_m_{c}")) / s
    return out.withColumns(z).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def latest_rows(df: DataFrame, keys: Sequence[str], order: str = "ts") -> DataFrame:
    """The row with the greatest ``order`` per key, all columns unchanged."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in rest]
    )
