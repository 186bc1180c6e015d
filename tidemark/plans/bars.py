"""Queries over the bars table: clean bars, returns and indicators per series.

Every function takes the session and the folder holding the tables and
returns a DataFrame.  A "series" is one (symbol, freq) of clean bars in time
order; windows count rows, not days.  Each query has a DuckDB statement
beside it that states the same result over the raw tables, used as a test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import PRICE_COLS, SERIES_KEYS, utc_timestamp
from tidemark.operators import cleaning, indicators as ind
from tidemark.operators.series import DEFAULT_CHUNK_ROWS, running_max
from tidemark.session import materialize, scratch_path
from tidemark.sources.store import read_store
from tidemark.sources.tables import Tables

K = SERIES_KEYS
_CLEAN = ["symbol", "freq", "ts", *PRICE_COLS]

# DuckDB: the clean bars as common table expressions, shared by the statements below.
CLEAN_BARS_CTE = """
_raw AS (
  SELECT upper(trim(symbol)) AS symbol, freq, ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, ingested_at FROM bars
), _dedup AS (
  SELECT * FROM _raw
  QUALIFY row_number() OVER (PARTITION BY symbol, freq, ts ORDER BY ingested_at DESC, close DESC NULLS LAST,
    (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
), _kept AS (
  SELECT * FROM _dedup WHERE volume IS DISTINCT FROM 0
), _filled AS (
  SELECT symbol, freq, ts,
         last_value(open IGNORE NULLS) OVER _w AS open,
         last_value(high IGNORE NULLS) OVER _w AS high,
         last_value(low IGNORE NULLS) OVER _w AS low,
         last_value(close IGNORE NULLS) OVER _w AS close,
         last_value(volume IGNORE NULLS) OVER _w AS volume
  FROM _kept
  WINDOW _w AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), clean AS (
  SELECT * FROM _filled
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, freq ORDER BY ts) - 1 AS rn,
         close / nullif(lag(close) OVER (PARTITION BY symbol, freq ORDER BY ts), 0) - 1 AS ret
  FROM clean
)"""


def _sql(body: str) -> str:
    """Prefix ``body`` (a SELECT, or more CTEs starting with a comma then a SELECT) with the clean bars."""
    body = body.strip()
    if body.startswith(","):
        return "WITH " + CLEAN_BARS_CTE.strip() + body + "\n"
    return "WITH " + CLEAN_BARS_CTE.strip() + "\n" + body + "\n"


def clean_series(spark: SparkSession, root: str, freq: str | None = None,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Numbered clean bars of the folder's bars table (optionally one frequency)."""
    return cleaning.clean_series(Tables(spark, root).bars, chunk_rows, freq)


def stored_series(spark: SparkSession, root: str, freq: str = "1d") -> DataFrame:
    """Numbered clean bars of one frequency, cleaned once and written for the steps that read them again and again."""
    bars = Tables(spark, root).bars.filter(F.col("freq") == F.lit(freq))
    deliveries = materialize(cleaning.dedupe_deliveries(bars), "deliveries")
    return materialize(cleaning.numbered_series(deliveries), "series")


# ---------------------------------------------------------------- clean bars

CLEAN_BARS_SQL = _sql("SELECT symbol, freq, ts, open, high, low, close, volume FROM clean")


def clean_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean bars table and return it as read back.

    The table is written to ``out`` (default: a fresh folder under the
    session's checkpoint folder), partitioned by frequency.
    """
    bars = cleaning.clean_bars(Tables(spark, root).bars)
    path = out or scratch_path(spark, "clean_bars")
    bars.write.mode("overwrite").partitionBy("freq").parquet(path)
    return read_store(spark, path)


# ------------------------------------------------------------------ returns

BAR_RETURNS_SQL = _sql("SELECT symbol, freq, ts, ret FROM numbered")


def with_returns(rows: DataFrame, back: int = 1, fwd: int = 0, more=None) -> DataFrame:
    """Add ``ret`` (and whatever ``more(df, w)`` adds) per chunk of each series."""
    def build(df, w):
        df = df.withColumn("ret", ind.simple_return("close", w))
        return more(df, w) if more else df
    return ind.over_series(rows, K, back, fwd, build)


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple return of each clean bar against the previous bar of its series."""
    return with_returns(clean_series(spark, root)).select(*K, "ts", "ret")


LAGGED_RETURNS_SQL = _sql("""
SELECT symbol, freq, ts,
       lag(ret, 1) OVER w AS ret_lag_1, lag(ret, 3) OVER w AS ret_lag_3, lag(ret, 5) OVER w AS ret_lag_5
FROM numbered WINDOW w AS (PARTITION BY symbol, freq ORDER BY ts)
""")


def lagged_return_cols(w, lags=(1, 3, 5)) -> dict:
    return {f"ret_lag_{k}": F.lag("ret", k).over(w) for k in lags}


def lagged_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's return 1, 3 and 5 rows earlier within its series."""
    rows = with_returns(clean_series(spark, root), back=6,
                        more=lambda df, w: df.withColumns(lagged_return_cols(w)))
    return rows.select(*K, "ts", "ret_lag_1", "ret_lag_3", "ret_lag_5")


# ----------------------------------------------------------- moving averages

MOVING_AVERAGES_SQL = _sql("""
SELECT symbol, freq, ts,
  CASE WHEN count(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
       THEN avg(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10,
  CASE WHEN count(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
       THEN avg(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
  CASE WHEN count(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 149 PRECEDING AND CURRENT ROW) = 150
       THEN avg(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 149 PRECEDING AND CURRENT ROW) END AS sma_150
FROM clean
""")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean close over the last 10, 50 and 150 rows of each series."""
    def build(df, w):
        return df.withColumns({f"sma_{n}": ind.sma("close", w, n) for n in (10, 50, 150)})
    out = ind.over_series(clean_series(spark, root), K, 149, 0, build)
    return out.select(*K, "ts", "sma_10", "sma_50", "sma_150")


EMA_MACD_SQL = _sql("""
, _lists AS (
  SELECT symbol, freq, ts,
         list(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 500 PRECEDING AND CURRENT ROW) AS xs
  FROM clean
), _e AS (
  SELECT symbol, freq, ts,
         list_reduce(xs[-210:], lambda e, x: e + (2.0 / 13.0) * (x - e)) AS ema_12,
         list_reduce(xs[-450:], lambda e, x: e + (2.0 / 27.0) * (x - e)) AS ema_26
  FROM _lists
)
SELECT symbol, freq, ts, ema_12, ema_26, ema_12 - ema_26 AS macd FROM _e
""")


def ema_macd(spark: SparkSession, root: str) -> DataFrame:
    """EMAs of close with spans 12 and 26 and their difference (MACD), per series."""
    def build(df, w):
        df = ind.with_ema(df, K, "close", {"ema_12": 12, "ema_26": 26}, w)
        return df.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    out = ind.over_series(clean_series(spark, root), K, ind.ema_depth(26), 0, build)
    return out.select(*K, "ts", "ema_12", "ema_26", "macd")


RSI_SQL = _sql("""
, _d AS (
  SELECT symbol, freq, ts,
         coalesce(close - lag(close) OVER (PARTITION BY symbol, freq ORDER BY ts), 0) AS d FROM clean
), _g AS (
  SELECT symbol, freq, ts,
         count(d) OVER w AS n, avg(greatest(d, 0)) OVER w AS gain, avg(greatest(-d, 0)) OVER w AS loss
  FROM _d WINDOW w AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, freq, ts, CASE WHEN n = 14 AND gain + loss <> 0 THEN 100 * gain / (gain + loss) END AS rsi_14 FROM _g
""")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """RSI over 14 rows with simple means; the first difference of a series counts as 0."""
    out = ind.over_series(clean_series(spark, root), K, 14, 0,
                          lambda df, w: df.withColumn("rsi_14", ind.rsi("close", w, 14)))
    return out.select(*K, "ts", "rsi_14")


RETURN_FEATURES_SQL = _sql("""
, _s AS (
  SELECT symbol, freq, ts, ret,
    count(ret) OVER w5 AS n5, stddev_samp(ret) OVER w5 AS sd5,
    count(ret) OVER w10 AS n10, stddev_samp(ret) OVER w10 AS sd10, avg(ret) OVER w10 AS m10,
    count(ret) OVER w50 AS n50, stddev_samp(ret) OVER w50 AS sd50, avg(ret) OVER w50 AS m50
  FROM numbered
  WINDOW w5 AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, freq, ts,
  CASE WHEN n5 = 5 THEN sd5 END AS vol_5,
  CASE WHEN n10 = 10 THEN sd10 END AS vol_10,
  CASE WHEN n10 = 10 THEN m10 END AS mean_ret_10,
  CASE WHEN n50 = 50 AND sd50 <> 0 THEN m50 / sd50 END AS sharpe_50,
  CASE WHEN n50 = 50 AND sd50 <> 0 THEN (ret - m50) / sd50 END AS zscore_50
FROM _s
""")


def return_feature_cols(w) -> dict:
    return {
        "vol_5": ind.rolling_volatility("ret", w, 5),
        "vol_10": ind.rolling_volatility("ret", w, 10),
        "mean_ret_10": ind.rolling(F.avg, "ret", w, 10),
        "sharpe_50": ind.rolling_sharpe_ratio("ret", w, 50),
        "zscore_50": ind.rolling_zscore("ret", w, 50),
    }


def return_features(spark: SparkSession, root: str) -> DataFrame:
    """Rolling volatility, mean return, Sharpe-style ratio and z-score of returns per series."""
    rows = with_returns(clean_series(spark, root), back=50,
                        more=lambda df, w: df.withColumns(return_feature_cols(w)))
    return rows.select(*K, "ts", "vol_5", "vol_10", "mean_ret_10", "sharpe_50", "zscore_50")


PRICE_MOMENTUM_SQL = _sql("""
SELECT symbol, freq, ts, close - lag(close, 10) OVER (PARTITION BY symbol, freq ORDER BY ts) AS momentum_10 FROM clean
""")


def price_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Close minus the close ten rows earlier, per series."""
    out = ind.over_series(clean_series(spark, root), K, 10, 0,
                          lambda df, w: df.withColumn("momentum_10", ind.momentum("close", w, 10)))
    return out.select(*K, "ts", "momentum_10")


DRAWDOWN_SQL = _sql("""
SELECT symbol, freq, ts,
       close / max(close) OVER (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
FROM clean
""")


def drawdown(spark: SparkSession, root: str) -> DataFrame:
    """close / running maximum close - 1 since the start of each series."""
    rows = cleaning.clean_bars_bucketed(Tables(spark, root).bars)
    rows = running_max(rows, K, "ts", "close", "_peak")
    return rows.select(*K, "ts", (F.col("close") / F.col("_peak") - F.lit(1.0)).alias("drawdown"))


ROLLING_RISK_REPORT_SQL = _sql("""
, _w AS (
  SELECT symbol, ts, ret,
    count(ret) OVER w AS n, avg(ret) OVER w AS m, stddev_samp(ret) OVER w AS sd,
    count(CASE WHEN ret < 0 THEN ret END) OVER w AS nneg,
    stddev_samp(CASE WHEN ret < 0 THEN ret END) OVER w AS sdneg,
    list(ret) OVER w AS rs
  FROM numbered WHERE freq = '1d'
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
), _dd AS (
  SELECT *, list_reduce(
      list_transform(rs, lambda x: {'w': 1 + x, 'p': 1 + x, 'd': 0.0}),
      lambda s, t: {'w': s.w * t.w, 'p': greatest(s.p, s.w * t.w), 'd': least(s.d, s.w * t.w / greatest(s.p, s.w * t.w) - 1)}
    ).d AS mdd
  FROM _w WHERE n = 63
)
SELECT symbol, ts,
  CASE WHEN sd <> 0 THEN sd * sqrt(252) END AS vol,
  CASE WHEN sd <> 0 THEN (m - {rf} / 252) / sd * sqrt(252) END AS sharpe,
  CASE WHEN nneg >= 2 AND sdneg <> 0 THEN (m - {rf} / 252) / (sdneg * sqrt(252)) END AS sortino,
  mdd AS max_dd
FROM _dd
UNION ALL
SELECT symbol, ts, NULL, NULL, NULL, NULL FROM _w WHERE n <> 63
""").replace("{rf}", "0.04")


def rolling_risk_report(spark: SparkSession, root: str, rf: float = 0.04, n: int = 63) -> DataFrame:
    """63-row rolling annualized volatility, Sharpe, Sortino and max drawdown of daily returns."""
    rows = with_returns(clean_series(spark, root, freq="1d"), back=n,
                        more=lambda df, w: ind.with_rolling_risk(df, "ret", w, n, rf))
    return rows.select("symbol", "ts", "vol", "sharpe", "sortino", "max_dd")


FORWARD_TARGETS_SQL = _sql("""
, _f AS (
  SELECT symbol, freq, ts,
    lead(close, 1) OVER w / nullif(close, 0) - 1 AS future_return_1d,
    lead(close, 5) OVER w / nullif(close, 0) - 1 AS future_return_5d
  FROM clean WINDOW w AS (PARTITION BY symbol, freq ORDER BY ts)
)
SELECT symbol, freq, ts,
  future_return_1d, CAST(CASE WHEN future_return_1d IS NULL THEN NULL WHEN future_return_1d > 0 THEN 1 ELSE 0 END AS INTEGER) AS future_return_1d_class,
  future_return_5d, CAST(CASE WHEN future_return_5d IS NULL THEN NULL WHEN future_return_5d > 0 THEN 1 ELSE 0 END AS INTEGER) AS future_return_5d_class
FROM _f
""")


def target_cols(w, horizons=(1, 5)) -> dict:
    out = {}
    for h in horizons:
        out[f"future_return_{h}d"] = ind.forward_return("close", w, h)
    for h in horizons:
        out[f"future_return_{h}d_class"] = ind.up_class(F.col(f"future_return_{h}d"))
    return out


def forward_targets(spark: SparkSession, root: str) -> DataFrame:
    """Forward returns at 1 and 5 rows and their up/down class; unknown futures stay null."""
    def build(df, w):
        t = target_cols(w)
        df = df.withColumns({k: v for k, v in t.items() if not k.endswith("_class")})
        return df.withColumns({k: v for k, v in t.items() if k.endswith("_class")})
    out = ind.over_series(clean_series(spark, root), K, 0, 5, build)
    return out.select(*K, "ts", "future_return_1d", "future_return_1d_class",
                      "future_return_5d", "future_return_5d_class")


# ------------------------------------------------------------ trend channel

TREND_CHANNEL_SQL = _sql("""
, _t AS (
  SELECT symbol, ts,
    count(*) OVER w AS n,
    regr_slope(ln(close), rn) OVER w AS b, regr_intercept(ln(close), rn) OVER w AS a,
    regr_syy(ln(close), rn) OVER w AS syy, regr_sxy(ln(close), rn) OVER w AS sxy, regr_sxx(ln(close), rn) OVER w AS sxx,
    rn - 1 AS lastx
  FROM numbered WHERE freq = '1d'
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
), _m AS (
  SELECT symbol, ts,
    CASE WHEN n = 252 THEN a + b * lastx END AS mid,
    CASE WHEN n = 252 THEN sqrt(greatest((syy - sxy * sxy / sxx) / n, 0)) END AS sigma
  FROM _t
)
SELECT symbol, ts, mid, sigma,
  CASE WHEN sigma > 1e-12 THEN mid - sigma END AS l1, CASE WHEN sigma > 1e-12 THEN mid - 2 * sigma END AS l2,
  CASE WHEN sigma > 1e-12 THEN mid + sigma END AS u1, CASE WHEN sigma > 1e-12 THEN mid + 2 * sigma END AS u2
FROM _m
""")


def channel_rows(spark: SparkSession, root: str, lookback: int = 252, k1: float = 1.0, k2: float = 2.0) -> DataFrame:
    def build(df, w):
        return df.withColumns(ind.trend_channel_cols("close", w, lookback, k1, k2))
    return ind.over_series(clean_series(spark, root, freq="1d"), K, lookback, 0, build)


def trend_channel(spark: SparkSession, root: str, lookback: int = 252, k1: float = 1.0, k2: float = 2.0) -> DataFrame:
    """Log-price regression channel from the preceding ``lookback`` rows of each daily series."""
    return channel_rows(spark, root, lookback, k1, k2).select("symbol", "ts", "mid", "sigma", "l1", "l2", "u1", "u2")


CHANNEL_REGIONS_SQL = _sql("""
, _t AS (
  SELECT symbol, ts, ln(close) AS p,
    count(*) OVER w AS n,
    regr_slope(ln(close), rn) OVER w AS b, regr_intercept(ln(close), rn) OVER w AS a,
    regr_syy(ln(close), rn) OVER w AS syy, regr_sxy(ln(close), rn) OVER w AS sxy, regr_sxx(ln(close), rn) OVER w AS sxx,
    rn - 1 AS lastx
  FROM numbered WHERE freq = '1d'
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
), _m AS (
  SELECT symbol, ts, p,
    CASE WHEN n = 252 THEN a + b * lastx END AS mid,
    CASE WHEN n = 252 THEN sqrt(greatest((syy - sxy * sxy / sxx) / n, 0)) END AS sigma
  FROM _t
), _c AS (
  SELECT symbol, ts, p, mid,
    CASE WHEN sigma > 1e-12 THEN mid - sigma END AS l1, CASE WHEN sigma > 1e-12 THEN mid - 2 * sigma END AS l2,
    CASE WHEN sigma > 1e-12 THEN mid + sigma END AS u1, CASE WHEN sigma > 1e-12 THEN mid + 2 * sigma END AS u2
  FROM _m
)
SELECT symbol, ts, p AS log_price,
  CASE WHEN l2 IS NULL THEN NULL WHEN p < l2 THEN 'beyond_l2' WHEN p < l1 THEN 'l1_l2' WHEN p < mid THEN 'mean_l1'
       WHEN p < u1 THEN 'mean_u1' WHEN p < u2 THEN 'u1_u2' ELSE 'beyond_u2' END AS region,
  CASE WHEN l2 IS NULL THEN NULL WHEN p < l2 THEN (l2 - p) / nullif(abs(l2), 0) WHEN p < l1 THEN (l1 - p) / nullif(abs(l1), 0)
       WHEN p < mid THEN (mid - p) / nullif(abs(mid), 0) WHEN p < u1 THEN (p - mid) / nullif(abs(mid), 0)
       WHEN p < u2 THEN (p - u1) / nullif(abs(u1), 0) ELSE (p - u2) / nullif(abs(u2), 0) END AS distance
FROM _c
""")


def channel_regions(spark: SparkSession, root: str, lookback: int = 252) -> DataFrame:
    """Region of each day's log close in its trend channel and its relative distance."""
    rows = channel_rows(spark, root, lookback)
    p = F.ln("close")
    region, dist = ind.channel_region(p, F.col("mid"), F.col("l1"), F.col("l2"), F.col("u1"), F.col("u2"))
    return rows.select("symbol", "ts", p.alias("log_price"), region.alias("region"), dist.alias("distance"))


# ---------------------------------------------------------- regime features

REGIME_WINDOWS = {"1d": (50, 150, 14, 10, 10), "other": (24, 72, 7, 24, 24)}


def _regime_build(windows):
    s_short, s_long, n_rsi, n_vol, n_mom = windows

    def build(df, w):
        df = df.withColumn("ret", ind.simple_return("close", w))
        df = df.withColumns({
            "volatility": ind.rolling_volatility("ret", w, n_vol),
            "momentum": ind.momentum("close", w, n_mom),
            "sma_short": ind.sma("close", w, s_short),
            "sma_long": ind.sma("close", w, s_long),
            "rsi": ind.rsi("close", w, n_rsi, first_diff_zero=False),
        })
        df = ind.with_ema(df, K, "close", {"ema_12": 12, "ema_26": 26}, w)
        return df.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    back = max(s_long, n_rsi + 1, n_vol + 1, n_mom, ind.ema_depth(26))
    return build, back


REGIME_FEATURE_COLS = ["ret", "volatility", "momentum", "sma_short", "sma_long", "macd", "rsi"]


def regime_feature_rows(bars: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Indicator set for regime models on raw bars; windows depend on the bar frequency."""
    parts = []
    for freq_is_daily, windows in ((True, REGIME_WINDOWS["1d"]), (False, REGIME_WINDOWS["other"])):
        cond = (F.col("freq") == "1d") if freq_is_daily else (F.col("freq") != "1d")
        rows = cleaning.number_rows(
            cleaning.clean_bars_bucketed(bars.filter(cond), chunk_rows), K, "ts")
        build, back = _regime_build(windows)
        parts.append(ind.over_series(rows, K, back, 0, build, chunk_rows))
    out = parts[0].unionByName(parts[1])
    return out.select(*K, "ts", *REGIME_FEATURE_COLS).dropna()


def regime_features(spark: SparkSession, root: str) -> DataFrame:
    """Return, volatility, momentum, two SMAs, MACD and RSI per series; incomplete rows dropped."""
    return regime_feature_rows(Tables(spark, root).bars)


# ------------------------------------------------ imputing, screening, scaling

_DEDUP_CTE = """
WITH _raw AS (
  SELECT upper(trim(symbol)) AS symbol, freq, ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, ingested_at FROM bars
), d AS (
  SELECT * FROM _raw
  QUALIFY row_number() OVER (PARTITION BY symbol, freq, ts ORDER BY ingested_at DESC, close DESC NULLS LAST,
    (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
)"""

IMPUTE_MEDIAN_SQL = _DEDUP_CTE + """
SELECT symbol, freq, ts,
  coalesce(close, median(close) OVER (PARTITION BY symbol, freq)) AS close,
  coalesce(CAST(volume AS DOUBLE), median(CAST(volume AS DOUBLE)) OVER (PARTITION BY symbol, freq)) AS volume
FROM d
"""


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated raw bars with null close and volume filled by the series median."""
    d = cleaning.dedupe_deliveries(Tables(spark, root).bars).select(*K, "ts", "close", F.col("volume").cast("double"))
    return cleaning.impute_median(d, K, ["close", "volume"]).select(*K, "ts", "close", "volume")


SCREEN_FEATURES_SQL = _DEDUP_CTE + """
, long AS (
  SELECT symbol, freq, 'open' AS feature, open AS x FROM d UNION ALL
  SELECT symbol, freq, 'high', high FROM d UNION ALL
  SELECT symbol, freq, 'low', low FROM d UNION ALL
  SELECT symbol, freq, 'close', close FROM d UNION ALL
  SELECT symbol, freq, 'volume', CAST(volume AS DOUBLE) FROM d
), g AS (
  SELECT symbol, freq, feature, count(*) AS n_rows, count(x) AS n_present,
         count(*) FILTER (WHERE x = 0) AS zeros,
         count(DISTINCT x) + max(CASE WHEN x IS NULL THEN 1 ELSE 0 END) AS n_distinct
  FROM long GROUP BY ALL
), r AS (
  SELECT *, CASE WHEN n_present = 0 THEN 'all_null' WHEN zeros = n_rows THEN 'all_zero'
                 WHEN n_distinct <= 1 THEN 'constant' WHEN n_present < floor(0.5 * n_rows) THEN 'sparse' END AS reason
  FROM g
)
SELECT symbol, freq, feature, n_rows, n_present, reason IS NULL AS keep, reason FROM r
"""


def screen_features(spark: SparkSession, root: str) -> DataFrame:
    """Per series and price column: whether it is usable as a model input, and why not."""
    d = cleaning.dedupe_deliveries(Tables(spark, root).bars)
    return cleaning.screen_features(d, K, PRICE_COLS)


STANDARDIZE_FEATURES_SQL = _sql("""
, s AS (
  SELECT symbol, freq, avg(close) AS mc, stddev_pop(close) AS sc, avg(volume) AS mv, stddev_pop(volume) AS sv
  FROM clean WHERE ts < TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY ALL
)
SELECT c.symbol, c.freq, c.ts,
  (c.close - s.mc) / CASE WHEN s.sc = 0 THEN 1 ELSE s.sc END AS close_z,
  (c.volume - s.mv) / CASE WHEN s.sv = 0 THEN 1 ELSE s.sv END AS volume_z
FROM clean c LEFT JOIN s USING (symbol, freq)
""")


def standardize_features(spark: SparkSession, root: str, cut: str = "2020-01-01 00:00:00") -> DataFrame:
    """Z-scores of close and volume with per-series statistics fitted before ``cut``."""
    rows = cleaning.clean_bars(Tables(spark, root).bars)
    cut_ts = utc_timestamp(cut)
    out = cleaning.standardize(rows, K, ["close", "volume"], fit_filter=F.col("ts") < cut_ts)
    return out.select(*K, "ts", "close_z", "volume_z")


LATEST_SNAPSHOT_SQL = _sql("""
SELECT symbol, freq, ts, open, high, low, close, volume FROM clean
QUALIFY row_number() OVER (PARTITION BY symbol, freq ORDER BY ts DESC) = 1
""")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest clean bar per symbol and frequency."""
    return cleaning.latest_rows(cleaning.clean_bars(Tables(spark, root).bars), K).select(*_CLEAN)


PRICE_PANEL_SQL = _sql("""
SELECT ts, map(list(symbol ORDER BY symbol), list(close ORDER BY symbol)) AS closes, CAST(count(*) AS INTEGER) AS n_symbols
FROM clean WHERE freq = '1d' GROUP BY ts
""")


def price_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per date with a map of every symbol's daily close that day."""
    rows = cleaning.clean_bars(Tables(spark, root).bars.filter(F.col("freq") == "1d"))
    g = rows.groupBy("ts").agg(F.map_from_entries(F.collect_list(F.struct("symbol", "close"))).alias("closes"))
    return g.select("ts", "closes", F.size("closes").cast("int").alias("n_symbols"))
