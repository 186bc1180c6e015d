"""Bar-series queries against DuckDB statements of the same result, on small and odd tables."""

import pytest

from tests.oracle import compare
from tidemark.plans import bars

CASES = {
    "clean_bars": (bars.clean_bars, bars.CLEAN_BARS_SQL, ["symbol", "freq", "ts"]),
    "bar_returns": (bars.bar_returns, bars.BAR_RETURNS_SQL, ["symbol", "freq", "ts"]),
    "lagged_returns": (bars.lagged_returns, bars.LAGGED_RETURNS_SQL, ["symbol", "freq", "ts"]),
    "moving_averages": (bars.moving_averages, bars.MOVING_AVERAGES_SQL, ["symbol", "freq", "ts"]),
    "ema_macd": (bars.ema_macd, bars.EMA_MACD_SQL, ["symbol", "freq", "ts"]),
    "rsi": (bars.rsi, bars.RSI_SQL, ["symbol", "freq", "ts"]),
    "return_features": (bars.return_features, bars.RETURN_FEATURES_SQL, ["symbol", "freq", "ts"]),
    "price_momentum": (bars.price_momentum, bars.PRICE_MOMENTUM_SQL, ["symbol", "freq", "ts"]),
    "drawdown": (bars.drawdown, bars.DRAWDOWN_SQL, ["symbol", "freq", "ts"]),
    "rolling_risk_report": (bars.rolling_risk_report, bars.ROLLING_RISK_REPORT_SQL, ["symbol", "ts"]),
    "forward_targets": (bars.forward_targets, bars.FORWARD_TARGETS_SQL, ["symbol", "freq", "ts"]),
    "trend_channel": (bars.trend_channel, bars.TREND_CHANNEL_SQL, ["symbol", "ts"]),
    "channel_regions": (bars.channel_regions, bars.CHANNEL_REGIONS_SQL, ["symbol", "ts"]),
    "impute_median": (bars.impute_median, bars.IMPUTE_MEDIAN_SQL, ["symbol", "freq", "ts"]),
    "screen_features": (bars.screen_features, bars.SCREEN_FEATURES_SQL, ["symbol", "freq", "feature"]),
    "standardize_features": (bars.standardize_features, bars.STANDARDIZE_FEATURES_SQL, ["symbol", "freq", "ts"]),
    "latest_snapshot": (bars.latest_snapshot, bars.LATEST_SNAPSHOT_SQL, ["symbol", "freq"]),
    "price_panel": (bars.price_panel, bars.PRICE_PANEL_SQL, ["ts"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, small, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, small), small, sql, keys)


@pytest.mark.parametrize("name", ["clean_bars", "impute_median", "screen_features", "trend_channel", "ema_macd",
                                  "rolling_risk_report", "rsi"])
def test_matches_sql_odd(spark, odd, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, odd), odd, sql, keys)


def test_regime_features_are_complete_rows(spark, small):
    out = bars.regime_features(spark, small)
    assert out.count() > 0
    assert out.dropna().count() == out.count()
    assert out.groupBy("symbol", "freq", "ts").count().filter("count > 1").count() == 0


def test_rsi_example(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidemark.operators import indicators as ind

    df = spark.createDataFrame([(i, float(c)) for i, c in enumerate([10, 12, 11, 11, 11])], "i long, close double")
    w = Window.orderBy("i")
    got = [r[0] for r in df.select(ind.rsi("close", w, 2).alias("r")).orderBy(F.col("i")).collect()]
    assert got[0] is None and got[4] is None
    assert got[1] == pytest.approx(100.0) and got[2] == pytest.approx(66.666667) and got[3] == pytest.approx(0.0)


def test_drawdown_example(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.series import BUCKET, running_max

    df = spark.createDataFrame([("A", i, float(c), 0) for i, c in enumerate([100, 120, 90, 130])],
                               f"symbol string, ts long, close double, {BUCKET} long")
    out = running_max(df, ["symbol"], "ts", "close", "peak").orderBy("ts")
    got = [r[0] for r in out.select(F.col("close") / F.col("peak") - 1).collect()]
    assert got == pytest.approx([0.0, 0.0, -0.25, 0.0])
