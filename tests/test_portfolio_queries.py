"""Portfolio panel, risk and covariance queries against DuckDB statements of the same result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tidemark.operators import panel
from tidemark.plans import portfolio as pf

PAIR = ["portfolio_id", "symbol_a", "symbol_b"]
CASES = {
    "align_panel": (pf.align_panel, pf.ALIGN_PANEL_SQL, ["portfolio_id", "ts", "symbol"]),
    "complete_returns": (pf.complete_returns, pf.COMPLETE_RETURNS_SQL, ["portfolio_id", "ts", "symbol"]),
    "add_cash": (pf.add_cash, pf.ADD_CASH_SQL, ["portfolio_id", "ts", "symbol"]),
    "risk_summary": (pf.risk_summary, pf.RISK_SUMMARY_SQL, ["symbol"]),
    "beta_alpha": (pf.beta_alpha, pf.BETA_ALPHA_SQL, ["portfolio_id", "symbol"]),
    "covariance_sample": (pf.covariance_sample, pf.COVARIANCE_SAMPLE_SQL, PAIR),
    "covariance_shrunk": (pf.covariance_shrunk, pf.COVARIANCE_SHRUNK_SQL, PAIR),
    "covariance_ewma": (pf.covariance_ewma, pf.COVARIANCE_EWMA_SQL, PAIR),
    "correlation": (pf.correlation, pf.CORRELATION_SQL, PAIR),
    "expected_returns": (pf.expected_returns, pf.EXPECTED_RETURNS_SQL, ["portfolio_id", "symbol"]),
    "return_histogram": (pf.return_histogram, pf.RETURN_HISTOGRAM_SQL, ["symbol", "bin"]),
    "resolve_bounds": (pf.resolve_bounds, pf.RESOLVE_BOUNDS_SQL, ["portfolio_id", "symbol"]),
    "portfolio_metrics": (pf.portfolio_metrics, pf.PORTFOLIO_METRICS_SQL, ["portfolio_id"]),
    "holding_values": (pf.holding_values, pf.HOLDING_VALUES_SQL, ["portfolio_id", "ts"]),
    "allocate_capital": (pf.allocate_capital, pf.ALLOCATE_CAPITAL_SQL, ["run_id", "symbol"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, small, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, small), small, sql, keys, rtol=1e-6)


@pytest.mark.parametrize("name", ["align_panel", "complete_returns", "beta_alpha", "covariance_shrunk",
                                  "resolve_bounds", "allocate_capital"])
def test_matches_sql_odd(spark, odd, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, odd), odd, sql, keys, rtol=1e-6)


def test_gram_covariance_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 3))
    rows = [("p", i, s, float(x[i, k])) for i in range(40) for k, s in enumerate("ABC")]
    df = spark.createDataFrame(rows, "portfolio_id string, d int, symbol string, ret double").withColumn(
        "ts", F.timestamp_seconds(F.col("d") * 86400)).drop("d")
    got = {(r.symbol_a, r.symbol_b): r.cov for r in panel.covariance_sample(df).collect()}
    want = np.cov(x, rowvar=False)
    for a, i in zip("ABC", range(3)):
        for b, j in zip("ABC", range(3)):
            assert got[(a, b)] == pytest.approx(want[i, j], rel=1e-9)
