"""Whole jobs: each runs a chain of queries over all runs or portfolios, writes its tables, returns a report.

Tables go to ``out`` (default: a fresh folder under the session's
checkpoint folder), one sub-folder per table.  The returned DataFrame is the
job's main report, read back from what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import PERIODS_PER_YEAR
from tidemark.operators import panel, pnl
from tidemark.plans import allocation, features, forecast, model_search, portfolio
from tidemark.plans.bars import _sql
from tidemark.plans.performance import SIGNAL_CTE, signal_capital
from tidemark.plans.portfolio import daily_clean
from tidemark.session import materialize, scratch_path
from tidemark.sources.series_files import files_without_data, read_series_files
from tidemark.sources.tables import Tables


def _write(df: DataFrame, base: str, name: str) -> DataFrame:
    path = os.path.join(base, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ signal job

ML_SIGNAL_BACKTEST_SQL = _sql(SIGNAL_CTE + """
, st AS (
  SELECT sc.*, p.capital, p.rf,
    1 + coalesce(lag(signal) OVER w * (close / nullif(lag(close) OVER w, 0) - 1), 0) AS step,
    first_value(close) OVER w AS c0, lag(signal) OVER w AS prev
  FROM sc JOIN runs r USING (run_id) JOIN portfolios p ON p.portfolio_id = r.portfolio_id
  WINDOW w AS (PARTITION BY sc.run_id, sc.symbol ORDER BY sc.ts)
), v AS (
  SELECT *, capital * product(step) OVER (PARTITION BY run_id, symbol ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
    capital * close / c0 AS bh FROM st
), r AS (
  SELECT *, value / lag(value) OVER (PARTITION BY run_id ORDER BY ts) - 1 AS rr,
    value / max(value) OVER (PARTITION BY run_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM v
)
SELECT run_id,
  CASE WHEN date_diff('day', min(ts), max(ts)) > 0
       THEN pow(arg_max(value, ts) / arg_min(value, ts), 365.25 / date_diff('day', min(ts), max(ts))) - 1 END AS cagr,
  CASE WHEN stddev_samp(rr) <> 0 THEN (avg(rr) - any_value(rf) / 252) / stddev_samp(rr) * sqrt(252) END AS sharpe,
  min(dd) AS max_dd,
  CASE WHEN date_diff('day', min(ts), max(ts)) > 0
       THEN pow(arg_max(bh, ts) / arg_min(bh, ts), 365.25 / date_diff('day', min(ts), max(ts))) - 1 END AS bh_cagr,
  count(*) FILTER (WHERE signal = 1) AS days_long,
  count(*) FILTER (WHERE signal IS DISTINCT FROM prev) AS position_changes
FROM r GROUP BY run_id
""")


def ml_signal_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Positions and value of every signal run, with performance against buy-and-hold and allocation counts.

    Writes ``positions`` (the daily value path) and ``metrics`` (one row per
    run) and returns the metrics.
    """
    t = Tables(spark, root)
    base = out or scratch_path(spark, "ml_signal_backtest")
    scored = pnl.signal_rows(t.signals, daily_clean(spark, root))
    cap = signal_capital(spark, root)
    positions = _write(pnl.signal_positions(scored, cap), base, "positions")
    rf = t.runs.select("run_id", "portfolio_id").join(t.portfolios.select("portfolio_id", "rf"), "portfolio_id")
    curve = positions.join(rf.select("run_id", "rf"), "run_id")
    perf = pnl.curve_summary(curve, "value", F.col("rf")).select("run_id", "cagr", "sharpe", "max_dd")
    bh = pnl.curve_summary(curve, "buy_hold", F.col("rf")).select("run_id", F.col("cagr").alias("bh_cagr"))
    stats = pnl.allocation_stats(scored).select("run_id", "days_long", "position_changes")
    metrics = perf.join(bh, "run_id").join(stats, "run_id")
    return _write(metrics, base, "metrics")


# --------------------------------------------------------- portfolio job

def weighted_metrics(rets: DataFrame, weights: DataFrame, mu: DataFrame, cov: DataFrame,
                     portfolios: DataFrame) -> DataFrame:
    """Ex-ante return, volatility and Sharpe plus realized Sortino, beta and alpha of given weights.

    ``weights`` is (portfolio_id, symbol, w); ``cov`` the per-period sample
    covariance, annualized here.  All sums are joins and aggregates.
    """
    n = float(PERIODS_PER_YEAR)
    er = weights.join(mu, ["portfolio_id", "symbol"], "left").groupBy("portfolio_id").agg(
        F.when(F.count("expected_return") == F.count(F.lit(1)),
               F.sum(F.col("w") * F.col("expected_return"))).alias("expected_return"))
    wa = weights.select("portfolio_id", F.col("symbol").alias("symbol_a"), F.col("w").alias("wa"))
    wb = weights.select("portfolio_id", F.col("symbol").alias("symbol_b"), F.col("w").alias("wb"))
    vol = cov.join(wa, ["portfolio_id", "symbol_a"]).join(wb, ["portfolio_id", "symbol_b"]).groupBy(
        "portfolio_id").agg(F.sqrt(F.greatest(F.sum(F.col("wa") * F.col("wb") * F.col("cov") * F.lit(n)),
                                              F.lit(0.0))).alias("volatility"))
    q = rets.join(weights, ["portfolio_id", "symbol"]).groupBy("portfolio_id", "ts").agg(
        F.sum(F.col("w") * F.col("ret")).alias("q"))
    bench = portfolios.select("portfolio_id", "rf", F.upper(F.trim("benchmark")).alias("_bm"))
    b = rets.join(bench, "portfolio_id").filter(F.col("symbol") == F.col("_bm")).select(
        "portfolio_id", "ts", F.col("ret").alias("b"))
    qs = q.join(b, ["portfolio_id", "ts"], "left").groupBy("portfolio_id").agg(
        F.avg("q").alias("_mq"), F.stddev_samp(F.when(F.col("q") < 0, F.col("q"))).alias("_sdn"),
        F.covar_samp("q", "b").alias("_c"), F.var_pop("b").alias("_vb"), F.avg("b").alias("_mb"),
        F.count("b").alias("_nb"))
    j = bench.join(er, "portfolio_id").join(vol, "portfolio_id").join(qs, "portfolio_id")
    has_b = (F.col("_nb") > 0) & (F.col("_vb") != 0)
    root_n = F.lit(n ** 0.5)
    return j.select(
        "portfolio_id", "expected_return", "volatility",
        F.try_divide(F.col("expected_return") - F.col("rf"), F.col("volatility")).alias("sharpe"),
        F.when(F.col("_sdn") != 0, (F.col("_mq") - F.col("rf") / F.lit(n)) / (F.col("_sdn") * root_n)).alias("sortino"),
        F.when(has_b, F.col("_c") / F.col("_vb")).alias("beta"),
        F.when(has_b, F.col("_mq") - F.col("_c") / F.col("_vb") * F.col("_mb")).alias("alpha"))


def portfolio_construction_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Optimize every portfolio and write allocations, risk summary, covariance and metrics tables.

    Returns the allocation table: normalized weights with percentages and
    money amounts for optimal portfolios, nulls and the status otherwise.
    """
    t = Tables(spark, root)
    base = out or scratch_path(spark, "portfolio_construction")
    blocks = materialize(portfolio.portfolio_returns_complete(spark, root), "returns")
    rets = panel.panel_rows(blocks, "ret")
    cov = _write(panel.covariance_sample(blocks), base, "covariance")
    _write(portfolio.risk_summary(spark, root), base, "risk_summary")
    opt = _write(allocation.optimize_portfolios(spark, root), base, "optimal_weights")
    optimal = opt.filter(F.col("status") == "optimal")
    tot = optimal.groupBy("portfolio_id").agg(F.sum("weight").alias("_tot"))
    w = opt.join(tot, "portfolio_id", "left").join(t.portfolios.select("portfolio_id", "capital"), "portfolio_id")
    wn = F.when(F.col("status") == "optimal", F.try_divide(F.col("weight"), F.col("_tot")))
    alloc = w.select("portfolio_id", "symbol", wn.alias("weight"),
                     F.bround(F.lit(100.0) * wn, 2).alias("percent"),
                     F.bround(F.col("capital") * wn, 2).alias("amount"), "status")
    alloc = _write(alloc, base, "allocations")
    mu = portfolio.expected_return_table(spark, root, rets)
    weights = alloc.filter(F.col("status") == "optimal").select("portfolio_id", "symbol", F.col("weight").alias("w"))
    _write(weighted_metrics(rets, weights, mu, cov, t.portfolios), base, "metrics")
    return alloc


# ---------------------------------------------------------- strategy job

def strategy_weights(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, symbol, ts, weight) for every run, by its strategy.

    Max-Sharpe weights hold daily; channel strategies give weights on
    rebalance dates; external runs bring their own; signal runs hold the
    signal's symbol fully or go to cash.  Missing weights count 0.
    """
    from tidemark.plans import strategy

    t = Tables(spark, root)
    parts = [
        strategy.sharpe_rebalance(spark, root),
        strategy.mean_reversion(spark, root),
        strategy.region_scaled_reversion(spark, root),
    ]
    ext = pnl.normalize_weights(t.target_weights).select("run_id", "symbol", "ts", "weight")
    scored = pnl.signal_rows(t.signals, daily_clean(spark, root))
    sig = scored.select("run_id", "symbol", "ts", F.col("signal").cast("double").alias("weight")).unionByName(
        scored.select("run_id", F.lit("CASH").alias("symbol"), "ts",
                      (F.lit(1.0) - F.col("signal")).cast("double").alias("weight")))
    out = ext.unionByName(sig)
    for p in parts:
        out = out.unionByName(p.select("run_id", "symbol", "ts", "weight"))
    return out.withColumn("weight", F.coalesce("weight", F.lit(0.0)))


def strategy_backtest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weights by strategy for every run, then daily returns, costs, value curves and a report per run.

    Writes ``weights``, ``daily`` (returns, turnover, costs and values) and
    ``report``; returns the report.
    """
    t = Tables(spark, root)
    base = out or scratch_path(spark, "strategy_backtest")
    weights = _write(strategy_weights(spark, root), base, "weights")
    daily = daily_clean(spark, root)
    cal = pnl.run_calendar(weights, daily)
    held = pnl.held_weights(weights, cal, daily)
    curve = _write(pnl.equity_curve(pnl.daily_pnl(held, t.runs, t.portfolios)), base, "daily")
    summary = pnl.curve_summary(curve, "value", F.col("rf"))
    costs = curve.groupBy("run_id").agg(
        F.sum(F.col("turnover") * F.col("fee") * F.col("capital")).alias("total_fees"),
        F.sum(F.col("turnover") * F.col("slippage") * F.col("capital")).alias("total_slippage"),
        F.max_by("value", "ts").alias("final_value"))
    report = t.runs.select("run_id", "strategy").join(summary, "run_id").join(costs, "run_id")
    return _write(report, base, "report")


# --------------------------------------------------------- training job

def forecast_training_job(spark: SparkSession, root: str, out: str | None = None, folds: int = 3) -> DataFrame:
    """Build every model input, search families and settings per target, refit and store the best, report scores.

    Writes ``features`` (the model table), ``inputs`` (what each of its
    columns is to each symbol), ``fold_scores``, ``models`` (one folder per
    family and target) and ``report``, which is returned.
    """
    base = out or scratch_path(spark, "forecast_training")
    table = _write(features.model_table(spark, root), base, "features")
    _write(features.choose_features(table), base, "inputs")
    return _write(model_search.search_models(table.filter("ret is not null"), base, folds=folds), base, "report")


# ---------------------------------------------------- forecast strategy

def forecast_strategy_job(spark: SparkSession, root: str, out: str | None = None, capital: float = 10_000.0) -> DataFrame:
    """Trade every symbol on its walk-forward signals, and compare the result with holding it.

    A signal of 1 goes all in at that day's close and 0 all out, without
    costs.  Writes ``positions`` (daily values, weights and signals per
    symbol) and ``report``, which has one row per symbol and is returned.
    """
    base = out or scratch_path(spark, "forecast_strategy")
    signals = forecast.walk_forward(spark, root).select(F.col("symbol").alias("run_id"), "symbol", "ts", "signal")
    scored = materialize(pnl.signal_rows(signals, daily_clean(spark, root)), "scored")
    funds = scored.select("run_id", F.lit(capital).alias("capital")).distinct()
    positions = _write(pnl.signal_positions(scored, funds).join(scored.select("run_id", "ts", "signal"), ["run_id", "ts"]),
                       base, "positions")
    rf = F.lit(0.0)
    own = pnl.curve_summary(positions, "value", rf)
    held = pnl.curve_summary(positions, "buy_hold", rf).select(
        "run_id", F.col("cagr").alias("bh_cagr"), F.col("sharpe").alias("bh_sharpe"))
    against = pnl.relative_summary(positions.select("run_id", "ts", "value", F.col("buy_hold").alias("benchmark_value"), rf.alias("rf")))
    report = (pnl.allocation_stats(scored).select("run_id", "n_days", "days_long", "position_changes")
              .join(own, "run_id").join(held, "run_id").join(against, "run_id"))
    return _write(report.select(F.col("run_id").alias("symbol"), "n_days", "days_long", "position_changes", "cagr", "vol",
                                "sharpe", "sortino", "max_dd", "calmar", "hit_rate", "bh_cagr", "bh_sharpe", "excess",
                                "beta", "tracking_error"), base, "report")


# ------------------------------------------------------------ series files

def ingest_series(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load macro and search-trend files of any layout as one table.

    Writes ``series`` (which is returned) and ``files_without_data``.
    """
    base = out or scratch_path(spark, "ingest_series")
    _write(files_without_data(spark, path), base, "files_without_data")
    return _write(read_series_files(spark, path), base, "series")
