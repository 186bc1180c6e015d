"""Whole jobs: signal backtest against SQL, portfolio construction against its parts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tidemark.plans import jobs
from tidemark.plans.portfolio import daily_clean


def test_ml_signal_backtest_matches_sql(spark, small):
    compare(jobs.ml_signal_backtest(spark, small), small, jobs.ML_SIGNAL_BACKTEST_SQL, ["run_id"], rtol=1e-6)


def test_ml_signal_backtest_matches_sql_odd(spark, odd):
    compare(jobs.ml_signal_backtest(spark, odd), odd, jobs.ML_SIGNAL_BACKTEST_SQL, ["run_id"], rtol=1e-6)


def test_strategy_job_reports_every_evaluable_run(spark, medium):
    rep = jobs.strategy_backtest_job(spark, medium).toPandas()
    assert rep["run_id"].is_unique
    assert set(rep["strategy"]) >= {"external", "ml_signal", "sharpe_ratio_rebalance"}
    assert (rep["final_value"] > 0).all()
    assert (rep["max_dd"] <= 0).all()


def test_forecast_strategy(spark, small, monkeypatch):
    """One symbol is always held and one never; the signals are made up for the test."""
    bars = daily_clean(spark, small)
    symbols = [r[0] for r in bars.groupBy("symbol").count().orderBy("count", ascending=False).limit(2).collect()]
    signals = bars.filter(F.col("symbol").isin(symbols)).select("symbol", "ts", (F.col("symbol") == symbols[0]).cast("int").alias("signal"))
    monkeypatch.setattr(jobs.forecast, "walk_forward", lambda *_: signals)
    held, idle = (jobs.forecast_strategy_job(spark, small).toPandas().set_index("symbol").loc[s] for s in symbols)
    assert max(abs(held.excess), held.tracking_error) < 1e-9 and held.days_long == held.n_days
    assert (idle.cagr, idle.vol, idle.max_dd, idle.days_long, idle.position_changes) == (0, 0, 0, 0, 1)
