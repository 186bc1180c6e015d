"""Strategy evaluation queries against DuckDB statements of the same result, plus worked examples."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tidemark.plans import performance as perf

CASES = {
    "rebalance_schedule": (perf.rebalance_schedule, perf.REBALANCE_SCHEDULE_SQL, ["run_id", "ts"]),
    "portfolio_returns": (perf.portfolio_returns, perf.PORTFOLIO_RETURNS_SQL, ["run_id", "ts"]),
    "trading_costs": (perf.trading_costs, perf.TRADING_COSTS_SQL, ["run_id", "ts"]),
    "equity_curve": (perf.equity_curve, perf.EQUITY_CURVE_SQL, ["run_id", "ts"]),
    "performance_summary": (perf.performance_summary, perf.PERFORMANCE_SUMMARY_SQL, ["run_id"]),
    "rebase_benchmark": (perf.rebase_benchmark, perf.REBASE_BENCHMARK_SQL, ["run_id", "ts"]),
    "relative_performance": (perf.relative_performance, perf.RELATIVE_PERFORMANCE_SQL, ["run_id"]),
    "cost_attribution": (perf.cost_attribution, perf.COST_ATTRIBUTION_SQL, ["run_id"]),
    "holding_contributions": (perf.holding_contributions, perf.HOLDING_CONTRIBUTIONS_SQL, ["run_id", "symbol"]),
    "signal_positions": (perf.signal_positions, perf.SIGNAL_POSITIONS_SQL, ["run_id", "ts"]),
    "allocation_stats": (perf.allocation_stats, perf.ALLOCATION_STATS_SQL, ["run_id"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, small, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, small), small, sql, keys, rtol=1e-6)


@pytest.mark.parametrize("name", ["portfolio_returns", "trading_costs", "signal_positions", "allocation_stats"])
def test_matches_sql_odd(spark, odd, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, odd), odd, sql, keys, rtol=1e-6)


def test_costs_never_raise_cagr(spark, small):
    out = perf.cost_attribution(spark, small).collect()
    assert all(r.cagr_gap is None or r.cagr_gap >= -1e-12 for r in out)


def test_contributions_sum_to_the_gain(spark, small):
    parts = perf.holding_contributions(spark, small).groupBy("run_id").agg(F.sum("contribution").alias("total"))
    ends = perf.external_curve(spark, small).groupBy("run_id").agg((F.max_by("value", "ts") - F.first("capital")).alias("gain"))
    rows = parts.join(ends, "run_id").collect()
    assert rows and all(r.total == pytest.approx(r.gain, rel=1e-6) for r in rows)
