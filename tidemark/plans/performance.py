"""Strategy evaluation queries: rebalance calendars, external-weight P&L, value curves and reports.

``external`` runs supply their own weights (target_weights); ``ml_signal``
runs supply long/cash signals (signals).  Both are evaluated for all runs
in one job each.  Each query has a DuckDB statement beside it stating the
same result over the raw tables, used as a test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import norm_symbol
from tidemark.operators import pnl
from tidemark.operators.panel import gap_free_spans, panel_dates
from tidemark.plans.bars import _sql
from tidemark.plans.portfolio import PANEL_CTE, daily_clean, portfolio_panel
from tidemark.session import materialize
from tidemark.sources.tables import Tables

# ------------------------------------------------------------ rebalancing

REBALANCE_SCHEDULE_SQL = _sql(PANEL_CTE + """
, pd AS (SELECT DISTINCT portfolio_id, ts FROM panel),
n AS (
  SELECT r.run_id, pd.ts, row_number() OVER (PARTITION BY r.run_id ORDER BY pd.ts) - 1 AS row_no,
    coalesce(r.lookback, 1) AS start, r.rebalance
  FROM runs r JOIN pd ON pd.portfolio_id = r.portfolio_id
), k AS (
  SELECT run_id, ts, row_no, (row_no - start) % rebalance = 0 AS is_rebalance FROM n WHERE row_no >= start
)
SELECT run_id, ts, row_no, is_rebalance,
  last_value(CASE WHEN is_rebalance THEN ts END IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rebalance_ts
FROM k
""")


def schedule(dates: DataFrame, runs: DataFrame) -> DataFrame:
    """Number each run's portfolio dates and mark rebalances from ``lookback`` on, every ``rebalance`` rows.

    ``dates`` is (portfolio_id, ts).  Each later row maps to the latest
    rebalance at or before it.  Windows are per run over its calendar.
    """
    r = runs.select("run_id", "portfolio_id", F.coalesce(F.col("lookback"), F.lit(1)).alias("_start"), "rebalance")
    w = Window.partitionBy("run_id").orderBy("ts")
    n = dates.join(r, "portfolio_id").withColumn("row_no", (F.row_number().over(w) - 1).cast("long"))
    n = n.filter(F.col("row_no") >= F.col("_start")).withColumn(
        "is_rebalance", F.pmod(F.col("row_no") - F.col("_start"), F.col("rebalance")) == 0)
    reb = F.last(F.when(F.col("is_rebalance"), F.col("ts")), True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return n.select("run_id", "ts", "row_no", "is_rebalance", reb.alias("rebalance_ts"))


def rebalance_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each run's rebalance dates on its portfolio's calendar and the rebalance every later date holds."""
    return schedule(panel_dates(portfolio_panel(spark, root)), Tables(spark, root).runs)


# ---------------------------------------------------------- external P&L

# DuckDB: held weights, returns, costs and value curves of the external runs.
PNL_CTE = """
, tw AS (SELECT run_id, upper(trim(symbol)) AS symbol, ts, sum(weight) AS weight FROM target_weights GROUP BY ALL),
rs AS (SELECT DISTINCT run_id, symbol FROM tw),
f AS (SELECT run_id, min(ts) AS t0 FROM tw GROUP BY 1),
dd AS (
  SELECT DISTINCT rs.run_id, c.ts FROM rs JOIN clean c ON c.symbol = rs.symbol AND c.freq = '1d' JOIN f USING (run_id)
  WHERE rs.symbol <> 'CASH' AND c.ts >= f.t0
), wd AS (SELECT DISTINCT run_id, ts AS wts FROM tw),
dmap AS (SELECT dd.run_id, dd.ts, (SELECT max(wts) FROM wd WHERE wd.run_id = dd.run_id AND wd.wts <= dd.ts) AS wts FROM dd),
g AS (
  SELECT dmap.run_id, dmap.ts, rs.symbol, coalesce(tw.weight, 0) AS w, c.close
  FROM dmap JOIN rs USING (run_id)
  LEFT JOIN tw ON tw.run_id = dmap.run_id AND tw.ts = dmap.wts AND tw.symbol = rs.symbol
  LEFT JOIN clean c ON c.freq = '1d' AND c.symbol = rs.symbol AND c.ts = dmap.ts
), g2 AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY run_id, symbol ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc FROM g
), g3 AS (
  SELECT *, CASE WHEN symbol = 'CASH' THEN 0
      ELSE coalesce(fc / nullif(lag(fc) OVER (PARTITION BY run_id, symbol ORDER BY ts), 0) - 1, 0) END AS r,
    lag(w) OVER (PARTITION BY run_id, symbol ORDER BY ts) AS wp
  FROM g2
), rr AS (
  SELECT r.run_id, pow(1 + p.rf, 1.0 / 252) - 1 AS i, p.rf, r.fee, r.slippage, p.capital,
    r.run_id IN (SELECT run_id FROM rs WHERE symbol = 'CASH') AS has_cash
  FROM runs r JOIN portfolios p USING (portfolio_id)
), pnl AS (
  SELECT g3.run_id, g3.ts,
    sum(coalesce(wp, 0) * r) + CASE WHEN bool_and(wp IS NULL) THEN (CASE WHEN any_value(rr.has_cash) THEN 1 ELSE 0 END)
      ELSE coalesce(sum(wp) FILTER (WHERE symbol = 'CASH'), 0) END * any_value(rr.i) AS gross_return,
    coalesce(sum(abs(w - coalesce(wp, 0))) FILTER (WHERE symbol <> 'CASH'), 0) AS turnover,
    any_value(rr.fee) AS fee, any_value(rr.slippage) AS slippage, any_value(rr.capital) AS capital, any_value(rr.rf) AS rf
  FROM g3 JOIN rr USING (run_id) GROUP BY ALL
), pnl2 AS (
  SELECT *, turnover * (fee + slippage) AS cost, gross_return - turnover * (fee + slippage) AS net_return FROM pnl
), curve AS (
  SELECT *,
    capital * product(1 + gross_return) OVER (PARTITION BY run_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gross_value,
    capital * product(1 + net_return) OVER (PARTITION BY run_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM pnl2
)"""


def _psql(body: str) -> str:
    return _sql(PNL_CTE + "\n" + body.strip())


def external_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Weight and return of every holding of the external-weights runs on each of their days."""
    daily = daily_clean(spark, root)
    weights = pnl.normalize_weights(Tables(spark, root).target_weights)
    return pnl.held_weights(weights, pnl.run_calendar(weights, daily), daily)


def external_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Daily gross return, turnover, cost and net return of every external-weights run."""
    t = Tables(spark, root)
    return pnl.daily_pnl(external_holdings(spark, root), t.runs, t.portfolios)


def external_curve(spark: SparkSession, root: str) -> DataFrame:
    return pnl.equity_curve(external_pnl(spark, root))


PORTFOLIO_RETURNS_SQL = _psql("SELECT run_id, ts, gross_return FROM curve")


def portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily gross return of each run holding externally supplied weights, with interest on cash."""
    return external_pnl(spark, root).select("run_id", "ts", "gross_return")


TRADING_COSTS_SQL = _psql("SELECT run_id, ts, turnover, cost, net_return FROM curve")


def trading_costs(spark: SparkSession, root: str) -> DataFrame:
    """Daily turnover, trading cost and net return of each external run."""
    return external_pnl(spark, root).select("run_id", "ts", "turnover", "cost", "net_return")


EQUITY_CURVE_SQL = _psql("SELECT run_id, ts, gross_value, value FROM curve")


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net value paths of each external run from its portfolio's capital."""
    return external_curve(spark, root).select("run_id", "ts", "gross_value", "value")


_SUMMARY = """
, cr AS (
  SELECT run_id, ts, {v} AS v, rf, v / lag(v) OVER (PARTITION BY run_id ORDER BY ts) - 1 AS r,
    v / max(v) OVER (PARTITION BY run_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM curve
), {name} AS (
  SELECT run_id,
    CASE WHEN date_diff('day', min(ts), max(ts)) > 0
         THEN pow(arg_max(v, ts) / arg_min(v, ts), 365.25 / date_diff('day', min(ts), max(ts))) - 1 END AS cagr,
    stddev_samp(r) * sqrt(252) AS vol,
    CASE WHEN stddev_samp(r) <> 0 THEN (avg(r) - any_value(rf) / 252) / stddev_samp(r) * sqrt(252) END AS sharpe,
    CASE WHEN stddev_samp(r) FILTER (WHERE r < 0) <> 0
         THEN (avg(r) - any_value(rf) / 252) / (stddev_samp(r) FILTER (WHERE r < 0) * sqrt(252)) END AS sortino,
    min(dd) AS max_dd, count(*) FILTER (WHERE r > 0) / count(r) AS hit_rate
  FROM cr GROUP BY 1
)"""

PERFORMANCE_SUMMARY_SQL = _psql(_SUMMARY.replace("{v}", "value").replace("{name}", "s") + """
SELECT run_id, cagr, vol, sharpe, sortino, max_dd, CASE WHEN max_dd <> 0 THEN cagr / abs(max_dd) END AS calmar, hit_rate
FROM s
""")


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """CAGR, volatility, Sharpe, Sortino, max drawdown, Calmar and hit rate of each external run's net curve."""
    curve = external_curve(spark, root)
    return pnl.curve_summary(curve, "value", F.col("rf"))


def bench_of_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.runs.select("run_id", "portfolio_id").join(
        t.portfolios.select("portfolio_id", norm_symbol("benchmark").alias("benchmark"), "capital"),
        "portfolio_id").select("run_id", "benchmark", "capital")


REBASE_CTE = """
, bm AS (
  SELECT r.run_id, upper(trim(p.benchmark)) AS benchmark, p.capital FROM runs r JOIN portfolios p USING (portfolio_id)
), bc AS (
  SELECT c.run_id, c.ts, bm.benchmark, bm.capital,
    (SELECT arg_max(k.close, k.ts) FROM clean k WHERE k.freq = '1d' AND k.symbol = bm.benchmark AND k.ts <= c.ts) AS bc
  FROM curve c JOIN bm USING (run_id)
), rb AS (
  SELECT run_id, ts, benchmark, capital * bc / first_value(bc IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS benchmark_value FROM bc
)"""

REBASE_BENCHMARK_SQL = _psql(REBASE_CTE + "\nSELECT run_id, ts, benchmark, benchmark_value FROM rb\n")


def rebase_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each external run's benchmark on its curve dates, forward-filled and scaled to start at capital."""
    curve = external_curve(spark, root)
    return pnl.rebase_benchmark(curve, bench_of_runs(spark, root), daily_clean(spark, root))


RELATIVE_PERFORMANCE_SQL = _psql(REBASE_CTE + """
, j AS (
  SELECT c.run_id, c.ts, c.value, c.rf, rb.benchmark_value AS bv,
    c.value / lag(c.value) OVER (PARTITION BY c.run_id ORDER BY c.ts) - 1 AS r,
    rb.benchmark_value / lag(rb.benchmark_value) OVER (PARTITION BY c.run_id ORDER BY c.ts) - 1 AS b
  FROM curve c JOIN rb USING (run_id, ts)
), e AS (
  SELECT run_id, date_diff('day', min(ts), max(ts)) AS days, arg_min(value, ts) AS v0, arg_max(value, ts) AS v1,
    arg_min(bv, ts) AS b0, arg_max(bv, ts) AS b1, any_value(rf) AS rf,
    stddev_samp(b) FILTER (WHERE r IS NOT NULL) AS sdb, avg(b) FILTER (WHERE r IS NOT NULL) AS mb,
    covar_samp(r, b) AS c, var_pop(b) FILTER (WHERE r IS NOT NULL) AS vb, stddev_pop(r - b) AS te
  FROM j GROUP BY 1
), k AS (
  SELECT *, CASE WHEN days > 0 THEN pow(v1 / v0, 365.25 / days) - 1 END AS cagr,
    CASE WHEN days > 0 THEN pow(b1 / b0, 365.25 / days) - 1 END AS bench_cagr FROM e
)
SELECT run_id, bench_cagr, CASE WHEN sdb <> 0 THEN sdb * sqrt(252) END AS bench_vol,
  CASE WHEN sdb <> 0 THEN (mb - rf / 252) / sdb * sqrt(252) END AS bench_sharpe,
  CASE WHEN vb <> 0 THEN c / vb END AS beta, te * sqrt(252) AS tracking_error, cagr - bench_cagr AS excess
FROM k
""")


def relative_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each external run against its benchmark: benchmark CAGR, volatility, Sharpe, beta, tracking error, excess."""
    curve = external_curve(spark, root)
    rb = pnl.rebase_benchmark(curve, bench_of_runs(spark, root), daily_clean(spark, root))
    return pnl.relative_summary(
        curve.select("run_id", "ts", "value", "rf").join(rb.select("run_id", "ts", "benchmark_value"), ["run_id", "ts"]))


COST_ATTRIBUTION_SQL = _psql(
    _SUMMARY.replace("{v}", "gross_value").replace("{name}", "gs").replace("cr AS", "cg AS").replace("FROM cr", "FROM cg")
    + _SUMMARY.replace("{v}", "value").replace("{name}", "ns").replace("cr AS", "cn AS").replace("FROM cr", "FROM cn")
    + """
, tot AS (
  SELECT run_id, sum(turnover * fee * capital) AS total_fees, sum(turnover * slippage * capital) AS total_slippage
  FROM curve GROUP BY 1
)
SELECT tot.run_id, total_fees, total_slippage, gs.cagr AS gross_cagr, ns.cagr AS net_cagr, gs.cagr - ns.cagr AS cagr_gap
FROM tot JOIN gs USING (run_id) JOIN ns USING (run_id)
""")


def cost_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Total fees and slippage in money per external run, and the CAGR lost to them."""
    curve = external_curve(spark, root)
    g = curve.groupBy("run_id").agg(
        F.sum(F.col("turnover") * F.col("fee") * F.col("capital")).alias("total_fees"),
        F.sum(F.col("turnover") * F.col("slippage") * F.col("capital")).alias("total_slippage"),
        F.date_diff(F.max("ts"), F.min("ts")).alias("_days"),
        F.min_by("gross_value", "ts").alias("_g0"), F.max_by("gross_value", "ts").alias("_g1"),
        F.min_by("value", "ts").alias("_n0"), F.max_by("value", "ts").alias("_n1"))
    gross = pnl.cagr(F.col("_g0"), F.col("_g1"), F.col("_days"))
    net = pnl.cagr(F.col("_n0"), F.col("_n1"), F.col("_days"))
    return g.select("run_id", "total_fees", "total_slippage", gross.alias("gross_cagr"), net.alias("net_cagr"),
                    (gross - net).alias("cagr_gap"))


HOLDING_CONTRIBUTIONS_SQL = _psql("""
, day AS (
  SELECT c.run_id, c.ts, fee + slippage AS rate, coalesce(lag(value) OVER (PARTITION BY c.run_id ORDER BY c.ts), capital) AS v,
    gross_return - s.held AS interest
  FROM curve c JOIN (SELECT run_id, ts, sum(coalesce(wp, 0) * r) AS held FROM g3 GROUP BY ALL) s USING (run_id, ts)
), h AS (
  SELECT run_id, symbol, w, v * CASE WHEN symbol = 'CASH' THEN interest ELSE coalesce(wp, 0) * r END AS gain,
    CASE WHEN symbol = 'CASH' THEN 0 ELSE v * abs(w - coalesce(wp, 0)) * rate END AS cost
  FROM g3 JOIN day USING (run_id, ts)
)
SELECT run_id, symbol, sum(gain) AS gain, sum(cost) AS cost, sum(gain - cost) AS contribution, avg(w) AS mean_weight,
  count(*) FILTER (WHERE w <> 0) AS days_held FROM h GROUP BY ALL
""")


def holding_contributions(spark: SparkSession, root: str) -> DataFrame:
    """What each holding of the external runs earned in money and what trading it cost."""
    t = Tables(spark, root)
    held = materialize(external_holdings(spark, root), "holdings")
    return pnl.holding_contributions(held, pnl.equity_curve(pnl.daily_pnl(held, t.runs, t.portfolios)))


# -------------------------------------------------------------- signals

SIGNAL_CTE = """
, sc AS (
  SELECT DISTINCT s.run_id, upper(trim(s.symbol)) AS symbol, s.ts, s.signal, c.close
  FROM signals s JOIN clean c ON c.freq = '1d' AND c.symbol = upper(trim(s.symbol)) AND c.ts = s.ts
  WHERE s.signal IS NOT NULL
)"""

SIGNAL_POSITIONS_SQL = _sql(SIGNAL_CTE + """
, st AS (
  SELECT sc.*, p.capital,
    1 + coalesce(lag(signal) OVER w * (close / nullif(lag(close) OVER w, 0) - 1), 0) AS step,
    first_value(close) OVER w AS c0
  FROM sc JOIN runs r USING (run_id) JOIN portfolios p ON p.portfolio_id = r.portfolio_id
  WINDOW w AS (PARTITION BY sc.run_id, sc.symbol ORDER BY sc.ts)
)
SELECT run_id, ts, symbol,
  capital * product(step) OVER (PARTITION BY run_id, symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
  CAST(signal AS DOUBLE) AS asset_weight, CAST(1 - signal AS DOUBLE) AS cash_weight,
  CASE WHEN signal = 1 THEN 'long' ELSE 'cash' END AS position, capital * close / c0 AS buy_hold
FROM st
""")


def signal_capital(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return t.runs.select("run_id", "portfolio_id").join(t.portfolios.select("portfolio_id", "capital"),
                                                         "portfolio_id").select("run_id", "capital")


def signal_positions(spark: SparkSession, root: str) -> DataFrame:
    """All-in / all-out value path of each run's long/cash signals beside buy-and-hold."""
    scored = pnl.signal_rows(Tables(spark, root).signals, daily_clean(spark, root))
    return pnl.signal_positions(scored, signal_capital(spark, root))


ALLOCATION_STATS_SQL = _sql(SIGNAL_CTE + """
, p AS (SELECT *, lag(signal) OVER (PARTITION BY run_id, symbol ORDER BY ts) AS prev FROM sc)
SELECT run_id, count(*) AS n_days, count(*) FILTER (WHERE signal = 1) AS days_long,
  count(*) FILTER (WHERE signal = 0) AS days_cash, count(*) FILTER (WHERE signal = 1) / count(*) AS mean_weight,
  count(*) FILTER (WHERE signal = 1 AND prev IS DISTINCT FROM 1) AS n_buys,
  count(*) FILTER (WHERE signal = 0 AND prev IS NOT DISTINCT FROM 1) AS n_sells,
  count(*) FILTER (WHERE signal IS DISTINCT FROM prev) AS position_changes
FROM p GROUP BY 1
""")


def allocation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Days long and in cash, mean weight, buys, sells and position changes of each signal run."""
    return pnl.allocation_stats(pnl.signal_rows(Tables(spark, root).signals, daily_clean(spark, root)))


# ------------------------------------------------------- lookback members

LOOKBACK_UNIVERSE_SQL = _sql(PANEL_CTE + """
, pd AS (SELECT DISTINCT portfolio_id, ts FROM panel),
n AS (
  SELECT r.run_id, r.portfolio_id, pd.ts, row_number() OVER (PARTITION BY r.run_id ORDER BY pd.ts) - 1 AS i,
    coalesce(r.lookback, 1) AS start, r.lookback, r.rebalance
  FROM runs r JOIN pd ON pd.portfolio_id = r.portfolio_id
), rb AS (SELECT * FROM n WHERE i >= start AND (i - start) % rebalance = 0),
pn AS (SELECT n.run_id, n.i, p.symbol, p.close FROM n JOIN panel p ON p.portfolio_id = n.portfolio_id AND p.ts = n.ts)
SELECT rb.run_id, rb.ts, pn.symbol, CAST(count(*) AS BIGINT) AS n_prices
FROM rb JOIN pn ON pn.run_id = rb.run_id AND pn.i >= rb.i - coalesce(rb.lookback, rb.i) AND pn.i < rb.i
GROUP BY rb.run_id, rb.ts, pn.symbol, rb.i, rb.lookback
HAVING count(pn.close) = count(*) AND count(*) = coalesce(rb.lookback, rb.i)
""")


def lookback_members(panel: DataFrame, runs: DataFrame) -> DataFrame:
    """Members with a close on every one of the ``lookback`` panel rows before each rebalance.

    A member is eligible at the rows that lie at least ``lookback`` rows into
    a gap-free span of its prices, up to the row after the span; for an
    unlimited lookback the span must begin with the panel.  So rebalances are
    listed from spans, of which a member has few.  ``panel`` is in blocks.
    """
    dates, spans = gap_free_spans(panel.join(runs.select("portfolio_id").distinct(), "portfolio_id", "left_semi"))
    rows = spans.join(runs.select("run_id", "portfolio_id", "lookback", "rebalance"), "portfolio_id").filter(
        F.col("lookback").isNotNull() | (F.col("first") == 0))
    start = F.coalesce("lookback", F.lit(1)).cast("long")
    ahead = F.ceil((F.col("first") + F.coalesce("lookback", F.lit(0)) - start) / F.col("rebalance"))
    first = start + F.greatest(ahead, F.lit(0)) * F.col("rebalance")
    rows = rows.join(dates, "portfolio_id").withColumns(
        {"_first": first, "_last": F.least(F.col("last") + 1, F.size("dates").cast("long") - 1)}).filter("_first <= _last")
    places = F.sequence("_first", "_last", F.col("rebalance").cast("long"))
    return rows.select("run_id", "symbol", "lookback", F.explode(F.transform(places, lambda i: F.struct(
        i.alias("row_no"), F.get("dates", i.cast("int")).alias("at")))).alias("_r")).select(
        "run_id", F.timestamp_micros("_r.at").alias("ts"), "symbol",
        F.coalesce(F.col("lookback").cast("long"), F.col("_r.row_no")).alias("n_prices"))


def lookback_universe(spark: SparkSession, root: str) -> DataFrame:
    """For each run rebalance, the members with a full, gap-free price history over the lookback rows."""
    return lookback_members(portfolio_panel(spark, root), Tables(spark, root).runs)
