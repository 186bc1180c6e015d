"""Portfolio queries: member panels, complete returns, risk, covariance, expected returns, allocations.

Every function takes the session and the folder holding the tables.  The
shared base is ``portfolio_panel`` (each portfolio's members on its own
calendar) and ``portfolio_returns_complete`` (returns on dates where every
member has one), both in blocks of dates.  Each query has a DuckDB statement beside it stating the
same result over the raw tables, used as a test.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import PERIODS_PER_YEAR, norm_symbol, safe_div
from tidemark.operators import cleaning, panel
from tidemark.operators.series import running_max
from tidemark.plans.bars import _sql, clean_series, with_returns
from tidemark.session import materialize
from tidemark.sources.tables import Tables

N = PERIODS_PER_YEAR
ROOT_N = math.sqrt(N)

# DuckDB: the portfolio panel and complete returns, appended to the clean bars CTEs.
PANEL_CTE = """
, mem AS (
  SELECT DISTINCT u.portfolio_id, upper(trim(u.symbol)) AS symbol, p.start_date
  FROM universe u JOIN portfolios p USING (portfolio_id) WHERE upper(trim(u.symbol)) <> 'CASH'
), held AS (
  SELECT m.portfolio_id, c.symbol, c.ts, c.close FROM clean c JOIN mem m ON c.symbol = m.symbol
  WHERE c.freq = '1d' AND c.ts >= m.start_date
), pdates AS (SELECT DISTINCT portfolio_id, ts FROM held),
pmem AS (SELECT DISTINCT portfolio_id, symbol FROM held),
okp AS (SELECT portfolio_id FROM pdates GROUP BY 1 HAVING count(*) >= 2),
panel AS (
  SELECT d.portfolio_id, d.ts, m.symbol, h.close FROM pdates d JOIN pmem m USING (portfolio_id)
  LEFT JOIN held h ON h.portfolio_id = d.portfolio_id AND h.symbol = m.symbol AND h.ts = d.ts
  WHERE d.portfolio_id IN (SELECT portfolio_id FROM okp)
), padded AS (
  SELECT portfolio_id, ts, symbol, last_value(close IGNORE NULLS) OVER (PARTITION BY portfolio_id, symbol ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close FROM panel
), pr AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY portfolio_id, symbol ORDER BY ts), 0) - 1 AS ret FROM padded
), cr AS (
  SELECT portfolio_id, ts, symbol, ret FROM pr
  QUALIFY count(ret) OVER (PARTITION BY portfolio_id, ts) = count(*) OVER (PARTITION BY portfolio_id, ts)
)"""


def _psql(body: str) -> str:
    return _sql(PANEL_CTE + "\n" + body.strip())


def daily_clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_bars(Tables(spark, root).bars.filter(F.col("freq") == "1d"))


def portfolio_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's members on its calendar, in blocks; plans that read it several times store it first."""
    t = Tables(spark, root)
    return panel.align_blocks(daily_clean(spark, root), t.universe, t.portfolios)


def portfolio_returns_complete(spark: SparkSession, root: str) -> DataFrame:
    """Complete-date member returns, in blocks; plans that read them several times store them first."""
    return panel.complete_returns(portfolio_panel(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, ts, close, ret) of every clean daily series."""
    return with_returns(clean_series(spark, root, freq="1d")).select("symbol", "ts", "close", "ret")


# ------------------------------------------------------------------ panels

ALIGN_PANEL_SQL = _psql("SELECT portfolio_id, ts, symbol, close FROM panel")


def align_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's members on the union of their daily bar dates from its start date."""
    t = Tables(spark, root)
    return panel.align_panel(daily_clean(spark, root), t.universe, t.portfolios)


COMPLETE_RETURNS_SQL = _psql("SELECT portfolio_id, ts, symbol, ret FROM cr")


def complete_returns(spark: SparkSession, root: str) -> DataFrame:
    """Member returns on the dates where every member of the portfolio has one."""
    return panel.panel_rows(portfolio_returns_complete(spark, root), "ret")


ADD_CASH_SQL = _psql("""
SELECT portfolio_id, ts, symbol, close FROM panel
UNION ALL
SELECT DISTINCT portfolio_id, ts, 'CASH', 1.0 FROM panel
WHERE portfolio_id IN (SELECT portfolio_id FROM universe WHERE upper(trim(symbol)) = 'CASH')
""")


def add_cash(spark: SparkSession, root: str) -> DataFrame:
    """The panel with a cash asset priced at 1 on every date, for portfolios that list cash."""
    return panel.panel_rows(panel.add_cash(portfolio_panel(spark, root), Tables(spark, root).universe), "close")


# -------------------------------------------------------------------- risk

RISK_SUMMARY_SQL = _sql("""
, dd AS (
  SELECT symbol, ts, ret,
    close / max(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM numbered WHERE freq = '1d'
), g AS (
  SELECT symbol, count(ret) AS n, avg(ret) AS m, stddev_samp(ret) AS sd,
    count(ret) FILTER (WHERE ret < 0) AS nneg, stddev_samp(ret) FILTER (WHERE ret < 0) AS sdneg, min(dd) AS mdd
  FROM dd GROUP BY symbol
)
SELECT symbol, n AS n_returns,
  CASE WHEN sd <> 0 THEN sd * sqrt(252) END AS vol,
  CASE WHEN sd <> 0 THEN (m - 0.04 / 252) / sd * sqrt(252) END AS sharpe,
  CASE WHEN nneg >= 2 AND sdneg <> 0 THEN (m - 0.04 / 252) / (sdneg * sqrt(252)) END AS sortino,
  mdd AS max_drawdown
FROM g
""")


def risk_stats(ret: F.Column, rf: float, periods: int = N) -> list[F.Column]:
    """Aggregates: count, annualized volatility, Sharpe and Sortino of a return column."""
    sd = F.stddev_samp(ret)
    sdv = F.when(sd != 0, sd)
    neg = F.when(ret < 0, ret)
    sdn = F.stddev_samp(neg)
    excess = F.avg(ret) - F.lit(rf / periods)
    root = F.lit(math.sqrt(periods))
    return [
        F.count(ret).alias("n_returns"),
        (sdv * root).alias("vol"),
        (excess / sdv * root).alias("sharpe"),
        F.when((F.count(neg) >= 2) & (sdn != 0), excess / (sdn * root)).alias("sortino"),
    ]


def risk_summary(spark: SparkSession, root: str, rf: float = 0.04) -> DataFrame:
    """Whole-history volatility, Sharpe, Sortino and worst price drawdown of each daily series.

    One window pass per series chunk gives returns; the running peak is a
    two-level prefix scan; the per-symbol aggregate merges map-side.
    """
    rows = with_returns(clean_series(spark, root, freq="1d"))
    rows = running_max(rows, ["symbol", "freq"], "ts", "close", "_peak")
    dd = F.col("close") / F.col("_peak") - F.lit(1.0)
    return rows.groupBy("symbol").agg(*risk_stats(F.col("ret"), rf), F.min(dd).alias("max_drawdown"))


def benchmark_choice(spark: SparkSession, root: str, rets: DataFrame, daily: DataFrame) -> DataFrame:
    """(portfolio_id, benchmark, rf): the named benchmark if it has daily bars, else the first member."""
    t = Tables(spark, root)
    have = daily.select(F.col("symbol").alias("_b")).distinct()
    first = rets.groupBy("portfolio_id").agg(F.min("symbol").alias("_first"))
    p = t.portfolios.select("portfolio_id", "rf", norm_symbol("benchmark").alias("_b"))
    p = p.join(have.withColumn("_ok", F.lit(True)), "_b", "left").join(first, "portfolio_id")
    return p.select("portfolio_id", F.when(F.col("_ok"), F.col("_b")).otherwise(F.col("_first")).alias("benchmark"),
                    "rf")


BETA_ALPHA_SQL = _psql("""
, bm AS (
  SELECT p.portfolio_id, p.rf,
    CASE WHEN upper(trim(p.benchmark)) IN (SELECT symbol FROM clean WHERE freq = '1d') THEN upper(trim(p.benchmark))
         ELSE (SELECT min(symbol) FROM cr WHERE cr.portfolio_id = p.portfolio_id) END AS benchmark
  FROM portfolios p
), br AS (SELECT symbol, ts, ret AS b FROM numbered WHERE freq = '1d'),
j AS (
  SELECT cr.portfolio_id, cr.symbol, bm.benchmark, bm.rf, cr.ret AS r, br.b
  FROM cr JOIN bm USING (portfolio_id) LEFT JOIN br ON br.symbol = bm.benchmark AND br.ts = cr.ts
), g AS (
  SELECT portfolio_id, symbol, benchmark, rf,
    count(*) FILTER (WHERE r IS NOT NULL AND b IS NOT NULL) AS n,
    covar_samp(r, b) AS c, var_samp(b) FILTER (WHERE r IS NOT NULL) AS v,
    avg(r) FILTER (WHERE b IS NOT NULL) AS mr, avg(b) FILTER (WHERE r IS NOT NULL) AS mb
  FROM j GROUP BY ALL
)
SELECT portfolio_id, symbol, benchmark,
  CASE WHEN n >= 2 AND v <> 0 THEN c / v END AS beta,
  CASE WHEN n >= 2 AND v <> 0 THEN mr - c / v * mb - rf / 252 END AS alpha
FROM g
""")


def beta_alpha(spark: SparkSession, root: str) -> DataFrame:
    """Beta and per-period alpha of each portfolio member against the portfolio's benchmark."""
    blocks = materialize(portfolio_returns_complete(spark, root), "returns")
    daily = materialize(daily_returns(spark, root).select("symbol", "ts", "ret"), "daily-returns")
    bm = benchmark_choice(spark, root, blocks.select("portfolio_id", F.explode("symbols").alias("symbol")), daily)
    j = panel.with_benchmark(blocks, bm, daily)
    both = F.col("ret").isNotNull() & F.col("b").isNotNull()
    r2, b2 = F.when(both, F.col("ret")), F.when(both, F.col("b"))
    g = j.groupBy("portfolio_id", "symbol", "benchmark", "rf").agg(
        F.count_if(both).alias("_n"), F.covar_samp(r2, b2).alias("_c"), F.var_samp(b2).alias("_v"),
        F.avg(r2).alias("_mr"), F.avg(b2).alias("_mb"))
    ok = (F.col("_n") >= 2) & (F.col("_v") != 0)
    beta = F.when(ok, F.col("_c") / F.col("_v"))
    alpha = F.when(ok, F.col("_mr") - F.col("_c") / F.col("_v") * F.col("_mb") - F.col("rf") / F.lit(float(N)))
    return g.select("portfolio_id", "symbol", "benchmark", beta.alias("beta"), alpha.alias("alpha"))


# -------------------------------------------------------------- covariance

COVARIANCE_SAMPLE_SQL = _psql("""
SELECT a.portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b,
  CASE WHEN count(*) >= 2 THEN covar_samp(a.ret, b.ret) END AS cov
FROM cr a JOIN cr b ON a.portfolio_id = b.portfolio_id AND a.ts = b.ts GROUP BY ALL
""")


def covariance_sample(spark: SparkSession, root: str) -> DataFrame:
    """Sample covariance of member daily returns on complete dates, per portfolio, long form."""
    return panel.covariance_sample(portfolio_returns_complete(spark, root))


COVARIANCE_SHRUNK_SQL = _psql("""
, mu AS (SELECT portfolio_id, symbol, avg(ret) AS m FROM cr GROUP BY ALL),
x AS (SELECT cr.portfolio_id, cr.ts, cr.symbol, cr.ret - mu.m AS x FROM cr JOIN mu USING (portfolio_id, symbol)),
nn AS (SELECT portfolio_id, count(DISTINCT ts) AS n FROM cr GROUP BY 1),
s AS (
  SELECT a.portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.x * b.x) / any_value(nn.n) AS s
  FROM x a JOIN x b ON a.portfolio_id = b.portfolio_id AND a.ts = b.ts JOIN nn ON nn.portfolio_id = a.portfolio_id
  GROUP BY ALL
), q AS (
  SELECT portfolio_id, sum(q * q) AS q4 FROM (SELECT portfolio_id, ts, sum(x * x) AS q FROM x GROUP BY ALL) GROUP BY 1
), per AS (
  SELECT s.portfolio_id, count(*) FILTER (WHERE symbol_a = symbol_b) AS p,
    sum(s) FILTER (WHERE symbol_a = symbol_b) AS tr, sum(s * s) AS fro
  FROM s GROUP BY 1
), sh AS (
  SELECT per.portfolio_id, tr / p AS m,
    (fro - 2 * (tr / p) * tr + (tr / p) * (tr / p) * p) / p AS d,
    (q.q4 / nn.n - fro) / (nn.n * p) AS b, nn.n
  FROM per JOIN q USING (portfolio_id) JOIN nn USING (portfolio_id)
), dl AS (
  SELECT portfolio_id, m, n, CASE WHEN d = 0 THEN 0 ELSE least(b, d) / d END AS delta FROM sh
)
SELECT s.portfolio_id, s.symbol_a, s.symbol_b,
  (1 - delta) * s.s + CASE WHEN s.symbol_a = s.symbol_b THEN delta * m ELSE 0 END AS cov, delta AS shrinkage
FROM s JOIN dl USING (portfolio_id) WHERE dl.n >= 2
""")


def covariance_shrunk(spark: SparkSession, root: str) -> DataFrame:
    """Covariance shrunk toward a scaled identity with the Ledoit-Wolf intensity, per portfolio."""
    return panel.covariance_shrunk(portfolio_returns_complete(spark, root))


COVARIANCE_EWMA_SQL = _psql("""
, d AS (
  SELECT portfolio_id, ts, pow(0.94, row_number() OVER (PARTITION BY portfolio_id ORDER BY ts DESC) - 1) AS w
  FROM (SELECT DISTINCT portfolio_id, ts FROM cr)
), wr AS (SELECT cr.*, d.w FROM cr JOIN d USING (portfolio_id, ts)),
mu AS (SELECT portfolio_id, symbol, sum(w * ret) / sum(w) AS m FROM wr GROUP BY ALL),
x AS (SELECT wr.portfolio_id, wr.ts, wr.symbol, wr.w, wr.ret - mu.m AS x FROM wr JOIN mu USING (portfolio_id, symbol)),
st AS (SELECT portfolio_id, count(*) AS n, sum(w) AS sw, sum(w * w) AS sw2 FROM d GROUP BY 1)
SELECT a.portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b,
  CASE WHEN any_value(st.n) >= 2 THEN sum(a.w * a.x * b.x) * any_value(st.sw) / (any_value(st.sw) * any_value(st.sw) - any_value(st.sw2)) END AS cov
FROM x a JOIN x b ON a.portfolio_id = b.portfolio_id AND a.ts = b.ts JOIN st ON st.portfolio_id = a.portfolio_id
GROUP BY ALL
""")


def covariance_ewma(spark: SparkSession, root: str, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted covariance (decay ``lam``) at each portfolio's last complete date."""
    return panel.covariance_ewma(portfolio_returns_complete(spark, root), lam)


CORRELATION_SQL = COVARIANCE_SAMPLE_SQL.rstrip().replace(
    "SELECT a.portfolio_id, a.symbol AS symbol_a", ", cv AS (\nSELECT a.portfolio_id, a.symbol AS symbol_a", 1
) + """
), dg AS (SELECT portfolio_id, symbol_a AS s, CASE WHEN cov > 0 THEN cov END AS v FROM cv WHERE symbol_a = symbol_b)
SELECT cv.portfolio_id, cv.symbol_a, cv.symbol_b,
  CASE WHEN a.v IS NULL OR b.v IS NULL THEN NULL WHEN cv.symbol_a = cv.symbol_b THEN 1.0
       ELSE greatest(-1.0, least(1.0, cv.cov / sqrt(a.v * b.v))) END AS corr
FROM cv JOIN dg a ON a.portfolio_id = cv.portfolio_id AND a.s = cv.symbol_a
JOIN dg b ON b.portfolio_id = cv.portfolio_id AND b.s = cv.symbol_b
"""


def correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation matrix of member returns per portfolio, from the sample covariance."""
    return panel.correlation(panel.covariance_sample(portfolio_returns_complete(spark, root)))


# -------------------------------------------------------- expected returns

EXPECTED_RETURNS_SQL = _psql("""
, v AS (SELECT portfolio_id, upper(trim(symbol)) AS symbol, max(value) AS value FROM asset_views GROUP BY ALL),
lc AS (SELECT symbol, arg_max(close, ts) AS last_close FROM clean WHERE freq = '1d' GROUP BY 1),
g AS (SELECT portfolio_id, symbol, avg(ret) AS m, stddev_samp(ret) AS sd, count(ret) AS n FROM cr GROUP BY ALL)
SELECT g.portfolio_id, g.symbol, p.return_method AS method,
  CASE p.return_method WHEN 'mean_return' THEN pow(1 + g.m, 252) - 1
       WHEN 'manual' THEN v.value
       WHEN 'manual_price' THEN v.value / nullif(lc.last_close, 0) - 1 END AS expected_return,
  CASE WHEN g.n >= 2 THEN g.sd * sqrt(252) END AS vol
FROM g JOIN portfolios p USING (portfolio_id)
LEFT JOIN v ON v.portfolio_id = g.portfolio_id AND v.symbol = g.symbol
LEFT JOIN lc ON lc.symbol = g.symbol
""")


def expected_return_table(spark: SparkSession, root: str, rets: DataFrame) -> DataFrame:
    t = Tables(spark, root)
    views = t.asset_views.groupBy("portfolio_id", norm_symbol("symbol").alias("symbol")).agg(
        F.max("value").alias("_view"))
    last = cleaning.latest_rows(daily_clean(spark, root).select("symbol", "ts", "close"), ["symbol"]).select(
        "symbol", F.col("close").alias("_last"))
    g = rets.groupBy("portfolio_id", "symbol").agg(
        F.avg("ret").alias("_m"), F.stddev_samp("ret").alias("_sd"), F.count("ret").alias("_n"))
    j = (g.join(t.portfolios.select("portfolio_id", F.col("return_method").alias("method")), "portfolio_id")
         .join(views, ["portfolio_id", "symbol"], "left").join(last, "symbol", "left"))
    er = (
        F.when(F.col("method") == "mean_return", panel.annual_return(F.col("_m")))
        .when(F.col("method") == "manual", F.col("_view"))
        .when(F.col("method") == "manual_price", safe_div(F.col("_view"), F.col("_last")) - F.lit(1.0))
    )
    vol = F.when(F.col("_n") >= 2, F.col("_sd") * F.lit(ROOT_N))
    return j.select("portfolio_id", "symbol", "method", er.alias("expected_return"), vol.alias("vol"))


def expected_returns(spark: SparkSession, root: str) -> DataFrame:
    """Expected annual return of each member by its portfolio's method, beside annualized volatility."""
    return expected_return_table(spark, root, panel.panel_rows(portfolio_returns_complete(spark, root), "ret"))


# --------------------------------------------------------------- histogram

RETURN_HISTOGRAM_SQL = _sql("""
, r AS (SELECT symbol, ret FROM numbered WHERE freq = '1d' AND ret IS NOT NULL),
s AS (SELECT symbol, min(ret) AS lo, max(ret) AS hi, (max(ret) - min(ret)) / 100 AS width FROM r GROUP BY 1),
b AS (
  SELECT r.symbol, CASE WHEN s.width = 0 THEN 0 ELSE least(CAST(floor((r.ret - s.lo) / s.width) AS INTEGER), 99) END AS bin
  FROM r JOIN s USING (symbol)
), c AS (SELECT symbol, bin, count(*) AS n FROM b GROUP BY ALL),
k AS (SELECT s.*, CAST(k.bin AS INTEGER) AS bin FROM s, range(100) k(bin))
SELECT k.symbol, k.bin, k.lo + k.bin * k.width AS lower, k.lo + (k.bin + 1) * k.width AS upper, coalesce(c.n, 0) AS n
FROM k LEFT JOIN c USING (symbol, bin)
""")


def return_histogram(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    """Counts of each symbol's daily returns in ``bins`` equal-width bins between its min and max."""
    r = daily_returns(spark, root).filter(F.col("ret").isNotNull()).select("symbol", "ret")
    s = r.groupBy("symbol").agg(F.min("ret").alias("lo"), F.max("ret").alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.when(F.col("width") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("ret") - F.col("lo")) / F.col("width")).cast("int"), F.lit(bins - 1)))
    counts = r.join(s, "symbol").groupBy("symbol", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = s.select("symbol", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["symbol", "bin"], "left")
    return out.select(
        "symbol", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


# ------------------------------------------------------------------ bounds

RESOLVE_BOUNDS_SQL = """
WITH mem AS (SELECT DISTINCT portfolio_id, upper(trim(symbol)) AS symbol FROM universe),
bd AS (SELECT portfolio_id, upper(trim(symbol)) AS symbol, max(lower) AS lower, min(upper) AS upper FROM bounds GROUP BY ALL),
j AS (
  SELECT m.portfolio_id, m.symbol, p.allow_short, o.symbol AS own, o.lower AS ol, o.upper AS ou,
         d.symbol AS dflt, d.lower AS dl, d.upper AS du
  FROM mem m JOIN portfolios p USING (portfolio_id)
  LEFT JOIN bd o ON o.portfolio_id = m.portfolio_id AND o.symbol = m.symbol
  LEFT JOIN bd d ON d.portfolio_id = m.portfolio_id AND d.symbol = 'DEFAULT'
), r AS (
  SELECT portfolio_id, symbol, allow_short,
    CASE WHEN own IS NOT NULL THEN ol WHEN dflt IS NOT NULL THEN dl ELSE 0.0 END AS lower,
    CASE WHEN own IS NOT NULL THEN ou WHEN dflt IS NOT NULL THEN du ELSE 1.0 END AS upper,
    CASE WHEN own IS NOT NULL THEN 'symbol' WHEN dflt IS NOT NULL THEN 'default' ELSE 'none' END AS source
  FROM j
)
SELECT portfolio_id, symbol, CASE WHEN allow_short THEN lower ELSE greatest(lower, 0.0) END AS lower, upper, source,
  upper IS NULL OR (CASE WHEN allow_short THEN lower ELSE greatest(lower, 0.0) END) <= upper AS feasible
FROM r
"""


def resolve_bounds_table(universe: DataFrame, bounds: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Weight bounds per member: own row, else the portfolio default, else [0, 1]; long-only floors at 0."""
    mem = panel.members(universe, keep_cash=True)
    bd = bounds.groupBy("portfolio_id", norm_symbol("symbol").alias("symbol")).agg(
        F.max("lower").alias("lower"), F.min("upper").alias("upper"))
    own = bd.select("portfolio_id", "symbol", F.lit(True).alias("_own"), F.col("lower").alias("_ol"),
                    F.col("upper").alias("_ou"))
    dflt = bd.filter(F.col("symbol") == "DEFAULT").select(
        "portfolio_id", F.lit(True).alias("_dflt"), F.col("lower").alias("_dl"), F.col("upper").alias("_du"))
    j = (mem.join(portfolios.select("portfolio_id", "allow_short"), "portfolio_id")
         .join(own, ["portfolio_id", "symbol"], "left").join(dflt, "portfolio_id", "left"))
    lower = F.when(F.col("_own"), F.col("_ol")).when(F.col("_dflt"), F.col("_dl")).otherwise(F.lit(0.0))
    upper = F.when(F.col("_own"), F.col("_ou")).when(F.col("_dflt"), F.col("_du")).otherwise(F.lit(1.0))
    source = F.when(F.col("_own"), "symbol").when(F.col("_dflt"), "default").otherwise("none")
    lower = F.when(F.col("allow_short"), lower).otherwise(F.greatest(lower, F.lit(0.0)))
    out = j.select("portfolio_id", "symbol", lower.alias("lower"), upper.alias("upper"), source.alias("source"))
    return out.withColumn("feasible", F.col("upper").isNull() | (F.col("lower") <= F.col("upper")))


def resolve_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Weight bounds of every portfolio member, with where they came from and whether they are feasible."""
    t = Tables(spark, root)
    return resolve_bounds_table(t.universe, t.bounds, t.portfolios)


# ------------------------------------------------- equal-weight portfolios

PORTFOLIO_METRICS_SQL = _psql("""
, pc AS (SELECT portfolio_id, count(DISTINCT symbol) AS p FROM cr GROUP BY 1),
v AS (SELECT portfolio_id, upper(trim(symbol)) AS symbol, max(value) AS value FROM asset_views GROUP BY ALL),
lc AS (SELECT symbol, arg_max(close, ts) AS last_close FROM clean WHERE freq = '1d' GROUP BY 1),
g AS (SELECT portfolio_id, symbol, avg(ret) AS m FROM cr GROUP BY ALL),
mu AS (
  SELECT g.portfolio_id, g.symbol,
    CASE p.return_method WHEN 'mean_return' THEN pow(1 + g.m, 252) - 1 WHEN 'manual' THEN v.value
         WHEN 'manual_price' THEN v.value / nullif(lc.last_close, 0) - 1 END AS mu
  FROM g JOIN portfolios p USING (portfolio_id)
  LEFT JOIN v ON v.portfolio_id = g.portfolio_id AND v.symbol = g.symbol LEFT JOIN lc ON lc.symbol = g.symbol
), er AS (
  SELECT mu.portfolio_id, CASE WHEN count(mu.mu) = count(*) THEN sum(mu.mu / pc.p) END AS er
  FROM mu JOIN pc USING (portfolio_id) GROUP BY 1
), cv AS (
  SELECT a.portfolio_id, CASE WHEN count(*) >= 2 THEN covar_samp(a.ret, b.ret) END AS c
  FROM cr a JOIN cr b ON a.portfolio_id = b.portfolio_id AND a.ts = b.ts GROUP BY a.portfolio_id, a.symbol, b.symbol
), vol AS (
  SELECT cv.portfolio_id, sqrt(greatest(sum(c * 252) / (any_value(pc.p) * any_value(pc.p)), 0)) AS vol
  FROM cv JOIN pc USING (portfolio_id) GROUP BY 1
), q AS (SELECT portfolio_id, ts, avg(ret) AS q FROM cr GROUP BY ALL),
bq AS (
  SELECT q.portfolio_id, q.ts, q.q, cr.ret AS b FROM q JOIN portfolios p USING (portfolio_id)
  LEFT JOIN cr ON cr.portfolio_id = q.portfolio_id AND cr.ts = q.ts AND cr.symbol = upper(trim(p.benchmark))
), qs AS (
  SELECT portfolio_id, avg(q) AS mq, stddev_samp(q) FILTER (WHERE q < 0) AS sdn,
    covar_samp(q, b) AS c, var_pop(b) AS vb, avg(b) AS mb, count(b) AS nb
  FROM bq GROUP BY 1
)
SELECT p.portfolio_id, er.er AS expected_return, vol.vol AS volatility,
  (er.er - p.rf) / nullif(vol.vol, 0) AS sharpe,
  CASE WHEN qs.sdn <> 0 THEN (qs.mq - p.rf / 252) / (qs.sdn * sqrt(252)) END AS sortino,
  CASE WHEN qs.nb > 0 AND qs.vb <> 0 THEN qs.c / qs.vb END AS beta,
  CASE WHEN qs.nb > 0 AND qs.vb <> 0 THEN qs.mq - qs.c / qs.vb * qs.mb END AS alpha
FROM portfolios p JOIN er USING (portfolio_id) JOIN vol USING (portfolio_id) JOIN qs USING (portfolio_id)
""")


def portfolio_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Ex-ante and realized metrics of an equal-weight portfolio of each portfolio's members.

    Volatility is ``sqrt(w' Sigma w)`` with Sigma the annualized sample
    covariance; with equal weights that is the mean of all covariance
    entries, so only a per-portfolio sum of the long matrix is needed.
    """
    t = Tables(spark, root)
    blocks = materialize(portfolio_returns_complete(spark, root), "returns")
    rets = panel.panel_rows(blocks, "ret")
    p = blocks.groupBy("portfolio_id").agg(F.max(F.size("symbols")).alias("_p"))
    mu = expected_return_table(spark, root, rets)
    er = mu.join(p, "portfolio_id").groupBy("portfolio_id").agg(
        F.when(F.count("expected_return") == F.count(F.lit(1)),
               F.sum(F.col("expected_return") / F.col("_p"))).alias("expected_return"))
    cov = panel.covariance_sample(blocks).join(p, "portfolio_id")
    vol = cov.groupBy("portfolio_id").agg(
        F.sqrt(F.greatest(F.sum(F.col("cov") * F.lit(float(N))) / F.pow(F.first("_p"), 2), F.lit(0.0))).alias(
            "volatility"))
    bench = t.portfolios.select("portfolio_id", "rf", norm_symbol("benchmark").alias("_bm"))
    qs = panel.mean_beside_member(blocks.join(bench, "portfolio_id"), "_bm").groupBy("portfolio_id").agg(
        F.avg("q").alias("_mq"), F.stddev_samp(F.when(F.col("q") < 0, F.col("q"))).alias("_sdn"),
        F.covar_samp("q", "b").alias("_c"), F.var_pop("b").alias("_vb"), F.avg("b").alias("_mb"),
        F.count("b").alias("_nb"))
    j = bench.join(er, "portfolio_id").join(vol, "portfolio_id").join(qs, "portfolio_id")
    has_b = (F.col("_nb") > 0) & (F.col("_vb") != 0)
    return j.select(
        "portfolio_id", "expected_return", "volatility",
        safe_div(F.col("expected_return") - F.col("rf"), F.col("volatility")).alias("sharpe"),
        F.when(F.col("_sdn") != 0, (F.col("_mq") - F.col("rf") / F.lit(float(N))) / (F.col("_sdn") * F.lit(ROOT_N)))
        .alias("sortino"),
        F.when(has_b, F.col("_c") / F.col("_vb")).alias("beta"),
        F.when(has_b, F.col("_mq") - F.col("_c") / F.col("_vb") * F.col("_mb")).alias("alpha"),
    )


HOLDING_VALUES_SQL = _psql("""
, pc AS (SELECT portfolio_id, count(DISTINCT symbol) AS p FROM cr GROUP BY 1),
cm AS (
  SELECT portfolio_id, ts, product(1 + q) OVER (PARTITION BY portfolio_id ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM (SELECT portfolio_id, ts, avg(ret) AS q FROM cr GROUP BY ALL)
), bh AS (
  SELECT portfolio_id, ts, sum(g) AS s FROM (
    SELECT portfolio_id, ts, product(1 + ret) OVER (PARTITION BY portfolio_id, symbol ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM cr) GROUP BY ALL
)
SELECT cm.portfolio_id, cm.ts, p.capital * cm.g AS constant_mix, p.capital * bh.s / pc.p AS buy_and_hold
FROM cm JOIN bh USING (portfolio_id, ts) JOIN pc USING (portfolio_id) JOIN portfolios p USING (portfolio_id)
""")


def holding_values(spark: SparkSession, root: str) -> DataFrame:
    """Value paths of an equal-weight portfolio held as a constant mix and as buy-and-hold."""
    t = Tables(spark, root)
    blocks = materialize(portfolio_returns_complete(spark, root), "returns")
    capital = t.portfolios.select("portfolio_id", "capital")
    return panel.equal_weight_values(blocks).join(capital, "portfolio_id").select(
        "portfolio_id", "ts", *[(F.col("capital") * F.col(c)).alias(c) for c in ("constant_mix", "buy_and_hold")])


# ---------------------------------------------------------------- capital

ALLOCATE_CAPITAL_SQL = """
WITH tw AS (SELECT run_id, upper(trim(symbol)) AS symbol, ts, sum(weight) AS weight FROM target_weights GROUP BY ALL),
last AS (SELECT * FROM tw QUALIFY ts = max(ts) OVER (PARTITION BY run_id)),
n AS (SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY run_id), 0) AS w FROM last)
SELECT n.run_id, n.symbol, n.ts, n.weight, round_even(100 * n.w, 2) AS percent,
  round_even(p.capital * n.w, 2) AS amount, round_even(p.capital * n.w, 2) > 0 AS held
FROM n JOIN runs r USING (run_id) JOIN portfolios p ON p.portfolio_id = r.portfolio_id
"""


def allocate_capital(spark: SparkSession, root: str) -> DataFrame:
    """Each run's latest target weights as normalized percentages and money amounts of its capital."""
    t = Tables(spark, root)
    tw = t.target_weights.groupBy("run_id", norm_symbol("symbol").alias("symbol"), "ts").agg(
        F.sum("weight").alias("weight"))
    last = tw.groupBy("run_id").agg(F.max("ts").alias("ts"))
    rows = tw.join(last, ["run_id", "ts"])
    tot = rows.groupBy("run_id").agg(F.sum("weight").alias("_tot"))
    cap = t.runs.select("run_id", "portfolio_id").join(t.portfolios.select("portfolio_id", "capital"), "portfolio_id")
    j = rows.join(tot, "run_id").join(cap, "run_id")
    w = safe_div(F.col("weight"), F.col("_tot"))
    amount = F.bround(F.col("capital") * w, 2)
    return j.select("run_id", "symbol", "ts", "weight", F.bround(F.lit(100.0) * w, 2).alias("percent"),
                    amount.alias("amount"), (amount > 0).alias("held"))

