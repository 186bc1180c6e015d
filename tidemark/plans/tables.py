"""Queries that load, store and align tables: vendor files, the bar store, macro and trend series.

Each function takes the session and the folder holding the input tables.
Store-writing queries put their tables in a fresh folder under the
session's checkpoint folder (``spark.checkpoint.dir`` on a cluster) unless
an output path is given, and return the stored rows as read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import PRICE_COLS, utc_timestamp
from tidemark.operators import cleaning, exogenous
from tidemark.operators.series import BUCKET, time_bucket
from tidemark.plans.bars import _sql
from tidemark.session import scratch_path
from tidemark.sources import store, vendor
from tidemark.sources.tables import Tables

DEFAULT_CUT = "2024-07-01 00:00:00"

# ------------------------------------------------------------- vendor files

INGEST_VENDOR_CSV_SQL = """
WITH l AS (
  SELECT upper(trim(regexp_replace(file_name, '\\.csv$', '', 'i'))) AS symbol, line_no,
         regexp_replace(line, '[\\r ]+$', '') AS t FROM vendor_lines
), p AS (
  SELECT symbol, line_no, t, string_split(t, ',') AS f FROM l
), ok AS (
  SELECT symbol, line_no, t, try_strptime(trim(f[1]), '%Y-%m-%d') AS ts,
    CASE WHEN isnan(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(f[2]) AS DOUBLE) END AS close,
    CASE WHEN isnan(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(f[3]) AS DOUBLE) END AS high,
    CASE WHEN isnan(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(f[4]) AS DOUBLE) END AS low,
    CASE WHEN isnan(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(f[5]) AS DOUBLE) END AS open,
    TRY_CAST(trim(f[6]) AS BIGINT) AS volume
  FROM p WHERE len(f) = 6 AND t <> ''
), d AS (
  SELECT * FROM ok WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY line_no DESC, t DESC) = 1
), k AS (
  SELECT * FROM d WHERE volume IS DISTINCT FROM 0
), f AS (
  SELECT symbol, ts,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
    last_value(volume IGNORE NULLS) OVER w AS volume
  FROM k WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts::TIMESTAMPTZ AS ts, open, high, low, close, volume FROM f
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""


def vendor_bars(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean daily bars from vendor lines, and the per-file line report."""
    parsed = vendor.parse_vendor_lines(lines)
    days = vendor.latest_line_per_day(parsed).withColumn("freq", F.lit("1d"))
    days = days.withColumn(BUCKET, time_bucket("ts", "freq"))
    clean = cleaning.fill_and_drop(days).select("symbol", "freq", "ts", *PRICE_COLS)
    return clean, vendor.line_report(parsed)


def ingest_vendor_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse vendor CSV lines into clean daily bars, write them and a per-file line report.

    The bars go to ``out`` (partitioned by symbol) and the report, with
    rejected data lines counted per file, to ``out`` + ``_report``.
    """
    clean, report = vendor_bars(Tables(spark, root).vendor_lines)
    path = out or scratch_path(spark, "vendor_bars")
    store.write_store(clean, path)
    report.write.mode("overwrite").parquet(path.rstrip("/") + "_report")
    return store.read_store(spark, path).select("symbol", "ts", *PRICE_COLS)


# ----------------------------------------------------------------- the store

def _stored_and_incoming(spark: SparkSession, root: str, cut: str):
    bars = Tables(spark, root).bars
    cut_ts = utc_timestamp(cut)
    return bars.filter(F.col("ingested_at") < cut_ts), bars.filter(F.col("ingested_at") >= cut_ts)


APPEND_BARS_SQL = """
WITH b AS (
  SELECT upper(trim(symbol)) AS symbol, freq, ts,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    volume, ingested_at FROM bars
), s_d AS (
  SELECT * FROM b WHERE ingested_at < TIMESTAMPTZ '{cut}'
  QUALIFY row_number() OVER (PARTITION BY symbol, freq, ts ORDER BY ingested_at DESC, close DESC NULLS LAST,
    (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
), s_f AS (
  SELECT symbol, freq, ts,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
    last_value(volume IGNORE NULLS) OVER w AS volume
  FROM s_d WHERE volume IS DISTINCT FROM 0
  WINDOW w AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stored AS (
  SELECT * FROM s_f
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
), hwm AS (
  SELECT symbol, freq, max(ts) AS hwm FROM stored GROUP BY ALL
), i_d AS (
  SELECT b.* FROM b LEFT JOIN hwm USING (symbol, freq)
  WHERE b.ingested_at >= TIMESTAMPTZ '{cut}' AND (hwm.hwm IS NULL OR b.ts > hwm.hwm)
  QUALIFY row_number() OVER (PARTITION BY symbol, freq, ts ORDER BY ingested_at DESC, close DESC NULLS LAST,
    (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
), seeded AS (
  SELECT symbol, freq, ts, open, high, low, close, volume, FALSE AS seed FROM i_d WHERE volume IS DISTINCT FROM 0
  UNION ALL
  SELECT s.symbol, s.freq, s.ts, s.open, s.high, s.low, s.close, s.volume, TRUE FROM stored s JOIN hwm h
    ON s.symbol = h.symbol AND s.freq = h.freq AND s.ts = h.hwm
), n_f AS (
  SELECT symbol, freq, ts, seed,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
    last_value(volume IGNORE NULLS) OVER w AS volume
  FROM seeded WINDOW w AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT symbol, freq, ts, open, high, low, close, volume FROM stored
UNION ALL
SELECT symbol, freq, ts, open, high, low, close, volume FROM n_f
WHERE NOT seed AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
""".replace("{cut}", DEFAULT_CUT + "+00")


def append_bars(spark: SparkSession, root: str, cut: str = DEFAULT_CUT, out: str | None = None) -> DataFrame:
    """Store the bars that arrived before ``cut``, then merge the later arrivals into the store.

    Only bars past each series' high-water mark are added; the stored rows
    win and fill state carries over from the last stored bar.
    """
    before, after = _stored_and_incoming(spark, root, cut)
    path = out or scratch_path(spark, "bar_store")
    store.write_store(cleaning.clean_bars(before), path)
    store.append_bars(spark, path, after)
    return store.read_store(spark, path)


BACKFILL_BARS_SQL = _sql("""
, s_d AS (
  SELECT * FROM _raw WHERE ingested_at < TIMESTAMPTZ '{cut}'
  QUALIFY row_number() OVER (PARTITION BY symbol, freq, ts ORDER BY ingested_at DESC, close DESC NULLS LAST,
    (open IS NOT NULL)::INT + (high IS NOT NULL)::INT + (low IS NOT NULL)::INT + (close IS NOT NULL)::INT + (volume IS NOT NULL)::INT DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1
), s_f AS (
  SELECT symbol, freq, ts,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
    last_value(volume IGNORE NULLS) OVER w AS volume
  FROM s_d WHERE volume IS DISTINCT FROM 0
  WINDOW w AS (PARTITION BY symbol, freq ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stored AS (
  SELECT * FROM s_f
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
), names AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol FROM universe WHERE upper(trim(symbol)) <> 'CASH'
)
SELECT symbol, freq, ts, open, high, low, close, volume FROM stored
WHERE symbol NOT IN (SELECT symbol FROM names) OR ts < TIMESTAMPTZ '2020-01-01 00:00:00+00'
UNION ALL
SELECT symbol, freq, ts, open, high, low, close, volume FROM clean
WHERE symbol IN (SELECT symbol FROM names) AND ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
""").replace("{cut}", DEFAULT_CUT + "+00")


def backfill_bars(spark: SparkSession, root: str, symbols: Sequence[str] | None = None,
                  since: str = "2020-01-01 00:00:00", cut: str = DEFAULT_CUT,
                  out: str | None = None) -> DataFrame:
    """Store the bars that arrived before ``cut``, then replace named symbols from ``since`` on.

    The replacement is cleaned from all deliveries; only the named
    symbols' partitions of the store are rewritten.  Symbols default to
    every portfolio member other than cash.
    """
    t = Tables(spark, root)
    before, _ = _stored_and_incoming(spark, root, cut)
    path = out or scratch_path(spark, "bar_store")
    store.write_store(cleaning.clean_bars(before), path)
    names = store.universe_symbols(t.universe) if symbols is None else symbols
    store.backfill_bars(spark, path, cleaning.clean_bars(t.bars), names, since)
    return store.read_store(spark, path)


EXPORT_BARS_SQL = _sql("SELECT symbol, freq, ts, open, high, low, close, volume FROM clean")


def export_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean bars partitioned by symbol, in time order within each partition, and read them back."""
    path = out or scratch_path(spark, "export_bars")
    store.write_store(cleaning.clean_bars(Tables(spark, root).bars), path)
    return store.read_store(spark, path)


BARS_IN_RANGE_SQL = _sql("""
SELECT symbol, ts, open, high, low, close, volume FROM clean
WHERE freq = '1d' AND ts >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND symbol IN (SELECT upper(trim(symbol)) FROM universe WHERE upper(trim(symbol)) <> 'CASH')
""")


def read_bars_in_range(bars: DataFrame, names: DataFrame, start: str, end: str,
                       freq: str = "1d") -> DataFrame:
    """Clean bars of the named symbols with ``start <= ts < end``.

    Later rows cannot change earlier clean bars, so ``ts < end`` and the
    frequency filter run before cleaning and reach the scan; ``ts >= start``
    must wait, since forward fill looks back before ``start``.  The name
    list is a semi join (broadcast by adaptive execution when small).
    """
    end_ts, start_ts = utc_timestamp(end), utc_timestamp(start)
    raw = bars.filter((F.col("freq") == F.lit(freq)) & (F.col("ts") < end_ts))
    raw = raw.withColumn("_sym", F.upper(F.trim("symbol"))).join(
        names.withColumnRenamed("symbol", "_sym"), "_sym", "left_semi").drop("_sym")
    return cleaning.clean_bars(raw).filter(F.col("ts") >= start_ts)


def bars_in_range(spark: SparkSession, root: str, symbols: Sequence[str] | None = None,
                  start: str = "2015-01-01 00:00:00", end: str = "2024-01-01 00:00:00") -> DataFrame:
    """Clean daily bars of a symbol list in ``[start, end)``; unknown symbols are skipped."""
    t = Tables(spark, root)
    names = store.universe_symbols(t.universe) if symbols is None else store.symbol_frame(spark, symbols, ("CASH",))
    return read_bars_in_range(t.bars, names, start, end).select("symbol", "ts", *PRICE_COLS)


# ------------------------------------------------------------------- macro

_MACRO_PANEL_CTE = """
WITH r AS (
  SELECT series_id, ts, first(value ORDER BY vintage DESC) AS value FROM macro_series GROUP BY ALL
), d AS (SELECT DISTINCT ts FROM r), s AS (SELECT DISTINCT series_id FROM r),
panel AS (
  SELECT d.ts, s.series_id, r.value FROM d CROSS JOIN s LEFT JOIN r ON r.ts = d.ts AND r.series_id = s.series_id
)"""

MACRO_PANEL_SQL = _MACRO_PANEL_CTE + "\nSELECT ts, series_id, value FROM panel\n"


def macro_panel(spark: SparkSession, root: str) -> DataFrame:
    """Macro releases resolved to their latest vintage and aligned on the union of dates."""
    return exogenous.macro_panel(Tables(spark, root).macro_series).select("ts", "series_id", "value")


FILL_MACRO_GAPS_SQL = _MACRO_PANEL_CTE + """
SELECT ts, series_id, last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM panel
"""


def fill_macro_gaps(spark: SparkSession, root: str, backfill: bool = False) -> DataFrame:
    """The aligned macro panel with gaps forward-filled (and leading gaps back-filled on request)."""
    panel = exogenous.macro_panel(Tables(spark, root).macro_series)
    return exogenous.fill_gaps(panel, ["series_id"], "ts", ["value"], backfill).select("ts", "series_id", "value")


MACRO_ASOF_SQL = _sql("""
, m AS (SELECT * FROM macro_series),
b AS (SELECT symbol, ts FROM clean WHERE freq = '1d'),
s AS (SELECT DISTINCT series_id FROM m),
pick AS (
  SELECT b.symbol, b.ts, s.series_id,
    (SELECT struct_pack(v := m.value, t := m.ts) FROM m
     WHERE m.series_id = s.series_id AND m.ts <= b.ts AND m.vintage <= b.ts
     ORDER BY m.ts DESC, m.vintage DESC LIMIT 1) AS p
  FROM b CROSS JOIN s
)
SELECT symbol, ts, series_id, p.v AS value, p.t AS value_ts FROM pick
""")


def macro_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each clean daily bar with every macro series' latest value known at the bar's date.

    The as-of search runs on the distinct bar dates (calendar-bounded),
    per series; the bars then meet the answers through an equi-join on
    the date.
    """
    t = Tables(spark, root)
    bars = cleaning.clean_bars(t.bars.filter(F.col("freq") == "1d")).select("symbol", "ts")
    releases = t.macro_series
    dates = bars.select("ts").distinct()
    known = exogenous.asof_values(dates, releases)
    return bars.join(known, "ts").select("symbol", "ts", "series_id", "value", "value_ts")


ENRICH_EXACT_DATE_SQL = _sql("""
, r AS (
  SELECT series_id, ts, first(value ORDER BY vintage DESC) AS value FROM macro_series GROUP BY ALL
), s AS (SELECT DISTINCT series_id FROM r)
SELECT c.symbol, c.ts, s.series_id, r.value
FROM clean c CROSS JOIN s LEFT JOIN r ON r.ts = c.ts AND r.series_id = s.series_id
WHERE c.freq = '1d'
""")


def enrich_exact_date(spark: SparkSession, root: str) -> DataFrame:
    """Each clean daily bar with every resolved macro value of exactly its date (null if none)."""
    t = Tables(spark, root)
    bars = cleaning.clean_bars(t.bars.filter(F.col("freq") == "1d")).select("symbol", "ts")
    by_date = exogenous.resolve_vintages(t.macro_series).groupBy("ts").agg(
        F.map_from_entries(F.collect_list(F.struct("series_id", "value"))).alias("_vals"))
    joined = bars.join(by_date, "ts", "left")
    out = joined.select("symbol", "ts", "_vals", F.explode(exogenous.all_series(t.macro_series)).alias("series_id"))
    return out.select("symbol", "ts", "series_id", F.try_element_at("_vals", F.col("series_id")).alias("value"))


# ----------------------------------------------------------- search trends

TRENDS_WEEKLY_SQL = """
WITH p AS (
  SELECT lower(regexp_replace(trim(keyword, ' \t\n\r'), '\\s+', ' ', 'g')) AS keyword, ts, max(interest) AS interest
  FROM search_trends GROUP BY ALL
)
SELECT keyword, ts, last_value(interest IGNORE NULLS) OVER (PARTITION BY keyword ORDER BY ts
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS interest FROM p
"""


def trends_weekly(spark: SparkSession, root: str) -> DataFrame:
    """One interest value per normalized keyword and week, null weeks forward-filled."""
    return exogenous.trends_weekly(Tables(spark, root).search_trends).select("keyword", "ts", "interest")

