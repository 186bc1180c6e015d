"""Prepare bars for models: splits, coarser bars, validation folds, delivery audit, regime profiles."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import PERIODS_PER_YEAR, PRICE_COLS, no_nan, norm_symbol
from tidemark.operators import cleaning
from tidemark.plans import regimes
from tidemark.plans.bars import _sql, bar_returns, clean_series, forward_targets
from tidemark.session import materialize, scratch_path
from tidemark.sources.tables import Tables

#: Drop of the close, as a ratio, from which a bar counts as a stock split.
SPLIT_RATIO = 1.7

ADJUST_SPLITS_SQL = _sql("""
, r AS (
  SELECT *, CASE WHEN lag(close) OVER w > 0 AND close > 0 AND lag(close) OVER w / close >= 1.7
                 THEN floor(lag(close) OVER w / close + 0.5) ELSE 1 END AS ratio
  FROM clean WHERE freq = '1d' WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), f AS (
  SELECT *, coalesce(product(ratio) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
  FROM r
)
SELECT symbol, ts, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close,
       TRY_CAST(volume * factor AS BIGINT) AS volume, factor FROM f
""")


def adjust_splits(spark: SparkSession, root: str) -> DataFrame:
    """Daily clean bars in terms of each symbol's latest share: earlier prices divided, volumes multiplied.

    A volume too large for a whole number is null.
    """
    by_time = Window.partitionBy("symbol").orderBy("ts")
    before = F.lag("close").over(by_time)
    drop = F.when((before > 0) & (F.col("close") > 0), before / F.col("close"))
    rows = clean_series(spark, root, freq="1d").withColumn(
        "ratio", F.when(drop >= SPLIT_RATIO, F.floor(drop + 0.5)).otherwise(1).cast("double"))
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("ts"))  # a running product takes each row once
    later = F.product("ratio").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("factor", F.coalesce(later, F.lit(1.0)))
    return rows.select("symbol", "ts", *[(F.col(c) / F.col("factor")).alias(c) for c in PRICE_COLS[:4]],
                       (F.col("volume") * F.col("factor")).try_cast("long").alias("volume"), "factor")


RESAMPLE_BARS_SQL = _sql("""
, p AS (SELECT *, unnest(['1h', '1d']) AS period FROM clean WHERE freq = '15s')
SELECT symbol, period AS freq, CASE period WHEN '1h' THEN date_trunc('hour', ts) ELSE date_trunc('day', ts) END AS ts,
       arg_min(open, p.ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, p.ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM p GROUP BY 1, 2, 3
""")


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly and daily bars (UTC) built from 15-second ones."""
    periods = F.explode(F.array(F.struct(F.lit("1h").alias("freq"), F.lit(3600).alias("seconds")),
                                F.struct(F.lit("1d").alias("freq"), F.lit(86400).alias("seconds"))))
    rows = clean_series(spark, root, freq="15s").withColumn("period", periods)
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.col("period.seconds")) * F.col("period.seconds"))
    return (rows.groupBy("symbol", F.col("period.freq").alias("freq"), start.alias("start"))
            .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "ts").alias("close"), F.sum("volume").cast("long").alias("volume"),
                 F.count("*").alias("n_bars")).withColumnRenamed("start", "ts"))


def _run_of(i: Column, n: Column, k: int) -> Column:
    """Which of k runs of consecutive rows row i of n falls in; the first n mod k runs are one row longer."""
    short, longer = F.floor(n / k), n % k
    head = longer * (short + 1)
    return F.when(i < head, F.floor(i / (short + 1))).otherwise(
        longer + F.floor((i - head) / F.greatest(short, F.lit(1)))).cast("int") + 1


def validation_folds(spark: SparkSession, root: str, k: int = 5, horizon: int = 5) -> DataFrame:
    """Plain, class-balanced and purged folds of each daily series' rows with a known five-day class.

    ``purged`` lists the folds from whose training a row must leave because
    its label looks into their rows or theirs into it.
    """
    rows = forward_targets(spark, root).filter("freq = '1d' and future_return_5d_class is not null").select(
        "symbol", "ts", F.col("future_return_5d_class").alias("class"))
    series, own = Window.partitionBy("symbol"), Window.partitionBy("symbol", "class")
    rows = rows.withColumns({
        "i": F.row_number().over(series.orderBy("ts")) - 1, "n": F.count("*").over(series),
        "ci": F.row_number().over(own.orderBy("ts")) - 1, "cn": F.count("*").over(own)}).filter(F.col("n") >= k)
    rows = rows.withColumn("kfold", _run_of(F.col("i"), F.col("n"), k))

    def first(fold: Column) -> Column:
        return (fold - 1) * F.floor(F.col("n") / k) + F.least(fold - 1, F.col("n") % k)

    meets = lambda f: (f != F.col("kfold")) & (F.col("i") <= first(f + 1) - 1 + horizon) & (F.col("i") + horizon >= first(f))
    return rows.select("symbol", "ts", "kfold", _run_of(F.col("ci"), F.col("cn"), k).alias("stratified"),
                       F.filter(F.sequence(F.lit(1), F.lit(k)), meets).alias("purged"))


def regime_profile(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, length of stay, return and risk of each decoded regime of each symbol."""
    returns = bar_returns(spark, root).filter("freq = '1d'").select("symbol", "ts", "ret")
    by_time = Window.partitionBy("symbol").orderBy("ts")
    rows = regimes.decode_regimes(spark, root).select("symbol", "ts", "regime").join(returns, ["symbol", "ts"])
    rows = rows.withColumns({
        "next": F.lead("regime").over(by_time),
        "starts": F.coalesce(F.lag("regime").over(by_time) != F.col("regime"), F.lit(True)).cast("long")})
    rows = rows.withColumn("spell", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    spells = rows.groupBy("symbol", "regime", "spell").agg(
        F.count("*").alias("days")).groupBy("symbol", "regime").agg(
        F.count("*").alias("n_spells"), F.max("days").alias("longest_spell"))
    stats = rows.groupBy("symbol", "regime").agg(
        F.count("*").alias("n_days"), F.avg("ret").alias("mean_ret"),
        (F.stddev_samp("ret") * PERIODS_PER_YEAR ** 0.5).alias("vol"),
        F.avg((F.col("next") == F.col("regime")).cast("double")).alias("stay_rate"),
        F.max(F.col("next").isNull()).alias("is_current"))
    total = F.sum("n_days").over(Window.partitionBy("symbol"))
    return stats.join(spells, ["symbol", "regime"]).select(
        "symbol", "regime", "n_days", (F.col("n_days") / total).alias("share"), "mean_ret", "vol", "n_spells",
        (F.col("n_days") / F.col("n_spells")).alias("mean_spell"), "longest_spell", "stay_rate", "is_current")


BAR_QUALITY_SQL = _sql("""
, b AS (
  SELECT upper(trim(symbol)) AS symbol, freq, ts, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume FROM bars
), v AS (SELECT DISTINCT symbol, freq, ts, open, high, low, close, volume FROM b
), v2 AS (SELECT symbol, freq, count(*) AS versions, count(DISTINCT ts) AS times FROM v GROUP BY ALL
), v3 AS (SELECT symbol, freq, count(*) AS n FROM (SELECT symbol, freq, ts FROM v GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL
), days AS (SELECT DISTINCT ts FROM b WHERE freq = '1d'
), s AS (
  SELECT symbol, freq, count(*) AS n_rows,
    count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS n_null,
    count(*) FILTER (WHERE volume = 0) AS n_zero_volume, count(*) FILTER (WHERE high < low) AS n_crossed,
    min(ts) AS first, max(ts) AS last FROM b GROUP BY ALL
)
SELECT s.symbol, s.freq, n_rows, n_rows - versions AS n_repeats, coalesce(v3.n, 0) AS n_corrected, n_null, n_zero_volume,
  n_crossed, (SELECT count(*) FROM clean c WHERE c.symbol = s.symbol AND c.freq = s.freq) AS n_clean,
  CASE WHEN s.freq = '1d' THEN (SELECT count(*) FROM days WHERE ts BETWEEN s.first AND s.last) - times END AS n_missing
FROM s JOIN v2 USING (symbol, freq) LEFT JOIN v3 USING (symbol, freq)
""")


def bar_quality_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit raw bar deliveries per series; write the report and the rows that cleaning sets aside.

    Writes ``report`` and ``quarantine`` (the delivered row and its reason:
    superseded, zero_volume or incomplete) under ``out``, by default a fresh
    folder below the session's checkpoint folder.
    """
    keys, base = ["symbol", "freq"], out or scratch_path(spark, "bar_quality")
    raw = Tables(spark, root).bars
    bars = raw.withColumns({"symbol": norm_symbol("symbol"), **{c: no_nan(c) for c in PRICE_COLS[:4]}})
    clean = materialize(cleaning.clean_bars(raw).select(*keys, "ts"), "clean-keys")
    count = lambda condition: F.count(F.when(condition, 1))
    gaps = F.lit(False)
    for c in PRICE_COLS:
        gaps = gaps | F.col(c).isNull()
    rows = bars.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), count(gaps).alias("n_null"), count(F.col("volume") == 0).alias("n_zero_volume"),
        count(F.col("high") < F.col("low")).alias("n_crossed"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    versions = bars.groupBy(*keys, "ts", *PRICE_COLS).agg(F.count("*").alias("n")).groupBy(*keys, "ts").agg(
        F.count("*").alias("versions")).groupBy(*keys).agg(
        F.sum("versions").alias("versions"), F.count("*").alias("times"), count(F.col("versions") > 1).alias("n_corrected"))
    days = bars.filter("freq = '1d'").select("ts").distinct().withColumn("day", F.row_number().over(Window.orderBy("ts")))
    report = (rows.join(versions, keys).join(clean.groupBy(*keys).agg(F.count("*").alias("n_clean")), keys, "left")
              .join(days.toDF("first", "first_day"), "first", "left").join(days.toDF("last", "last_day"), "last", "left"))
    report.select(
        *keys, "n_rows", (F.col("n_rows") - F.col("versions")).alias("n_repeats"), "n_corrected", "n_null", "n_zero_volume",
        "n_crossed", F.coalesce("n_clean", F.lit(0)).cast("long").alias("n_clean"),
        F.when(F.col("freq") == "1d", F.col("last_day") - F.col("first_day") + 1 - F.col("times")).cast("long")
        .alias("n_missing")).write.parquet(os.path.join(base, "report"))
    newest = F.row_number().over(Window.partitionBy(*keys, "ts").orderBy(F.desc("ingested_at")))
    reason = (F.when(newest > 1, "superseded").when(F.col("volume") == 0, "zero_volume")
              .when(F.col("kept").isNull(), "incomplete"))
    bars.join(clean.withColumn("kept", F.lit(True)), [*keys, "ts"], "left").withColumn("reason", reason).filter(
        "reason is not null").drop("kept").write.parquet(os.path.join(base, "quarantine"))
    return spark.read.parquet(os.path.join(base, "report"))
