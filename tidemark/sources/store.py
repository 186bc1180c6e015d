"""The stored clean-bar table: write, append new bars, backfill symbols, export.

The store is a Parquet folder partitioned by symbol, so one symbol's data
can be replaced without touching the rest (dynamic partition overwrite) and
a read for a few symbols prunes every other folder.  Appends add files;
nothing is rewritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.functions.columns import PRICE_COLS, SERIES_KEYS, norm_symbol, utc_timestamp
from tidemark.operators import cleaning
from tidemark.operators.series import BUCKET, DEFAULT_CHUNK_ROWS, forward_fill, time_bucket

BAR_COLUMNS = ["symbol", "freq", "ts", *PRICE_COLS]
BAR_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("freq", StringType()),
    StructField("ts", TimestampType()),
    *[StructField(c, DoubleType()) for c in PRICE_COLS[:4]],
    StructField("volume", LongType()),
])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a bar store with its fixed schema; rows without a time only mark symbols that were emptied."""
    return spark.read.schema(BAR_SCHEMA).parquet(path).filter("ts is not null").select(*BAR_COLUMNS)


def write_store(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write clean bars partitioned by symbol, each file in time order.

    Range partitioning on (symbol, ts) splits a hot symbol over several
    tasks (each writing its own time slice) instead of one.
    """
    out = bars.filter(F.col("ts").isNotNull()).select(*BAR_COLUMNS)
    out = out.repartitionByRange("symbol", "ts").sortWithinPartitions("symbol", "ts", "freq")
    out.write.mode(mode).partitionBy("symbol").parquet(path)


def new_rows(stored: DataFrame, incoming: DataFrame,
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Clean incoming bars that lie past each series' high-water mark in ``stored``.

    Incoming deliveries are deduplicated (latest arrival wins), rows at or
    before the series' latest stored time are dropped, and the rest are
    cleaned in time order with nulls filled from the last stored bar of the
    series.  Stored rows are never replaced.
    """
    keys = list(SERIES_KEYS)
    latest = cleaning.latest_rows(stored, keys)
    hwm = latest.select(*keys, F.col("ts").alias("_hwm"))
    fresh = cleaning.dedupe_deliveries(incoming)
    kept = (
        fresh.join(hwm, keys, "left")
        .filter(F.col("_hwm").isNull() | (F.col("ts") > F.col("_hwm")))
        .drop("_hwm")
        .filter(~F.col("volume").eqNullSafe(0))
        .withColumn("_seed", F.lit(False))
    )
    seeds = latest.select(*BAR_COLUMNS).withColumn("_seed", F.lit(True))
    both = kept.unionByName(seeds).withColumn(BUCKET, time_bucket("ts", "freq", chunk_rows))
    filled = forward_fill(both, keys, "ts", PRICE_COLS)
    return filled.filter(~F.col("_seed")).dropna(subset=PRICE_COLS).select(*BAR_COLUMNS)


def append_bars(spark: SparkSession, path: str, incoming: DataFrame,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add to the store at ``path`` the clean incoming bars past its high-water marks.

    The new rows are computed against the store as it is, written to the
    store's checkpoint-safe staging area first (so the read of ``path``
    finishes before anything is added), then appended.  Running it again
    with the same input adds nothing.  Returns the rows added.
    """
    from tidemark.session import scratch_path

    stored = read_store(spark, path)
    added = new_rows(stored, incoming, chunk_rows)
    staging = scratch_path(spark, "append-staging")
    added.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(BAR_SCHEMA).parquet(staging)
    write_store(staged, path, mode="append")
    return staged


def backfill_bars(spark: SparkSession, path: str, fresh: DataFrame, symbols: Sequence[str] | DataFrame,
                  since: str) -> None:
    """Replace the named symbols' stored bars at or after ``since`` with ``fresh`` clean bars.

    Only the named symbols' partitions are rewritten (dynamic partition
    overwrite); their rows before ``since`` are kept.  ``symbols`` is a list
    or a one-column DataFrame of names; case and spaces don't matter and
    names without bars are skipped.
    """
    from tidemark.session import scratch_path

    names = symbol_frame(spark, symbols)
    since_ts = utc_timestamp(since)
    stored = read_store(spark, path)
    keep_old = stored.join(names, "symbol", "left_semi").filter(F.col("ts") < since_ts)
    add_new = fresh.join(names, "symbol", "left_semi").filter(F.col("ts") >= since_ts)
    staging = scratch_path(spark, "backfill-staging")
    keep_old.unionByName(add_new.select(*BAR_COLUMNS)).write.mode("overwrite").parquet(staging)
    replacement = spark.read.schema(BAR_SCHEMA).parquet(staging)
    emptied = stored.select("symbol").distinct().join(names, "symbol", "left_semi").join(
        replacement.select("symbol").distinct(), "symbol", "left_anti")
    both = replacement.unionByName(emptied, allowMissingColumns=True)
    out = both.repartitionByRange("symbol", "ts").sortWithinPartitions("symbol", "ts", "freq")
    (out.select(*BAR_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("symbol").parquet(path))


def symbol_frame(spark: SparkSession, symbols: Sequence[str] | DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Distinct normalized symbols (trimmed, upper case) as a one-column DataFrame."""
    if isinstance(symbols, DataFrame):
        df = symbols.select(norm_symbol(symbols.columns[0]).alias("symbol"))
    else:
        df = spark.createDataFrame([(s,) for s in symbols], "symbol string").select(
            norm_symbol("symbol").alias("symbol"))
    if exclude:
        df = df.filter(~F.col("symbol").isin(*[e.upper() for e in exclude]))
    return df.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def universe_symbols(universe: DataFrame, exclude: Sequence[str] = ("CASH",)) -> DataFrame:
    """Distinct member symbols of all portfolios, normalized, without cash."""
    spark = universe.sparkSession
    return symbol_frame(spark, universe.select("symbol"), exclude)
