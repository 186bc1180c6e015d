"""Store, vendor-file and exogenous-series queries against DuckDB statements of the same result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare
from tidemark.plans import tables
from tidemark.sources import store

CASES = {
    "ingest_vendor_csv": (tables.ingest_vendor_csv, tables.INGEST_VENDOR_CSV_SQL, ["symbol", "ts"]),
    "append_bars": (tables.append_bars, tables.APPEND_BARS_SQL, ["symbol", "freq", "ts"]),
    "backfill_bars": (tables.backfill_bars, tables.BACKFILL_BARS_SQL, ["symbol", "freq", "ts"]),
    "export_bars": (tables.export_bars, tables.EXPORT_BARS_SQL, ["symbol", "freq", "ts"]),
    "bars_in_range": (tables.bars_in_range, tables.BARS_IN_RANGE_SQL, ["symbol", "ts"]),
    "macro_panel": (tables.macro_panel, tables.MACRO_PANEL_SQL, ["ts", "series_id"]),
    "fill_macro_gaps": (tables.fill_macro_gaps, tables.FILL_MACRO_GAPS_SQL, ["ts", "series_id"]),
    "macro_asof": (tables.macro_asof, tables.MACRO_ASOF_SQL, ["symbol", "ts", "series_id"]),
    "enrich_exact_date": (tables.enrich_exact_date, tables.ENRICH_EXACT_DATE_SQL, ["symbol", "ts", "series_id"]),
    "trends_weekly": (tables.trends_weekly, tables.TRENDS_WEEKLY_SQL, ["keyword", "ts"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, small, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, small), small, sql, keys)


@pytest.mark.parametrize("name", ["ingest_vendor_csv", "append_bars", "macro_panel", "macro_asof", "trends_weekly"])
def test_matches_sql_odd(spark, odd, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, odd), odd, sql, keys)


def test_append_twice_changes_nothing(spark, small):
    out = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    path = os.path.join(out, "bars")
    first = tables.append_bars(spark, small, out=path).count()
    _, incoming = tables._stored_and_incoming(spark, small, tables.DEFAULT_CUT)
    added = store.append_bars(spark, path, incoming).count()
    assert added == 0
    assert store.read_store(spark, path).count() == first


def test_export_files_are_in_time_order(spark, small):
    out = tempfile.mkdtemp(prefix="export-", dir=os.environ.get("TMPDIR", "/tmp"))
    path = os.path.join(out, "bars")
    tables.export_bars(spark, small, out=path)
    files = spark.read.parquet(path).select(F.input_file_name().alias("f"), "freq", "ts")
    files = files.withColumn("i", F.monotonically_increasing_id())
    from pyspark.sql import Window

    w = Window.partitionBy("f", "freq").orderBy("i")
    bad = files.withColumn("prev", F.lag("ts").over(w)).filter(F.col("prev") > F.col("ts")).count()
    assert bad == 0
    assert spark.read.parquet(path).filter(F.col("ts").isNull()).count() == 0


def test_bars_in_range_skips_unknown_symbols(spark, small):
    got = tables.bars_in_range(spark, small, symbols=["nosuch", " qrl-usd ", "CASH"])
    assert got.count() == 0 or got.select("symbol").distinct().count() <= 1


def test_fill_macro_backfill_leaves_no_leading_nulls(spark, small):
    out = tables.fill_macro_gaps(spark, small, backfill=True)
    nulls = out.groupBy("series_id").agg(F.count_if(F.col("value").isNull()).alias("n")).filter("n > 0")
    # A series whose every resolved value is null stays null; others are fully filled.
    panel = tables.macro_panel(spark, small).groupBy("series_id").agg(F.count("value").alias("k"))
    assert nulls.join(panel.filter("k > 0"), "series_id").count() == 0


def test_vendor_report_counts_rejects(spark, odd):
    from tidemark.sources import vendor

    lines = spark.read.parquet(os.path.join(odd, "vendor_lines.parquet"))
    rep = vendor.line_report(vendor.parse_vendor_lines(lines)).agg(
        F.sum("n_lines").alias("n"), F.sum(F.col("n_header") + F.col("n_blank") + F.col("n_parsed")
                                            + F.col("n_rejected")).alias("m")).first()
    assert rep["n"] == rep["m"] == lines.count()
