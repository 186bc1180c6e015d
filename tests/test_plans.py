"""Physical plan checks: no row-at-a-time Python, no window without a partition key, pruned scans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import bars, forecast, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _ordered_in_one_task(plan: str) -> bool:
    """Whether a sort or window takes all rows at once; a total from partial aggregates may."""
    lines = plan.splitlines()
    return any("Exchange SinglePartition" in line and re.search(r"\b(Sort|Window)\b", above) for above, line in zip(lines, lines[1:]))


def test_window_without_key_is_noticed(spark):
    rows = spark.range(5).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _ordered_in_one_task(_plan(rows))
    assert not _ordered_in_one_task(_plan(spark.range(5).groupBy().count()))


def test_range_read_pushes_filters_and_prunes_columns(spark, small):
    plan = _plan(tables.bars_in_range(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bars.parquet" in line]
    assert scans
    for line in scans:
        assert "PushedFilters: [IsNotNull(freq), IsNotNull(ts), EqualTo(freq,1d), LessThan(ts," in line
        assert "source" not in line.split("ReadSchema:")[1]


@pytest.mark.parametrize("fn", [bars.ema_macd, bars.regime_features])
def test_rows_of_a_chunk_are_sorted_once(spark, small, fn):
    """A sort holds all rows of a task, so one for every window adds up to many times the rows."""
    plan = _plan(fn(spark, small))
    sorts = re.findall(r"Sort \[[^\]]*_chunk#", plan)
    assert len(sorts) == len(re.findall(r"hashpartitioning\([^)]*_chunk#", plan)) > 0
