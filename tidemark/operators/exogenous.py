"""Macro releases and search-interest series: resolve, align, fill and attach to bars.

Exogenous series are few (tens of codes) and calendar-bounded, while bars
grow with the number of symbols.  The plans here therefore do their per
series work on the small side (one window partition per series) and only
then meet the bars through an equi-join on the date, which Spark may
broadcast when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def series_names(df: DataFrame, col: str = "series_id") -> list[str]:
    """Sorted distinct series codes, for tables that give each series a column of its own."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def all_series(releases: DataFrame) -> Column:
    """Every distinct series code of the releases as one array value, found while the query runs."""
    return releases.agg(F.array_sort(F.collect_set("series_id"))).scalar()


def resolve_vintages(releases: DataFrame) -> DataFrame:
    """One value per (series_id, ts): the release with the latest vintage, even a null one."""
    return releases.groupBy("series_id", "ts").agg(F.max_by("value", "vintage").alias("value"))


def macro_panel(releases: DataFrame) -> DataFrame:
    """Every series on every date that any series has (a full outer join in long form).

    Resolved releases are grouped by date into one map of the values
    present; exploding the known series codes then yields one row per
    (date, series) without forming a product of separate tables.
    """
    resolved = resolve_vintages(releases)
    by_date = resolved.groupBy("ts").agg(
        F.map_from_entries(F.collect_list(F.struct("series_id", "value"))).alias("_vals"))
    exploded = by_date.select("ts", "_vals", F.explode(all_series(releases)).alias("series_id"))
    return exploded.select("ts", "series_id", F.try_element_at("_vals", F.col("series_id")).alias("value"))


def fill_gaps(panel: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
              backfill: bool = False) -> DataFrame:
    """Forward-fill nulls per series in time order; with ``backfill`` also fill leading nulls backward."""
    w = Window.partitionBy(*keys).orderBy(order)
    fwd = {c: F.last(c, True).over(w.rowsBetween(_UNB, 0)) for c in cols}
    out = panel.withColumns(fwd)
    if backfill:
        out = out.withColumns({c: F.coalesce(F.col(c), F.first(c, True).over(w.rowsBetween(0, _UNF)))
                               for c in cols})
    return out


def asof_values(dates: DataFrame, releases: DataFrame) -> DataFrame:
    """Per date and series, the latest observation on or before the date published by then.

    A release of observation time ``ts`` and vintage ``v`` becomes usable at
    ``max(ts, v)``.  The usable set only grows, so the answer at any time is
    the running maximum of (ts, vintage) over releases ordered by that
    time.  Dates and releases are interleaved per series (releases first on
    equal times) and the running maximum is read off at each date.
    Returns (ts, series_id, value, value_ts).
    """
    ev = releases.select(
        "series_id",
        F.greatest("ts", "vintage").alias("_t"),
        F.lit(0).alias("_tag"),
        F.struct(F.col("ts").alias("obs"), F.col("vintage").alias("vin"), F.col("value").alias("val")).alias("_rel"),
    )
    dd = dates.select(
        F.explode(all_series(releases)).alias("series_id"),
        F.col("ts").alias("_t"),
        F.lit(1).alias("_tag"),
        F.lit(None).cast("struct<obs:timestamp,vin:timestamp,val:double>").alias("_rel"),
    )
    w = Window.partitionBy("series_id").orderBy("_t", "_tag").rowsBetween(_UNB, 0)
    seen = ev.unionByName(dd).withColumn("_best", F.max("_rel").over(w))
    return seen.filter(F.col("_tag") == 1).select(
        F.col("_t").alias("ts"), "series_id",
        F.col("_best.val").alias("value"), F.col("_best.obs").alias("value_ts"))


def normalize_keyword(c) -> F.Column:
    """Trim, collapse inner white space to one space, lower-case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def trends_weekly(trends: DataFrame) -> DataFrame:
    """One interest value per normalized keyword and week, nulls forward-filled."""
    pts = trends.groupBy(normalize_keyword("keyword").alias("keyword"), "ts").agg(
        F.max("interest").alias("interest"))
    return fill_gaps(pts, ["keyword"], "ts", ["interest"])
