"""Bring price tables with each vendor's own column names into the bars layout.

Many small tables are handled in one pass: a delivered row is (table, symbol,
cells), where cells maps the vendor's column names to values as text, as a CSV
or JSON reader gives them.  `as_cells` brings a table with real columns into
that form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidemark.functions.columns import no_nan, norm_symbol

#: Names, in any case, under which vendors deliver each column; the first one present counts.
COLUMN_NAMES = {
    "ts": ["date", "datetime", "timestamp"],
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close", "adj close"],
    "volume": ["volume"],
}


def as_cells(table: DataFrame, name: Column, symbol: Column, columns: list[tuple[Column, Column]]) -> DataFrame:
    """Rows (table, symbol, cells) of a table whose columns are given as (name, value); times carry their UTC offset."""
    types = table.select(*[c.alias(str(i)) for i, (_, c) in enumerate(columns)]).schema
    text = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if isinstance(f.dataType, TimestampType) else c.cast("string")
            for (_, c), f in zip(columns, types)]
    return table.select(name.alias("table"), symbol.alias("symbol"),
                        F.map_from_arrays(F.array(*[n for n, _ in columns]), F.array(*text)).alias("cells"))


def _columns(rows: DataFrame) -> DataFrame:
    """Add ``found`` (for each bars column its place among the cells, from 0) and ``missing``."""
    def first(names: list[str]) -> Column:
        places = [F.nullif(F.array_position("names", n), F.lit(0)) for name in names
                  for n in (F.lit(name), F.concat(F.lit(f"{name}_"), F.lower("symbol")))]
        return F.coalesce(*[F.least(*both) for both in zip(places[::2], places[1::2])]) - 1

    names = F.transform(F.map_keys("cells"), lambda k: F.lower(F.trim(k)))
    # As rows of their own, names and places are worked out once, however often they are used.
    rows = rows.withColumn("symbol", norm_symbol("symbol")).select("*", F.explode(F.array(names)).alias("names"))
    rows = rows.select("*", F.explode(F.array(F.struct(*[first(n).cast("int").alias(c) for c, n in COLUMN_NAMES.items()]))).alias("found"))
    return rows.withColumn("missing", F.array_compact(F.array(
        *[F.when(F.col(f"found.{c}").isNull(), F.lit(c)) for c in COLUMN_NAMES])))


def normalize_bars(rows: DataFrame) -> DataFrame:
    """Bars (symbol, ts, open, high, low, close, volume) of every table that has all of these columns.

    Names match in any case and without a ``_SYMBOL`` suffix; an adjusted
    close serves only a table without a close.  Every row is kept, repeats
    included; NaN becomes null, and other columns are dropped.
    """
    rows = _columns(rows).filter(F.size("missing") == 0)
    value = {c: F.get(F.map_values("cells"), F.col(f"found.{c}")) for c in COLUMN_NAMES}
    return rows.select(
        "symbol", value["ts"].cast("timestamp").alias("ts"),
        *[no_nan(value[c].cast("double")).alias(c) for c in ("open", "high", "low", "close")],
        value["volume"].cast("long").alias("volume"))


def refused_tables(rows: DataFrame) -> DataFrame:
    """The tables that `normalize_bars` leaves out, with the columns they lack and their number of rows."""
    return _columns(rows).filter(F.size("missing") > 0).groupBy("table", "symbol", "missing").agg(
        F.count("*").alias("n_rows"))
