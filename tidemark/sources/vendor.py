"""Parse raw vendor CSV files into typed daily bars.

A vendor file ``TICKER.csv`` starts with three header lines (``Price,...``,
``Ticker,...``, ``Date,,,,,``) and then holds ``date,close,high,low,open,volume``
lines.  Files arrive as a table of lines (file name, line number, text), so
many files parse in one distributed job; the ticker comes from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import no_nan, norm_symbol

# Field order of a vendor data line after the date.
VENDOR_FIELDS = ["close", "high", "low", "open", "volume"]
# First fields of the three header lines of a vendor file.
HEADER_TAGS = ["Price", "Ticker", "Date"]


def _number(c) -> F.Column:
    """A price field: empty, ``nan`` and other non-numbers become null."""
    return no_nan(F.trim(c).try_cast("double"))


def parse_vendor_lines(lines: DataFrame) -> DataFrame:
    """One row per line with the parsed fields and a status.

    ``status`` is ``ok`` for a data line, ``header`` for the three header
    lines, ``blank`` for empty lines and ``rejected`` for anything else
    (wrong field count, unreadable date).
    """
    text = F.regexp_replace(F.col("line"), r"[\r ]+$", "")
    fields = F.split(text, ",", -1)
    first = F.trim(F.element_at(fields, 1))
    day = F.try_to_timestamp(F.concat(first, F.lit("+00:00")), F.lit("yyyy-MM-ddXXX"))
    status = (
        F.when(text == "", "blank")
        .when((F.size(fields) == 6) & day.isNotNull(), "ok")
        .when(first.isin(*HEADER_TAGS), "header")
        .otherwise("rejected")
    )
    vol = _number(F.element_at(fields, 6))
    return lines.select(
        "file_name",
        "line_no",
        norm_symbol(F.regexp_replace(F.col("file_name"), r"(?i)\.csv$", "")).alias("symbol"),
        day.alias("ts"),
        *[_number(F.element_at(fields, i + 2)).alias(c) for i, c in enumerate(VENDOR_FIELDS[:4])],
        F.when(vol == F.floor(vol), vol.cast("long")).alias("volume"),
        text.alias("text"),
        status.alias("status"),
    )


def latest_line_per_day(parsed: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the data line with the highest line number wins.

    Verbatim repeats carry the same values, so they collapse to one row
    whichever copy wins.  A hash aggregate on (symbol, day) keys.
    """
    ok = parsed.filter(F.col("status") == "ok")
    cols = ["open", "high", "low", "close", "volume"]
    winner = F.max_by(F.struct(*cols), F.struct("line_no", "text", "file_name"))
    return ok.groupBy("symbol", "ts").agg(winner.alias("_r")).select(
        "symbol", "ts", *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def line_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines read, header and blank lines, parsed and rejected data lines."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "header").alias("n_header"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "ok").alias("n_parsed"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
    )
