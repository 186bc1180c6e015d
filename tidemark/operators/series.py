"""Ordered-series machinery that stays parallel when one series is huge.

A window partitioned only by series key sends a whole series to one task.
Daily series are bounded by the calendar (about 6,300 rows in 25 years), but
an intraday series grows without bound and may hold a large share of all
rows.  The helpers here therefore split every series into pieces of bounded
size and stitch the pieces together exactly:

* ``time_bucket`` cuts a series into time ranges holding at most
  ``chunk_rows`` bars (bucket length = bar length x ``chunk_rows``).
* ``forward_fill`` is a two-level prefix scan: last non-null value per
  bucket, carried across buckets on the small bucket table, then filled
  inside each bucket.
* ``number_rows`` gives each row its position in the series from per-bucket
  counts (a small table) plus a row number inside the bucket.
* ``with_halo`` cuts numbered rows into chunks of ``chunk_rows`` and copies
  the last ``back`` rows of each chunk into the next one (and the first
  ``fwd`` rows into the previous one).  Any window that looks at most
  ``back`` rows behind and ``fwd`` rows ahead is then exact when computed
  per chunk; the copies are dropped afterwards.
* ``running_max`` is the same prefix scan for running maxima.

All work is done by Spark aggregates, joins and windows; the only tables
partitioned by series alone are the per-bucket summaries, which hold one
row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_seconds, freq_seconds

DEFAULT_CHUNK_ROWS = 200_000
BUCKET = "_bucket"
ROW_NO = "row_no"
CHUNK = "_chunk"
OWN = "_own"
BLOCK = "_block"
#: Rows per block; the rows of a chunk are ordered by block and row, so windows over blocks need no sort of their own.
BLOCK_ROWS = 1024

_UNB = Window.unboundedPreceding


def time_bucket(ts: str | Column = "ts", freq: str | Column | None = "freq",
                chunk_rows: int = DEFAULT_CHUNK_ROWS,
                bar_seconds: int = 86400) -> Column:
    """Bucket number of a bar: whole multiples of ``chunk_rows`` bar lengths since 1970.

    With at most one bar per series and bar length, a bucket holds at most
    ``chunk_rows`` rows of a series.  ``freq`` names the column holding the
    bar length; without it every bar counts ``bar_seconds``.
    """
    length = freq_seconds(freq) if freq is not None else F.lit(bar_seconds)
    return F.floor(epoch_seconds(ts) / (length * F.lit(chunk_rows))).cast("long")


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                 bucket: str = BUCKET) -> DataFrame:
    """Replace nulls in ``cols`` by the latest earlier non-null value of the series.

    ``df`` must carry the ``bucket`` column; order values must be unique
    within a series.  Leading nulls stay null.
    """
    keys = list(keys)
    summary = df.groupBy(*keys, bucket).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    )
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNB, -1)
    carry = summary.select(
        *keys, bucket, *[F.last(c, True).over(before).alias(f"_carry_{c}") for c in cols]
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(_UNB, 0)
    joined = df.join(carry, [*keys, bucket], "left")
    filled = {c: F.coalesce(F.last(c, True).over(inside), F.col(f"_carry_{c}")) for c in cols}
    return joined.withColumns(filled).drop(*[f"_carry_{c}" for c in cols])


def number_rows(df: DataFrame, keys: Sequence[str], order: str,
                bucket: str = BUCKET, name: str = ROW_NO) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its series, in ``order``."""
    keys = list(keys)
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNB, -1)
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, bucket).orderBy(order)
    return (
        df.join(offsets, [*keys, bucket], "inner")
        .withColumn(name, (F.col("_off") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_off")
    )


def with_halo(df: DataFrame, back: int, fwd: int = 0,
              chunk_rows: int = DEFAULT_CHUNK_ROWS, row_no: str = ROW_NO) -> DataFrame:
    """Cut numbered rows into chunks and add halo copies of neighbouring rows.

    Adds ``_chunk``, ``_block`` and ``_own``; halo copies have ``_own`` false.  Compute
    windows over ``chunk_window(keys)`` and keep ``_own`` rows.
    """
    if back > chunk_rows or fwd > chunk_rows:
        raise ValueError("halo wider than a chunk")
    pos = F.col(row_no) % F.lit(chunk_rows)
    chunk = F.floor(F.col(row_no) / F.lit(chunk_rows)).cast("long")
    copies = [F.struct(chunk.alias("c"), F.lit(True).alias("o"))]
    if back > 0:
        copies.append(F.when(pos >= F.lit(chunk_rows - back),
                             F.struct((chunk + 1).alias("c"), F.lit(False).alias("o"))))
    if fwd > 0:
        copies.append(F.when((pos < F.lit(fwd)) & (chunk > 0),
                             F.struct((chunk - 1).alias("c"), F.lit(False).alias("o"))))
    exploded = df.withColumn("_copy", F.explode(F.filter(F.array(*copies), lambda x: x.isNotNull())))
    block = F.floor(F.col(row_no) / F.lit(BLOCK_ROWS))
    return exploded.withColumns({CHUNK: F.col("_copy.c"), OWN: F.col("_copy.o"), BLOCK: block}).drop("_copy")


def chunk_window(keys: Sequence[str], row_no: str = ROW_NO):
    """Window over one chunk of a series (with its halo), in row order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(BLOCK, row_no)


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(OWN)).drop(OWN, CHUNK, BLOCK)


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                bucket: str = BUCKET) -> DataFrame:
    """``out`` = maximum of ``value`` over this and all earlier rows of the series."""
    keys = list(keys)
    summary = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNB, -1)
    carry = summary.select(*keys, bucket, F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(_UNB, 0)
    return (
        df.join(carry, [*keys, bucket], "left")
        .withColumn(out, F.greatest(F.max(value).over(inside), F.col("_carry")))
        .drop("_carry")
    )
