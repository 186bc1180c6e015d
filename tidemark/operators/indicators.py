"""Technical indicators over ordered series, as Spark window expressions.

Each builder returns a Column over a window spec ``w`` (ordered by row
number).  ``over_series`` runs builders on series numbered by
``clean_series``: rows are cut into chunks with a halo of neighbouring rows,
so a hot series is spread over many tasks and every frame is still exact.
A ``W[n]`` value is null unless the frame holds ``n`` non-null inputs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.columns import PERIODS_PER_YEAR, safe_div
from tidemark.operators.series import (
    BLOCK, BLOCK_ROWS, CHUNK, DEFAULT_CHUNK_ROWS, ROW_NO, chunk_window, own_rows, with_halo,
)


def over_series(rows: DataFrame, keys: Sequence[str], back: int, fwd: int,
                build: Callable[[DataFrame, WindowSpec], DataFrame],
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Apply ``build(df, w)`` per chunk of each numbered series and keep the chunk's own rows.

    ``back``/``fwd`` bound how many rows any window in ``build`` looks behind
    or ahead of the current row.
    """
    halo = with_halo(rows, back, fwd, chunk_rows)
    return own_rows(build(halo, chunk_window(keys)))


def frame(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def rolling(agg: Callable[[Column], Column], c: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg(c)`` over the last ``n`` rows, null unless all ``n`` values are present."""
    c = F.col(c) if isinstance(c, str) else c
    f = frame(w, n)
    return F.when(F.count(c).over(f) == F.lit(n), agg(c).over(f))


def simple_return(c: str | Column, w: WindowSpec) -> Column:
    """x / previous x - 1; null on the first row or when the previous value is 0."""
    c = F.col(c) if isinstance(c, str) else c
    return safe_div(c, F.lag(c, 1).over(w)) - F.lit(1.0)


def sma(c: str, w: WindowSpec, n: int) -> Column:
    return rolling(F.avg, c, w, n)


def _ema_blocks(span: int) -> tuple[float, int, int]:
    """Decay per row, rows per block, and the number of blocks after which a weight is 0 as a double."""
    decay = 1.0 - 2.0 / (span + 1.0)
    rate = -math.log(decay)
    size = int(min(BLOCK_ROWS, 600.0 / rate))  # keeps the inverse weights of a block finite
    return decay, size, math.ceil(745.2 / (rate * size))


def ema_depth(span: int) -> int:
    """Rows that an EMA of ``span`` looks back; the weight of any older row is 0 in double precision."""
    _, size, blocks = _ema_blocks(span)
    return (blocks + 1) * size


def with_ema(df: DataFrame, keys: Sequence[str], c: str, spans: dict[str, int], w: WindowSpec) -> DataFrame:
    """Add EMAs of ``c``: e0 = x0; e = e + a (x - e), a = 2/(span + 1), span > 1; no warm-up nulls.

    Rows are cut into blocks.  Inside a block the recursion is a running sum
    of values over their decay, whose terms all have the sign of ``c``; the
    end value of each block then carries over to the next.  The work per row
    doesn't depend on the span.
    """
    for name, span in spans.items():
        decay, size, blocks = _ema_blocks(span)
        at = F.col(ROW_NO) % F.lit(size)
        block = BLOCK if size == BLOCK_ROWS else "_short_block"
        inside = Window.partitionBy(*keys, CHUNK, block).orderBy(ROW_NO).rowsBetween(Window.unboundedPreceding, 0)
        weight = F.when(F.col(ROW_NO) == 0, F.lit(1.0)).otherwise(F.lit(1.0 - decay))
        if block != BLOCK:
            df = df.withColumn(block, F.floor(F.col(ROW_NO) / F.lit(size)))
        df = df.withColumn("_part", F.pow(F.lit(decay), at) * F.sum(
            weight * F.col(c) * F.pow(F.lit(decay), -at)).over(inside))
        end = F.col("_part")
        for k in range(1, blocks + 1):
            end = end + F.lit(decay ** (size * k)) * F.coalesce(F.lag("_part", size * k).over(w), F.lit(0.0))
        df = df.withColumn("_end", F.when(at == size - 1, end))
        carried = F.last("_end", True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        df = df.withColumn(name, F.col("_part") + F.pow(F.lit(decay), at + 1) * F.coalesce(carried, F.lit(0.0)))
    return df.drop("_short_block", "_part", "_end")


def rsi(c: str, w: WindowSpec, n: int, first_diff_zero: bool = True) -> Column:
    """100 * gain / (gain + loss) with simple n-row means; 100 without losses, null when flat."""
    prev = F.lag(F.col(c), 1).over(w)
    d = F.col(c) - prev
    if first_diff_zero:
        d = F.when(prev.isNull(), F.lit(0.0)).otherwise(d)
    gain = rolling(F.avg, F.when(d.isNotNull(), F.greatest(d, F.lit(0.0))), w, n)
    loss = rolling(F.avg, F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0))), w, n)
    return F.lit(100.0) * safe_div(gain, gain + loss)


def momentum(c: str, w: WindowSpec, n: int) -> Column:
    return F.col(c) - F.lag(F.col(c), n).over(w)


def nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def rolling_volatility(r: str, w: WindowSpec, n: int) -> Column:
    return rolling(F.stddev_samp, r, w, n)


def rolling_sharpe_ratio(r: str, w: WindowSpec, n: int) -> Column:
    """mean / sample std over n rows, unannualized."""
    return safe_div(rolling(F.avg, r, w, n), nonzero(rolling(F.stddev_samp, r, w, n)))


def rolling_zscore(r: str, w: WindowSpec, n: int) -> Column:
    """(r - mean) / sample std over the n rows ending here (current row included)."""
    return safe_div(F.col(r) - rolling(F.avg, r, w, n), nonzero(rolling(F.stddev_samp, r, w, n)))


def _then(a: Column, b: Column) -> Column:
    """Summary of rows after those of another summary; null if either is.

    A summary has the growth over its rows, the highest and lowest wealth on
    the way and the worst drawdown, wealth being 1 before the first row.
    """
    growth = a["growth"]
    return F.when(a.isNotNull() & b.isNotNull(), F.struct(
        (growth * b["growth"]).alias("growth"), F.greatest(a["high"], growth * b["high"]).alias("high"),
        F.least(a["low"], growth * b["low"]).alias("low"),
        F.least(a["worst"], b["worst"], growth * b["low"] / a["high"] - F.lit(1.0)).alias("worst")))


def with_wealth_drawdown(df: DataFrame, r: str, w: WindowSpec, n: int, out: str) -> DataFrame:
    """Add the worst drawdown of the running product of (1 + r) restarted in each n-row frame.

    The first peak is 1 + the frame's first return.  Null unless all n
    returns are there.  Summaries of 1, 2, 4, ... rows are joined, so the work
    per row grows with the logarithm of n.
    """
    step = F.lit(1.0) + F.col(r)
    one = F.when(F.col(r).isNotNull(), F.struct(step.alias("growth"), step.alias("high"), step.alias("low"), F.lit(0.0).alias("worst")))
    df, size, covered = df.withColumn("_rows", one), 1, 0
    while size <= n:
        joined = {}
        if n & size:  # the rows before those covered so far
            joined["_frame"] = _then(F.lag("_rows", covered).over(w), F.col("_frame")) if covered else F.col("_rows")
            covered += size
        if 2 * size <= n:
            joined["_rows"] = _then(F.lag("_rows", size).over(w), F.col("_rows"))
        df, size = df.withColumns(joined), 2 * size
    return df.withColumn(out, F.col("_frame.worst")).drop("_rows", "_frame")


def with_rolling_risk(df: DataFrame, r: str, w: WindowSpec, n: int, rf: float, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Add annualized volatility, Sharpe, Sortino and max drawdown over n-row frames."""
    f = frame(w, n)
    full = F.count(F.col(r)).over(f) == F.lit(n)
    mean = F.avg(r).over(f)
    sd = nonzero(F.stddev_samp(r).over(f))
    neg = F.when(F.col(r) < 0, F.col(r))
    neg_n = F.count(neg).over(f)
    neg_sd = nonzero(F.stddev_samp(neg).over(f))
    root = F.lit(math.sqrt(periods))
    excess = mean - F.lit(rf / periods)
    return with_wealth_drawdown(df, r, w, n, "max_dd").withColumns({
        "vol": F.when(full, sd * root),
        "sharpe": F.when(full, safe_div(excess, sd) * root),
        "sortino": F.when(full & (neg_n >= 2), safe_div(excess, neg_sd * root)),
    })


def forward_return(c: str, w: WindowSpec, h: int) -> Column:
    return safe_div(F.lead(F.col(c), h).over(w), F.col(c)) - F.lit(1.0)


def up_class(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c > 0, F.lit(1)).otherwise(F.lit(0))


def trend_channel_cols(price: str, w: WindowSpec, lookback: int,
                       k1: float = 1.0, k2: float = 2.0) -> dict[str, Column]:
    """Least-squares line of log price on position over the ``lookback`` rows before each row.

    ``mid`` is the fit at the last window point and ``sigma`` the population
    std of the residuals.  Bands are null when sigma is 0; everything is
    null until ``lookback`` earlier rows exist.

    A sliding frame of ``lookback`` rows would re-aggregate the whole frame
    for every row.  Instead the window moments come from running sums in one
    pass: with x = 0..L-1 over consecutive rows, Sxx and the mean of x are
    constants, and Sy, Syy and Sum(j*y) are differences of prefix sums
    taken ``1`` and ``L + 1`` rows back.  Log prices are centred on the
    first value of the partition and positions count from its first row,
    which keeps the sums small and exact to double precision.
    """
    L = int(lookback)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    y0 = F.first(F.ln(F.col(price))).over(whole)
    y = F.ln(F.col(price)) - y0
    pos = F.row_number().over(w) - F.lit(1)

    def window_sum(prefix: Column) -> Column:
        return F.lag(prefix, 1).over(w) - F.coalesce(F.lag(prefix, L + 1).over(w), F.lit(0.0))

    sy = window_sum(F.sum(y).over(upto))
    syy = window_sum(F.sum(y * y).over(upto))
    start = (pos - F.lit(L)).cast("double")
    sjy = window_sum(F.sum(pos.cast("double") * y).over(upto)) - start * sy
    sxx = L * (L * L - 1) / 12.0
    xbar = (L - 1) / 2.0
    sxy = sjy - F.lit(xbar) * sy
    cyy = syy - sy * sy / F.lit(float(L))
    full = pos >= F.lit(L)
    mid = F.when(full, y0 + sy / F.lit(float(L)) + (sxy / F.lit(sxx)) * F.lit(xbar))
    sigma = F.when(full, F.sqrt(F.greatest((cyy - sxy * sxy / F.lit(sxx)) / F.lit(float(L)), F.lit(0.0))))
    # Running sums leave a trace of rounding in a window without price changes, so those are counted apart.
    changed = F.max(F.when(y != F.lag(y, 1).over(w), pos)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    sigma = F.when(full, F.when(changed > pos - F.lit(L), sigma).otherwise(F.lit(0.0)))
    good = sigma > F.lit(1e-12)
    return {
        "mid": mid,
        "sigma": sigma,
        "l1": F.when(good, mid - F.lit(k1) * sigma),
        "l2": F.when(good, mid - F.lit(k2) * sigma),
        "u1": F.when(good, mid + F.lit(k1) * sigma),
        "u2": F.when(good, mid + F.lit(k2) * sigma),
    }


def channel_region(p: Column, mid: Column, l1: Column, l2: Column, u1: Column, u2: Column) -> tuple[Column, Column]:
    """Region of log price ``p`` in its channel (closed below) and the relative distance."""
    def rel(a: Column, b: Column) -> Column:
        return safe_div(a, F.abs(b))

    valid = mid.isNotNull() & l1.isNotNull() & l2.isNotNull() & u1.isNotNull() & u2.isNotNull()
    region = (
        F.when(~valid, F.lit(None).cast("string"))
        .when(p < l2, "beyond_l2")
        .when(p < l1, "l1_l2")
        .when(p < mid, "mean_l1")
        .when(p < u1, "mean_u1")
        .when(p < u2, "u1_u2")
        .otherwise("beyond_u2")
    )
    dist = (
        F.when(~valid, F.lit(None).cast("double"))
        .when(p < l2, rel(l2 - p, l2))
        .when(p < l1, rel(l1 - p, l1))
        .when(p < mid, rel(mid - p, mid))
        .when(p < u1, rel(p - mid, mid))
        .when(p < u2, rel(p - u1, u1))
        .otherwise(rel(p - u2, u2))
    )
    return region, dist
