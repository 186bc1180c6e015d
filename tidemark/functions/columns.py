"""Column helpers: symbol normalisation, safe arithmetic, bar frequencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS_PER_YEAR = 252
CASH = "CASH"
PRICE_COLS = ["open", "high", "low", "close", "volume"]
SERIES_KEYS = ["symbol", "freq"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_symbol(c: str | Column) -> Column:
    """Tickers compare without case and surrounding spaces."""
    return F.upper(F.trim(col(c)))


def no_nan(c: str | Column) -> Column:
    """NaN becomes null: vendors write NaN for a missing value."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or null (ANSI division would raise)."""
    return F.try_divide(col(a), col(b))


def full_window(count_col: Column, n: int, value: Column) -> Column:
    """``value`` only where the frame held ``n`` non-null inputs, as pandas ``rolling(n)``."""
    return F.when(count_col == F.lit(n), value)


def freq_seconds(freq: str | Column) -> Column:
    """Length of a bar frequency such as ``15s``, ``5m``, ``1h``, ``1d`` or ``1w`` in seconds.

    Unknown strings count as one second, the finest grain, which keeps time
    buckets small and therefore safe.
    """
    f = F.lower(F.trim(col(freq)))
    num = F.regexp_extract(f, r"^(\d+)", 1).try_cast("long")
    unit = F.regexp_extract(f, r"^\d+\s*([a-z]+)$", 1)
    mult = (
        F.when(unit.isin("s", "sec"), 1)
        .when(unit.isin("m", "min"), 60)
        .when(unit == "h", 3600)
        .when(unit == "d", 86400)
        .when(unit.isin("w", "wk"), 7 * 86400)
        .when(unit.isin("mo", "mth"), 28 * 86400)
        .otherwise(1)
    )
    return F.greatest(F.coalesce(num, F.lit(1)) * mult, F.lit(1))


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_micros(col(ts).cast("timestamp")) / F.lit(1_000_000)


def annualized(c: Column, n: int = PERIODS_PER_YEAR) -> Column:
    return c * F.lit(float(n) ** 0.5)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone (``2020-01-01`` or ``2020-01-01 00:00:00``)."""
    from datetime import datetime, timezone

    t = datetime.fromisoformat(text)
    t = t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)
    micros = int(round(t.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
