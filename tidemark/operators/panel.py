"""Portfolio panels: members on a shared calendar, complete returns, covariance matrices.

A panel has one value per (portfolio, date, member), which is far more than
there are bars, as a symbol is in many portfolios.  So it is moved and stored
in blocks: one row holds a matrix of all members of a portfolio on its dates
within ``BLOCK_DAYS`` days.  ``panel_rows`` lists a block's values as rows.
Returns on complete dates and sums for covariances need one block at a time,
because each block also has the members' last prices before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import CASH, PERIODS_PER_YEAR, norm_symbol
from tidemark.session import materialize

_UNB = Window.unboundedPreceding
# Days per block of a panel.
BLOCK_DAYS = 1024
_BLOCK_MICROS = BLOCK_DAYS * 86_400_000_000
# x holds one list of values per member, in the order of `symbols`; `at` are the dates in microseconds since 1970.
BLOCKS = "portfolio_id string, block long, symbols array<string>, at array<long>, x array<array<double>>"
PRICE_BLOCKS = BLOCKS + ", before array<double>"


def members(universe: DataFrame, keep_cash: bool = False) -> DataFrame:
    """Distinct (portfolio_id, symbol) with symbols trimmed and upper-cased."""
    m = universe.select("portfolio_id", norm_symbol("symbol").alias("symbol")).filter(
        F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    if not keep_cash:
        m = m.filter(F.col("symbol") != F.lit(CASH))
    return m.distinct()


def _block(ts: str) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(_BLOCK_MICROS)).cast("long")


def _price_pieces(daily: DataFrame) -> DataFrame:
    """Closes of each symbol per block: lists of prices and of the time steps between them, and the last two bars."""
    bars = daily.groupBy("symbol", _block("ts").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(F.unix_micros("ts").alias("t"), "close"))).alias("_b"))
    earlier = lambda i: F.when(i > 0, F.get("_b", i - 1)["t"]).otherwise(F.col("block") * F.lit(_BLOCK_MICROS))
    return bars.select(
        "symbol", "block", F.transform("_b", lambda b, i: b["t"] - earlier(i)).alias("steps"),
        F.transform("_b", lambda b: b["close"]).alias("closes"),
        F.element_at("_b", -1).alias("last"), F.try_element_at("_b", F.lit(-2))["t"].alias("second_last"))


def _roster(pieces: DataFrame, universe: DataFrame, portfolios: DataFrame) -> DataFrame:
    """(portfolio_id, symbol, start): members with bars from the start date, of portfolios with two dates or more."""
    start = portfolios.select("portfolio_id", F.unix_micros("start_date").alias("start"))
    bars = pieces.select("symbol", F.explode(F.array(F.col("last")["t"], F.col("second_last"))).alias("t"))
    held = members(universe).join(start, "portfolio_id").join(bars, "symbol").filter(F.col("t") >= F.col("start"))
    held = held.groupBy("portfolio_id", "symbol", "start").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    several = held.groupBy("portfolio_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).filter("lo < hi")
    return held.select("portfolio_id", "symbol", "start").join(several.select("portfolio_id"), "portfolio_id")


def _lists(values: np.ndarray, there: np.ndarray) -> pa.Array:
    """One row that holds a matrix as a list of lists; values that are not there are null."""
    n, width = values.shape
    inner = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(values.ravel(), mask=~there.ravel()))
    return pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), inner)


def _align_block(rows: pa.Table) -> pa.Table:
    """Matrix of the prices of all members on the union of their dates."""
    rows = rows.sort_by("symbol").combine_chunks()
    block, n = rows["block"][0].as_py(), rows.num_rows
    steps, start = rows["steps"].combine_chunks(), rows["start"].to_numpy()
    sizes = steps.value_lengths().fill_null(0).to_numpy()
    member = np.repeat(np.arange(n), sizes)
    times = np.append(0, np.cumsum(steps.flatten().to_numpy()))
    times = times[1:] - times[np.cumsum(sizes) - sizes][member] + block * _BLOCK_MICROS
    held = times >= start[member]
    at = np.unique(times[held])
    prices, there = np.zeros((n, len(at))), np.zeros((n, len(at)), bool)
    place = member[held], np.searchsorted(at, times[held])
    prices[place], there[place] = rows["closes"].combine_chunks().flatten().to_numpy()[held], True
    earlier = rows["before_t"].fill_null(np.iinfo(np.int64).min).to_numpy() >= start
    before = rows["before_close"].fill_null(0).to_numpy()
    return pa.table({
        "portfolio_id": rows["portfolio_id"][:1], "block": [block],
        "symbols": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows["symbol"].combine_chunks()),
        "at": pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), pa.array(at)),
        "x": _lists(prices, there), "before": _lists(before[None], earlier[None]).flatten(),
    }).slice(0, int(len(at) > 0))


def align_blocks(daily: DataFrame, universe: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Members of each portfolio on the union of their bar dates from the start date, in blocks.

    ``daily`` holds clean daily bars (symbol, ts, close).  Members without
    bars from the start date drop out; portfolios with fewer than two dates
    give no rows.  ``before`` has each member's last price before the block.
    """
    pieces = materialize(_price_pieces(daily), "prices")
    every = pieces.select("symbol").distinct().crossJoin(F.broadcast(pieces.select("block").distinct()))
    before = F.last("last", True).over(Window.partitionBy("symbol").orderBy("block").rowsBetween(_UNB, -1))
    series = every.join(pieces, ["symbol", "block"], "left").withColumn("_before", before)
    held = series.join(_roster(pieces, universe, portfolios), "symbol").filter(
        F.col("block") >= F.floor(F.col("start") / F.lit(_BLOCK_MICROS)))
    return held.select("portfolio_id", "block", "symbol", "start", "steps", "closes", F.col("_before.t").alias("before_t"),
                       F.col("_before.close").alias("before_close")).groupBy("portfolio_id", "block").applyInArrow(
        _align_block, PRICE_BLOCKS)


def panel_rows(blocks: DataFrame, name: str) -> DataFrame:
    """The values of blocks as rows (portfolio_id, ts, symbol, ``name``)."""
    lists = blocks.select("portfolio_id", "at", F.explode(F.arrays_zip("symbols", "x")).alias("_m"))
    cells = lists.select("portfolio_id", F.col("_m.symbols").alias("symbol"),
                         F.explode(F.arrays_zip("at", F.col("_m.x").alias("x"))).alias("_c"))
    return cells.select("portfolio_id", F.timestamp_micros("_c.at").alias("ts"), "symbol", F.col("_c.x").alias(name))


def panel_dates(blocks: DataFrame) -> DataFrame:
    """(portfolio_id, ts): every portfolio's dates."""
    return blocks.select("portfolio_id", F.explode("at").alias("_t")).select(
        "portfolio_id", F.timestamp_micros("_t").alias("ts"))


def align_panel(daily: DataFrame, universe: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Rows (portfolio_id, ts, symbol, close) of ``align_blocks``; a member has a null where it has no bar."""
    return panel_rows(align_blocks(daily, universe, portfolios), "close")


def matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The matrix of each row, NaN where a value is null."""
    for row in batch.column("x"):
        lists = row.values
        yield lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, prices in enumerate(matrices(batch)):
            before = batch["before"][i].values.to_numpy(zero_copy_only=False)
            prices = np.column_stack([before, prices])
            latest = np.maximum.accumulate(np.where(np.isnan(prices), 0, np.arange(prices.shape[1])), axis=1)
            prices = np.take_along_axis(prices, latest, axis=1)
            base = np.where(prices[:, :-1] == 0, np.nan, prices[:, :-1])
            full = ~np.isnan(base).any(axis=0)
            if full.any():
                returns = (prices[:, 1:] / base)[:, full] - 1
                at = batch["at"][i].values.to_numpy()[full]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(i, 1) for c in ("portfolio_id", "block", "symbols")),
                     pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), pa.array(at)),
                     _lists(returns, np.ones(returns.shape, bool))], ["portfolio_id", "block", "symbols", "at", "x"])


def complete_returns(blocks: DataFrame) -> DataFrame:
    """Member returns on only the dates where every member of the portfolio has one, in blocks.

    Interior price gaps are padded forward before returns are taken.
    """
    return blocks.mapInArrow(_complete_blocks, BLOCKS)


def return_blocks(rets: DataFrame) -> DataFrame:
    """Blocks of rows (portfolio_id, ts, symbol, ret) that have a return for every member on every date."""
    cells = F.array_sort(F.collect_list(F.struct(F.unix_micros("ts").alias("t"), "ret")))
    lists = rets.groupBy("portfolio_id", _block("ts").alias("block"), "symbol").agg(cells.alias("_c"))
    rows = lists.groupBy("portfolio_id", "block").agg(F.array_sort(F.collect_list(F.struct("symbol", "_c"))).alias("_m"))
    return rows.select("portfolio_id", "block", F.transform("_m", lambda m: m["symbol"]).alias("symbols"),
                       F.transform(F.get("_m", F.lit(0))["_c"], lambda c: c["t"]).alias("at"),
                       F.transform("_m", lambda m: F.transform(m["_c"], lambda c: c["ret"])).alias("x"))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for i, prices in enumerate(matrices(batch)):
            edge = np.zeros((len(prices), 1), np.int8)
            steps = np.diff(np.column_stack([edge, ~np.isnan(prices), edge]).astype(np.int8), axis=1)
            (member, first), last = np.nonzero(steps > 0), np.nonzero(steps < 0)[1] - 1
            spans.append((batch["symbols"][i].values.take(pa.array(member)), first, last))
        if spans:
            yield pa.RecordBatch.from_arrays(
                [batch["portfolio_id"], batch["block"], batch["at"], *(pa.array(c) for c in (
                    [x[0].to_pylist() for x in spans], [x[1] for x in spans], [x[2] for x in spans]))],
                ["portfolio_id", "block", "at", "symbols", "firsts", "lasts"])


def gap_free_spans(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dates of each portfolio, and the longest runs of them on which a member has a price.

    Returns (portfolio_id, dates), an array in time order, and (portfolio_id,
    symbol, first, last): places in that array, counted from 0.
    """
    parts = materialize(blocks.mapInArrow(
        _spans, "portfolio_id string, block long, at array<long>, symbols array<string>, firsts array<long>, lasts array<long>"), "spans")
    dates = parts.groupBy("portfolio_id").agg(F.array_sort(F.flatten(F.collect_list("at"))).alias("dates"))
    upto = Window.partitionBy("portfolio_id").orderBy("block").rowsBetween(_UNB, -1)
    places = parts.select("portfolio_id", "block", F.size("at").alias("n")).select(
        "portfolio_id", "block", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("place"))
    spans = parts.select("portfolio_id", "block", F.explode(F.arrays_zip("symbols", "firsts", "lasts")).alias("s")).join(
        places, ["portfolio_id", "block"]).select(
        "portfolio_id", F.col("s.symbols").alias("symbol"), (F.col("s.firsts") + F.col("place")).alias("first"),
        (F.col("s.lasts") + F.col("place")).alias("last"))
    member = Window.partitionBy("portfolio_id", "symbol").orderBy("first")
    spans = spans.withColumn("_new", (~F.col("first").eqNullSafe(F.lag("last").over(member) + 1)).cast("int"))
    spans = spans.withColumn("_span", F.sum("_new").over(member))
    return dates, spans.groupBy("portfolio_id", "symbol", "_span").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def add_cash(blocks: DataFrame, universe: DataFrame, cash: str = CASH) -> DataFrame:
    """Add a cash asset priced at 1 on every panel date of portfolios that list cash."""
    listed = universe.filter(norm_symbol("symbol") == F.lit(cash)).select(
        "portfolio_id", F.lit(True).alias("_cash")).distinct()
    b = blocks.join(listed, "portfolio_id", "left")
    ones = F.transform("at", lambda _: F.lit(1.0))
    return b.withColumns({
        "symbols": F.when(F.col("_cash"), F.concat("symbols", F.array(F.lit(cash)))).otherwise(F.col("symbols")),
        "x": F.when(F.col("_cash"), F.concat("x", F.array(ones))).otherwise(F.col("x"))}).drop("_cash", "before")


# ----------------------------------------------------------- value paths

def _wealth(returns: np.ndarray) -> np.ndarray:
    """Growth since the block's start of every member, and of their constant mix in the last row."""
    return np.cumprod(1.0 + np.vstack([returns, returns.mean(axis=0)]), axis=1)


def _block_growth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        growth = pa.array([_wealth(x)[:, -1] for x in matrices(batch)], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch["portfolio_id"], batch["block"], growth], ["portfolio_id", "block", "growth"])


def _block_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, x in enumerate(matrices(batch)):
            wealth = _wealth(x) * batch["start"][i].values.to_numpy()[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch["portfolio_id"].take(pa.array(np.full(x.shape[1], i))), batch["at"][i].values, pa.array(wealth[-1]),
                 pa.array(wealth[:-1].mean(axis=0))], ["portfolio_id", "at", "constant_mix", "buy_and_hold"])


def equal_weight_values(rets: DataFrame) -> DataFrame:
    """Value of 1 spread equally over all members: rebalanced on every date, and never.

    ``rets`` holds complete returns in blocks, which are read twice: each
    block starts from the growth over all earlier ones.
    """
    growth = rets.mapInArrow(_block_growth, "portfolio_id string, block long, growth array<double>")
    earlier = Window.partitionBy("portfolio_id").orderBy("block").rowsBetween(_UNB, -1)
    start = F.aggregate(F.collect_list("growth").over(earlier), F.transform("growth", lambda _: F.lit(1.0)),
                        lambda total, g: F.zip_with(total, g, lambda a, b: a * b))
    values = rets.join(growth.select("portfolio_id", "block", start.alias("start")), ["portfolio_id", "block"]).mapInArrow(
        _block_values, "portfolio_id string, at long, constant_mix double, buy_and_hold double")
    return values.select("portfolio_id", F.timestamp_micros("at").alias("ts"), "constant_mix", "buy_and_hold")


def mean_beside_member(rets: DataFrame, member: str) -> DataFrame:
    """Rows (portfolio_id, q, b) of complete returns in blocks: per date the members' mean return and that of one of them.

    Column ``member`` names it; b is null if the portfolio doesn't hold it.
    """
    sums = F.aggregate("x", F.transform("at", lambda _: F.lit(0.0)), lambda total, m: F.zip_with(total, m, lambda a, b: a + b))
    own = F.get("x", F.array_position("symbols", F.col(member)).cast("int") - 1)
    lists = rets.select("portfolio_id", F.transform(sums, lambda s: s / F.size("symbols")).alias("q"),
                        F.coalesce(own, F.array().cast("array<double>")).alias("b"))
    return lists.select("portfolio_id", F.inline(F.arrays_zip("q", "b")))


def with_benchmark(rets: DataFrame, chosen: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows (``chosen`` columns, symbol, ret, b) of complete returns in blocks beside the benchmark's return b on that date.

    ``chosen`` has portfolio_id and benchmark; ``daily`` has symbol, ts and ret.
    """
    series = daily.groupBy(F.col("symbol").alias("benchmark"), _block("ts").alias("block")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.unix_micros("ts"), "ret"))).alias("_known"))
    blocks = rets.join(chosen, "portfolio_id").join(series, ["benchmark", "block"], "left")
    blocks = blocks.withColumn("b", F.transform("at", lambda t: F.try_element_at("_known", t)))
    lists = blocks.select(*chosen.columns, "b", F.explode(F.arrays_zip("symbols", "x")).alias("_m"))
    return lists.select(*chosen.columns, F.col("_m.symbols").alias("symbol"),
                        F.inline(F.arrays_zip(F.col("_m.x").alias("ret"), "b")))


# ---------------------------------------------------------- trend channels

_CHANNELS = "run_id string, at long, symbol string, p double, mid double, sigma double"


def _channel_rows(blocks: pa.Table, rows: pa.Table) -> pa.Table:
    """Channels of one portfolio's members at the given rows, from running sums over each member's prices."""
    found = [pa.schema([("run_id", pa.string()), ("at", pa.int64()), ("symbol", pa.string()),
                        *((c, pa.float64()) for c in ("p", "mid", "sigma"))]).empty_table()]
    if not blocks.num_rows or not rows.num_rows:
        return found[0]
    parts = [x for batch in blocks.sort_by("block").to_batches() for x in matrices(batch)]
    run_id, end = rows["run_id"], rows["row_no"].to_numpy()
    start = np.maximum(end - rows["lookback"].cast(pa.int64()).fill_null(np.iinfo(np.int32).max).to_numpy(), 0)
    for i, symbol in enumerate(blocks["symbols"][0].as_py()):
        price = np.concatenate([x[i] for x in parts])
        p = np.log(np.where(price > 0, price, np.nan))
        known = ~np.isnan(p)
        base = p[known][0] if known.any() else np.nan
        y, place = p[known] - base, np.append(0, np.cumsum(known))
        number = np.arange(1, len(y) + 1)
        changed = np.append(0, np.maximum.accumulate(np.where(np.diff(y, prepend=y[:1]) != 0, number, 0)))
        first, last = place[start], place[end]
        sy, syy, sny = (np.append(0, np.cumsum(v)) for v in (y, y * y, number * y))
        sy, syy, sny = (v[last] - v[first] for v in (sy, syy, sny))
        n = np.where(last - first >= 2, last - first, np.nan)
        sxx = n * (n * n - 1) / 12
        sxy = sny - (first + 1) * sy - (n - 1) / 2 * sy
        spread = np.sqrt(np.maximum((syy - sy * sy / n - sxy * sxy / sxx) / n, 0))
        found.append(pa.table({
            "run_id": run_id, "at": rows["at"], "symbol": pa.repeat(symbol, len(end)),
            "p": pa.array(p[end], from_pandas=True),
            "mid": pa.array(base + sy / n + sxy / sxx * (n - 1) / 2, from_pandas=True),
            "sigma": pa.array(np.where(changed[last] > first + 1, spread, 0 * n), from_pandas=True)}))
    return pa.concat_tables(found)


def channels(prices: DataFrame, at: DataFrame) -> DataFrame:
    """Trend channel of every member at the rows ``at`` (run_id, portfolio_id, ts, row_no, lookback).

    ``prices`` holds a panel, in blocks or as rows (portfolio_id, ts, symbol,
    close); ``row_no`` counts its dates from 0.  The window is the
    ``lookback`` dates before the row, or all earlier ones if it is null; a
    member needs two prices in it.  Returns (run_id, ts, symbol, p, mid,
    sigma); p is null without a price.
    """
    blocks = prices if "x" in prices.columns else return_blocks(prices.withColumnRenamed("close", "ret"))
    rows = at.select("portfolio_id", "run_id", F.unix_micros("ts").alias("at"), "row_no", "lookback")
    found = blocks.select("portfolio_id", "block", "symbols", "x").groupBy("portfolio_id").cogroup(
        rows.groupBy("portfolio_id")).applyInArrow(_channel_rows, _CHANNELS)
    return found.select("run_id", F.timestamp_micros("at").alias("ts"), "symbol", "p", "mid", "sigma")


def earlier_prices(blocks: DataFrame, runs: DataFrame, piece_rows: int) -> DataFrame:
    """Prices on each piece of ``piece_rows`` dates of a run and on the ``lookback`` dates before it.

    ``runs`` has portfolio_id and lookback beside other columns, which are
    kept.  Adds piece, symbols, x and ``first``, the number of the date with
    which x begins; a piece that spans several blocks has a row for each.
    """
    upto = F.sum(F.size("at")).over(Window.partitionBy("portfolio_id").orderBy("block"))
    ends = blocks.select("portfolio_id", "block", upto.alias("_end"), (upto - F.size("at")).alias("_begin"))
    rows = blocks.select("portfolio_id", "block", "symbols", "x").join(ends, ["portfolio_id", "block"]).join(runs, "portfolio_id")
    rows = rows.withColumn("piece", F.explode(F.sequence(
        F.floor(F.col("_begin") / piece_rows), F.floor((F.col("_end") - 1 + F.col("lookback")) / piece_rows))))
    first = F.greatest(F.col("_begin"), F.col("piece") * piece_rows - F.col("lookback"))
    n = F.least(F.col("_end"), (F.col("piece") + 1) * piece_rows) - first
    rows = rows.withColumns({"first": first, "_from": (first - F.col("_begin") + 1).cast("int"), "_n": n.cast("int")})
    return rows.select(*runs.columns, "piece", "symbols", "first", F.transform(
        "x", lambda prices: F.slice(prices, F.col("_from"), F.col("_n"))).alias("x"))


# ------------------------------------------------------------ covariances

_SUMS = ("portfolio_id string, block long, symbols array<string>, n long, w double, w2 double, mean array<double>, "
         "g array<double>, fourth double, third array<double>")
_MOMENTS = "portfolio_id string, symbol_a string, symbol_b string, g double, n long, w double, w2 double, fourth double"


def _block_sums(decay: float):
    """Sums of each block about its own means; a date weighs ``decay`` times the next one."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x in matrices(batch):
                w = decay ** np.arange(x.shape[1] - 1, -1, -1.0)
                mean = x @ w / w.sum()
                x = x - mean[:, None]
                size = (x * x).sum(axis=0)
                rows.append((x.shape[1], w.sum(), w @ w, mean, ((x * w) @ x.T).ravel(), size @ size, x @ size))
            names = ["n", "w", "w2", "mean", "g", "fourth", "third"]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in ("portfolio_id", "block", "symbols")), *(pa.array(c) for c in zip(*rows))],
                    ["portfolio_id", "block", "symbols", *names])

    return sums


def _recentred(part: tuple, mean: np.ndarray) -> tuple:
    """Sums of a part about another mean than its own."""
    n, w, own, g, fourth, third = part
    by = own - mean
    square, spread = by @ by, np.trace(g)
    return (g + w * np.outer(by, by), fourth + 4 * by @ g @ by + n * square ** 2 + 4 * by @ third + 2 * square * spread,
            third + by * spread + 2 * g @ by + n * square * by)


def _merge_sums(decay: float):
    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        total, w2 = None, 0.0
        for b in blocks.sort_values("block").itertuples():
            part = b.n, b.w, b.mean, np.reshape(b.g, (len(b.mean), -1)), b.fourth, b.third
            faded = decay ** b.n
            w2 = w2 * faded ** 2 + b.w2
            if total:
                n, w, *rest = total
                total = (n, w * faded, rest[0], rest[1] * faded, *rest[2:])
                mean = (total[1] * total[2] + b.w * b.mean) / (total[1] + b.w)
                sums = [x + y for x, y in zip(_recentred(total, mean), _recentred(part, mean))]
                part = n + b.n, total[1] + b.w, mean, *sums
            total = part
        n, w, mean, g, fourth, _ = total
        symbols = np.asarray(blocks["symbols"].iloc[0])
        return pd.DataFrame({
            "portfolio_id": blocks["portfolio_id"].iloc[0], "symbol_a": np.repeat(symbols, len(symbols)),
            "symbol_b": np.tile(symbols, len(symbols)), "g": g.ravel(), "n": n, "w": w, "w2": w2, "fourth": fourth})

    return merge


def moments(rets: DataFrame, decay: float = 1.0) -> DataFrame:
    """For every ordered member pair of each portfolio, the weighted sum g of products of centred returns.

    ``rets`` holds complete returns, in blocks or as rows.  Each date weighs
    ``decay`` times the next one, the last date 1.  Beside g stand the number
    of dates n, the sums of weights w and of their squares w2, and, for equal
    weights, the sum over dates of the fourth power of the centred vector's
    length.
    """
    blocks = rets if "x" in rets.columns else return_blocks(rets)
    return blocks.mapInArrow(_block_sums(decay), _SUMS).groupBy("portfolio_id").applyInPandas(_merge_sums(decay), _MOMENTS)


def covariance_sample(rets: DataFrame, ddof: int = 1) -> DataFrame:
    """Sample (ddof 1) or population (ddof 0) covariance of member returns per portfolio."""
    cov = F.when(F.col("n") >= 2, F.col("g") / (F.col("n") - F.lit(ddof)))
    return moments(rets).select("portfolio_id", "symbol_a", "symbol_b", cov.alias("cov"))


def covariance_ewma(rets: DataFrame, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted, bias-corrected covariance at each portfolio's last complete date."""
    cov = F.when(F.col("n") >= 2, F.col("g") * F.col("w") / (F.col("w") * F.col("w") - F.col("w2")))
    return moments(rets, lam).select("portfolio_id", "symbol_a", "symbol_b", cov.alias("cov"))


def covariance_shrunk(rets: DataFrame) -> DataFrame:
    """Ledoit-Wolf shrinkage of the population covariance toward a scaled identity.

    S is the population covariance of the p members over n dates, m its mean
    variance, d = |S - mI|^2 / p and b = (sum_t |x_t|^4 / n - |S|^2) / (n p)
    on centred returns; delta = min(b, d) / d.
    """
    g = moments(rets).withColumn("s", F.col("g") / F.col("n"))
    diag = F.col("symbol_a") == F.col("symbol_b")
    all_pairs = Window.partitionBy("portfolio_id")
    g = g.withColumns({
        "_p": F.count_if(diag).over(all_pairs), "_tr": F.sum(F.when(diag, F.col("s"))).over(all_pairs),
        "_fro": F.sum(F.col("s") * F.col("s")).over(all_pairs)})
    m = F.col("_tr") / F.col("_p")
    # |S - mI|^2 = |S|^2 - 2 m tr(S) + m^2 p
    d = (F.col("_fro") - F.lit(2.0) * m * F.col("_tr") + m * m * F.col("_p")) / F.col("_p")
    b = (F.col("fourth") / F.col("n") - F.col("_fro")) / (F.col("n") * F.col("_p"))
    out = g.filter(F.col("n") >= 2).withColumn("shrinkage", F.when(d == 0, F.lit(0.0)).otherwise(F.least(b, d) / d))
    cov = (F.lit(1.0) - F.col("shrinkage")) * F.col("s") + F.when(diag, F.col("shrinkage") * m).otherwise(0.0)
    return out.select("portfolio_id", "symbol_a", "symbol_b", cov.alias("cov"), "shrinkage")


def correlation(cov: DataFrame) -> DataFrame:
    """Correlation from a long covariance matrix; null where a variance is 0 or null."""
    var = cov.filter(F.col("symbol_a") == F.col("symbol_b")).select(
        "portfolio_id", F.col("symbol_a").alias("_s"), F.when(F.col("cov") > 0, F.col("cov")).alias("_v"))
    va = var.withColumnsRenamed({"_s": "symbol_a", "_v": "_va"})
    vb = var.withColumnsRenamed({"_s": "symbol_b", "_v": "_vb"})
    j = cov.join(va, ["portfolio_id", "symbol_a"]).join(vb, ["portfolio_id", "symbol_b"])
    raw = F.col("cov") / F.sqrt(F.col("_va") * F.col("_vb"))
    corr = F.when(F.col("_va").isNull() | F.col("_vb").isNull(), F.lit(None).cast("double")).when(
        F.col("symbol_a") == F.col("symbol_b"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return j.select("portfolio_id", "symbol_a", "symbol_b", corr.alias("corr"))


def annual_return(mean_ret: F.Column, periods: int = PERIODS_PER_YEAR) -> F.Column:
    return F.pow(F.lit(1.0) + mean_ret, F.lit(float(periods))) - F.lit(1.0)
