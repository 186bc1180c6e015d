"""Exponential averages over long series against the plain recursion, across blocks and chunks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import indicators as ind


@pytest.mark.parametrize("span", [2, 12, 26])
def test_ema_equals_the_recursion(spark, span):
    n = 45_000
    rows = spark.range(n).select(F.lit("A").alias("symbol"), F.col("id").alias("row_no"),
                                 (F.exp(F.sin(F.col("id") * 0.37) * 3) + (F.col("id") == 0).cast("int") * 1e9).alias("x"))
    got = ind.over_series(rows, ["symbol"], ind.ema_depth(span), 0,
                          lambda df, w: ind.with_ema(df, ["symbol"], "x", {"e": span}, w), chunk_rows=20_000)
    got = got.orderBy("row_no").toPandas()
    assert len(got) == n
    want, e = np.empty(n), got["x"].iloc[0]
    for i, x in enumerate(got["x"]):
        e = e + 2.0 / (span + 1.0) * (x - e)
        want[i] = e
    assert np.allclose(got["e"], want, rtol=1e-11, atol=0)
