"""Bar preparation queries against DuckDB statements and direct calculation."""

import numpy as np
import pandas as pd
import pytest

from tests.oracle import compare
from tidemark.plans import preparation as prep


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("fn, sql, keys", [
    (prep.adjust_splits, prep.ADJUST_SPLITS_SQL, ["symbol", "ts"]),
    (prep.resample_bars, prep.RESAMPLE_BARS_SQL, ["symbol", "freq", "ts"]),
    (prep.bar_quality_job, prep.BAR_QUALITY_SQL, ["symbol", "freq"]),
])
def test_matches_sql(spark, request, folder, fn, sql, keys):
    root = request.getfixturevalue(folder)
    compare(fn(spark, root), root, sql, keys)


def test_validation_folds(spark, small):
    folds = prep.validation_folds(spark, small).toPandas().sort_values(["symbol", "ts"])
    for _, rows in folds.groupby("symbol"):
        n = len(rows)
        runs = np.array_split(np.arange(n), 5)
        expected = np.concatenate([np.full(len(r), k + 1) for k, r in enumerate(runs)])
        assert (rows.kfold.to_numpy() == expected).all()
        for i, own, purged in zip(range(n), rows.kfold, rows.purged):
            assert list(purged) == [k + 1 for k, r in enumerate(runs)
                                    if k + 1 != own and i <= r[-1] + 5 and i + 5 >= r[0]]


def test_later_splits_are_multiplied_in_one_pass(spark, small):
    """A frame that ends with the series is worked out anew for every row, which takes the square of its length."""
    plan = prep.adjust_splits(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "product(" in plan
    assert not any("product(" in line and "unboundedfollowing" in line for line in plan.splitlines())
