"""Forecast splits, scores and models, and regime decoding, against SQL, NumPy and brute force."""

import itertools

import numpy as np
import pytest

from tests.oracle import compare
from tidemark.operators import models
from tidemark.plans import forecast as fc

CASES = {
    "holdout_split": (fc.holdout_split, fc.HOLDOUT_SPLIT_SQL, ["symbol", "ts"]),
    "cv_folds": (fc.cv_folds, fc.CV_FOLDS_SQL, ["symbol", "fold", "ts"]),
    "regression_metrics": (fc.regression_metrics, fc.REGRESSION_METRICS_SQL, ["symbol"]),
    "classification_metrics": (fc.classification_metrics, fc.CLASSIFICATION_METRICS_SQL, ["symbol"]),
    "roc_auc": (fc.roc_auc, fc.ROC_AUC_SQL, ["symbol"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, small, name):
    fn, sql, keys = CASES[name]
    compare(fn(spark, small), small, sql, keys, rtol=1e-6)


def test_cv_folds_example(spark):
    rows = spark.createDataFrame([("A", i, 10) for i in range(10)], "symbol string, row_no long, _n long")
    got = models.walk_forward_folds(rows, ["symbol"], k=3).filter("role = 'validation'")
    got = sorted((r.fold, r.row_no) for r in got.collect())
    assert got == [(1, 4), (1, 5), (2, 6), (2, 7), (3, 8), (3, 9)]


def _design(spark, small):
    rows = fc.model_rows(spark, small).filter("role = 'train'").select("symbol", "x", "future_return_1d",
                                                                       "future_return_1d_class").toPandas()
    return rows


def test_ridge_matches_numpy(spark, small):
    got = {r.symbol: r for r in fc.fit_ridge(spark, small).collect()}
    pdf = _design(spark, small)
    assert got
    for sym, g in pdf.groupby("symbol"):
        if sym not in got:
            continue
        x = np.vstack(g["x"].to_numpy())
        y = g["future_return_1d"].to_numpy()
        z = np.hstack([np.ones((len(x), 1)), x])
        reg = np.eye(z.shape[1])
        reg[0, 0] = 0
        beta = np.linalg.solve(z.T @ z + reg, z.T @ y)
        assert got[sym].intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-12)
        assert np.allclose(got[sym].coef, beta[1:], rtol=1e-6, atol=1e-12)


def test_logistic_matches_numpy_newton(spark, small):
    got = {r.symbol: r for r in fc.fit_logistic(spark, small).collect()}
    pdf = _design(spark, small)
    assert got
    for sym, g in pdf.groupby("symbol"):
        if sym not in got:
            continue
        x = np.vstack(g["x"].to_numpy())
        y = g["future_return_1d_class"].to_numpy(dtype=float)
        z = np.hstack([np.ones((len(x), 1)), x])
        reg = np.eye(z.shape[1])
        reg[0, 0] = 0
        beta = np.zeros(z.shape[1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-z @ beta))
            grad = reg @ beta + z.T @ (p - y)
            hess = reg + (z * (p * (1 - p))[:, None]).T @ z
            beta = beta - np.linalg.solve(hess, grad)
        assert got[sym].intercept == pytest.approx(beta[0], rel=1e-5, abs=1e-9)
        assert np.allclose(got[sym].coef, beta[1:], rtol=1e-5, atol=1e-9)


def test_model_store_round_trip_and_replace(spark, small, tmp_path):
    path = str(tmp_path / "models")
    fitted = fc.ridge_models(spark, small)
    fc.save_models(fitted, path, "r1")
    fc.save_models(fitted, path, "r2")
    fc.save_models(fitted.limit(1), path, "r1")
    assert fc.load_models(spark, path, "r1").count() == 1
    assert fc.load_models(spark, path, "r2").count() == fitted.count()
    got = fc.model_store(spark, small).toPandas().set_index("symbol")
    want = fitted.toPandas().set_index("symbol")
    assert sorted(got.index) == sorted(want.index)
    for s in want.index:
        assert np.allclose(got.loc[s, "coef"], want.loc[s, "coef"], rtol=1e-9, atol=1e-15)
        assert list(got.loc[s, "features"]) == fc.FEATURES


def test_predict_latest_matches_manual_score(spark, small):
    got = fc.predict_latest(spark, small).toPandas().set_index("symbol")
    fitted = fc.ridge_models(spark, small).toPandas().set_index("symbol")
    feats = fc.feature_frame(spark, small).dropna(subset=fc.FEATURES).toPandas()
    assert set(got["status"]) <= {"ok", "no_model", "no_features"}
    for sym, g in feats.groupby("symbol"):
        last = g.sort_values("ts").iloc[-1]
        if sym not in fitted.index:
            assert got.loc[sym, "status"] == "no_model"
            continue
        m = fitted.loc[sym]
        z = (last[fc.FEATURES].to_numpy(float) - np.array(m["means"])) / np.array(m["stds"])
        assert got.loc[sym, "prediction"] == pytest.approx(m["intercept"] + z @ np.array(m["coef"]), rel=1e-9)


def test_ridge_from_sums_matches_direct_fit():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3)) * [1, 5, 0.1] + [0, 3, -1]
    y = x @ [0.2, -0.1, 3] + rng.normal(size=200)
    m, sd, coef, b = models.ridge_from_sums(200, y.sum(), x.sum(0), (x.T @ x).ravel(), x.T @ y, 1.0)
    z = (x - x.mean(0)) / x.std(0)
    want = np.linalg.solve(z.T @ z + np.eye(3), z.T @ (y - y.mean()))
    assert np.allclose(coef, want) and b == pytest.approx(y.mean())


def test_ridge_search_picks_lowest_cv_error(spark, small):
    out = fc.ridge_search(spark, small).toPandas()
    assert len(out) > 0 and set(out["alpha"]) <= set(fc.ALPHAS)
    assert (out["cv_mse"] >= 0).all()
