"""Forecasting queries: time-ordered splits, walk-forward folds, scores and per-symbol linear models.

Rows are clean daily series; every feature is a window over the series
(computed per chunk with a halo, so a long series spreads over tasks) and
every model is fitted per symbol from aggregated normal equations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_timestamp
from tidemark.operators import indicators as ind
from tidemark.operators import gram, models
from tidemark.plans.bars import _sql, lagged_return_cols, stored_series, with_returns
from tidemark.plans.features import model_inputs, model_table
from tidemark.session import materialize

FEATURES = ["ret_lag_1", "ret_lag_3", "ret_lag_5", "vol_10", "rsi_14"]
K = ["symbol"]


def daily_numbered(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars with their 0-based position per symbol (``row_no``)."""
    return stored_series(spark, root)


def target_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows with today's return and the next-day return and class (nulls kept)."""
    def more(df, w):
        fr = ind.forward_return("close", w, 1)
        return df.withColumns({"future_return_1d": fr}).withColumn(
            "future_return_1d_class", ind.up_class(F.col("future_return_1d")))
    return with_returns(daily_numbered(spark, root), back=1, fwd=1, more=more)


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows with the model features and next-day targets (nulls kept)."""
    def more(df, w):
        df = df.withColumns(lagged_return_cols(w))
        df = df.withColumns({
            "vol_10": ind.rolling_volatility("ret", w, 10),
            "rsi_14": ind.rsi("close", w, 14),
            "future_return_1d": ind.forward_return("close", w, 1),
        })
        return df.withColumn("future_return_1d_class", ind.up_class(F.col("future_return_1d")))
    rows = with_returns(daily_numbered(spark, root), back=14, fwd=1, more=more)
    return materialize(rows.select("symbol", "ts", *FEATURES, "future_return_1d", "future_return_1d_class"), "features")


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows with every model feature and the next-day target present."""
    return feature_frame(spark, root).dropna(subset=[*FEATURES, "future_return_1d"])


# ---------------------------------------------------------------- splits

HOLDOUT_SPLIT_SQL = _sql("""
SELECT symbol, ts, rn AS row_no,
  CASE WHEN rn < floor(0.8 * count(*) OVER (PARTITION BY symbol)) THEN 'train' ELSE 'test' END AS role
FROM numbered WHERE freq = '1d'
""")


def holdout_split(spark: SparkSession, root: str, test_size: float = 0.2) -> DataFrame:
    """First 80% of each daily series (in time order) for training, the rest for testing."""
    rows = daily_numbered(spark, root)
    n = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.lit(1.0 - test_size) * F.col("_n"))
    return rows.join(n, "symbol").select(
        "symbol", "ts", "row_no", F.when(F.col("row_no") < cut, "train").otherwise("test").alias("role"))


CV_FOLDS_SQL = _sql("""
, n AS (SELECT symbol, ts, rn, count(*) OVER (PARTITION BY symbol) AS n FROM numbered WHERE freq = '1d'),
f AS (SELECT *, n // 6 AS b FROM n),
x AS (SELECT f.*, k.fold FROM f, range(1, 6) k(fold) WHERE b > 0)
SELECT symbol, CAST(fold AS INTEGER) AS fold, ts,
  CASE WHEN rn >= n - (6 - fold) * b THEN 'validation' ELSE 'train' END AS role
FROM x WHERE rn < n - (5 - fold) * b
""")


def cv_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Walk-forward folds per daily series: k consecutive validation blocks, each trained on earlier rows."""
    rows = daily_numbered(spark, root)
    n = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    out = models.walk_forward_folds(rows.join(n, "symbol"), K, k)
    return out.select("symbol", F.col("fold").cast("int"), "ts", "role")


# ---------------------------------------------------------------- scores

_TARGETS = """
, f AS (
  SELECT symbol, ts, ret, lead(close) OVER (PARTITION BY symbol ORDER BY ts) / nullif(close, 0) - 1 AS fr
  FROM numbered WHERE freq = '1d'
)"""

REGRESSION_METRICS_SQL = _sql(_TARGETS + """
SELECT symbol, count(*) AS n, avg((fr - ret) ^ 2) AS mse, sqrt(avg((fr - ret) ^ 2)) AS rmse, avg(abs(fr - ret)) AS mae,
  CASE WHEN var_pop(fr) > 0 THEN 1 - sum((fr - ret) ^ 2) / (var_pop(fr) * count(*)) END AS r2
FROM f WHERE ret IS NOT NULL AND fr IS NOT NULL GROUP BY symbol
""")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MAE and R^2 per symbol of today's return as a forecast of the next day's."""
    rows = target_rows(spark, root).filter(F.col("ret").isNotNull() & F.col("future_return_1d").isNotNull())
    return rows.groupBy("symbol").agg(*models.regression_scores(F.col("ret"), F.col("future_return_1d")))


CLASSIFICATION_METRICS_SQL = _sql(_TARGETS + """
, g AS (SELECT symbol, CASE WHEN ret > 0 THEN 1 ELSE 0 END AS p, CASE WHEN fr > 0 THEN 1 ELSE 0 END AS a
        FROM f WHERE ret IS NOT NULL AND fr IS NOT NULL),
c AS (
  SELECT symbol, count(*) AS n, count(*) FILTER (WHERE p = a) AS eq,
    count(*) FILTER (WHERE p = 1 AND a = 1) AS tp1, count(*) FILTER (WHERE p = 1 AND a = 0) AS fp1,
    count(*) FILTER (WHERE p = 0 AND a = 1) AS fn1, count(*) FILTER (WHERE p = 0 AND a = 0) AS tp0,
    count(*) FILTER (WHERE p = 1 OR a = 1) > 0 AS c1, count(*) FILTER (WHERE p = 0 OR a = 0) > 0 AS c0
  FROM g GROUP BY 1
), m AS (
  SELECT *, coalesce(tp1 / nullif(tp1 + fp1, 0), 0) AS p1, coalesce(tp1 / nullif(tp1 + fn1, 0), 0) AS r1,
    coalesce(tp0 / nullif(tp0 + fn1, 0), 0) AS p0, coalesce(tp0 / nullif(tp0 + fp1, 0), 0) AS r0 FROM c
), f1 AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f_0 FROM m
)
SELECT symbol, n, eq / n AS accuracy,
  ((CASE WHEN c0 THEN p0 ELSE 0 END) + (CASE WHEN c1 THEN p1 ELSE 0 END)) / (c0::INT + c1::INT) AS precision_macro,
  ((CASE WHEN c0 THEN r0 ELSE 0 END) + (CASE WHEN c1 THEN r1 ELSE 0 END)) / (c0::INT + c1::INT) AS recall_macro,
  ((CASE WHEN c0 THEN f_0 ELSE 0 END) + (CASE WHEN c1 THEN f_1 ELSE 0 END)) / (c0::INT + c1::INT) AS f1_macro
FROM f1
""")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 per symbol of an up-day forecast from today's sign."""
    rows = target_rows(spark, root).filter(F.col("ret").isNotNull() & F.col("future_return_1d_class").isNotNull())
    pred = F.when(F.col("ret") > 0, F.lit(1)).otherwise(F.lit(0))
    return rows.groupBy("symbol").agg(*models.classification_scores(pred, F.col("future_return_1d_class")))


ROC_AUC_SQL = _sql(_TARGETS + """
, g AS (SELECT symbol, ret AS s, CASE WHEN fr > 0 THEN 1 ELSE 0 END AS y FROM f WHERE ret IS NOT NULL AND fr IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY symbol ORDER BY s) + (count(*) OVER (PARTITION BY symbol, s) - 1) / 2.0 AS mr FROM g),
t AS (SELECT symbol, CAST(sum(y) AS BIGINT) AS n1, CAST(count(*) - sum(y) AS BIGINT) AS n0, sum(mr) FILTER (WHERE y = 1) AS rs FROM r GROUP BY 1)
SELECT symbol, n1 AS n_pos, n0 AS n_neg, CASE WHEN n1 > 0 AND n0 > 0 THEN (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0) END AS auc FROM t
""")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve per symbol of today's return as a score for a next-day up move."""
    rows = target_rows(spark, root).filter(F.col("ret").isNotNull() & F.col("future_return_1d_class").isNotNull())
    return models.roc_auc(rows, K, "ret", "future_return_1d_class")


# ---------------------------------------------------------------- models

def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with train/test roles and features standardized on the training rows."""
    return _scaled(spark, root)[0]


def _scaled(spark: SparkSession, root: str):
    rows = models.holdout_roles(feature_rows(spark, root), K)
    scaler = models.fit_scaler(rows, K, FEATURES, F.col("role") == "train")
    return models.apply_scaler(rows, scaler, K, FEATURES), scaler


def ridge_models(spark: SparkSession, root: str, alpha: float = 1.0, min_train: int = 10) -> DataFrame:
    """Per-symbol ridge fits with their scaler and test scores: one row per symbol."""
    rows, scaler = _scaled(spark, root)
    train = rows.filter(F.col("role") == "train")
    fit = models.fit_ridge(train, K, len(FEATURES), "future_return_1d", alpha).filter(
        F.col("ok") & (F.col("n") >= min_train))
    test = rows.filter(F.col("role") == "test").join(fit.select("symbol", "beta"), "symbol")
    test = test.withColumn("_pred", models.linear_score(F.col("beta"), F.col("x")))
    y, e = F.col("future_return_1d"), F.col("future_return_1d") - F.col("_pred")
    scores = test.groupBy("symbol").agg(
        F.avg(e * e).alias("test_mse"),
        F.when(F.var_pop(y) > 0, F.lit(1.0) - F.sum(e * e) / (F.var_pop(y) * F.count(y))).alias("test_r2"))
    return fit.join(scores, "symbol").join(scaler, "symbol").select(
        "symbol", F.slice("beta", 2, len(FEATURES)).alias("coef"), F.element_at("beta", 1).alias("intercept"),
        F.col("n").alias("n_train"), "test_mse", "test_r2", "means", "stds")


def fit_ridge(spark: SparkSession, root: str, alpha: float = 1.0, min_train: int = 10) -> DataFrame:
    """Per-symbol ridge regression of next-day return on standardized features, with test scores."""
    return ridge_models(spark, root, alpha, min_train).select(
        "symbol", "coef", "intercept", "n_train", "test_mse", "test_r2")


# ----------------------------------------------------------- model store

MODEL_SCHEMA = ("run_id string, symbol string, target string, model string, features array<string>, "
                "means array<double>, stds array<double>, coef array<double>, intercept double")


def save_models(models_df: DataFrame, path: str, run_id: str, target: str = "future_return_1d",
                model: str = "ridge", features=FEATURES) -> None:
    """Write fitted per-symbol models under ``run_id``, replacing that run's earlier save only.

    The table is partitioned by run id; dynamic partition overwrite
    rewrites just this run's folder.
    """
    out = models_df.select(
        F.lit(run_id).alias("run_id"), "symbol", F.lit(target).alias("target"), F.lit(model).alias("model"),
        F.array(*[F.lit(f) for f in features]).alias("features"), "means", "stds", "coef", "intercept")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def load_models(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The models saved under ``run_id`` (partition pruning reads only that run)."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path).filter(F.col("run_id") == F.lit(run_id))


def model_store(spark: SparkSession, root: str, out: str | None = None, run_id: str = "r1") -> DataFrame:
    """Save the per-symbol ridge models with scaler and feature order under a run id, and load them back."""
    from tidemark.session import scratch_path

    path = out or scratch_path(spark, "models")
    save_models(ridge_models(spark, root), path, run_id)
    return load_models(spark, path, run_id).select("run_id", "symbol", "features", "means", "stds", "coef",
                                                   "intercept")


def predict_latest(spark: SparkSession, root: str) -> DataFrame:
    """Score each symbol's latest complete feature row with its ridge model; a status says why not."""
    from tidemark.operators.cleaning import latest_rows

    feats = feature_frame(spark, root)
    syms = feats.select("symbol").distinct()
    latest = latest_rows(feats.dropna(subset=FEATURES).select("symbol", "ts", *FEATURES), K)
    fitted = ridge_models(spark, root).select("symbol", "coef", "intercept", "means", "stds")
    scaled = latest.join(fitted, K, "left")
    z = [(F.col(c) - F.element_at("means", i + 1)) / F.element_at("stds", i + 1) for i, c in enumerate(FEATURES)]
    beta = F.concat(F.array(F.col("intercept")), F.col("coef"))
    scored = scaled.withColumn("prediction", models.linear_score(beta, F.array(*z)))
    out = syms.join(scored.select("symbol", "ts", "prediction"), K, "left")
    status = (F.when(F.col("ts").isNull(), "no_features").when(F.col("prediction").isNull(), "no_model")
              .otherwise("ok"))
    return out.select("symbol", "ts", "prediction", status.alias("status"))


def fit_logistic(spark: SparkSession, root: str, C: float = 1.0, min_train: int = 10) -> DataFrame:
    """Per-symbol L2 logistic regression of the next-day up class on standardized features."""
    rows = model_rows(spark, root).withColumn("y", F.col("future_return_1d_class").cast("double"))
    train = rows.filter(F.col("role") == "train")
    usable = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("y").alias("_k")).filter(
        (F.col("_n") >= min_train) & (F.col("_k") == 2)).select("symbol")
    fit = models.fit_logistic(train.join(usable, "symbol", "left_semi"), K, len(FEATURES), "y", C)
    test = rows.filter(F.col("role") == "test").join(fit.select("symbol", "beta"), "symbol")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-models.linear_score(F.col("beta"), F.col("x"))))
    hit = ((p >= 0.5).cast("double") == F.col("y")).cast("double")
    scores = test.groupBy("symbol").agg(F.avg(hit).alias("test_accuracy"))
    return fit.join(scores, "symbol").select(
        "symbol", F.slice("beta", 2, len(FEATURES)).alias("coef"), F.element_at("beta", 1).alias("intercept"),
        F.col("n").alias("n_train"), "test_accuracy")


# ----------------------------------------------------------- walk forward

SEGMENT_DAYS = 252


def walk_forward_scores(table: DataFrame, inputs: list[str], target: str, start: str, step_days: int = SEGMENT_DAYS,
                        alpha: float = 1.0, min_train: int = 50) -> DataFrame:
    """Out-of-sample ridge forecasts: each segment's model has seen only the symbol's earlier segments.

    Segments are `step_days` calendar days long from `start`; earlier rows
    only train.  Rows become one matrix of sums per symbol and segment, and a
    symbol's sums are added up in time order, so no row is copied per model.
    An input that a row lacks counts as its training mean.  Segments with
    fewer than `min_train` earlier rows have no model and no scores.  Returns
    (symbol, ts, segment, n_train, prediction, actual).
    """
    segment = F.greatest(F.floor(F.date_diff("ts", utc_timestamp(start)) / step_days), F.lit(-1)).cast("long")
    rows = materialize(table.select("symbol", "ts", segment.alias("segment"), F.col(target).alias("actual"),
                                    F.array(*[F.col(f"`{c}`").cast("double") for c in inputs]).alias("x")), "segments")
    fitted = gram.walk_forward_ridge(gram.segment_sums(rows), len(inputs), alpha, min_train)
    scored = rows.filter("segment >= 0").join(fitted, ["symbol", "segment"])
    apart = F.zip_with("x", "means", lambda x, m: x - m)
    terms = F.zip_with(apart, "weights", lambda d, w: F.coalesce(d * w, F.lit(0.0)))
    return scored.select("symbol", "ts", "segment", "n_train",
                         F.aggregate(terms, F.col("intercept"), lambda total, t: total + t).alias("prediction"), "actual")


def walk_forward(spark: SparkSession, root: str, start: str = "2005-01-01 00:00:00") -> DataFrame:
    """Retrained forecasts of next-day returns from all indicators, macro values and search trends, with signals.

    One row per daily bar from the first segment with a model on, also for
    the newest bar, whose outcome (``actual``) is still null.
    """
    table = model_table(spark, root).filter("ret is not null")
    scored = walk_forward_scores(table, model_inputs(table), "future_return_1d", start)
    return scored.select("symbol", "ts", "segment", "n_train", "prediction",
                         (F.col("prediction") > 0).cast("int").alias("signal"), "actual")


# ------------------------------------------------------------ grid search

ALPHAS = [0.01, 0.1, 1.0, 10.0]
GRID_SCHEMA = "symbol string, alpha double, fold int, train_mse double, val_mse double"


def ridge_search(spark: SparkSession, root: str, alphas=ALPHAS, k: int = 5) -> DataFrame:
    """Walk-forward cross-validated ridge penalty per symbol, refit on all training rows, scored on holdout.

    Folds come from the training rows (k validation blocks, each trained on
    every earlier row).  Each (symbol, fold) reduces to raw sums, every
    penalty is solved from them, and validation errors are aggregates of
    the scored rows.  Reports the best penalty's mean fold error beside the
    refit model's holdout error.
    """
    rows = models.holdout_roles(feature_rows(spark, root), K)
    train = rows.filter(F.col("role") == "train").drop("role")
    test = rows.filter(F.col("role") == "test")
    n = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    folds = models.walk_forward_folds(train.join(n, "symbol"), K, k).withColumnRenamed("role", "fold_role")
    sums = models.raw_sums(folds.filter(F.col("fold_role") == "train"), ["symbol", "fold"], FEATURES,
                           "future_return_1d")
    import pandas as pd

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            if r.n < 10:
                continue
            for a in alphas:
                m, sd, coef, b = models.ridge_from_sums(r.n, r.sy, r.sx, r.sxx, r.sxy, a)
                out.append((r.symbol, int(r.fold), float(a), m.tolist(), sd.tolist(), coef.tolist(), float(b)))
        return pd.DataFrame(out, columns=["symbol", "fold", "alpha", "means", "stds", "coef", "intercept"])

    fits = sums.groupBy("symbol").applyInPandas(
        solve, "symbol string, fold int, alpha double, means array<double>, stds array<double>, "
               "coef array<double>, intercept double")
    z = [(F.col(c) - F.element_at("means", i + 1)) / F.element_at("stds", i + 1) for i, c in enumerate(FEATURES)]
    pred = F.col("intercept") + F.aggregate(F.zip_with("coef", F.array(*z), lambda a, b: a * b), F.lit(0.0),
                                            lambda acc, v: acc + v)
    err = (F.col("future_return_1d") - pred) ** 2
    scored = folds.join(fits, ["symbol", "fold"]).withColumn("_e", err)
    per_fold = scored.groupBy("symbol", "alpha", "fold").agg(
        F.avg(F.when(F.col("fold_role") == "train", F.col("_e"))).alias("train_mse"),
        F.avg(F.when(F.col("fold_role") == "validation", F.col("_e"))).alias("val_mse"))
    mean = per_fold.groupBy("symbol", "alpha").agg(F.avg("val_mse").alias("cv_mse"), F.avg("train_mse").alias(
        "cv_train_mse"))
    best = mean.groupBy("symbol").agg(F.min_by(F.struct("alpha", "cv_mse", "cv_train_mse"), "cv_mse").alias("_b"))
    best = best.select("symbol", F.col("_b.alpha").alias("alpha"), F.col("_b.cv_mse").alias("cv_mse"),
                       F.col("_b.cv_train_mse").alias("cv_train_mse"))
    full = models.raw_sums(train, ["symbol"], FEATURES, "future_return_1d").join(best, "symbol")

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            m, sd, coef, b = models.ridge_from_sums(r.n, r.sy, r.sx, r.sxx, r.sxy, r.alpha)
            out.append((r.symbol, float(r.alpha), float(r.cv_mse), float(r.cv_train_mse), m.tolist(), sd.tolist(),
                        coef.tolist(), float(b), int(r.n)))
        return pd.DataFrame(out, columns=["symbol", "alpha", "cv_mse", "cv_train_mse", "means", "stds", "coef",
                                          "intercept", "n_train"])

    final = full.groupBy("symbol").applyInPandas(
        refit, "symbol string, alpha double, cv_mse double, cv_train_mse double, means array<double>, "
               "stds array<double>, coef array<double>, intercept double, n_train long")
    hold = test.join(final, "symbol").withColumn("_e", err).groupBy("symbol").agg(
        F.avg("_e").alias("test_mse"), F.count(F.lit(1)).alias("n_test"))
    return final.join(hold, "symbol", "left").select(
        "symbol", "alpha", "cv_mse", "cv_train_mse", "n_train", "n_test", "test_mse", "coef", "intercept",
        "means", "stds", F.array(*[F.lit(c) for c in FEATURES]).alias("features"))
