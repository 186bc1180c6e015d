"""Per-key model fitting and scoring as Spark aggregates.

Many small models (one per symbol) are fitted at once.  Rows never leave
Spark: each fit reduces its key's rows to normal-equation sums
(``sum c * z z'`` and ``sum d * z`` with ``z = [1, x]``) in one grouped
aggregate that merges map-side, so a key with many rows is spread over many
tasks.  Only the per-key (k+1) x (k+1) system is solved in NumPy, on a table
with one row per key.  Logistic regression repeats that as Newton steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div


def holdout_roles(rows: DataFrame, keys: Sequence[str], order: str = "ts", test_size: float = 0.2,
                  row_no: str = "row_no") -> DataFrame:
    """Number rows per key in ``order`` and mark the first floor((1 - test_size) n) as train."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    out = rows.withColumn(row_no, (F.row_number().over(w) - 1).cast("long")).join(n, keys)
    cut = F.floor(F.lit(1.0 - test_size) * F.col("_n"))
    return out.withColumn("role", F.when(F.col(row_no) < cut, "train").otherwise("test")).drop("_n")


def walk_forward_folds(rows: DataFrame, keys: Sequence[str], k: int = 5, row_no: str = "row_no",
                       n_col: str = "_n") -> DataFrame:
    """Explode numbered rows into k walk-forward folds: block f validates, all earlier rows train.

    ``rows`` carries ``row_no`` and the key's row count ``n_col``.  With
    b = n // (k + 1), fold f validates rows [n - (k - f + 1) b, n - (k - f) b).
    """
    b = F.floor(F.col(n_col) / F.lit(k + 1))
    i = F.col(row_no)

    def lo(f):
        return F.col(n_col) - (F.lit(k + 1) - f) * b

    folds = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: i < lo(f) + b)
    out = rows.filter(b > 0).withColumn("fold", F.explode(folds))
    return out.withColumn("role", F.when(i >= lo(F.col("fold")), "validation").otherwise("train"))


def fit_scaler(rows: DataFrame, keys: Sequence[str], cols: Sequence[str], fit: Column) -> DataFrame:
    """Per key: ``means`` and ``stds`` arrays of the columns over rows where ``fit`` holds.

    Population std; a zero std is stored as 1 so scaling never divides by 0.
    """
    keys = list(keys)
    stats = rows.filter(fit).groupBy(*keys).agg(
        F.array(*[F.avg(c) for c in cols]).alias("means"),
        F.array(*[F.stddev_pop(c) for c in cols]).alias("_sd"))
    return stats.select(*keys, "means", F.transform("_sd", lambda s: F.when(s == 0, F.lit(1.0)).otherwise(s)).alias(
        "stds"))


def apply_scaler(rows: DataFrame, scaler: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``x``: the columns in order, scaled with the key's means and stds (rows without a scaler drop)."""
    keys = list(keys)
    j = rows.join(scaler, keys)
    z = [(F.col(c) - F.element_at("means", i + 1)) / F.element_at("stds", i + 1) for i, c in enumerate(cols)]
    return j.withColumn("x", F.array(*z)).drop("means", "stds")


def normal_sums(rows: DataFrame, keys: Sequence[str], k: int, c: Column, d: Column) -> DataFrame:
    """Per key: A = sum c z z' (flattened) and v = sum d z with z = [1, x_1..x_k], plus the row count."""
    keys = list(keys)
    z = [F.lit(1.0)] + [F.element_at(F.col("x"), i + 1) for i in range(k)]
    a = [F.sum(c * z[i] * z[j]).alias(f"_a{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
    v = [F.sum(d * z[i]).alias(f"_v{i}") for i in range(k + 1)]
    g = rows.groupBy(*keys).agg(*a, *v, F.count(F.lit(1)).alias("n"))
    full = [F.col(f"_a{min(i, j)}_{max(i, j)}") for i in range(k + 1) for j in range(k + 1)]
    return g.select(*keys, F.array(*full).alias("A"), F.array(*[F.col(f"_v{i}") for i in range(k + 1)]).alias("v"), "n")


def _solver(keys: list[str], k: int, penalty: float, prev: bool):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            a = np.asarray(r["A"], dtype=float).reshape(k + 1, k + 1)
            v = np.asarray(r["v"], dtype=float)
            reg = np.eye(k + 1) * penalty
            reg[0, 0] = 0.0
            base = np.asarray(r["beta"], dtype=float) if prev else np.zeros(k + 1)
            try:
                step = np.linalg.solve(a + reg, v + reg @ base if prev else v)
                beta = base - step if prev else step
                ok = bool(np.all(np.isfinite(beta)))
            except np.linalg.LinAlgError:
                beta, ok = base, False
            out.append({**{kk: r[kk] for kk in keys}, "beta": beta.tolist(), "ok": ok})
        return pd.DataFrame(out, columns=[*keys, "beta", "ok"])
    return solve


def solve_per_key(sums: DataFrame, keys: Sequence[str], k: int, penalty: float,
                  previous: DataFrame | None = None) -> DataFrame:
    """Solve (A + penalty I') beta = v per key (I' leaves the intercept unpenalized).

    With ``previous`` (key, beta), the sums are a Newton system: A is the
    Hessian of the data term, v its gradient, and beta moves by one step.
    Runs as a grouped function over a table with one row per key.
    """
    keys = list(keys)
    types = {f.name: f.dataType.simpleString() for f in sums.schema.fields}
    schema = ", ".join(f"{c} {types[c]}" for c in keys) + ", beta array<double>, ok boolean"
    src = sums if previous is None else sums.join(previous.select(*keys, "beta"), keys)
    fn = _solver(keys, k, penalty, previous is not None)
    return src.groupBy(*keys).applyInPandas(fn, schema)


def linear_score(beta: Column, x: Column) -> Column:
    """beta[0] + sum beta[i] x[i-1]."""
    return F.element_at(beta, 1) + F.aggregate(
        F.zip_with(F.slice(beta, 2, F.size(beta)), x, lambda b, v: b * v), F.lit(0.0), lambda acc, t: acc + t)


def fit_ridge(rows: DataFrame, keys: Sequence[str], k: int, target: str, alpha: float = 1.0) -> DataFrame:
    """Ridge regression per key on array column ``x``: minimize SSE + alpha |coef|^2 (intercept free)."""
    sums = normal_sums(rows, keys, k, F.lit(1.0), F.col(target))
    return solve_per_key(sums, keys, k, alpha).join(sums.select(*keys, "n"), list(keys))


def fit_logistic(rows: DataFrame, keys: Sequence[str], k: int, label: str, C: float = 1.0,
                 iterations: int = 25, tol: float = 1e-10) -> DataFrame:
    """L2 logistic regression per key: minimize 0.5 |coef|^2 + C * sum log-loss (intercept free).

    Newton's method: each step aggregates the gradient and Hessian of every
    key's rows in one Spark job and solves the small systems per key.  The
    coefficient table (one row per key) is checkpointed each step, so the
    plan does not grow with the number of steps.
    """
    from tidemark.session import ensure_checkpoint_dir

    keys = list(keys)
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.select(*keys, "x", label).checkpoint(eager=True)
    beta = rows.select(*keys).distinct().withColumn("beta", F.array_repeat(F.lit(0.0), k + 1))
    for _ in range(iterations):
        j = rows.join(beta, keys)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(F.col("beta"), F.col("x"))))
        j = j.withColumn("_p", p)
        sums = normal_sums(j, keys, k, F.lit(C) * F.col("_p") * (F.lit(1.0) - F.col("_p")),
                           F.lit(C) * (F.col("_p") - F.col(label)))
        new = solve_per_key(sums, keys, k, 1.0, previous=beta)
        moved = new.join(beta.withColumnRenamed("beta", "_old"), keys).select(
            *keys, "beta", F.aggregate(F.zip_with("beta", "_old", lambda a, b: F.abs(a - b)), F.lit(0.0),
                                       lambda acc, t: F.greatest(acc, t)).alias("_move"))
        moved = moved.checkpoint(eager=True)
        beta = moved.select(*keys, "beta")
        worst = moved.agg(F.max("_move")).first()[0]
        if worst is None or worst < tol:
            break
    n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return beta.join(n, keys)


def regression_scores(pred: Column, actual: Column) -> list[Column]:
    """n, MSE, RMSE, MAE and R^2 (null when the actuals do not vary) as aggregates."""
    e = actual - pred
    mse = F.avg(e * e)
    sst = F.var_pop(actual) * F.count(actual)
    return [
        F.count(F.lit(1)).alias("n"), mse.alias("mse"), F.sqrt(mse).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - F.sum(e * e) / sst).alias("r2"),
    ]


def classification_scores(pred: Column, actual: Column) -> list[Column]:
    """n, accuracy and macro precision, recall and F1 over the classes 0 and 1 that occur."""
    def cnt(cond):
        return F.count_if(cond)

    tp1, fp1, fn1 = cnt((pred == 1) & (actual == 1)), cnt((pred == 1) & (actual == 0)), cnt((pred == 0) & (actual == 1))
    tp0, fp0, fn0 = cnt((pred == 0) & (actual == 0)), fn1, fp1
    present1 = cnt((pred == 1) | (actual == 1)) > 0
    present0 = cnt((pred == 0) | (actual == 0)) > 0

    def prf(tp, fp, fn):
        p = F.coalesce(safe_div(tp, tp + fp), F.lit(0.0))
        r = F.coalesce(safe_div(tp, tp + fn), F.lit(0.0))
        f = F.coalesce(safe_div(F.lit(2.0) * p * r, p + r), F.lit(0.0))
        return p, r, f

    p1, r1, f1 = prf(tp1, fp1, fn1)
    p0, r0, f0 = prf(tp0, fp0, fn0)
    m = present0.cast("int") + present1.cast("int")

    def macro(a0, a1):
        return (F.when(present0, a0).otherwise(0.0) + F.when(present1, a1).otherwise(0.0)) / m

    return [
        F.count(F.lit(1)).alias("n"), (F.count_if(pred == actual) / F.count(F.lit(1))).alias("accuracy"),
        macro(p0, p1).alias("precision_macro"), macro(r0, r1).alias("recall_macro"), macro(f0, f1).alias("f1_macro"),
    ]


def roc_auc(scored: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """Rank-sum AUC per key with mid-ranks for tied scores; null without both classes.

    Ranks come from counts of lower and equal scores per key: a grouped
    count per (key, score) and a running sum over the distinct scores.
    """
    keys = list(keys)
    per = scored.groupBy(*keys, score).agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col(label) == 1).alias("_pos"))
    w = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_c").over(w), F.lit(0))
    mid = below + (F.col("_c") + F.lit(1)) / F.lit(2.0)
    g = per.withColumn("_rs", F.col("_pos") * mid).groupBy(*keys).agg(
        F.sum("_pos").alias("n_pos"), (F.sum("_c") - F.sum("_pos")).alias("n_neg"), F.sum("_rs").alias("_rs"))
    n1, n0 = F.col("n_pos"), F.col("n_neg")
    auc = F.when((n1 > 0) & (n0 > 0), (F.col("_rs") - n1 * (n1 + 1) / F.lit(2.0)) / (n1 * n0))
    return g.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def raw_sums(rows: DataFrame, keys: Sequence[str], cols: Sequence[str], target: str) -> DataFrame:
    """Per key: n, sum y, sum y^2, sum x (array), sum x x' (flattened) and sum x y of raw features."""
    keys = list(keys)
    k = len(cols)
    x = [F.col(c) for c in cols]
    y = F.col(target)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"_s{i}") for i in range(k)]
    aggs += [F.sum(x[i] * x[j]).alias(f"_q{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(x[i] * y).alias(f"_p{i}") for i in range(k)]
    g = rows.groupBy(*keys).agg(*aggs)
    return g.select(
        *keys, "n", "sy", "syy",
        F.array(*[F.col(f"_s{i}") for i in range(k)]).alias("sx"),
        F.array(*[F.col(f"_q{min(i, j)}_{max(i, j)}") for i in range(k) for j in range(k)]).alias("sxx"),
        F.array(*[F.col(f"_p{i}") for i in range(k)]).alias("sxy"))


def ridge_from_sums(n, sy, sx, sxx, sxy, alpha: float):
    """Ridge on standardized features from raw sums: (means, stds, coef, intercept).

    Features are scaled with the rows' mean and population std (zero std
    becomes 1), the intercept is unpenalized, so it equals the mean target.
    """
    import numpy as np

    k = len(sx)
    sx = np.asarray(sx, float)
    sxx = np.asarray(sxx, float).reshape(k, k)
    sxy = np.asarray(sxy, float)
    m = sx / n
    cov = sxx / n - np.outer(m, m)
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    sd = np.where(sd <= 1e-15, 1.0, sd)
    zz = (sxx - n * np.outer(m, m)) / np.outer(sd, sd)
    zy = (sxy - m * sy) / sd
    coef = np.linalg.solve(zz + alpha * np.eye(k), zy)
    return m, sd, coef, sy / n
