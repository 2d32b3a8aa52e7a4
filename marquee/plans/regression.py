"""Gross regression jobs on the film design matrix.

Linear models (least squares, ridge, lasso) are solved from per-fold
sufficient statistics gathered in one pass; single and boosted trees use Spark ML. Every
model is fitted on training films only and applied to all films as column
expressions or a model transform.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.forests import fit_forest
from marquee.operators.linalg import (
    Moments,
    lasso_alpha_max,
    lasso_cd,
    linear_predictor,
    moments,
    ols_fit,
    quadratic_form,
    ridge_fit,
    sse,
    standardised,
)
from marquee.plans.features import DESIGN_FEATURES, band_column, fold_assignment, imputed_features, split_column
from marquee.session import cut_lineage

# Films that one task trains on.
ROWS_PER_TASK = 20_000
RIDGE_ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)
LASSO_GRID = 50
LASSO_PATH_ALPHAS = tuple(float(a) for a in np.logspace(math.log10(5e9), math.log10(5e-6), 100))


def design(spark: SparkSession, root: str) -> DataFrame:
    """Imputed films with split, band, ``lb = ln(1 + budget_usd)`` and the design features.

    Spark merges small partitions by their bytes, which would leave all of these
    narrow rows to one task; so they are spread by their number.
    """
    imp = imputed_features(spark, root)
    tasks = 1 + imp.count() // ROWS_PER_TASK
    if tasks > 1:
        imp = imp.repartition(tasks, "movie_id")
    return imp.select(
        "movie_id",
        split_column("movie_id").alias("split"),
        band_column().alias("band"),
        "gross",
        F.log1p(F.col("budget_usd").cast("double")).alias("lb"),
        *[c for c in DESIGN_FEATURES if c != "lb"],
    )


def with_folds(d: DataFrame) -> DataFrame:
    """Training rows of the design with their stratified fold."""
    train = d.filter(F.col("split") == "train")
    folds = fold_assignment(train.select("movie_id", "band")).select("movie_id", "fold")
    return train.join(folds, ["movie_id"], "inner")


def coef_rows(spark: SparkSession, b0: float, b: np.ndarray, extra: dict | None = None) -> DataFrame:
    rows = [("intercept", float(b0))] + [(f, float(w)) for f, w in zip(DESIGN_FEATURES, b)]
    df = spark.createDataFrame(rows, "term string, coef double")
    for k, v in (extra or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df


def linear_gross_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of gross on the film features, with intercept, fitted on training films."""
    train = design(spark, root).filter(F.col("split") == "train")
    b0, b = ols_fit(moments(train, DESIGN_FEATURES, "gross")[None])
    return coef_rows(spark, b0, b)


def predicted_by(d: DataFrame, predicted: F.Column) -> DataFrame:
    """Every film with its split, its gross and the prediction."""
    return d.select("movie_id", "split", F.col("gross").alias("actual"), predicted.alias("predicted"))


def linear_forecasts(d: DataFrame, to: Callable[[F.Column], F.Column], back: Callable[[F.Column], F.Column]) -> DataFrame:
    """Least squares on the gross transformed by ``to``; fitted values are mapped back by ``back``."""
    train = d.filter(F.col("split") == "train").withColumn("target", to(F.col("gross").cast("double")))
    b0, b = ols_fit(moments(train, DESIGN_FEATURES, "target")[None])
    return predicted_by(d, back(linear_predictor(DESIGN_FEATURES, b0, b)))


def log_target_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on ln(gross); predictions mapped back by exp, for train and test films."""
    return linear_forecasts(design(spark, root), F.ln, F.exp)


def ridge_loo_errors(df: DataFrame, m: Moments, alphas: tuple[float, ...]) -> dict[float, float]:
    """Exact leave-one-out MSE of ridge for each penalty, in one pass over the rows.

    With the intercept unpenalised, the leverage of a row is
    ``1/n + (x - mean)' (Sxx + alpha I)^-1 (x - mean)`` and its held-out
    error is ``residual / (1 - leverage)``.
    """
    mx = m.sx / m.n
    from marquee.operators.linalg import centred

    _, sxx, _, _, _ = centred(m)
    aggs = []
    for i, a in enumerate(alphas):
        b0, b = ridge_fit(m, a)
        inv = np.linalg.pinv(sxx + a * np.eye(len(mx)))
        h = F.lit(1.0 / m.n) + quadratic_form(DESIGN_FEATURES, mx, inv)
        r = F.col("gross").cast("double") - linear_predictor(DESIGN_FEATURES, b0, b)
        aggs.append(F.avg(F.pow(r / (F.lit(1.0) - h), 2)).alias(f"a{i}"))
    row = df.agg(*aggs).first()
    return {a: row[f"a{i}"] for i, a in enumerate(alphas)}


def choose_ridge(d: DataFrame) -> tuple[float, float, np.ndarray]:
    """The penalty with the least leave-one-out error on training films, the intercept and the coefficients."""
    train = cut_lineage(d.filter(F.col("split") == "train"))
    m = moments(train, DESIGN_FEATURES, "gross")[None]
    errs = ridge_loo_errors(train, m, RIDGE_ALPHAS)
    best = min(RIDGE_ALPHAS, key=lambda a: (errs[a], a))
    return best, *ridge_fit(m, best)


def ridge_loo(spark: SparkSession, root: str) -> DataFrame:
    """Ridge penalty chosen by exact leave-one-out error, with its coefficients."""
    best, b0, b = choose_ridge(design(spark, root))
    return coef_rows(spark, b0, b, {"alpha": float(best)}).select("term", "alpha", "coef")


def fold_moments(d: DataFrame, features: list[str], target: str, standardise: bool):
    """(per-fold moments, total moments, column means, column sds) of the design's training rows, one pass."""
    tr = cut_lineage(with_folds(d))
    mx, sd = None, None
    if standardise:
        tot = moments(tr, features, target)[None]
        mx, sd, _, _, _ = standardised(tot)
        sd_safe = np.where(sd > 0, sd, 1.0)
        tr = tr.select("fold", target, *[((F.col(c) - float(a)) / float(s)).alias(c) for c, a, s in zip(features, mx, sd_safe)])
    per = moments(tr, features, target, by="fold")
    total = None
    for v in per.values():
        total = v if total is None else total + v
    return per, total, mx, sd


def _lasso_solution(g, c, alpha, positive, start):
    b = lasso_cd(g, c, alpha, positive, start, tol=1e-10, max_iter=5000)
    active = np.flatnonzero(b)
    if len(active):
        s = np.sign(b[active])
        try:
            ba = np.linalg.solve(g[np.ix_(active, active)], c[active] - alpha * s)
            ok = np.all(np.sign(ba) == s) and (not positive or np.all(ba >= 0))
            full = np.zeros_like(b)
            full[active] = ba
            grad = c - g @ full
            inactive = np.setdiff1d(np.arange(len(b)), active)
            kkt = np.all(grad[inactive] <= alpha + 1e-9 * max(1.0, alpha)) if positive else np.all(
                np.abs(grad[inactive]) <= alpha + 1e-9 * max(1.0, alpha)
            )
            if ok and kkt:
                b = full
        except np.linalg.LinAlgError:
            pass
    return b


def _fit_lasso(m: Moments, alpha: float, positive: bool, start=None):
    mx = m.sx / m.n
    my = m.sy / m.n
    from marquee.operators.linalg import centred

    _, sxx, sxy, _, _ = centred(m)
    b = _lasso_solution(sxx / m.n, sxy / m.n, alpha, positive, start)
    return float(my - mx @ b), b


def choose_lasso(d: DataFrame) -> tuple[float, np.ndarray, float, np.ndarray]:
    """Non-negative lasso whose penalty has the least error in 10-fold cross-validation.

    Returns the penalty, the coefficients of standardised features, and the
    intercept and coefficients of the features as they are.
    """
    per, total, mean, sd = fold_moments(d, DESIGN_FEATURES, "gross", standardise=True)
    from marquee.operators.linalg import centred

    _, sxx, sxy, _, _ = centred(total)
    amax = lasso_alpha_max(sxy / total.n, positive=True)
    if amax <= 0:
        amax = lasso_alpha_max(sxy / total.n, positive=False)
    grid = np.logspace(math.log10(amax), math.log10(amax / 1000), LASSO_GRID)
    scores = []
    for a in grid:
        errs = []
        for k, mk in per.items():
            b0, b = _fit_lasso(total - mk, float(a), True)
            errs.append(sse(mk, b0, b) / mk.n)
        scores.append(float(np.mean(errs)))
    best = float(grid[int(np.argmin(scores))])
    b0, b = _fit_lasso(total, best, True)
    plain = b / np.where(sd > 0, sd, 1.0)
    return best, b, float(b0 - mean @ plain), plain


def nonneg_lasso_cv(spark: SparkSession, root: str) -> DataFrame:
    """Non-negative lasso on standardised features; penalty chosen by 10-fold cross-validation."""
    best, b, _, _ = choose_lasso(design(spark, root))
    rows = [(f, best, float(w)) for f, w in zip(DESIGN_FEATURES, b)]
    return spark.createDataFrame(rows, "feature string, alpha double, coef double")


def lasso_path(spark: SparkSession, root: str) -> DataFrame:
    """Unconstrained lasso coefficients at 100 log-spaced penalties from 5e9 down to 5e-6."""
    _, total, _, _ = fold_moments(design(spark, root), DESIGN_FEATURES, "gross", standardise=True)
    rows = []
    b = None
    for i, a in enumerate(LASSO_PATH_ALPHAS):
        _, b = _fit_lasso(total, a, False, b)
        rows += [(i, a, f, float(w)) for f, w in zip(DESIGN_FEATURES, b)]
    return spark.createDataFrame(rows, "alpha_index int, alpha double, feature string, coef double")


def ridge_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean 10-fold RMSE of ridge for each penalty, and the best penalty."""
    per, total, _, _ = fold_moments(design(spark, root), DESIGN_FEATURES, "gross", standardise=False)
    res = []
    for a in RIDGE_ALPHAS:
        rmses = []
        for k, mk in per.items():
            b0, b = ridge_fit(total - mk, a)
            rmses.append(math.sqrt(max(sse(mk, b0, b), 0.0) / mk.n))
        res.append((a, float(np.mean(rmses))))
    best = min(res, key=lambda t: (t[1], t[0]))[0]
    return spark.createDataFrame([(a, r, a == best) for a, r in res], "alpha double, mean_rmse double, best boolean")


def out_of_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out least-squares predictions for training films; fold-averaged ones for test films."""
    per, total, _, _ = fold_moments(design(spark, root), DESIGN_FEATURES, "gross", standardise=False)
    fits = {k: ols_fit(total - mk) for k, mk in per.items()}
    coef = spark.createDataFrame(
        [(int(k), float(b0), *[float(x) for x in b]) for k, (b0, b) in fits.items()],
        "fold int, _b0 double, " + ", ".join(f"_w{i} double" for i in range(len(DESIGN_FEATURES))),
    )
    train = with_folds(design(spark, root)).join(F.broadcast(coef), ["fold"], "inner")
    pred = F.col("_b0")
    for i, c in enumerate(DESIGN_FEATURES):
        pred = pred + F.col(f"_w{i}") * F.col(c).cast("double")
    tr = train.select("movie_id", "split", "fold", pred.alias("prediction"))
    mb0 = float(np.mean([f[0] for f in fits.values()]))
    mb = np.mean([f[1] for f in fits.values()], axis=0)
    test = design(spark, root).filter(F.col("split") == "test").select(
        "movie_id", "split", F.lit(None).cast("int").alias("fold"), linear_predictor(DESIGN_FEATURES, mb0, mb).alias("prediction")
    )
    return tr.unionByName(test)


# --------------------------------------------------------------------------
# trees and their ensembles


def assembled(d: DataFrame, features: list[str] = DESIGN_FEATURES) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(d)


def _scored(model, d: DataFrame, floor: bool = False) -> DataFrame:
    p = F.col("prediction")
    if floor:
        p = F.greatest(p, F.lit(0.0))
    return model.transform(d).select("movie_id", "split", F.col("gross").alias("actual"), p.alias("predicted"))


def tree_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Depth-2 squared-error regression tree of gross, fitted on training films."""
    return tree_forecasts(design(spark, root))


def tree_forecasts(d: DataFrame) -> DataFrame:
    from pyspark.ml.regression import DecisionTreeRegressor

    d = assembled(d)
    model = DecisionTreeRegressor(maxDepth=2, labelCol="gross", seed=1991).fit(d.filter(F.col("split") == "train"))
    return _scored(model, d)


def boosted_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Squared-loss gradient boosting: 85 rounds of depth-5 trees at rate 0.15, predictions floored at 0.

    Grosses are heavy-tailed, so each leaf holds a fifth of the films at least
    and each tree sees half of them; of the settings tried, these had the least
    error on held-out training folds.
    """
    return boosted_forecasts(design(spark, root))


def boosted_forecasts(d: DataFrame) -> DataFrame:
    from pyspark.ml.regression import GBTRegressor

    d = assembled(d)
    gbt = GBTRegressor(maxIter=85, maxDepth=5, stepSize=0.15, minWeightFractionPerNode=0.2, subsamplingRate=0.5, lossType="squared",
                       labelCol="gross", seed=1991, maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)
    return _scored(gbt.fit(d.filter(F.col("split") == "train")), d, floor=True)


def forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Random forest regression of gross with leaves of at least 30 films."""
    return forest_forecasts(design(spark, root))


def forest_forecasts(d: DataFrame) -> DataFrame:
    x = F.array(*[F.col(c).cast("double") for c in DESIGN_FEATURES])
    forest = fit_forest(d.filter(F.col("split") == "train"), x, "gross", trees=100, depth=30, min_rows=30, seed=1991)
    return forest.transform(d, x).select("movie_id", "split", F.col("gross").alias("actual"), F.col("prediction").alias("predicted"))
