"""Forecasts tested as they would have been used: by models that know earlier years only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.linalg import Moments, centred, moments
from marquee.plans.features import film_feature_matrix
from marquee.session import cut_lineage

#: A year is forecast once this many films of earlier years are known.
MIN_TRAIN_FILMS = 30

#: Predictors that may be missing, with a typical logged value, from which known ones are counted; missing ones are 0.
#: Each also tells whether it is known, so that the models learn what to assume.
GAPPY = {"budget_usd": 16.0, "runtime": 4.6, "trailers": 1.0, "actors_exp": 1.0}
COMPLETE = ("n_genres", "n_countries", "usa", "drama", "weekend")


def fit_shrunk(known: Moments, strength: float = 10.0) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of least squares on standardised features, drawn towards 0 as by ``strength`` films."""
    mean, sxx, sxy, mean_y, _ = centred(known)
    spread = np.sqrt(np.maximum(np.diag(sxx) / known.n, 0.0))
    varied = spread > 1e-6
    s = spread[varied]
    coefficients = np.zeros(len(mean))
    system = sxx[np.ix_(varied, varied)] / np.outer(s, s) + strength * np.eye(len(s))
    coefficients[varied] = np.linalg.solve(system, sxy[varied] / s) / s
    return coefficients, mean_y - float(coefficients @ mean)


def backtest_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Every film's gross as forecast from the films of earlier years alone, beside the actual one.

    The films are summed up once per year. The model of a year follows from the
    sums of all years before it, so that many models cost one pass over the
    films. They predict the logged gross, within the range of four standard
    deviations around its mean.
    """
    films = film_feature_matrix(spark, root).filter(F.col("year").isNotNull())
    names = [f"{c}_{part}" for c in GAPPY for part in ("value", "known")] + list(COMPLETE)
    values = []
    for c, typical in GAPPY.items():
        logged = F.when(F.col(c).isNotNull(), F.log1p(F.greatest(F.col(c), F.lit(0))) - typical)
        values += [F.coalesce(logged, F.lit(0.0)), F.col(c).isNotNull().cast("double")]
    values += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in COMPLETE]
    rows = films.select("movie_id", "year", "gross", F.log("gross").alias("y"), *[v.alias(n) for v, n in zip(values, names)])
    rows = cut_lineage(rows)

    models, known = [], None
    for year, of_year in sorted(moments(rows, names, "y", by="year").items()):
        if known is not None and known.n >= MIN_TRAIN_FILMS:
            coefficients, intercept = fit_shrunk(known)
            mean_y, reach = known.sy / known.n, 4 * np.sqrt(max(known.syy / known.n - (known.sy / known.n) ** 2, 0.0))
            models.append((year, coefficients.tolist(), intercept, float(mean_y - reach), float(mean_y + reach), int(known.n)))
        known = of_year if known is None else known + of_year
    schema = "year int, coefficients array<double>, intercept double, lowest double, highest double, train_films bigint"
    by_year = F.broadcast(spark.createDataFrame(models, schema))  # one row per year
    logged = F.col("intercept") + sum(F.col(n) * F.col("coefficients")[i] for i, n in enumerate(names))
    predicted = F.exp(F.greatest("lowest", F.least("highest", logged)))
    return rows.join(by_year, ["year"], "inner").select("movie_id", "year", F.col("gross").alias("actual"), predicted.alias("predicted"), "train_films")
