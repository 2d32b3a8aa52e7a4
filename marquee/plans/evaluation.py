"""Evaluation reports, shown on the naive forecast that predicts gross by budget.

The parsed budget in US dollars is the simplest pre-release forecast of
gross; every report here scores it, and the same operators score the model
forecasts of the modelling jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import GROSS_BAND_EDGES, REPORT_BAND_EDGES, bin_left_closed, bin_right_closed
from marquee.operators.evaluation import accuracy_summary, class_report as class_report_of, count_table, regression_metrics, residuals
from marquee.plans.features import FILM_FEATURES_CTE, _BAND_SQL, _SPLIT_SQL, film_feature_matrix, split_column

REPORT_BANDS = list(range(len(REPORT_BAND_EDGES) + 1))
GROSS_BANDS = list(range(len(GROSS_BAND_EDGES) + 1))
# Gross bands whose errors are reported separately: the two lowest.
LOW_BANDS = (0, 1)


def naive_scored(spark: SparkSession, root: str) -> DataFrame:
    """Films with a budget: actual gross and the budget as the predicted gross (doubles)."""
    f = film_feature_matrix(spark, root).filter(F.col("budget_usd").isNotNull())
    return f.select("movie_id", F.col("gross").cast("double").alias("actual"), F.col("budget_usd").cast("double").alias("predicted"))


_S_SQL = ", s AS (SELECT movie_id, CAST(gross AS DOUBLE) AS actual, CAST(budget_usd AS DOUBLE) AS predicted FROM ffm WHERE budget_usd IS NOT NULL)\n"


def budget_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and MAPE of the budget used as a forecast of gross."""
    return regression_metrics(naive_scored(spark, root))


BUDGET_FORECAST_METRICS_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + """
SELECT count(*) AS n, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse, avg(abs(predicted - actual)) AS mae,
       avg(abs(predicted - actual) / actual) AS mape FROM s"""


def forecast_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Signed, absolute and squared error per film of the budget forecast."""
    return residuals(naive_scored(spark, root)).select("movie_id", "actual", "predicted", "error", "abs_error", "sq_error")


FORECAST_RESIDUALS_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + """
SELECT movie_id, actual, predicted, predicted - actual AS error, abs(predicted - actual) AS abs_error,
       (predicted - actual) * (predicted - actual) AS sq_error FROM s"""

_RB = "CAST(CASE WHEN {x} <= 1e6 THEN 0 WHEN {x} <= 1e7 THEN 1 WHEN {x} <= 5e7 THEN 2 WHEN {x} <= 1e8 THEN 3 ELSE 4 END AS INTEGER)"
_LB = "CAST(CASE WHEN {x} < 1e6 THEN 0 WHEN {x} < 1e7 THEN 1 WHEN {x} < 5e7 THEN 2 WHEN {x} < 1e8 THEN 3 ELSE 4 END AS INTEGER)"
_GB = "CAST(CASE WHEN {x} <= 1000000 THEN 0 WHEN {x} <= 10000000 THEN 1 WHEN {x} <= 100000000 THEN 2 ELSE 3 END AS INTEGER)"


def rmse_by_actual_band(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the budget forecast per right-closed band of the actual gross."""
    s = naive_scored(spark, root).withColumn("band", bin_right_closed("actual", REPORT_BAND_EDGES))
    err = F.col("predicted") - F.col("actual")
    return s.groupBy("band").agg(F.count(F.lit(1)).alias("films"), F.sqrt(F.avg(err * err)).alias("rmse"))


RMSE_BY_ACTUAL_BAND_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + f"""
SELECT {_RB.format(x='actual')} AS band, count(*) AS films, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse
FROM s GROUP BY 1"""


def error_band_table(spark: SparkSession, root: str) -> DataFrame:
    """5 by 5 counts of actual-gross band against absolute-error band."""
    s = residuals(naive_scored(spark, root)).select(
        bin_right_closed("actual", REPORT_BAND_EDGES).alias("actual_band"),
        bin_left_closed("abs_error", REPORT_BAND_EDGES).alias("error_band"),
    )
    return count_table(s, "actual_band", "error_band", REPORT_BANDS, REPORT_BANDS)


_GRID5 = "g AS (SELECT a.range AS a, b.range AS b FROM range(0, 5) a, range(0, 5) b)"

ERROR_BAND_TABLE_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + f""", {_GRID5},
c AS (SELECT {_RB.format(x='actual')} AS a, {_LB.format(x='abs(predicted - actual)')} AS b, count(*) AS n FROM s GROUP BY 1, 2)
SELECT CAST(g.a AS INTEGER) AS actual_band, CAST(g.b AS INTEGER) AS error_band, CAST(coalesce(c.n, 0) AS BIGINT) AS films
FROM g LEFT JOIN c ON g.a = c.a AND g.b = c.b"""


def prediction_band_table(spark: SparkSession, root: str) -> DataFrame:
    """5 by 5 counts of actual band against predicted band (both right-closed)."""
    s = naive_scored(spark, root).select(
        bin_right_closed("actual", REPORT_BAND_EDGES).alias("actual_band"),
        bin_right_closed("predicted", REPORT_BAND_EDGES).alias("predicted_band"),
    )
    return count_table(s, "actual_band", "predicted_band", REPORT_BANDS, REPORT_BANDS)


PREDICTION_BAND_TABLE_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + f""", {_GRID5},
c AS (SELECT {_RB.format(x='actual')} AS a, {_RB.format(x='predicted')} AS b, count(*) AS n FROM s GROUP BY 1, 2)
SELECT CAST(g.a AS INTEGER) AS actual_band, CAST(g.b AS INTEGER) AS predicted_band, CAST(coalesce(c.n, 0) AS BIGINT) AS films
FROM g LEFT JOIN c ON g.a = c.a AND g.b = c.b"""


def naive_bands(spark: SparkSession, root: str) -> DataFrame:
    s = naive_scored(spark, root)
    return s.select(
        bin_right_closed("actual", GROSS_BAND_EDGES).alias("true_band"),
        bin_right_closed("predicted", GROSS_BAND_EDGES).alias("predicted_band"),
    )


def band_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the budget band as a prediction of the gross band, and errors in the lowest bands."""
    return accuracy_summary(naive_bands(spark, root), "true_band", "predicted_band", LOW_BANDS)


_NB = f", nb AS (SELECT {_GB.format(x='actual')} AS t, {_GB.format(x='predicted')} AS p FROM s)\n"

BAND_ACCURACY_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + _NB + """
SELECT count(*) AS films, count(*) FILTER (WHERE t = p) AS correct,
       (count(*) FILTER (WHERE t = p)) / count(*) AS accuracy, 1 - (count(*) FILTER (WHERE t = p)) / count(*) AS error_rate,
       count(*) FILTER (WHERE t <> p AND t IN (0, 1)) AS low_band_errors FROM nb"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every (true band, predicted band) pair for the budget-band prediction."""
    return count_table(naive_bands(spark, root), "true_band", "predicted_band", GROSS_BANDS, GROSS_BANDS)


CONFUSION_MATRIX_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + _NB + """,
g AS (SELECT a.range AS a, b.range AS b FROM range(0, 4) a, range(0, 4) b),
c AS (SELECT t, p, count(*) AS n FROM nb GROUP BY 1, 2)
SELECT CAST(g.a AS INTEGER) AS true_band, CAST(g.b AS INTEGER) AS predicted_band, CAST(coalesce(c.n, 0) AS BIGINT) AS films
FROM g LEFT JOIN c ON g.a = c.t AND g.b = c.p"""


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per gross band for the budget-band prediction."""
    return class_report_of(confusion_matrix(spark, root), "true_band", "predicted_band", GROSS_BANDS)


CLASS_REPORT_SQL = "WITH " + FILM_FEATURES_CTE + _S_SQL + _NB + """,
b AS (SELECT range AS band FROM range(0, 4)),
r AS (SELECT b.band, count(nb.t) FILTER (WHERE nb.t = b.band) AS support,
        count(nb.t) FILTER (WHERE nb.t = b.band AND nb.p = b.band) AS tp,
        count(nb.t) FILTER (WHERE nb.p = b.band) AS predicted FROM b, nb GROUP BY b.band),
pr AS (SELECT band, support, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM r)
SELECT CAST(band AS INTEGER) AS band, CAST(support AS BIGINT) AS support, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr"""


def decode_by_class_mean(train: DataFrame, scored: DataFrame, label: str, target: str, predicted: str) -> DataFrame:
    """Attach ``decoded``: the mean training target of the predicted class (null if unseen)."""
    means = train.groupBy(F.col(label).alias(predicted)).agg(F.avg(target).alias("decoded"))
    return scored.join(means, [predicted], "left")


def band_mean_decode(spark: SparkSession, root: str) -> DataFrame:
    """Test films' budget band decoded to dollars as the mean training gross of that band."""
    f = film_feature_matrix(spark, root).withColumn("split", split_column("movie_id"))
    f = f.withColumn("band", bin_right_closed("gross", GROSS_BAND_EDGES))
    train = f.filter(F.col("split") == "train")
    test = f.filter(F.col("split") == "test").select(
        "movie_id", F.coalesce(bin_right_closed("budget_usd", GROSS_BAND_EDGES), F.lit(0)).alias("predicted_band"),
        F.col("gross").alias("actual"),
    )
    return decode_by_class_mean(train, test, "band", "gross", "predicted_band").select(
        "movie_id", "predicted_band", "decoded", "actual"
    )


BAND_MEAN_DECODE_SQL = "WITH " + FILM_FEATURES_CTE + f""",
f AS (SELECT *, {_SPLIT_SQL} AS split, {_BAND_SQL} AS band FROM ffm),
m AS (SELECT band, avg(gross) AS decoded FROM f WHERE split = 'train' GROUP BY band),
t AS (SELECT movie_id, CASE WHEN budget_usd IS NULL THEN 0 ELSE {_GB.format(x='budget_usd')} END AS predicted_band, gross AS actual FROM f WHERE split = 'test')
SELECT t.movie_id, CAST(t.predicted_band AS INTEGER) AS predicted_band, m.decoded, t.actual FROM t LEFT JOIN m ON t.predicted_band = m.band"""
