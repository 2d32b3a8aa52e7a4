"""Forecast and classifier evaluation as single aggregations over scored rows.

Scored rows carry ``actual`` and ``predicted`` (doubles) or ``label`` and
``prediction`` (band numbers). Every report is one ``groupBy``; full grids
of classes are joined in so empty cells appear as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, RMSE, MAE and MAPE (as a fraction) in one pass."""
    err = F.col(predicted) - F.col(actual)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.try_divide(F.abs(err), F.col(actual))).alias("mape"),
    )


def residuals(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Signed, absolute and squared error per row, in doubles."""
    err = F.col(predicted).cast("double") - F.col(actual).cast("double")
    return scored.withColumn("error", err).withColumn("abs_error", F.abs(err)).withColumn("sq_error", err * err)


def grid(spark, classes_a: Sequence[int], classes_b: Sequence[int], a: str, b: str) -> DataFrame:
    return spark.createDataFrame([(x, y) for x in classes_a for y in classes_b], f"{a} int, {b} int")


def count_table(scored: DataFrame, a: str, b: str, classes_a: Sequence[int], classes_b: Sequence[int], name: str = "films") -> DataFrame:
    """Counts for every (a, b) pair of the given classes, 0 where none."""
    counts = scored.groupBy(a, b).agg(F.count(F.lit(1)).alias(name))
    g = grid(scored.sparkSession, classes_a, classes_b, a, b)
    return g.join(counts, [a, b], "left").select(a, b, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))


def accuracy_summary(scored: DataFrame, label: str, prediction: str, low_classes: Sequence[int]) -> DataFrame:
    """films, correct, accuracy, error rate, and wrong predictions among ``low_classes``."""
    ok = F.col(label) == F.col(prediction)
    s = scored.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(ok).alias("correct"),
        F.count_if(~ok & F.col(label).isin(list(low_classes))).alias("low_band_errors"),
    )
    acc = F.try_divide(F.col("correct").cast("double"), F.col("films").cast("double"))
    return s.select(
        "films", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error_rate"), "low_band_errors"
    )


def class_report(confusion: DataFrame, label: str, prediction: str, classes: Sequence[int], count: str = "films") -> DataFrame:
    """Precision, recall, F1 and support per class from a full confusion table; 0 when undefined."""
    per_true = confusion.groupBy(label).agg(
        F.sum(count).alias("support"), F.sum(F.when(F.col(label) == F.col(prediction), F.col(count)).otherwise(0)).alias("tp")
    )
    per_pred = confusion.groupBy(F.col(prediction).alias(label)).agg(F.sum(count).alias("predicted"))
    j = per_true.join(per_pred, [label], "inner")
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    out = j.select(F.col(label).alias("band"), F.col("support").cast("long"), p.alias("precision"), r.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)
