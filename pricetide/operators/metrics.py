"""Error metrics of forecasts and classifiers, each one aggregate per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smallest positive double step, the floor of the divisor in ``mape``.
EPSILON = 2.220446049250313e-16


def regression_metrics(df: DataFrame, group_cols: list[str], prediction: str, actual: str, *further: Column) -> DataFrame:
    """rows, rmse, mse, mae, mape and mape_actual per group, and any ``further`` named aggregates.

    ``mape`` divides by the prediction (floored at EPSILON), kept so figures stay
    comparable with earlier reports; ``mape_actual`` is the usual fraction over the
    actual value.
    """
    p, a = F.col(prediction), F.col(actual)
    err = p - a
    out = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.greatest(F.abs(p), F.lit(EPSILON))).alias("mape"),
        F.avg(F.abs(err) / F.abs(a)).alias("mape_actual"),
        *further,
    )
    return out.select(
        *group_cols,
        F.col("rows").cast("bigint"),
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
        "mape",
        "mape_actual",
        *out.columns[len(group_cols) + 5 :],
    )


def classification_metrics(df: DataFrame, label: str, probability_of_label: str, predicted: str) -> DataFrame:
    """Accuracy and mean cross-entropy of a classifier's outputs."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.avg((F.col(predicted) == F.col(label)).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(F.col(probability_of_label), F.lit(1e-15)))).alias("log_loss"),
    )
