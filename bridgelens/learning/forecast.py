"""Forecast retention beyond the observed months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.models.retention import OFFSET, is_observed
from bridgelens.settings import DEFAULTS, Settings


def fit_decay_curves(
    retention_matrix: DataFrame, settings: Settings = DEFAULTS, months: int = 24
) -> DataFrame:
    """Fit a power law to each segment of the retention matrix, and evaluate it for `months`.

    The fit is least squares of log retention on log offset, weighted by cohort size. It excludes
    the bridge month and segments observed at fewer than two offsets.
    """
    offset = F.col(OFFSET)
    weight = F.col("cohort_size")
    x = F.log(offset)
    y = F.log(F.col("active_users") / weight)

    def mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    slope = F.try_divide(
        mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) * mean(x)
    )
    return (
        retention_matrix.filter((offset >= 1) & is_observed(settings))
        .groupBy("user_segment")
        .agg(
            F.count("*").alias("point_count"),
            (mean(y) - slope * mean(x)).alias("intercept"),
            slope.alias("slope"),
            (F.min(offset) < F.max(offset)).alias("determined"),
        )
        .filter("determined")
        .withColumn(OFFSET, F.explode(F.sequence(F.lit(1), F.lit(months))))
        .select("user_segment", OFFSET, "point_count", "intercept", "slope")
        .withColumn(
            "predicted_rate", 100 * F.exp(F.col("intercept") + F.col("slope") * x)
        )
    )
