"""Predict which bridgers will churn."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight
from bridgelens.functions.measures import sum_counts
from bridgelens.models.users import with_user_address
from bridgelens.operators.lineage import materialize_measured
from bridgelens.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

_TRAINING_SNAPSHOTS = 3
_RECENT_DAYS = (14, 45, 120)
# Days of inactivity imputed for a wallet with no transactions.
_NEVER_ACTIVE_SENTINEL = 1_000


def predict_churn(
    deposits: DataFrame,
    transactions: DataFrame,
    cutoff: date,
    settings: Settings = DEFAULTS,
    months: int = 3,
) -> DataFrame:
    """Predict the probability that each bridger sends no transactions for `months` from `cutoff`.

    A logistic regression is trained on earlier snapshots whose label windows end by the cutoff.
    Later rows only populate `churned`, for model evaluation. If the training data lacks either
    class, the score falls back to a heuristic that increases with days of inactivity.
    """
    block_time = F.col("block_time")
    before_cutoff = block_time < midnight(cutoff)
    months_back = [0, *range(months, months + _TRAINING_SNAPSHOTS)]
    snapshot_dates = F.array(
        *(F.add_months(F.lit(cutoff), -offset) for offset in months_back)
    )
    past_deposits = deposits.filter(
        before_cutoff & (block_time >= midnight(settings.start_date))
    )

    is_training = F.col("snapshot") < cutoff
    label = F.col("label")
    examples, class_counts = materialize_measured(
        _build_feature_snapshots(
            past_deposits, transactions.filter(before_cutoff), snapshot_dates, months
        ),
        silent=F.count_if(is_training & (label == 1)),
        active=F.count_if(is_training & (label == 0)),
    )
    scoring_df = examples.filter(~is_training)
    if class_counts["silent"] and class_counts["active"]:
        probability = _fit_logistic_regression(examples.filter(is_training))
    else:
        log.warning(
            "the history before %s lacks an outcome; ranking by silence alone", cutoff
        )
        probability = F.col("silent_days") / (F.col("silent_days") + 30 * months)

    in_horizon = ~before_cutoff & (
        block_time < F.add_months(F.lit(cutoff), months).cast("timestamp")
    )
    retained_df = (
        with_user_address(transactions.filter(in_horizon))
        .groupBy("user_address")
        .count()
    )
    return scoring_df.join(retained_df, "user_address", "left").select(
        "user_address",
        F.col("count").isNull().alias("churned"),
        probability.alias("churn_probability"),
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over `inputs`."""
    features_df = examples.withColumn("features", array_to_vector(F.col("inputs")))
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(features_df)
    terms = (
        F.get("inputs", index) * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-(sum(terms) + model.intercept)))


def _build_feature_snapshots(
    deposits: DataFrame, transactions: DataFrame, snapshot_dates: Column, months: int
) -> DataFrame:
    """Build `inputs` and `label` (1 if churned) per snapshot and wallet that bridged before it."""
    age = F.col("age")
    before_snapshot = F.col("age") > 0

    def group_by_user_snapshot(df: DataFrame, daily_agg: Column) -> GroupedData:
        return (
            with_user_address(df)
            .groupBy("user_address", F.to_date("block_time").alias("day"))
            .agg(daily_agg)
            .withColumn("snapshot", F.explode(snapshot_dates))
            .withColumn("age", F.datediff("snapshot", "day"))
            .groupBy("user_address", "snapshot")
        )

    deposit_features = {
        "days_since_first_deposit": F.max(F.when(before_snapshot, age)),
        "days_since_last_deposit": F.min(F.when(before_snapshot, age)),
        "bridged_eth": F.sum(F.when(before_snapshot, F.col("eth"))),
    }
    activity_features = {
        "silent_days": F.min(F.when(before_snapshot, age)),
        "transactions": sum_counts("sent", before_snapshot),
        "active_days": F.count_if(before_snapshot),
        **{
            f"active_days_of_{days}": F.count_if(before_snapshot & (age <= days))
            for days in _RECENT_DAYS
        },
    }
    wallets = group_by_user_snapshot(deposits, F.sum("value_eth").alias("eth")).agg(
        *(expr.alias(name) for name, expr in deposit_features.items())
    )
    activity = group_by_user_snapshot(transactions, F.count("*").alias("sent")).agg(
        *(expr.alias(name) for name, expr in activity_features.items()),
        F.bool_or(
            ~before_snapshot & (F.col("day") < F.add_months("snapshot", months))
        ).alias("returns"),
    )
    features = (
        F.greatest(F.col(name).cast("double"), F.lit(0.0))
        for name in (*deposit_features, *activity_features)
    )
    return (
        wallets.dropna(subset="days_since_first_deposit")
        .join(activity, ["user_address", "snapshot"], "left")
        .withColumn(
            "silent_days", F.coalesce("silent_days", F.lit(_NEVER_ACTIVE_SENTINEL))
        )
        .select(
            "user_address",
            "snapshot",
            "silent_days",
            F.array(*map(F.log1p, features)).alias("inputs"),
            F.when(F.col("returns"), 0.0).otherwise(1.0).alias("label"),
        )
    )
