"""Predict a call's activity bucket without using its signature, selector or contract."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight
from bridgelens.functions.kinds import is_call
from bridgelens.functions.measures import sum_counts
from bridgelens.models.staging import with_bucket
from bridgelens.operators.lineage import materialize
from bridgelens.operators.skew import salted_join
from bridgelens.settings import DEFAULTS, Settings

_GAS_STEPS_PER_DOUBLING = 6
# Pseudo-counts added to each shape's and each sender's counts, in proportion to the class priors.
_SMOOTHING = {"of_shape": 1.0, "of_sender": 4.0}


def _encode_call_features() -> Column:
    """Encode a call's `shape`: its log-scale gas bin and whether it sends ETH; -1 if unknown."""
    gas = F.col("gas_used_int")
    gas_bin = F.when(gas > 0, F.floor(F.log2(gas) * _GAS_STEPS_PER_DOUBLING)).otherwise(
        -1
    )
    sends_eth = F.coalesce((F.col("value_eth") > 0).cast("int"), F.lit(-1))
    return F.struct(gas_bin.alias("gas_step"), sends_eth.alias("pays"))


def predict_buckets(
    transactions: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each call's bucket from `cutoff` on, training on earlier calls with a function name.

    The model is naive Bayes with two features: the call's `shape` and its sender. Training only
    needs counts, so it takes two aggregations and no iteration. `confidence` is the posterior
    probability of the predicted bucket.
    """
    calls = with_bucket(transactions.filter(is_call()), settings).withColumn(
        "shape", _encode_call_features()
    )
    before_cutoff = F.col("block_time") < midnight(cutoff)
    training_df = calls.filter(before_cutoff & F.col("function_name").isNotNull())
    bucket = F.col("activity_bucket")

    shape_counts = materialize(training_df.groupBy("shape", bucket).count())
    totals = dict(sorted(shape_counts.groupBy(bucket).sum("count").collect()))
    if not totals:
        return _select_predictions(
            calls.filter(~before_cutoff), F.lit(None), F.lit(None)
        )
    priors = {label: total / sum(totals.values()) for label, total in totals.items()}

    by_shape = shape_counts.groupBy("shape").agg(
        F.array(*(sum_counts("count", bucket == label) for label in priors)).alias(
            "of_shape"
        )
    )
    by_sender = training_df.groupBy("from_address").agg(
        F.array(*(F.count_if(bucket == label) for label in priors)).alias("of_sender")
    )

    def compute_posterior_weight(index: int, prior: float) -> Column:
        shape_count, sender_count = (
            F.coalesce(F.get(counts_column, index), F.lit(0)) + smoothing * prior
            for counts_column, smoothing in _SMOOTHING.items()
        )
        return shape_count * sender_count / prior

    weights = [
        compute_posterior_weight(index, prior)
        for index, prior in enumerate(priors.values())
    ]
    # Safe to broadcast: a bigint spans 63 doublings, so there are only about a thousand shapes.
    scored_df = (
        salted_join(
            calls.filter(~before_cutoff),
            by_sender,
            ["from_address"],
            ["tx_hash"],
            "left",
        )
        .join(F.broadcast(by_shape), "shape", "left")
        .withColumns({"weights": F.array(*weights), "total_weight": sum(weights)})
    )
    max_weight = F.array_max("weights")
    prediction = F.element_at(
        F.lit(list(priors)), F.array_position("weights", max_weight).cast("int")
    )
    return _select_predictions(
        scored_df, prediction, max_weight / F.col("total_weight")
    )


def _select_predictions(
    calls: DataFrame, bucket: Column, confidence: Column
) -> DataFrame:
    return calls.select(
        "tx_hash",
        F.col("activity_bucket").alias("rule_bucket"),
        bucket.cast("string").alias("predicted_bucket"),
        confidence.cast("double").alias("confidence"),
    )
