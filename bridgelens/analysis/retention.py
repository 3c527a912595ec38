"""Retention analyses that complement the published retention matrix."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight
from bridgelens.functions.labels import ALL
from bridgelens.functions.measures import sum_counts, percent, integer_divide
from bridgelens.models import retention, users
from bridgelens.models.retention import RETENTION_GRAIN, OFFSET
from bridgelens.models.staging import with_bucket
from bridgelens.models.users import COHORT_AND_SEGMENT
from bridgelens.operators.rows import first_per_key
from bridgelens.settings import DEFAULTS, Settings

_WEEK_MICROS = 7 * 86_400 * 10**6


def compute_streak_retention(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the bridgers active in every month from their cohort month through each offset."""
    rate = percent(F.col("streak_users"), F.col("cohort_size"))
    counts = retention.compute_retention_counts(bridgers, transactions, settings)
    return counts.select(
        *RETENTION_GRAIN, "cohort_size", "streak_users", rate.alias("streak_rate")
    )


def build_retention_heatmap(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the retention triangle, with one column per offset and subtotal rows labelled All.

    Each column includes only the cohorts that have reached that offset, so that recent cohorts
    do not bias the pooled rates downward.
    """

    def retention_rate(offset: int) -> Column:
        is_eligible = F.col("observed") & (F.col(OFFSET) == offset)
        return percent(
            sum_counts("active_users", is_eligible),
            sum_counts("cohort_size", is_eligible),
        )

    return (
        retention.compute_retention_counts(bridgers, transactions, settings)
        .withColumn("observed", retention.is_observed(settings))
        .cube(*COHORT_AND_SEGMENT)
        .agg(
            sum_counts("cohort_size", F.col(OFFSET) == 0).alias("cohort_size"),
            *(
                retention_rate(offset).alias(f"month_{offset}")
                for offset in range(settings.horizon + 1)
            ),
        )
        .fillna(ALL, COHORT_AND_SEGMENT)
    )


def _filter_since_first_deposit(
    bridgers: DataFrame, transactions: DataFrame
) -> DataFrame:
    bridger_txs = users.join_on_sender(
        transactions, bridgers, ["first_bridge_timestamp"]
    )
    return bridger_txs.filter(F.col("block_time") >= F.col("first_bridge_timestamp"))


def compute_weekly_retention(
    bridgers: DataFrame, transactions: DataFrame, weeks: int = 52
) -> DataFrame:
    """Compute retention by calendar-week cohort, counting weeks from each wallet's first deposit."""
    first_deposit_time = F.col("first_bridge_timestamp")
    cohort_week = F.trunc(F.to_date(first_deposit_time), "week").alias("cohort_week")
    elapsed_micros = F.unix_micros("block_time") - F.unix_micros(first_deposit_time)
    active_counts = (
        _filter_since_first_deposit(bridgers, transactions)
        .withColumn("week_no", integer_divide(elapsed_micros, _WEEK_MICROS).cast("int"))
        .filter(F.col("week_no") <= weeks)
        .groupBy(cohort_week, "week_no")
        .agg(F.count_distinct("user_address").alias("active_users"))
    )
    cohort_sizes = bridgers.groupBy(cohort_week).agg(F.count("*").alias("cohort_size"))
    rate = percent(F.col("active_users"), F.col("cohort_size")).alias("retention_rate")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_no", "cohort_size", "active_users", rate
    )


def compute_retention_by_first_bucket(
    bridgers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention by the activity bucket of each bridger's first transaction after bridging.

    Bridgers with no such transaction are labelled "None".
    """
    order_by = ["block_time", "tx_hash"]
    bridger_txs = _filter_since_first_deposit(bridgers, transactions)
    bridger_txs = bridger_txs.select("user_address", *order_by, "function_name")
    first_txs = with_bucket(
        first_per_key(bridger_txs, ["user_address"], order_by), settings
    )
    observed_users = F.count("*")
    active_users = F.count_if(F.array_contains("offsets", F.col(OFFSET)))
    return (
        retention.with_offsets(bridgers, transactions, settings)
        .join(first_txs, "user_address", "left")
        .withColumn(OFFSET, F.explode(retention.all_offsets(settings, first=1)))
        .filter(retention.is_observed(settings))
        .groupBy(
            F.coalesce("activity_bucket", F.lit("None")).alias("first_bucket"), OFFSET
        )
        .agg(
            observed_users.alias("observed_users"),
            active_users.alias("active_users"),
            percent(active_users, observed_users).alias("retention_rate"),
        )
    )


def compute_retention_restatement(
    deposits: DataFrame,
    transactions: DataFrame,
    reported_on: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare retention as known on `reported_on` with the figures restated for late-arriving rows."""
    settings = replace(settings, end_date=reported_on)
    occurred_before_report = F.col("block_time") < midnight(reported_on)
    loaded_before_report = F.col("loaded_at") < midnight(reported_on)

    def build_snapshot(prefix: str, condition: Column) -> DataFrame:
        bridgers = users.build_bridgers(deposits.filter(condition), settings)
        return retention.compute_retention_counts(
            bridgers, transactions.filter(condition), settings
        ).select(
            *RETENTION_GRAIN,
            F.col("cohort_size").alias(f"{prefix}_size"),
            F.col("active_users").alias(f"{prefix}_active"),
        )

    def has_changed(metric: str) -> Column:
        return F.col(f"reported_{metric}") != F.col(f"final_{metric}")

    return (
        build_snapshot("reported", occurred_before_report & loaded_before_report)
        .join(build_snapshot("final", occurred_before_report), RETENTION_GRAIN, "full")
        .fillna(0)
        .filter(F.greatest("reported_active", "final_active") > 0)
        .select(
            *RETENTION_GRAIN,
            "reported_size",
            "final_size",
            "reported_active",
            "final_active",
        )
        .withColumn("restated", has_changed("size") | has_changed("active"))
    )
