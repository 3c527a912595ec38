"""Queries that compute the models and their underlying metrics from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.models import activity, publish, retention, sessions, staging, users
from bridgelens.models.retention import RETENTION_GRAIN, OFFSET
from bridgelens.models.users import COHORT_AND_SEGMENT
from bridgelens.scratch import scratch_path
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset


def stage_deposits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deposits in the analysis window with analyst-facing column names.

    This is the starting point for SQL queries on deposits.
    """
    return staging.build_staged_deposits(Dataset(spark, data_dir).deposits, settings)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with analyst-facing column names.

    No date filter is applied because activity outside the analysis window also counts.
    """
    return staging.build_staged_transactions(Dataset(spark, data_dir).transactions)


def categorize_functions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each transaction an activity bucket based on its function signature.

    Buckets such as Swapping or NFT group thousands of functions into a few usage categories.
    """
    return staging.categorize_transactions(
        Dataset(spark, data_dir).transactions, settings
    )


def user_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bridger's cohort month, deposit count and volume.

    Wallets that first bridged in the same month can be compared at the same tenure.
    """
    return users.build_cohorts(Dataset(spark, data_dir).deposits, settings)


def segment_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bridger's segment, tier and volume rank.

    Large and small depositors behave differently, so most reports group by these dimensions.
    """
    return users.build_ranked_segments(Dataset(spark, data_dir).deposits, settings)


def volume_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank wallets by bridged volume within each cohort.

    Shows which wallets contribute to a cohort's total volume.
    """
    return segment_users(spark, data_dir, settings).select(
        "cohort_month", "volume_rank_in_cohort", "user_address", "total_bridged_eth"
    )


def monthly_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each sender's transactions, active days, recipients, ETH and failures by month.

    Engagement is measured at the wallet-month grain.
    """
    return activity.monthly_activity(Dataset(spark, data_dir).transactions, settings)


def activity_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the activity level of each wallet-month.

    Distinguishes minimally active wallets from heavy users.
    """
    monthly = monthly_activity(spark, data_dir, settings)
    return monthly.select(
        "user_address", "activity_month", "transaction_count", "activity_level"
    )


def lifetime_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sender's lifetime activity.

    Churn and engagement status are derived from these metrics.
    """
    return activity.aggregate_lifetime_activity(Dataset(spark, data_dir).transactions)


def _build_lifecycles(data: Dataset, settings: Settings) -> DataFrame:
    lifetime = activity.aggregate_lifetime_activity(data.transactions)
    return users.with_lifecycle(
        users.build_bridgers(data.deposits, settings), lifetime, settings
    )


def churn_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each bridger had churned by the as-of date.

    Identifies wallets for win-back campaigns without building the full user dimension.
    """
    lifecycles = _build_lifecycles(Dataset(spark, data_dir), settings)
    return lifecycles.select("user_address", "last_active_month", "is_churned")


def engagement_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bridger's engagement status.

    Statuses range from bridge-only wallets to retained whales.
    """
    lifecycles = _build_lifecycles(Dataset(spark, data_dir), settings)
    return lifecycles.select(
        "user_address", "user_segment", "active_months", "engagement_status"
    )


def user_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the user dimension, with one row of attributes per bridger.

    Other marts and dashboards join to it for cohort, segment and churn.
    """
    data = Dataset(spark, data_dir)
    segments = users.build_ranked_segments(data.deposits, settings)
    mart = users.user_dimension(
        segments, activity.aggregate_lifetime_activity(data.transactions), settings
    )
    return publish.publish_mart("user_dimension", mart, scratch_path(spark, "marts"))


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the retention mart, with monthly retention by cohort and segment.

    Measures whether wallets remain active after bridging.
    """
    data = Dataset(spark, data_dir)
    bridgers = users.build_bridgers(data.deposits, settings)
    mart = retention.build_retention_matrix(bridgers, data.transactions, settings)
    return publish.publish_mart("cohort_retention", mart, scratch_path(spark, "marts"))


def _retention_counts(data: Dataset, settings: Settings) -> DataFrame:
    bridgers = users.build_bridgers(data.deposits, settings)
    return retention.compute_retention_counts(bridgers, data.transactions, settings)


def cohort_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bridgers by cohort and segment.

    This is the denominator of every retention rate.
    """
    bridgers = users.build_bridgers(Dataset(spark, data_dir).deposits, settings)
    return bridgers.groupBy(*COHORT_AND_SEGMENT).agg(F.count("*").alias("cohort_size"))


def month0_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bridgers active in their cohort month by cohort and segment, omitting zero counts.

    Only these wallets can count as retained in later months.
    """
    counts = _retention_counts(Dataset(spark, data_dir), settings)
    month0_counts = counts.filter(
        (F.col(OFFSET) == 0) & (F.col("month0_active_users") > 0)
    )
    return month0_counts.select(*COHORT_AND_SEGMENT, "month0_active_users")


def activation_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bridgers active in their cohort month, excluding the bridge contract.

    This is the numerator of the activation rate.
    """
    counts = _retention_counts(Dataset(spark, data_dir), settings)
    activated_counts = counts.filter(
        (F.col(OFFSET) == 0) & (F.col("activated_users") > 0)
    )
    return activated_counts.select(*COHORT_AND_SEGMENT, "activated_users")


def returning_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each month offset, count bridgers active both in that month and in their cohort month.

    This is the numerator of the retention rate.
    """
    counts = _retention_counts(Dataset(spark, data_dir), settings)
    return counts.filter(F.col("active_users") > 0).select(
        *RETENTION_GRAIN, "active_users"
    )


def cumulative_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each offset N, count bridgers active in their cohort month and at least N later months.

    Unlike a streak, the active months do not need to be consecutive.
    """
    counts = _retention_counts(Dataset(spark, data_dir), settings)
    return counts.filter(F.col("month0_active_users") > 0).select(
        *RETENTION_GRAIN, "cumulative_users"
    )


def relative_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bridger's active months as offsets from its cohort month.

    Use this to drill down from a retention matrix cell to individual wallets.
    """
    data = Dataset(spark, data_dir)
    return retention.compute_relative_activity(
        users.build_bridgers(data.deposits, settings), data.transactions
    )


def activity_spans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each activated bridger's activity span and active month count.

    Few active months over a long span indicate an occasional user.
    """
    data = Dataset(spark, data_dir)
    bridgers = users.build_bridgers(data.deposits, settings)
    return retention.compute_activity_spans(bridgers, data.transactions, settings)


def enrich_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each transaction with its bucket and its sender's segment and tier.

    Use this to drill down from the bucket mart to individual transactions.
    """
    data = Dataset(spark, data_dir)
    bridgers = users.build_bridgers(data.deposits, settings)
    return activity.enrich_transactions(data.transactions, bridgers, settings)


def bucket_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transactions and distinct wallets by month, bucket, segment and tier.

    This is the bucket mart before monthly shares are added.
    """
    data = Dataset(spark, data_dir)
    bridgers = users.build_bridgers(data.deposits, settings)
    return activity.count_by_bucket(data.transactions, bridgers, settings)


def activity_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the bucket mart, with each bucket's counts and share of monthly transactions.

    Shows which usage categories drive chain activity for each wallet segment and tier.
    """
    data = Dataset(spark, data_dir)
    bridgers = users.build_bridgers(data.deposits, settings)
    mart = activity.build_activity_bucket_mart(data.transactions, bridgers, settings)
    return publish.publish_mart("activity_buckets", mart, scratch_path(spark, "marts"))


def tag_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag each deposit in the analysis window with its UTC hour and trading session.

    These are the detail rows underlying the session mart.
    """
    deposits = users.with_user_address(
        staging.filter_to_analysis_window(Dataset(spark, data_dir).deposits, settings)
    )
    return sessions.with_session(deposits).select(
        "tx_hash",
        "log_index",
        "user_address",
        "value_eth",
        F.hour("block_time").alias("hour_utc"),
        "trading_session",
    )


def session_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bridger's deposit count and ETH volume per trading session.

    This is the session mart before shares and the dominant session are added.
    """
    return sessions.compute_session_stats(
        staging.filter_to_analysis_window(Dataset(spark, data_dir).deposits, settings)
    )


def trading_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the session mart, which profiles each bridger's deposits by time of day.

    Wallets are anonymous, so time of day serves as a rough proxy for the owner's region.
    """
    mart = sessions.trading_sessions(Dataset(spark, data_dir).deposits, settings)
    return publish.publish_mart("trading_sessions", mart, scratch_path(spark, "marts"))


def materialize_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all ten models and return the model inventory.

    Refreshes the entire analytics layer in one call.
    """
    data = Dataset(spark, data_dir)
    folder = scratch_path(spark, "marts")
    models = publish.publish_models(data.deposits, data.transactions, folder, settings)
    return publish.build_model_inventory(models)
