"""Report entry points that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bridgelens.analysis import (
    activation,
    balances,
    calls,
    churn,
    growth,
    journeys,
    retention,
    sketches,
    volume,
)
from bridgelens.models.activity import aggregate_lifetime_activity
from bridgelens.models.users import build_bridgers, with_lifecycle
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.milestones import parse_milestones
from bridgelens.sources.workspace import Workspace

LAST_REPORT_DATE = date(2025, 11, 1)


def streak_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bridgers that were active in every month since they bridged.

    This is the strictest definition of retention: one inactive month ends a streak.
    """
    data = Dataset(spark, data_dir)
    return retention.compute_streak_retention(
        build_bridgers(data.deposits, settings), data.transactions, settings
    )


def retention_heatmap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot retention by cohort age in months, with subtotal rows across cohorts and segments.

    The result can be plotted directly as a heatmap; future months are null.
    """
    data = Dataset(spark, data_dir)
    return retention.build_retention_heatmap(
        build_bridgers(data.deposits, settings), data.transactions, settings
    )


def weekly_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute week-by-week retention for weekly cohorts.

    Most wallets drop off within their first month, which monthly metrics are too coarse to show.
    """
    data = Dataset(spark, data_dir)
    return retention.compute_weekly_retention(
        build_bridgers(data.deposits, settings), data.transactions
    )


def retention_by_first_bucket(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention by the activity bucket of each bridger's first transaction.

    Shows which onboarding paths are worth promoting.
    """
    data = Dataset(spark, data_dir)
    return retention.compute_retention_by_first_bucket(
        build_bridgers(data.deposits, settings), data.transactions, settings
    )


def retention_restatement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    reported_on: date = LAST_REPORT_DATE,
) -> DataFrame:
    """Compare retention as of a reporting date with its final values.

    Explains why current numbers differ from those in an earlier report.
    """
    data = Dataset(spark, data_dir)
    return retention.compute_retention_restatement(
        data.deposits, data.transactions, reported_on, settings
    )


def activation_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bridgers at each of four funnel stages, from first deposit to repeat deposit.

    The largest drop-off shows where onboarding loses users.
    """
    data = Dataset(spark, data_dir)
    return activation.compute_activation_funnel(
        data.deposits, data.transactions, settings
    )


def time_to_first_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute percentiles of the delay from first deposit to activity, per cohort and segment.

    Long delays indicate that bridged funds sat idle.
    """
    data = Dataset(spark, data_dir)
    return activation.compute_activation_delay_percentiles(
        build_bridgers(data.deposits, settings), data.transactions
    )


def pass_through_wallets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each bridger's first-week exits and whether it was active after that week.

    Wallets that only routed funds through the chain were never candidates for retention.
    """
    data = Dataset(spark, data_dir)
    return activation.flag_pass_through_wallets(
        data.deposits, data.transactions, settings
    )


def deposit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transactions sent between each deposit and its sender's next deposit.

    Shows whether additional deposits lead to activity.
    """
    data = Dataset(spark, data_dir)
    return activation.attribute_transactions_to_deposits(
        data.deposits, data.transactions
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected and lapsed wallets per month.

    A flat number of active wallets can hide heavy turnover.
    """
    return growth.compute_growth_accounting(Dataset(spark, data_dir).transactions)


def activity_level_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count wallets for each month-over-month transition between activity levels.

    Shows whether heavy users disengage gradually or churn abruptly.
    """
    return growth.count_level_transitions(
        Dataset(spark, data_dir).transactions, settings
    )


def rolling_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active wallet counts for every date.

    Weeks and months are the trailing 7 and 30 days. The daily-to-monthly ratio measures stickiness.
    """
    return growth.count_rolling_active_wallets(Dataset(spark, data_dir).transactions)


def user_base_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pre-aggregate user metrics for every combination of dashboard filters.

    Once the result is stored, a dashboard never has to read per-wallet rows.
    """
    data = Dataset(spark, data_dir)
    lifetime = aggregate_lifetime_activity(data.transactions)
    return growth.build_user_cube(
        with_lifecycle(build_bridgers(data.deposits, settings), lifetime, settings)
    )


def milestone_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report growth and activity metrics around each product milestone.

    Gives a first indication of a launch's impact, but does not establish causation.
    """
    data = Dataset(spark, data_dir)
    milestones = parse_milestones(data.table("milestone_lines"))
    return growth.compute_milestone_metrics(
        milestones, build_bridgers(data.deposits, settings), data.transactions
    )


def churn_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute point-in-time churn as of the start of each month.

    The user dimension holds only the current churn flag; this report provides the trend.
    """
    data = Dataset(spark, data_dir)
    return churn.compute_churn_history(data.deposits, data.transactions, settings)


def churn_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the share of each segment that is still active by days since first deposit.

    Wallets that have not churned are censored, so recent cohorts do not bias the estimate.
    """
    data = Dataset(spark, data_dir)
    return churn.compute_survival_curves(
        build_bridgers(data.deposits, settings), data.transactions, settings
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total ETH and time range of all deposits.

    Useful as a quick sanity check after a load.
    """
    return volume.summary(Dataset(spark, data_dir).deposits)


def wallet_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row comparing the first and last 360 days of deposits with the full table.

    The wallet counts show how many wallet histories would need downloading for either period.
    """
    return volume.count_deposits_by_period(Dataset(spark, data_dir).deposits)


def daily_bridge_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily bridge volume over the analysis window, with weekly and cumulative ETH.

    Dates without deposits are zero-filled, so the result can be plotted directly.
    """
    return volume.compute_daily_volume(Dataset(spark, data_dir).deposits, settings)


def bridge_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the largest wallets' share of bridged volume and the Gini coefficient.

    Volume concentrated in a few wallets is at risk if they churn.
    """
    return volume.compute_volume_concentration(
        build_bridgers(Dataset(spark, data_dir).deposits, settings)
    )


def tier_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bridger's tier history with validity periods.

    Using only the current tier would misattribute activity from before a wallet became a whale.
    """
    return volume.build_tier_periods(Dataset(spark, data_dir).deposits, settings)


def activity_by_tier_held(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly wallets, transactions and ETH by the sender's point-in-time tier.

    Unlike in the bucket mart, past months are not restated when a wallet deposits more.
    """
    data = Dataset(spark, data_dir)
    return volume.aggregate_activity_by_tier(
        volume.build_tier_periods(data.deposits, settings), data.transactions
    )


def wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's daily deposits, receipts, payments, fees and running balance.

    Shows where bridged ETH is held, which transaction counts cannot.
    """
    data = Dataset(spark, data_dir)
    return balances.compute_daily_balances(data.deposits, data.transactions)


def ordered_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Preview the first `count` transactions in chain order.

    The sort keys define a total order, so the result is deterministic.
    """
    return journeys.get_earliest_transactions(
        Dataset(spark, data_dir).transactions, count
    )


def wallet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a per-sender sequence number, time gap and running ETH volume.

    The result is similar to an account statement.
    """
    return journeys.build_wallet_ledger(Dataset(spark, data_dir).transactions)


def bucket_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transitions between consecutive activity buckets, including Start and End states.

    Shows what wallets do first, and what they do last before becoming inactive.
    """
    return journeys.count_bucket_transitions(
        Dataset(spark, data_dir).transactions, settings
    )


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each wallet's transactions using a 30-minute inactivity gap.

    Ten transactions in one session are a weaker retention signal than ten separate sessions.
    """
    return journeys.sessionize_transactions(Dataset(spark, data_dir).transactions)


def session_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bridgers by their dominant trading sessions for deposits and for transactions.

    When the two match, the session is a more reliable indicator of a wallet's region.
    """
    data = Dataset(spark, data_dir)
    return journeys.count_dominant_session_pairs(
        data.deposits, data.transactions, settings
    )


def top_contracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten contracts by distinct callers for each month and segment.

    Shows which applications attract whales and which attract other users.
    """
    data = Dataset(spark, data_dir)
    return calls.get_top_contracts(
        build_bridgers(data.deposits, settings), data.transactions
    )


def gas_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate gas fees in ETH by month and bucket, with failed-transaction fees and failure rate.

    Paying for failed transactions is a likely cause of churn.
    """
    return calls.aggregate_gas_fees(Dataset(spark, data_dir).transactions, settings)


def unclassified_functions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 100 most called functions that match no bucket rule.

    The cumulative share shows how many new rules are worth writing.
    """
    return calls.get_top_unclassified_functions(
        Dataset(spark, data_dir).transactions, settings
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transactions by their current bucket and their bucket under the proposed rules.

    Use this to evaluate a rule change before it restates the bucket mart's history.
    """
    data = Dataset(spark, data_dir)
    return calls.compute_rule_change_impact(
        data.transactions, data.table("bucket_rules"), settings
    )


def backfill_function_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each unnamed call's most likely signature from other calls with the same selector.

    The inferred signature allows the call to be assigned an activity bucket.
    """
    return calls.infer_function_names(Dataset(spark, data_dir).transactions)


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily wallet sketches and use them to estimate active wallets over longer periods.

    Any other period can then be estimated without rescanning the transactions.
    """
    daily_sketches = sketches.build_daily_wallet_sketches(
        Dataset(spark, data_dir).transactions
    )
    stored_sketches = (
        Workspace.scratch(spark)
        .table("summaries/daily_wallets")
        .replace(daily_sketches)
    )
    return sketches.estimate_active_wallets(stored_sketches)


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in active wallets for each pair of months.

    This is a cheap approximation of retention that covers all senders, not just bridgers.
    """
    return sketches.estimate_month_overlaps(Dataset(spark, data_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of amounts and gas prices, by month and overall.

    Shows whether the tier thresholds still segment wallets sensibly.
    """
    data = Dataset(spark, data_dir)
    return sketches.estimate_amount_quantiles(data.deposits, data.transactions)


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that send or receive about 1% or more of a month's transactions.

    A single bot or router can inflate a month's activity.
    """
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).transactions)
