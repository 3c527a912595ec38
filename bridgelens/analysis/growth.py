"""Size and composition of the active user base over time.

Each wallet's active months or days are collected into one array. Array sizes are bounded by the
date range regardless of transaction volume, as are the windows over the aggregated time series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.dates import format_month_number, month_number, parse_month
from bridgelens.functions.labels import ALL, activity_level
from bridgelens.functions.measures import sum_counts, percent
from bridgelens.models.activity import active_month_numbers
from bridgelens.operators.rows import fill_gaps, union_all
from bridgelens.settings import DEFAULTS, Settings


def _trim_and_zero_fill(
    series: DataFrame, period_column: str, count_column: str
) -> DataFrame:
    """Drop periods after the last active one and fill the remaining gaps with zeros."""
    last_period = F.max(F.when(F.col(count_column) > 0, F.col(period_column))).over(
        Window.partitionBy()
    )
    trimmed = series.withColumn("_last", last_period).filter(
        F.col(period_column) <= F.col("_last")
    )
    return fill_gaps(trimmed.drop("_last"), period_column)


def compute_growth_accounting(transactions: DataFrame) -> DataFrame:
    """Count active, new, retained, resurrected and lapsed wallets per month."""
    months = F.col("months")
    month = F.col("activity_month")
    is_active = F.array_contains(months, month)
    was_active = F.array_contains(months, month - 1)
    is_new = month == F.array_min(months)
    next_months = F.transform(months, lambda m: m + 1)
    counts = (
        transactions.groupBy("from_address")
        .agg(active_month_numbers().alias("months"))
        .withColumn("activity_month", F.explode(F.array_union(months, next_months)))
        .groupBy("activity_month")
        .agg(
            F.count_if(is_active).alias("active_users"),
            F.count_if(is_new).alias("new_users"),
            F.count_if(is_active & was_active).alias("retained_users"),
            F.count_if(is_active & ~was_active & ~is_new).alias("resurrected_users"),
            F.count_if(~is_active).alias("lapsed_users"),
        )
    )
    series = _trim_and_zero_fill(counts, "activity_month", "active_users")
    return series.withColumn("activity_month", format_month_number(month))


def count_level_transitions(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count wallets for each month-over-month transition between activity levels."""
    month, tx_count = F.col("month"), F.col("sent")
    wallet_window = Window.partitionBy("from_address").orderBy(month)
    prev_tx_count = F.when(
        F.lag(month).over(wallet_window) == month - 1,
        F.lag(tx_count).over(wallet_window),
    )
    is_active_next_month = F.lead(month).over(wallet_window) == month + 1

    active_row = F.struct(month, F.col("sent_before"), tx_count)
    lapsed_row = F.struct(
        (month + 1).alias("month"),
        tx_count.alias("sent_before"),
        F.lit(0).alias("sent"),
    )
    transitions = F.when(F.col("stays"), F.array(active_row)).otherwise(
        F.array(active_row, lapsed_row)
    )
    transition_counts = (
        transactions.groupBy("from_address", month_number("block_time").alias("month"))
        .agg(F.count("*").alias("sent"))
        .withColumns({"sent_before": prev_tx_count, "stays": is_active_next_month})
        .select(F.inline(transitions))
        .groupBy(
            month,
            activity_level(F.col("sent_before"), settings).alias("from_level"),
            activity_level(tx_count, settings).alias("to_level"),
        )
        .agg(F.count("*").alias("wallets"))
    )
    # Exclude boundary artifacts: all wallets look new in the first month and lapsed after the last.
    global_window = Window.partitionBy()
    from_level_window = Window.partitionBy(month, "from_level")
    is_in_range = (month > F.min(month).over(global_window)) & (
        month < F.max(month).over(global_window)
    )
    return (
        transition_counts.withColumn("inside", is_in_range)
        .filter("inside")
        .select(
            format_month_number(month).alias("activity_month"),
            "from_level",
            "to_level",
            "wallets",
            percent(F.col("wallets"), F.sum("wallets").over(from_level_window)).alias(
                "pct_of_from_level"
            ),
        )
    )


def count_rolling_active_wallets(transactions: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active wallet counts for every date.

    On any date, a wallet is counted only through its latest active day. Each active day therefore
    needs just the gap to the wallet's next one, which lets wallet counts be aggregated before
    days are exploded into the dates they cover.
    """
    periods = (1, 7, 30)
    day, age = F.col("day"), F.col("age")
    gap = F.least(
        F.datediff(F.get("days", F.col("index") + 1), day), F.lit(max(periods))
    )
    counts = (
        transactions.groupBy("from_address")
        .agg(F.sort_array(F.collect_set(F.to_date("block_time"))).alias("days"))
        .select("days", F.posexplode("days").alias("index", "day"))
        .groupBy(day, gap.alias("gap"))
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy((day + age).alias("activity_date"))
        .agg(
            *(
                sum_counts("count", age < period).alias(f"active_{period}d")
                for period in periods
            )
        )
    )
    series = _trim_and_zero_fill(counts, "activity_date", "active_1d")
    return series.withColumn(
        "stickiness", percent(F.col("active_1d"), F.col("active_30d"))
    )


def build_user_cube(user_dimension: DataFrame) -> DataFrame:
    """Aggregate the user dimension over every combination of cohort, segment and engagement."""
    cube_columns = ["cohort_month", "user_segment", "engagement_status"]
    total_wallets = F.max("wallets").over(Window.partitionBy())
    return (
        user_dimension.cube(*cube_columns)
        .agg(
            F.count("*").alias("wallets"),
            F.count_if("is_churned").alias("churned_wallets"),
            F.sum("total_bridged_eth").alias("bridged_eth"),
            F.sum("lifetime_tx_count").alias("tx_count"),
            F.avg("active_months").alias("avg_active_months"),
        )
        .fillna(ALL, cube_columns)
        .withColumn("pct_of_wallets", percent(F.col("wallets"), total_wallets))
    )


def compute_milestone_metrics(
    milestones: DataFrame, bridgers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count new bridgers, active wallets and transactions around each milestone.

    Metrics cover the milestone's month and the months immediately before and after it.
    """
    new_bridgers = bridgers.groupBy(
        month_number("first_bridge_date").alias("month")
    ).agg(F.count("*").alias("new_bridgers"))
    monthly_activity = transactions.groupBy(
        month_number("block_time").alias("month")
    ).agg(
        F.count_distinct("from_address").alias("active_wallets"),
        F.count("*").alias("tx_count"),
    )
    month_offsets = {"before": -1, "during": 0, "after": 1}
    metrics = {
        f"{metric}_{period}": sum_counts(metric, F.col("shift") == offset)
        for metric in ("new_bridgers", "active_wallets", "tx_count")
        for period, offset in month_offsets.items()
    }
    monthly_metrics = (
        union_all([new_bridgers, monthly_activity])
        .withColumn("shift", F.explode(F.lit(list(month_offsets.values()))))
        .groupBy((F.col("month") - F.col("shift")).alias("month"))
        .agg(*(total.alias(name) for name, total in metrics.items()))
    )
    return (
        milestones.withColumn("month", parse_month(F.col("event_month")))
        .join(monthly_metrics, "month", "left")
        .select("line_no", "event_month", "feature", *metrics)
        .fillna(0)
    )
