"""Column expressions that classify wallets, monthly activity, hours and function signatures."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bridgelens.settings import Settings

WHALE, RETAIL = "Whale", "Retail"
UNKNOWN = "Unknown"
UNCLASSIFIED = "Unclassified"
INACTIVE = "Inactive"
ALL = "All"

# Inclusive UTC hour ranges of the trading sessions, and their tie-breaking order.
SESSION_HOURS = {
    "asian": (0, 7),
    "european": (8, 15),
    "american": (16, 21),
    "off_hours": (22, 23),
}
SESSION_PRECEDENCE = ("american", "european", "asian", "off_hours")


def first_matching_label(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Build a CASE WHEN that returns the label of the first true condition, or `default`."""
    case_expr = None
    for condition, label in cases:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    fallback = F.lit(default).cast("string")
    return fallback if case_expr is None else case_expr.otherwise(fallback)


def classify_segment(total_eth: Column, settings: Settings) -> Column:
    """Classify a wallet as Whale or Retail by total ETH bridged."""
    return F.when(total_eth > settings.whale_eth, WHALE).otherwise(RETAIL)


def classify_tier(total_eth: Column, settings: Settings) -> Column:
    """Assign a volume tier. A total equal to a threshold falls in the lower tier."""
    cases = ((total_eth > threshold, label) for threshold, label in settings.tiers)
    return first_matching_label(cases, settings.lowest_tier)


def activity_level(transaction_count: Column, settings: Settings) -> Column:
    """Classify a wallet's monthly activity level; Inactive if it has no transactions."""
    cases = (
        (transaction_count >= threshold, label)
        for threshold, label in settings.activity_levels
    )
    return first_matching_label(cases, INACTIVE)


def engagement_labels(settings: Settings) -> tuple[str, str, str, str]:
    """Return the lifecycle labels, ordered from most to least engaged."""
    months = settings.retained_months
    return (
        f"High Value Retained ({months}+ months, Whale)",
        f"Retained ({months}+ months)",
        f"Engaged (1-{months - 1} months)",
        "Bridge Only (0 months)",
    )


def classify_engagement(
    active_months: Column, user_segment: Column, settings: Settings
) -> Column:
    """Classify a wallet's lifecycle stage from its active months and segment."""
    high_value, retained, engaged, bridge_only = engagement_labels(settings)
    is_retained = active_months >= settings.retained_months
    cases = [
        (is_retained & (user_segment == WHALE), high_value),
        (is_retained, retained),
        (active_months >= 1, engaged),
    ]
    return first_matching_label(cases, bridge_only)


def trading_session(timestamp: Column | str) -> Column:
    """Return the trading session that a timestamp falls in."""
    hour = F.hour(timestamp)
    return first_matching_label(
        (hour.between(*hours), name) for name, hours in SESSION_HOURS.items()
    )


def dominant_session(counts: Mapping[str, Column]) -> Column:
    """Return the session with the highest count, breaking ties by `SESSION_PRECEDENCE`."""
    max_count = F.greatest(*counts.values())
    return first_matching_label(
        (counts[name] == max_count, name) for name in SESSION_PRECEDENCE
    )


def matching_bucket(
    lowercase_signature: Column, rules: Iterable[tuple[str, str]]
) -> Column:
    """Return the bucket of the first matching (pattern, bucket) rule, or null if none matches.

    Patterns use SQL LIKE wildcards: `%` matches any sequence of characters and `_` matches a
    single character. Backslashes are treated as literals, not escapes.
    """
    return first_matching_label(
        (lowercase_signature.like(pattern.lower().replace("\\", "\\\\")), bucket)
        for pattern, bucket in rules
    )


def bucket_or_default(bucket: Column, signature: Column) -> Column:
    """Return Unknown for a null signature, otherwise the matched bucket or Unclassified."""
    return F.when(signature.isNull(), UNKNOWN).otherwise(
        F.coalesce(bucket, F.lit(UNCLASSIFIED))
    )


def bucket_labels(settings: Settings) -> list[str]:
    """Return every bucket that a transaction can be assigned to."""
    rule_buckets = (bucket for _, bucket in settings.bucket_rules)
    return list(dict.fromkeys([*rule_buckets, UNCLASSIFIED, UNKNOWN]))
