"""Data contracts for the published models and the tests that validate them."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions import labels
from bridgelens.models.retention import RETENTION_GRAIN, OFFSET
from bridgelens.quality import checks
from bridgelens.quality.checks import Audit, Check
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.workspace import Workspace


@dataclass(frozen=True)
class Expectations:
    """Data quality tests for one model. Invariant predicates are true for violating rows."""

    unique: Sequence[str]
    not_null: Sequence[str]
    accepted: Mapping[str, Collection[str]] = field(default_factory=dict)
    invariants: Mapping[str, Column] = field(default_factory=dict)
    long_key: bool = False


def retention_invariants() -> dict[str, Column]:
    """Return predicates that match invalid rows in the retention matrix."""
    active_users = F.col("active_users")
    return {
        "active_within_cohort": active_users > F.col("cohort_size"),
        "rate_in_range": ~F.col("retention_rate").between(0, 100),
        "month_zero_active": (F.col(OFFSET) == 0) & (active_users == 0),
    }


def segment_invariants(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return predicates that match incorrectly segmented users."""
    at_or_below_threshold = F.col("total_bridged_eth") <= settings.whale_eth
    return {
        "whale_threshold": (F.col("user_segment") == labels.WHALE)
        & at_or_below_threshold
    }


def build_expectations(settings: Settings = DEFAULTS) -> dict[str, Expectations]:
    """Build the expectations for each model, keyed by model name."""
    accepted_segments = {"user_segment": (labels.WHALE, labels.RETAIL)}
    return {
        "stage_deposits": Expectations(
            unique=["unique_message_hash"],
            not_null=[
                "transaction_hash",
                "unique_message_hash",
                "from_address",
                "value_eth",
                "block_timestamp",
            ],
        ),
        "stage_transactions": Expectations(
            unique=["transaction_hash"],
            not_null=["transaction_hash", "from_address", "block_timestamp"],
            long_key=True,
        ),
        "user_cohorts": Expectations(
            unique=["user_address"],
            not_null=["user_address", "cohort_month", "total_bridged_eth"],
        ),
        "segment_users": Expectations(
            unique=["user_address"],
            not_null=["user_address", "user_segment", "user_tier"],
            accepted=accepted_segments,
            invariants=segment_invariants(settings),
        ),
        "monthly_activity": Expectations(
            unique=["user_address", "activity_month"],
            not_null=["user_address", "activity_month", "transaction_count"],
            accepted={
                "activity_level": [label for _, label in settings.activity_levels]
            },
        ),
        "user_dimension": Expectations(
            unique=["user_address"],
            not_null=["user_address", "cohort_month", "is_churned"],
            accepted=accepted_segments
            | {"engagement_status": labels.engagement_labels(settings)},
        ),
        "cohort_retention": Expectations(
            unique=RETENTION_GRAIN,
            not_null=[
                *RETENTION_GRAIN,
                "cohort_size",
                "active_users",
                "retention_rate",
            ],
            invariants=retention_invariants(),
        ),
        "trading_sessions": Expectations(
            unique=["user_address"],
            not_null=["user_address", "dominant_session", "total_tx_count"],
            accepted={"dominant_session": list(labels.SESSION_HOURS)},
        ),
    }


def _audit_model(
    model_name: str, model_df: DataFrame, expectations: Expectations
) -> Audit:
    def build_check(test_name: str, column: str = "*") -> Check:
        return Check(f"{model_name}/{test_name}/{column}")

    tests = {
        build_check("not_null", column): F.col(column).isNull()
        for column in expectations.not_null
    }
    tests |= {
        build_check(test_name): predicate
        for test_name, predicate in expectations.invariants.items()
    }
    audit_uniqueness = (
        checks.unique_long_key if expectations.long_key else checks.unique_key
    )
    return checks.combine_audits(
        [
            checks.audit_rows(model_df, tests),
            audit_uniqueness(build_check("unique"), model_df, expectations.unique),
            *(
                checks.accepted_values(
                    build_check("accepted_values", column), model_df, column, values
                )
                for column, values in expectations.accepted.items()
            ),
        ]
    )


def run_model_tests(
    models: Mapping[str, DataFrame], workspace: Workspace, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all tests, write the violating rows and the report, and return one row per test."""
    audit = checks.combine_audits(
        _audit_model(name, models[name], expectations)
        for name, expectations in build_expectations(settings).items()
    )
    name_parts = enumerate(["model_name", "test_name", "column_name"])
    name_columns = (
        F.split("check_name", "/")[index].alias(name) for index, name in name_parts
    )
    return audit.run("model_tests", workspace, [*name_columns, "violations", "passed"])
