"""Publish the analytics layer: six views and four materialized marts."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.models import activity, retention, sessions, staging, users
from bridgelens.operators.lineage import materialize
from bridgelens.operators.rows import union_all
from bridgelens.parallel import run_concurrently
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.tables import Table

LAYERS = {
    "staging": ("stage_deposits", "stage_transactions", "categorize_functions"),
    "intermediate": ("user_cohorts", "segment_users", "monthly_activity"),
    "marts": (
        "user_dimension",
        "cohort_retention",
        "activity_buckets",
        "trading_sessions",
    ),
}
# Table of the counts underlying the retention matrix, including zeros. It is written last and
# tagged with the source fingerprint for all marts.
RETENTION_COUNTS = "retention_counts"


def sort_for_report(name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart in report order. Per-wallet marts are returned unchanged."""
    if name == "cohort_retention":
        sort_keys = retention.RETENTION_GRAIN
    elif name == "activity_buckets":
        count_desc = F.desc("transaction_count")
        sort_keys = [
            "activity_month",
            "user_segment",
            count_desc,
            "activity_bucket",
            "user_tier",
        ]
    else:
        return mart
    # Both marts are bounded by month and label cardinality, so write each as one sorted file.
    return mart.repartition(1).sortWithinPartitions(*sort_keys)


def get_mart_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the table that stores the named mart."""
    return Table(spark, f"{folder}/{name}")


def publish_mart(name: str, mart: DataFrame, folder: str) -> DataFrame:
    """Overwrite a mart under `folder` and return the published data."""
    return get_mart_table(mart.sparkSession, folder, name).replace(
        sort_for_report(name, mart)
    )


def publish_retention(counts: DataFrame, folder: str, source: str) -> DataFrame:
    """Write the retention matrix, then its materialized counts, and return the published matrix."""
    matrix = publish_mart(
        "cohort_retention", retention.build_matrix_from_counts(counts), folder
    )
    get_mart_table(counts.sparkSession, folder, RETENTION_COUNTS).replace(
        counts, source
    )
    return matrix


def compute_source_fingerprint(
    deposits: DataFrame, transactions: DataFrame, settings: Settings
) -> str:
    """Hash the settings and input file paths. Paths suffice because the files are immutable."""
    inputs = settings, sorted(deposits.inputFiles()), sorted(transactions.inputFiles())
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def is_current(
    deposits: DataFrame, transactions: DataFrame, folder: str, settings: Settings
) -> bool:
    """Return whether the last publish completed and used exactly these tables and settings."""
    counts_table = get_mart_table(deposits.sparkSession, folder, RETENTION_COUNTS)
    return counts_table.last_batch() == compute_source_fingerprint(
        deposits, transactions, settings
    )


def build_views(
    deposits: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the staging and intermediate models, keyed by name."""
    return {
        "stage_deposits": staging.build_staged_deposits(deposits, settings),
        "stage_transactions": staging.build_staged_transactions(transactions),
        "categorize_functions": staging.categorize_transactions(transactions, settings),
        "user_cohorts": users.build_cohorts(deposits, settings),
        "segment_users": users.build_ranked_segments(deposits, settings),
        "monthly_activity": activity.monthly_activity(transactions, settings),
    }


def publish_models(
    deposits: DataFrame,
    transactions: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Write the four marts under `folder` and register all ten models as temporary views.

    The user dimension is written first because downstream marts read its cohorts and segments.
    Each mart is fully overwritten, so an interrupted build is safe to rerun.
    """
    spark = deposits.sparkSession
    models = build_views(deposits, transactions, settings)
    if version := (
        counts_table := get_mart_table(spark, folder, RETENTION_COUNTS)
    ).version():
        counts_table.publish(version._replace(batch=None))
    lifetime = activity.aggregate_lifetime_activity(transactions)
    user_dim = users.user_dimension(models["segment_users"], lifetime, settings)
    models["user_dimension"] = user_dim = publish_mart(
        "user_dimension", user_dim, folder
    )
    bucket_mart = activity.build_activity_bucket_mart(transactions, user_dim, settings)
    session_mart = sessions.trading_sessions(deposits, settings)
    models["activity_buckets"], models["trading_sessions"], retention_counts = (
        run_concurrently(
            spark,
            lambda: publish_mart("activity_buckets", bucket_mart, folder),
            lambda: publish_mart("trading_sessions", session_mart, folder),
            lambda: materialize(
                retention.compute_retention_counts(user_dim, transactions, settings)
            ),
        )
    )
    fingerprint = compute_source_fingerprint(deposits, transactions, settings)
    models["cohort_retention"] = publish_retention(
        retention_counts, folder, fingerprint
    )
    return _register_models(models)


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the marts published under `folder`, keyed by name."""
    return {
        name: get_mart_table(spark, folder, name).read() for name in LAYERS["marts"]
    }


def open_models(
    deposits: DataFrame,
    transactions: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Register all ten models in a new session, reusing the last published marts."""
    views = build_views(deposits, transactions, settings)
    return _register_models(views | read_marts(deposits.sparkSession, folder))


def _register_models(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, model in models.items():
        model.createOrReplaceTempView(name)
    return models


def register_marts_in_catalog(spark: SparkSession, folder: str, database: str) -> None:
    """Register the published marts as external tables for dashboards and other consumers."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for name in LAYERS["marts"]:
        table = get_mart_table(spark, folder, name)
        qualified_name = f"{database}.{name}"
        location = table.compact()
        if spark.catalog.tableExists(qualified_name):
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [qualified_name, location]
            )
            spark.catalog.refreshTable(qualified_name)
        else:
            spark.catalog.createTable(
                qualified_name, location, "parquet", table.read().schema
            )


def build_model_inventory(models: Mapping[str, DataFrame]) -> DataFrame:
    """List each model's layer, kind, row count and, if it has an address, distinct wallet count."""

    def summarize_model(name: str, layer: str) -> DataFrame:
        model = models[name]
        address_columns = [
            column
            for column in ("user_address", "from_address")
            if column in model.columns
        ]
        wallet_count = (
            F.count_distinct(*address_columns)
            if address_columns
            else F.lit(None).cast("bigint")
        )
        return model.select(
            F.lit(name).alias("model_name"),
            F.lit(layer).alias("layer"),
            F.lit("table" if layer == "marts" else "view").alias("kind"),
            F.count("*").alias("row_count"),
            wallet_count.alias("wallets"),
        )

    return union_all(
        summarize_model(name, layer)
        for layer, names in LAYERS.items()
        for name in names
    )
