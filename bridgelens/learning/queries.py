"""Queries that run the machine learning models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bridgelens.learning import (
    bots,
    buckets,
    churn,
    forecast,
    personas,
    recommendations,
)
from bridgelens.models.retention import build_retention_matrix
from bridgelens.models.users import build_bridgers
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.workspace import Workspace

# Models train on rows before this date; later rows are held out for evaluation.
TRAINING_CUTOFF = date(2025, 11, 1)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return each bridger's three-month churn probability and actual outcome.

    Use this to target incentives at wallets that are likely to churn.
    """
    dataset = Dataset(spark, data_dir)
    return churn.predict_churn(dataset.deposits, dataset.transactions, cutoff, settings)


def wallet_personas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sufficiently active wallet's persona, and write the centroids as a report.

    Personas group users by behaviour, whereas segments group them by holdings.
    """
    clusters = personas.find_personas(Dataset(spark, data_dir).transactions, settings)
    Workspace.scratch(spark).report("persona_centres", clusters.centres)
    return clusters.wallets


def infer_buckets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict an activity bucket for every call from `cutoff` on.

    Calls without a function name gain a bucket, and those with one measure prediction accuracy.
    """
    return buckets.predict_buckets(
        Dataset(spark, data_dir).transactions, cutoff, settings
    )


def recommend_contracts(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten contracts to each wallet that it has not used yet.

    A relevant next application helps retain the user.
    """
    return recommendations.recommend(Dataset(spark, data_dir).transactions, cutoff)


def retention_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each segment's retention over two years.

    Planning needs a horizon beyond the observed months.
    """
    dataset = Dataset(spark, data_dir)
    retention_matrix = build_retention_matrix(
        build_bridgers(dataset.deposits, settings), dataset.transactions, settings
    )
    return forecast.fit_decay_curves(retention_matrix, settings)


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sender from 0 to 1 for automated or farmed behaviour, with component scores.

    Bots stay active month after month, which inflates retention metrics.
    """
    dataset = Dataset(spark, data_dir)
    return bots.score_wallets(dataset.deposits, dataset.transactions)


def organic_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the retention matrix, excluding wallets flagged as automated or farmed.

    The difference from the published matrix is the retention attributable to bots.
    """
    dataset = Dataset(spark, data_dir)
    scores = bots.score_wallets(dataset.deposits, dataset.transactions)
    organic_users = bots.exclude_bots(
        build_bridgers(dataset.deposits, settings), scores
    )
    return build_retention_matrix(organic_users, dataset.transactions, settings)
