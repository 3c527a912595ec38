"""Query entry points: each runs a streaming job over a data folder and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.workspace import Workspace
from bridgelens.streaming.activation import Activations
from bridgelens.streaming.activity import LifetimeActivity, TrafficWindows
from bridgelens.streaming.pages import DepositIngest, TransactionIngest
from bridgelens.streaming.retention import LiveRetention
from bridgelens.streaming.whales import WhaleAlerts


def checkpointed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each transaction in the landed wallet pages.

    The job reads pages incrementally, and a restart neither loses nor duplicates rows.
    """
    return TransactionIngest(
        Dataset(spark, data_dir), Workspace.scratch(spark)
    ).catch_up()


def stream_decode_deposits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest version of each deposit in the landed log pages.

    Deposits become visible as their pages land, without waiting for the batch run.
    """
    return DepositIngest(
        Dataset(spark, data_dir), Workspace.scratch(spark), settings
    ).catch_up()


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and failure counts, ETH volume and peak gas price per 24-hour window.

    Windows slide every six hours and are updated by late data. Used to monitor outages and spikes.
    """
    return TrafficWindows(Dataset(spark, data_dir), Workspace.scratch(spark)).catch_up()


def stream_lifetime_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's lifetime activity, updated as its transactions are loaded.

    Profiles stay up to date without rescanning the history.
    """
    return LifetimeActivity(
        Dataset(spark, data_dir), Workspace.scratch(spark)
    ).catch_up()


def stream_whale_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return alerts for wallets that crossed the whale or mega whale threshold.

    Each alert fires once per wallet and threshold, so it is safe to act on.
    """
    return WhaleAlerts(
        Dataset(spark, data_dir), Workspace.scratch(spark), settings
    ).catch_up()


def stream_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits whose recipient sent a transaction within a day, with that transaction.

    This is the earliest signal of new user activation.
    """
    return Activations(Dataset(spark, data_dir), Workspace.scratch(spark)).catch_up()


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cohort retention counts, updated incrementally with each micro-batch.

    The counts always match the mart, even when a late deposit changes a wallet's cohort.
    """
    return LiveRetention(
        Dataset(spark, data_dir), Workspace.scratch(spark), settings
    ).catch_up()
