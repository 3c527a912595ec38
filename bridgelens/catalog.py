"""The queries and the streaming jobs by name.

A query is a public function of a `queries` module and takes a session and a data folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bridgelens.analysis import queries as analysis
from bridgelens.graph import queries as graph
from bridgelens.ingest import queries as ingest
from bridgelens.learning import queries as learning
from bridgelens.models import queries as models
from bridgelens.plans import queries as plans
from bridgelens.quality import queries as quality
from bridgelens.streaming import queries as streaming
from bridgelens.streaming.activation import Activations
from bridgelens.streaming.activity import LifetimeActivity, TrafficWindows
from bridgelens.streaming.job import StreamJob
from bridgelens.streaming.pages import DepositIngest, TransactionIngest
from bridgelens.streaming.retention import LiveRetention
from bridgelens.streaming.whales import WhaleAlerts
from bridgelens.warehouse import queries as warehouse

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        quality,
        warehouse,
        models,
        plans,
        analysis,
        graph,
        learning,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        TransactionIngest,
        DepositIngest,
        TrafficWindows,
        LifetimeActivity,
        WhaleAlerts,
        Activations,
        LiveRetention,
    )
}
