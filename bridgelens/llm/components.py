"""Label each connected component of a graph with its minimum id."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.joins import Stored, store
from bridgelens.operators.graphs import connected_components


def lowest_reachable(edges: DataFrame) -> Stored:
    """Return each `id` in the (`src`, `dst`) edges with its minimum reachable id as `component`.

    The graph is contracted with salted joins regardless of size, so no task ever holds an entire
    component. Self-loops are ignored.
    """
    labels = store(connected_components(edges))
    min_ids = labels.summary(
        labels.rows.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    joined = min_ids.attach_to(labels.rows, ["component"], "node")
    return store(
        joined.select(F.col("node").alias("id"), F.col("lowest").alias("component"))
    )


def relabel_ids(
    df: DataFrame, column: str, labels: Stored, salt_column: str
) -> DataFrame:
    """Replace the ids in `column` with their `lowest_reachable` labels, keeping unmatched ids."""
    mapping = replace(labels, rows=labels.rows.toDF(column, "_label"))
    joined = mapping.attach_to(df, [column], salt_column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
