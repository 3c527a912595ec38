"""Merge a new extract into the warehouse tables.

A merge assigns an action to every source row, then writes the changed rows in one atomic
commit. Merges are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.functions.labels import first_matching_label
from bridgelens.operators.lineage import HEX_CODEC, materialize, materialize_counted
from bridgelens.operators.lookup import KeySet, sift
from bridgelens.operators.rows import REJECT_REASON_COLUMN, first_per_key, last_per_key
from bridgelens.operators.skew import salted_join
from bridgelens.quality import constraints
from bridgelens.sources.tables import FILE_COLUMN, Table
from bridgelens.sources.workspace import Workspace
from bridgelens.warehouse.loads import stamped

ACTION_COLUMN = "merge_action"


def merge_transactions(transactions: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert transactions by hash, updating existing rows whose values have changed.

    `transactions` must have one row per hash. Returns each merged hash with its action: inserted,
    updated or unchanged.
    """
    validated = constraints.TRANSACTION_CONSTRAINTS.screen(
        _materialize_compressed(transactions), check_key=False
    )
    workspace.set_aside("merged_transactions", validated.rejected)
    has_changed = ~F.struct(*schemas.TRANSACTION).eqNullSafe(F.col("stored"))
    return _merge(
        workspace.transactions,
        validated.accepted,
        schemas.TRANSACTION,
        schemas.TRANSACTION_KEY,
        replaces=has_changed,
        actions=("updated", "unchanged"),
    )


def merge_deposits(deposits: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert deposits, replacing existing rows that have reappeared in a higher block.

    Source rows are deduplicated by key, keeping the highest block. If distinct rows tie for that
    block, they are ambiguous and all are quarantined. Returns each merged key with its action:
    inserted, moved or ignored.
    """
    key = schemas.DEPOSIT_KEY
    block_key = [*key, "block_number"]
    validated = constraints.DEPOSIT_CONSTRAINTS.screen(
        _materialize_compressed(deposits.distinct()), check_key=False
    )

    per_block = first_per_key(validated.accepted, block_key, [], versions=F.count("*"))
    latest = _materialize_compressed(last_per_key(per_block, key, ["block_number"]))
    conflicting_keys = latest.filter(F.col("versions") > 1).select(*block_key)
    conflicts = salted_join(
        validated.accepted, conflicting_keys, block_key, deposits.columns, "left_semi"
    )
    conflicts = conflicts.withColumn(
        REJECT_REASON_COLUMN, F.lit("tied for the highest block")
    )
    workspace.set_aside("merged_deposits", validated.rejected.unionByName(conflicts))

    return _merge(
        workspace.deposits,
        latest.filter(F.col("versions") == 1),
        schemas.DEPOSIT,
        key,
        replaces=F.col("block_number") > F.col("stored.block_number"),
        actions=("moved", "ignored"),
    )


def _materialize_compressed(rows: DataFrame) -> DataFrame:
    return materialize(rows, codec=HEX_CODEC)


def _merge(
    table: Table,
    source: DataFrame,
    schema: schemas.Schema,
    key: Sequence[str],
    replaces: Column,
    actions: tuple[str, str],
) -> DataFrame:
    """Merge materialized source rows with unique keys, and return their keys and actions.

    Args:
        replaces: the update condition; the matched target row is available as the `stored` struct.
        actions: the action labels for matched rows that do and do not meet the condition.
    """
    table.create({**schema, "loaded_at": "timestamp"})
    target_rows = table.matching(KeySet(source, key, ready=True))
    existing, match_count = materialize_counted(
        target_rows.select(*key, FILE_COLUMN, F.struct(*schema).alias("stored"))
    )
    candidates, unmatched = sift(source, existing.select(*key), match_count)
    update_action, skip_action = actions
    action = first_matching_label(
        [(F.col("stored").isNull(), "inserted"), (replaces, update_action)], skip_action
    )
    joined = candidates.join(existing, list(key), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    classified = _materialize_compressed(
        joined.select(*schema, FILE_COLUMN, action.alias(ACTION_COLUMN))
    )
    updates, inserts = (
        classified.filter(F.col(ACTION_COLUMN) == name)
        for name in (update_action, "inserted")
    )
    table.swap(
        updates.select(*key, FILE_COLUMN),
        stamped(updates, schema),
        stamped(inserts, schema),
    )
    return classified.select(*key, ACTION_COLUMN)


def with_merge_actions(table: Table, actions: DataFrame) -> DataFrame:
    """Return the merged table with each row's action, or "kept" for rows not in the source.

    Only rows that may match a source key are shuffled for the join with `actions`.
    """
    rows = table.read().drop("loaded_at")
    key = [name for name in actions.columns if name != ACTION_COLUMN]
    candidates, unmatched = sift(rows, actions.select(*key), actions.count())
    merged = candidates.join(actions, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return merged.fillna("kept", [ACTION_COLUMN]).select(*rows.columns, ACTION_COLUMN)
