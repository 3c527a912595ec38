"""Tests for table storage and scratch space."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bridgelens.operators import lookup
from bridgelens.operators.lineage import discard, materialize
from bridgelens.parallel import run_concurrently
from bridgelens.scratch import scratch_path, scratch_scope
from bridgelens.sources import tables
from bridgelens.sources.feeds import KeyedTable
from bridgelens.sources.tables import FILE_COLUMN, TableLayout
from tests.builders import utc_timestamp, create_df
from tests.support import session_conf, tuples

SCHEMA = {"key": "string", "time": "timestamp"}
JANUARY, FEBRUARY, MARCH = (utc_timestamp(f"2025-0{month}-01") for month in (1, 2, 3))


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert table.read().count() == 3


def test_reader_keeps_snapshot_after_table_is_replaced(spark, workspace):
    table = workspace.table("numbers")
    snapshot_df = table.replace(spark.range(3))
    table.replace(spark.range(0))
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


def test_append_is_idempotent_per_batch_id(spark, workspace):
    table = workspace.table("numbers")
    for batch_id in ("0", "1", "1"):
        table.append(spark.range(2), batch_id)
    assert (table.read().count(), table.last_batch()) == (4, "1")


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, workspace):
    table = workspace.table("events", TableLayout("time"))
    table.replace(create_df(spark, SCHEMA, [("moves", JANUARY), ("stays", FEBRUARY)]))
    february_files = set(table.read(["2025-02"]).inputFiles())
    table.upsert(
        create_df(spark, SCHEMA, [("moves", MARCH), ("new", FEBRUARY)]), ["key"]
    )
    assert tuples(table.read()) == [
        ("moves", MARCH),
        ("new", FEBRUARY),
        ("stays", FEBRUARY),
    ]
    assert february_files < set(table.read().inputFiles())
    assert table.read(["2025-01"]).isEmpty()


def test_file_count_depends_on_data_size_not_task_count(spark, workspace):
    time_col = F.add_months(F.lit(JANUARY), (F.col("id") % 3).cast("int")).alias("time")
    table = workspace.table("events", TableLayout("time", ["id"]))
    stored_df = table.replace(
        spark.range(3000, numPartitions=20).select("id", time_col)
    )
    assert len(stored_df.inputFiles()) == 3


def test_single_row_upsert_rewrites_one_file_in_partition(spark, workspace):
    table = workspace.table("events", TableLayout("time", ["key"]))
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(
            create_df(spark, SCHEMA, [(f"k{number}", JANUARY) for number in range(800)])
        )
    table.upsert(create_df(spark, SCHEMA, [("k7", MARCH)]), ["key"])
    base_part, new_part = table.version().parts
    assert len(base_part.removed) == 1 and new_part.rows == 800 - base_part.rows < 200
    reloaded_df = workspace.table("events").read()
    assert dict(tuples(reloaded_df.groupBy("time").count())) == {JANUARY: 799, MARCH: 1}

    assert table.superseded() == []
    assert spark.read.parquet(table.compact()).count() == 800
    assert {Path(folder).name for folder in table.superseded()} == {
        base_part.folder,
        new_part.folder,
    }


def test_small_appends_are_compacted_without_rewriting_large_part(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(-1000, 0))
    (large_part,) = table.version().parts
    for batch_id in range(50):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
        )
        assert len(table.version().parts) <= tables.MAX_PARTS
    assert large_part in workspace.table("numbers").version().parts
    assert tuples(table.read()) == [(number,) for number in range(-1000, 50)]


@pytest.mark.parametrize("limits", [(9, 9, 9), (0, 9, 9), (0, 0, 9), (0, 0, 0)])
def test_all_key_lookup_strategies_return_same_rows(
    spark, workspace, monkeypatch, limits
):
    for strategy, limit in zip(("PUSHED", "BROADCAST", "HASHED"), limits, strict=True):
        monkeypatch.setattr(lookup, f"_MAX_{strategy}_KEYS", limit)
    table = workspace.table("events")
    table.replace(
        create_df(
            spark, SCHEMA, [("a", JANUARY), ("a", MARCH), ("b", MARCH), (None, MARCH)]
        )
    )
    keys_df = create_df(
        spark, SCHEMA, [("a", MARCH), ("a", MARCH), ("c", MARCH), (None, MARCH)]
    )
    assert tuples(
        table.matching(lookup.KeySet(keys_df, list(SCHEMA))).drop(FILE_COLUMN)
    ) == [("a", MARCH)]


@pytest.mark.parametrize("key_count", [0, 100])
def test_key_prefilter_loses_no_rows_even_when_saturated(spark, key_count):
    keys_df = spark.range(0, 1000, 10).select(F.col("id").cast("int"))
    candidates, non_matches = map(
        tuples, lookup.sift(spark.range(1000), keys_df.union(keys_df), key_count)
    )
    assert sorted(candidates + non_matches) == [(number,) for number in range(1000)]
    assert set(tuples(keys_df)) <= set(candidates)


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, workspace):
    table = KeyedTable(workspace.table("latest"), ["key"], compact_after=2)
    batches = [
        [("a", MARCH), ("b", MARCH)],
        [("a", JANUARY)],
        [("c", JANUARY)],
        [("b", JANUARY)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table.upsert(create_df(spark, SCHEMA, rows), batch_id)
        expected |= rows
        assert tuples(table.read()) == sorted(expected.items())
        assert len(table.table.version().parts) <= 2


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def file_exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert file_exists(scoped_df)
    assert file_exists(unscoped_df) and not file_exists(scoped_df)

    discard(spark.read.parquet(*unscoped_df.inputFiles()))
    assert file_exists(unscoped_df)
    discard(unscoped_df)
    assert not file_exists(unscoped_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "step")
