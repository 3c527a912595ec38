"""Compute running values and row numbers within groups that are too large for one task.

A standard window sorts each group in a single task. These operators range-partition a group into
consecutive sorted runs of similar size, process the runs in parallel and exchange only one summary
row per run. Run boundaries adapt to the data, so skew within a group does not matter.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.measures import integer_divide
from bridgelens.operators.lineage import materialize, materialize_counted
from bridgelens.operators.rows import union_all
from bridgelens.operators.skew import HotKeys, detect_hot_keys, is_hot
from bridgelens.session import get_shuffle_partitions

_RUNS_PER_PARTITION = 16


def _sort_with_sequence_ids(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add an increasing `_serial` ID that is consecutive within each partition.

    Range boundaries are sampled and can differ between evaluations, so materialize the result.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_serial", F.monotonically_increasing_id())


def with_running_values(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, str] | None = None,
    sums_before: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running sums and previous values per key. Pass only the columns that are needed.

    A regular key uses a single window. A hot key uses one window per run, starting with a carry-in
    row that holds the accumulated values of all preceding runs. Unlike adding those values
    afterwards, this avoids a join and preserves the full scale of decimal sums.

    Args:
        order_by: sort order within each key.
        sums: output column -> column to sum over the current and all preceding rows.
        sums_before: like `sums`, but over preceding rows only; null if they have no value.
        previous: output column -> column to take the last preceding non-null value from.
        spread_by: columns used to split a hot key's tied rows; dropped from the output.
        hot: result of `detect_hot_keys`, if already known or cheaper to get from another DataFrame.
    """
    sums, sums_before, previous = sums or {}, sums_before or {}, previous or {}
    hot = detect_hot_keys(df, key_cols) if hot is None else hot

    # Each output column starts as a copy of its source; carry-in rows hold its accumulated value.
    source_cols = {
        name: F.col(source)
        for name, source in {**sums, **sums_before, **previous}.items()
    }
    df = df.withColumns({**source_cols, "_run": F.lit(0), "_opening": F.lit(False)})
    input_dfs = [df.filter(~is_hot(key_cols, hot)).drop(*spread_by)]
    if hot:
        numbered_df = _sort_with_sequence_ids(
            df.filter(is_hot(key_cols, hot)), [*key_cols, *order_by, *spread_by]
        )
        numbered_df, row_count = materialize_counted(numbered_df.drop(*spread_by))
        run_size = (
            row_count // (_RUNS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
            + 1
        )
        runs = numbered_df.withColumn(
            "_run", integer_divide(F.col("_serial"), run_size)
        )
        input_dfs += [
            runs,
            _build_carry_in_rows(runs, key_cols, [*sums, *sums_before], [*previous]),
        ]

    run_window = Window.partitionBy(*key_cols, "_run").orderBy(
        F.desc("_opening"), *order_by
    )
    cumulative_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {
        **{name: F.sum(name).over(cumulative_window) for name in sums},
        **{name: F.sum(name).over(preceding_window) for name in sums_before},
        **{name: F.last(name, True).over(preceding_window) for name in previous},
    }
    result_df = (
        union_all(input_dfs).withColumns(running_cols).filter(~F.col("_opening"))
    )
    return result_df.drop("_run", "_serial", "_opening")


def _build_carry_in_rows(
    runs: DataFrame,
    key_cols: Sequence[str],
    sum_cols: Sequence[str],
    last_value_cols: Sequence[str],
) -> DataFrame:
    """Build one row per key and run with the sums and last non-null values of preceding runs."""

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_serial")))

    run_summaries = runs.groupBy(*key_cols, "_run").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(last_non_null(name).alias(name) for name in last_value_cols),
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return run_summaries.select(
        *key_cols,
        "_run",
        F.lit(True).alias("_opening"),
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        *(
            F.last(name, True).over(preceding_window).alias(name)
            for name in last_value_cols
        ),
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`.

    Args:
        group_cols: non-null columns of bounded cardinality, such as months and labels.
        order_by: sort order. End it with a unique column so that ties can span partitions.
    """
    runs = materialize(
        _sort_with_sequence_ids(df, [*group_cols, *order_by]).withColumn(
            "_run", F.spark_partition_id()
        )
    )
    # The broadcast is bounded by one offset per partition plus one per group.
    offsets = F.broadcast(compute_run_offsets(runs, group_cols, "_run", "_serial"))
    return (
        runs.join(offsets, [*group_cols, "_run"])
        .withColumn("position", F.col("_serial") + F.col("offset"))
        .select(*df.columns, "position", "group_size")
    )


def compute_run_offsets(
    df: DataFrame, group_cols: Sequence[str], run_col: str, sequence_col: str
) -> DataFrame:
    """Return one row per group and run with the `offset` that converts sequence IDs to positions.

    Args:
        run_col: column that orders the runs within a group.
        sequence_col: column of consecutive numbers within each run, with any starting value.
    """
    run_stats = df.groupBy(*group_cols, run_col).agg(
        F.count("*").alias("_rows"), F.max(sequence_col).alias("_last")
    )
    group_window = Window.partitionBy(*group_cols)
    return run_stats.withColumns(
        {
            "offset": F.sum("_rows").over(group_window.orderBy(run_col))
            - F.col("_last"),
            "group_size": F.sum("_rows").over(group_window),
        }
    ).drop("_rows", "_last")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so only a large group's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
