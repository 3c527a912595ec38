"""Consistency checks between block numbers and block timestamps."""

from collections.abc import Iterable, Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.dates import first_day_of, midnight, date_to_month_number
from bridgelens.ingest.blocks import BlockRange, get_latest_blocks_as_of
from bridgelens.operators.rows import literal_rows, union_all
from bridgelens.settings import DEFAULTS, Settings

_PERIOD_SCHEMA = {
    "network": "string",
    "period_start": "date",
    "from_block": "bigint",
    "to_block": "bigint",
}


def compute_block_bounds(
    extracts: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return the minimum and maximum block number of each named extract."""
    aggregates = F.min("block_number").alias("min_block"), F.max("block_number").alias(
        "max_block"
    )
    bounds = (
        rows.select(F.lit(name).alias(name_column), *aggregates)
        for name, rows in extracts.items()
    )
    return union_all(bounds)


def audit_periods(
    rows: DataFrame, blocks: DataFrame, network: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the expected block range and mismatch counts for each month in the configured date range.

    `outside_range` counts rows timestamped in the period but outside its block range, and
    `outside_period` counts the reverse. Periods are literals in the query plan, so the input is
    scanned once and assigned to periods without a join.
    """
    boundaries = _get_period_boundaries(settings)
    block_ranges = [
        BlockRange(*bounds)
        for bounds in pairwise(get_latest_blocks_as_of(blocks, network, boundaries))
    ]
    block_time = F.col("block_time")
    block_number = F.col("block_number")

    def match_periods(conditions: Iterable[Column]) -> Column:
        period_starts = (
            F.when(condition, F.lit(start))
            for condition, start in zip(conditions, boundaries, strict=False)
        )
        return F.array_compact(F.array(*period_starts).cast("array<date>"))

    time_ranges = pairwise(map(midnight, boundaries))
    periods_by_time = match_periods(
        (block_time >= start) & (block_time < end) for start, end in time_ranges
    )
    periods_by_block = match_periods(
        block_range.holds(block_number) for block_range in block_ranges
    )
    in_period = F.array_contains("by_time", F.col("period_start"))
    in_range = F.array_contains("by_block", F.col("period_start"))
    period_stats = (
        rows.select(
            block_number,
            periods_by_time.alias("by_time"),
            periods_by_block.alias("by_block"),
        )
        .withColumn("period_start", F.explode(F.array_union("by_time", "by_block")))
        .groupBy("period_start")
        .agg(
            F.count_if(in_period).alias("row_count"),
            F.min(F.when(in_period, block_number)).alias("min_block"),
            F.max(F.when(in_period, block_number)).alias("max_block"),
            F.count_if(in_period & ~in_range).alias("outside_range"),
            F.count_if(~in_period).alias("outside_period"),
        )
    )
    periods = [
        (network, str(start), *block_range)
        for start, block_range in zip(boundaries, block_ranges, strict=False)
    ]
    report = literal_rows(rows.sparkSession, _PERIOD_SCHEMA, periods).join(
        period_stats, "period_start", "left"
    )
    count_columns = ["row_count", "outside_range", "outside_period"]
    return report.fillna(0, count_columns).select(
        *_PERIOD_SCHEMA, *period_stats.columns[1:]
    )


def _get_period_boundaries(settings: Settings) -> list[date]:
    """Return the start date, the first day of every month in between, and the end date."""
    months = range(
        date_to_month_number(settings.start_date) + 1,
        date_to_month_number(settings.end_date) + 1,
    )
    return sorted({settings.start_date, *map(first_day_of, months), settings.end_date})
