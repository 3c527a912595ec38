"""Conversions between dates and block numbers."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.dates import midnight
from bridgelens.functions.measures import integer_divide
from bridgelens.settings import DEFAULTS, BlockClock, Settings

CHUNK_BLOCKS = 100_000
# Maximum number of logs an explorer returns for one block range.
EXPLORER_RESULT_CAP = 10_000


class BlockRange(NamedTuple):
    """An inclusive range of block numbers; None leaves that end unbounded."""

    first: int | None = None
    last: int | None = None

    @classmethod
    def parse(cls, text: str) -> "BlockRange":
        """Parse a closed range in FIRST-LAST format."""
        first, last = map(int, text.split("-"))
        return cls(first, last)

    def holds(self, block: Column) -> Column:
        """Return whether a block number is within the range."""
        in_range = block.isNotNull()
        if self.first is not None:
            in_range &= block >= self.first
        if self.last is not None:
            in_range &= block <= self.last
        return in_range

    def holds_parsed(self, is_number: Column, block: Column) -> Column:
        """Like `holds`, but treat numeric text that overflowed to null as the maximum bigint."""
        return is_number & self.holds(F.coalesce(block, F.lit(2**63 - 1)))


def get_block_range_from_clock(
    clock: BlockClock, settings: Settings = DEFAULTS
) -> BlockRange:
    """Return the analysis window's block range, assuming a constant block interval."""
    return BlockRange(
        clock.height_on(settings.start_date), clock.height_on(settings.end_date)
    )


def get_block_range_from_index(
    blocks: DataFrame, network: str, settings: Settings = DEFAULTS
) -> BlockRange:
    """Look up the analysis window's block range in a network's block index."""
    return BlockRange(
        *get_latest_blocks_as_of(
            blocks, network, [settings.start_date, settings.end_date]
        )
    )


def get_latest_blocks_as_of(
    blocks: DataFrame, network: str, dates: Sequence[date]
) -> list[int | None]:
    """Return a network's highest indexed block at or before midnight for each of a few dates."""
    blocks_as_of = (
        F.when(F.col("block_time") <= midnight(day), F.col("block_number"))
        for day in dates
    )
    return list(
        blocks.filter(F.col("network") == network)
        .agg(*map(F.max, blocks_as_of))
        .first()
    )


def get_blocks_by_date(
    blocks: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find the closest blocks at or before and at or after midnight, per network and date.

    This is an as-of join in both directions. Blocks are first aggregated to one row per network
    and day, so the forward-fill and backward-fill windows are bounded by the number of days.
    """
    block = F.struct("block_time", "block_number")
    block_date = F.to_date("block_time")
    daily_blocks = blocks.groupBy("network", block_date.alias("lookup_date")).agg(
        F.min(block).alias("opening"),
        F.max(block).alias("closing"),
        F.max(F.when(F.col("block_time") == block_date.cast("timestamp"), block)).alias(
            "at_midnight"
        ),
    )
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    date_spine = blocks.select("network").distinct().withColumn("lookup_date", dates)

    network_window = Window.partitionBy("network")
    forward_fill_window = network_window.orderBy("lookup_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    backward_fill_window = network_window.orderBy(F.desc("lookup_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        date_spine.join(daily_blocks, ["network", "lookup_date"], "full")
        .withColumns(
            {
                "before": F.coalesce(
                    "at_midnight", F.last("closing", True).over(forward_fill_window)
                ),
                "after": F.last("opening", True).over(backward_fill_window),
            }
        )
        .filter(F.col("lookup_date").between(start_date, end_date))
        .select(
            "network",
            "lookup_date",
            F.col("before.block_number").alias("block_before"),
            F.col("before.block_time").alias("time_before"),
            F.col("after.block_number").alias("block_after"),
            F.col("after.block_time").alias("time_after"),
        )
    )


def compute_chunk_coverage(
    deposits: DataFrame, span: BlockRange, chunk_size: int = CHUNK_BLOCKS
) -> DataFrame:
    """Split a closed block range into request chunks and count the ingested logs in each.

    A chunk that is `at_cap` may have been truncated by the explorer and needs smaller requests.
    The running total uses an unpartitioned window, bounded by the number of chunks in the range.
    """
    block = F.col("block_number")
    deposits_by_chunk = deposits.filter(span.holds(block)).groupBy(
        integer_divide(block - span.first, chunk_size).alias("id")
    )
    chunks = deposits.sparkSession.range((span.last - span.first) // chunk_size + 1)
    chunk_start = F.col("id") * chunk_size + span.first
    log_count = F.coalesce("count", F.lit(0))
    return chunks.join(deposits_by_chunk.count(), "id", "left").select(
        (F.col("id") + 1).cast("int").alias("chunk_no"),
        chunk_start.alias("from_block"),
        F.least(chunk_start + (chunk_size - 1), F.lit(span.last)).alias("to_block"),
        log_count.alias("log_count"),
        F.sum(log_count).over(Window.orderBy("id")).alias("running_total"),
        (log_count >= EXPLORER_RESULT_CAP).alias("at_cap"),
    )
