"""Compute the outstanding download requests from the landed pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.labels import first_matching_label
from bridgelens.ingest.blocks import BlockRange
from bridgelens.operators.lineage import materialize
from bridgelens.operators.ordering import with_running_values
from bridgelens.operators.rows import literal_rows
from bridgelens.sources import pages


def _get_pagination_progress(
    parsed_pages: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return `pages_reached`, `records_held` and a `complete` flag for each request.

    Only consecutive successful pages starting at page 1 count, using the latest successful
    attempt of each. The first such page that is not full completes the request.
    """
    page_no = F.col("page_no")
    attempt = F.struct("page_id", pages.record_count().alias("records"), "page_size")
    is_successful = ~pages.has_failed() & (page_no >= 1)
    latest_attempts = materialize(
        parsed_pages.groupBy(*request_keys, "page_no")
        .agg(F.max(F.when(is_successful, attempt)).alias("attempt"))
        .select(
            *request_keys,
            "page_no",
            F.col("attempt").isNotNull().cast("int").alias("good"),
            F.col("attempt.records").alias("records"),
            (F.col("attempt.records") < F.col("attempt.page_size")).alias("is_last"),
        )
    )
    running_sums = {"good_pages": "good", "held": "records"}
    pages_with_totals = with_running_values(
        latest_attempts, request_keys, ["page_no"], sums=running_sums
    )
    is_contiguous = (F.col("good") == 1) & (F.col("good_pages") == page_no)
    records_fetched = F.max(F.when(is_contiguous, F.col("held")))
    records_at_completion = F.min(
        F.when(is_contiguous & F.col("is_last"), F.col("held"))
    )
    return pages_with_totals.groupBy(*request_keys).agg(
        F.count_if(is_contiguous).alias("pages_reached"),
        F.coalesce(records_at_completion, records_fetched).alias("records_held"),
        records_at_completion.isNotNull().alias("complete"),
    )


def compute_wallet_backlog(
    wallets: DataFrame, transaction_pages: DataFrame
) -> DataFrame:
    """Return each wallet's fetch state and, if it is incomplete, the next page to request."""
    parsed_pages = pages.parse_pages(
        transaction_pages, nothing_found=[pages.NO_TRANSACTIONS]
    )
    is_complete = F.col("complete")
    fetch_state = first_matching_label(
        [(is_complete, "complete"), (~is_complete, "unfinished")], "not_started"
    )
    next_page = (
        F.when(is_complete, None).otherwise(F.col("pages_reached") + 1).cast("int")
    )
    return (
        wallets.join(
            _get_pagination_progress(parsed_pages, ["wallet"]), "wallet", "left"
        )
        .fillna(0, ["pages_reached", "records_held"])
        .select(
            "wallet",
            fetch_state.alias("fetch_state"),
            next_page.alias("next_page"),
            "records_held",
        )
    )


def compute_log_backlog(log_pages: DataFrame, span: BlockRange) -> DataFrame:
    """Find the gaps in a closed block range that no completed log request covers.

    Requests may overlap, so a sweep line is used to avoid pairwise comparisons. Each request adds
    +1 at its first block and -1 after its last; gaps are where the running count is 0.
    """
    parsed_pages = pages.parse_pages(
        log_pages, nothing_found=[pages.NO_LOGS], trust_body=True
    )
    start = F.greatest("from_block", F.lit(span.first))
    stop = F.least("to_block", F.lit(span.last)) + 1
    requests = _get_pagination_progress(parsed_pages, ["from_block", "to_block"])
    covered_ranges = requests.filter(F.col("complete") & (start < stop))

    # Treat blocks outside the range as covered, so that a gap can end at either boundary.
    boundary_deltas = [(span.first, -1), (span.last + 1, 1)]
    coverage_deltas = materialize(
        literal_rows(
            log_pages.sparkSession,
            {"block": "bigint", "change": "int"},
            boundary_deltas,
        )
        .union(
            covered_ranges.select(
                F.explode(F.create_map(start, F.lit(1), stop, F.lit(-1)))
            )
        )
        .groupBy("block")
        .agg(F.sum("change").alias("change"), F.lit(0).alias("chain"))
        .filter(F.col("change") != 0)
    )
    running_coverage = with_running_values(
        coverage_deltas,
        ["chain"],
        ["block"],
        sums_before={"net_change": "change"},
        previous={"from_block": "block"},
    )
    return running_coverage.filter(F.col("net_change") == -1).select(
        "from_block",
        (F.col("block") - 1).alias("to_block"),
        (F.col("block") - F.col("from_block")).alias("block_count"),
    )
