"""Parse raw block explorer API responses: JSON bodies of the form {status, message, result}.

`result` is an array of records on success, and an error message or null otherwise. Bodies are
parsed as VARIANT, which distinguishes these cases and rejects truncated JSON entirely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.labels import first_matching_label
from bridgelens.functions.text import to_list_literal
from bridgelens.operators.rows import filter_without_pushdown
from bridgelens.schemas import LOG_FIELDS, TRANSACTION_FIELDS, Schema, to_ddl

DELIVERED, EMPTY = "delivered", "empty"
HTTP_ERROR = "http_error"
UNREADABLE = "unreadable"
API_ERROR = "api_error"

# Messages the explorer returns for a valid request with no results.
NO_LOGS = "No records found"
NO_TRANSACTIONS = "No transactions found"


def parse_pages(
    pages: DataFrame,
    record_schema: Schema | None = None,
    nothing_found: Sequence[str] = (NO_LOGS, NO_TRANSACTIONS),
    trust_body: bool = False,
) -> DataFrame:
    """Replace each page's body with its `outcome`, parsed `records` and any `error_text`.

    Args:
        record_schema: the fields to read from each record; if omitted, records can only be counted.
        nothing_found: messages that mark an unsuccessful response as empty rather than failed.
        trust_body: accept a complete, successful body regardless of the HTTP status.
    """
    # The parser ignores trailing text, so wrap the body in an array with a sentinel to detect it.
    wrapped_json = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]")))
    envelopes_type = "array<struct<status: variant, message: string>>"
    records_type = f"array<struct<{to_ddl(record_schema or {})}>>"
    parsed_pages = pages.withColumn("_json", wrapped_json).withColumns(
        {
            "_items": F.try_variant_get("_json", "$", envelopes_type),
            "_list": F.try_variant_get("_json", "$[0].result", records_type),
        }
    )
    envelope = F.when(F.array_size("_items") == 2, F.get("_items", 0))
    result = F.when(
        F.col("_list").isNull(), F.try_variant_get("_json", "$[0].result", "variant")
    )
    parsed_pages = parsed_pages.withColumns(
        {
            "_readable": envelope.isNotNull(),
            "_listed": F.to_json(envelope["status"]).eqNullSafe('"1"')
            & F.col("_list").isNotNull(),
            "_message": envelope["message"],
            "_text": F.when(
                F.schema_of_variant(result) == "STRING", result.cast("string")
            ),
        }
    )
    outcome = F.col("outcome")
    return parsed_pages.withColumn(
        "outcome", _classify_outcome(nothing_found, trust_body)
    ).select(
        *pages.drop("body").columns,
        outcome,
        F.when(outcome == DELIVERED, F.col("_list")).alias("records"),
        F.when(outcome == API_ERROR, F.coalesce("_text", "_message")).alias(
            "error_text"
        ),
    )


def _classify_outcome(nothing_found: Sequence[str], trust_body: bool) -> Column:
    is_api_success = F.col("_listed")
    is_accepted = F.col("http_status").eqNullSafe(200) | (
        is_api_success & F.lit(trust_body)
    )
    response_text = F.concat_ws("\n", "_message", "_text")
    outcome_rules = [
        (~is_accepted, HTTP_ERROR),
        (~F.col("_readable"), UNREADABLE),
        (is_api_success & (F.array_size("_list") > 0), DELIVERED),
        (is_api_success, EMPTY),
        *((response_text.contains(message), EMPTY) for message in nothing_found),
    ]
    return first_matching_label(outcome_rules, API_ERROR)


def parse_log_pages(pages: DataFrame) -> DataFrame:
    """Parse event log responses, accepting a successful body regardless of the HTTP status."""
    record_schema = {**dict.fromkeys(LOG_FIELDS, "string"), "topics": "array<string>"}
    return parse_pages(pages, record_schema, [NO_LOGS], trust_body=True)


def parse_transaction_pages(pages: DataFrame) -> DataFrame:
    """Parse wallet transaction history responses."""
    return parse_pages(
        pages, dict.fromkeys(TRANSACTION_FIELDS, "string"), [NO_TRANSACTIONS]
    )


def _explode_records(
    parsed_pages: DataFrame, fields: dict[str, str], *page_columns: str
) -> DataFrame:
    # Exploding the column directly would make Catalyst add a filter that parses each body again.
    records = F.when(F.col("outcome") == DELIVERED, F.col("records"))
    exploded_df = parsed_pages.select(
        "*", F.posexplode(records).alias("record_no", "record")
    )
    record_columns = (
        F.col("record")[field].alias(name) for field, name in fields.items()
    )
    return exploded_df.select("page_id", "record_no", *page_columns, *record_columns)


def explode_log_records(parsed_pages: DataFrame) -> DataFrame:
    """Return one raw log per record, with its position in the page. String values are unchanged."""
    return _explode_records(parsed_pages, LOG_FIELDS).withColumn(
        "topics", to_list_literal(F.col("topics"))
    )


def explode_transaction_records(parsed_pages: DataFrame) -> DataFrame:
    """Return one raw transaction per record, tagged with the requested wallet."""
    return _explode_records(parsed_pages, TRANSACTION_FIELDS, "wallet")


def has_failed() -> Column:
    """Return whether a parsed page needs a retry. An empty page counts as a success."""
    return ~F.col("outcome").isin(DELIVERED, EMPTY)


def record_count() -> Column:
    """Return the number of records in a parsed page."""
    return F.coalesce(F.array_size("records"), F.lit(0)).cast("bigint")


def failed_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the failed requests with the columns needed to retry them."""
    return filter_without_pushdown(parsed_pages, has_failed()).drop("records")


def summarize_page_outcomes(pages: DataFrame, page_kind: str) -> DataFrame:
    """Return each page's outcome and whether it is full, meaning the next page must be fetched."""
    is_full = (F.col("outcome") == DELIVERED) & (record_count() >= F.col("page_size"))
    return parse_pages(pages).select(
        F.lit(page_kind).alias("page_kind"),
        "page_id",
        "outcome",
        record_count().alias("record_count"),
        is_full.alias("page_full"),
        "error_text",
    )
