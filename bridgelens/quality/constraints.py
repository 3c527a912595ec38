"""Not-null, maximum length and primary key constraints for the warehouse tables.

Parquet does not enforce constraints, so every load validates its rows before writing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens import schemas
from bridgelens.functions.text import empty_as_null
from bridgelens.operators.lineage import materialize_measured
from bridgelens.operators.rows import REJECT_REASON_COLUMN, Screened
from bridgelens.operators.skew import salted_join
from bridgelens.quality.checks import find_duplicate_keys

# Lengths of a hash, an address and a function selector, including the 0x prefix.
HASH_LENGTH = 66
ADDRESS_LENGTH = 42
SELECTOR_LENGTH = 10


@dataclass(frozen=True)
class TableConstraints:
    """Constraints that a table's rows must satisfy."""

    table: str
    key: Sequence[str]
    not_null: Sequence[str]
    max_length: Mapping[str, int]

    def fault(self) -> Column:
        """Return a row's not-null and length violations as a string, or null if there are none."""
        return _describe_violations(self._row_rules())

    def screen(self, df: DataFrame, check_key: bool = True) -> Screened:
        """Split rows into accepted and rejected. All rows with a duplicate key are rejected.

        Args:
            check_key: set to False to save a pass when keys are already guaranteed to be unique.
        """
        flagged_df, rules = self._marked(df, check_key)
        validated_df = flagged_df.withColumn(
            REJECT_REASON_COLUMN, _describe_violations(rules)
        )
        return Screened.split(validated_df, df.columns, df.columns)

    def violations(self, df: DataFrame, check_key: bool = True) -> DataFrame:
        """Return one row per input row and violated rule, including the key columns."""
        flagged_df, rules = self._marked(df, check_key)
        violated_rules = (
            F.when(predicate, F.struct(*map(F.lit, rule)))
            for rule, predicate in rules.items()
        )
        exploded_rules = F.inline(F.array_compact(F.array(*violated_rules))).alias(
            "rule_name", "column_name"
        )
        return flagged_df.select(
            F.lit(self.table).alias("table_name"), *self.key, exploded_rules
        )

    def _row_rules(self) -> dict[tuple[str, str], Column]:
        rules = {("not_null", name): F.col(name).isNull() for name in self.not_null}
        for name, limit in self.max_length.items():
            rules["max_length", name] = F.length(name) > limit
        return rules

    def _marked(self, df: DataFrame, check_key: bool) -> tuple[DataFrame, dict]:
        rules = self._row_rules()
        if not check_key:
            return df, rules
        # Shuffle only the key columns. Duplicates are rare, so the join is usually skipped.
        duplicate_keys_df = find_duplicate_keys(df.select(*self.key).dropna(), self.key)
        duplicate_keys_df, metrics = materialize_measured(
            duplicate_keys_df, keys=F.count("*")
        )
        if not metrics["keys"]:
            return df, rules
        flagged_df = salted_join(
            df, duplicate_keys_df, self.key, spread_by=df.columns, how="left"
        )
        return flagged_df, rules | {("primary_key", "*"): F.col("copies").isNotNull()}


def _describe_violations(rules: Mapping[tuple[str, str], Column]) -> Column:
    violated_rules = (
        F.when(predicate, f"{rule}({column})")
        for (rule, column), predicate in rules.items()
    )
    return empty_as_null(F.concat_ws(", ", *violated_rules))


DEPOSIT_CONSTRAINTS = TableConstraints(
    table="deposits",
    key=schemas.DEPOSIT_KEY,
    not_null=(
        *schemas.DEPOSIT_KEY,
        "block_number",
        "unix_time",
        "block_time",
        "from_address",
        "value_eth",
    ),
    max_length={
        "tx_hash": HASH_LENGTH,
        "message_hash": HASH_LENGTH,
        "from_address": ADDRESS_LENGTH,
        "to_address": ADDRESS_LENGTH,
    },
)

TRANSACTION_CONSTRAINTS = TableConstraints(
    table="transactions",
    key=schemas.TRANSACTION_KEY,
    not_null=("tx_hash", "block_number", "block_time", "from_address"),
    max_length={
        "tx_hash": HASH_LENGTH,
        "from_address": ADDRESS_LENGTH,
        "to_address": ADDRESS_LENGTH,
        "method_id": SELECTOR_LENGTH,
    },
)


def count_violations(violations_df: DataFrame) -> DataFrame:
    """Count the rows from `TableConstraints.violations` by table and rule."""
    return violations_df.groupBy("table_name", "rule_name").agg(
        F.count("*").alias("violations")
    )
