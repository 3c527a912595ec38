"""Building blocks for the data quality validation suites.

Each check produces findings: the violating rows or keys serialized as JSON, each with a violation
count. Reports only sum these counts, so they are always consistent with the stored findings.
"""

import logging
import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.operators.lineage import observe_metrics
from bridgelens.operators.lookup import KeySet
from bridgelens.operators.rows import literal_rows, union_all
from bridgelens.sources.workspace import Workspace

log = logging.getLogger(__name__)

ERROR, WARNING = "error", "warning"
_FINDING_SCHEMA = {"check_name": "string", "violations": "bigint", "record": "string"}


class Check(NamedTuple):
    """A check's name and severity. Errors fail the suite; warnings do not."""

    name: str
    severity: str = ERROR


@dataclass(frozen=True)
class Audit:
    """A group of checks and their findings."""

    checks: tuple[Check, ...]
    findings: DataFrame

    def run(
        self, name: str, workspace: Workspace, columns: Sequence[Column | str] = ("*",)
    ) -> DataFrame:
        """Write the findings and the report, log failed checks, and return the stored report.

        Args:
            columns: columns or expressions to select from `report` before writing it.
        """
        findings_df = workspace.report(f"{name}_findings", self.findings)
        failed_checks = F.collect_list(F.when(~F.col("passed"), F.col("check_name")))
        report_df, observation = observe_metrics(
            Audit(self.checks, findings_df).report(), failed=failed_checks
        )
        stored_report_df = workspace.report(name, report_df.select(*columns))
        if observation.get["failed"]:
            log.warning("%s: failed %s", name, sorted(observation.get["failed"]))
        return stored_report_df

    def report(self) -> DataFrame:
        """Return one row per check, even without findings, with the overall `suite_passed` flag."""
        schema = {"check_name": "string", "severity": "string"}
        checks_df = literal_rows(self.findings.sparkSession, schema, self.checks)
        counts_df = self.findings.groupBy("check_name").agg(
            F.sum("violations").alias("violations")
        )
        passed_or_warning = F.col("passed") | (F.col("severity") == WARNING)
        return (
            checks_df.join(counts_df, "check_name", "left")
            .fillna(0, ["violations"])
            .withColumn("passed", F.col("violations") == 0)
            .withColumn(
                "suite_passed", F.bool_and(passed_or_warning).over(Window.partitionBy())
            )
        )


def combine_audits(audits: Iterable[Audit]) -> Audit:
    """Merge multiple audits into one. Checks are independent, so all run even if some fail."""
    audits = list(audits)
    checks = tuple(check for audit in audits for check in audit.checks)
    return Audit(checks, union_all(audit.findings for audit in audits))


def _findings(
    rows: DataFrame,
    record_columns: Sequence[str],
    check_name: Column,
    violation_count: Column,
) -> DataFrame:
    return rows.select(
        check_name.alias("check_name"),
        violation_count.cast("bigint").alias("violations"),
        F.to_json(F.struct(*record_columns), {"ignoreNullFields": "false"}).alias(
            "record"
        ),
    )


def _build_single_check_audit(
    check: Check, violations_df: DataFrame, violation_count: Column | int = 1
) -> Audit:
    findings_df = _findings(
        violations_df, violations_df.columns, F.lit(check.name), F.lit(violation_count)
    )
    return Audit((check,), findings_df)


def audit_rows(rows: DataFrame, tests: Mapping[Check, Column]) -> Audit:
    """Evaluate all row-level tests in a single pass. A true predicate marks a violation."""
    failed_checks = F.array_compact(
        F.array(*(F.when(predicate, check.name) for check, predicate in tests.items()))
    )
    has_violation = reduce(operator.or_, tests.values())
    violations_df = rows.filter(has_violation).withColumn(
        "_check", F.explode(failed_checks)
    )
    return Audit(
        tuple(tests), _findings(violations_df, rows.columns, F.col("_check"), F.lit(1))
    )


def build_not_null_tests(columns: Iterable[str]) -> dict[Check, Column]:
    """Build a row-level not-null test for each column."""
    return {Check(f"null_{name}"): F.col(name).isNull() for name in columns}


def audit_required_columns(rows: DataFrame, columns: Iterable[str]) -> Audit:
    """Report a failed check for each missing column. Columns that exist produce no check."""
    checks = tuple(
        Check(f"missing_{name}") for name in columns if name not in rows.columns
    )
    findings = [(check.name, 1, None) for check in checks]
    return Audit(checks, literal_rows(rows.sparkSession, _FINDING_SCHEMA, findings))


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts in `copies`. Nulls are treated as equal."""
    return (
        rows.groupBy(*key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def audit_duplicate_rows(check: Check, rows: DataFrame, key: Sequence[str]) -> Audit:
    """Count duplicate rows, excluding the first occurrence of each key."""
    return _build_single_check_audit(
        check, find_duplicate_keys(rows, key), F.col("copies") - 1
    )


def unique_key(check: Check, rows: DataFrame, key: Sequence[str]) -> Audit:
    """Check uniqueness, counting one violation per duplicated non-null key."""
    return _build_single_check_audit(
        check, find_duplicate_keys(rows.select(*key).dropna(), key)
    )


def unique_long_key(check: Check, rows: DataFrame, key: Sequence[str]) -> Audit:
    """Run `unique_key` on materialized rows with long keys, such as hex-encoded hashes.

    Keys are prefiltered by 64-bit hash, so a full key is shuffled only if its hash is duplicated.
    """
    hashed_df = rows.select(*key).dropna().withColumn("_digest", F.xxhash64(*key))
    duplicate_hashes = KeySet(find_duplicate_keys(hashed_df, ["_digest"]), ["_digest"])
    return unique_key(check, duplicate_hashes.within(hashed_df), key)


def accepted_values(
    check: Check, rows: DataFrame, column: str, accepted_values: Collection[str]
) -> Audit:
    """Count the distinct non-null values of a column that are not in `accepted_values`."""
    return _build_single_check_audit(
        check,
        rows.filter(~F.col(column).isin(*accepted_values)).groupBy(column).count(),
    )


def audit_row_counts(
    check: Check,
    raw_keys_df: DataFrame,
    processed_keys_df: DataFrame,
    deduplicated: bool = False,
) -> Audit:
    """Reconcile row counts by key, reporting each mismatch as expected minus processed rows.

    Args:
        raw_keys_df, processed_keys_df: the key columns of each dataset, with matching names.
        deduplicated: expect one processed row per distinct raw key instead of per raw row.
    """
    combined_df = raw_keys_df.withColumn("_raw", F.lit(True)).unionByName(
        processed_keys_df.withColumn("_raw", F.lit(False))
    )
    counts_df = combined_df.groupBy(*raw_keys_df.columns).agg(
        F.count_if("_raw").alias("raw_rows"),
        F.count_if(~F.col("_raw")).alias("processed_rows"),
    )
    expected_count = (
        F.least("raw_rows", F.lit(1)) if deduplicated else F.col("raw_rows")
    )
    count_diff = expected_count - F.col("processed_rows")
    return _build_single_check_audit(
        check, counts_df.filter(count_diff != 0), count_diff
    )
