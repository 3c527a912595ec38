"""Test helpers for comparing results, running SQL definitions, and injecting job failures."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from bridgelens import schemas
from bridgelens.definitions import load_sql_definition


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    connection.sql("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_records(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls last."""
    rows = _arrow_to_tuples((frame.select(*columns) if columns else frame).toArrow())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        Counter(_arrow_to_tuples(table.drop_columns(float_columns)))
        for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"

    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        columns = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        for left, right in zip(*columns, strict=True):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            ), name


def assert_matches_sql_definition(
    frame: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that a DataFrame matches the result of the named SQL definition on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(
            frame.toArrow(), connection.sql(load_sql_definition(name)).to_arrow_table()
        )


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Override the shared session's configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_volume(spark: SparkSession) -> Iterator[Counter]:
    """Count a block's `shuffles` and their `rows` and `bytes`, with auto-broadcast disabled."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    volume = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield volume
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        volume.update(
            rows=metrics.shuffleWriteRecords(), bytes=metrics.shuffleWriteBytes()
        )
        volume["shuffles"] += metrics.shuffleWriteRecords() > 0


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_after_calls(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, calls: int
) -> None:
    """Patch a function to run normally `calls` times, then raise `Stopped` on every later call."""
    original = getattr(target, name)
    remaining_calls = iter(range(calls))

    def wrapper(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, check: Callable, *names: str
) -> Iterator[dict]:
    """Submit `check` for each selected test using the fixture, and yield futures keyed by case.

    A single check is too small to saturate the CPU cores, so several run concurrently.

    Args:
        names: Test parameter names whose values form the case key and are passed to `check`.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [tuple(test.callspec.params[name] for name in names) for test in tests]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(check, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
