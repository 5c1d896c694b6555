"""Test helpers for comparing results and inspecting query plans and data files."""

import math
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from itertools import count, takewhile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.raw import RAW_SCHEMAS, get_raw_path


def collect_rows(df, *columns):
    """Collect rows as plain tuples, sorted with nulls first."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_sql_rows(statement, data_dir):
    return _to_sorted_rows(
        _get_duckdb_connection(data_dir).sql(statement).to_arrow_table()
    )


def sort_records(records):
    return sorted(records, key=_sort_key)


def assert_matches_sql(result, statement, data_dir):
    """Assert that a DataFrame or Arrow table matches the schema and rows of a DuckDB query.

    Floats are compared with a tolerance to allow for rounding differences in sums.
    """
    actual_table = result.toArrow() if isinstance(result, DataFrame) else result
    expected_table = _get_duckdb_connection(data_dir).sql(statement).to_arrow_table()
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    actual = _to_sorted_rows(actual_table.cast(expected_table.schema))
    expected = _to_sorted_rows(expected_table)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def query_name(parameter):
    """Return a pytest ID: the query function's name, or "sql" for a SQL statement."""
    return getattr(parameter, "__name__", "sql")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_executed_plan_nodes(df):
    """Execute the DataFrame and return its executed plan nodes, counting reused shuffles once."""

    def walk_plan(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = _scala_seq_to_list(node.children())
        for child in [*children, *_scala_seq_to_list(node.subqueries())]:
            yield from walk_plan(child)

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def sum_plan_metric(nodes, node_prefix, name):
    """Sum the metric ``name`` over executed plan nodes whose names start with ``node_prefix``."""
    node_metrics = [
        node.metrics() for node in nodes if node.nodeName().startswith(node_prefix)
    ]
    return sum(
        metrics.apply(name).value()
        for metrics in node_metrics
        if metrics.contains(name)
    )


@contextmanager
def recorded_plans(spark):
    """Capture the physical plans of all actions in the block, including writes.

    The yielded list is populated only when the block exits.
    """

    def iter_executions_newest_first():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    plans.extend(execution.physicalPlanDescription() for execution in new_executions)


def list_parquet_files(directory):
    """List Parquet files recursively. File names change when a partition is rewritten."""
    return sorted(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def make_hit(user_id, event_time, **extra_fields):
    """Build a web hit record, parsing ``event_time`` from an ISO 8601 string."""
    timestamp = event_time and datetime.fromisoformat(event_time)
    return {"user_id": user_id, "event_time": timestamp, **extra_fields}


def with_failing_tasks(df):
    """Union the DataFrame with a copy of itself whose tasks fail on their first row."""
    failing_df = df.repartition(2).where("raise_error('broke off ' || rand()) IS NULL")
    return df.unionByName(failing_df)


@contextmanager
def stop_before_call(module, name, calls):
    """Patch a function to allow ``calls`` calls and raise ``InterruptedError`` on later ones.

    The test fails unless the block raises that error.
    """
    original_func = getattr(module, name)
    call_counter = count()

    def call_or_interrupt(*args):
        if next(call_counter) >= calls:
            raise InterruptedError
        return original_func(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, name, call_or_interrupt)
        yield


def close_duckdb_connections():
    """Close cached DuckDB connections. Must run before the interpreter tears down its modules."""
    _get_duckdb_connection.cache_clear()


def _scala_seq_to_list(sequence):
    return [sequence.apply(index) for index in range(sequence.size())]


@cache
def _get_duckdb_connection(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        connection.read_parquet(get_raw_path(data_dir, name)).create_view(name)
    return connection


def _get_column_types(table):
    return from_arrow_schema(table.schema).simpleString()


def _to_sorted_rows(table):
    return sort_records(_plain(record) for record in table.to_pylist())


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, list):
        return list(map(_plain, value))
    return value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return True, tuple(map(_sort_key, value))
    return value is not None, value


def _is_approx_equal(actual, expected):
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    both_sequences = isinstance(actual, tuple | list) and isinstance(
        expected, tuple | list
    )
    return (
        both_sequences
        and len(actual) == len(expected)
        and all(map(_is_approx_equal, actual, expected))
    )
