"""Shared fixtures: the Spark session, a DataFrame factory and raw table directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import build_session, overridden
from tallyhouse.sources.raw import RAW_SCHEMAS
from tests.support import close_duckdb_connections

# Tests run many tiny jobs, so planning and startup overhead dominate the runtime.
SMALL_DATA_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_REPORTS = 6
NULL_FRACTION = 0.03
DUPLICATE_FRACTION = 0.1

# Non-nullable columns by table, and the tables with unique keys.
NON_NULL_COLUMNS = {
    "events": ["event_id"],
    "traffic_messages": ["message_id", "arrived_at"],
    "ip_ranges": ["ip_from", "ip_to"],
    "player_seasons": ["player_name", "season"],
    "games": ["game_id"],
    "actor_films": ["actorid", "filmid"],
    "online_matches": ["match_id"],
    "match_details": ["match_id", "player_gamertag"],
    "match_medals": ["match_id", "player_gamertag", "medal_id"],
    "match_catalog": ["entry_id", "kind"],
    "payments": ["payment_id"],
    "costs": ["cost_id"],
}
UNIQUE_KEY_TABLES = set(NON_NULL_COLUMNS) - {"events", "player_seasons", "games"}

# In these tables, rows with the same key are exact duplicates.
EXACT_DUPLICATE_TABLES = {"payments", "costs"}


def pytest_sessionfinish():
    close_duckdb_connections()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings | SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from DDL or a raw table's name, and rows as tuples or partial dicts."""

    def create_df(ddl_or_table, rows=()):
        schema = StructType.fromDDL(RAW_SCHEMAS.get(ddl_or_table, ddl_or_table))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable broadcast joins, as if neither side fit in memory."""
    monkeypatch.setattr("tallyhouse.operators.joins.DIMENSION_LIMIT_BYTES", -1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, injecting duplicates and nulls where their constraints allow."""
    rng = np.random.default_rng(7)

    def add_duplicates(table):
        return pa.concat_tables(
            [table, table.filter(rng.random(len(table)) < DUPLICATE_FRACTION)]
        )

    def inject_dirty_data(name, table):
        if name in EXACT_DUPLICATE_TABLES:
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        elif name not in UNIQUE_KEY_TABLES:
            table = add_duplicates(table)
        columns = [
            (
                values
                if column in NON_NULL_COLUMNS.get(name, [])
                else pc.if_else(rng.random(len(table)) < NULL_FRACTION, None, values)
            )
            for column, values in zip(table.column_names, table.columns)
        ]
        table = pa.table(columns, names=table.column_names).take(
            rng.permutation(len(table))
        )
        return add_duplicates(table) if name in EXACT_DUPLICATE_TABLES else table

    return _derive_dataset(
        sample_dir, tmp_path_factory.mktemp("rough"), inject_dirty_data
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    return _derive_dataset(
        sample_dir, tmp_path_factory.mktemp("empty"), lambda _, table: table.slice(0, 0)
    )


@pytest.fixture(params=["rough_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def report_runs():
    return {}


@pytest.fixture
def result(request, spark, report_runs, query, data_dir):
    """Return the result of the test's ``query`` as an Arrow table.

    Small jobs leave most cores idle, so the first case of a test runs the queries of all its
    selected cases concurrently.
    """
    if (query, data_dir) not in report_runs:
        cases = [
            item for item in request.session.items if item.function is request.function
        ]
        with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
            for case_query in {case.callspec.params["query"] for case in cases}:
                future = pool.submit(
                    lambda report: report(spark, data_dir).toArrow(), case_query
                )
                report_runs[case_query, data_dir] = future
    return report_runs[query, data_dir].result()


def _derive_dataset(source_dir, target_dir, transform):
    for name in RAW_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(transform(name, table), target_dir / f"{name}.parquet")
    return str(target_dir)
