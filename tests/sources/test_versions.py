from pathlib import Path

import pytest

from tallyhouse.operators.layout import compare_layouts
from tallyhouse.sources import files, versions
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import cached
from tests.support import (
    with_failing_tasks,
    collect_rows,
    stop_before_call,
    list_parquet_files,
)

TABLE = Table("figures", "period int, value bigint", partition_by=("period",))
OLD, NEW = [(1, 10), (2, 20)], [(2, 21), (3, 30)]


@pytest.fixture
def stored(frame, location):
    TABLE.replace(frame(TABLE.columns, OLD), location)
    return location


def test_partial_write_failure_leaves_files_unchanged(spark, frame, stored, tmp_path):
    files_before = list_parquet_files(str(tmp_path))
    with pytest.raises(Exception, match="broke off"):
        TABLE.replace(with_failing_tasks(frame(TABLE.columns, NEW)), stored)
    assert list_parquet_files(str(tmp_path)) == files_before
    assert collect_rows(TABLE.read(spark, stored)) == OLD


def test_failed_layout_comparison_preserves_previous_output(spark, frame, location):
    compare_layouts({"plain": frame(TABLE.columns, OLD)}, location)
    with pytest.raises(Exception, match="broke off"):
        compare_layouts(
            {"plain": with_failing_tasks(frame(TABLE.columns, NEW))}, location
        )
    assert collect_rows(spark.read.parquet(f"{location}/plain")) == OLD
    comparison_df = compare_layouts(
        {"plain": frame(TABLE.columns, NEW[:1]).coalesce(1)}, location
    )
    assert collect_rows(comparison_df, "row_count", "num_files") == [(1, 1)]


def test_staged_version_derived_from_table_is_hidden_until_commit(spark, stored):
    with versions.new_version(spark, stored) as staging_path:
        TABLE.write(TABLE.read(spark, stored).filter("period = 1"), staging_path)
        assert collect_rows(spark.read.parquet(stored), "period", "value") == OLD
    assert collect_rows(TABLE.read(spark, stored)) == OLD[:1]


@pytest.mark.parametrize(("renames", "recovered"), [(0, OLD), (1, NEW), (2, NEW)])
def test_interrupted_replace_is_atomic(spark, frame, stored, renames, recovered):
    with stop_before_call(files, "rename", renames):
        TABLE.replace(frame(TABLE.columns, NEW), stored)
    assert collect_rows(TABLE.read(spark, stored)) == OLD
    assert collect_rows(TABLE.read_partition(spark, stored, 2)) == OLD[1:]
    assert collect_rows(TABLE.read_snapshot(spark, stored, 1)) == OLD[:1]
    assert TABLE.partition_values(spark, stored) == ["1", "2"]
    for _ in range(2):
        versions.recover_pending_version(spark, stored)
    assert collect_rows(spark.read.parquet(stored), "period", "value") == recovered


def test_next_load_first_completes_pending_swap(spark, frame, stored):
    with stop_before_call(files, "rename", 2):
        TABLE.replace(frame(TABLE.columns, NEW), stored)
    next_period_df = TABLE.build_on(spark, stored, 3).selectExpr("4 AS period", "value")
    assert collect_rows(TABLE.replace_partitions(next_period_df, stored)) == [
        *NEW,
        (4, 30),
    ]


def test_previous_versions_can_be_read_and_restored(spark, frame, stored):
    with pytest.raises(LookupError, match="no earlier version"):
        versions.roll_back(spark, stored)
    for rows in NEW, []:
        TABLE.replace(frame(TABLE.columns, rows), f"{stored}/")
    version_paths = versions.list_previous_versions(spark, stored)
    assert [collect_rows(TABLE.read(spark, path)) for path in version_paths] == [
        OLD,
        NEW,
    ]
    versions.roll_back(spark, stored)
    assert collect_rows(TABLE.read(spark, stored)) == NEW
    assert [path.name for path in Path(stored).parent.glob("[!_]*")] == ["table"]


def test_rolls_back_to_any_listed_version(spark, frame, stored):
    assert collect_rows(versions.describe_versions(spark, stored)) == []
    file_sizes = [file.stat().st_size for file in list_parquet_files(stored)]
    for rows in [], NEW:
        TABLE.replace(frame(TABLE.columns, rows), stored)
    version_stats = collect_rows(
        versions.describe_versions(spark, stored), "version", "num_files", "size_bytes"
    )
    assert version_stats == [(1, len(file_sizes), sum(file_sizes)), (2, 0, 0)]
    with pytest.raises(LookupError, match="no earlier version 3"):
        versions.roll_back(spark, stored, 3)
    versions.roll_back(spark, stored, 1)
    assert collect_rows(TABLE.read(spark, stored)) == OLD
    version_paths = collect_rows(
        versions.describe_versions(spark, stored), "version", "folder"
    )
    assert {
        version: collect_rows(TABLE.read(spark, path))
        for version, path in version_paths
    } == {2: [], 3: NEW}


def test_replace_does_not_return_stale_cached_rows(spark, frame, stored):
    with cached(TABLE.read(spark, stored)) as cached_df:
        assert collect_rows(cached_df) == OLD
        assert collect_rows(TABLE.replace(frame(TABLE.columns, NEW), stored)) == NEW
