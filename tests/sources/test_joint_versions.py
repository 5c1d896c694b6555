import pytest

from tallyhouse.sources import catalog, files, versions
from tallyhouse.sources.tables import Table
from tests.support import (
    with_failing_tasks,
    collect_rows,
    stop_before_call,
    list_parquet_files,
)

TABLE = Table("figures", "key int, value int")
OLD = [(1, 10)]
NEW = [(1, 11), (2, 21)]
NEWEST = [(3, 32)]


@pytest.fixture
def pair(tmp_path):
    return str(tmp_path / "left" / "table"), str(tmp_path / "right" / "table")


@pytest.fixture
def replace_both(spark, frame, pair):
    def replace(rows):
        with versions.new_versions(spark, *pair) as staging_paths:
            for staging_path in staging_paths:
                TABLE.write(frame(TABLE.columns, rows), staging_path)

    replace(OLD)
    return replace


@pytest.mark.parametrize(
    ("step", "calls", "expected"),
    [
        *(("write_text", calls, OLD) for calls in range(3)),
        *(("rename", calls, OLD) for calls in range(2)),
        *(("rename", calls, NEW) for calls in range(2, 6)),
    ],
)
def test_interrupted_multi_table_commit_is_atomic(
    spark, pair, replace_both, step, calls, expected
):
    with stop_before_call(files, step, calls):
        replace_both(NEW)
    assert [collect_rows(TABLE.read(spark, location)) for location in pair] == [
        expected
    ] * 2
    for location in reversed(pair):
        versions.recover_pending_version(spark, location)
        assert collect_rows(spark.read.parquet(location)) == expected


@pytest.mark.parametrize(("calls", "earlier"), [(1, [OLD]), (4, [OLD, NEW])])
def test_interrupted_commit_never_overwrites_newer_version(
    spark, pair, replace_both, calls, earlier
):
    with stop_before_call(files, "rename", calls):
        replace_both(NEW)
    replace_both(NEWEST)
    for location in pair:
        versions.recover_pending_version(spark, location)
        version_paths = [*versions.list_previous_versions(spark, location), location]
        assert [collect_rows(TABLE.read(spark, path)) for path in version_paths] == [
            *earlier,
            NEWEST,
        ]


def test_single_failed_write_leaves_all_files_unchanged(
    spark, frame, pair, replace_both, tmp_path
):
    files_before = list_parquet_files(str(tmp_path))
    new_df = frame(TABLE.columns, NEW)
    with pytest.raises(Exception, match="broke off"), versions.new_versions(
        spark, *pair
    ) as staging_paths:
        TABLE.write(new_df, staging_paths[0])
        TABLE.write(with_failing_tasks(new_df), staging_paths[1])
    assert list_parquet_files(str(tmp_path)) == files_before


def test_rejects_duplicate_table_locations(spark, location):
    transaction = versions.new_versions(spark, location, f"{location}/")
    with pytest.raises(ValueError, match="different tables"), transaction:
        pass


@pytest.mark.parametrize(("renames", "expected"), [(1, OLD), (3, NEW), (4, NEW)])
def test_catalog_tables_recover_to_same_version(spark, frame, renames, expected):
    def replace(rows):
        tables = (
            catalog.TableContents(frame(TABLE.columns, rows), name)
            for name in table_names
        )
        catalog.replace_tables(spark, *tables)

    database = catalog.create_unique_database(spark, "joint")
    table_names = f"{database}.one", f"{database}.other"
    replace(OLD)
    with stop_before_call(files, "rename", renames):
        replace(NEW)
    for name in reversed(table_names):
        catalog.recover_table(spark, name)
        assert collect_rows(spark.table(name)) == expected


def test_append_after_interrupted_swap_survives_recovery(spark, frame):
    table_name = f"{catalog.create_unique_database(spark, 'joint')}.figures"
    catalog.append_bucketed(frame(TABLE.columns, OLD), table_name, "key", 2, load_no=1)
    with stop_before_call(files, "rename", 1):
        catalog.overwrite_table(
            frame(TABLE.columns, NEW).selectExpr("*", "1 AS load_no"), table_name
        )
    catalog.append_bucketed(
        frame(TABLE.columns, NEWEST), table_name, "key", 2, load_no=2
    )
    catalog.recover_table(spark, table_name)
    assert collect_rows(spark.table(table_name), "key", "value") == NEW + NEWEST
