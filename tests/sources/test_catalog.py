from collections import Counter

import pytest

from tallyhouse.session import overridden
from tallyhouse.sources import catalog
from tallyhouse.workspace import generate_unique_name
from tests.support import with_failing_tasks, collect_rows, list_parquet_files


@pytest.fixture
def table(spark, location):
    database = generate_unique_name("trial")
    catalog.create_database(spark, database, location)
    return f"{database}.figures"


def test_overwrite_matches_columns_by_name(frame, table):
    catalog.overwrite_table(frame("a int, b int", [(1, 2)]), table)
    result_df = catalog.overwrite_table(frame("b int, a int", [(4, 3)]), table)
    assert (result_df.columns, collect_rows(result_df)) == (["a", "b"], [(3, 4)])


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, frame, table):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        catalog.overwrite_table(frame("a int, year int", [(1, 2022)]), table, ["year"])
        result_df = catalog.overwrite_table(
            frame("a int, year int", [(2, 2023)]), table, ["year"]
        )
    assert collect_rows(result_df) == [(2, 2023)]


def test_writes_one_file_per_bucket(spark, table, location):
    catalog.write_bucketed(spark.range(1000, numPartitions=3), table, "id", buckets=20)
    assert len(list_parquet_files(location)) == 20


def test_bucket_size_sums_all_files_in_bucket(spark, table, location):
    catalog.write_bucketed(spark.range(1000, numPartitions=3), table, "id", buckets=4)
    expected_sizes = Counter()
    for file in list_parquet_files(location):
        expected_sizes[
            file.name.rpartition("_")[2].partition(".")[0]
        ] += file.stat().st_size
    assert dict(collect_rows(catalog.get_bucket_sizes(spark, table))) == expected_sizes
    assert catalog.can_use_one_task_per_bucket(spark, table)


def test_skewed_key_prevents_one_task_per_bucket(spark, table):
    skewed_df = spark.range(90_000, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    catalog.write_bucketed(skewed_df, table, "key", buckets=16)
    assert not catalog.can_use_one_task_per_bucket(spark, table)


@pytest.mark.parametrize(
    "write",
    [
        catalog.overwrite_table,
        lambda df, name: catalog.overwrite_table(df, name, ["year"]),
        lambda df, name: catalog.write_bucketed(df, name, "a", 4, ["year"]),
    ],
    ids=["plain", "partitioned", "bucketed"],
)
def test_failed_overwrite_preserves_rows_and_table_definition(
    spark, frame, table, write
):
    write(frame("a int, year int", [(1, 2022), (2, 2023)]), table)
    layout = catalog.get_table_layout(spark, table)
    with pytest.raises(Exception, match="broke off"):
        write(with_failing_tasks(frame("a int, year int", [(3, 2023)])), table)
    assert collect_rows(spark.table(table)) == [(1, 2022), (2, 2023)]
    write(spark.table(table).selectExpr("a", "year + 1 AS year"), table)
    assert collect_rows(spark.table(table)) == [(1, 2023), (2, 2024)]
    assert catalog.get_table_layout(spark, table) == layout
    catalog_tables = spark.catalog.listTables(table.partition(".")[0])
    assert [entry.name for entry in catalog_tables if not entry.isTemporary] == [
        "figures"
    ]


def test_append_preserves_other_loads_and_survives_failed_rerun(
    spark, frame, table, location
):
    first_df = frame("key int, a int", [(1, 10)])
    second_df = frame("a int, key int", [(20, 2)])
    catalog.append_bucketed(first_df, table, "key", 4, load_no=1)
    files_before = list_parquet_files(location)
    for _ in range(2):
        catalog.append_bucketed(second_df, table, "key", 4, load_no=2)
    with pytest.raises(Exception, match="broke off"):
        catalog.append_bucketed(
            with_failing_tasks(second_df), table, "key", 4, load_no=2
        )
    assert collect_rows(spark.table(table)) == [(1, 10, 1), (2, 20, 2)]
    assert set(files_before) < set(list_parquet_files(location))
    with pytest.raises(ValueError, match="buckets=4"):
        catalog.append_bucketed(second_df, table, "key", 8, load_no=3)
