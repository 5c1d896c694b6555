import pytest

from tallyhouse import cli
from tallyhouse.plans.publishing import recover_table, roll_back_table
from tallyhouse.session import overridden
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import TableLayout
from tallyhouse.workspace import generate_unique_name
from tests.support import (
    with_failing_tasks,
    get_physical_plan,
    collect_rows,
    stop_before_call,
    list_parquet_files,
)

SCHEMA = "key int, a int"
OLD = [(None, 0), *((key, 1) for key in range(40))]
NEW = [(key, 2) for key in range(40)]


@pytest.fixture
def table(spark, location):
    database = generate_unique_name("trial")
    catalog.create_database(spark, database, location)
    return f"{database}.figures"


@pytest.fixture
def bucketed(frame, table):
    catalog.write_bucketed(frame(SCHEMA, OLD).coalesce(1), table, "key", 4)
    return table


def collect_bucket_join_rows(spark, table_name):
    """Return the rows matched by a sort-merge join that relies on the table's bucket spec."""
    keys_df = spark.range(40).selectExpr("int(id) AS key").hint("merge")
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        return collect_rows(spark.table(table_name).join(keys_df, "key"), "key", "a")


def test_failed_rebucketing_preserves_table(spark, frame, bucketed, location):
    files_before = list_parquet_files(location)
    with pytest.raises(Exception, match="broke off"):
        catalog.write_bucketed(
            with_failing_tasks(frame(SCHEMA, NEW)), bucketed, "key", 8
        )
    assert list_parquet_files(location) == files_before
    assert collect_rows(spark.table(bucketed)) == OLD
    tables_df = spark.sql(f"SHOW TABLES IN {bucketed.partition('.')[0]}").filter(
        "NOT isTemporary"
    )
    assert collect_rows(tables_df, "tableName") == [("figures",)]


def test_rollback_restores_files_and_bucket_spec(spark, frame, bucketed):
    catalog.write_bucketed(frame(SCHEMA, NEW).coalesce(1), bucketed, "key", 4)
    catalog.write_bucketed(frame(SCHEMA, [(1, 3)]), bucketed, "key", 8)
    roll_back_table(spark, f"table:{bucketed}")
    assert collect_bucket_join_rows(spark, bucketed) == NEW
    assert collect_rows(
        spark.table(*catalog.list_previous_definitions(spark, bucketed))
    ) == [(1, 3)]
    roll_back_table(spark, f"table:{bucketed}")
    assert collect_bucket_join_rows(spark, bucketed) == OLD[1:]


def test_rerunning_load_with_empty_input_clears_its_rows(spark, frame, table):
    for load_no, rows in (1, OLD[:2]), (2, NEW[:2]), (2, []):
        catalog.append_bucketed(frame(SCHEMA, rows), table, "key", 4, load_no)
    assert collect_rows(spark.table(table), "key", "a") == OLD[:2]


@pytest.mark.parametrize(("renames", "buckets"), [(0, 4), (1, 8), (2, 8)])
def test_interrupted_rebucketing_recovers_to_consistent_layout(
    spark, bucketed, renames, buckets
):
    with stop_before_call(catalog, "_change_suffix", renames):
        catalog.rebucket_table(spark, bucketed, 8)
    for _ in range(2):
        recover_table(spark, f"table:{bucketed}")
    assert catalog.get_table_layout(spark, bucketed) == TableLayout(
        (), ("key",), buckets
    )
    assert collect_bucket_join_rows(spark, bucketed) == OLD[1:]


def test_append_first_completes_pending_rebucketing(spark, frame, table):
    catalog.append_bucketed(frame(SCHEMA, OLD).coalesce(1), table, "key", 4, load_no=1)
    with stop_before_call(catalog, "_change_suffix", 2):
        cli.main(["rebucket_table", "--name", table, "--buckets", "20"])
    catalog.append_bucketed(frame(SCHEMA, NEW), table, "key", 20, load_no=2)
    assert collect_rows(spark.table(table).groupBy("load_no").count()) == [
        (1, 41),
        (2, 40),
    ]
    assert collect_bucket_join_rows(spark, table) == sorted([*OLD[1:], *NEW])
    assert "Exchange" not in get_physical_plan(
        spark.table(table).groupBy("key").count()
    )


def test_schema_change_supports_quoted_table_name(spark, bucketed):
    quoted_name = f"spark_catalog.{bucketed.replace('figures', '`Figures`')}"
    for column in "b", "c":
        catalog.write_bucketed(
            spark.table(quoted_name).toDF("key", column), quoted_name, "key", 4
        )
    table_names = [*catalog.list_previous_definitions(spark, quoted_name), quoted_name]
    assert [spark.table(name).columns[1] for name in table_names] == ["a", "b", "c"]
    assert collect_rows(spark.table(quoted_name)) == OLD


def test_rebucketing_skips_same_count_and_rejects_invalid_input(
    spark, frame, bucketed, location
):
    files_before = list_parquet_files(location)
    catalog.rebucket_table(spark, bucketed, 4)
    with pytest.raises(ValueError, match="at least 1"):
        catalog.rebucket_table(spark, bucketed, 0)
    assert list_parquet_files(location) == files_before
    catalog.create_table(frame(SCHEMA), f"{bucketed}_plain")
    with pytest.raises(ValueError, match="not bucketed"):
        catalog.rebucket_table(spark, f"{bucketed}_plain", 8)
