import pytest

from tallyhouse.operators.bucket_joins import bucket_join, find_hot_keys
from tallyhouse.sources import catalog
from tests.support import (
    collect_executed_plan_nodes,
    sum_plan_metric,
    get_physical_plan,
    collect_rows,
)

ROWS_PER_LOAD = 12_000


@pytest.fixture(scope="module")
def database(spark):
    """Bucketed tables with one uniform load and two skewed loads (half the fact keys are 7 or null)."""
    name = catalog.create_unique_database(spark, "buckets")
    for load_no, key_expr in enumerate(
        ["id", "if(id % 2 = 0, 7, id)", "if(id % 2 = 0, NULL, id)"]
    ):
        ids = spark.range(
            load_no * ROWS_PER_LOAD, (load_no + 1) * ROWS_PER_LOAD, numPartitions=2
        )
        facts = ids.selectExpr(f"{key_expr} AS key", "md5(string(id)) AS fact")
        lookup = ids.filter("id % 5 <> 0").selectExpr("id AS key", "-id AS value")
        catalog.append_bucketed(facts, f"{name}.facts", "key", 16, load_no)
        catalog.append_bucketed(lookup, f"{name}.lookup", "key", 16, load_no)
    return name


def test_find_hot_keys_returns_only_keys_that_skew_a_bucket(spark, database):
    assert set(find_hot_keys(spark, f"{database}.facts", "key")) == {7, None}
    assert find_hot_keys(spark, f"{database}.lookup", "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bucket_join_shuffles_only_hot_key_rows(spark, database, no_broadcast, how):
    facts_table = f"{database}.facts"
    lookup = spark.table(f"{database}.lookup").drop("load_no")
    joined = bucket_join(facts_table, lookup, "key", how)
    shuffled_rows = sum_plan_metric(
        collect_executed_plan_nodes(joined), "Exchange", "shuffleRecordsWritten"
    )
    assert ROWS_PER_LOAD / 2 <= shuffled_rows < ROWS_PER_LOAD + 200
    assert "_salt" in get_physical_plan(joined)
    assert collect_rows(joined) == collect_rows(
        spark.table(facts_table).join(lookup, "key", how)
    )
