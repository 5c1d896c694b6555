import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    dimension_join,
    lookup_join,
    salted_join,
    single_pass_join,
    upsert,
)
from tallyhouse.session import overridden
from tests.support import get_physical_plan, collect_rows

HOT_KEY = 1


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows are hot-key duplicates, and some keys are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, HOT_KEY).when(row_id % 50 != 1, row_id % 997)
    return spark.range(30_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def lookup(frame):
    rows = [(key, f"name {key}") for key in range(900)]
    return frame(
        "key bigint, name string", [*rows, (HOT_KEY, "again"), (None, "nobody")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(facts, lookup, no_broadcast, how):
    assert collect_rows(salted_join(facts, lookup, ["key"], how)) == collect_rows(
        facts.join(lookup, "key", how)
    )


def test_unrepresentative_key_source_does_not_change_the_result(
    frame, facts, lookup, no_broadcast
):
    for source in frame("key bigint", [(5,)]), frame("key bigint"):
        joined = salted_join(facts, lookup, ["key"], key_source=source)
        assert collect_rows(joined) == collect_rows(facts.join(lookup, "key"))


@pytest.mark.parametrize("kind", ["identical rows", "different rows in one partition"])
def test_hot_key_is_distributed_across_partitions(
    spark, facts, lookup, no_broadcast, kind
):
    if kind != "identical rows":
        facts = facts.coalesce(1).withColumn("n", F.monotonically_increasing_id())
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = lookup_join(facts, lookup, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        sizes = collect_rows(
            joined.filter(F.col("key") == HOT_KEY).groupBy("task").count(), "count"
        )
    assert max(sizes)[0] < 0.4 * sum(size for (size,) in sizes)


@pytest.mark.parametrize("join", [lookup_join, dimension_join])
def test_only_a_small_table_is_broadcast(spark, facts, lookup, join):
    large_lookup = spark.range(10**9).select(F.col("id").alias("key"))
    assert "SortMergeJoin" not in get_physical_plan(
        join(facts, lookup, ["key"], "left")
    )
    assert "SortMergeJoin" in get_physical_plan(
        join(facts, large_lookup, ["key"], "left")
    )


def test_only_dimension_join_broadcasts_when_auto_broadcast_is_disabled(
    spark, facts, lookup
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" in get_physical_plan(lookup_join(facts, lookup, ["key"]))
        assert "SortMergeJoin" not in get_physical_plan(
            dimension_join(facts, lookup, ["key"])
        )


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, ["key"], "full")


def test_upsert_updates_matching_keys_and_inserts_new_keys(frame):
    target = frame("key int, value string", [(None, "old"), (1, "old"), (2, "old")])
    updates = frame("key int, value string", [(None, "new"), (2, None), (3, "new")])
    merged = upsert(target, updates, ["key"])
    assert collect_rows(merged) == [(None, "new"), (1, "old"), (2, None), (3, "new")]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_single_pass_join_salts_only_when_aqe_skew_join_is_disabled(
    spark, facts, lookup, no_broadcast, adaptive
):
    with overridden(spark, {"spark.sql.adaptive.skewJoin.enabled": adaptive}):
        joined = single_pass_join(facts, lookup, ["key"], "left")
        assert ("_salt" in get_physical_plan(joined)) == (adaptive == "false")
        assert collect_rows(joined) == collect_rows(facts.join(lookup, "key", "left"))
