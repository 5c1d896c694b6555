"""Test report execution plans when lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import experiments, games, traffic
from tallyhouse.session import overridden
from tallyhouse.sources.raw import get_raw_path, read_raw
from tests.support import collect_executed_plan_nodes, sum_plan_metric

# Lower the AQE thresholds so the small test tables trigger skew join handling.
SMALL_LIMITS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(scope="module")
def hot_dir(spark, sample_dir, tmp_path_factory):
    """Write skewed tables where one key (user, user-day or game) has about half the rows."""
    output_dir = str(tmp_path_factory.mktemp("hot"))
    skewed_time_expr = (
        "TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(0, 0, 0, hash(*) % 86400)"
    )
    overrides_by_table = {
        "web_events": {"user_id": "1", "event_time": skewed_time_expr},
        "events": {"user_id": "1"},
        "game_details": {"game_id": "1", "player_id": "hash(*)"},
        "games": {"game_id": "1"},
    }
    for name, overrides in overrides_by_table.items():
        skewed_columns = {
            col: F.expr(f"if(hash(*) > 0, {expr}, {col})")
            for col, expr in overrides.items()
        }
        table = read_raw(spark, sample_dir, name).withColumns(skewed_columns)
        table.repartition(8).write.parquet(get_raw_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize(
    ("report", "table", "passes"),
    [
        (traffic.funnel_conversion, "web_events", 2),
        (traffic.funnel_conversion_with_exits, "web_events", 2),
        (experiments.experiment_engagement, "web_events", 2),
        (experiments.experiment_retention, "web_events", 2),
        (experiments.experiment_revenue, "events", 2),
        (games.game_grouping_sets, "game_details", 1.1),
    ],
)
def test_fact_table_scans_are_bounded_and_skewed_partitions_are_split(
    spark, hot_dir, no_broadcast, report, table, passes
):
    with overridden(spark, SMALL_LIMITS):
        plan_nodes = collect_executed_plan_nodes(report(spark, hot_dir))
    row_count = read_raw(spark, hot_dir, table).count()
    assert (
        row_count
        <= sum_plan_metric(plan_nodes, "Scan parquet", "numOutputRows")
        <= passes * row_count
    )
    assert sum_plan_metric(plan_nodes, "AQEShuffleRead", "numSkewedSplits") > 1
