from tallyhouse.operators import sizing
from tallyhouse.session import overridden, get_shuffle_partitions


def test_limit_task_size_never_relaxes_session_limits(spark):
    scan_conf, shuffle_conf = sizing.SIZE_SETTINGS
    with overridden(spark, {scan_conf: "1k"}), sizing.limit_task_size(
        spark, 100 * sizing.ROWS_PER_TASK
    ):
        assert (spark.conf.get(scan_conf), spark.conf.get(shuffle_conf)) == (
            "1024",
            str(sizing.TASK_BYTES),
        )
        assert get_shuffle_partitions(spark) == 100
    with sizing.limit_task_size(spark, 1):
        assert get_shuffle_partitions(spark) == 8


def test_rows_in_small_partitions_are_not_shuffled(spark):
    for df in spark.range(0), spark.range(1000):
        assert sizing.repartition_if_skewed(df) is df
