from contextlib import ExitStack
from threading import Barrier

from tallyhouse.session import overridden, run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=30)
    sc = spark.sparkContext

    def get_owner():
        barrier.wait()
        return sc.getLocalProperty("trial.owner")

    sc.setLocalProperty("trial.owner", "caller")
    assert run_concurrently(spark, get_owner, get_owner) == ["caller", "caller"]


def test_overridden_config_is_restored_on_exit(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.trial.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.trial.setting", None) is None


def test_config_is_restored_only_after_last_overlapping_override_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(overridden(spark, {"spark.trial.setting": "first"}))
        second.enter_context(overridden(spark, {"spark.trial.setting": "second"}))
        first.close()
        assert spark.conf.get("spark.trial.setting", None) == "second"
    assert spark.conf.get("spark.trial.setting", None) is None
