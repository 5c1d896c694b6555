from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.workspace import (
    keep,
    materialize,
    generate_scratch_path,
    scratch_folder,
    get_shared_folder,
    working_area,
)
from tests.support import get_physical_plan, collect_rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = generate_scratch_path(spark, "step")
    second_path = generate_scratch_path(spark, "step")
    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_sc))


def test_materialize_truncates_lineage(spark, location):
    materialized_df = materialize(spark.range(3).groupBy("id").count(), location)
    assert "Aggregate" not in get_physical_plan(materialized_df)
    assert collect_rows(materialized_df) == [(0, 1), (1, 1), (2, 1)]


def test_cleanup_removes_only_scratch_folder(spark, tmp_path):
    (tmp_path / "other").touch()
    with scratch_folder(spark, "step", parent=str(tmp_path)) as folder:
        Path(folder, "part").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


@pytest.mark.parametrize("keep", [False, True])
def test_scratch_folder_is_retained_on_failure_only_if_requested(spark, tmp_path, keep):
    with pytest.raises(InterruptedError), scratch_folder(
        spark, "step", str(tmp_path), keep
    ):
        raise InterruptedError
    assert len(list(tmp_path.iterdir())) == keep


def test_working_area_cleans_up_only_data_materialized_in_its_scope(spark):
    outer_df = keep(spark.range(1), "earlier")
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with working_area(spark):
        assert collect_rows(keep(outer_df, "step")) == [(0,)]
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before
    assert collect_rows(keep(outer_df, "later")) == [(0,)]
