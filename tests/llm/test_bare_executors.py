"""Test operators that run Python on executors where the package is not importable."""

import json
import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline
from tests.conftest import SMALL_DATA_SETTINGS

SCRIPT = """
import json
import sys

root, data_dir, small_data_settings = sys.argv[1:]
sys.path.insert(0, root)

import corpus_pipeline
from tallyhouse.llm import reports
from tallyhouse.llm.periodic_runs import find_runs
from tallyhouse.llm.tables import read_table
from tallyhouse.session import build_session

settings = {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}
spark = build_session("bare executors", settings | json.loads(small_data_settings))
for report in (
    corpus_pipeline.run,
    reports.license_notices,
    reports.repeated_passages,
    reports.benchmark_search,
    reports.token_round_trip,
):
    assert report(spark, data_dir).collect()
assert find_runs(read_table(spark, data_dir, "documents")).collect()
"""


def test_tasks_run_without_package_installed_on_executors(data_root, tmp_path):
    repo_root = Path(corpus_pipeline.__file__).parent
    data_dir = data_root / "sf0.001"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        repo_root,
        data_dir,
        json.dumps(SMALL_DATA_SETTINGS),
    ]
    process = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True
    )
    assert process.returncode == 0, process.stderr[-3000:]
