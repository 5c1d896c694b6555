"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WORKING_AREA_PROPERTY = "tallyhouse.working_area"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, local mode falls back to a temporary directory that is deleted at process
    exit. A cluster must configure one, because its nodes do not share local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def generate_unique_name(label: str) -> str:
    """Return ``label`` with a UUID suffix, so that it is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, under the active ``working_area`` if any."""
    working_dir = spark.sparkContext.getLocalProperty(WORKING_AREA_PROPERTY)
    return f"{working_dir or get_shared_folder(spark)}/{generate_unique_name(label)}"


@contextmanager
def working_area(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized by this thread's operators when the block exits.

    They cannot be read afterwards, so write them to their destination inside the block.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(WORKING_AREA_PROPERTY)
    with scratch_folder(spark, "working_area") as working_dir:
        sc.setLocalProperty(WORKING_AREA_PROPERTY, working_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(WORKING_AREA_PROPERTY, previous_dir)


@contextmanager
def scratch_folder(
    spark: SparkSession,
    label: str,
    parent: str | None = None,
    keep_on_failure: bool = False,
) -> Iterator[str]:
    """Create a scratch directory and delete it when the block exits.

    With ``keep_on_failure``, it is retained if the block raises, so the next run can resume.
    """
    scratch_dir = f"{parent or get_shared_folder(spark)}/{generate_unique_name(label)}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    except BaseException:
        if not keep_on_failure:
            file_system.delete(path, True)
        raise
    file_system.delete(path, True)


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    actual size statistics for downstream joins.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory, for results read after the caller returns."""
    return materialize(rows, generate_scratch_path(rows.sparkSession, label))


@contextmanager
def temporary(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the shared directory for the duration of the block."""
    with scratch_folder(rows.sparkSession, label) as scratch_dir:
        yield materialize(rows, f"{scratch_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
