"""Intermediate tables materialized in shared storage, so they survive executor loss.

Joining to a materialized table also gives adaptive query execution the table's size, so it
broadcasts only within the session's threshold and otherwise splits skewed partitions.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import overridden
from tallyhouse.workspace import materialize, generate_scratch_path, scratch_folder

Store = Callable[[DataFrame], DataFrame]

STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame that must remain readable after the caller returns."""
    return _write(df, generate_scratch_path(df.sparkSession, label))


@contextmanager
def steps(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a scratch folder deleted on exit."""
    with scratch_folder(spark, label) as scratch_dir:
        step_ids = count()
        yield lambda df: _write(df, f"{scratch_dir}/{next(step_ids)}")


def store_for_tasks(blocks: DataFrame, label: str) -> list[str]:
    """Write one Parquet file per row for tasks to ``load``, and return the file URIs.

    This distributes a table of any size to all tasks, one bounded row at a time. Shared storage
    must be on a file system that PyArrow supports.
    """
    spark = blocks.sparkSession
    path = generate_scratch_path(spark, label)
    blocks.write.option("maxRecordsPerFile", 1).parquet(path)
    return sorted(spark.read.schema(blocks.schema).parquet(path).inputFiles())


def load(file_uri: str) -> pa.Table:
    """Read a file written by ``store_for_tasks`` inside a task. It has at most one row."""
    # Normalize the Hadoop-specific s3a and s3n schemes for PyArrow.
    file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file_uri))
    with file_system.open_input_file(path) as file:
        return pq.ParquetFile(file).read(use_threads=False)


def _write(df: DataFrame, path: str) -> DataFrame:
    with overridden(df.sparkSession, STEP_SETTINGS):
        return materialize(df, path)
