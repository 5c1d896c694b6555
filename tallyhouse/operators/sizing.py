"""Partition sizing that bounds the rows each task sorts or aggregates, regardless of input size.

Spark sizes tasks by compressed bytes. Highly compressible rows take twenty times that space in a
sort or hash table, so default-sized tasks would need gigabytes of memory.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import overridden, get_shuffle_partitions

ROWS_PER_TASK = 500_000
TASK_BYTES = 16 * 1024 * 1024
SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Repartitioning is worth the shuffle once a partition exceeds this multiple of ROWS_PER_TASK.
OVERSIZE_FACTOR = 4


def get_shuffle_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if ``row_count`` requires more."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Return a context manager that caps file and shuffle partition sizes at ``TASK_BYTES``.

    Shuffles run inside the context get enough partitions for ``row_count`` rows.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        name: min(parse_bytes(spark.conf.get(name)), TASK_BYTES)
        for name in SIZE_SETTINGS
    }
    limits["spark.sql.shuffle.partitions"] = get_shuffle_partition_count(
        spark, row_count
    )
    return overridden(spark, {name: str(limit) for name, limit in limits.items()})


def repartition_if_skewed(rows: DataFrame) -> DataFrame:
    """Count the rows in each partition and repartition only if one is oversized.

    This happens when the input is not splittable, such as a very large Parquet row group.
    """
    partition_sizes = rows.groupBy(F.spark_partition_id()).count()
    max_partition_rows, total_rows = partition_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or max_partition_rows <= OVERSIZE_FACTOR * ROWS_PER_TASK:
        return rows
    num_partitions = get_shuffle_partition_count(rows.sparkSession, total_rows)
    return rows.repartition(num_partitions, F.spark_partition_id(), *rows.columns)
