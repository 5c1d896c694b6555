"""File layout strategies that improve compression and data skipping."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import get_table_file_stats
from tallyhouse.sources.versions import new_version


def cluster_by(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Co-locate rows with equal keys in the same files, splitting skewed keys across several."""
    return df.hint("rebalance", *by)


def globally_sorted(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort across all files. Ties may span files, so a hot key does not become a bottleneck."""
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*by)
    )


def compare_layouts(
    layouts: Mapping[str, DataFrame], base_path: str, *checks: Column
) -> DataFrame:
    """Write each named layout of the same data under ``base_path`` and report its statistics.

    Returns one row per ``layout`` with ``row_count`` and the ``checks`` aggregates computed from
    the written data, plus the ``num_files`` and ``size_bytes`` of its data files. Existing output
    is replaced only after the new version is complete.
    """
    spark = next(iter(layouts.values())).sparkSession

    def write_and_measure(name: str) -> DataFrame:
        df = layouts[name]
        output_path = f"{base_path}/{name}"
        with new_version(spark, output_path) as staging_path:
            df.write.parquet(staging_path)
        written_df = spark.read.schema(df.schema).parquet(output_path)
        written_df = written_df.agg(F.count("*").alias("row_count"), *checks)
        file_stats = (
            get_table_file_stats(spark, output_path).select(F.struct("*")).scalar()
        )
        report = written_df.select(
            F.lit(name).alias("layout"), "*", file_stats.alias("_files")
        )
        return report.select("*", "_files.*").drop("_files")

    return union_all(
        run_concurrently(spark, *[partial(write_and_measure, name) for name in layouts])
    )


def flag_smallest(report: DataFrame) -> DataFrame:
    """Add ``is_smallest`` to a layout report based on ``size_bytes``. Assumes few rows."""
    aggregated_df = report.agg(
        F.collect_list(F.struct("*")).alias("_layouts"),
        F.min("size_bytes").alias("_least"),
    )
    layouts = aggregated_df.select(F.inline("_layouts"), "_least")
    return layouts.withColumn(
        "is_smallest", F.col("size_bytes") == F.col("_least")
    ).drop("_least")
