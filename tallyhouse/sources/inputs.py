"""Create input DataFrames from user-supplied source strings or in-memory rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.csv_files import read_csv


def parse_catalog_name(source: str) -> str | None:
    """Return the table name from ``table:NAME``, or None for any other source type."""
    source_type, _, table_name = source.partition(":")
    return table_name if source_type == "table" else None


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read ``table:NAME`` from the catalog, ``csv:PATH`` with inferred types, or a Parquet path.

    ``csv-lines:PATH`` declares that no value contains a newline, so files can be split across tasks.
    """
    source_type, _, name_or_path = source.partition(":")
    if source_type == "table":
        return spark.table(name_or_path)
    if source_type in ("csv", "csv-lines"):
        return read_csv(
            spark,
            name_or_path,
            infer_types=True,
            one_line_records=source_type == "csv-lines",
        )
    return spark.read.parquet(source)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Create a local DataFrame of bigint columns via Arrow, so reads need no Python workers."""
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, names=list(column_names)))
