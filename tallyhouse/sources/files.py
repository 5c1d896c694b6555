"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path that includes the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each name directly under ``folder`` to its modification time in epoch seconds."""
    file_system, path = resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(path)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist, but its parent folder must."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


def is_data(name: str) -> bool:
    """Return whether readers treat a file or folder with this name as table data."""
    return not name.startswith(("_", "."))


def discover_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer a table's partition columns from its folder names, outermost first."""
    for name in filter(is_data, list_names(spark, folder)):
        if "=" in name:
            return [
                name.partition("=")[0],
                *discover_partition_columns(spark, f"{folder}/{name}"),
            ]
    return []


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    write_text(spark, temp_location, text)
    rename(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def list_data_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively list each data file's ``path``, ``length`` and ``written_at`` without opening it.

    Checksum and marker files are excluded; data files with no rows are included.
    """
    data_files = spark.read.format("binaryFile").load(
        list(folders), recursiveFileLookup=True
    )
    return data_files.select(
        "path", "length", F.col("modificationTime").alias("written_at")
    )


def get_table_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with ``num_files`` and ``size_bytes`` for the table stored in ``folder``."""
    return list_data_files(spark, folder).agg(
        F.count("*").alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"),
    )
