"""Parquet table definitions and idempotent load operations.

Each table is assumed to have a single writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingSnapshotError
from tallyhouse.functions.days import ONE_DAY
from tallyhouse.session import overridden
from tallyhouse.sources import files, versions
from tallyhouse.workspace import generate_scratch_path, scratch_folder

Period = int | date
PartitionValue = Period | str

# Readers skip names that start with an underscore, so a merge can be staged inside its table.
STAGING_FOLDER = "_merges"
STAGED_MARKER = "_STAGED"
PUBLISHED_MARKER = "_PUBLISHED"

OPEN_FILES_PER_TASK = 32


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so partitioned writes inside the block skip the sort.

    By default each task first sorts all of its rows by partition, uncompressed and in memory. With
    this setting it sorts only the remaining rows after exceeding ``OPEN_FILES_PER_TASK`` partitions.
    """
    conf = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK + 1)}
    return overridden(spark, conf)


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. The storage location is passed to each call.

    Attributes:
        name: the table name.
        columns: the schema as DDL, including partition columns.
        partition_by: the partition columns.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the ``columns`` DDL."""
        return StructType.fromDDL(self.columns)

    @classmethod
    def from_json(cls, json_str: str) -> "Table":
        """Deserialize a table definition produced by ``to_json``."""
        definition = json.loads(json_str)
        return cls(
            definition["name"], definition["columns"], tuple(definition["partition_by"])
        )

    def to_json(self) -> str:
        """Serialize the definition to JSON so it can be stored with the table."""
        return json.dumps(asdict(self))

    def new_location(self, spark: SparkSession) -> str:
        """Return an unused path for this table in the shared scratch folder."""
        return generate_scratch_path(spark, self.name)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them safely. Fail on a missing column."""
        schema = self.schema
        return df.selectExpr(*_quote_identifiers(schema.names)).to(schema)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it was never written."""
        folder = versions.resolve_read_path(spark, location)
        return self._read(
            spark, folder, [folder] if files.exists(spark, folder) else []
        )

    def read_partition(
        self, spark: SparkSession, location: str, *values: PartitionValue
    ) -> DataFrame:
        """Read the given ``values`` of the first partition column, without listing other files."""
        location = versions.resolve_read_path(spark, location)
        partition_paths = self._partition_folders(spark, location)
        folders = [
            partition_paths[str(value)]
            for value in values
            if str(value) in partition_paths
        ]
        return self._read(spark, location, folders)

    def read_snapshot(
        self, spark: SparkSession, location: str, period: Period
    ) -> DataFrame:
        """Read the snapshot for a loaded period, which may be empty.

        Raises:
            MissingSnapshotError: if the period was not loaded or there is no table at ``location``.
        """
        if str(period) not in self.partition_values(spark, location):
            raise MissingSnapshotError(
                f"{self.name} has no snapshot of {period}; load that first"
            )
        return self.read_partition(spark, location, period)

    def partition_values(self, spark: SparkSession, location: str) -> list[str]:
        """List the values of the first partition column that have a folder, as strings."""
        return list(
            self._partition_folders(spark, versions.resolve_read_path(spark, location))
        )

    def loaded_days(self, spark: SparkSession, location: str) -> list[date]:
        """List the loaded dates of a date-partitioned table in ascending order."""
        return [
            date.fromisoformat(value)
            for value in self.partition_values(spark, location)
        ]

    def build_on(self, spark: SparkSession, location: str, period: Period) -> DataFrame:
        """Read the ``period`` snapshot for the next load, creating an empty one for a new table.

        Raises:
            MissingSnapshotError: if the table has snapshots, but not this one. Continuing would
                silently drop all history.
        """
        versions.recover_pending_version(spark, location)
        if not self._partition_folders(spark, location):
            files.make_folder(spark, self._folder_of(location, period))
        return self.read_snapshot(spark, location, period)

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Write the table to a folder that does not exist yet and return the written rows."""
        with unsorted_writes(df.sparkSession):
            self.conform(df).write.parquet(folder, partitionBy=list(self.partition_by))
        return self._read(df.sparkSession, folder, [folder])

    def replace(self, df: DataFrame, location: str) -> DataFrame:
        """Create or fully overwrite the table and return the written rows.

        The existing data stays in place until the write completes, and is then retained as a
        previous version; see :mod:`tallyhouse.sources.versions`.
        """
        with versions.new_version(df.sparkSession, location) as staging_path:
            self.write(df, staging_path)
        return self.read(df.sparkSession, location)

    def replace_partitions(
        self, df: DataFrame, location: str, values: Collection[PartitionValue] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        The existing files stay in place until the write completes, so ``df`` may be derived from
        other partitions of the same table.

        Args:
            values: the target partitions of this load. Any that receive no rows are left
                empty.

        Returns:
            The stored rows for ``values``, or the full table if no values are given.
        """
        self._replace_partitions(df, location, values)
        if values:
            return self.read_partition(df.sparkSession, location, *values)
        return self.read(df.sparkSession, location)

    def backfill(
        self, df: DataFrame, location: str, first: Period | None, last: Period
    ) -> DataFrame:
        """Overwrite the periods from ``first`` (the earliest, if None) through ``last``.

        Multi-period input is rebalanced by period first. Otherwise every task would write a file
        per period, and the few tasks needed for a compact input would write all the output.

        Returns:
            The stored rows for those periods.
        """
        (partition_col,) = self.partition_by
        if first is None:
            versions.recover_pending_version(df.sparkSession, location)
            parse_period = date.fromisoformat if isinstance(last, date) else int
            existing_periods = map(
                parse_period, self._partition_folders(df.sparkSession, location)
            )
            periods = [*(period for period in existing_periods if period < last), last]
        else:
            step = ONE_DAY if isinstance(last, date) else 1
            periods = [first + n * step for n in range((last - first) // step + 1)]
        if first != last:
            df = self.conform(df).hint("rebalance", partition_col)
        self._replace_partitions(df, location, periods)
        loaded_df = self.read(df.sparkSession, location).filter(
            F.col(partition_col) <= last
        )
        return (
            loaded_df
            if first is None
            else loaded_df.filter(F.col(partition_col) >= first)
        )

    def write_partitions(self, df: DataFrame, location: str) -> None:
        """Write ``df`` using dynamic partition overwrite, without inspecting other partitions."""
        writer = self.conform(df).write.option("partitionOverwriteMode", "dynamic")
        with unsorted_writes(df.sparkSession):
            writer.parquet(
                location, mode="overwrite", partitionBy=list(self.partition_by)
            )

    def merge(
        self,
        spark: SparkSession,
        location: str,
        partition_filter: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the partitions matching ``partition_filter`` with ``transform``, crash-safely.

        Swapping a partition folder is not atomic, and these rows cannot be rebuilt from the
        day's input alone. The new data is therefore fully staged, and the next load first
        publishes anything an interrupted merge had staged. Returns the full table.
        """
        self.finish_merges(spark, location)
        self.rewrite(
            transform(self.read(spark, location).filter(partition_filter)), location
        )
        return self.read(spark, location)

    def rewrite(self, df: DataFrame, location: str) -> None:
        """Stage ``df`` and overwrite its partitions. Call ``finish_merges`` before reading ``df``."""
        spark = df.sparkSession
        staging_root = f"{location}/{STAGING_FOLDER}"
        with scratch_folder(
            spark, "merge", parent=staging_root, keep_on_failure=True
        ) as staging_path:
            self.conform(df).write.parquet(f"{staging_path}/rows")
            files.write_text(spark, f"{staging_path}/{STAGED_MARKER}")
            self._publish(spark, staging_path, location)

    def finish_merges(self, spark: SparkSession, location: str) -> None:
        """Recover the table by publishing data staged by an interrupted merge or version swap."""
        versions.recover_pending_version(spark, location)
        staging_root = f"{location}/{STAGING_FOLDER}"
        for merge_name in files.list_names(spark, staging_root):
            self._publish(spark, f"{staging_root}/{merge_name}", location)

    def _replace_partitions(
        self, df: DataFrame, location: str, values: Collection[PartitionValue]
    ) -> None:
        spark = df.sparkSession
        self.finish_merges(spark, location)
        partition_paths = self._partition_folders(spark, location)
        folders = [
            partition_paths[str(value)]
            for value in values
            if str(value) in partition_paths
        ]
        old_files = {folder: files.list_names(spark, folder) for folder in folders}
        self.write_partitions(df, location)
        for folder, file_names in old_files.items():
            if file_names and files.list_names(spark, folder) == file_names:
                empty_df = _create_empty_dataframe(spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.parquet(folder, mode="overwrite")
        # The partition folder marks a period as loaded, even if it received no rows.
        for value in values:
            if isinstance(value, Period):
                files.make_folder(spark, self._folder_of(location, value))

    def _publish(self, spark: SparkSession, staging_path: str, location: str) -> None:
        markers = files.list_names(spark, staging_path)
        if STAGED_MARKER in markers and PUBLISHED_MARKER not in markers:
            self.write_partitions(self.read(spark, f"{staging_path}/rows"), location)
            files.write_text(spark, f"{staging_path}/{PUBLISHED_MARKER}")

    def _read(
        self, spark: SparkSession, location: str, folders: list[str]
    ) -> DataFrame:
        schema = self.schema
        if not folders:
            return _create_empty_dataframe(spark, schema)
        df = spark.read.schema(schema).option("basePath", location).parquet(*folders)
        return df.selectExpr(*_quote_identifiers(schema.names))

    def _folder_of(self, location: str, period: Period) -> str:
        return f"{location}/{self.partition_by[0]}={period}"

    def _partition_folders(self, spark: SparkSession, location: str) -> dict[str, str]:
        prefix = f"{self.partition_by[0]}="
        return {
            unquote(name.removeprefix(prefix)): f"{location}/{name}"
            for name in files.list_names(spark, location)
            if name.startswith(prefix)
        }


def _quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]


def _create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
