"""Manage tables in the session catalog, including partitioned and bucketed tables."""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import overridden, run_concurrently
from tallyhouse.sources import files, versions
from tallyhouse.workspace import generate_scratch_path, generate_unique_name

MAX_FILES_PER_TASK = 16
BUCKET_LIMIT_BYTES = 1024**3
BUCKET_TARGET_BYTES = BUCKET_LIMIT_BYTES // 4
BUCKET_SKEW_LIMIT = 2
LOAD_COLUMN = "load_no"

# Table name suffixes for a staged new definition and for backups of previous definitions.
STAGING_SUFFIX = "__incoming"
BACKUP_SUFFIX = "__replaced_"

# Spark appends the bucket ID to each file name, as in "part-00000-..._00007.c000".
BUCKET_ID_PATTERN = r"_(\d+)\.c\d+[^/]*$"


class TableLayout(NamedTuple):
    """A table's partitioning and bucketing specification."""

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0


class TableContents(NamedTuple):
    """A DataFrame to write, with its target table name and layout."""

    rows: DataFrame
    name: str
    layout: TableLayout = TableLayout()


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, at ``location`` or in the session's warehouse."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location is None:
        spark.sql(statement, args={"name": name})
    else:
        spark.sql(
            f"{statement} LOCATION :location", args={"name": name, "location": location}
        )


def create_unique_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database in the shared scratch folder and return its name."""
    name = generate_unique_name(label)
    create_database(spark, name, generate_scratch_path(spark, label))
    return name


def has_table(spark: SparkSession, name: str) -> bool:
    """Check whether the table exists before a write, completing any interrupted replacement."""
    has_staged_definition = spark.catalog.tableExists(
        _add_table_suffix(name, STAGING_SUFFIX)
    )
    if not has_staged_definition and not spark.catalog.tableExists(name):
        return False
    if has_staged_definition or versions.find_pending_version(
        spark, get_table_location(spark, name)
    ):
        recover_table(spark, name)
    return True


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's storage location."""
    return unquote(dict(_describe_table(spark, name))["Location"])


def get_table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Return the table's declared partitioning and bucketing."""
    columns = spark.catalog.listColumns(name)
    metadata = dict(_describe_table(spark, name))
    return TableLayout(
        tuple(column.name for column in columns if column.isPartition),
        tuple(re.findall("`(.+?)`", metadata.get("Bucket Columns", ""))),
        int(metadata.get("Num Buckets", 0)),
    )


def overwrite_table(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the table with ``rows`` and return the stored table.

    An existing table keeps its definition. Its data is also preserved if the write fails.
    """
    spark = rows.sparkSession
    if has_table(spark, name):
        with new_version(spark, name) as staging_name:
            insert(rows, staging_name)
    else:
        create_table(rows, name, TableLayout(tuple(partition_by)))
    return spark.table(name)


@contextmanager
def new_version(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield the name of an empty staging table whose data replaces the target's on success.

    The staging table has the target's definition. See :mod:`tallyhouse.sources.versions`.
    """
    recover_table(spark, name)
    with (
        versions.new_version(spark, get_table_location(spark, name)) as folder,
        _staging_table(spark, name, folder) as staging_name,
    ):
        yield staging_name
    recover_table(spark, name)


@contextmanager
def new_versions(spark: SparkSession, *names: str) -> Iterator[list[str]]:
    """Like ``new_version``, for tables that must stay consistent: replace all of them or none."""
    for name in names:
        recover_table(spark, name)
    locations = (get_table_location(spark, name) for name in names)
    with versions.new_versions(spark, *locations) as folders, ExitStack() as stack:
        yield [
            stack.enter_context(_staging_table(spark, *name_and_folder))
            for name_and_folder in zip(names, folders)
        ]
    for name in names:
        recover_table(spark, name)


@contextmanager
def new_definition(
    like: DataFrame, name: str, layout: TableLayout = TableLayout()
) -> Iterator[str]:
    """Yield the name of an empty staging table with the given layout and the schema of ``like``.

    On success it is renamed to ``name``; otherwise nothing changes. The old table stays in the
    catalog as ``NAME__replaced_N`` and keeps its version history, because those files are only
    valid under the old definition.
    """
    spark = like.sparkSession
    suffix = generate_unique_name("__draft")
    staging_name = _add_table_suffix(name, suffix)
    recover_table(spark, name)
    create_table(like.limit(0), staging_name, layout)
    try:
        yield staging_name
        _change_suffix(spark, name, suffix, STAGING_SUFFIX)
    finally:
        spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:draft)", args={"draft": staging_name}
        )
    recover_table(spark, name)


def replace_tables(spark: SparkSession, *tables: TableContents) -> None:
    """Write tables concurrently, replacing existing ones only after every write succeeds.

    The input DataFrames may read from the target tables. Tables with unchanged definitions are
    committed atomically as a group, so an interruption cannot leave them out of sync. A table whose
    schema or layout changes is redefined in a separate swap. A missing table is created directly.
    """

    def write_table(rows: DataFrame, name: str, layout: TableLayout) -> None:
        if name in staging_names:
            insert(rows, staging_names[name])
        else:
            create_table(rows, name, layout)

    existing_tables = [table for table in tables if has_table(spark, table.name)]
    staging_names = {}
    with ExitStack() as stack:
        if compatible_names := [
            table.name for table in existing_tables if _matches_table_definition(*table)
        ]:
            staging_names.update(
                zip(
                    compatible_names,
                    stack.enter_context(new_versions(spark, *compatible_names)),
                )
            )
        for table in existing_tables:
            if table.name not in compatible_names:
                staging_names[table.name] = stack.enter_context(new_definition(*table))
        run_concurrently(spark, *(partial(write_table, *table) for table in tables))


def list_previous_definitions(spark: SparkSession, name: str) -> list[str]:
    """Return the names of the backup tables holding previous definitions, oldest first."""
    return [
        _add_table_suffix(name, f"{BACKUP_SUFFIX}{number}")
        for number in _list_definition_numbers(spark, name)
    ]


def roll_back(spark: SparkSession, name: str, version: int | None = None) -> None:
    """Restore a previous version of the table, by default the most recent.

    If the current definition has no previous versions, the default is the latest backup table.

    Raises:
        LookupError: if there is no such version.
    """
    recover_table(spark, name)
    location = get_table_location(spark, name)
    backup_numbers = _list_definition_numbers(spark, name)
    if (
        version is None
        and backup_numbers
        and not versions.list_previous_versions(spark, location)
    ):
        _change_suffix(
            spark, name, f"{BACKUP_SUFFIX}{backup_numbers[-1]}", STAGING_SUFFIX
        )
    else:
        versions.roll_back(spark, location, version)
    recover_table(spark, name)


def recover_table(spark: SparkSession, name: str) -> None:
    """Complete any interrupted replacement and sync the catalog with the table's current files."""
    if spark.catalog.tableExists(_add_table_suffix(name, STAGING_SUFFIX)):
        if spark.catalog.tableExists(name):
            backup_number = max(_list_definition_numbers(spark, name), default=0) + 1
            _change_suffix(spark, name, "", f"{BACKUP_SUFFIX}{backup_number}")
        _change_suffix(spark, name, STAGING_SUFFIX, "")
    versions.recover_pending_version(spark, get_table_location(spark, name))
    if "# Partition Information" in dict(_describe_table(spark, name)):
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": name})
    spark.catalog.refreshTable(name)


def create_table(
    rows: DataFrame, name: str, layout: TableLayout = TableLayout()
) -> None:
    """Save ``rows`` as a new Parquet table."""
    writer = rows.write.format("parquet").partitionBy(*layout.partition_by)
    if layout.buckets:
        writer = writer.bucketBy(layout.buckets, *layout.bucket_by).sortBy(
            *layout.bucket_by
        )
    writer.saveAsTable(name)


def insert(rows: DataFrame, name: str) -> None:
    """Append rows to a table, reordering columns first since ``insertInto`` matches by position."""
    rows.select(
        *map(_quote_identifier, rows.sparkSession.table(name).columns)
    ).write.insertInto(name)


def bucketed(
    rows: DataFrame, name: str, key: str, buckets: int, partition_by: Sequence[str] = ()
) -> TableContents:
    """Build the ``TableContents`` for a table that is hash-bucketed and sorted on ``key``."""
    layout = TableLayout(tuple(partition_by), (key,), buckets)
    return TableContents(_repartition_for_bucketing(rows, key, buckets), name, layout)


def write_bucketed(
    rows: DataFrame, name: str, key: str, buckets: int, partition_by: Sequence[str] = ()
) -> None:
    """Replace the table with one that is hash-bucketed and sorted on ``key``.

    The table is redefined if its schema or layout differs. In either case, a failed write leaves
    the existing table unchanged.
    """
    replace_tables(rows.sparkSession, bucketed(rows, name, key, buckets, partition_by))


def rebucket_table(spark: SparkSession, name: str, buckets: int) -> None:
    """Change one table's bucket count. Joins shuffle until both sides have the same count."""
    rebucket_tables(spark, [name], buckets)


def rebucket_tables(
    spark: SparkSession,
    names: Sequence[str],
    buckets: int | None = None,
    bucket_bytes: int = BUCKET_TARGET_BYTES,
) -> None:
    """Rebucket tables that are joined together to the same bucket count.

    By default, the highest current count is doubled until the largest table's mean bucket size is
    at most ``bucket_bytes``. Tables already at the target count are skipped, so this can run after
    every load. Data, keys and partitions are preserved. If any write fails, no table changes.

    Raises:
        ValueError: if a table is not bucketed by exactly one key.
    """
    if (buckets is not None and buckets < 1) or bucket_bytes < 1:
        raise ValueError("buckets and bucket_bytes must be at least 1")
    layouts = {}
    for name in names:
        recover_table(spark, name)
        layouts[name] = get_table_layout(spark, name)
        if len(layouts[name].bucket_by) != 1:
            raise ValueError(f"{name} is not bucketed by one key")
    if buckets is None:
        buckets = max(layout.buckets for layout in layouts.values())
        table_stats = (
            files.get_table_file_stats(spark, get_table_location(spark, name))
            for name in names
        )
        max_table_bytes = max(stats.first().size_bytes for stats in table_stats)
        while max_table_bytes > buckets * bucket_bytes:
            buckets *= 2
    tables_to_rebucket = [
        bucketed(
            spark.table(name), name, *layout.bucket_by, buckets, layout.partition_by
        )
        for name, layout in layouts.items()
        if layout.buckets != buckets
    ]
    if tables_to_rebucket:
        # Let Spark skip the bucketed scan, which would cap parallelism at the old bucket count.
        with overridden(
            spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "true"}
        ):
            replace_tables(spark, *tables_to_rebucket)


def append_bucketed(
    rows: DataFrame, name: str, key: str, buckets: int, load_no: int
) -> None:
    """Append a numbered load to a bucketed table, creating the table if it does not exist.

    Each load is its own ``load_no`` partition with the same bucketing, so earlier loads are
    untouched. Rerunning a load overwrites its partition once the new data is fully written.

    Raises:
        ValueError: if the table exists with different bucketing or partitioning.
    """
    spark = rows.sparkSession
    layout = TableLayout((LOAD_COLUMN,), (key,), buckets)
    rows = rows.withColumn(LOAD_COLUMN, F.lit(load_no))
    if not has_table(spark, name):
        create_table(rows.limit(0), name, layout)
    elif (existing_layout := get_table_layout(spark, name)) != layout:
        raise ValueError(
            f"{name} cannot take this load: it has {existing_layout}, not {layout}"
        )
    options = "WITH ('partitionOverwriteMode' = 'dynamic')"
    if (
        files.exists(
            spark, f"{get_table_location(spark, name)}/{LOAD_COLUMN}={load_no}"
        )
        and rows.isEmpty()
    ):
        # Dynamic overwrite infers partitions from the data, so an empty load needs a static spec.
        options = f"WITH ('partitionOverwriteMode' = 'static') PARTITION ({LOAD_COLUMN} = {load_no:d})"
        rows = rows.drop(LOAD_COLUMN).limit(0)
    statement = (
        f"INSERT OVERWRITE IDENTIFIER(:name) {options} BY NAME SELECT * FROM {{rows}}"
    )
    spark.sql(
        statement,
        args={"name": name},
        rows=_repartition_for_bucketing(rows, key, buckets),
    )


def get_bucket_sizes(spark: SparkSession, name: str) -> DataFrame:
    """Return ``size_bytes`` for each ``bucket`` that has files, using only the file listing."""
    data_files = files.list_data_files(spark, get_table_location(spark, name))
    bucket_id = F.regexp_extract("path", BUCKET_ID_PATTERN, 1).alias("bucket")
    return data_files.groupBy(bucket_id).agg(F.sum("length").alias("size_bytes"))


def find_oversized_buckets(spark: SparkSession, name: str) -> dict[str, float]:
    """Find buckets that are skewed or too large for a single task.

    The result maps each bucket ID to the ratio of its size to the size limit.
    """
    bucket_sizes = dict(get_bucket_sizes(spark, name).collect())
    size_limit = min(
        BUCKET_LIMIT_BYTES,
        BUCKET_SKEW_LIMIT * sum(bucket_sizes.values()) / max(len(bucket_sizes), 1),
    )
    return {
        bucket_id: size / size_limit
        for bucket_id, size in bucket_sizes.items()
        if size > size_limit
    }


def can_use_one_task_per_bucket(spark: SparkSession, name: str) -> bool:
    """Return whether the table has no skewed or oversized buckets."""
    return not find_oversized_buckets(spark, name)


def read_buckets(
    spark: SparkSession, name: str, buckets: Sequence[str], key: str
) -> DataFrame:
    """Read ``bucket`` and ``key`` from the given buckets, splitting their files across tasks."""
    reader = spark.read.schema(spark.table(name).select(key).schema)
    glob_pattern = f"*_{{{','.join(buckets)}}}.c*"
    df = reader.parquet(get_table_location(spark, name), pathGlobFilter=glob_pattern)
    bucket_id = F.regexp_extract("_metadata.file_name", BUCKET_ID_PATTERN, 1)
    return df.select(bucket_id.alias("bucket"), F.col(key).alias("key"))


def _repartition_for_bucketing(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Repartition rows for a bucketed write if the bucket count is high.

    With few buckets, each task writes its own file per bucket and no shuffle is needed. With many,
    that would produce small files, so rows are rebalanced by bucket ID first. In both cases a large
    bucket is written by multiple tasks.
    """
    if buckets <= MAX_FILES_PER_TASK:
        return rows
    with_bucket_id = rows.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets)))
    return with_bucket_id.hint("rebalance", "_bucket").drop("_bucket")


@contextmanager
def _staging_table(spark: SparkSession, name: str, folder: str) -> Iterator[str]:
    """Yield the name of a staging table in a new ``folder``, with the definition of ``name``."""
    table = spark.catalog.getTable(name)
    source_name, staging_name = (
        _quote_identifier(*table.namespace, table_name)
        for table_name in (table.name, generate_unique_name("draft"))
    )
    files.make_folder(spark, folder)
    spark.sql(
        f"CREATE TABLE {staging_name} LIKE {source_name} LOCATION :folder",
        args={"folder": folder},
    )
    try:
        yield staging_name
    finally:
        # The staging table is external, so this removes the catalog entry but keeps the files.
        spark.sql(f"DROP TABLE {staging_name}")


def _matches_table_definition(rows: DataFrame, name: str, layout: TableLayout) -> bool:
    spark = rows.sparkSession
    return (get_table_layout(spark, name), _get_column_types(spark.table(name))) == (
        layout,
        _get_column_types(rows),
    )


def _change_suffix(spark: SparkSession, name: str, old: str, new: str) -> None:
    """Rename a table. This relocates a managed table, so its version history is moved first."""
    table = spark.catalog.getTable(_add_table_suffix(name, old))
    unqualified_names = table.name, table.name.removesuffix(old) + new
    source_name, target_name = (
        _quote_identifier(*table.namespace, table_name)
        for table_name in unqualified_names
    )
    if table.tableType == "MANAGED":
        location = get_table_location(spark, source_name)
        versions.move_version_history(spark, location, location.removesuffix(old) + new)
    spark.sql(f"ALTER TABLE {source_name} RENAME TO {target_name}")


def _list_definition_numbers(spark: SparkSession, name: str) -> list[int]:
    table = spark.catalog.getTable(name)
    prefix = f"{table.name}{BACKUP_SUFFIX}"
    backup_tables = spark.catalog.listTables(
        _quote_identifier(*table.namespace), f"{prefix}*"
    )
    suffixes = (backup.name[len(prefix) :] for backup in backup_tables)
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def _add_table_suffix(name: str, suffix: str) -> str:
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else f"{name}{suffix}"


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _get_column_types(rows: DataFrame) -> dict[str, str]:
    return dict(rows.dtypes)


def _describe_table(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    )
    return [(row.col_name, row.data_type) for row in metadata.collect()]
