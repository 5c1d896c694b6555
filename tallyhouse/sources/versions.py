"""Atomic table replacement: a failure leaves either the complete old or complete new version.

The new version is written next to the table and swapped in with two renames. Replaced versions are
retained in the sibling folder ``_NAME.versions`` so that a bad version can be rolled back. The
file system must support atomic directory renames, as local disks and HDFS do.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files
from tallyhouse.sources.inputs import create_local_dataframe
from tallyhouse.workspace import scratch_folder, generate_unique_name

INCOMING_FOLDER = "incoming"
PREPARED = "prepared"
VERSION_PREFIX = "replaced_"


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path to write and validate. If the block succeeds, it replaces ``location``.

    Staged data is invisible to readers until then, and the block may read the current version. If
    the block raises, the table is unchanged and the staged data is removed.
    """
    recover_pending_version(spark, location)
    versions_folder = _get_versions_folder(spark, location)
    with scratch_folder(spark, "draft", parent=versions_folder) as staging_path:
        yield f"{staging_path}/contents"
        files.rename(
            spark, f"{staging_path}/contents", f"{versions_folder}/{INCOMING_FOLDER}"
        )
    recover_pending_version(spark, location)


@contextmanager
def new_versions(spark: SparkSession, *locations: str) -> Iterator[list[str]]:
    """Like ``new_version``, but replace multiple tables in one atomic commit.

    Once every table is written, one empty marker file commits them together. After a failure before
    the commit, all keep their old version. After a later failure, ``resolve_read_path`` returns
    each table's new version and ``recover_pending_version`` swaps it in.

    Raises:
        ValueError: if ``locations`` is empty or contains the same table twice.
    """
    versions_folders = [_get_versions_folder(spark, location) for location in locations]
    if not versions_folders or len(set(versions_folders)) < len(versions_folders):
        raise ValueError(f"Expected different tables, not {list(locations)}")
    commit_id = generate_unique_name("release")
    commit_marker = f"{versions_folders[0]}/{commit_id}.accepted"
    for location in locations:
        recover_pending_version(spark, location)
    with ExitStack() as stack:
        staging_paths = [
            stack.enter_context(scratch_folder(spark, "draft", folder))
            for folder in versions_folders
        ]
        yield [f"{staging_path}/contents" for staging_path in staging_paths]
        for staging_path, versions_folder in zip(staging_paths, versions_folders):
            files.write_text(spark, f"{versions_folder}/{commit_id}", commit_marker)
            files.make_folder(spark, f"{versions_folder}/{PREPARED}")
            files.rename(
                spark,
                f"{staging_path}/contents",
                f"{versions_folder}/{PREPARED}/{commit_id}",
            )
    files.write_text(spark, commit_marker)
    for location in locations:
        recover_pending_version(spark, location)


def find_pending_version(spark: SparkSession, location: str) -> str | None:
    """Return the path of a version that is committed but not yet swapped in, if any."""
    versions_folder = _get_versions_folder(spark, location)
    incoming_path = f"{versions_folder}/{INCOMING_FOLDER}"
    return (
        incoming_path
        if files.exists(spark, incoming_path)
        else _find_jointly_committed_version(spark, versions_folder)
    )


def recover_pending_version(spark: SparkSession, location: str) -> None:
    """Swap in the version returned by ``find_pending_version``, if any."""
    if not (pending_path := find_pending_version(spark, location)):
        return
    if files.exists(spark, location):
        versions_folder = _get_versions_folder(spark, location)
        next_version = max(_list_version_numbers(spark, versions_folder), default=0) + 1
        files.rename(
            spark, location, f"{versions_folder}/{VERSION_PREFIX}{next_version}"
        )
    files.rename(spark, pending_path, location)
    spark.catalog.refreshByPath(location)


def resolve_read_path(spark: SparkSession, location: str) -> str:
    """Return the path to read the table from: ``location``, unless a swap was interrupted.

    An interrupted single-table swap resolves to the old version. A multi-table commit resolves to
    the new version, since the other tables may already have been swapped.
    """
    versions_folder = _get_versions_folder(spark, location)
    if committed_path := _find_jointly_committed_version(spark, versions_folder):
        return committed_path
    if files.exists(spark, location):
        return location
    is_swapping = files.exists(spark, f"{versions_folder}/{INCOMING_FOLDER}")
    return (
        [location, *list_previous_versions(spark, location)][-1]
        if is_swapping
        else location
    )


def list_previous_versions(spark: SparkSession, location: str) -> list[str]:
    """List the paths of previous versions, oldest first. Each can be read like the table."""
    versions_folder = _get_versions_folder(spark, location)
    return [
        f"{versions_folder}/{VERSION_PREFIX}{number}"
        for number in _list_version_numbers(spark, versions_folder)
    ]


def describe_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return ``folder``, ``num_files``, ``size_bytes`` and ``written_at`` per previous ``version``.

    No data files are opened. ``written_at`` is null for a version with no files.
    """
    versions_folder = _get_versions_folder(spark, location)
    versions_df = create_local_dataframe(
        spark,
        [(n,) for n in _list_version_numbers(spark, versions_folder)],
        ["version"],
    )
    version_col = F.regexp_extract(
        "path", rf".*\.versions/{VERSION_PREFIX}(\d+)/", 1
    ).cast("bigint")
    files_df = files.list_data_files(spark, *list_previous_versions(spark, location))
    stats_df = files_df.groupBy(version_col.alias("version")).agg(
        F.count("*").alias("num_files"),
        F.sum("length").alias("size_bytes"),
        F.max("written_at").alias("written_at"),
    )
    folders_df = versions_df.withColumn(
        "folder", F.concat(F.lit(f"{versions_folder}/{VERSION_PREFIX}"), "version")
    )
    return (
        folders_df.join(stats_df, "version", "left")
        .fillna(0)
        .orderBy(F.desc("version"))
    )


def roll_back(spark: SparkSession, location: str, version: int | None = None) -> None:
    """Restore a previous version, by default the latest, and archive the current data as the latest.

    Raises:
        LookupError: if there is no such version.
    """
    recover_pending_version(spark, location)
    versions_folder = _get_versions_folder(spark, location)
    candidates = [
        number
        for number in _list_version_numbers(spark, versions_folder)
        if version in (None, number)
    ]
    if not candidates:
        version_suffix = "" if version is None else f" {version}"
        raise LookupError(f"{location} has no earlier version{version_suffix}")
    files.rename(
        spark,
        f"{versions_folder}/{VERSION_PREFIX}{candidates[-1]}",
        f"{versions_folder}/{INCOMING_FOLDER}",
    )
    recover_pending_version(spark, location)


def move_version_history(spark: SparkSession, location: str, new_location: str) -> None:
    """Move a table's version history, if any, alongside its new location."""
    if files.exists(spark, versions_folder := _get_versions_folder(spark, location)):
        files.rename(spark, versions_folder, _get_versions_folder(spark, new_location))


def _find_jointly_committed_version(
    spark: SparkSession, versions_folder: str
) -> str | None:
    for commit_id in files.list_names(spark, f"{versions_folder}/{PREPARED}"):
        pointer_file = f"{versions_folder}/{commit_id}"
        if files.exists(spark, pointer_file) and files.exists(
            spark, files.read_text(spark, pointer_file)
        ):
            return f"{versions_folder}/{PREPARED}/{commit_id}"
    return None


def _get_versions_folder(spark: SparkSession, location: str) -> str:
    parent, _, name = files.qualify_path(spark, location).rpartition("/")
    return f"{parent}/_{name}.versions"


def _list_version_numbers(spark: SparkSession, versions_folder: str) -> list[int]:
    names = files.list_names(spark, versions_folder)
    return sorted(
        int(name.removeprefix(VERSION_PREFIX))
        for name in names
        if name.startswith(VERSION_PREFIX)
    )
