"""Write-audit-publish (WAP) for tables, with a log of every attempt.

A target is a directory path, or ``table:NAME`` for a catalog table.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.operators.quality import Audit, any_of, in_domain, required
from tallyhouse.sources import catalog, files, versions
from tallyhouse.sources.inputs import parse_catalog_name
from tallyhouse.sources.tables import Table

Domains = Mapping[str, Collection[object]]

NULL_AUDIT_COUNTS = (None, None, None)

PUBLISH_LOG = Table(
    "publish_log",
    """attempt int, outcome string, offered_rows bigint, incomplete_rows bigint,
    off_domain_rows bigint, table_rows bigint, table_keys bigint, logged_at timestamp""",
    partition_by=("attempt",),
)


class PublishOutcome(StrEnum):
    """Final status of a publish attempt."""

    PUBLISHED = "published"
    REJECTED = "rejected"
    FAILED = "failed"
    ROLLED_BACK = "rolled_back"


def publish_table(
    rows: DataFrame,
    target: str,
    log: str,
    required_columns: Sequence[str] = (),
    allowed_values: Domains | None = None,
    control_key: str | None = None,
    min_share: float = 0.0,
) -> DataFrame:
    """Overwrite a table with ``rows``, unmodified, if every row passes the audit.

    The input is evaluated once. Audit counts are collected while it is written to staging, and it
    is published only if no row is incomplete or off-domain. Every attempt is recorded in ``log``,
    regardless of outcome, along with the table's resulting counts.

    Args:
        required_columns: non-nullable columns. A row with a null in any of them is incomplete.
        allowed_values: accepted values per column. Any other non-null value is off-domain.
        control_key: a column whose distinct count in the table is logged as ``table_keys``.
        min_share: minimum input row count, as a fraction of the table's current row count.
            Row-level checks alone cannot detect a partial or empty batch.

    Returns:
        The log row for this attempt.

    Raises:
        DataQualityError: if the input is rejected. As with a failed write, the table is unchanged.
    """
    audit = Audit(
        any_of("incomplete", map(required, required_columns)),
        any_of(
            "off-domain",
            (in_domain(*domain) for domain in (allowed_values or {}).items()),
        ),
    )
    spark = rows.sparkSession
    outcome = PublishOutcome.FAILED
    audit_counts = NULL_AUDIT_COUNTS
    try:
        with _stage_and_publish(audit, rows, target):
            audit_counts = (audit.row_count, *audit.violations)
            audit.require_none(f"The offer for {target} is rejected")
            _check_min_row_ratio(spark, target, audit.row_count, min_share)
        outcome = PublishOutcome.PUBLISHED
    except DataQualityError:
        outcome = PublishOutcome.REJECTED
        raise
    finally:
        log_entry = _log_attempt(spark, target, log, outcome, audit_counts, control_key)
    return log_entry


def recover_table(spark: SparkSession, target: str) -> None:
    """Restore a table to a consistent state after an interrupted overwrite.

    The table ends up with the new version if it was committed, and the previous one otherwise.
    The next overwrite runs this recovery automatically.
    """
    if table_name := parse_catalog_name(target):
        catalog.recover_table(spark, table_name)
    else:
        versions.recover_pending_version(spark, target)


def table_versions(spark: SparkSession, target: str) -> DataFrame:
    """List the previous versions available for rollback, with their sizes and timestamps."""
    table_name = parse_catalog_name(target)
    return versions.describe_versions(
        spark, catalog.get_table_location(spark, table_name) if table_name else target
    )


def roll_back_table(
    spark: SparkSession,
    target: str,
    version: int | None = None,
    log: str | None = None,
    control_key: str | None = None,
) -> None:
    """Roll a table back to its previous version, or to one listed by ``table_versions``.

    No data is lost: the replaced contents are retained as another version. Pass the ``log`` used
    by ``publish_table`` so that its latest entry still reflects the table's contents.

    Raises:
        LookupError: if the version does not exist. Nothing is modified or logged.
    """
    if table_name := parse_catalog_name(target):
        catalog.roll_back(spark, table_name, version)
    else:
        versions.roll_back(spark, target, version)
    if log:
        _log_attempt(
            spark,
            target,
            log,
            PublishOutcome.ROLLED_BACK,
            NULL_AUDIT_COUNTS,
            control_key,
        )


@contextmanager
def _stage_and_publish(audit: Audit, rows: DataFrame, target: str) -> Iterator[None]:
    """Write the rows to staging and publish them if the ``with`` block succeeds."""
    spark = rows.sparkSession
    if table_name := parse_catalog_name(target):
        if not catalog.has_table(spark, table_name):
            catalog.create_table(rows.limit(0), table_name)
        elif extra_columns := set(rows.columns) - set(spark.table(table_name).columns):
            raise ValueError(
                f"{table_name} would lose the offer's columns {sorted(extra_columns)}"
            )
        with catalog.new_version(spark, table_name) as staging_table:
            catalog.insert(audit.watch(rows), staging_table)
            yield
    else:
        with versions.new_version(spark, target) as staging_path:
            partition_by = files.discover_partition_columns(spark, target)
            audit.watch(rows).write.parquet(staging_path, partitionBy=partition_by)
            yield


def _read_published_table(spark: SparkSession, target: str) -> DataFrame | None:
    """Read the target's published version, or return None if there is none."""
    if table_name := parse_catalog_name(target):
        return (
            spark.table(table_name) if spark.catalog.tableExists(table_name) else None
        )
    path = versions.resolve_read_path(spark, target)
    has_files = any(map(files.is_data, files.list_names(spark, path)))
    return spark.read.parquet(path) if has_files else None


def _check_min_row_ratio(
    spark: SparkSession, target: str, staged_count: int, min_share: float
) -> None:
    published = _read_published_table(spark, target) if min_share else None
    if published is not None and staged_count < min_share * (
        published_count := published.count()
    ):
        raise DataQualityError(
            f"The offer for {target} is rejected: {staged_count} rows for {published_count}"
        )


def _log_attempt(
    spark: SparkSession,
    target: str,
    log: str,
    outcome: PublishOutcome,
    audit_counts: tuple,
    control_key: str | None,
) -> DataFrame:
    attempt = max(map(int, PUBLISH_LOG.partition_values(spark, log)), default=0) + 1
    field_values = zip(PUBLISH_LOG.schema, (attempt, outcome.value, *audit_counts))
    published = _read_published_table(spark, target)
    key_column = control_key
    if published is None:
        published, key_column = spark.range(0), "id"
    key_count = (
        F.count_distinct(key_column) if control_key else F.lit(None).cast("bigint")
    )
    log_entry = published.agg(
        *(
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        ),
        F.count("*").alias("table_rows"),
        key_count.alias("table_keys"),
        F.current_timestamp().alias("logged_at"),
    )
    return PUBLISH_LOG.replace_partitions(log_entry, log, [attempt])
