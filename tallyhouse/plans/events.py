"""Web events enriched with device attributes, their storage layout, and user-device aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.days import is_on_day
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.text import unicode_upper
from tallyhouse.operators.joins import dimension_join
from tallyhouse.operators.layout import cluster_by, compare_layouts, globally_sorted
from tallyhouse.operators.sizing import repartition_if_skewed, limit_task_size
from tallyhouse.sources import catalog
from tallyhouse.sources.raw import RAW_SCHEMAS, read_raw
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import generate_scratch_path

UNKNOWN = "unknown"
STAGING_LABEL = "2023-01-01"
EVENT_DATE = "event_date"
FILE_SORT_ORDER = (EVENT_DATE, "host")

EVENTS_BY_DATE = Table(
    "events_by_date",
    f"{RAW_SCHEMAS['web_events']}, {EVENT_DATE} date",
    partition_by=(EVENT_DATE,),
)
DEVICE_ACTIVITY = Table(
    "events_aggregated_staging",
    "user_id bigint, device_id bigint, event_counts bigint, host_array array<string>, ds string",
    partition_by=("ds",),
)


def partition_events(web_events: DataFrame, location: str) -> DataFrame:
    """Overwrite the events table, partitioned by date so that daily loads read one partition.

    Hits with a null timestamp get their own partition, and large partitions are split across tasks.
    """
    dated_events = web_events.withColumn(EVENT_DATE, F.to_date("event_time"))
    return EVENTS_BY_DATE.replace(dated_events.hint("rebalance", EVENT_DATE), location)


def filter_hits_by_date(
    web_events: DataFrame, day: date, partition_column: str | None = None
) -> DataFrame:
    """Return the hits for a single day.

    Spark does not push ``timestamp_ntz`` filters down to Parquet, so the source's date column is
    also filtered for partition pruning: ``partition_column``, or ``event_date`` if present.
    """
    if partition_column or EVENT_DATE in web_events.columns:
        web_events = web_events.filter(
            F.col(partition_column or EVENT_DATE) == day.isoformat()
        )
    return web_events.filter(is_on_day("event_time", day))


def get_distinct_devices(devices: DataFrame) -> DataFrame:
    """Deduplicate devices. An ID with conflicting attributes keeps one row per combination."""
    return devices.select(
        "device_id", "browser_type", "os_type", "device_type"
    ).distinct()


def enrich_events(web_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the date and device attributes to hits: one row per device match, or one if unmatched."""
    return dimension_join(
        web_events, get_distinct_devices(devices), ["device_id"], "left"
    ).select(
        "url",
        "referrer",
        F.col("browser_type").alias("browser_family"),
        F.col("os_type").alias("os_family"),
        F.col("device_type").alias("device_family"),
        "host",
        "event_time",
        F.to_date("event_time").alias("event_date"),
    )


def get_identified_events(
    web_events: DataFrame, devices: DataFrame, default_referrer: str = UNKNOWN
) -> DataFrame:
    """Return hits with a known user and device, with the browser type uppercased."""
    device_dim = get_distinct_devices(devices)
    device_dim = device_dim.withColumn(
        "browser_type", unicode_upper(F.col("browser_type"))
    )
    hits = web_events.filter(all_not_null("user_id", "device_id")).fillna(
        {"referrer": default_referrer}
    )
    return dimension_join(hits, device_dim, ["device_id"]).select(
        "user_id", *device_dim.columns, "referrer", "host", "url", "event_time"
    )


def aggregate_device_activity(web_events: DataFrame) -> DataFrame:
    """Return the hit count and distinct hosts per user and device."""
    host_counts = (
        web_events.filter(all_not_null("user_id"))
        .groupBy("user_id", "device_id", "host")
        .count()
    )
    return host_counts.groupBy("user_id", "device_id").agg(
        F.sum("count").alias("event_counts"),
        F.sort_array(F.collect_list("host")).alias("host_array"),
    )


def list_devices(activity: DataFrame) -> DataFrame:
    """Return each user's devices, total hits and maximum hits on a single device."""
    return activity.groupBy("user_id").agg(
        F.max("event_counts").alias("max_device_hits"),
        F.sum("event_counts").alias("total_hits"),
        F.sort_array(F.collect_list("device_id")).alias("devices"),
    )


def list_users(activity: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the users per known device and device type, from raw hits or staged counts.

    Users are range-partitioned by ID before sorting, which spreads a skewed device across tasks.
    Only the final concatenation of a device's sorted ranges runs in a single task.
    """
    device_types = devices.select("device_id", "device_type").distinct()
    device_users = activity.filter(all_not_null("user_id")).select(
        "device_id", "user_id"
    )
    matched = dimension_join(
        device_users, device_types, ["device_id"], "left_semi"
    ).distinct()
    partitioned = matched.repartitionByRange("device_id", "user_id")
    by_range = partitioned.withColumn("_range", F.spark_partition_id()).groupBy(
        "device_id", "_range"
    )
    partial_lists = by_range.agg(F.sort_array(F.collect_list("user_id")).alias("users"))
    sorted_users = F.flatten(F.sort_array(F.collect_list("users")))
    users = partial_lists.groupBy("device_id").agg(sorted_users.alias("users"))
    return device_types.join(users, "device_id").withColumn(
        "num_users", F.size("users").cast("bigint")
    )


def load_enriched_events(
    web_events: DataFrame, devices: DataFrame, database: str, table: str = "events"
) -> DataFrame:
    """Overwrite the enriched events catalog table, partitioned by year and sorted by date and host.

    Each task sorts only its own small input split, so task memory does not grow with the table.
    The hits are shuffled only if the input cannot be read in small enough splits.
    """
    spark = web_events.sparkSession
    table_name = f"{database}.{table}"
    catalog.create_database(spark, database)
    with limit_task_size(spark):
        events = repartition_if_skewed(enrich_events(web_events, devices))
        events_with_year = events.withColumn("event_year", F.year("event_date"))
        sorted_events = events_with_year.sortWithinPartitions(
            "event_year", *FILE_SORT_ORDER
        )
        stored = catalog.overwrite_table(
            sorted_events, table_name, partition_by=["event_year"]
        )
    return stored.drop("event_year")


def compare_event_layouts(
    web_events: DataFrame, devices: DataFrame, location: str
) -> DataFrame:
    """Write enriched events unsorted, sorted per file and globally sorted, and compare sizes."""
    events = enrich_events(web_events, devices)
    by_date = cluster_by(events, ["event_date"])
    layouts = {
        "unsorted": by_date,
        "sorted": by_date.sortWithinPartitions(*FILE_SORT_ORDER),
        "globally_sorted": globally_sorted(events, FILE_SORT_ORDER),
    }
    return compare_layouts(layouts, location)


def stage_device_activity(web_events: DataFrame, ds: str, location: str) -> DataFrame:
    """Stage hit counts per user and device in the ``ds`` partition for reuse across reports."""
    staged = aggregate_device_activity(web_events).withColumn("ds", F.lit(ds))
    return DEVICE_ACTIVITY.replace_partitions(staged, location, [ds])


def events_enriched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched events into a partitioned, sorted table and return its contents."""
    return load_enriched_events(
        *_read_inputs(spark, data_dir), catalog.create_unique_database(spark, "events")
    )


def events_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the enriched events across three sort layouts."""
    return compare_event_layouts(
        *_read_inputs(spark, data_dir), generate_scratch_path(spark, "event_layouts")
    )


def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits with a known user and device, with device attributes and normalized fields."""
    return get_identified_events(*_read_inputs(spark, data_dir))


def user_device_activity_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage hit counts and hosts per user and device."""
    hits = read_raw(spark, data_dir, "web_events")
    return stage_device_activity(
        hits, STAGING_LABEL, DEVICE_ACTIVITY.new_location(spark)
    )


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's devices and hit counts."""
    return list_devices(
        aggregate_device_activity(read_raw(spark, data_dir, "web_events"))
    )


def users_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users seen on each known device."""
    return list_users(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "web_events"), read_raw(spark, data_dir, "devices")
