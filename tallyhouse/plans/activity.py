"""Cumulative active-date lists per user, browser and host, and their 32-bit bitmap encoding."""

from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bitmaps import (
    activity_columns,
    datelist_map_to_bitmap,
    datelist_to_bitmap,
)
from tallyhouse.functions.days import ONE_DAY
from tallyhouse.operators.datelists import DateList
from tallyhouse.operators.joins import dimension_join
from tallyhouse.plans.events import UNKNOWN, filter_hits_by_date
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table

SNAPSHOT_DATE = date(2023, 3, 31)

USERS_CUMULATED = Table(
    "users_cumulated", "user_id bigint, dates_active array<date>, date date", ("date",)
)
USER_DEVICES_CUMULATED = Table(
    "user_devices_cumulated",
    "user_id bigint, browser_type string, device_activity_datelist array<date>, date date",
    ("date",),
)
HOSTS_CUMULATED = Table(
    "hosts_cumulated",
    "host string, host_activity_datelist array<date>, date date",
    ("date",),
)
USER_DATELIST_INT = Table(
    "user_datelist_int", "user_id bigint, datelist_int bigint, date date", ("date",)
)

USER_DATES = DateList(("user_id",))
BROWSER_DATES = DateList(("user_id", "browser_type"), "device_activity_datelist")
HOST_DATES = DateList(("host",), "host_activity_datelist")


class ActivityEntity(StrEnum):
    """The entity type tracked by a cumulative activity table."""

    USERS = "users"
    USER_DEVICES = "user_devices"
    HOSTS = "hosts"


DATE_TABLES = {
    ActivityEntity.USERS: (USERS_CUMULATED, USER_DATES),
    ActivityEntity.USER_DEVICES: (USER_DEVICES_CUMULATED, BROWSER_DATES),
    ActivityEntity.HOSTS: (HOSTS_CUMULATED, HOST_DATES),
}


def get_active_days_by_browser(web_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each user's active days for every ``browser_type`` associated with their devices.

    Hits are deduplicated to daily grain first to limit join fan-out on devices with multiple rows.
    """
    event_date = F.col("event_time").cast("date").alias("event_time")
    daily_visits = web_events.select("user_id", "device_id", event_date).distinct()
    browsers = devices.select("device_id", "browser_type").fillna(
        {"browser_type": UNKNOWN}
    )
    return dimension_join(daily_visits, browsers.distinct(), ["device_id"])


def backfill_dates(
    subject: ActivityEntity,
    web_events: DataFrame,
    day: date,
    location: str,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Backfill one day's snapshot from the full hit history to initialize or repair a table.

    ``devices`` is required for ``ActivityEntity.USER_DEVICES``.
    """
    table, datelist = DATE_TABLES[subject]
    snapshot = datelist.snapshot(_get_entity_hits(subject, web_events, devices), day)
    return table.replace_partitions(snapshot, location, [day])


def load_dates(
    subject: ActivityEntity,
    web_events: DataFrame,
    day: date,
    location: str,
    devices: DataFrame | None = None,
    partition_column: str | None = None,
) -> DataFrame:
    """Incrementally load one day into a cumulative activity table from the previous snapshot.

    ``devices`` is required for ``ActivityEntity.USER_DEVICES``. If the hits are partitioned by
    date (``partition_column`` or ``event_date``), only that day's partition is read.
    """
    table, datelist = DATE_TABLES[subject]
    previous = table.build_on(web_events.sparkSession, location, day - ONE_DAY)
    hits = _get_entity_hits(
        subject, filter_hits_by_date(web_events, day, partition_column), devices
    )
    return table.replace_partitions(
        datelist.advance(previous, hits, day), location, [day]
    )


def load_datelist_int(
    spark: SparkSession, dates_location: str, day: date, location: str
) -> DataFrame:
    """Write one day's 32-bit activity bitmaps from the stored user date lists.

    Raises:
        MissingSnapshotError: if that day's date lists have not been loaded. Nothing is written.
    """
    snapshot = USERS_CUMULATED.read_snapshot(spark, dates_location, day)
    return USER_DATELIST_INT.replace_partitions(
        to_bitmaps(snapshot, USER_DATES), location, [day]
    )


def to_bitmaps(snapshot: DataFrame, datelist: DateList) -> DataFrame:
    """Replace each date list in a snapshot with a ``datelist_int`` bitmap, without a shuffle."""
    bitmap = datelist_to_bitmap(F.col(datelist.dates), F.col("date"))
    return snapshot.select(*datelist.keys, bitmap.alias("datelist_int"), "date")


def users_cumulated_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load active dates per user from the previous day's snapshot."""
    return _backfill_and_load(ActivityEntity.USERS, spark, data_dir)


def user_devices_cumulated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load active dates per user and browser from the previous day's snapshot."""
    return _backfill_and_load(ActivityEntity.USER_DEVICES, spark, data_dir)


def hosts_cumulated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load active dates per host from the previous day's snapshot."""
    return _backfill_and_load(ActivityEntity.HOSTS, spark, data_dir)


def user_datelist_int_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's last 31 days of activity as a bitmap."""
    hits = read_raw(spark, data_dir, "web_events")
    location = USERS_CUMULATED.new_location(spark)
    backfill_dates(ActivityEntity.USERS, hits, SNAPSHOT_DATE, location)
    return load_datelist_int(
        spark, location, SNAPSHOT_DATE, USER_DATELIST_INT.new_location(spark)
    )


def user_activity_flags(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each user's activity flags for the last month, the last week and the week before."""
    snapshot = USER_DATES.snapshot(read_raw(spark, data_dir, "web_events"), day)
    bitmaps = to_bitmaps(snapshot, USER_DATES)
    return bitmaps.select(
        "user_id", "datelist_int", *activity_columns(F.col("datelist_int"))
    )


def user_devices_datelist_int(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return a bitmap of the last 31 days of activity per user and browser."""
    return to_bitmaps(_browser_snapshot(spark, data_dir, day), BROWSER_DATES)


def user_browser_activity_map(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return one row per user, with JSON maps of active dates and bitmaps keyed by browser."""
    users = BROWSER_DATES.as_map(
        _browser_snapshot(spark, data_dir, day), "browser_type"
    )
    dates_by_browser = F.col(BROWSER_DATES.dates)
    return users.select(
        "user_id",
        F.to_json(dates_by_browser).alias(BROWSER_DATES.dates),
        F.to_json(datelist_map_to_bitmap(dates_by_browser, F.col("date"))).alias(
            "datelist_int"
        ),
        "date",
    )


def _get_entity_hits(
    subject: ActivityEntity, web_events: DataFrame, devices: DataFrame | None
) -> DataFrame:
    if subject != ActivityEntity.USER_DEVICES:
        return web_events
    if devices is None:
        raise ValueError("Dates per browser cannot be loaded without the devices table")
    return get_active_days_by_browser(web_events, devices)


def _backfill_and_load(
    subject: ActivityEntity, spark: SparkSession, data_dir: str
) -> DataFrame:
    hits = read_raw(spark, data_dir, "web_events")
    devices = (
        read_raw(spark, data_dir, "devices")
        if subject == ActivityEntity.USER_DEVICES
        else None
    )
    location = DATE_TABLES[subject][0].new_location(spark)
    backfill_dates(subject, hits, SNAPSHOT_DATE - ONE_DAY, location, devices)
    return load_dates(subject, hits, SNAPSHOT_DATE, location, devices)


def _browser_snapshot(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    return BROWSER_DATES.snapshot(get_active_days_by_browser(hits, devices), day)
