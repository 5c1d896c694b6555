"""Web traffic reports: traffic sources, devices and conversions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import classify_referrer
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.funnels import same_day_conversion
from tallyhouse.operators.grouping import (
    LEVEL_COLUMN,
    OVERALL_LABEL,
    aggregate_grouping_sets,
)
from tallyhouse.operators.joins import dimension_join
from tallyhouse.operators.rolling import rolling_counts
from tallyhouse.operators.sketches import distinct_sketch, estimate_distinct_count
from tallyhouse.plans.events import UNKNOWN, get_distinct_devices, filter_hits_by_date
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table

# (referrer substring, traffic source) pairs, matched in order.
TRAFFIC_SOURCES = (
    ("linkedin", "Linkedin"),
    ("t.co", "Twitter"),
    ("google", "Google"),
    ("lnkd", "Linkedin"),
    ("ombrel", "On Site"),
    ("kurstav", "On Site"),
)

ACCOUNT_CREATION_URL = "/api/v1/user"
MIN_FUNNEL_VISITS = 100
MIN_SERIES_HITS = 500

DEVICE_TYPES = ("os_type", "device_type", "browser_type")
ALL_DEVICE_TYPES = "os_type__device_type__browser"

DEVICE_DASHBOARD = Table(
    "device_hits_dashboard",
    """aggregation_level string, os_type string, device_type string, browser_type string,
    number_of_hits bigint""",
)
VISITOR_SKETCHES = Table(
    "host_visitor_sketches",
    "host string, day date, num_hits bigint, visitors binary, month_start date",
    partition_by=("month_start",),
)


def with_traffic_source(web_events: DataFrame) -> DataFrame:
    """Replace each recognized referrer with its traffic source."""
    return web_events.withColumn(
        "referrer", classify_referrer(F.col("referrer"), TRAFFIC_SOURCES)
    )


def find_converting_pages(
    web_events: DataFrame,
    goal: str = ACCOUNT_CREATION_URL,
    min_visits: int = MIN_FUNNEL_VISITS,
    include_exits: bool = False,
) -> DataFrame:
    """Return pages with more than ``min_visits`` visits and at least one same-day conversion."""
    page_stats = same_day_conversion(
        web_events, "user_id", "event_time", "url", goal, include_exits
    )
    return page_stats.filter(
        (F.col("num_visits") > min_visits) & (F.col("num_conversions") > 0)
    )


def compute_traffic_trends(
    web_events: DataFrame,
    devices: DataFrame,
    min_hits: int = MIN_SERIES_HITS,
    calendar: bool = False,
) -> DataFrame:
    """Count daily and rolling hits from known devices per high-traffic (source, page) pair."""
    referred_hits = with_traffic_source(
        web_events.filter(all_not_null("referrer", "event_time"))
    )
    device_ids = devices.select("device_id").distinct()
    hits = dimension_join(referred_hits, device_ids, ["device_id"], "left_semi")
    hits_with_date = hits.withColumn("event_date", F.to_date("event_time"))
    return rolling_counts(
        hits_with_date, ["referrer", "url"], "event_date", min_hits, calendar
    )


def build_device_dashboard(
    web_events: DataFrame, devices: DataFrame, location: str
) -> DataFrame:
    """Overwrite the table of hit counts by OS, device and browser, combined and individually.

    Hits are pre-aggregated per device, so the join and grouping sets never process raw events.
    """
    hit_counts = web_events.groupBy("device_id").count()
    enriched_counts = hit_counts.join(
        get_distinct_devices(devices), "device_id"
    ).fillna(UNKNOWN, DEVICE_TYPES)
    grouping_sets = {
        ALL_DEVICE_TYPES: DEVICE_TYPES,
        **{column: [column] for column in DEVICE_TYPES},
    }
    totals = aggregate_grouping_sets(
        enriched_counts, grouping_sets, F.sum("count").alias("number_of_hits")
    )
    return DEVICE_DASHBOARD.replace(
        totals.fillna(OVERALL_LABEL, DEVICE_TYPES), location
    )


def build_visitor_sketches(web_events: DataFrame) -> DataFrame:
    """Build a hit count and a mergeable distinct-count sketch of known users per host and day."""
    visits = web_events.filter(all_not_null("host", "user_id", "event_time"))
    daily_sketches = visits.groupBy("host", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("num_hits"), distinct_sketch("user_id").alias("visitors")
    )
    return daily_sketches.withColumn("month_start", F.trunc("day", "month"))


def backfill_visitor_sketches(web_events: DataFrame, location: str) -> DataFrame:
    """Overwrite the table of daily visitor sketches."""
    return VISITOR_SKETCHES.replace(build_visitor_sketches(web_events), location)


def upsert_visitor_sketches(
    web_events: DataFrame, day: date, location: str, partition_column: str | None = None
) -> DataFrame:
    """Replace one day's visitor sketches in the stored table."""
    sketches = build_visitor_sketches(
        filter_hits_by_date(web_events, day, partition_column)
    )
    return VISITOR_SKETCHES.merge(
        web_events.sparkSession,
        location,
        F.col("month_start") == day.replace(day=1),
        lambda existing: existing.filter(F.col("day") != day).unionByName(sketches),
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into hits and estimated visitors per host by day, month and overall."""
    grouping_sets = {
        "day": ["host", "day"],
        "month": ["host", "month_start"],
        "all": ["host"],
    }
    period_totals = aggregate_grouping_sets(
        sketches.withColumn("_date", F.col("day")),
        grouping_sets,
        F.min("_date").alias("_first_date"),
        F.sum("num_hits").alias("num_hits"),
        estimate_distinct_count("visitors").alias("approx_visitors"),
    )
    return period_totals.select(
        "host",
        F.col(LEVEL_COLUMN).alias("grain"),
        F.coalesce("month_start", "_first_date").alias("period_start"),
        "num_hits",
        "approx_visitors",
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signup conversion rates per page, excluding exits (a user's last visits of a day)."""
    return find_converting_pages(read_raw(spark, data_dir, "web_events"))


def funnel_conversion_with_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signup conversion rates per page, including exits (a user's last visits of a day)."""
    return find_converting_pages(
        read_raw(spark, data_dir, "web_events"), include_exits=True
    )


def referrer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct users per traffic source."""
    hits_by_source = with_traffic_source(
        read_raw(spark, data_dir, "web_events")
    ).groupBy("referrer")
    return hits_by_source.agg(
        F.count("*").alias("num_hits"), F.count_distinct("user_id").alias("num_users")
    )


def rolling_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per source and page, using row-based weekly windows over days with hits."""
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    return compute_traffic_trends(hits, devices)


def rolling_traffic_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic per source and page, using rolling windows of seven calendar days."""
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    return compute_traffic_trends(hits, devices, calendar=True)


def device_hits_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table of hit counts by OS, device and browser."""
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    return build_device_dashboard(hits, devices, DEVICE_DASHBOARD.new_location(spark))


def approx_host_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate unique visitors per host and period."""
    hits = read_raw(spark, data_dir, "web_events")
    return estimate_visitors(
        backfill_visitor_sketches(hits, VISITOR_SKETCHES.new_location(spark))
    )
