"""Daily data quality audit of the web event feed. Review it before trusting downstream reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.growth import WEEK
from tallyhouse.operators.joins import dimension_join
from tallyhouse.operators.quality import require_none
from tallyhouse.plans.ingest import TYPED_EVENTS
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import temporary

COUNT_COLUMNS = (
    "num_hits",
    "repeated_hits",
    "incomplete_hits",
    "anonymous_hits",
    "unknown_device_hits",
)
ALERT_TYPES = ("missing", "volume")

FEED_AUDIT = Table(
    "event_feed_audit",
    """date date, num_hits bigint, repeated_hits bigint, incomplete_hits bigint,
    anonymous_hits bigint, unknown_device_hits bigint, volume_ratio double, status string""",
)


def audit_feed(
    web_events: DataFrame,
    devices: DataFrame,
    location: str,
    min_ratio: float = 0.5,
    max_ratio: float = 2.0,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the audit table: one row per day in the feed's range, plus one for undated hits.

    A day's status is ``missing`` if it has no hits, or ``volume`` if the ratio of its hit count to
    that of the same weekday a week earlier is outside ``[min_ratio, max_ratio]``.

    Raises:
        DataQualityError: if ``strict`` is set and any day has either status. The table is written
            first so that the failure can be investigated.
    """
    day = F.col("date")
    hits = F.col("num_hits")
    ratio = F.col("volume_ratio")
    status = (
        F.when(day.isNull(), "undated")
        .when(hits == 0, "missing")
        .when(~ratio.between(min_ratio, max_ratio), "volume")
        .otherwise("ok")
    )
    with temporary(_daily_counts(web_events, devices), FEED_AUDIT.name) as counts:
        date_range = counts.agg(F.sequence(F.min(day), F.max(day)).alias("days"))
        all_days = date_range.select(F.explode("days").alias("date")).join(
            counts, "date", "full"
        )
        prior_week = counts.select(
            F.date_add(day, WEEK).alias("date"), hits.alias("week_before")
        )
        comparison = all_days.fillna(0, COUNT_COLUMNS).join(prior_week, "date", "left")
        comparison = comparison.withColumn("volume_ratio", hits / F.col("week_before"))
        audit = FEED_AUDIT.replace(comparison.withColumn("status", status), location)
    if strict:
        alerts = audit.filter(F.col("status").isin(*ALERT_TYPES)).select(
            "date", "status"
        )
        require_none(alerts, "The hit feed is not sound")
    return audit


def event_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each day for missing, duplicate, incomplete or unidentified hits and volume changes."""
    hits = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    return audit_feed(hits, devices, FEED_AUDIT.new_location(spark))


def _daily_counts(web_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each date with hits in one scan, grouping duplicates first."""

    def count_hits_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    def is_null_or_empty(column_name: str) -> Column:
        return F.coalesce(column_name, F.lit("")) == ""

    known_devices = (
        devices.select("device_id").distinct().withColumn("listed", F.lit(True))
    )
    distinct_hits = web_events.groupBy(*TYPED_EVENTS.schema.names).count()
    flagged_hits = dimension_join(distinct_hits, known_devices, ["device_id"], "left")
    return flagged_hits.groupBy(F.to_date("event_time").alias("date")).agg(
        F.sum("count").alias("num_hits"),
        F.sum(F.col("count") - 1).alias("repeated_hits"),
        count_hits_where(is_null_or_empty("host") | is_null_or_empty("url")).alias(
            "incomplete_hits"
        ),
        count_hits_where(F.isnull("user_id")).alias("anonymous_hits"),
        count_hits_where(F.isnotnull("device_id") & F.isnull("listed")).alias(
            "unknown_device_hits"
        ),
    )
