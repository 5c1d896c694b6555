"""Reduced fact tables that store a month of daily metrics in one array per user or host."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.days import ONE_DAY, is_on_or_before_day
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.monthly_arrays import (
    MONTH_COLUMN,
    MonthlyArrays,
    daily_totals,
    first_non_null_date,
    profile_array_lengths,
    month_to_date,
    sum_selected_days,
)
from tallyhouse.plans.events import filter_hits_by_date
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table

SITE_HITS = "site_hits"
FIRST_DAYS_OF_MONTH = {
    "num_hits_first_day": 1,
    "num_hits_second_day": 2,
    "num_hits_third_day": 3,
}

MONTHLY_USER_SITE_HITS = Table(
    "monthly_user_site_hits",
    """user_id bigint, hit_array array<bigint>, month_start date, first_found_date date,
    date_partition date""",
    partition_by=("date_partition",),
)
MONTHLY_SITE_HITS_AGG = Table(
    "monthly_user_site_hits_agg",
    """ds date, month_start date, num_hits_first_day bigint, num_hits_second_day bigint,
    num_hits_third_day bigint""",
)
ARRAY_METRICS = Table(
    "array_metrics",
    "user_id bigint, month_start date, metric_name string, metric_array array<double>",
    partition_by=("metric_name", MONTH_COLUMN),
)
HOST_ACTIVITY = Table(
    "host_activity_reduced",
    "month_start date, host string, hit_array array<bigint>, unique_visitors array<bigint>",
    partition_by=(MONTH_COLUMN,),
)

USER_HIT_ARRAYS = MonthlyArrays(("user_id",), ("hit_array",), idle=None)
USER_METRIC_ARRAYS = MonthlyArrays(("user_id",), ("metric_array",))
HOST_ARRAYS = MonthlyArrays(("host",), ("hit_array", "unique_visitors"))


def backfill_site_hits(
    web_events: DataFrame, through: date, location: str, first: date | None = None
) -> DataFrame:
    """Backfill daily partitions of month-to-date user hits, through a date or for a date range."""
    daily = _aggregate_daily_user_hits(
        web_events.filter(is_on_or_before_day("event_time", through)), "hit_array"
    )
    monthly = USER_HIT_ARRAYS.pack(daily, through)
    monthly = monthly.withColumn("first_found_date", first_non_null_date("hit_array"))
    snapshots = month_to_date(
        monthly, "hit_array", since="first_found_date", day="date_partition"
    )
    if first:
        in_range = (F.col(MONTH_COLUMN) >= first.replace(day=1)) & (
            F.col("date_partition") >= first
        )
        snapshots = snapshots.filter(in_range)
    return MONTHLY_USER_SITE_HITS.backfill(snapshots, location, first, through)


def load_site_hits(
    web_events: DataFrame, day: date, location: str, partition_column: str | None = None
) -> DataFrame:
    """Incrementally load one day's month-to-date hits, building on the previous day's partition.

    Days without hits are null, and the arrays reset at the start of each month.
    """
    previous = MONTHLY_USER_SITE_HITS.build_on(
        web_events.sparkSession, location, day - ONE_DAY
    )
    current_month = previous.filter(F.col(MONTH_COLUMN) == day.replace(day=1))
    daily = _aggregate_daily_user_hits(
        filter_hits_by_date(web_events, day, partition_column), "hit_array"
    )
    snapshot = USER_HIT_ARRAYS.set_day(current_month, daily, day).withColumns(
        {
            "first_found_date": first_non_null_date("hit_array"),
            "date_partition": F.lit(day),
        }
    )
    return MONTHLY_USER_SITE_HITS.replace_partitions(snapshot, location, [day])


def total_opening_days(
    site_hits: DataFrame, location: str, first: date, last: date | None = None
) -> DataFrame:
    """Overwrite the totals for each month's first three days, for one run date or a date range."""
    in_range = F.col("date_partition").between(
        first.isoformat(), (last or first).isoformat()
    )
    snapshots = site_hits.filter(in_range).withColumnRenamed("date_partition", "ds")
    totals = sum_selected_days(
        snapshots, ["ds", MONTH_COLUMN], "hit_array", FIRST_DAYS_OF_MONTH
    )
    return MONTHLY_SITE_HITS_AGG.replace(totals, location)


def user_metric_arrays(
    web_events: DataFrame, through: date, metric_name: str
) -> DataFrame:
    """Aggregate each user's daily hits through a date into monthly metric arrays."""
    daily = _aggregate_daily_user_hits(
        web_events.filter(is_on_or_before_day("event_time", through)), "metric_array"
    )
    arrays = USER_METRIC_ARRAYS.pack(daily, through)
    return ARRAY_METRICS.conform(arrays.withColumn("metric_name", F.lit(metric_name)))


def backfill_metric(
    web_events: DataFrame, through: date, location: str, metric_name: str = SITE_HITS
) -> DataFrame:
    """Backfill a metric's monthly arrays through a date. Filter hits to define another metric."""
    arrays = user_metric_arrays(web_events, through, metric_name)
    return ARRAY_METRICS.replace_partitions(arrays, location)


def upsert_metric(
    web_events: DataFrame,
    day: date,
    location: str,
    metric_name: str = SITE_HITS,
    partition_column: str | None = None,
) -> DataFrame:
    """Upsert one day's hits into a metric's arrays, leaving other months and metrics unchanged."""
    daily = _aggregate_daily_user_hits(
        filter_hits_by_date(web_events, day, partition_column), "metric_array"
    )

    def merge_day(existing: DataFrame) -> DataFrame:
        arrays = USER_METRIC_ARRAYS.set_day(existing, daily, day)
        return arrays.withColumn("metric_name", F.lit(metric_name))

    partition_filter = (F.col("metric_name") == metric_name) & (
        F.col(MONTH_COLUMN) == day.replace(day=1)
    )
    return ARRAY_METRICS.merge(
        web_events.sparkSession, location, partition_filter, merge_day
    )


def backfill_host_activity(
    web_events: DataFrame, through: date, location: str
) -> DataFrame:
    """Backfill each host's monthly arrays of hits and unique visitors through a date."""
    daily = _aggregate_daily_host_activity(
        web_events.filter(is_on_or_before_day("event_time", through))
    )
    return HOST_ACTIVITY.replace_partitions(HOST_ARRAYS.pack(daily, through), location)


def upsert_host_activity(
    web_events: DataFrame, day: date, location: str, partition_column: str | None = None
) -> DataFrame:
    """Upsert one day's hits and unique visitors into each host's monthly arrays."""
    daily = _aggregate_daily_host_activity(
        filter_hits_by_date(web_events, day, partition_column)
    )
    return HOST_ACTIVITY.merge(
        web_events.sparkSession,
        location,
        F.col(MONTH_COLUMN) == day.replace(day=1),
        lambda existing: HOST_ARRAYS.set_day(existing, daily, day),
    )


def get_date_range(web_events: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest event dates, or today as a placeholder if there are none."""
    first, last = web_events.agg(F.min("event_time"), F.max("event_time")).first()
    return (first.date(), last.date()) if last else (date.today(), date.today())


def get_latest_event_date(web_events: DataFrame) -> date:
    """Return the date of the latest event."""
    return get_date_range(web_events)[1]


def monthly_user_site_hits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-to-date hits, load the latest day incrementally and return all partitions."""
    hits = read_raw(spark, data_dir, "web_events")
    day = get_latest_event_date(hits)
    location = MONTHLY_USER_SITE_HITS.new_location(spark)
    backfill_site_hits(hits, day - ONE_DAY, location)
    load_site_hits(hits, day, location)
    return MONTHLY_USER_SITE_HITS.read(spark, location)


def monthly_site_hits_agg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run date, sum the hits on its month's first three days from the stored arrays."""
    hits = read_raw(spark, data_dir, "web_events")
    first, last = get_date_range(hits)
    site_hits = backfill_site_hits(
        hits, last, MONTHLY_USER_SITE_HITS.new_location(spark)
    )
    return total_opening_days(
        site_hits, MONTHLY_SITE_HITS_AGG.new_location(spark), first, last
    )


def array_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier days, upsert the latest day and return the full metric table."""
    hits = read_raw(spark, data_dir, "web_events")
    day = get_latest_event_date(hits)
    location = ARRAY_METRICS.new_location(spark)
    backfill_metric(hits, day - ONE_DAY, location)
    return upsert_metric(hits, day, location)


def host_activity_reduced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier days, upsert the latest day and return the full host activity table."""
    hits = read_raw(spark, data_dir, "web_events")
    day = get_latest_event_date(hits)
    location = HOST_ACTIVITY.new_location(spark)
    backfill_host_activity(hits, day - ONE_DAY, location)
    return upsert_host_activity(hits, day, location)


def array_metrics_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the users' monthly arrays element-wise into a daily time series."""
    hits = read_raw(spark, data_dir, "web_events")
    arrays = user_metric_arrays(hits, get_latest_event_date(hits), SITE_HITS)
    totals = daily_totals(arrays, ["metric_name"], "metric_array")
    return totals.withColumnRenamed("day", "adjusted_date")


def array_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the metric table's rows by month and array length to detect misaligned loads."""
    return profile_array_lengths(array_metrics_upsert(spark, data_dir), "metric_array")


def _aggregate_daily_user_hits(web_events: DataFrame, name: str) -> DataFrame:
    user_events = web_events.filter(all_not_null("user_id"))
    grouped = user_events.groupBy("user_id", F.to_date("event_time").alias("day"))
    return grouped.agg(F.count("*").alias(name))


def _aggregate_daily_host_activity(web_events: DataFrame) -> DataFrame:
    grouped = web_events.filter(all_not_null("host")).groupBy(
        "host", F.to_date("event_time").alias("day")
    )
    return grouped.agg(
        F.count("*").alias("hit_array"),
        F.count_distinct("user_id").alias("unique_visitors"),
    )
