"""Growth accounting: the daily user state table and the growth and retention reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.days import ONE_DAY
from tallyhouse.functions.histories import first_entry
from tallyhouse.operators.growth import (
    WEEKLY,
    count_active_users,
    growth_report,
    add_growth_states,
    compute_retention,
)
from tallyhouse.plans.activity import USER_DATES
from tallyhouse.plans.events import filter_hits_by_date
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table

LOAD_DATE = date(2023, 3, 10)
RUN_DATE = date(2023, 4, 2)

GROWTH_ACCOUNTING = Table(
    "users_growth_accounting",
    """user_id string, first_active_date date, last_active_date date, daily_active_state string,
    weekly_active_state string, dates_active array<date>, date date""",
    partition_by=("date",),
)


def backfill_growth(
    web_events: DataFrame, last: date, location: str, first: date | None = None
) -> DataFrame:
    """Backfill growth states through ``last``, from ``first`` if given, overwriting those dates."""
    snapshots = USER_DATES.earlier_snapshots(
        USER_DATES.snapshot(web_events, last), since=first
    )
    return GROWTH_ACCOUNTING.backfill(
        add_growth_states(snapshots), location, first, last
    )


def load_growth(
    web_events: DataFrame, day: date, location: str, partition_column: str | None = None
) -> DataFrame:
    """Incrementally load one day of growth states from the previous day's stored snapshot."""
    previous = GROWTH_ACCOUNTING.build_on(
        web_events.sparkSession, location, day - ONE_DAY
    )
    hits = filter_hits_by_date(web_events, day, partition_column)
    hits = hits.withColumn("user_id", F.col("user_id").cast("string"))
    snapshot = add_growth_states(USER_DATES.advance(previous, hits, day))
    return GROWTH_ACCOUNTING.replace_partitions(snapshot, location, [day])


def growth_accounting_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the previous day, then incrementally load growth states for ``LOAD_DATE``."""
    hits = read_raw(spark, data_dir, "web_events")
    location = GROWTH_ACCOUNTING.new_location(spark)
    previous_day = LOAD_DATE - ONE_DAY
    backfill_growth(hits, previous_day, location, first=previous_day)
    return load_growth(hits, LOAD_DATE, location)


def growth_accounting_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each user's growth states for every day since their first hit in a single run."""
    hits = read_raw(spark, data_dir, "web_events")
    return backfill_growth(hits, RUN_DATE, GROWTH_ACCOUNTING.new_location(spark))


def retention_curve(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute the share of all users who are active n days after their first hit."""
    return compute_retention(_build_user_snapshot(spark, data_dir, day))


def retention_by_cohort(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute a retention curve for each weekly cohort of new users, keyed by the week's Monday."""
    cohort_week = F.trunc(first_entry(F.col("dates_active")), "week")
    cohorts = _build_user_snapshot(spark, data_dir, day).withColumn(
        "cohort_week", cohort_week
    )
    return compute_retention(cohorts, by=["cohort_week"])


def daily_growth_report(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    return growth_report(_build_user_snapshot(spark, data_dir, day))


def weekly_growth_report(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Count users in each weekly growth state per day, which smooths out weekend effects."""
    return growth_report(_build_user_snapshot(spark, data_dir, day), cadence=WEEKLY)


def engagement_report(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and stickiness per day."""
    return count_active_users(_build_user_snapshot(spark, data_dir, day))


def _build_user_snapshot(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return USER_DATES.snapshot(read_raw(spark, data_dir, "web_events"), day)
