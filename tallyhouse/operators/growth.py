"""Growth accounting, retention and engagement metrics computed from date list snapshots.

A snapshot has one row per user, with ``dates_active`` in ascending order up to its ``date``. Reports
need only the latest snapshot. They pre-aggregate user counts before exploding them across dates,
so their cost scales with the number of active days rather than users times days.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.histories import first_entry, latest_entry
from tallyhouse.functions.numbers import total

DAY, WEEK, MONTH = 1, 7, 30


class Cadence(NamedTuple):
    """Retention and churn thresholds, in days since a user's last visit.

    Attributes:
        retained_within: A user who returns after more than this many days is resurrected.
        churns_after: Day on which an inactive user churns. Until then they count as retained.
    """

    retained_within: int
    churns_after: int


DAILY = Cadence(retained_within=1, churns_after=1)
WEEKLY = Cadence(retained_within=7, churns_after=8)


def add_growth_states(snapshots: DataFrame) -> DataFrame:
    """Add the first and last active dates and the daily and weekly growth states."""
    dates = F.col("dates_active")
    is_active = latest_entry(dates) == F.col("date")
    previous_visit = F.when(is_active, latest_entry(dates, back=1)).otherwise(
        latest_entry(dates)
    )
    gap = F.datediff("date", previous_visit)

    def classify_state(cadence: Cadence) -> Column:
        return (
            F.when(gap.isNull(), "New")
            .when(is_active & (gap > cadence.retained_within), "Resurrected")
            .when(is_active | (gap < cadence.churns_after), "Retained")
            .when(gap == cadence.churns_after, "Churned")
            .otherwise("Stale")
        )

    return snapshots.withColumns(
        {
            "first_active_date": first_entry(dates),
            "last_active_date": latest_entry(dates),
            "daily_active_state": classify_state(DAILY),
            "weekly_active_state": classify_state(WEEKLY),
        }
    )


def compute_retention(snapshot: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute day-N retention: the share of users active N days after their first activity.

    ``num_users`` counts only users who have reached day N by the snapshot date. The ``by`` columns
    define cohorts, each with its own retention curve.
    """
    first_active_date = first_entry(F.col("dates_active"))
    visits = snapshot.select(
        *by,
        first_active_date.alias("_first"),
        "date",
        F.explode("dates_active").alias("_day"),
    )
    visit_counts = visits.groupBy(
        *by,
        F.datediff("date", "_first").alias("_tenure"),
        F.datediff("_day", "_first").alias("_age"),
    ).agg(F.count("*").alias("_users"))

    # Every user is active at age 0, so those rows also provide the cohort size for later ages.
    age = F.col("_age")
    days = F.col("days_since_first_active")
    max_age = F.when(age == 0, F.col("_tenure")).otherwise(age)
    return (
        visit_counts.withColumn(
            "days_since_first_active", F.explode(F.sequence(age, max_age))
        )
        .groupBy(*by, "days_since_first_active")
        .agg(
            _count_users_where(age == 0).alias("num_users"),
            _count_users_where(age == days).alias("active_users"),
        )
        .withColumn("pct_active", F.col("active_users") / F.col("num_users"))
    )


def growth_report(
    snapshot: DataFrame, by: Sequence[str] = (), cadence: Cadence = DAILY
) -> DataFrame:
    """Count the users in each growth state for every date up to the snapshot date.

    Active users are those who are new, retained or resurrected. Users churn when their last visit
    was exactly ``cadence.churns_after`` days ago. ``net_growth`` is the change in active users, so
    it excludes users who are resurrected on the same day they would have churned.
    """
    gap = F.col("_gap")
    is_visit_day = F.col("_offset") == 0
    new = _count_users_where(is_visit_day & gap.isNull())
    resurrected = _count_users_where(is_visit_day & (gap > cadence.retained_within))
    resurrected_after_churn = _count_users_where(
        is_visit_day & (gap > cadence.churns_after)
    )
    active = _count_active_within(cadence.churns_after)
    churned = _count_active_within(cadence.churns_after + 1) - active
    return (
        _explode_visit_counts(snapshot, by, days=cadence.churns_after + 1)
        .groupBy(*by, "date")
        .agg(
            new.alias("new_users"),
            (active - new - resurrected).alias("retained_users"),
            resurrected.alias("resurrected_users"),
            churned.alias("churned_users"),
            (_count_users_where(gap.isNull()) - active - churned).alias("stale_users"),
            active.alias("active_users"),
            (new + resurrected_after_churn - churned).alias("net_growth"),
        )
    )


def count_active_users(snapshot: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact DAU, WAU and MAU for every date up to the snapshot date."""
    return (
        _explode_visit_counts(snapshot, by, days=MONTH)
        .groupBy(*by, "date")
        .agg(
            _count_active_within(DAY).alias("dau"),
            _count_active_within(WEEK).alias("wau"),
            _count_active_within(MONTH).alias("mau"),
        )
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def _explode_visit_counts(
    snapshot: DataFrame, by: Sequence[str], days: int
) -> DataFrame:
    """Aggregate visits into ``_users`` counts and explode them over the ``days`` dates they affect.

    ``_gap`` is the days since the previous visit, capped at ``days``, and ``_offset`` is the days
    from the visit to ``date``. First visits have a null gap and extend to the snapshot date, which
    fills in dates with no activity and provides the cumulative user count.
    """
    visits = snapshot.select("*", F.posexplode("dates_active").alias("_index", "_day"))
    gap = F.datediff("_day", F.get("dates_active", F.col("_index") - 1))
    visit_counts = visits.groupBy(
        *by, "date", "_day", F.when(gap > days, days).otherwise(gap).alias("_gap")
    ).agg(F.count("*").alias("_users"))
    max_offset = F.least(
        F.datediff("date", "_day"), F.when(F.col("_gap").isNotNull(), days - 1)
    )
    exploded_df = visit_counts.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), max_offset))
    )
    return exploded_df.withColumn("date", F.date_add("_day", "_offset"))


def _count_active_within(days: int) -> Column:
    """Count distinct users in a trailing ``days``-day window using each one's first visit in it."""
    offset = F.col("_offset")
    gap = F.coalesce("_gap", F.lit(days))
    return _count_users_where((offset < days) & (offset + gap >= days))


def _count_users_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("_users")))
