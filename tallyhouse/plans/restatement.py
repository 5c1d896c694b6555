"""Restate the growth accounting history to include late-arriving events.

The latest snapshot contains every user's active dates, so a restatement needs only the late events
and the existing table.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import MissingSnapshotError
from tallyhouse.operators.growth import add_growth_states
from tallyhouse.plans.activity import USER_DATES
from tallyhouse.plans.growth import GROWTH_ACCOUNTING
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import materialize, scratch_folder

TRACKED_COLUMNS = ("first_active_date", "last_active_date", "daily_active_state")

RESTATEMENTS = Table(
    "growth_restatements",
    """user_id string, date date, first_active_date date, last_active_date date,
    daily_active_state string, old_first_active_date date, old_last_active_date date,
    old_daily_active_state string, delivery string""",
    partition_by=("delivery",),
)


def restate_growth(late_hits: DataFrame, location: str, log_location: str) -> DataFrame:
    """Merge a batch of late events into the growth accounting table and return the restated rows.

    The resulting table matches a full backfill from all events. Only users with a new active date
    are recomputed, and only partitions from the earliest such date onward are rewritten. Events
    after the latest loaded date are left to the daily loads.

    The change log is written first, keyed by a hash of the batch's users and active dates, and the
    table is then updated in a single staged merge. This makes the operation idempotent: an
    interrupted run can be retried, and repeating a completed run changes nothing and returns the
    same log.

    Raises:
        MissingSnapshotError: if there is no table at ``location``.
    """
    spark = late_hits.sparkSession
    GROWTH_ACCOUNTING.finish_merges(spark, location)
    loaded_dates = GROWTH_ACCOUNTING.loaded_days(spark, location)
    if not loaded_dates:
        raise MissingSnapshotError(
            f"There is no {GROWTH_ACCOUNTING.name} to repair at {location}"
        )
    events = late_hits.withColumn("user_id", F.col("user_id").cast("string"))
    latest_snapshot = GROWTH_ACCOUNTING.read_snapshot(spark, location, loaded_dates[-1])
    with scratch_folder(spark, "restatement") as scratch_dir:
        late_activity = USER_DATES.snapshot(events, loaded_dates[-1])
        users = materialize(
            _merge_late_activity(late_activity, latest_snapshot), f"{scratch_dir}/users"
        )
        batch_id, start_date = users.agg(
            F.hex(F.bit_xor("visits_hash")), F.min("since")
        ).first()
        if start_date:
            affected_users = users.dropna(subset="since")
            partition_filter = F.col("date") >= start_date
            snapshots = USER_DATES.earlier_snapshots(
                affected_users, since=F.col("since")
            )
            states = add_growth_states(
                snapshots.filter(_is_date_loaded(latest_snapshot, loaded_dates))
            )
            restated = materialize(
                GROWTH_ACCOUNTING.conform(states), f"{scratch_dir}/restated"
            )
            stored = GROWTH_ACCOUNTING.read(spark, location).filter(partition_filter)
            old_states = stored.join(affected_users, "user_id", "left_semi")
            change_log = _get_changed_rows(restated, old_states).withColumn(
                "delivery", F.lit(batch_id)
            )
            RESTATEMENTS.write_partitions(change_log, log_location)
            merge_fn = partial(
                _apply_restatements, users=affected_users, restated=restated
            )
            GROWTH_ACCOUNTING.merge(spark, location, partition_filter, merge_fn)
    return RESTATEMENTS.read_partition(spark, log_location, batch_id).drop("delivery")


def _merge_late_activity(
    late_activity: DataFrame, latest_snapshot: DataFrame
) -> DataFrame:
    """Merge late and stored dates for the batch's users. ``since`` is the earliest new date."""
    stored = latest_snapshot.select("user_id", F.col("dates_active").alias("known"))
    existing_dates = F.coalesce("known", F.array())
    incoming_dates = F.col("dates_active")
    return late_activity.join(stored, "user_id", "left").select(
        "user_id",
        "date",
        F.xxhash64("user_id", incoming_dates).alias("visits_hash"),
        F.array_min(F.array_except(incoming_dates, existing_dates)).alias("since"),
        F.sort_array(F.array_union(incoming_dates, existing_dates)).alias(
            "dates_active"
        ),
    )


def _is_date_loaded(latest_snapshot: DataFrame, loaded_dates: list[date]) -> Column:
    """Return a predicate matching the dates for which the table is fully loaded.

    It matches ``loaded_dates``. If those go back to the earliest event, it also matches all
    earlier dates, which have no partition only because they had no rows.
    """
    (first_event_date,) = latest_snapshot.agg(F.min("first_active_date")).first()
    has_full_history = first_event_date is None or first_event_date >= loaded_dates[0]
    return F.col("date").isin(loaded_dates) | (
        (F.col("date") < loaded_dates[0]) & F.lit(has_full_history)
    )


def _apply_restatements(
    stored: DataFrame, users: DataFrame, restated: DataFrame
) -> DataFrame:
    joined = stored.join(users.select("user_id", "since"), "user_id", "left")
    unaffected = joined.filter(F.isnull("since") | (F.col("date") < F.col("since")))
    return unaffected.drop("since").unionByName(restated)


def _get_changed_rows(new_states: DataFrame, old_states: DataFrame) -> DataFrame:
    old_values = old_states.select(
        "user_id",
        "date",
        *(F.col(name).alias(f"old_{name}") for name in TRACKED_COLUMNS),
    )
    has_changed = F.struct(*TRACKED_COLUMNS) != F.struct(
        *(f"old_{name}" for name in TRACKED_COLUMNS)
    )
    return new_states.join(old_values, ["user_id", "date"], "left").filter(has_changed)
