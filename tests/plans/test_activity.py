from datetime import date

import pytest

from tallyhouse.errors import MissingSnapshotError
from tallyhouse.plans import activity, activity_sql
from tallyhouse.plans.activity import ActivityEntity
from tallyhouse.sources import catalog
from tallyhouse.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    make_hit,
    get_physical_plan,
    query_name,
    collect_rows,
    list_parquet_files,
)

DAYS = [date(2023, 1, day) for day in (1, 2, 3)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (activity.users_cumulated_daily_load, activity_sql.USERS_CUMULATED_DAILY_LOAD),
        (
            activity.user_devices_cumulated_load,
            activity_sql.USER_DEVICES_CUMULATED_LOAD,
        ),
        (activity.hosts_cumulated_load, activity_sql.HOSTS_CUMULATED_LOAD),
        (activity.user_datelist_int_load, activity_sql.USER_DATELIST_INT_LOAD),
        (activity.user_activity_flags, activity_sql.USER_ACTIVITY_FLAGS),
        (activity.user_devices_datelist_int, activity_sql.USER_DEVICES_DATELIST_INT),
        (activity.user_browser_activity_map, activity_sql.USER_BROWSER_ACTIVITY_MAP),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


@pytest.fixture
def hits(frame):
    times = [
        "2023-01-01 23:59:59.999999",
        "2023-01-03",
        "2023-01-03",
        "2023-01-04",
        None,
    ]
    other_hits = [make_hit(2, "2023-01-02"), make_hit(None, "2023-01-02")]
    return frame("web_events", [make_hit(1, time) for time in times] + other_hits)


def test_daily_load_creates_table_and_is_idempotent(hits, location):
    activity.load_dates(ActivityEntity.USERS, hits, DAYS[0], location)
    first_day_files = list_parquet_files(location)
    for day in DAYS[1], DAYS[2], DAYS[2]:
        snapshot = activity.load_dates(ActivityEntity.USERS, hits, day, location)
    assert collect_rows(snapshot) == [
        (1, [DAYS[0], DAYS[2]], DAYS[2]),
        (2, [DAYS[1]], DAYS[2]),
    ]
    assert list_parquet_files(f"{location}/date=2023-01-01") == first_day_files


def test_daily_load_pushes_down_date_filter_and_prunes_columns(
    spark, frame, sample_dir
):
    previous = frame(activity.USERS_CUMULATED.columns)
    snapshot = activity.USER_DATES.advance(
        previous, read_raw(spark, sample_dir, "web_events"), DAYS[0]
    )
    assert "GreaterThanOrEqual(event_time,2023-01-01" in get_physical_plan(snapshot)
    assert (
        "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>"
        in get_physical_plan(snapshot)
    )


def test_incremental_load_does_not_shuffle_bucketed_snapshot(spark, hits):
    table = f"{catalog.create_unique_database(spark, 'activity')}.users"
    catalog.write_bucketed(
        activity.USER_DATES.snapshot(hits, DAYS[0]), table, "user_id", 8
    )
    snapshot = activity.USER_DATES.advance(spark.table(table), hits, DAYS[1])
    plan_above_scan, _, remaining_plan = get_physical_plan(snapshot).partition(
        "FileScan"
    )
    assert "Exchange" not in plan_above_scan
    assert "Bucketed: true" in remaining_plan


def test_bitmaps_from_stored_date_lists_need_no_shuffle(hits, location):
    stored = activity.backfill_dates(ActivityEntity.USERS, hits, DAYS[2], location)
    assert "Exchange" not in get_physical_plan(
        activity.to_bitmaps(stored, activity.USER_DATES)
    )


def test_user_devices_load_requires_devices_table(hits, location):
    with pytest.raises(ValueError, match="devices"):
        activity.load_dates(ActivityEntity.USER_DEVICES, hits, DAYS[0], location)


def test_missing_source_snapshot_does_not_overwrite_datelist_int(
    spark, hits, location, tmp_path
):
    date_lists_path = str(tmp_path / "lists")
    activity.backfill_dates(ActivityEntity.USERS, hits, DAYS[2], date_lists_path)
    stored = collect_rows(
        activity.load_datelist_int(spark, date_lists_path, DAYS[2], location)
    )
    with pytest.raises(MissingSnapshotError):
        activity.load_datelist_int(
            spark, f"{date_lists_path}_misspelt", DAYS[2], location
        )
    assert (
        collect_rows(activity.USER_DATELIST_INT.read(spark, location)) == stored != []
    )
