from datetime import date

import pytest

from tallyhouse.operators.monthly_arrays import profile_array_lengths, sum_selected_days
from tallyhouse.plans import monthly, monthly_sql
from tallyhouse.sources.raw import get_raw_path
from tests.support import (
    assert_matches_sql,
    make_hit,
    query_name,
    collect_rows,
    list_parquet_files,
)

FEBRUARY = date(2023, 2, 1)
MARCH = date(2023, 3, 1)
DAYS = [date(2023, 2, 28), MARCH, date(2023, 3, 2), date(2023, 3, 3)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (monthly.monthly_user_site_hits_load, monthly_sql.MONTHLY_USER_SITE_HITS_LOAD),
        (monthly.monthly_site_hits_agg_job, monthly_sql.MONTHLY_SITE_HITS_AGG_JOB),
        (monthly.array_metrics_upsert, monthly_sql.ARRAY_METRICS_UPSERT),
        (monthly.host_activity_reduced_load, monthly_sql.HOST_ACTIVITY_REDUCED_LOAD),
        (monthly.array_metrics_daily_totals, monthly_sql.ARRAY_METRICS_DAILY_TOTALS),
        (monthly.array_length_profile, monthly_sql.ARRAY_LENGTH_PROFILE),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


@pytest.fixture
def hits(frame):
    """Web events spanning a month boundary, with no activity on March 1."""
    visits = [
        (1, "2023-02-28"),
        (2, "2023-03-02"),
        (2, "2023-03-02"),
        (1, "2023-03-03"),
    ]
    return frame(
        "web_events",
        [make_hit(*visit, host="a") for visit in [*visits, (None, "2023-03-03")]],
    )


def test_incremental_load_matches_backfill_across_month_boundary(spark, hits, tmp_path):
    daily_path = str(tmp_path / "daily")
    for day in [*DAYS, DAYS[-1]]:
        latest = monthly.load_site_hits(hits, day, daily_path)
    assert collect_rows(latest, "user_id", "hit_array", "first_found_date") == [
        (1, [None, None, 1], DAYS[3]),
        (2, [None, 2, None], DAYS[2]),
    ]
    backfilled = monthly.backfill_site_hits(
        hits, DAYS[-1], str(tmp_path / "backfilled")
    )
    assert collect_rows(
        monthly.MONTHLY_USER_SITE_HITS.read(spark, daily_path)
    ) == collect_rows(backfilled)


def test_upsert_is_idempotent_and_order_independent(hits, location):
    for day in DAYS[3], DAYS[2], DAYS[2]:
        stored = monthly.upsert_metric(hits, day, location)
    assert collect_rows(stored, "user_id", "metric_array") == [
        (1, [0, 0, 1]),
        (2, [0, 2, 0]),
    ]


def test_upsert_overwrites_metrics_for_corrected_day(frame, hits, location):
    monthly.upsert_metric(hits, DAYS[2], location)
    stored = monthly.upsert_metric(
        frame("web_events", [make_hit(3, "2023-03-02")]), DAYS[2], location
    )
    assert collect_rows(stored, "user_id", "metric_array") == [(2, [0, 0]), (3, [0, 1])]


def test_upsert_preserves_other_month_and_metric_partitions(hits, location):
    monthly.backfill_metric(hits, DAYS[0], location)
    monthly.backfill_metric(hits, DAYS[3], location, "other")
    files_before = list_parquet_files(location)
    monthly.upsert_metric(hits, DAYS[3], location)
    assert set(files_before) < set(list_parquet_files(location))


def test_anonymous_events_count_as_hits_but_not_visitors(hits, location):
    monthly.backfill_host_activity(hits, DAYS[2], location)
    assert collect_rows(monthly.upsert_host_activity(hits, DAYS[3], location)) == [
        (FEBRUARY, "a", [0] * 27 + [1], [0] * 27 + [1]),
        (MARCH, "a", [0, 2, 2], [0, 1, 1]),
    ]


def test_handles_dates_in_min_and_max_supported_months(spark, frame, tmp_path):
    boundary_hits = [
        make_hit(1, "0001-01-31", host="a"),
        make_hit(1, "9999-12-31 23:59:59.999999", host="a"),
    ]
    frame("web_events", boundary_hits).write.parquet(
        get_raw_path(str(tmp_path), "web_events")
    )
    months = [date(1, 1, 1), date(9999, 12, 1)]
    assert collect_rows(monthly.array_length_profile(spark, str(tmp_path))) == [
        (m, 31, 1) for m in months
    ]
    totals = monthly.monthly_site_hits_agg_job(spark, str(tmp_path))
    assert collect_rows(totals, "ds") == [(month.replace(day=31),) for month in months]


def test_sums_handle_null_empty_and_short_arrays(frame, location):
    arrays = [(MARCH, [4, None, 3]), (MARCH, [1, 2]), (FEBRUARY, []), (FEBRUARY, None)]
    partition = [(*row, DAYS[3]) for row in arrays]
    schema = "month_start date, hit_array array<bigint>, date_partition date"
    stored = frame(schema, [*partition, (MARCH, [100], DAYS[2])])
    assert collect_rows(monthly.total_opening_days(stored, location, DAYS[3])) == [
        (DAYS[3], FEBRUARY, 0, 0, 0),
        (DAYS[3], MARCH, 5, 2, 3),
    ]
    sums = sum_selected_days(
        stored, ["month_start"], "hit_array", {"third": 3}, null_as_zero=False
    )
    assert collect_rows(sums) == [(FEBRUARY, None), (MARCH, 3)]
    lengths = collect_rows(profile_array_lengths(stored, "hit_array"), "array_length")
    assert lengths == [(None,), (0,), (1,), (2,), (3,)]
