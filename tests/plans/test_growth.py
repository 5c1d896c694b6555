from datetime import date

import pytest

from tallyhouse.operators.growth import WEEKLY, count_active_users, growth_report
from tallyhouse.plans import growth, growth_sql
from tallyhouse.plans.activity import USER_DATES
from tests.support import assert_matches_sql, make_hit, query_name, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (growth.growth_accounting_daily_load, growth_sql.GROWTH_ACCOUNTING_DAILY_LOAD),
        (growth.growth_accounting_backfill, growth_sql.GROWTH_ACCOUNTING_BACKFILL),
        (growth.retention_curve, growth_sql.RETENTION_CURVE),
        (growth.retention_by_cohort, growth_sql.RETENTION_BY_COHORT),
        (growth.daily_growth_report, growth_sql.DAILY_GROWTH_REPORT),
        (growth.weekly_growth_report, growth_sql.WEEKLY_GROWTH_REPORT),
        (growth.engagement_report, growth_sql.ENGAGEMENT_REPORT),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


def test_user_churns_after_daily_and_weekly_inactivity_windows(frame, location):
    hits = frame("web_events", [make_hit(1, "2023-01-01"), make_hit(1, "2023-01-11")])
    stored = growth.backfill_growth(hits, date(2023, 1, 11), location)
    _, daily, weekly = zip(
        *collect_rows(stored, "date", "daily_active_state", "weekly_active_state")
    )
    assert daily == ("New", "Churned", *["Stale"] * 8, "Resurrected")
    assert weekly == ("New", *["Retained"] * 7, "Churned", "Stale", "Resurrected")


def test_incremental_load_matches_backfill(spark, frame, location):
    visits = [
        (1, "2023-01-01"),
        (1, "2023-01-02"),
        (2, "2023-01-02"),
        (1, "2023-01-04"),
    ]
    hits = frame("web_events", [make_hit(*visit) for visit in visits * 2])
    for day in 1, 2, 3, 4, 4:
        growth.load_growth(hits, date(2023, 1, day), location)
    loaded = collect_rows(growth.GROWTH_ACCOUNTING.read(spark, location))
    assert len(loaded) == 7
    assert (
        collect_rows(growth.backfill_growth(hits, date(2023, 1, 4), location)) == loaded
    )


def test_reports_from_single_snapshot_include_inactive_days(frame, location):
    day = date(2023, 1, 31)
    hits = frame("web_events", [make_hit(1, "2023-01-01")])
    snapshot = growth.backfill_growth(hits, day, location, first=day)
    metrics = [row[1:] for row in collect_rows(count_active_users(snapshot))]
    assert metrics == [
        (1, 1, 1, 1),
        *[(0, 1, 1, 0)] * 6,
        *[(0, 0, 1, 0)] * 23,
        (0, 0, 0, None),
    ]
    assert [row[1:] for row in collect_rows(growth_report(snapshot))] == [
        (1, 0, 0, 0, 0, 1, 1),
        (0, 0, 0, 1, 0, 0, -1),
        *[(0, 0, 0, 0, 1, 0, 0)] * 29,
    ]


@pytest.mark.parametrize(
    ("gap", "changes"),
    [(7, [1, *[0] * 9]), (8, [1, *[0] * 9]), (9, [1, *[0] * 7, -1, 1])],
)
def test_weekly_net_growth_equals_change_in_active_users(frame, gap, changes):
    hits = frame(
        "web_events", [make_hit(1, "2023-01-01"), make_hit(1, f"2023-01-{1 + gap:02}")]
    )
    report = growth_report(USER_DATES.snapshot(hits, date(2023, 1, 10)), cadence=WEEKLY)
    _, active, net_growth = zip(
        *collect_rows(report, "date", "active_users", "net_growth")
    )
    assert (
        list(net_growth)
        == changes
        == [curr - prev for prev, curr in zip((0, *active), active)]
    )


def test_retention_excludes_days_after_as_of_date(spark, frame, tmp_path):
    sunday_cohort = [
        make_hit(1, "2023-01-01"),
        make_hit(1, "2023-01-03"),
        make_hit(2, "2023-01-01"),
    ]
    monday_cohort = [
        make_hit(3, "2023-01-02"),
        make_hit(3, "2023-01-03"),
        make_hit(3, "2023-01-04"),
    ]
    hits = frame("web_events", sunday_cohort + monday_cohort)
    hits.write.parquet(str(tmp_path / "web_events.parquet"))
    args = spark, str(tmp_path), date(2023, 1, 3)
    curve = growth.retention_curve(*args)
    assert collect_rows(curve) == [(0, 3, 3, 1), (1, 3, 1, 1 / 3), (2, 2, 1, 0.5)]
    first_week = date(2022, 12, 26)
    second_week = date(2023, 1, 2)
    assert collect_rows(growth.retention_by_cohort(*args)) == [
        (first_week, 0, 2, 2, 1),
        (first_week, 1, 2, 0, 0),
        (first_week, 2, 2, 1, 0.5),
        (second_week, 0, 1, 1, 1),
        (second_week, 1, 1, 1, 1),
    ]
