from datetime import date

import pytest

from tallyhouse.plans import traffic, traffic_sql
from tests.support import (
    assert_matches_sql,
    make_hit,
    query_name,
    collect_rows,
    collect_sql_rows,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (traffic.funnel_conversion, traffic_sql.FUNNEL_CONVERSION),
        (
            traffic.funnel_conversion_with_exits,
            traffic_sql.FUNNEL_CONVERSION_WITH_EXITS,
        ),
        (traffic.referrer_traffic, traffic_sql.REFERRER_TRAFFIC),
        (traffic.rolling_traffic, traffic_sql.ROLLING_TRAFFIC),
        (traffic.rolling_traffic_calendar, traffic_sql.ROLLING_TRAFFIC_CALENDAR),
        (traffic.device_hits_dashboard, traffic_sql.DEVICE_HITS_DASHBOARD),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


def test_visitor_estimates_are_within_tolerance_and_hit_counts_are_exact(
    spark, data_dir
):
    approx_rows = collect_rows(traffic.approx_host_visitors(spark, data_dir))
    exact_rows = collect_sql_rows(traffic_sql.EXACT_HOST_VISITORS, data_dir)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, approx_visitors), (*_, exact_visitors) in zip(approx_rows, exact_rows):
        assert approx_visitors >= 1
        assert approx_visitors == pytest.approx(exact_visitors, rel=0.05, abs=2)


def test_overall_estimate_deduplicates_visitors_across_upserted_days(frame, location):
    visits = [(1, "2023-01-02"), (1, "2023-01-03"), (2, "2023-01-03")]
    hits_df = frame("web_events", [make_hit(*visit, host="a") for visit in visits])
    for day in 2, 3, 3:
        sketches_df = traffic.upsert_visitor_sketches(
            hits_df, date(2023, 1, day), location
        )
    assert collect_rows(traffic.estimate_visitors(sketches_df))[0] == (
        "a",
        "all",
        date(2023, 1, 2),
        3,
        2,
    )


def test_dashboard_maps_null_types_to_unknown_and_counts_distinct_device_rows(
    frame, location
):
    hits_df = frame(
        "web_events", [{"device_id": 1}, {"device_id": 2}, {"device_id": None}]
    )
    device_rows = [
        {"device_id": 1},
        {"device_id": 1},
        {"device_id": 1, "os_type": "unknown"},
        {},
    ]
    assert collect_rows(
        traffic.build_device_dashboard(hits_df, frame("devices", device_rows), location)
    ) == [
        ("browser_type", "(overall)", "(overall)", "unknown", 2),
        ("device_type", "(overall)", "unknown", "(overall)", 2),
        ("os_type", "unknown", "(overall)", "(overall)", 2),
        ("os_type__device_type__browser", "unknown", "unknown", "unknown", 2),
    ]
