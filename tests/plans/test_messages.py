from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyhouse.plans import messages, messages_sql
from tallyhouse.streaming.counts_sql import STREAM_SESSIONS
from tests.support import assert_matches_sql, query_name, collect_rows, collect_sql_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (messages.session_host_stats, messages_sql.SESSION_HOST_STATS),
        (messages.late_message_audit, messages_sql.LATE_MESSAGE_AUDIT),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sessions = defaultdict(list)
    for _, host, start, end, num_events in collect_sql_rows(STREAM_SESSIONS, data_dir):
        duration_ms = (end - start - timedelta(minutes=5)) // timedelta(milliseconds=1)
        sessions[host].append((num_events, duration_ms))
    report = collect_rows(messages.approx_session_quantiles(spark, data_dir))
    assert [row[:3] for row in report] == [
        (host, percentile, len(sessions[host]))
        for host in sorted(sessions)
        for percentile in (50, 90, 99)
    ]
    for host, percentile, count, *estimates in report:
        target_rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        for estimate, values in zip(estimates, map(sorted, zip(*sessions[host]))):
            assert estimate in values
            assert bisect_left(values, estimate) + 1 <= target_rank + tolerance
            assert bisect_right(values, estimate) >= target_rank - tolerance


def test_quantiles_for_high_volume_and_single_session_hosts(spark):
    sessions = spark.range(100_001, numPartitions=7).selectExpr(
        "if(id = 0, '', 'busy') AS host",
        "timestamp_millis(0) AS session_start",
        "timestamp_millis(300000 + id) AS session_end",
        "if(id > 95000, 9L, 1L) AS num_events",
    )
    assert collect_rows(messages.session_quantiles(sessions)) == [
        *[("", percentile, 1, 1, 0) for percentile in (50, 90, 99)],
        ("busy", 50, 100_000, 1, pytest.approx(50_000, abs=50)),
        ("busy", 90, 100_000, 1, pytest.approx(90_000, abs=50)),
        ("busy", 99, 100_000, 9, pytest.approx(99_000, abs=50)),
    ]


def test_host_family_includes_only_domain_and_subdomains(frame):
    hosts = [
        ("a.example", 1),
        ("www.a.example", 4),
        ("nota.example", 9),
        ("www.A.example", 9),
    ]
    stats = messages.compare_hosts(
        frame("host string, num_events bigint", hosts), "a.example"
    )
    assert collect_rows(stats)[0] == ("family", "a.example", 2, 5, 2.5)
