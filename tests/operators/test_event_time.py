"""Tests for batch sessionization and late event detection."""

import random
from datetime import UTC, datetime, timedelta

from tallyhouse.operators.lateness import LatenessRule
from tallyhouse.operators.sessions import sessionize
from tallyhouse.streaming.windows import session_windows
from tests.support import collect_rows

FIVE_MINUTES = timedelta(minutes=5)
RULE = LatenessRule("time", ("n",), FIVE_MINUTES, allowance=timedelta(seconds=15))


def from_epoch_seconds(seconds):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def collect_late_flags(frame, times):
    messages = frame(
        "n int, time timestamp",
        [(n, from_epoch_seconds(time)) for n, time in enumerate(times)],
    )
    flagged = RULE.flag(messages, RULE.closings(messages))
    return [is_late for _, is_late in collect_rows(flagged, "n", "is_late")]


def test_new_session_starts_only_when_gap_is_exceeded(frame):
    events = frame(
        "key int, time timestamp",
        [(1, from_epoch_seconds(t)) for t in (0, 0, 300, 600.001)] + [(1,)],
    )
    assert collect_rows(sessionize(events, ["key"], "time", FIVE_MINUTES)) == [
        (1, from_epoch_seconds(0), from_epoch_seconds(600), 3),
        (1, from_epoch_seconds(600.001), from_epoch_seconds(900.001), 1),
    ]


def test_batch_and_streaming_sessions_match(frame):
    rng = random.Random(6)
    rows = [
        (rng.choice([0, 0, 1, 2]), from_epoch_seconds(rng.randint(-400, 400) * 30))
        for _ in range(500)
    ]
    events = frame("key int, time timestamp", rows)
    expected = collect_rows(session_windows(events, "time", ["key"], FIVE_MINUTES))
    assert collect_rows(sessionize(events, ["key"], "time", FIVE_MINUTES)) == expected


def test_window_closes_exactly_at_allowed_lateness(frame):
    assert collect_late_flags(frame, [314.999, 10, 315, 299.999, 300]) == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_late_flags_match_replay_in_arrival_order(frame):
    rng = random.Random(7)
    arrival_time, times = -5_000_000, []
    for _ in range(600):
        arrival_time += rng.choice([15, 15, 60, 60, 120, 100_000])
        times.append(arrival_time - rng.choice([0, 0, 45, 200, 4_000_000]))
    expected = [
        max(times[: n + 1]) >= time - time % 300 + 315 for n, time in enumerate(times)
    ]
    assert collect_late_flags(frame, times) == expected
