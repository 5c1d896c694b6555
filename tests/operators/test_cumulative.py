import random

import pytest

from tallyhouse.operators.cumulative import (
    CumulativeDimension,
    AttributeStrategy,
    unnest_history,
)
from tests.support import collect_rows

OBSERVATIONS_SCHEMA = "id int, period int, history array<int>, tier string, town string"


def make_dimension(strategy):
    return CumulativeDimension(
        ("id",), "period", "history", "tier", ("town",), strategy, "idle"
    )


def test_inactive_entity_is_carried_forward(frame):
    observations = frame(
        OBSERVATIONS_SCHEMA,
        [(7, 1, [10], "good", None), (7, 4, [40, 41], None, "Xando")],
    )
    snapshots = make_dimension(AttributeStrategy.FIRST).backfill(observations, 0, 5)
    assert collect_rows(
        snapshots, "period", "town", "history", "tier", "idle", "is_active"
    ) == [
        (1, None, [10], "good", 0, True),
        (2, None, [10], "good", 1, False),
        (3, None, [10], "good", 2, False),
        (4, "Xando", [10, 40, 41], None, 0, True),
        (5, "Xando", [10, 40, 41], None, 1, False),
    ]


@pytest.mark.parametrize(
    ("keep", "town"), [("first", "b"), ("last", "a"), ("greatest", "c")]
)
def test_attribute_strategy_selects_expected_value(frame, keep, town):
    towns = [None, "b", "c", "a", None]
    observations = frame(
        OBSERVATIONS_SCHEMA, [(1, n, [n], "x", name) for n, name in enumerate(towns)]
    )
    assert collect_rows(
        make_dimension(AttributeStrategy(keep)).backfill(observations, 4, 4), "town"
    ) == [(town,)]


@pytest.mark.parametrize("keep", list(AttributeStrategy))
def test_incremental_loads_from_empty_snapshot_match_backfill(frame, keep):
    choice = random.Random(1).choice
    observations = frame(
        OBSERVATIONS_SCHEMA,
        [
            (
                entity,
                period,
                [period],
                choice(["a", "b", None]),
                choice(["x", "y", None]),
            )
            for entity in range(40)
            for period in range(5)
            if choice([True, False])
        ],
    )
    expected = make_dimension(keep).backfill(observations, 4, 4)
    snapshot = expected.limit(0)
    for period in range(5):
        snapshot = make_dimension(keep).advance(snapshot, observations, period)
    assert collect_rows(snapshot) == collect_rows(expected)


def test_turning_points_skip_intermediate_inactive_periods(frame):
    end = 2**31 - 1
    observations = frame(
        OBSERVATIONS_SCHEMA, [(7, period, [period]) for period in (1, 2, 4, end)]
    )
    snapshots = make_dimension(AttributeStrategy.FIRST).turning_points(
        observations, end
    )
    expected_idle = {1: 0, 2: 0, 3: 1, 4: 0, 5: 1, end - 1: end - 5, end: 0}
    assert collect_rows(snapshots, "period", "idle") == list(expected_idle.items())


def test_unnest_history_drops_null_and_empty_arrays(frame):
    snapshot = frame(
        "id int, h array<struct<x: int>>", [(1, [(5,), (None,)]), (2, []), (3, None)]
    )
    assert collect_rows(unnest_history(snapshot, ["id"], "h")) == [
        (1, 1, 5),
        (1, 2, None),
    ]
