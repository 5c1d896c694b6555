import random

from pyspark.sql import functions as F

from tallyhouse.operators.scd import Type2History
from tests.support import get_physical_plan, collect_rows

SNAPSHOTS_SCHEMA = "id string, period int, tier string, name string"
HISTORY = Type2History(("id",), "period", ("tier",), "start", "end", carried=("name",))


def test_reverted_value_starts_new_version_and_comparison_is_null_safe(frame):
    tiers = ["A", None, None, "A"]
    snapshots = frame(
        SNAPSHOTS_SCHEMA, [("x", n, tier) for n, tier in enumerate(tiers)]
    )
    versions = collect_rows(HISTORY.runs(snapshots), "start", "end", "tier")
    assert versions == [(0, 0, "A"), (1, 2, None), (3, 3, "A")]


def test_period_gap_or_untracked_column_change_does_not_start_new_version(frame):
    snapshots = frame(SNAPSHOTS_SCHEMA, [("x", 1, "A", "old"), ("x", 5, "A", "new")])
    assert collect_rows(HISTORY.runs(snapshots)) == [("x", "new", "A", 1, 5)]


def test_merge_handles_unchanged_changed_new_and_missing_keys(frame):
    before = [("same", 1, None), ("changed", 1, "A"), ("missing", 1, "A")]
    after = [("same", 2, None), ("changed", 2, None), ("new", 2, "B")]
    snapshots = frame(SNAPSHOTS_SCHEMA, before + after)
    merged = HISTORY.advance(HISTORY.as_of(snapshots, 1), snapshots, 2)
    assert collect_rows(merged, "id", "start", "end", "tier", "period") == [
        ("changed", 1, 1, "A", 2),
        ("changed", 2, 2, None, 2),
        ("missing", 1, 1, "A", 2),
        ("new", 2, 2, "B", 2),
        ("same", 1, 2, None, 2),
    ]


def test_incremental_merges_match_full_rebuild(frame):
    choice = random.Random(2).choice
    snapshots = frame(
        SNAPSHOTS_SCHEMA,
        [
            (str(entity), period, choice(["A", None]), choice(["p", "q", None]))
            for entity in range(60)
            for period in range(5)
            if choice([True, True, False])
        ],
    )
    history = HISTORY.as_of(snapshots, -1)
    for period in range(5):
        history = HISTORY.advance(history, snapshots, period)
    assert collect_rows(history) == collect_rows(HISTORY.as_of(snapshots, 4))


def test_building_history_requires_one_shuffle(frame):
    snapshots = frame(SNAPSHOTS_SCHEMA, [("x", 1, "A"), ("x", 2, "B")])
    assert get_physical_plan(HISTORY.runs(snapshots)).count("Exchange") == 1


def test_point_in_time_join_uses_version_valid_at_fact_period(frame):
    history = HISTORY.runs(
        frame(SNAPSHOTS_SCHEMA, [("x", 1, "A"), ("x", 2, "A"), ("x", 3, "B")])
    )
    facts = frame(
        "id string, at int", [("x", 0), ("x", 2), ("x", 2), ("x", 3), (None, 2)]
    )
    joined = HISTORY.join_at(facts, history, F.col("at"))
    assert collect_rows(joined, "at", "tier") == [
        (0, None),
        (2, None),
        (2, "A"),
        (2, "A"),
        (3, "B"),
    ]
