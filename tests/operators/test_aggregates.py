"""Tests for deduplication, grouping sets, rankings, funnels, rolling sums and sketches."""

from datetime import date, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.operators.funnels import same_day_conversion
from tallyhouse.operators.grouping import aggregate_grouping_sets
from tallyhouse.operators.ranking import top_k, top_k_per_group
from tallyhouse.operators.rolling import rolling_counts
from tallyhouse.operators.sketches import distinct_sketch, estimate_distinct_count
from tests.support import make_hit, get_physical_plan, collect_rows


def test_deduplicate_keeps_same_whole_row_regardless_of_input_order(frame):
    duplicates = [(None, "z", None), (None, "a", 5), (None, None, 5)]
    for rows in permutations(duplicates):
        df = frame("key int, name string, points int", rows)
        assert collect_rows(deduplicate(df, ["key"], prefer=["points"])) == [
            (None, "a", 5)
        ]


def test_grouping_level_distinguishes_null_value_from_ungrouped_column(frame):
    df = frame("a string, b string", [("x", None), ("x", "y")])
    grouping_sets = {"both": ["a", "b"], "a": ["a"], "all": []}
    assert collect_rows(
        aggregate_grouping_sets(df, grouping_sets, F.count("*").alias("n"))
    ) == [
        ("a", "x", None, 2),
        ("all", None, None, 2),
        ("both", "x", None, 1),
        ("both", "x", "y", 1),
    ]


def test_top_k_breaks_ties_by_code_point(frame):
    scores = frame(
        "name string, score int", [("b", 1), ("é", 1), ("Z", 1), ("top", 2), ("none",)]
    )
    ranking = top_k(scores, "score", ["name"], 3)
    assert collect_rows(ranking) == [(1, "top", 2), (2, "Z", 1), (3, "b", 1)]
    assert "TakeOrderedAndProject" in get_physical_plan(ranking)


def test_top_k_per_group_applies_partial_limit_before_shuffle(frame):
    scores = frame(
        "team int, name string, score int", [(1, "a", 1), (1, "b", 2), (2, "c", 0)]
    )
    ranking = top_k_per_group(scores, ["team"], "score", ["name"], 1)
    assert "Partial" in get_physical_plan(ranking)
    assert collect_rows(ranking) == [(1, 1, "b", 2), (2, 1, "c", 0)]


@pytest.mark.parametrize(("include_exits", "visits"), [(False, 2), (True, 4)])
def test_conversion_requires_goal_strictly_later_on_same_day(
    frame, include_exits, visits
):
    hits = [
        make_hit(1, "2023-01-01 10:00", url="/page", host="a"),
        make_hit(1, "2023-01-01 10:00", url="/page", host="b"),
        make_hit(1, "2023-01-01 10:01", url="/goal"),
        make_hit(1, "2023-01-01 10:02", url="/goal"),
        make_hit(2, "2023-01-01 10:00", url="/page"),
        make_hit(2, "2023-01-01 10:00", url="/goal"),
        make_hit(2, "2023-01-01 11:00", url=None),
        make_hit(3, "2023-01-01 23:59", url="/page"),
        make_hit(3, "2023-01-02 00:00", url="/goal"),
        make_hit(4, "2023-01-01 10:00", url="/page"),
        make_hit(None, "2023-01-01 09:00", url="/page"),
    ]
    pages = same_day_conversion(
        frame("web_events", hits),
        "user_id",
        "event_time",
        "url",
        "/goal",
        include_exits,
    )
    assert collect_rows(pages.filter("url = '/page'")) == [
        ("/page", visits, 1, 1 / visits)
    ]


@pytest.mark.parametrize(
    ("step", "calendar", "weeks"),
    [(1, False, (7, 8)), (1, True, (7, 7)), (2, True, (4, 3))],
)
def test_rolling_counts_use_row_or_calendar_windows(frame, step, calendar, weeks):
    days = [(None, date(2023, 1, 1) + timedelta(days=n * step)) for n in range(14)]
    events = frame("url string, day date", [*days, *[("rare", date(2023, 1, 1))] * 13])
    trend = collect_rows(
        rolling_counts(events, ["url"], "day", min_total=13, calendar=calendar)
    )
    assert len(trend) == 14
    assert trend[0][3:6] == (1, None, 1)
    assert trend[-1][3:] == (*weeks, 14, 1 / 14, 1 / 14)


def test_distinct_count_estimate_ignores_order_and_duplicates(spark):
    def estimate(df):
        sketch = df.agg(distinct_sketch("id").alias("sketch"))
        return sketch.agg(estimate_distinct_count("sketch")).first()[0]

    ascending = spark.range(0, 90_000, 1, 1)
    descending = spark.range(89_999, -1, -1, 1)
    assert estimate(ascending) == pytest.approx(90_000, rel=0.03)
    assert (
        estimate(ascending)
        == estimate(descending)
        == estimate(ascending.union(descending))
    )
