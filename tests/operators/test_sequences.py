import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import (
    max_rolling_sum,
    longest_streak,
    running_min,
    running_sum,
)
from tests.support import collect_rows

SCHEMA = "key int, day int, n int, value int"
ORDER = ["day", "n"]


@pytest.fixture(scope="module")
def series():
    """Ordered rows for each key. Keys vary in row count, rows per day and frequency of the value 1."""
    rng = random.Random(3)
    return {
        key: [
            (key, n // (1 + key % 7), n, int(rng.random() < key / 29))
            for n in range(rng.randint(1, 60))
        ]
        for key in range(30)
    }


@pytest.fixture
def table(frame, series):
    return frame(
        SCHEMA, [row for key_rows in series.values() for row in reversed(key_rows)]
    )


def test_running_aggregates_continue_across_window_partitions(table, series):
    with_sum = running_sum(table, ["key"], ORDER, F.col("value"), "sum")
    actual = running_min(with_sum, ["key"], ORDER, F.col("value"), "min")
    expected = []
    for key, key_rows in series.items():
        values = [row[3] for row in key_rows]
        running_aggregates = zip(accumulate(values), accumulate(values, min))
        expected += [(key, n, *pair) for n, pair in enumerate(running_aggregates)]
    assert collect_rows(actual, "key", "n", "sum", "min") == expected


def test_streaks_continue_across_window_partitions(table, series):
    def get_expected_streak(key_rows):
        runs = groupby(row[3] for row in key_rows)
        return max((len(list(run)) for value, run in runs if value), default=0)

    streaks = longest_streak(table, ["key"], ORDER, F.col("value") == 1)
    assert collect_rows(streaks) == [
        (key, len(rows), get_expected_streak(rows)) for key, rows in series.items()
    ]


def test_a_null_ends_a_streak(frame):
    df = frame(SCHEMA, [(1, 0, n, value) for n, value in enumerate([1, 1, None, 1])])
    assert collect_rows(longest_streak(df, ["key"], ORDER, F.col("value") == 1)) == [
        (1, 4, 2)
    ]


@pytest.mark.parametrize("rows_per_block", [3, 16, 1000])
def test_max_rolling_sum_is_independent_of_block_size(table, series, rows_per_block):
    expected = []
    for key, key_rows in series.items():
        sums = [
            sum(row[3] for row in key_rows[: n + 1][-7:]) for n in range(len(key_rows))
        ]
        _, day, n, _ = key_rows[sums.index(max(sums))]
        expected.append((key, len(key_rows), max(sums), day, n))
    assert (
        collect_rows(
            max_rolling_sum(table, ["key"], ORDER, F.col("value"), 7, rows_per_block)
        )
        == expected
    )
