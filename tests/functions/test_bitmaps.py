from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.bitmaps import (
    activity_columns,
    datelist_map_to_bitmap,
    datelist_to_bitmap,
    days_mask,
)
from tests.support import collect_rows

TODAY = date(2023, 3, 31)


def days_ago(*offsets):
    return [TODAY - timedelta(days=offset) for offset in offsets]


@pytest.mark.parametrize(
    ("dates", "before_today", "with_today"),
    [
        (days_ago(0), 0, 0x80000000),
        (days_ago(1), 0x80000000, 0x40000000),
        (days_ago(31), 2, 1),
        (days_ago(32, 64, -1), 0, 0),
        (days_ago(2, 2, 1), 0xC0000000, 0x60000000),
        ([None], 0, 0),
        (None, 0, 0),
    ],
)
def test_datelist_to_bitmap_sets_one_bit_per_day(
    frame, dates, before_today, with_today
):
    bitmaps = frame("dates array<date>", [(dates,)]).select(
        datelist_to_bitmap(F.col("dates"), F.lit(TODAY)).alias("before_today"),
        datelist_to_bitmap(F.col("dates"), F.lit(TODAY), include_today=True).alias(
            "with_today"
        ),
    )
    assert collect_rows(bitmaps) == [(before_today, with_today)]


def test_datelist_map_to_bitmap_converts_each_value(frame):
    datelists = frame(
        "lists map<string, array<date>>", [([("a", days_ago(31)), ("b", [])],)]
    )
    bitmaps = datelists.select(datelist_map_to_bitmap(F.col("lists"), F.lit(TODAY)))
    assert bitmaps.first()[0] == {"a": 2, "b": 0}


def test_week_masks_are_adjacent():
    assert (days_mask(0, 7), days_mask(7, 7)) == (0xFE000000, 0x01FC0000)


def test_activity_flags_change_at_week_boundaries(frame):
    bitmaps = frame(
        "age int, bits bigint", [(age, 2 ** (32 - age)) for age in (1, 7, 8, 14, 15)]
    )
    assert collect_rows(bitmaps, "age", *activity_columns(F.col("bits"))) == [
        (1, True, 1, True, 1, False),
        (7, True, 1, True, 1, False),
        (8, True, 1, False, 0, True),
        (14, True, 1, False, 0, True),
        (15, True, 1, False, 0, False),
    ]
