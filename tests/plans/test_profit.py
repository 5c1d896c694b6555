from datetime import date, datetime

import pytest

from tallyhouse import cli
from tallyhouse.errors import DataQualityError
from tallyhouse.operators.experiments import Cell, Experiment
from tallyhouse.plans import profit, profit_sql
from tests.support import assert_matches_sql, make_hit, query_name, collect_rows

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (profit.unit_profit_report, profit_sql.UNIT_PROFIT_REPORT),
        (profit.aggregate_profit_report, profit_sql.AGGREGATE_PROFIT_REPORT),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


@pytest.fixture
def books(frame):
    january_end = datetime(2023, 1, 31, 23, 59, 59, 999_999)
    february_start = datetime(2023, 2, 1)
    payments = [(1, 7, january_end, None, 1000)] * 2 + [
        (2, 7, february_start, None, -300)
    ]
    payments += [(3, None, january_end, None, 200), (4, 7, None, None, 50)]
    costs = [
        (1, 7, JANUARY, None, 100),
        (2, 8, JANUARY, None, None),
        (3, None, JANUARY, None, 500),
    ]
    return frame("payments", payments), frame("costs", costs)


def test_users_are_attributed_to_variant_from_exposure_month(frame, books, location):
    hits = frame(
        "web_events",
        [make_hit(7, "2023-02-28 23:59", url="/tasks"), make_hit(8, "2023-01-01")],
    )
    for _ in range(2):
        unit_profit = profit.load_unit_profit(
            *books, location, hits, Experiment("all", (Cell("in", 1),))
        )
    assert collect_rows(profit.profit_by_cell(unit_profit)) == [
        ("cell", JANUARY, "unexposed", None, 2, 1000, 100, 900, 450),
        ("cell", FEBRUARY, "in", None, 1, -300, 0, -300, -300),
        ("user", JANUARY, "unexposed", 7, 1, 1000, 100, 900, 900),
        ("user", JANUARY, "unexposed", 8, 1, 0, 0, 0, 0),
        ("user", FEBRUARY, "in", 7, 1, -300, 0, -300, -300),
    ]


def test_monthly_profit_is_published_only_if_totals_reconcile(
    spark, books, location, tmp_path
):
    unit_profit = profit.load_unit_profit(*books, str(tmp_path / "units"))
    published = collect_rows(
        profit.publish_monthly_profit(*books, unit_profit, location)
    )
    assert published == [
        (None, 50, 0, 50, 1, 0, 0, 50, 0),
        (JANUARY, 1200, 600, 600, 0.5, 2, 900, 200, 500),
        (FEBRUARY, -300, 0, -300, None, 1, -300, 0, 0),
    ]
    with pytest.raises(DataQualityError, match="do not reconcile"):
        profit.publish_monthly_profit(
            *books, unit_profit.filter("profit_cents >= 0"), location
        )
    assert collect_rows(profit.MONTHLY_PROFIT.read(spark, location)) == published


def test_cli_accepts_experiment_option(spark, sample_dir, location):
    options = [
        "--data-dir",
        sample_dir,
        "--experiment",
        "button_color_v3",
        "--output",
        location,
    ]
    cli.main(["unit_profit_report", *options])
    assert ("Orange",) in collect_rows(spark.read.parquet(location), "variant")
