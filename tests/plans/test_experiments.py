from datetime import datetime

import pytest

from tallyhouse.plans import experiments, experiments_sql
from tests.support import assert_matches_sql, query_name, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (experiments.experiment_assignment, experiments_sql.EXPERIMENT_ASSIGNMENT),
        (
            experiments.experiment_allocation_check,
            experiments_sql.EXPERIMENT_ALLOCATION_CHECK,
        ),
        (experiments.experiment_daily_growth, experiments_sql.EXPERIMENT_DAILY_GROWTH),
        (experiments.experiment_parameters, experiments_sql.EXPERIMENT_PARAMETERS),
        (
            experiments.experiment_signup_conversion,
            experiments_sql.EXPERIMENT_SIGNUP_CONVERSION,
        ),
        (experiments.experiment_engagement, experiments_sql.EXPERIMENT_ENGAGEMENT),
        (experiments.experiment_retention, experiments_sql.EXPERIMENT_RETENTION),
        (experiments.experiment_revenue, experiments_sql.EXPERIMENT_REVENUE),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


def test_revenue_includes_only_finite_purchases_within_horizon(frame):
    purchases = [
        (1, 100),
        (2, 1),
        (2, float("nan")),
        (2, float("inf")),
        (15, 2),
        (16, 100),
    ]
    events = [
        (0, datetime(2024, 1, day), 7, "purchase", value) for day, value in purchases
    ]
    events.append((0, datetime(2024, 1, 1), 7, "view", 100))
    variant_stats = experiments.compare_revenue(
        frame("events", events), experiments.SIGNUP_OFFER
    )
    assert collect_rows(variant_stats, "num_users", "mean", "variance") == [
        (1, 3, None)
    ]
