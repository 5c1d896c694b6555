from datetime import date, timedelta
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.experiments import ExperimentAnalysis, Cell, Experiment
from tallyhouse.plans.experiments import EXPERIMENT_URL, compare_retention
from tests.support import make_hit, collect_rows

CELLS = Cell("old", 0.7), Cell("new", 0.3, {"size": "big"})
TRIAL = Experiment("trial", CELLS, defaults={"size": "small"})


def get_expected_cell(user):
    hash_fraction = int(md5(f"trial:{user}".encode()).hexdigest()[:8], 16) / 2**32
    return "old" if hash_fraction < 0.7 else "new"


OLD, NEW = (
    [user for user in range(30) if get_expected_cell(user) == name]
    for name in ("old", "new")
)


@pytest.fixture
def analysis(spark):
    return ExperimentAnalysis(TRIAL, "user_id", "event_time", F.col("url") == "/show")


def make_exposure_hits(users):
    return [make_hit(user, "2023-01-01 12:00", url="/show") for user in users]


def test_assigns_cells_and_parameters_by_user_hash(spark):
    users = spark.range(-200, 200).withColumn("variant", TRIAL.variant(F.col("id")))
    sizes = {"old": "small", "new": "big"}
    expected = [
        (user, get_expected_cell(user), sizes[get_expected_cell(user)])
        for user in range(-200, 200)
    ]
    assert (
        collect_rows(users.withColumns(TRIAL.parameters(F.col("variant")))) == expected
    )


@pytest.mark.parametrize(
    "cells",
    [(Cell("a", 0.5),), (Cell("a", 1.5), Cell("b", -0.5)), (Cell("a", 1, {"x": "y"}),)],
)
def test_rejects_invalid_experiment_config(cells):
    with pytest.raises(ValueError, match="trial"):
        Experiment("trial", cells)


def test_conversion_counts_only_goals_after_exposure(frame, analysis):
    goal_times = {OLD[0]: "2024-01-01", OLD[1]: "2023-01-01 12:00"}
    goal_times |= {NEW[0]: "2023-01-02", NEW[1]: "2023-01-02"}
    goals = [make_hit(user, time, url="/goal") for user, time in goal_times.items()]
    events = frame("web_events", make_exposure_hits([*OLD[:2], NEW[0]]) + goals)
    assert collect_rows(analysis.conversion(events, F.col("url") == "/goal")) == [
        ("new", 1, 1, 1.0, 1.0, pytest.approx(0.5 / (2 / 9 * 1.5) ** 0.5)),
        ("old", 2, 1, 0.5, None, None),
    ]


@pytest.mark.parametrize("users", [NEW[:1], [NEW[0], OLD[0]]])
def test_undefined_comparisons_are_null(frame, analysis, users):
    cells = analysis.conversion(
        frame("web_events", make_exposure_hits(users)), F.col("url") == "/goal"
    )
    assert collect_rows(cells)[0] == ("new", 1, 0, 0.0, None, None)


def test_metric_window_end_is_inclusive_and_inactive_users_count_as_zero(
    frame, analysis
):
    exposures = analysis.exposures(
        frame("web_events", make_exposure_hits([*OLD[:2], *NEW[:2]]))
    )
    boundary_hits = [
        make_hit(OLD[0], "2023-01-02 12:00"),
        make_hit(OLD[1], "2023-01-02 12:00:00.000001"),
    ]
    events = frame("web_events", boundary_hits + [make_hit(NEW[0], "2023-01-02")] * 3)
    metrics = {"hits": F.count_if(analysis.within(timedelta(days=1)))}
    assert collect_rows(analysis.compare_means(exposures, events, metrics)) == [
        ("hits", "new", 2, 1.5, 4.5, 2.0, pytest.approx(1 / 2.5**0.5)),
        ("hits", "old", 2, 0.5, 0.5, None, None),
    ]


def test_allocation_reports_sample_ratio_mismatch(frame, analysis):
    cells = analysis.allocation(
        frame("web_events", make_exposure_hits([*OLD[:5], *NEW[:5], NEW[0]]))
    )
    z_score = 2 / (10 * 0.3 * 0.7) ** 0.5
    assert collect_rows(cells) == [
        ("new", 0.3, 5, 3, pytest.approx(z_score)),
        ("old", 0.7, 5, 7, pytest.approx(-z_score)),
    ]


def test_weekly_retention_includes_only_users_with_full_observation_window(frame):
    exposure_times = dict.fromkeys([*OLD[:2], NEW[0]], "2023-01-01") | {
        NEW[1]: "2023-01-09"
    }
    return_hits = [
        make_hit(OLD[0], "2023-01-08"),
        make_hit(NEW[0], "2023-01-08 00:01"),
        make_hit(NEW[1], "2023-01-10"),
    ]
    hits = [
        make_hit(user, time, url=EXPERIMENT_URL)
        for user, time in exposure_times.items()
    ] + return_hits
    cells = compare_retention(frame("web_events", hits), TRIAL, as_of=date(2023, 2, 1))
    assert collect_rows(cells, "metric", "variant", "num_users", "mean") == [
        ("back_in_week_1", "new", 1, 0),
        ("back_in_week_1", "old", 2, 0.5),
        ("back_in_week_2", "new", 1, 1),
        ("back_in_week_2", "old", 2, 0),
        ("back_in_week_4", "new", 1, 0),
        ("back_in_week_4", "old", 2, 0),
    ]
