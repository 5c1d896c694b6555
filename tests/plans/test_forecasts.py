from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import forecasts
from tallyhouse.plans.forecasts_sql import CHURN_OUTCOMES, CONSECUTIVE_SEASONS
from tallyhouse.sources.raw import read_raw
from tests.support import assert_matches_sql, make_hit, collect_rows


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_every_user_has_churn_label_and_probability(spark, data_dir):
    users = forecasts.user_churn_model(spark, data_dir)
    assert_matches_sql(users.drop("churn_probability"), CHURN_OUTCOMES, data_dir)
    assert all(0 <= value <= 1 for (value,) in collect_rows(users, "churn_probability"))


def test_churn_model_meets_auc_and_brier_thresholds_on_holdout(spark, large_dir):
    users = forecasts.user_churn_model(spark, large_dir).toPandas()
    num_churned = users.churned.sum()
    num_retained = (~users.churned).sum()
    rank_sum = users.churn_probability.rank()[users.churned].sum()
    assert (rank_sum - num_churned * (num_churned + 1) / 2) / (
        num_churned * num_retained
    ) >= 0.9
    brier_score = ((users.churn_probability - users.churned) ** 2).mean()
    assert brier_score <= 0.5 * users.churned.var(ddof=0)


def test_future_hits_do_not_leak_into_churn_probabilities(spark, sample_dir):
    hits = read_raw(spark, sample_dir, "web_events")
    truncated_hits = hits.where(F.col("event_time") < "2023-03-18").repartition(5)
    expected = forecasts.predict_churn(hits, forecasts.CHURN_CUTOFF)
    actual = forecasts.predict_churn(truncated_hits, forecasts.CHURN_CUTOFF)
    assert collect_rows(expected.drop("churned")) == collect_rows(
        actual.drop("churned")
    )


def test_churn_probability_defaults_to_half_without_training_labels(frame):
    users = forecasts.predict_churn(
        frame("web_events", [make_hit(1, "2023-01-01")]), date(2023, 1, 2)
    )
    assert collect_rows(users) == [(1, 1, True, 0.5)]


def test_every_consecutive_season_has_forecast(spark, data_dir):
    seasons = forecasts.player_points_forecast(spark, data_dir)
    assert_matches_sql(seasons.drop("predicted_pts"), CONSECUTIVE_SEASONS, data_dir)
    assert all(0 <= value < 100 for (value,) in collect_rows(seasons, "predicted_pts"))


def test_forecast_rmse_beats_naive_baseline(spark, large_dir):
    seasons = forecasts.player_points_forecast(spark, large_dir).toPandas()
    errors = seasons[["predicted_pts", "previous_pts"]].sub(seasons.actual_pts, axis=0)
    model_rmse, baseline_rmse = (errors**2).mean() ** 0.5
    assert model_rmse <= 0.9 * baseline_rmse


def test_target_and_future_seasons_do_not_leak_into_forecast(spark, sample_dir):
    seasons = read_raw(spark, sample_dir, "player_seasons")
    shift = (F.col("season") >= 2020).cast("int") * 9
    perturbed = seasons.withColumns(
        {name: F.col(name) + shift for name in ("pts", "age", "gp")}
    )
    expected, actual = (
        forecasts.forecast_points(df, 2017, 2022)
        .where("season <= 2020")
        .drop("actual_pts")
        for df in (seasons, perturbed)
    )
    assert collect_rows(expected) == collect_rows(actual)


def test_forecast_learns_trend_despite_invalid_and_duplicate_rows(frame):
    trend_rows = [
        (str(n), 2016 + step, n / 2**step) for n in range(40) for step in range(3)
    ]
    edge_cases = [
        ("gap", 2016, 9),
        ("gap", 2018, 9),
        ("null", 2017, None),
        ("null", 2018, 9),
    ]
    edge_cases += [
        ("nan", 2016, float("nan")),
        ("nan", 2017, float("inf")),
        ("8", 2017, 0),
    ]
    columns = ("player_name", "season", "pts")
    seasons = frame(
        "player_seasons",
        [dict(zip(columns, row)) for row in trend_rows * 2 + edge_cases],
    )
    predicted = collect_rows(
        forecasts.forecast_points(seasons, 2017, 2018), "actual_pts", "predicted_pts"
    )
    assert [actual for actual, _ in predicted] == [n / 4 for n in range(40)]
    assert all(0 <= forecast <= 2 * actual + 0.1 for actual, forecast in predicted)
