"""User churn and player scoring models trained on cumulative tables.

A cumulative row contains only data available as of its date, so features derived from it are free
of target leakage.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.histories import first_entry, latest_entry
from tallyhouse.functions.numbers import finite
from tallyhouse.operators.regression import fit_linear, fit_logistic
from tallyhouse.plans.activity import USER_DATES
from tallyhouse.sources.raw import read_raw
from tallyhouse.workspace import keep

CHURN_CUTOFF = date(2023, 3, 17)
CHURN_DAYS = 14
CHURN_FEATURES = (
    "idle",
    "tenure",
    "visits",
    "week_habit",
    "month_habit",
    "missed_visits",
)
CHURN_PENALTY = 0.001

LAST_TRAINING_SEASON = 2017
LAST_FORECAST_SEASON = 2022
PEAK_AGE = 27
POINTS_FEATURES = ("previous_pts", "season_before_pts", "career_pts", "years_past_peak")
POINTS_PENALTY = 0.01


def predict_churn(
    web_events: DataFrame, cutoff: date, days: int = CHURN_DAYS
) -> DataFrame:
    """Predict the churn probability of each user seen on or before ``cutoff``.

    Churn means no hits in the next ``days`` days. A logistic regression is trained on examples
    from ``days`` days earlier, whose labels are known by the cutoff. Hits after the cutoff are used
    only to populate the ``churned`` label for evaluation.
    """
    horizon = timedelta(days=days)
    cutoffs = F.array(F.lit(cutoff - horizon), F.lit(cutoff))
    snapshot = USER_DATES.snapshot(web_events, cutoff + horizon)
    examples = _build_churn_examples(
        snapshot.withColumn("cutoff", F.explode(cutoffs)), days
    )
    examples = keep(examples, "churn_examples")
    training = examples.filter(F.col("cutoff") < cutoff)
    model = fit_logistic(training, CHURN_FEATURES, "churned", CHURN_PENALTY)
    return examples.filter(F.col("cutoff") == cutoff).select(
        "user_id",
        "days_since_last_active",
        "churned",
        model.probability().alias("churn_probability"),
    )


def forecast_points(
    player_seasons: DataFrame, last_training_season: int, last_season: int
) -> DataFrame:
    """Forecast points for each season after the training period from the player's prior seasons.

    A ridge regression is trained on the season-over-season change in points. Returns predicted and
    actual points for seasons where both the current and previous season's points are known.
    """
    examples = _build_points_examples(
        player_seasons.filter(F.col("season") <= last_season)
    )
    examples = keep(examples, "points_examples")
    training = examples.filter(F.col("season") <= last_training_season)
    model = fit_linear(training, POINTS_FEATURES, "change", POINTS_PENALTY)
    forecast = F.greatest(finite(F.col("previous_pts") + model.score()), F.lit(0.0))
    return examples.filter(F.col("season") > last_training_season).select(
        "player_name",
        "season",
        "previous_pts",
        "actual_pts",
        forecast.alias("predicted_pts"),
    )


def user_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's churn probability for the two weeks after 2023-03-17."""
    return predict_churn(read_raw(spark, data_dir, "web_events"), CHURN_CUTOFF)


def player_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast points per game for 2018 to 2022 with a model trained on earlier seasons."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return forecast_points(seasons, LAST_TRAINING_SEASON, LAST_FORECAST_SEASON)


def _build_churn_examples(snapshot: DataFrame, days: int) -> DataFrame:
    """Build each user's features from dates through ``cutoff`` and the label from later dates."""
    day_offsets = F.transform("dates_active", lambda day: F.datediff("cutoff", day))
    labeled = snapshot.select(
        "user_id",
        "cutoff",
        F.filter(day_offsets, lambda offset: offset >= 0).alias("ages"),
        (~F.exists(day_offsets, lambda offset: offset.between(-days, -1))).alias(
            "churned"
        ),
    )
    ages = F.col("ages")
    recency = latest_entry(ages)
    tenure = first_entry(ages)
    visits = F.array_size(ages)

    def decayed_visits(decay_days: int) -> Column:
        return F.aggregate(
            ages, F.lit(0.0), lambda acc, age: acc + F.exp(-age / decay_days)
        )

    # Expected number of visits since the last one, given the user's historical visit rate.
    missed_visits = recency * visits / (tenure - recency + 7)
    raw_features = (
        recency,
        tenure,
        visits,
        decayed_visits(7),
        decayed_visits(28),
        missed_visits,
    )
    features = zip(CHURN_FEATURES, raw_features, strict=True)
    return labeled.filter(visits > 0).select(
        "user_id",
        "cutoff",
        "churned",
        recency.alias("days_since_last_active"),
        *[F.log1p(value).alias(name) for name, value in features],
    )


def _build_points_examples(player_seasons: DataFrame) -> DataFrame:
    """Build the target and lagged features for each season directly following one with points."""
    seasons = player_seasons.filter(F.col("pts").isNotNull()).groupBy(
        "player_name", "season"
    )
    seasons = seasons.agg(F.max("pts").alias("pts"), F.max("age").alias("age"))
    player_window = Window.partitionBy("player_name").orderBy("season")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_pts = F.lag("pts").over(player_window)
    birth_year = F.last(F.col("season").cast("double") - F.col("age"), True).over(
        history_window
    )
    examples = seasons.select(
        "player_name",
        "season",
        (F.lag("season").over(player_window) + 1 == F.col("season")).alias("follows"),
        F.col("pts").alias("actual_pts"),
        (F.col("pts") - previous_pts).alias("change"),
        previous_pts.alias("previous_pts"),
        F.coalesce(F.lag("pts", 2).over(player_window), previous_pts).alias(
            "season_before_pts"
        ),
        F.avg("pts").over(history_window).alias("career_pts"),
        F.coalesce(F.col("season") - birth_year - PEAK_AGE, F.lit(0)).alias(
            "years_past_peak"
        ),
    )
    return examples.filter("follows").drop("follows")
