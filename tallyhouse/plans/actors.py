"""The cumulative actors table, with multiple films per year, and its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import classify_tier
from tallyhouse.operators.cumulative import CumulativeDimension, AttributeStrategy
from tallyhouse.operators.scd import Type2History
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table

FIRST_YEAR = 1970
LAST_YEAR = 2022
HISTORY_YEAR = 2020

# Exclusive lower bound on the yearly mean film rating for each quality class.
QUALITY_BANDS = ((8, "star"), (7, "good"), (6, "average"))
LOWEST_QUALITY_CLASS = "bad"

# Round means so that floating-point summation order cannot push a rating across a threshold.
RATING_DECIMALS = 6

ACTORS = Table(
    "actors",
    """actorid string, actor string,
    films array<struct<film: string, film_year: int, votes: int, rating: double, filmid: string>>,
    quality_class string, is_active boolean, current_year int""",
    partition_by=("current_year",),
)
ACTORS_HISTORY = Table(
    "actors_history_scd",
    """actorid string, actor string, quality_class string, is_active boolean, start_year int,
    end_year int, current_year int""",
    partition_by=("current_year",),
)

FILMOGRAPHIES = CumulativeDimension(
    keys=("actorid",),
    period="current_year",
    history="films",
    tier="quality_class",
    attributes=("actor",),
    keep=AttributeStrategy.LAST,
)
QUALITY_HISTORY = Type2History(
    keys=("actorid",),
    period="current_year",
    tracked=("quality_class", "is_active"),
    start="start_year",
    end="end_year",
    carried=("actor",),
)


def build_yearly_observations(actor_films: DataFrame) -> DataFrame:
    """Aggregate to one row per actor and year, with that year's films sorted by film ID."""
    film = F.struct("film", "film_year", "votes", "rating", "filmid")
    sorted_films = F.sort_array(F.collect_list(F.struct("filmid", film.alias("entry"))))
    avg_rating = F.round(F.avg("rating"), RATING_DECIMALS)
    return (
        actor_films.filter(F.col("film_year") >= FIRST_YEAR)
        .groupBy("actorid", F.col("film_year").alias("current_year"))
        .agg(
            F.max("actor").alias("actor"),
            sorted_films["entry"].alias("films"),
            classify_tier(avg_rating, QUALITY_BANDS, LOWEST_QUALITY_CLASS).alias(
                "quality_class"
            ),
        )
    )


def actor_snapshots(actor_films: DataFrame, first: int, last: int) -> DataFrame:
    """Build the snapshots for years ``first`` through ``last`` without writing them."""
    observations = build_yearly_observations(
        actor_films.filter(F.col("film_year") <= last)
    )
    return FILMOGRAPHIES.backfill(observations, first, last)


def backfill_actors(
    actor_films: DataFrame, first: int, last: int, location: str
) -> DataFrame:
    """Backfill the actor snapshots for a range of years, overwriting those partitions."""
    snapshots = actor_snapshots(actor_films, first, last)
    return ACTORS.backfill(snapshots, location, first, last)


def load_year(actor_films: DataFrame, year: int, location: str) -> DataFrame:
    """Incrementally load one year into the actors table from the previous year's snapshot."""
    previous = ACTORS.build_on(actor_films.sparkSession, location, year - 1)
    snapshot = FILMOGRAPHIES.advance(
        previous, build_yearly_observations(actor_films), year
    )
    return ACTORS.replace_partitions(snapshot, location, [year])


def backfill_actor_history(snapshots: DataFrame, year: int, location: str) -> DataFrame:
    """Write the SCD Type 2 history of quality class and active status as of ``year``."""
    history = QUALITY_HISTORY.as_of(snapshots, year)
    return ACTORS_HISTORY.replace_partitions(history, location, [year])


def merge_actor_history(snapshots: DataFrame, year: int, location: str) -> DataFrame:
    """Merge a year's snapshot into the previous year's SCD Type 2 history and write the result."""
    previous = ACTORS_HISTORY.build_on(snapshots.sparkSession, location, year - 1)
    history = QUALITY_HISTORY.advance(previous, snapshots, year)
    return ACTORS_HISTORY.replace_partitions(history, location, [year])


def actors_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest actor snapshot from the previous year's snapshot."""
    films = read_raw(spark, data_dir, "actor_films")
    location = ACTORS.new_location(spark)
    backfill_actors(films, LAST_YEAR - 1, LAST_YEAR - 1, location)
    return load_year(films, LAST_YEAR, location)


def actors_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the actor snapshots for all years in a single run."""
    films = read_raw(spark, data_dir, "actor_films")
    return backfill_actors(films, FIRST_YEAR, LAST_YEAR, ACTORS.new_location(spark))


def actors_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 actor history as of 2020."""
    films = read_raw(spark, data_dir, "actor_films")
    return _write_initial_history(films, ACTORS_HISTORY.new_location(spark))


def actors_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the 2021 snapshot into the stored 2020 SCD Type 2 actor history."""
    films = read_raw(spark, data_dir, "actor_films")
    location = ACTORS_HISTORY.new_location(spark)
    _write_initial_history(films, location)
    year = HISTORY_YEAR + 1
    return merge_actor_history(actor_snapshots(films, year, year), year, location)


def _write_initial_history(actor_films: DataFrame, location: str) -> DataFrame:
    snapshots = FILMOGRAPHIES.turning_points(
        build_yearly_observations(actor_films), HISTORY_YEAR
    )
    return backfill_actor_history(snapshots, HISTORY_YEAR, location)
