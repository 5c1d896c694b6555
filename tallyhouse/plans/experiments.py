"""Website A/B tests: variant assignment, variant parameters and metric comparisons."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.days import is_on_or_before_day
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import finite
from tallyhouse.operators.experiments import ExperimentAnalysis, Cell, Experiment
from tallyhouse.operators.growth import growth_report
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.activity import USER_DATES
from tallyhouse.plans.growth import RUN_DATE
from tallyhouse.sources.raw import read_raw

EXPERIMENT_URL = "/tasks"
SIGNUP_URL = "/signup"
TASK_IDS = (1, 2)
EVEN_TASK_COLORS = ("Red", "Orange")
RETENTION_WEEKS = (1, 2, 4)

BUTTON_COLOR = Experiment(
    "button_color_v3",
    cells=(
        Cell("Blue", 0.25),
        Cell("Green", 0.25, {"button_color": "Green"}),
        Cell("Red", 0.25, {"button_color": "Red", "paragraph_text": "Start today"}),
        Cell(
            "Orange", 0.25, {"button_color": "Orange", "paragraph_text": "Start today"}
        ),
    ),
    defaults={"button_color": "blue", "paragraph_text": "Welcome"},
)
SIGNUP_OFFER = Experiment(
    "signup_offer", cells=(Cell("control", 0.5), Cell("treatment", 0.5))
)
EXPERIMENTS = (BUTTON_COLOR, SIGNUP_OFFER)


def build_web_analysis(experiment: Experiment) -> ExperimentAnalysis:
    """Build an analysis over web events in which visiting the task page counts as exposure."""
    return ExperimentAnalysis(
        experiment, "user_id", "event_time", F.col("url") == EXPERIMENT_URL
    )


def compare_engagement(web_events: DataFrame, experiment: Experiment) -> DataFrame:
    """Compare variants on 7-day hits (leading metric) and 28-day active days (lagging metric)."""
    analysis = build_web_analysis(experiment)
    active_day = F.when(analysis.within(timedelta(days=28)), F.to_date("event_time"))
    metrics = {
        "hits_7d": F.count_if(analysis.within(timedelta(days=7))),
        "active_days_28d": F.count_distinct(active_day),
    }
    return analysis.compare_means(
        analysis.exposures(web_events), _select_visits(web_events), metrics
    )


def compare_retention(
    web_events: DataFrame, experiment: Experiment, as_of: date
) -> DataFrame:
    """Compare variants on the retention rate in each of ``RETENTION_WEEKS`` after exposure.

    Only users whose final retention week has ended by ``as_of`` are included.
    """
    analysis = build_web_analysis(experiment)
    week = timedelta(weeks=1)
    is_fully_observed = is_on_or_before_day(
        "first_exposure", as_of - max(RETENTION_WEEKS) * week
    )
    metrics = {}
    for week_number in RETENTION_WEEKS:
        in_week = analysis.within(week_number * week) & ~analysis.within(
            (week_number - 1) * week
        )
        metrics[f"back_in_week_{week_number}"] = F.max(in_week.cast("int"))
    exposures = analysis.exposures(web_events).filter(is_fully_observed)
    return analysis.compare_means(exposures, _select_visits(web_events), metrics)


def compare_revenue(
    events: DataFrame, experiment: Experiment, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Compare variants on revenue per user within ``horizon`` of the user's first view."""
    analysis = ExperimentAnalysis(
        experiment, "user_id", "ts", F.col("event_type") == "view"
    )
    purchases = events.filter(F.col("event_type") == "purchase").select(
        "user_id", "ts", "value"
    )
    metrics = {
        "revenue": F.sum(F.when(analysis.within(horizon), finite(F.col("value"))))
    }
    return analysis.compare_means(analysis.exposures(events), purchases, metrics).drop(
        "metric"
    )


def experiment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's assigned variant in each experiment."""
    hits = read_raw(spark, data_dir, "web_events")
    users = hits.filter(all_not_null("user_id")).select("user_id").distinct()
    variants = [exp.variant(F.col("user_id")).alias(exp.name) for exp in EXPERIMENTS]
    assignments = users.unpivot("user_id", variants, "experiment", "variant")
    return assignments.select("experiment", "user_id", "variant")


def experiment_allocation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch among exposed users."""
    hits = read_raw(spark, data_dir, "web_events")
    return union_all(
        build_web_analysis(exp)
        .allocation(hits)
        .select(F.lit(exp.name).alias("experiment"), "*")
        for exp in EXPERIMENTS
    )


def experiment_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposed user's button color and text, and the tasks shown for that color."""
    exposures = build_web_analysis(BUTTON_COLOR).exposures(
        read_raw(spark, data_dir, "web_events")
    )
    shows_even_tasks = F.col("button_color").isin(*EVEN_TASK_COLORS)
    tasks = F.filter(
        F.lit(list(TASK_IDS)), lambda task_id: (task_id % 2 == 0) == shows_even_tasks
    )
    user_parameters = exposures.withColumns(BUTTON_COLOR.parameters(F.col("variant")))
    return user_parameters.withColumn("task_id", F.explode(tasks))


def experiment_signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate to the sign-up page for each button color."""
    hits = read_raw(spark, data_dir, "web_events")
    return build_web_analysis(BUTTON_COLOR).conversion(
        hits, goal=F.col("url") == SIGNUP_URL
    )


def experiment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sign-up offer's effect on engagement."""
    return compare_engagement(read_raw(spark, data_dir, "web_events"), SIGNUP_OFFER)


def experiment_retention(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Measure the sign-up offer's effect on retention in weeks 1, 2 and 4."""
    return compare_retention(read_raw(spark, data_dir, "web_events"), SIGNUP_OFFER, day)


def experiment_daily_growth(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Count daily new, retained, resurrected, churned and stale users per sign-up offer variant."""
    snapshot = USER_DATES.snapshot(read_raw(spark, data_dir, "web_events"), day)
    assigned_users = snapshot.withColumn(
        "variant", SIGNUP_OFFER.variant(F.col("user_id"))
    )
    return growth_report(assigned_users, by=["variant"])


def experiment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sign-up offer's effect on revenue per exposed user."""
    return compare_revenue(read_raw(spark, data_dir, "events"), SIGNUP_OFFER)


def _select_visits(web_events: DataFrame) -> DataFrame:
    return web_events.select("user_id", "event_time")
