"""Nightly pipeline that incrementally loads all activity tables and logs control totals.

A date is complete once its totals are in the run log. Each load overwrites its previous output,
so a run that was interrupted at any point can safely be retried.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.days import ONE_DAY
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.monthly_arrays import MONTH_COLUMN
from tallyhouse.plans import activity, growth, monthly
from tallyhouse.plans.events import EVENT_DATE, EVENTS_BY_DATE, partition_events
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import generate_scratch_path

FIRST_RUN_DATE = date(2023, 3, 31)

RUN_LOG = Table(
    "nightly_run_log",
    "run_date date, table_name string, num_rows bigint, control_total bigint",
    partition_by=("run_date",),
)

# DATED_TABLES have one partition per date; TABLES lists every table in the pipeline.
DATED_TABLES = (
    *(table for table, _ in activity.DATE_TABLES.values()),
    growth.GROWTH_ACCOUNTING,
    monthly.MONTHLY_USER_SITE_HITS,
    RUN_LOG,
)
TABLES = (*DATED_TABLES, monthly.ARRAY_METRICS, monthly.HOST_ACTIVITY)

TableLocations = Mapping[str, str]


def start_nightly(
    web_events: DataFrame,
    devices: DataFrame,
    day: date,
    warehouse: str,
    locations: TableLocations | None = None,
) -> DataFrame:
    """Backfill all activity tables from events through ``day`` to bootstrap the nightly runs.

    Each table is stored at ``<warehouse>/<table name>`` unless overridden in ``locations``.
    """
    backfills = {
        table: partial(activity.backfill_dates, subject, devices=devices)
        for subject, (table, _) in activity.DATE_TABLES.items()
    }
    backfills |= {
        growth.GROWTH_ACCOUNTING: partial(growth.backfill_growth, first=day),
        monthly.MONTHLY_USER_SITE_HITS: partial(monthly.backfill_site_hits, first=day),
        monthly.ARRAY_METRICS: monthly.backfill_metric,
        monthly.HOST_ACTIVITY: monthly.backfill_host_activity,
    }
    return _run_jobs_for_date(
        backfills, web_events, day, _resolve_table_paths(warehouse, locations)
    )


def run_nightly(
    web_events: DataFrame,
    devices: DataFrame,
    first: date,
    last: date,
    warehouse: str,
    locations: TableLocations | None = None,
    partition_column: str = EVENT_DATE,
) -> DataFrame:
    """Load all activity tables for ``first`` through ``last`` and return those dates' log rows.

    Each date's load reads the existing tables and that date's event partition. Each table is
    stored at ``<warehouse>/<table name>`` unless overridden in ``locations``.

    Raises:
        MissingSnapshotError: if the day before ``first`` is incomplete. No table is modified.
    """
    spark = web_events.sparkSession
    table_paths = _resolve_table_paths(warehouse, locations)
    for table in DATED_TABLES:
        table.read_snapshot(spark, table_paths[table], first - ONE_DAY)
    loaders = {
        table: partial(activity.load_dates, subject, devices=devices)
        for subject, (table, _) in activity.DATE_TABLES.items()
    }
    loaders |= {
        growth.GROWTH_ACCOUNTING: growth.load_growth,
        monthly.MONTHLY_USER_SITE_HITS: monthly.load_site_hits,
        monthly.ARRAY_METRICS: monthly.upsert_metric,
        monthly.HOST_ACTIVITY: monthly.upsert_host_activity,
    }
    jobs = {
        table: partial(job, partition_column=partition_column)
        for table, job in loaders.items()
    }
    run_dates = [first + offset * ONE_DAY for offset in range((last - first).days + 1)]
    for day in run_dates:
        _run_jobs_for_date(jobs, web_events, day, table_paths)
    return RUN_LOG.read_partition(spark, table_paths[RUN_LOG], *run_dates)


def nightly_activity_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three nightly loads across a month boundary and return their control totals."""
    web_events = read_raw(spark, data_dir, "web_events")
    devices = read_raw(spark, data_dir, "devices")
    warehouse = generate_scratch_path(spark, "warehouse")
    partitioned_events, _ = run_concurrently(
        spark,
        lambda: partition_events(web_events, f"{warehouse}/{EVENTS_BY_DATE.name}"),
        lambda: start_nightly(web_events, devices, FIRST_RUN_DATE - ONE_DAY, warehouse),
    )
    return run_nightly(
        partitioned_events, devices, FIRST_RUN_DATE, growth.RUN_DATE, warehouse
    )


def _resolve_table_paths(
    warehouse: str, locations: TableLocations | None
) -> dict[Table, str]:
    overrides = dict(locations or {})
    table_paths = {
        table: overrides.pop(table.name, f"{warehouse}/{table.name}")
        for table in TABLES
    }
    if overrides:
        raise ValueError(f"The nightly run has no tables called {sorted(overrides)}")
    return table_paths


def _run_jobs_for_date(
    jobs: Mapping[Table, Callable],
    web_events: DataFrame,
    day: date,
    table_paths: Mapping[Table, str],
) -> DataFrame:
    spark = web_events.sparkSession
    tasks = (
        partial(job, web_events, day, table_paths[table]) for table, job in jobs.items()
    )
    outputs = dict(zip(jobs, run_concurrently(spark, *tasks)))
    control_totals = union_all(
        df.agg(
            F.lit(day).alias("run_date"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("num_rows"),
            total(measure).alias("control_total"),
        )
        for table, (df, measure) in _get_control_total_inputs(outputs, day).items()
    )
    return RUN_LOG.replace_partitions(
        control_totals.coalesce(1), table_paths[RUN_LOG], [day]
    )


def _get_control_total_inputs(
    outputs: Mapping[Table, DataFrame], day: date
) -> dict[Table, tuple[DataFrame, Column]]:
    """Return each table's rows as of ``day`` and the measure to sum for its control total.

    Monthly arrays are truncated at ``day``, so a rerun gives the same totals after later loads.
    """

    def get_month_to_date(df: DataFrame, array_column: str) -> tuple[DataFrame, Column]:
        daily_hits = F.array_compact(F.slice(array_column, 1, day.day)).cast(
            "array<bigint>"
        )
        mtd_hits = F.aggregate(
            daily_hits, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return (
            df.filter((F.col(MONTH_COLUMN) == day.replace(day=1)) & (mtd_hits > 0)),
            mtd_hits,
        )

    site_hits = outputs[monthly.ARRAY_METRICS].filter(
        F.col("metric_name") == monthly.SITE_HITS
    )
    is_active_today = (F.col("last_active_date") == day).cast("int")
    return {
        **{
            table: (outputs[table], F.size(date_list.dates))
            for table, date_list in activity.DATE_TABLES.values()
        },
        **{
            table: get_month_to_date(outputs[table], "hit_array")
            for table in (monthly.MONTHLY_USER_SITE_HITS, monthly.HOST_ACTIVITY)
        },
        monthly.ARRAY_METRICS: get_month_to_date(site_hits, "metric_array"),
        growth.GROWTH_ACCOUNTING: (outputs[growth.GROWTH_ACCOUNTING], is_active_today),
    }
