"""Profit per user and experiment variant, and product-wide monthly financials for investors.

Amounts are integer cents, so all sums are exact.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import total
from tallyhouse.operators.experiments import Experiment
from tallyhouse.operators.grouping import LEVEL_COLUMN
from tallyhouse.operators.monthly_arrays import MONTH_COLUMN
from tallyhouse.operators.quality import require_none
from tallyhouse.plans.experiments import SIGNUP_OFFER, build_web_analysis
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table
from tallyhouse.sources.versions import new_version

UNEXPOSED = "unexposed"
AMOUNT_COLUMNS = ("revenue_cents", "cost_cents", "profit_cents")

UNIT_PROFIT = Table(
    "unit_profit",
    """month_start date, variant string, user_id bigint, revenue_cents bigint, cost_cents bigint,
    profit_cents bigint""",
    partition_by=(MONTH_COLUMN,),
)
MONTHLY_PROFIT = Table(
    "monthly_profit",
    """month_start date, revenue_cents bigint, cost_cents bigint, profit_cents bigint,
    margin double, num_users bigint, unit_profit_cents bigint, unattributed_revenue_cents bigint,
    unattributed_cost_cents bigint""",
)


def build_ledger(payments: DataFrame, costs: DataFrame) -> DataFrame:
    """Union deduplicated payments and costs into rows of user, month and ``revenue`` or ``cost``.

    Deduplication shuffles by entry rather than by user, which avoids skew from high-volume users.
    """

    def deduplicate_entries(
        df: DataFrame, id_column: str, date_column: str, amount_alias: str
    ) -> DataFrame:
        month = F.trunc(F.to_date(date_column), "month")
        amount = F.col("amount_cents")
        entries = df.select(
            id_column, "user_id", month.alias(MONTH_COLUMN), amount.alias(amount_alias)
        )
        return entries.distinct().drop(id_column)

    revenue_entries = deduplicate_entries(payments, "payment_id", "paid_at", "revenue")
    cost_entries = deduplicate_entries(costs, "cost_id", "incurred_on", "cost")
    return revenue_entries.unionByName(cost_entries, allowMissingColumns=True)


def load_unit_profit(
    payments: DataFrame,
    costs: DataFrame,
    location: str,
    web_events: DataFrame | None = None,
    experiment: Experiment = SIGNUP_OFFER,
) -> DataFrame:
    """Write revenue, cost and profit per user and month, overwriting months that have entries.

    Users are attributed to their experiment variant from the month of their first exposure in
    ``web_events``. In earlier months, or without events, they are labeled ``unexposed``.
    """
    attributed = build_ledger(payments, costs).filter(
        all_not_null("user_id", MONTH_COLUMN)
    )
    unit_profit = attributed.groupBy("user_id", MONTH_COLUMN).agg(
        *_build_amount_aggregates()
    )
    variant = F.lit(UNEXPOSED)
    if web_events is not None:
        unit_profit = unit_profit.join(
            build_web_analysis(experiment).exposures(web_events), "user_id", "left"
        )
        is_exposed = F.to_date("first_exposure") <= F.last_day(MONTH_COLUMN)
        variant = F.when(is_exposed, F.col("variant")).otherwise(variant)
    return UNIT_PROFIT.replace_partitions(
        unit_profit.withColumn("variant", variant), location
    )


def profit_by_cell(unit_profit: DataFrame) -> DataFrame:
    """Return user-level rows and subtotals by month and variant, each with profit per user."""
    user_level = unit_profit.withColumns(
        {LEVEL_COLUMN: F.lit("user"), "num_users": F.lit(1).cast("bigint")}
    )
    aggregates = [F.sum(name).alias(name) for name in ("num_users", *AMOUNT_COLUMNS)]
    cell_level = (
        user_level.groupBy(MONTH_COLUMN, "variant")
        .agg(*aggregates)
        .withColumn(LEVEL_COLUMN, F.lit("cell"))
    )
    profit_per_user = (F.col("profit_cents") / F.col("num_users")).alias(
        "profit_per_user"
    )
    combined = user_level.unionByName(cell_level, allowMissingColumns=True)
    return combined.select(
        LEVEL_COLUMN,
        MONTH_COLUMN,
        "variant",
        "user_id",
        "num_users",
        *AMOUNT_COLUMNS,
        profit_per_user,
    )


def publish_monthly_profit(
    payments: DataFrame, costs: DataFrame, unit_profit: DataFrame, location: str
) -> DataFrame:
    """Reconcile and overwrite the monthly profit table, with an extra row for undated entries.

    Raises:
        DataQualityError: if a month's profit differs from its ``unit_profit`` total plus its
            unattributed profit (entries with no user or date). The published table is unchanged.
    """
    is_unattributed = ~all_not_null("user_id", MONTH_COLUMN)
    revenue = F.col("revenue_cents")
    user_profits = unit_profit.select(
        MONTH_COLUMN, F.col("profit_cents").alias("unit_profit")
    )
    entries = build_ledger(payments, costs).unionByName(
        user_profits, allowMissingColumns=True
    )
    monthly_totals = entries.groupBy(MONTH_COLUMN).agg(
        *_build_amount_aggregates(),
        F.count("unit_profit").alias("num_users"),
        total("unit_profit").alias("unit_profit_cents"),
        total(F.when(is_unattributed, F.col("revenue"))).alias(
            "unattributed_revenue_cents"
        ),
        total(F.when(is_unattributed, F.col("cost"))).alias("unattributed_cost_cents"),
    )
    monthly_totals = monthly_totals.withColumn(
        "margin", F.when(revenue > 0, F.col("profit_cents") / revenue)
    )
    expected_profit = F.expr(
        "unit_profit_cents + unattributed_revenue_cents - unattributed_cost_cents"
    )
    with new_version(payments.sparkSession, location) as staging_path:
        staged = MONTHLY_PROFIT.write(monthly_totals, staging_path)
        require_none(
            staged.filter(F.col("profit_cents") != expected_profit),
            "Months do not reconcile",
        )
    return MONTHLY_PROFIT.read(payments.sparkSession, location)


def unit_profit_report(
    spark: SparkSession, data_dir: str, experiment: Experiment = SIGNUP_OFFER
) -> DataFrame:
    """Return monthly profit per user and per experiment variant."""
    web_events = read_raw(spark, data_dir, "web_events")
    location = UNIT_PROFIT.new_location(spark)
    return profit_by_cell(
        load_unit_profit(
            *_read_payments_and_costs(spark, data_dir), location, web_events, experiment
        )
    )


def aggregate_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return monthly revenue, cost and profit, reconciled against per-user profit."""
    ledger_sources = _read_payments_and_costs(spark, data_dir)
    unit_profit = load_unit_profit(*ledger_sources, UNIT_PROFIT.new_location(spark))
    return publish_monthly_profit(
        *ledger_sources, unit_profit, MONTHLY_PROFIT.new_location(spark)
    )


def _build_amount_aggregates() -> list[Column]:
    revenue, cost = total("revenue"), total("cost")
    return [
        amount.alias(name)
        for amount, name in zip((revenue, cost, revenue - cost), AMOUNT_COLUMNS)
    ]


def _read_payments_and_costs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "payments"), read_raw(spark, data_dir, "costs")
