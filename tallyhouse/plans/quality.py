"""Primary key, schema and domain constraints for the raw tables, with violation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import quality
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.raw import read_raw

PRIMARY_KEYS = {
    "game_details": ("game_id", "player_id"),
    "games": ("game_id",),
    "player_seasons": ("player_name", "season"),
    "devices": ("device_id",),
    "actor_films": ("actorid", "filmid"),
}
REQUIRED_COLUMNS = {
    "web_events": ("host", "url", "event_time"),
    "devices": ("device_id", "browser_type", "os_type", "device_type"),
}
DRAFT_COLUMNS = ("draft_year", "draft_round", "draft_number")
NOT_DRAFTED = "Undrafted"
ALLOWED_VALUES = {
    "game_details": {"start_position": ("F", "C", "G")},
    "games": {"game_status_text": ("Final", "Postponed"), "home_team_wins": (0, 1)},
}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys, with key values cast to strings."""
    reports = []
    for table, keys in PRIMARY_KEYS.items():
        violations = quality.key_violations(read_raw(spark, data_dir, table), keys)
        key_strings = F.array(*[F.col(key).cast("string") for key in keys])
        key_columns = F.get(key_strings, 0).alias("key_1"), F.get(key_strings, 1).alias(
            "key_2"
        )
        reports.append(
            _with_table_name(
                table, violations.select(*key_columns, "problem", "row_count")
            )
        )
    return union_all(reports)


def schema_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count missing required values and invalid integer strings per checked column.

    Raises:
        DataQualityError: if ``strict`` is set and any check fails. The message lists the columns.
    """
    rules = {
        table: [quality.required(name) for name in columns]
        for table, columns in REQUIRED_COLUMNS.items()
    }
    rules["player_seasons"] = [
        quality.integer(name, [NOT_DRAFTED]) for name in DRAFT_COLUMNS
    ]
    report = union_all(
        _with_table_name(
            table,
            quality.rule_violations(read_raw(spark, data_dir, table), table_rules),
        )
        for table, table_rules in rules.items()
    )
    if strict:
        quality.require_none(
            report.filter(F.col("violations") > 0), "Columns break their rules"
        )
    return report


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside each column's allowed set, with a row count per value."""
    return union_all(
        _with_table_name(
            table, quality.domain_violations(read_raw(spark, data_dir, table), domains)
        )
        for table, domains in ALLOWED_VALUES.items()
    )


def _with_table_name(table: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(table).alias("table_name"), "*")
