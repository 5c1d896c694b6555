"""IP geolocation as a SQL UDF, and a visitor location report that uses it."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import IPV4_ADDRESS
from tallyhouse.operators.geolocation import (
    BLOCK_BITS,
    GEODATA_SCHEMA,
    UNKNOWN_LOCATION,
    build_ip_range_index,
)
from tallyhouse.sources import catalog
from tallyhouse.sources.raw import read_raw
from tallyhouse.streaming.messages import get_valid_messages
from tallyhouse.workspace import keep

LOCATION_FUNCTION = "get_location"

_IP_TO_INT_SQL = f"""
    CASE WHEN ip RLIKE r'{IPV4_ADDRESS}' THEN
        shiftleft(bigint(split_part(ip, '.', 1)), 24) + shiftleft(int(split_part(ip, '.', 2)), 16)
        + shiftleft(int(split_part(ip, '.', 3)), 8) + int(split_part(ip, '.', 4))
    END"""


def register_location_function(
    ip_ranges: DataFrame, name: str = LOCATION_FUNCTION
) -> None:
    """Register a SQL UDF ``name(ip)`` that returns an IP's country, state and city as JSON.

    Null, malformed or unmatched addresses return ``{}``. An unqualified name creates a
    session-scoped function. With ``database.name``, the function and its index ``name_blocks`` are
    persisted in the catalog, and re-registering publishes new ranges safely.

    The function is defined in SQL, so it needs no Python worker. Spark rewrites each call as an
    equi-join to the stored index, which is broadcast only if it is within the session's broadcast
    threshold. To sort by the result, select it and reference its alias in ``ORDER BY``.
    """
    if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
        raise ValueError(f"{name!r} cannot name a function")
    spark = ip_ranges.sparkSession
    index_table = f"{name}_blocks"
    is_persistent = "." in name
    if is_persistent:
        catalog.overwrite_table(build_ip_range_index(ip_ranges), index_table)
    else:
        keep(build_ip_range_index(ip_ranges), "place_index").createOrReplaceTempView(
            index_table
        )

    def create_function(signature: str, body: str) -> None:
        kind = "FUNCTION" if is_persistent else "TEMPORARY FUNCTION"
        spark.sql(f"CREATE OR REPLACE {kind} {signature} RETURNS STRING RETURN {body}")

    # Subqueries are not allowed inside higher-order functions, so each step is a separate UDF.
    ranges_type = spark.table(index_table).schema["ranges"].dataType.simpleString()
    filter_sql = (
        "filter(ranges, entry -> entry.first <= address AND address <= entry.last)"
    )
    block_sql = f"SELECT any_value(ranges) FROM {index_table} WHERE block = shiftright(address, {BLOCK_BITS})"
    create_function(
        f"{name}_among(ranges {ranges_type}, address BIGINT)",
        f"get({filter_sql}, 0).geodata",
    )
    create_function(
        f"{name}_of_number(address BIGINT)", f"{name}_among(({block_sql}), address)"
    )
    create_function(
        f"{name}(ip STRING)",
        f"nvl({name}_of_number({_IP_TO_INT_SQL}), '{UNKNOWN_LOCATION}')",
    )


def hits_by_location(hits: DataFrame, function: str = LOCATION_FUNCTION) -> DataFrame:
    """Count hits and distinct IPs by country, state and city, with nulls for unknown locations.

    Hits are pre-aggregated by ``ip``, so each address is looked up only once.
    """
    query = f"""
        SELECT place.country, place.state, place.city,
            sum(hits) AS num_hits, count(ip) AS num_visitors
        FROM (
            SELECT ip, hits, from_json(IDENTIFIER(:function)(ip), '{GEODATA_SCHEMA}') AS place
            FROM (SELECT ip, count(*) AS hits FROM {{hits}} GROUP BY ip)
        )
        GROUP BY ALL"""
    return hits.sparkSession.sql(query, args={"function": function}, hits=hits)


def sql_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid messages and visitors by country, state and city, using the SQL UDF."""
    register_location_function(read_raw(spark, data_dir, "ip_ranges"))
    return hits_by_location(
        get_valid_messages(read_raw(spark, data_dir, "traffic_messages"), ["ip"])
    )
