import json

import pytest

from tallyhouse.operators.geolocation import add_geodata, build_ip_range_index
from tallyhouse.plans import locations, locations_sql
from tallyhouse.sources import catalog
from tests.support import assert_matches_sql, get_physical_plan, collect_rows

RANGES = [
    (0, 9999, "AA", "Wide", None),
    (256, 511, "BB", "Inner", 'O"x'),
    (2**32 - 1, 2**32 - 1),
]
ADDRESSES = [
    "0.0.0.255",
    "0.0.1.0",
    "000.0.001.255",
    "0.0.2.0",
    "0.1.0.0",
    "255.255.255.255",
]
MALFORMED = [None, "", " 0.0.1.0", "0.0.1.0\n", "0.0.1.256", "0.0.1", "::1", "a.b.c.d"]


def test_matches_sql(spark, data_dir):
    report = locations.sql_location_report(spark, data_dir)
    assert_matches_sql(report, locations_sql.HITS_BY_LOCATION, data_dir)


def test_sql_udf_matches_dataframe_join_and_is_planned_as_equi_join(
    spark, frame, no_broadcast
):
    ranges = frame("ip_ranges", RANGES)
    hits = frame(
        "ip string, block int, address int",
        [(ip, 0, 0) for ip in ADDRESSES + MALFORMED],
    )
    locations.register_location_function(ranges, "place_of")
    udf_result = spark.sql("SELECT *, place_of(ip) AS geodata FROM {hits}", hits=hits)
    assert collect_rows(udf_result) == collect_rows(
        add_geodata(hits, build_ip_range_index(ranges))
    )
    assert not any(
        node in get_physical_plan(udf_result)
        for node in ("NestedLoop", "Cartesian", "Python")
    )
    matched, unmatched = spark.sql("SELECT place_of('0.0.1.7'), place_of(NULL)").first()
    assert json.loads(matched) == {"country": "BB", "state": "Inner", "city": 'O"x'}
    assert unmatched == "{}"


def test_persistent_udf_is_replaceable_and_visible_across_sessions(spark, frame):
    name = f"{catalog.create_unique_database(spark, 'places')}.locate"
    for ranges in RANGES, RANGES[:1]:
        locations.register_location_function(frame("ip_ranges", ranges), name)
    (geodata,) = spark.newSession().sql(f"SELECT {name}('0.0.1.7')").first()
    assert json.loads(geodata) == {"country": "AA", "state": "Wide", "city": ""}
    with pytest.raises(ValueError, match="cannot name"):
        locations.register_location_function(frame("ip_ranges"), "x(); --")
