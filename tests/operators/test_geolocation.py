import json
import random
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.geolocation import add_geodata, build_ip_range_index
from tests.support import collect_rows


def collect_geodata(frame, ranges, addresses):
    events = frame("ip string", [(address,) for address in addresses])
    enriched = add_geodata(events, build_ip_range_index(frame("ip_ranges", ranges)))
    return [
        (address, json.loads(geodata)) for address, geodata in collect_rows(enriched)
    ]


def test_null_fields_become_empty_strings_and_unmatched_ips_get_empty_geodata(frame):
    ranges = [
        (256, 511, "QM", 'Blybek "East"', None),
        (900, 800, "XZ", "backwards", ""),
    ]
    geodata = {"country": "QM", "state": 'Blybek "East"', "city": ""}
    assert collect_geodata(
        frame, ranges, [None, " 0.0.1.1", "0.0.1.1", "0.0.1.1", "0.0.3.90"]
    ) == [
        (None, {}),
        (" 0.0.1.1", {}),
        ("0.0.1.1", geodata),
        ("0.0.1.1", geodata),
        ("0.0.3.90", {}),
    ]


@pytest.mark.parametrize("join", ["broadcast", "shuffle"])
def test_overlapping_ranges_resolve_to_highest_start_address(request, frame, join):
    if join == "shuffle":
        request.getfixturevalue("no_broadcast")
    rng = random.Random(5)
    starts = rng.sample(range(2**31 - 2**23, 2**31 + 2**23), 150)
    ranges = [(start, start + 2 ** rng.randint(0, 23), str(start)) for start in starts]
    boundary_ips = {
        bound + offset
        for entry in ranges
        for bound in entry[:2]
        for offset in (-1, 0, 1)
    }
    actual = collect_geodata(
        frame, ranges, [str(IPv4Address(number)) for number in boundary_ips]
    )
    assert len(actual) == len(boundary_ips)
    for address, geodata in actual:
        matches = [
            entry
            for entry in ranges
            if entry[0] <= int(IPv4Address(address)) <= entry[1]
        ]
        assert geodata.get("country") == (max(matches)[2] if matches else None)


def test_index_prunes_shadowed_ranges_with_same_end(frame):
    ranges = frame("ip_ranges", [(n * 4096, 2**26) for n in range(500)])
    assert collect_rows(build_ip_range_index(ranges).agg(F.max(F.size("ranges")))) == [
        (1,)
    ]
