"""IPv4 geolocation using an equi-join against an index of IP ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ipv4_number, to_json_object
from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.operators.joins import dimension_join

GEODATA_SCHEMA = "country string, state string, city string"
GEODATA_SOURCES = {
    "country": "country_code",
    "state": "region_name",
    "city": "city_name",
}
UNKNOWN_LOCATION = "{}"

MAX_IPV4_ADDRESS = 2**32 - 1
COARSE_BLOCK_BITS = 22
BLOCK_BITS = 12


def build_ip_range_index(ip_ranges: DataFrame) -> DataFrame:
    """Build one row per ``block`` of 4,096 addresses, listing its ``ranges`` innermost first.

    Where ranges nest or overlap, the highest start address takes precedence. Ranges are first split
    into coarse blocks and deduplicated, keeping only one of those that span a whole block, to avoid
    a row explosion from wide ranges.
    """
    location = {
        name: F.coalesce(source, F.lit("")) for name, source in GEODATA_SOURCES.items()
    }
    ranges = ip_ranges.select(
        "ip_from",
        F.greatest("ip_from", F.lit(0)).alias("first"),
        F.least("ip_to", F.lit(MAX_IPV4_ADDRESS)).alias("last"),
        to_json_object(location).alias("geodata"),
    ).filter(F.col("first") <= F.col("last"))
    ranges = _split_ranges_into_blocks(
        _split_ranges_into_blocks(ranges, COARSE_BLOCK_BITS), BLOCK_BITS
    )
    entries = F.collect_list(F.struct("ip_from", "first", "last", "geodata"))
    blocks = ranges.groupBy(F.shiftright("first", BLOCK_BITS).alias("block"))
    return blocks.agg(F.sort_array(entries, asc=False).alias("ranges"))


def _split_ranges_into_blocks(ranges: DataFrame, bits: int) -> DataFrame:
    blocks = F.sequence(F.shiftright("first", bits), F.shiftright("last", bits))
    start = F.shiftleft("_block", bits)
    clipped_df = ranges.withColumn("_block", F.explode(blocks)).withColumns(
        {
            "first": F.greatest("first", start),
            "last": F.least("last", start + (2**bits - 1)),
        }
    )
    return deduplicate(clipped_df.drop("_block"), ["first", "last"], prefer=["ip_from"])


def add_geodata(
    events: DataFrame, range_index: DataFrame, ip_col: str = "ip"
) -> DataFrame:
    """Add ``geodata``, a JSON object of country, state and city, to batch or streaming events.

    Malformed or unmatched addresses get an empty object. No events are dropped or duplicated.
    """
    address = F.col("_address")
    keyed_df = events.withColumn("_address", ipv4_number(F.col(ip_col)))
    keyed_df = keyed_df.withColumn("_block", F.shiftright(address, BLOCK_BITS))
    index_df = range_index.select(
        F.col("block").alias("_block"), F.col("ranges").alias("_ranges")
    )
    matches = F.filter(
        "_ranges", lambda entry: address.between(entry["first"], entry["last"])
    )
    geodata = F.coalesce(F.get(matches, 0)["geodata"], F.lit(UNKNOWN_LOCATION))
    joined_df = dimension_join(keyed_df, index_df, ["_block"], "left")
    return joined_df.select(*events.columns, geodata.alias("geodata"))
