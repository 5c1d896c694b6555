"""Who met whom, for the tables whose rows are themselves pairs.

Questions about the network of meetings do not need pairs; see :mod:`tallyhouse.operators.network`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_shuffle_partitions

MEMBERS_PER_BLOCK = 256
EVENT_COUNT_THRESHOLD = 10_000
SIZE_ESTIMATE_ERROR = 0.2


def estimate_pair_count(attendance: DataFrame, event: str, member: str) -> int:
    """About how many meetings there are, without forming any. Repeats and nulls do not count."""
    events = attendance.filter(all_not_null(event, member)).groupBy(event)
    sizes = events.agg(
        F.approx_count_distinct(member, rsd=SIZE_ESTIMATE_ERROR).alias("members")
    )
    pairs = F.col("members") * (F.col("members") - 1) / 2
    return round(sizes.agg(F.sum(pairs)).first()[0] or 0)


def generate_pairs(
    attendance: DataFrame,
    event: str,
    member: str,
    size_source: DataFrame | None = None,
    members_per_block: int = MEMBERS_PER_BLOCK,
    partitions: int | None = None,
) -> DataFrame:
    """Each meeting of two members at an event, as the structs ``subject`` and ``object``.

    ``attendance`` has one row per non-null event and member. The subject is the greater member.
    An event's members are hashed into blocks of bounded size, and each combination of two blocks
    is a tile that one task works through. An ordinary event is a single tile and its rows are not
    copied, while an oversized one is spread over the cluster.

    Args:
        size_source: rows to estimate each event's members from, if some are cheaper to compute
            than ``attendance``. They affect only the size of tiles, never the result.
        partitions: how many tasks share the tiles; by default as many as in any shuffle.
    """
    counted = attendance if size_source is None else size_source
    needed = F.ceil(
        F.approx_count_distinct(member, rsd=SIZE_ESTIMATE_ERROR) / members_per_block
    )
    oversized = (
        counted.groupBy(event).agg(needed.alias("_blocks")).filter(F.col("_blocks") > 1)
    )
    # There are usually few such events or none. A list shows that, so that they can be broadcast.
    listed = oversized.limit(EVENT_COUNT_THRESHOLD + 1).toArrow()
    if len(listed) <= EVENT_COUNT_THRESHOLD:
        oversized = attendance.sparkSession.createDataFrame(listed, oversized.schema)
    sized = lookup_join(attendance, oversized, [event], "left", key_source=counted)

    blocks = F.coalesce("_blocks", F.lit(1))
    own, other = F.col("_own"), F.col("_other")
    details = [name for name in attendance.columns if name != event]
    copies = sized.select(
        event,
        F.struct(*details).alias("_row"),
        F.pmod(F.xxhash64(member), blocks).alias("_own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"),
    )
    # A tile is small to shuffle but dear to unroll, so partitions must not be merged by size.
    partitions = partitions or get_shuffle_partitions(attendance.sparkSession)
    tile = F.struct(event, F.least(own, other), F.greatest(own, other))
    spread = copies.withColumn("_tile", tile).repartition(partitions, "_tile")
    entries = F.collect_list(F.struct("_row", "_own", "_other"))
    left, right = F.col("_left"), F.col("_right")
    return (
        spread.groupBy("_tile")
        .agg(entries.alias("_entries"))
        .select("_entries", F.explode("_entries").alias("_left"))
        .select("_left", F.explode("_entries").alias("_right"))
        .filter(
            (left["_own"] == right["_other"])
            & (left["_row"][member] > right["_row"][member])
        )
        .select(left["_row"].alias("subject"), right["_row"].alias("object"))
    )
