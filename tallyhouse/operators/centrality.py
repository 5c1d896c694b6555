"""Centrality measures for the graph in which members that share a group are connected.

The input is materialized memberships as in :mod:`tallyhouse.operators.network`, with integer ids
for groups as well. Member-to-member edges are never materialized.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, single_pass_join, union_all
from tallyhouse.operators.ranking import add_global_index
from tallyhouse.workspace import keep, materialize, scratch_folder

ITERATIONS_PER_WRITE = 4
IDS_PER_LIST = 10_000
SMALL_GROUP_THRESHOLD = 64


@dataclass(frozen=True)
class AdjacencyLists:
    """The ``ids`` adjacent to each key, materialized for repeated joins and chunked if long.

    Attributes:
        keys: the join key columns.
        lists: one row per key and chunk (``part``).
        long_keys: the chunk count (``parts``) of each key with multiple chunks, or None if there
            are no such keys.
    """

    keys: list[str]
    lists: DataFrame
    long_keys: DataFrame | None

    @classmethod
    def store(
        cls, df: DataFrame, keys: list[str], id_col: str, chunk_size: int, path: str
    ) -> Self:
        """Collect ``id_col`` into lists of about ``chunk_size`` ids and materialize them.

        ``df`` must have a ``size`` column holding the row count of each key.
        """
        num_chunks = F.ceil(F.col("size") / chunk_size)
        chunked = df.withColumns(
            {"parts": num_chunks, "part": F.pmod(F.xxhash64(id_col), num_chunks)}
        )
        lists = chunked.groupBy(*chunked.drop(id_col, "size").columns)
        lists = materialize(lists.agg(F.collect_list(id_col).alias("ids")), path)
        long_keys = lists.filter("parts > 1").select(*keys, "parts").distinct()
        return cls(
            keys, lists.drop("parts"), None if long_keys.isEmpty() else long_keys
        )

    def beside(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a DataFrame with one row per key to the adjacency lists.

        Input that was just aggregated by key needs no extra shuffle, unless some keys have multiple
        chunks. Their rows are then replicated per chunk, which spreads the join across tasks.
        """
        join_keys = self.keys
        if self.long_keys is not None:
            chunk_index = F.expr("explode(sequence(0, coalesce(parts, 1) - 1))")
            df = df.join(self.long_keys, join_keys, "left").withColumn(
                "part", chunk_index
            )
            join_keys = [*join_keys, "part"]
        return df.join(self.lists.hint("merge"), join_keys, how)


def page_rank(
    memberships: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    ids_per_list: int = IDS_PER_LIST,
) -> DataFrame:
    """Compute the PageRank ``score`` per ``member``, weighting edges by shared group count.

    Scores propagate from members to their groups and back, so each iteration is linear in the
    number of memberships and shuffles only sums. Members without edges (dangling nodes) distribute
    their score evenly across all members.
    """
    with scratch_folder(memberships.sparkSession, "page_rank") as scratch_dir:
        with_sizes = materialize(_with_group_size(memberships), f"{scratch_dir}/sized")
        members = with_sizes.groupBy("member").agg(
            F.count("*").alias("size"), F.sum(F.col("size") - 1).alias("weight")
        )
        num_members, num_dangling = members.agg(
            F.count("*"), F.count_if(F.col("weight") == 0)
        ).first()
        member_edges = lookup_join(memberships, members, ["member"])
        group_edges = with_sizes.withColumn("own", F.lit(False))
        groups_by_member = AdjacencyLists.store(
            member_edges, ["member"], "group", ids_per_list, f"{scratch_dir}/groups_of"
        )
        members_by_group = AdjacencyLists.store(
            group_edges,
            ["group", "own"],
            "member",
            ids_per_list,
            f"{scratch_dir}/members_of",
        )

        # Every member gets the base score; for dangling nodes it is their entire score.
        base_score = uniform_score = 1 / max(num_members, 1)
        scores = members.select("member", F.lit(base_score).alias("score"))
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_WRITE == 0:
                scores = materialize(scores, f"{scratch_dir}/scores_{iteration}")
            base_score = (
                1 - damping + damping * num_dangling * base_score
            ) * uniform_score
            score = (base_score + damping * F.col("received")).alias("score")
            scores = _propagate_scores(
                scores, groups_by_member, members_by_group
            ).select("member", score)
        return keep(scores, "page_rank")


def _propagate_scores(
    scores: DataFrame,
    groups_by_member: AdjacencyLists,
    members_by_group: AdjacencyLists,
) -> DataFrame:
    """Run one propagation step and return each member's incoming score as ``received``.

    A member's contribution is its score per unit of edge weight. Contributions are summed per group
    (``pot``), and each member receives the totals of all its groups. These include its own
    contribution once per group, so it also emits a negative correction row, flagged ``own``.
    """
    contributions = groups_by_member.beside(scores).selectExpr(
        "coalesce(try_divide(score, weight), 0) AS share",
        "size(ids) AS groups",
        "posexplode(array_prepend(ids, member)) AS (place, group)",
    )
    group_totals = contributions.groupBy("group", F.expr("place = 0 AS own"))
    group_totals = group_totals.agg(
        F.expr("sum(if(place = 0, -groups * share, share)) AS pot")
    )
    incoming = members_by_group.beside(group_totals, "left").selectExpr(
        "pot", "explode(if(own, array(group), ids)) AS member"
    )
    return incoming.groupBy("member").agg(F.sum("pot").alias("received"))


def count_neighbors(
    memberships: DataFrame, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Return the exact number of others each ``member`` shares a group with, as ``num_neighbors``.

    The count has three parts. A member's largest group is counted from its size. Its other large
    groups are unioned once per ``circle``, the signature shared by members with the same large
    groups. Its groups of at most ``small_group_threshold`` members are unioned per member.

    The unions use bitmaps of 64-bit words with one bit per member. Members get dense indices
    ordered by their largest group, so that neighbors tend to fall in the same words.
    """
    with scratch_folder(memberships.sparkSession, "neighbors") as scratch_dir:
        with_sizes = materialize(_with_group_size(memberships), f"{scratch_dir}/sized")
        is_large = F.col("size") > small_group_threshold
        members = add_global_index(
            _build_group_signatures(with_sizes, is_large),
            ["largest", "member"],
            f"{scratch_dir}/members",
        )
        indexed = materialize(
            single_pass_join(with_sizes, members, ["member"]), f"{scratch_dir}/placed"
        )
        bitmaps = indexed.groupBy("group", F.expr("shiftright(position, 6) AS word"))
        bitmaps = bitmaps.agg(
            F.expr("bit_or(shiftleft(1L, int(position & 63))) AS bits")
        )
        bitmaps = materialize(bitmaps, f"{scratch_dir}/words")

        other_groups = indexed.filter(F.col("group") != F.col("largest"))
        large_groups = (
            other_groups.filter(is_large)
            .select("circle", "largest", "group")
            .distinct()
        )
        large_union = materialize(
            _union_excluding_largest(large_groups, bitmaps), f"{scratch_dir}/in_large"
        )
        small_groups = other_groups.filter(~is_large).select(
            "member", "circle", "largest", "group"
        )
        small_union = _subtract_bitmaps(
            _union_excluding_largest(small_groups, bitmaps), large_union, "circle"
        )

        bit_count = F.bit_count("bits").cast("bigint")
        signature_counts = large_union.groupBy("circle").agg(
            F.sum(bit_count).alias("neighbors")
        )
        partial_counts = [
            members.withColumn("neighbors", F.col("largest_size") - 1),
            single_pass_join(members, signature_counts, ["circle"]),
            small_union.withColumn("neighbors", bit_count),
        ]
        counts = union_all(
            df.select("member", "neighbors") for df in partial_counts
        ).groupBy("member")
        return keep(
            counts.agg(F.sum("neighbors").alias("num_neighbors")), "neighbor_counts"
        )


def _build_group_signatures(memberships: DataFrame, is_large: Column) -> DataFrame:
    """Return each member's ``largest`` group and a 128-bit hash of its set of large groups."""
    hashes = [
        F.bit_xor(F.when(is_large, F.xxhash64(F.lit(seed), "group"))) for seed in (1, 2)
    ]
    largest = F.max(
        F.struct(F.col("size").alias("largest_size"), F.col("group").alias("largest"))
    )
    members = memberships.groupBy("member").agg(
        largest.alias("best"), F.struct(*hashes).alias("circle")
    )
    return members.select("member", "circle", "best.*")


def _union_excluding_largest(groups: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Union the bitmaps of ``groups`` by its other columns, then subtract the ``largest`` group."""
    key_cols = groups.drop("group").columns
    grouped = single_pass_join(groups, bitmaps, ["group"]).groupBy(*key_cols, "word")
    unioned = grouped.agg(F.bit_or("bits").alias("bits"))
    return _subtract_bitmaps(
        unioned, bitmaps.withColumnRenamed("group", "largest"), "largest"
    )


def _subtract_bitmaps(
    bitmaps: DataFrame, excluded: DataFrame, join_key: str
) -> DataFrame:
    excluded = excluded.select(join_key, "word", F.col("bits").alias("counted"))
    joined = single_pass_join(bitmaps, excluded, [join_key, "word"], "left")
    difference = joined.withColumn("bits", F.expr("bits & ~coalesce(counted, 0)")).drop(
        "counted"
    )
    return difference.filter(F.col("bits") != 0)


def _with_group_size(memberships: DataFrame) -> DataFrame:
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    return lookup_join(memberships, sizes, ["group"])
