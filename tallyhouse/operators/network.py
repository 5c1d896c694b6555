"""Connected components and shortest paths in a graph where members of a group are adjacent.

The ``memberships`` input has distinct, non-null rows of ``group`` and an integer ``member``. It is
scanned many times, so it should come from a stored table. A group of n members implies
n * (n - 1) / 2 edges, which are never materialized. Each iteration is checkpointed to the shared
folder to truncate lineage and survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import keep, materialize, scratch_folder


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return the ID (smallest member) and size of each ``member``'s connected component.

    Each iteration ranks the nodes in a new pseudo-random order and merges each into the
    lowest-ranked node nearby, until no edges remain. The graph shrinks by a constant factor each
    time, so even long paths need only O(log n) iterations (Łącki, Mirrokni and Włodarczyk,
    "Connected components at scale via local contractions", 2018).
    """
    # A star centered on the smallest member gives a group the same connectivity as a clique.
    centers = memberships.groupBy("group").agg(F.min("member").alias("b"))
    star_edges = lookup_join(memberships, centers, ["group"]).select(
        F.col("member").alias("a"), "b"
    )
    labels = memberships.select("member").distinct().withColumn("root", F.col("member"))
    with scratch_folder(memberships.sparkSession, "components") as folder:
        edges, roots = (
            materialize(_canonicalize_edges(star_edges), f"{folder}/links"),
            labels,
        )
        for step in count():
            if edges.isEmpty():
                break
            mapping = materialize(
                _find_merge_targets(edges, seed=step), f"{folder}/merge_{step}"
            )
            contracted = _relabel_nodes(
                _relabel_nodes(edges, mapping, "a", edges), mapping, "b", edges
            )
            edges = materialize(
                _canonicalize_edges(contracted), f"{folder}/links_{step}"
            )
            labels = _relabel_nodes(labels, mapping, "root", roots)
            roots = mapping.select(F.col("into").alias("root"))
        labels = keep(labels, "component_labels")
    components = labels.groupBy("root").agg(
        F.min("member").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, ["root"]).drop("root")


def shortest_path_lengths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``member``'s hop count to the nearest of ``sources``, or null if unreachable.

    Runs a breadth-first search with no depth limit. Edges are undirected, so a level's neighbors
    lie in the previous, same or next level. Only two levels are needed to identify unvisited
    nodes, so the cost of an iteration does not grow with search depth.
    """
    spark = memberships.sparkSession
    with scratch_folder(spark, "search") as folder:
        frontier = materialize(
            sources.select("member").distinct(), f"{folder}/levels/hops=0"
        )
        prev_frontier = frontier
        for hops in count(1):
            if frontier.isEmpty():
                break
            groups = (
                lookup_join(memberships, frontier, ["member"])
                .select("group")
                .distinct()
            )
            groups = materialize(groups, f"{folder}/groups_{hops}")
            neighbors = lookup_join(memberships, groups, ["group"]).select("member")
            unvisited = _exclude_visited(neighbors, frontier.union(prev_frontier))
            prev_frontier, frontier = frontier, materialize(
                unvisited, f"{folder}/levels/hops={hops}"
            )
        schema = frontier.withColumn("hops", F.lit(0)).schema
        levels = spark.read.schema(schema).parquet(f"{folder}/levels")
        return keep(
            memberships.select("member").distinct().join(levels, "member", "left"),
            "hops",
        )


def _exclude_visited(neighbors: DataFrame, visited: DataFrame) -> DataFrame:
    """Return distinct unvisited members. Unlike a join, this deduplicates before the shuffle."""
    flagged = neighbors.withColumn("seen", F.lit(False)).union(
        visited.withColumn("seen", F.lit(True))
    )
    members = flagged.groupBy("member").agg(F.bool_or("seen").alias("seen"))
    return members.filter(~F.col("seen")).select("member")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to the lowest-ranked node within two hops, as ``into``."""

    def select_lowest_ranked(candidates: DataFrame, group_col: str) -> DataFrame:
        rank = F.xxhash64(F.lit(seed), "into")
        return candidates.groupBy(group_col).agg(F.min_by("into", rank).alias("into"))

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
    one_hop_targets = select_lowest_ranked(
        adjacency.withColumn("into", F.explode(F.array("node", "neighbor"))), "neighbor"
    )
    return select_lowest_ranked(
        lookup_join(adjacency, one_hop_targets, ["neighbor"]), "node"
    )


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, node_col: str, key_source: DataFrame
) -> DataFrame:
    """Replace each merged node in ``node_col`` with its merge target."""
    targets = mapping.select(
        F.col("node").alias(node_col), F.col("into").alias("_target")
    )
    joined = lookup_join(df, targets, [node_col], "left", key_source)
    return joined.withColumn(node_col, F.coalesce("_target", node_col)).drop("_target")
