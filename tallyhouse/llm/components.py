"""Connected components for graphs that consist mostly of small star subgraphs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import Store


def component_labels(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has a neighbor.

    Each iteration contracts the graph by relabeling every node with the lowest-ranked of itself and
    its neighbors, until no edges remain. The first ranks by node id, which resolves every star
    centered on its smallest node. Later ones rank by hash, so long chains take O(log n) iterations.

    Args:
        edges: pairs of integer node ids ``a`` and ``b``.
        checkpoint: materializes an intermediate result to truncate lineage and survive executor loss.
    """
    edges = checkpoint(_normalize_edges(edges))
    label_maps = []
    while not edges.isEmpty():
        rank = (
            F.xxhash64(F.lit(len(label_maps)), "label")
            if label_maps
            else F.col("label")
        )
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, label)"
        )
        labels = checkpoint(
            candidates.groupBy("node").agg(F.min_by("label", rank).alias("label"))
        )
        edges = checkpoint(
            _normalize_edges(
                relabel_nodes(relabel_nodes(edges, labels, "a"), labels, "b")
            )
        )
        label_maps.append(labels)
    if not label_maps:
        return edges.toDF("node", "label")
    return reduce(
        lambda acc, label_map: relabel_nodes(label_map, acc, "label"),
        reversed(label_maps),
    )


def relabel_nodes(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabeled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()
