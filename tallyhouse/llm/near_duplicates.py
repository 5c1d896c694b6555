"""Near-duplicate document grouping with MinHash LSH and odd sketches.

Exact duplicates collapse into one *node*. Nodes that share a band join the *neighborhood* of the
smallest such node, and only their texts are shuffled, in tiles of bounded size. Each tile filters
candidates by odd sketch, verifies the rest on full shingle sets, and emits a spanning forest
instead of all matching pairs.

A neighborhood too large for one tile is first processed in disjoint tiles, which merges a large
cluster of near duplicates in linear time. Only nodes still outside its largest component are then
compared with all the others, tile by tile. No candidate is dropped, and no task holds more than one
tile in memory.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import component_labels, relabel_nodes
from tallyhouse.llm.minhash import (
    SKETCH_SCHEMA,
    ShingleIndex,
    Similarity,
    as_bitmaps,
    estimate_similarities,
)
from tallyhouse.llm.storage import Store, steps, store
from tallyhouse.llm.tables import distinct_texts, text_key, with_first_text
from tallyhouse.llm.texts import records, make_text_udf

# A tile holds one or two chunks. Small chunks improve parallelism, but a node is replicated for
# every other chunk it is compared with. Beyond SMALL_CHUNK_COUNT chunks, they therefore grow up to
# the per-task limits.
SMALL_CHUNK_NODES = 256
SMALL_CHUNK_COUNT = 16
CHUNK_NODES = 4096
CHUNK_BYTES = 4 << 20
EDGES_PER_BATCH = 10_000


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A group is a connected component of near duplicates. ``component_id`` is its smallest
    ``doc_id``, and rows with that id are marked ``kept``. Null ids sort last, so they are kept only
    if the group has no other id. Rows are grouped by text alone, even when they share an id.
    Null, empty and blank texts have no shingles and remain singletons.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    grouped = _with_groups(documents.select("doc_id", "text"), similarity)
    return grouped.select("row.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the full row with the smallest id in each group of ``near_duplicate_groups``.

    Ties are broken by the smallest JSON representation of the row. Texts without words belong to
    no group and are all retained.
    """
    kept = _with_groups(documents, similarity).filter("kept")
    may_tie = (F.col("n_shingles") > 0) & (F.col("group_rows") > 1)
    deduped = (
        kept.filter(may_tie)
        .groupBy("label")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return kept.filter(~may_tie).select("row.*").union(deduped.select("row.*"))


def _with_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Wrap each document in a ``row`` struct and join its text and group metadata."""
    rows = documents.select(F.struct("*").alias("row"), text_key("text").alias("key"))
    grouped = rows.join(_text_groups(documents, similarity), "key")
    component = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("row.doc_id")
    )
    return grouped.withColumns(
        {"component_id": component, "kept": component.eqNullSafe(F.col("row.doc_id"))}
    )


def _text_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``n_shingles``, ``label``, ``least_id`` and ``group_rows`` for each text ``key``."""
    with steps(documents.sparkSession, "near_duplicates") as save:
        nodes = save(_build_sketch_nodes(documents, similarity))
        members = _build_neighborhoods(nodes, save)
        candidates = nodes.join(members.select("node").distinct(), "node")
        candidates = candidates.select("key", "first_id", "node", "parity")
        texts = save(with_first_text(candidates, documents).dropDuplicates(["node"]))

        labels = save(
            component_labels(
                _find_duplicate_edges(_disjoint_tiles(members), texts, similarity), save
            )
        )
        labeled = relabel_nodes(
            nodes.withColumn("label", F.col("node")), labels, "label"
        )
        oversized = members.filter(F.col("chunks") > 1)
        if not oversized.isEmpty():
            tiles = _remaining_tiles(
                save(relabel_nodes(oversized, labels, "label")), save
            )
            merged_labels = component_labels(
                _find_duplicate_edges(tiles, texts, similarity), save
            )
            labeled = relabel_nodes(labeled, merged_labels, "label")

        labeled = save(
            labeled.select("key", "first_id", "copies", "n_shingles", "label")
        )
        groups = labeled.groupBy("label").agg(
            F.min("first_id").alias("least_id"), F.sum("copies").alias("group_rows")
        )
        return store(
            labeled.drop("first_id", "copies").join(save(groups), "label"),
            "text_groups",
        )


def _build_sketch_nodes(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one node per distinct text, with its sketch and ``weight`` (fraction of a chunk)."""
    size_weight = F.least(F.octet_length("text") / CHUNK_BYTES, F.lit(1))
    nodes = distinct_texts(
        documents,
        sketch=make_text_udf(similarity.sketches, SKETCH_SCHEMA)("text"),
        weight=F.greatest(size_weight, F.lit(1 / CHUNK_NODES)),
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return nodes.select(node_id, "key", "first_id", "copies", "weight", "sketch.*")


def _build_neighborhoods(nodes: DataFrame, save: Store) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` (smallest node) of each shared band; add ``chunks``."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = save(buckets.filter(F.col("size") > 1).drop("size"))
    members = bands.join(shared_buckets, "band").select("pivot", "node").distinct()
    members = save(members.join(nodes.select("node", "weight"), "node"))
    chunk_counts = save(
        members.groupBy("pivot").agg(_chunk_count(F.col("weight")).alias("chunks"))
    )
    return members.join(chunk_counts, "pivot").withColumn("label", F.col("node"))


def _disjoint_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighborhood into single-chunk tiles, replicating the pivot to each."""
    own_chunk = F.array(F.pmod(F.xxhash64("pivot", "node"), "chunks"))
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    chunks = F.when(F.col("node") == F.col("pivot"), all_chunks).otherwise(own_chunk)
    return members.withColumn("chunk", F.explode(chunks)).withColumns(
        {"crowd": F.col("pivot"), "opposite": F.col("chunk")}
    )


def _remaining_tiles(members: DataFrame, save: Store) -> DataFrame:
    """Build tiles comparing each node outside a neighborhood's largest component with all others.

    Neighborhoods with the same largest component overlap heavily, so they share one ``crowd`` key.
    """
    sizes = members.groupBy("pivot", "label").count().groupBy("pivot")
    largest = sizes.agg(
        F.max_by("label", "count").alias("crowd"), F.count("*").alias("labels")
    )
    multi_component = save(largest.filter(F.col("labels") > 1))
    nodes = members.join(multi_component, "pivot").select(
        "crowd", "node", "label", "weight"
    )
    nodes = save(nodes.distinct())
    in_largest = F.col("label") == F.col("crowd")
    weight = F.col("weight")
    chunk_counts = nodes.groupBy("crowd").agg(
        _chunk_count(F.when(~in_largest, weight)).alias("outer"),
        _chunk_count(F.when(in_largest, weight)).alias("inner"),
    )
    outer = F.col("outer")
    inner = F.col("inner")
    node_hash = F.xxhash64("node")
    chunk = F.when(in_largest, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
    )
    return nodes.join(save(chunk_counts), "crowd").select(
        "crowd",
        "node",
        "label",
        chunk.alias("chunk"),
        F.explode(paired_chunks).alias("opposite"),
    )


def _chunk_count(weight: Column) -> Column:
    small_chunks = F.least(
        F.count(weight) / SMALL_CHUNK_NODES, F.lit(SMALL_CHUNK_COUNT)
    )
    return F.ceil(F.greatest(F.sum(weight), small_chunks))


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a minimal set of edges between labels that connects each tile's near duplicates."""

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(records(batches), lambda row: row[:3])
        forests = (
            _spanning_forest(*zip(*(row[3:] for row in rows)), similarity)
            for _, rows in by_tile
        )
        for edges in batched(
            (edge for forest in forests for edge in forest), EDGES_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*edges)), names=["a", "b"])

    tile_key = ["crowd", "low", "high"]
    chunk_pair = {
        "low": F.least("chunk", "opposite"),
        "high": F.greatest("chunk", "opposite"),
    }
    joined = tiles.withColumns(chunk_pair).join(texts, "node")
    joined = joined.select(
        *tile_key, "chunk", "label", "parity", F.col("text").cast("binary")
    )
    partitioned = joined.repartition(*tile_key).sortWithinPartitions(*tile_key, "label")
    return partitioned.mapInArrow(emit_edges, "a bigint, b bigint")


def _spanning_forest(
    chunks: Sequence[int],
    labels: Sequence[int],
    parities: Sequence[bytes],
    texts: Sequence[bytes],
    similarity: Similarity,
) -> set[tuple[int, int]]:
    """Return edges from each label in a tile to the smallest label in its connected component.

    Skips pairs that are already connected and, in a two-chunk tile, pairs from the same chunk.
    """
    chunk = np.array(chunks)
    root = np.array(labels)
    bitmaps = as_bitmaps(parities)
    is_single_chunk = chunk.min() == chunk.max()
    index = None
    for node in range(1, len(labels)):
        to_compare = (root[:node] != root[node]) & (
            is_single_chunk | (chunk[:node] != chunk[node])
        )
        others = np.flatnonzero(to_compare)
        estimates = estimate_similarities(bitmaps[node], bitmaps[others])
        likely_matches = others[estimates >= similarity.least_estimate]
        if len(likely_matches):
            index = index or ShingleIndex(texts, similarity)
            # Verify the best candidate first: a match often connects the node to all the others.
            for candidates in others[[estimates.argmax()]], likely_matches:
                candidates = candidates[root[candidates] != root[node]]
                if len(candidates) and len(
                    matches := index.near_duplicates(node, candidates)
                ):
                    merged_roots = root[np.append(matches, node)]
                    root[np.isin(root, merged_roots)] = merged_roots.min()
    return {edge for edge in zip(labels, root.tolist()) if edge[0] != edge[1]}
