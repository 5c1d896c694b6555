"""A property graph stored as a vertex table and an edge table.

Vertices are keyed by string identifier and type, and edges by their two endpoints and edge type.
Properties are stored as JSON strings so that different vertex or edge types can share a schema.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import to_json_object
from tallyhouse.operators.joins import lookup_join

VERTEX_KEY = ("identifier", "type")
SUBJECT = ("subject_identifier", "subject_type")
OBJECT = ("object_identifier", "object_type")
EDGE_KEY = (*SUBJECT, *OBJECT, "edge_type")


class Entity(NamedTuple):
    """A vertex type and its ID column."""

    type: str
    id_column: str


def to_vertices(
    df: DataFrame, entity: Entity, properties: Mapping[str, Column]
) -> DataFrame:
    """Convert each row to a vertex."""
    return df.select(
        *_endpoint_columns(entity, VERTEX_KEY),
        to_json_object(properties).alias("properties"),
    )


def to_edges(
    df: DataFrame,
    subject: Entity,
    target: Entity,
    edge_type: Column,
    properties: Mapping[str, Column],
) -> DataFrame:
    """Convert each row to an edge from ``subject`` to ``target``."""
    return df.select(
        *_endpoint_columns(subject, SUBJECT),
        *_endpoint_columns(target, OBJECT),
        edge_type.alias("edge_type"),
        to_json_object(properties).alias("properties"),
    )


def columns_as_properties(*names: str) -> dict[str, Column]:
    """Build a property mapping from the given columns, keyed by column name."""
    return {name: F.col(name) for name in names}


def with_properties(df: DataFrame, schema: str) -> DataFrame:
    """Replace the ``properties`` JSON of vertices or edges with the columns in ``schema``."""
    parsed_df = df.withColumn("properties", F.from_json("properties", schema))
    return parsed_df.select("*", "properties.*").drop("properties")


def join_subjects(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join each edge to its subject (source) vertex on identifier and type.

    Neither side is partitioned by the join key, so adaptive query execution (AQE) can broadcast the
    vertices based on their runtime size, or split partitions skewed by a high-degree vertex.
    """
    return edges.join(
        vertices.withColumnsRenamed(dict(zip(VERTEX_KEY, SUBJECT))), list(SUBJECT)
    )


def summarize_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count rows and dangling edges (those with a missing vertex) per element and type."""
    flagged_edges = edges.select(*EDGE_KEY)
    for join_keys, flag_col in ((SUBJECT, "_has_subject"), (OBJECT, "_has_object")):
        lookup = (
            vertices.select(*VERTEX_KEY)
            .toDF(*join_keys)
            .withColumn(flag_col, F.lit(True))
        )
        flagged_edges = lookup_join(
            flagged_edges, lookup, join_keys, "left", key_source=edges
        )
    is_dangling = F.col("_has_subject").isNull() | F.col("_has_object").isNull()
    elements = (
        flagged_edges.select(F.lit("edge"), "edge_type", is_dangling)
        .union(vertices.select(F.lit("vertex"), "type", F.lit(False)))
        .toDF("element", "type", "_dangling")
    )
    return elements.groupBy("element", "type").agg(
        F.count("*").alias("row_count"), F.count_if("_dangling").alias("dangling")
    )


def _endpoint_columns(entity: Entity, aliases: tuple[str, str]) -> list[Column]:
    identifier = F.col(entity.id_column).cast("string")
    return [identifier.alias(aliases[0]), F.lit(entity.type).alias(aliases[1])]
