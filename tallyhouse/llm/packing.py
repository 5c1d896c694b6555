"""Best-fit packing of tokenized documents into training sequences.

Best-fit decreasing needs only piece lengths, so it runs on their histogram, which has at most one
row per possible length regardless of corpus size. The resulting plan maps the n-th piece of each
length to a slot. Pieces are then ranked within their length and joined to the plan.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.storage import store
from tallyhouse.llm.texts import make_text_udf
from tallyhouse.llm.tokens import ID_TYPE, Encoder, default_tokenizer_file
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.inputs import create_local_dataframe

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
RANK_GROUPS_PER_PARTITION = 4
TOKENIZE_BATCH_BYTES = 5 << 20
PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


class Slots(NamedTuple):
    """Slot assignment for pieces of one ``length`` with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. A null
    or empty text yields one piece containing ``end_id``, and duplicate rows yield duplicate pieces.
    """
    encoder = Encoder(tokenizer_file or default_tokenizer_file())
    end_token = np.array([end_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def split_into_pieces(ids: bytes) -> list[tuple]:
        ends = range(len(ids) // id_size, 0, -capacity)[::-1]
        return [
            (piece, start, end - start, ids[start * id_size : end * id_size])
            for piece, (start, end) in enumerate(zip([0, *ends], ends))
        ]

    def tokenize(texts: list[bytes]) -> list[list[tuple]]:
        return [split_into_pieces(ids + end_token) for ids in encoder.encode(texts)]

    tokenize_udf = make_text_udf(tokenize, PIECES_SCHEMA, TOKENIZE_BATCH_BYTES)
    return documents.select("doc_id", F.inline(tokenize_udf(F.make_valid_utf8("text"))))


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``. ``length`` must be in ``[1, capacity]``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    ordered by row hash, so placement is deterministic. Duplicate rows each get their own slot.
    Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    is_valid_length = F.col("length").between(1, capacity)
    histogram = dict(
        pieces.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = create_local_dataframe(
        pieces.sparkSession, plan_slots(histogram, capacity), Slots._fields
    )
    rank = F.col("rank")
    placed = _rank_pieces(pieces, histogram).join(F.broadcast(plan), "length")
    placed = placed.filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``offsets`` and ``doc_ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = placed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Consecutive sequences with the same layout are filled as a group. Each length adds at most two
    groups, and filling a group at least halves its free space, so the plan has
    ``O(capacity * log(capacity))`` rows regardless of the counts.
    """
    plan: list[Slots] = []
    # (free space, first sequence, sequence count) per group, sorted by ascending free space.
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free, first, available = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(free // length, count - rank)
            used = min(available, (count - rank) // per_seq)
            plan.append(
                Slots(
                    length, rank, rank + used * per_seq, first, per_seq, capacity - free
                )
            )
            rank += used * per_seq
            insort(groups, (free - per_seq * length, first, used))
            if used < available:
                insort(groups, (free, first + used, available - used))
    return plan


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as ``row``, with its ``length`` and 0-based ``rank`` within that length.

    Frequent lengths are salted into multiple groups to avoid skew. There is at most one group per
    length plus a few per partition, which bounds the size of the broadcast tables.
    """
    spark = pieces.sparkSession
    group_size = sum(histogram.values()) / (
        RANK_GROUPS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    splits = [
        (length, math.ceil(count / group_size)) for length, count in histogram.items()
    ]
    salted = (
        pieces.select(
            "length", F.struct("*").alias("row"), F.xxhash64("*").alias("hash")
        )
        .join(
            F.broadcast(create_local_dataframe(spark, splits, ("length", "groups"))),
            "length",
        )
        .withColumn("group", F.pmod("hash", "groups"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    sizes = salted.groupBy("length", "group").count()
    base_ranks = sizes.select(
        "length", "group", (running_total - F.col("count")).alias("earlier")
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("hash")
    )
    return (
        salted.withColumn("within", rank_in_group)
        .join(F.broadcast(base_ranks), ["length", "group"])
        .select("row", "length", (F.col("earlier") + F.col("within") - 1).alias("rank"))
    )
