import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.packing import (
    assemble_sequences,
    place_pieces,
    plan_slots,
    token_pieces,
)
from tallyhouse.session import overridden
from tests.llm.support import assert_ignores_other_columns, make_text
from tests.support import sort_records, collect_rows

EDGE_CASE_FRAGMENTS = [*"  \n\n\t\rab1.,<é中😀\xa0\x85\x1c ", "'s", "<|endoftext|>"]


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    encoder = tokens.Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(20):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(300)
        ]
        encoded = encoder.encode([text.encode() for text in texts])
        assert list(map(as_ids, encoded)) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    expected_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_fit_load = max(
            (load for load in expected_loads if load + length <= 20), default=0
        )
        if best_fit_load:
            expected_loads.remove(best_fit_load)
        expected_loads.append(best_fit_load + length)
    planned_loads = Counter()
    for slots in plan_slots(histogram, 20):
        for rank in range(slots.end_rank - slots.first_rank):
            planned_loads[
                slots.first_sequence + rank // slots.per_sequence
            ] += slots.length
    assert sorted(planned_loads.values()) == sorted(expected_loads)


def test_plan_stays_small_for_trillions_of_tokens():
    rng = random.Random(3)
    histogram = {length: rng.randrange(10**8) + 1 for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 10 * 2048


def test_packs_each_token_of_edge_case_rows_exactly_once(corpus):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    documents = [(i, make_text(i, 3 * i)) for i in range(40)]
    documents += [
        (None, "a"),
        (7, None),
        (7, ""),
        documents[20],
        (50, " a" * 63),
        (51, make_text(1, 30_000)),
    ]
    placed = place_pieces(token_pieces(corpus(documents), capacity=64), capacity=64)

    expected = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, i, bounds[i], ids[bounds[i] : bounds[i + 1]])
            for i in range(len(bounds) - 1)
        ]
    pieces = collect_rows(
        placed, "sequence_id", "offset", "doc_id", "piece", "start", "ids"
    )
    assert sort_records((*row[2:5], as_ids(row[5])) for row in pieces) == sort_records(
        expected
    )

    sequences = collect_rows(assemble_sequences(placed))
    assert [sequence_id for sequence_id, *_ in sequences] == list(range(len(sequences)))
    assert len(sequences) <= sum(len(row[3]) for row in expected) / 64 + 2
    for sequence_id, ids, starts, _ in sequences:
        sequence_pieces = [as_ids(row[5]) for row in pieces if row[0] == sequence_id]
        assert as_ids(ids) == sum(sequence_pieces, []) and len(as_ids(ids)) <= 64
        assert starts == list(accumulate(map(len, sequence_pieces[:-1]), initial=0))


def test_ranks_skewed_piece_length_across_multiple_partitions(spark):
    pieces = spark.range(4000).selectExpr(
        "id AS rank", "5L AS length", "'old' AS sequence_id"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        placed = collect_rows(
            place_pieces(pieces, 10).withColumn("task", F.spark_partition_id())
        )
    assert {row[2:4] for row in placed} == {
        (i, offset) for i in range(2000) for offset in (0, 5)
    }
    assert max(Counter(row[4] for row in placed).values()) < 1300


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_pieces_with_invalid_length(frame, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        place_pieces(frame("length bigint", [(3,), (length,)]), 10)


def test_handles_empty_table_and_ignores_extra_columns(corpus):
    assert (
        collect_rows(assemble_sequences(place_pieces(token_pieces(corpus([]))))) == []
    )
    assert_ignores_other_columns(token_pieces, corpus(["a b", None]))
