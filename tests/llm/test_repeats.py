import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import repeats
from tallyhouse.llm.repeats import remove_repeats
from tests.llm.support import (
    find_repeats_brute_force,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_rows


def collect_repeat_results(documents, *args, **kwargs):
    result = remove_repeats(documents, *args, **kwargs)
    return collect_rows(result, "doc_id", "n_bytes", "spans", "kept")


def make_edge_case_texts():
    rng = random.Random(4)
    passages = [make_text(i, 12)[: rng.randrange(20, 90)] for i in range(8)] + [
        "é" * 30,
        "ab" * 170,
    ]
    texts = [
        "".join(
            rng.choice([*passages, make_text(rng.random(), 3)]) for _ in range(i % 7)
        )
        for i in range(80)
    ]
    return [*texts, "\0" * 700, "\0" * 40, "z" * 41, "y" * 40, texts[5], texts[13]]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 2000])
def test_repeats_match_brute_force(corpus, monkeypatch, keep_first, anchor_bytes):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", anchor_bytes)
    texts = make_edge_case_texts()
    assert collect_repeat_results(
        corpus(texts), 40, keep_first
    ) == find_repeats_brute_force(texts, 40, keep_first)


def test_repeats_require_400_bytes_and_respect_document_boundaries(corpus):
    long, short, split = (
        make_text(seed, 60)[:size] for seed, size in [(1, 400), (2, 399), (3, 400)]
    )
    texts = [f"<{long}>", f"[{long}]", f"<{short}>", f"[{short}]", split]
    texts += [
        make_text(4, 60) + split[:200],
        split[200:] + make_text(5, 60),
        make_text(6, 150_000) + long,
    ]
    actual = collect_repeat_results(
        corpus(texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    end = len(texts[-1])
    assert [row[2] for row in actual] == [
        [],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [],
        [(end - 400, end)],
    ]
    assert actual[1][3] == b"[]"


def make_near_duplicates(count):
    rng, original = random.Random(count), words(1, 50)
    edit_positions = enumerate(rng.choices(range(len(original)), k=count))
    return [
        " ".join([*original[:pos], hex(i), *original[pos + 1 :]])
        for i, pos in edit_positions
    ]


def test_refines_near_duplicates_once_per_distinct_segment(corpus, monkeypatch):
    def record_level_stats(segments, *args):
        level_stats.append(segments.agg(F.count("*"), F.sum("size")).first())
        return repeated_spans(segments, *args)

    level_stats = []
    repeated_spans = repeats._repeated_spans
    texts = make_near_duplicates(6000)
    monkeypatch.setattr(repeats, "_repeated_spans", record_level_stats)
    assert collect_repeat_results(
        corpus(texts), 100, False
    ) == find_repeats_brute_force(texts, 100, False)
    (coarse_rows, coarse_bytes), *finer_levels = level_stats
    assert 0 < sum(count for count, _ in finer_levels) < 3 * coarse_rows
    assert sum(size for _, size in finer_levels) < 3 * coarse_bytes


def test_handles_edge_case_rows(corpus):
    documents = corpus(
        [(None, "abcde"), (1, None), (1, ""), (2, "abcde"), *[(3, "vwxyz")] * 2]
    )
    empty_text_rows = [(1, 0, [], b"")] * 2
    assert collect_repeat_results(with_clashing_columns(documents), 4) == [
        (None, 5, [(0, 5)], b""),
        *empty_text_rows,
        (2, 5, [], b"abcde"),
        *[(3, 5, [], b"vwxyz")] * 2,
    ]
    assert [
        row[3] for row in collect_repeat_results(documents, 4, keep_first=False)
    ] == [b""] * 6


def test_partial_utf8_character_is_preserved_in_bytes_and_replaced_in_text(corpus):
    result = remove_repeats(corpus(["abcé", "abcè!"]), 4)
    assert collect_rows(result, "doc_id", "kept", "text")[1] == (1, b"\xa8!", "�!")


def test_empty_table(corpus):
    assert collect_repeat_results(corpus([])) == []
