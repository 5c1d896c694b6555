import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import (
    benchmark_matches,
    count_covered_words,
    drop_contaminated,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_ignores_other_columns,
    assert_preserves_extra_columns,
    make_text,
    words,
)
from tests.support import sort_records, get_physical_plan, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matches_brute_force(text, items, window_size):
    """Find maximal matches by extending each pair of positions that cannot be extended left."""
    matches, doc_words = set(), split(text)
    for item_id, item_text in items:
        item_words = split(item_text)
        for i in range(len(doc_words)):
            for j in range(len(item_words)):
                length = 0
                while (
                    doc_words[i + length : i + length + 1]
                    == item_words[j + length : j + length + 1]
                    != []
                ):
                    length += 1
                extends_left = i and j and doc_words[i - 1] == item_words[j - 1]
                if length >= min(window_size, len(item_words)) and not extends_left:
                    matches.add(
                        (i, length, None if item_id is None else str(item_id), j)
                    )
    return sort_records(matches)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_all_maximal_matches_regardless_of_block_size(frame, corpus, block_bytes):
    rng = random.Random(1)

    def generate_text(word_limit):
        vocabulary = ["a", "A", "b,", "é", "É", "c-a", "9"]
        return " ".join(rng.choices(vocabulary, k=rng.randrange(word_limit)))

    items = [
        *((i % 9, generate_text(14)) for i in range(12)),
        (None, "b a b a"),
        (20, None),
        (21, "?!"),
    ]
    items.append(items[0])
    documents = [
        *enumerate(generate_text(60) for _ in range(60)),
        (None, "b a b a"),
        (3, None),
        (3, ""),
    ]
    documents.append(documents[1])
    matches_df = benchmark_matches(
        corpus(documents), frame(BENCHMARK_SCHEMA, items), 4, block_bytes
    )
    expected = []
    for doc_id, doc_text in documents:
        matches = find_matches_brute_force(doc_text, items, 4)
        covered_positions = {
            pos
            for start, length, _, _ in matches
            for pos in range(start, start + length)
        }
        expected.append((doc_id, len(split(doc_text)), matches, len(covered_positions)))
    assert collect_rows(
        matches_df.withColumn("hit", count_covered_words(F.col("matches")))
    ) == sort_records(expected)


def test_contamination_threshold_is_ten_words(frame, corpus):
    item_words = words(1, 30)
    benchmark = frame(
        BENCHMARK_SCHEMA, [(7, " ".join(item_words)), (8, "Short question?")]
    )
    documents = corpus(
        [
            " ".join(item_words[5:15]).upper(),
            " ".join(item_words[5:14]),
            " ".join(item_words[14:20]),
            "a short, question",
            "short and question",
            None,
            "",
        ]
    ).coalesce(1)
    assert collect_rows(drop_contaminated(documents, benchmark), "doc_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_finds_match_at_end_of_long_document(frame, corpus):
    item_text = make_text(1, 40)
    documents = corpus([f"{make_text(2, 1000) + ' ' :<8000}" * 700 + item_text])
    matches_df = benchmark_matches(
        documents, frame(BENCHMARK_SCHEMA, [(5, f"intro {item_text}")])
    )
    assert collect_rows(matches_df) == [(0, 700_040, [(700_000, 40, "5", 1)])]


def test_empty_tables(frame, corpus):
    assert collect_rows(
        benchmark_matches(corpus(["a b"]), frame(BENCHMARK_SCHEMA))
    ) == [(0, 2, [])]
    assert (
        collect_rows(benchmark_matches(corpus([]), frame(BENCHMARK_SCHEMA, [(1, "a")])))
        == []
    )


def test_handles_extra_columns(frame, corpus):
    documents = corpus(["a b", "c", None])
    benchmark = frame(BENCHMARK_SCHEMA, [(1, "b")])
    assert_preserves_extra_columns(
        lambda df: drop_contaminated(df, benchmark), documents
    )
    assert_ignores_other_columns(lambda df: benchmark_matches(df, benchmark), documents)
    assert_ignores_other_columns(lambda df: benchmark_matches(documents, df), benchmark)


def test_plan_has_single_udf_pass_and_no_shuffle(spark, frame, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(
        drop_contaminated(documents, frame(BENCHMARK_SCHEMA, [(1, "b")]))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_multi_block_benchmark_is_not_collected_to_driver(frame, monkeypatch):
    items = [(item_id, make_text(item_id, 12)) for item_id in range(40)]
    documents = frame(DOCUMENTS_SCHEMA, items)
    benchmark = frame(BENCHMARK_SCHEMA, items)
    with monkeypatch.context() as patch:
        for method_name in "toLocalIterator", "collect", "toArrow", "toPandas":
            patch.setattr(
                type(benchmark),
                method_name,
                lambda *_: pytest.fail("rows were gathered"),
            )
        matches_df = benchmark_matches(documents, benchmark, block_bytes=300)
    plan = get_physical_plan(matches_df)
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert collect_rows(matches_df) == sort_records(
        (item_id, 12, [(0, 12, str(item_id), 0)]) for item_id in range(40)
    )
