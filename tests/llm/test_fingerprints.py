import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    filter_paragraphs_by_digest,
)
from tests.llm.support import assert_ignores_other_columns, make_text
from tests.support import get_physical_plan, collect_rows

VERSIONS_SCHEMA = "id int, old string, new string"


def numbered_lines(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def changes(versions):
    diff_df = versions.withColumn(
        "change", compare_versions(F.col("old"), F.col("new"))
    )
    return diff_df.select(
        "id",
        filter_paragraphs_by_digest("old", F.col("change.removed")).alias("removed"),
        filter_paragraphs_by_digest("new", F.col("change.added")).alias("added"),
        "change.likeness",
        "change.width",
    )


def test_peeling_recovers_exact_paragraph_diff(frame):
    rng = random.Random(6)
    pairs = [
        [set(rng.sample(range(size), rng.randrange(1, size))) for _ in "ab"]
        for size in [3, 10, 30, 60, 300] * 20
    ]
    versions = frame(
        VERSIONS_SCHEMA,
        [(i, *map(numbered_lines, pair)) for i, pair in enumerate(pairs)],
    )
    actual = collect_rows(changes(versions))
    for (old, new), (_, removed, added, similarity, _) in zip(
        pairs, actual, strict=True
    ):
        assert sorted(removed) == sorted(numbered_lines(old - new).splitlines())
        assert sorted(added) == sorted(numbered_lines(new - old).splitlines())
        assert similarity == pytest.approx(len(old & new) / len(old | new))
    assert {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH, 16 * DEFAULT_WIDTH} <= {
        row[4] for row in actual
    }


def test_compact_fingerprints_of_long_texts_decode_only_small_diffs(frame):
    old = numbered_lines(range(30_000))
    minor_edit = numbered_lines(range(2, 30_001))
    major_edit = numbered_lines(range(9000, 31_000))
    versions = frame(VERSIONS_SCHEMA, [(1, old, minor_edit), (2, old, major_edit)])
    fingerprints_df = versions.select(
        "id", fingerprint("old").alias("a"), fingerprint("new").alias("b")
    )
    comparison = compare_fingerprints(F.col("a"), F.col("b"))
    actual = collect_rows(
        fingerprints_df.select("id", F.length("a") < 2000, comparison.likeness)
    )
    assert actual == [(1, True, 29_998 / 30_001), (2, True, None)]
    retried_df = versions.select(compare_versions(F.col("old"), F.col("new")).likeness)
    assert collect_rows(retried_df) == [(21_000 / 31_000,), (29_998 / 30_001,)]


def test_edit_in_long_line_affects_only_changed_segments(frame):
    sentences = [f"{make_text(seed, 30)}." for seed in range(4)]
    versions = frame(
        VERSIONS_SCHEMA, [(1, " ".join(sentences[:3]), " ".join(sentences[1:]))]
    )
    assert collect_rows(changes(versions)) == [
        (1, sentences[:1], sentences[3:], 0.5, DEFAULT_WIDTH)
    ]


def test_compare_fingerprints_returns_null_for_mismatched_widths(frame):
    is_null = compare_fingerprints(fingerprint("old"), fingerprint("new", 64)).isNull()
    assert collect_rows(frame(VERSIONS_SCHEMA, [(1, "a", "a")]).select(is_null)) == [
        (True,)
    ]


def test_handles_edge_case_rows(frame):
    versions = frame(
        VERSIONS_SCHEMA,
        [(None, None, " \n"), (1, "", "é"), (1, "", "é"), (2, "a\nb\n\na", " b \r\na")],
    )
    assert collect_rows(changes(versions)) == [
        (None, [], [], 1, DEFAULT_WIDTH),
        *[(1, [], ["é"], 0, DEFAULT_WIDTH)] * 2,
        (2, [], [], 1, DEFAULT_WIDTH),
    ]
    equality_df = versions.select("id", fingerprint("old") == fingerprint("new"))
    assert collect_rows(equality_df) == [
        (None, True),
        (1, False),
        (1, False),
        (2, True),
    ]
    assert collect_rows(changes(frame(VERSIONS_SCHEMA))) == []
    assert_ignores_other_columns(changes, versions)


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        changes(spark.range(9).selectExpr("id", "hex(id) old", "bin(id) new"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
