import random
import re
import zlib

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse import cli
from tallyhouse.llm import reports, reports_sql
from tallyhouse.llm.__main__ import COMMANDS
from tallyhouse.llm.tables import read_table
from tests.llm.support import (
    assert_matches_corpus_sql,
    find_repeats_brute_force,
    sha256,
    get_tokenizer_path,
)
from tests.support import sort_records, query_name, collect_rows

REPORTS = [
    reports.benchmark_overlap,
    reports.pseudonymized_texts,
    reports.quality_scores,
    reports.license_notices,
    reports.secret_spans,
    reports.packing_plan,
    reports.duplicate_groups,
    reports.repeated_passages,
    reports.token_round_trip,
]


@pytest.fixture(scope="module")
def documents(spark, rough_corpus_dir):
    return collect_rows(
        read_table(spark, rough_corpus_dir, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.benchmark_overlap, reports_sql.BENCHMARK_OVERLAP),
        (reports.duplicate_groups, reports_sql.DUPLICATE_GROUPS),
        (reports.benchmark_search, reports_sql.BENCHMARK_SEARCH),
    ],
    ids=query_name,
)
def test_matches_sql(spark, rough_corpus_dir, report, statement):
    assert_matches_corpus_sql(
        report(spark, rough_corpus_dir), statement, rough_corpus_dir
    )


@pytest.mark.parametrize("report", REPORTS, ids=query_name)
def test_every_row_is_reported(
    spark, rough_corpus_dir, empty_corpus_dir, documents, report
):
    result = report(spark, rough_corpus_dir)
    empty_result = report(spark, empty_corpus_dir)
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()
    per_document = result.filter("piece = 0") if "piece" in result.columns else result
    assert [row[0] for row in collect_rows(per_document)] == [
        doc_id for doc_id, _ in documents
    ]


def test_quality_model_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    scores = collect_rows(reports.quality_scores(spark, sample_dir))
    assert all(
        is_held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        for i, is_held_out, _, _ in scores
    )
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scores if is_held_out
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    for quality in (0, 1):
        ids = set(labels.filter(pc.field("quality") == quality)["doc_id"].to_pylist())
        is_correct = [held_out[doc_id] == quality for doc_id in ids & held_out.keys()]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0

    pq.write_table(
        labels.filter(~pc.field("doc_id").isin(held_out)), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_rows(reports.quality_scores(spark, str(tmp_path))) == scores


def test_secret_spans_match_reference_regex(spark, rough_corpus_dir, documents):
    prefix, expected = 'token = "', []
    for doc_id, text in documents:
        token_spans = [
            match.span() for match in re.finditer("[0-9a-f]{24,}", text or "")
        ]
        spans_csv = ",".join(
            f"assign:{a - len(prefix)}:{b},hex:{a}:{b}" for a, b in token_spans
        )
        expected.append(
            (
                doc_id,
                len(token_spans),
                0,
                len(token_spans),
                sha256(spans_csv),
                spans_csv,
            )
        )
    assert any(row[1] for row in expected)
    assert collect_rows(reports.secret_spans(spark, rough_corpus_dir)) == sort_records(
        expected
    )


def test_secret_counts_match_reference_regex_for_each_pattern(spark, corpus, tmp_path):
    # Synthetic test data, not real credentials.
    fragments = ["Token", "api_KEY", "passwd", '"', "'", " ", "=", ": ", "😀"]
    fragments += ["AKIA", "X7" * 8, "0a1b" * 3]
    assignment = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    patterns = {
        "assign": (f"(?ai){assignment}([a-z0-9+/_.=-]+)", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rng, expected = random.Random(13), []
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    for doc_id, text in enumerate(texts):
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in patterns.items()
        ]
        spans = sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        spans_csv = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (doc_id, *map(len, spans_by_kind), sha256(spans_csv), spans_csv)
        )
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(reports.secret_spans(spark, str(tmp_path))) == expected
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))


def test_assignment_span_starts_at_keyword(spark, corpus, tmp_path):
    # Synthetic test data, not real credentials.
    texts = ['😀 my_API_Key" : "hunter22"', f"{'0' * 23}apikey=abcdef"]
    expected_spans = "assign:5:25", "hex:0:24,assign:23:36"
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(reports.secret_spans(spark, str(tmp_path))) == [
        (0, 1, 0, 0, sha256(expected_spans[0]), expected_spans[0]),
        (1, 1, 0, 1, sha256(expected_spans[1]), expected_spans[1]),
    ]


def test_token_digests_match_reference_tokenizer(spark, rough_corpus_dir, documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in documents:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids, False))
        expected.append((doc_id, len(ids), *digests))
    assert collect_rows(
        reports.token_round_trip(spark, rough_corpus_dir)
    ) == sort_records(expected)


def test_piece_checksums_match_reference_tokenizer(spark, rough_corpus_dir, documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    plan = reports.packing_plan(spark, rough_corpus_dir)
    assert collect_rows(
        plan, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_records(expected)


def test_removed_bytes_match_brute_force(spark, rough_corpus_dir, documents):
    texts = [text or "" for _, text in documents]
    long_repeats, short_repeats = (
        find_repeats_brute_force(texts, length, keep_first=False)
        for length in (400, 200)
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(retained),
            size - len(unflagged),
        )
        for (doc_id, _), (_, size, spans, retained), (*_, unflagged) in zip(
            documents, long_repeats, short_repeats
        )
    ]
    assert collect_rows(
        reports.repeated_passages(spark, rough_corpus_dir)
    ) == sort_records(expected)
    assert any(row[2] == 0 < row[5] for row in expected)


def test_license_notice_counts_match_reference_regex(
    spark, rough_corpus_dir, documents
):
    notice_pattern = re.compile("(?i)(licensed|released) under|all rights reserved")
    expected = [
        (doc_id, len(notice_pattern.findall(text or ""))) for doc_id, text in documents
    ]
    actual = collect_rows(
        reports.license_notices(spark, rough_corpus_dir), "doc_id", "n_notices"
    )
    assert actual == sort_records(expected) and any(count for _, count in actual)


def test_pseudonymization_replaces_pii_and_preserves_other_text(
    spark, rough_corpus_dir, documents
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|(?:\d+\.){3}\d+|\(\d{3}\) \d{3}-\d{4}"
    )

    def extract_and_mask_pii(rows):
        values = {
            value for _, text in rows for value in pii_pattern.findall(text or "")
        }
        return values, sort_records(
            (i, text and pii_pattern.sub("*", text)) for i, text in rows
        )

    original_pii, masked_input = extract_and_mask_pii(documents)
    pseudonyms, masked_output = extract_and_mask_pii(
        collect_rows(
            reports.pseudonymized_texts(spark, rough_corpus_dir), "doc_id", "text"
        )
    )
    assert len(pseudonyms - original_pii) == len(original_pii) > 0
    assert masked_output == masked_input


def test_cli_runs_step(spark, rough_corpus_dir, documents, location):
    options = [
        "--documents",
        f"{rough_corpus_dir}/documents.parquet",
        "--output",
        location,
    ]
    cli.main(["redact_secrets", *options, "--placeholder", "(gone)"], COMMANDS)
    redacted = collect_rows(spark.read.parquet(location), "text")
    assert len(redacted) == len(documents) and any(
        "(gone)" in str(row) for row in redacted
    )


def test_cli_accepts_rule_fields_as_options(spark, corpus, location):
    corpus(["no no no way"]).createOrReplaceTempView("stutters")
    options = [
        "--documents",
        "table:stutters",
        "--min-words",
        "3",
        "--min-repeats",
        "3",
    ]
    cli.main(["collapse_runs", *options, "--output", location], COMMANDS)
    assert collect_rows(spark.read.parquet(location)) == [(0, "no way")]
