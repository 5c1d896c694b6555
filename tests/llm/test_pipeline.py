import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokens import default_tokenizer_file
from tallyhouse.workspace import materialize
from tests.llm.support import with_clashing_columns
from tests.support import sort_records, collect_rows


@pytest.fixture(scope="module")
def tables(spark, rough_corpus_dir, tmp_path_factory):
    """Return the raw documents with extra columns, followed by each stage's output."""
    output_dir = tmp_path_factory.mktemp("stages")
    tables = [with_clashing_columns(read_table(spark, rough_corpus_dir, "documents"))]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            materialize(
                stage(spark, tables[-1], rough_corpus_dir), str(output_dir / name)
            )
        )
    return tables


def test_cleaning_stages_preserve_schema_and_filter_or_redact_rows(tables):
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduplicated, decontaminated, redacted = (
        collect_rows(table) for table in tables[:-1]
    )
    assert set(raw) > set(filtered) > set(deduplicated) > set(decontaminated)
    assert len(redacted) == len(decontaminated) > len(raw) / 2
    texts = [row[1] for row in deduplicated if row[1]]
    assert len(set(texts)) == len(texts)
    changed_rows = set(redacted) - set(decontaminated)
    assert changed_rows and all("[SECRET]" in row[1] for row in changed_rows)


def test_packed_tokens_match_cleaned_documents(spark, rough_corpus_dir, tables):
    packed = corpus_pipeline.run(spark, rough_corpus_dir)
    assert collect_rows(packed) == collect_rows(tables[-1])
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = [
        (doc_id, *token)
        for doc_id, text in collect_rows(tables[-2], "doc_id", "text")
        for token in enumerate([*tokenizer.encode(text or "").ids, 0])
    ]
    actual = [
        (doc_id, *token)
        for doc_id, start, ids in collect_rows(packed, "doc_id", "start", "ids")
        for token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
    ]
    assert sort_records(actual) == sort_records(expected)


def test_long_clean_text_passes_all_stages_without_truncation(
    spark, corpus, empty_corpus_dir
):
    docs = corpus([" a" * 1_000_000])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, empty_corpus_dir)
    assert collect_rows(
        docs.selectExpr("sum(length)", "count(DISTINCT sequence_id)")
    ) == [(1_000_001, 489)]


def test_empty_tables(spark, empty_corpus_dir):
    assert collect_rows(corpus_pipeline.run(spark, empty_corpus_dir)) == []
