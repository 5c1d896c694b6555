"""Corpus fixtures: a document factory, and directories of dirty and empty tables."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, TABLES

# Dummy token for tests, not a real credential.
FAKE_SECRET = f' token = "{"0a1b" * 10}"'


@pytest.fixture(scope="session")
def corpus(frame):
    """Build a documents DataFrame from texts (with IDs from 0) or ``(doc_id, text)`` pairs."""

    def create_corpus(texts):
        rows = [
            doc if isinstance(doc, tuple) else (i, doc) for i, doc in enumerate(texts)
        ]
        return frame(DOCUMENTS_SCHEMA, rows).repartition(3)

    return create_corpus


@pytest.fixture(scope="session")
def rough_corpus_dir(data_root, tmp_path_factory):
    """Copy the smallest sample corpus, adding fake secrets, duplicates and nulls in all columns."""
    output_dir = tmp_path_factory.mktemp("rough_corpus")
    rng = np.random.default_rng(11)
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        if name == "documents":
            suffixes = pa.array(
                np.where(rng.random(len(table)) < 0.05, FAKE_SECRET, "")
            )
            texts = pc.binary_join_element_wise(
                table["text"].cast(pa.string()), suffixes, ""
            )
            table = table.set_column(table.column_names.index("text"), "text", texts)
        table = pa.concat_tables([table, table.filter(rng.random(len(table)) < 0.15)])
        columns_with_nulls = [
            pc.if_else(rng.random(len(table)) < 0.04, None, column)
            for column in table.columns
        ]
        pq.write_table(
            pa.table(columns_with_nulls, names=table.column_names),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), output_dir / f"{name}.parquet")
    return str(output_dir)
