"""Batch BM25 ranking that reuses partial scores across queries.

The first scan computes corpus statistics and the document frequency of each query term. Weighted
queries are split into blocks, and the term sets shared within each block are mined into a graph.
In the second scan, each task indexes its documents shard by shard, computes a partial score per
node and document, and sums these along the graph. Only term counts and each shard's top hits are
shuffled, so even a term that appears in every document causes no task skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.sharing import build_sharing_graph
from tallyhouse.llm.storage import Store, load, steps, store_for_tasks
from tallyhouse.llm.tables import coalesce_text
from tallyhouse.llm.texts import (
    NON_ALPHANUMERIC,
    batch_by_weight,
    limit_arrow_batches,
    concat_ranges,
    records,
    split_words,
    make_text_udf,
)

SHARD_BYTES = 8 << 20
ACCUMULATOR_CELLS = 1 << 22

# Maximum terms per query block, unless a single query exceeds it. Each query counts as at least
# ``QUERY_TERMS`` terms, which also caps the number of queries per block.
BLOCK_TERMS = 1 << 16
QUERY_TERMS = 32

# Number of groups in which a query's hits from all tasks are pre-merged before the final merge.
MERGE_GROUPS = 256

# Sentinel term for corpus-wide counts. Real terms are never empty, so it cannot collide.
ANY_TERM = b""


@dataclass(frozen=True)
class Scoring:
    """BM25 with integer arithmetic, so scores do not depend on summation order.

    A term that appears in ``df`` of the ``N`` documents with at least one term has the weight
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. With term frequency ``tf``, it contributes
    its weight times ``10**9 * tf // (1000 * tf + saturation * m)``, where the length normalization
    factor ``m`` is 100 for a document of average length.

    Attributes:
        saturation: BM25's k1 in tenths.
        length_percent: BM25's b in percent, i.e. the share of ``m`` that scales with length.
    """

    saturation: int = 20
    length_percent: int = 50

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "saturation must not be negative, and length_percent from 0 to 100"
            )

    def damping(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return ``saturation * m`` per document. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            self.length_percent
            * n_documents
            * doc_lengths.astype(object)
            // max(n_terms, 1)
        )
        return self.saturation * (
            100 - self.length_percent + relative_lengths.astype(np.int64)
        )


def rank_documents(
    documents: DataFrame, queries: DataFrame, k: int = 50, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Text is tokenized on non-alphanumeric ASCII characters, and A-Z are lowercased. Terms are
    deduplicated within each query. Only positive scores are returned, with ties broken by
    ascending ``doc_id``, nulls last.

    Null and empty texts have no terms, so they never match and are excluded from the document
    count. Duplicate documents are counted and ranked separately. Rows of ``queries`` (``item_id``,
    ``text``) with the same ID, including null, are combined into one query.
    Long texts are not truncated, empty input returns no rows, and extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limit_arrow_batches()
    texts = documents.select(
        "doc_id", coalesce_text("text").cast("binary").alias("text")
    )
    with steps(documents.sparkSession, "search") as save:
        query_terms = save(_extract_query_terms(queries))
        term_counts = save(_term_counts(texts, query_terms, save))
        totals = (
            term_counts.where(F.col("term") == ANY_TERM)
            .select("documents", "uses")
            .first()
        )
        n_documents, n_terms = totals or (0, 0)
        graph_files = _store_query_graphs(
            save(_weight_queries(query_terms, term_counts, n_documents))
        )
    damping = partial(scoring.damping, n_documents=n_documents, n_terms=n_terms)
    hits_schema = StructType([queries.schema["item_id"], texts.schema["doc_id"]]).add(
        "score", "long"
    )
    search = partial(_search_shards, files=graph_files, damping=damping, k=k)
    return _merge_hits(texts.mapInArrow(search, hits_schema.toNullable()), k)


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(texts: list[bytes]) -> pa.ListArray:
        words = split_words(texts, NON_ALPHANUMERIC)
        return pa.ListArray.from_arrays(words.bounds, words.values.cast(pa.binary()))

    terms = make_text_udf(tokenize, "array<binary>")("text")
    return queries.select("item_id", F.explode(terms).alias("term")).distinct()


def _term_counts(texts: DataFrame, query_terms: DataFrame, save: Store) -> DataFrame:
    """Count ``documents`` and occurrences (``uses``) for ``ANY_TERM`` and each query term found."""

    def count_shard_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (shard.term_counts() for shard in _build_shards(batches))

    any_term = texts.sparkSession.range(1).select(F.lit(ANY_TERM))
    vocabulary = save(query_terms.select("term").union(any_term).distinct())
    shard_counts = texts.mapInArrow(
        count_shard_terms, "term binary, documents bigint, uses bigint"
    )
    sums = (F.sum(name).alias(name) for name in ("documents", "uses"))
    return shard_counts.join(vocabulary, "term", "left_semi").groupBy("term").agg(*sums)


def _weight_queries(
    query_terms: DataFrame, term_counts: DataFrame, n_documents: int
) -> DataFrame:
    """Build a map of IDF ``weights`` per ``item_id``, omitting terms that cannot affect a score."""
    idf = F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * F.col("documents") + 1)))
    weights = term_counts.select("term", idf.alias("weight")).where("weight > 0")
    weight_map = F.map_from_entries(F.collect_list(F.struct("term", "weight")))
    return (
        query_terms.join(weights, "term")
        .groupBy("item_id")
        .agg(weight_map.alias("weights"))
    )


def _store_query_graphs(queries: DataFrame) -> list[str]:
    """Build the sharing graph for each query block and store it for tasks to load."""
    schema = StructType.fromDDL(
        f"""item_ids array<{queries.schema["item_id"].dataType.simpleString()}>,
        terms array<array<binary>>, weights array<bigint>, parts array<array<int>>"""
    )
    arrow_schema = to_arrow_schema(schema)

    def build_graphs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_queries = (
            (item_id, dict(weights)) for item_id, weights in records(batches)
        )
        for block in batch_by_weight(
            weighted_queries, BLOCK_TERMS, lambda query: max(len(query[1]), QUERY_TERMS)
        ):
            item_ids, weights = zip(*block)
            terms, children = zip(*build_sharing_graph(weights))
            weight_by_term = {
                term: weight for query in weights for term, weight in query.items()
            }
            flat_weights = [
                weight_by_term[term] for node_terms in terms for term in node_terms
            ]
            yield pa.record_batch(
                [[item_ids], [terms], [flat_weights], [children]], schema=arrow_schema
            )

    total_terms = queries.agg(
        F.sum(F.greatest(F.size("weights"), F.lit(QUERY_TERMS)))
    ).first()[0]
    repartitioned = queries.repartition(ceil((total_terms or 1) / BLOCK_TERMS))
    return store_for_tasks(
        repartitioned.mapInArrow(build_graphs, schema), "query_graphs"
    )


def _merge_hits(hits: DataFrame, k: int) -> DataFrame:
    def select_top_k(rows: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return rows.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )

    salted = hits.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
    ranked = select_top_k(select_top_k(salted, "item_id", "group"), "item_id")
    return ranked.select("item_id", "rank", "doc_id", "score")


class _Shard:
    """An inverted index over a batch of documents, indexed in ``doc_id`` order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("doc_id")
        words = split_words(rows["text"].to_pylist(), NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self.ids = rows["doc_id"].combine_chunks()
        self.lengths = words.counts
        self.terms = encoded.dictionary.cast(pa.binary())
        # Encode each posting as term ID * document count + document index.
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        occurrences = term_ids * len(rows) + np.repeat(
            np.arange(len(rows)), self.lengths
        )
        self._postings, self._frequencies = np.unique(occurrences, return_counts=True)

    def term_counts(self) -> pa.RecordBatch:
        term_ids = self._postings // len(self.ids)
        occurrence_counts = np.bincount(term_ids, self._frequencies).astype(np.int64)
        return pa.record_batch(
            {
                "term": pa.concat_arrays([self.terms, pa.array([ANY_TERM])]),
                "documents": np.r_[
                    np.bincount(term_ids), np.count_nonzero(self.lengths)
                ],
                "uses": np.r_[occurrence_counts, self.lengths.sum()],
            }
        )

    def postings(
        self, term_ids: np.ndarray, documents: range
    ) -> tuple[np.ndarray, ...]:
        """Look up each term's postings within the ``documents`` range.

        Returns the posting count per term, and each posting's document index and term frequency.
        """
        starts = self._postings.searchsorted(term_ids * len(self.ids) + documents.start)
        counts = (
            self._postings.searchsorted(term_ids * len(self.ids) + documents.stop)
            - starts
        )
        indices = concat_ranges(starts, counts)
        return (
            counts,
            self._postings[indices] % len(self.ids),
            self._frequencies[indices],
        )


class _QueryGraph:
    """The sharing graph for a query block. The final nodes correspond to ``item_ids``."""

    def __init__(self, record: pa.StructScalar):
        terms = record["terms"].values
        self.item_ids = record["item_ids"].values
        self._parts = record["parts"].as_py()
        self._terms = terms.flatten()
        self._nodes = terms.value_parent_indices().to_numpy()
        self._weights = record["weights"].values.to_numpy()

    def best_hits(self, shard: _Shard, damping: np.ndarray, k: int) -> pa.RecordBatch:
        """Return the top ``k`` documents per query, scoring in chunks to bound accumulator size."""
        term_ids = (
            pc.index_in(self._terms, shard.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        doc_range = range(len(shard.ids))
        chunk_size = max(ACCUMULATOR_CELLS // len(self._parts), 1)
        hits = np.empty((3, 0), np.int64)
        for start in doc_range[::chunk_size]:
            scores = self._scores(
                shard, term_ids, doc_range[start : start + chunk_size], damping
            )
            kth = max(scores.shape[1] - k, 0)
            thresholds = np.maximum(np.partition(scores, kth)[:, [kth]], 1)
            query_indices, doc_indices = np.nonzero(scores >= thresholds)
            candidates = (
                query_indices,
                start + doc_indices,
                scores[query_indices, doc_indices],
            )
            hits = _top_k_hits(np.hstack([hits, candidates]), k)
        columns = [self.item_ids.take(hits[0]), shard.ids.take(hits[1]), hits[2]]
        return pa.record_batch(columns, ["item_id", "doc_id", "score"])

    def _scores(
        self, shard: _Shard, term_ids: np.ndarray, documents: range, damping: np.ndarray
    ) -> np.ndarray:
        """Compute the score matrix, with one row per query and one column per document."""
        counts, doc_indices, frequencies = shard.postings(term_ids, documents)
        impacts = 10**9 * frequencies // (1000 * frequencies + damping[doc_indices])
        flat_indices = (
            np.repeat(self._nodes, counts) * len(documents)
            + doc_indices
            - documents.start
        )
        node_scores = np.zeros((len(self._parts), len(documents)), np.int64)
        np.add.at(
            node_scores.ravel(),
            flat_indices,
            np.repeat(self._weights, counts) * impacts,
        )
        for accumulator, children in zip(node_scores, self._parts):
            for child in children:
                accumulator += node_scores[child]
        return node_scores[-len(self.item_ids) :]


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[_Shard]:
    for shard_batches in batch_by_weight(
        filter(len, batches), SHARD_BYTES, lambda batch: batch.nbytes
    ):
        yield _Shard(pa.Table.from_batches(shard_batches))


def _search_shards(
    batches: Iterable[pa.RecordBatch], files: list[str], damping: partial, k: int
) -> Iterator[pa.RecordBatch]:
    @lru_cache(1)
    def load_graphs(file: str) -> list[_QueryGraph]:
        return [
            _QueryGraph(row)
            for batch in load(file).to_batches()
            for row in batch.to_struct_array()
        ]

    for shard in _build_shards(batches):
        shard_damping = damping(shard.lengths)
        for file in files:
            yield from (
                graph.best_hits(shard, shard_damping, k) for graph in load_graphs(file)
            )


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` hits per query from a 3 x N array of queries, documents and scores."""
    query_indices, doc_indices, scores = hits
    hits = hits[:, np.lexsort((doc_indices, -scores, query_indices))]
    return hits[:, np.arange(len(query_indices)) - hits[0].searchsorted(hits[0]) < k]
