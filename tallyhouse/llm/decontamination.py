"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each. Every
suffix of every benchmark item is binary-searched in every shard. Documents are never shuffled; only
the benchmark is distributed. It is written to the shared directory in size-limited blocks, which
each task loads one at a time, so that directory must be on a file system that PyArrow can open.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import sorted_distinct
from tallyhouse.llm.storage import load, store_for_tasks
from tallyhouse.llm.suffixes import matching_ranges, suffix_array
from tallyhouse.llm.tables import coalesce_text
from tallyhouse.llm.texts import (
    NON_ALPHANUMERIC,
    Words,
    batch_by_weight,
    limit_arrow_batches,
    concat_ranges,
    records,
    split_words,
    build_struct_list_array,
    make_text_udf,
)

BenchmarkItem = tuple[str | None, bytes]

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
OCCURRENCE_BATCH_SIZE = 1 << 20

SEARCH_RESULT_SCHEMA = """n_words bigint,
    matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"""
STORED_BLOCK_SCHEMA = "item_ids array<string>, texts array<binary>"


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and exact benchmark ``matches`` for each row of ``documents``.

    A match is a maximal run of at least ``window`` words, or all words of a shorter item. It holds
    its ``start`` in the document, its ``length``, the ``item_id`` as a string and the
    ``item_start``. Offsets are zero-based and measured in words. All matches are returned, sorted.

    ASCII case and punctuation are ignored. Null and empty texts have no words and never match, in
    either input. Duplicate documents each get a row, duplicate items count once, and an item
    without an id is reported with a null id. An empty benchmark produces no matches.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        block_bytes: size of the benchmark block that a task searches at once. Each additional block
            requires another search of every shard.
    """
    results = _search_documents(
        documents.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return results.select("row.doc_id", "n_words", "matches")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop documents for which ``benchmark_matches`` finds a match, preserving all columns."""
    results = _search_documents(documents, benchmark, window, block_bytes)
    return results.filter(F.size("matches") == 0).select("row.*")


def count_covered_words(matches: Column) -> Column:
    """Count the words in a document covered by at least one match. ``matches`` must be sorted."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        newly_covered = end - F.greatest(acc.end, match.start)
        return F.struct(end.alias("end"), (acc.words + newly_covered).alias("words"))

    initial = F.expr("named_struct('end', 0L, 'words', 0L)")
    return F.aggregate(matches, initial, merge_match, lambda acc: acc.words)


class _ItemBlock:
    """Benchmark items encoded as one array of 1-based word ids, with 0 sentinels around each item."""

    def __init__(self, items: Sequence[BenchmarkItem], window: int):
        words = split_words([text for _, text in items], NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.vocabulary = encoded.dictionary
        self.symbols, self.firsts = _add_sentinels(
            encoded.indices.to_numpy() + 1, words.bounds
        )
        widths = np.minimum(words.counts, window)
        n_suffixes = np.where(widths > 0, words.counts - widths + 1, 0)
        self.starts = concat_ranges(self.firsts[:-1], n_suffixes)
        self.widths = np.repeat(widths, n_suffixes)
        self.narrowest = self.widths.min(initial=window)

    def matches(self, words: Words) -> pa.Table:
        """Find the matches in one shard. The ``text`` column is the document's index in the shard."""
        word_ids = (
            pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        symbols, text_offsets = _add_sentinels(word_ids, words.bounds)
        shard, source_positions = self._shard(symbols)
        shard_starts, item_starts, lengths = self._longest_matches(shard)
        starts = source_positions[shard_starts]
        text_idx = text_offsets.searchsorted(starts, "right") - 1
        item_idx = self.firsts.searchsorted(item_starts, "right") - 1
        return pa.table(
            {
                "text": text_idx,
                "start": starts - text_offsets[text_idx],
                "length": lengths,
                "item_id": self.item_ids.take(item_idx),
                "item_start": item_starts - self.firsts[item_idx],
            }
        )

    def _shard(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols to index and their original positions.

        A match cannot span an out-of-vocabulary word, so a segment between two such gaps is indexed
        only if it can hold a window. Each gap gets a unique negative symbol and never matches.
        """
        gaps = np.flatnonzero(symbols == 0)
        gap_distances = np.diff(gaps)
        fits_window = gap_distances > self.narrowest
        positions = np.r_[
            0, concat_ranges(gaps[:-1][fits_window] + 1, gap_distances[fits_window])
        ]
        return (
            np.where(symbols[positions] > 0, symbols[positions], -1 - positions),
            positions,
        )

    def _longest_matches(
        self, shard: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each maximal match's shard offset, item block offset and length, in shard order.

        A match is a run of matching windows on one diagonal (item block offset minus shard offset).
        Only the first and last window of each run are kept, and they are paired by sorting.
        """
        start_batches, end_batches = [], []
        for shard_pos, item_pos, width in self._occurrences(shard):
            is_start = shard[shard_pos - 1] != self.symbols[item_pos - 1]
            is_end = shard[shard_pos + width] != self.symbols[item_pos + width]
            start_batches.append(
                np.stack([shard_pos, item_pos - shard_pos])[:, is_start]
            )
            end_batches.append(
                np.stack([shard_pos + width, item_pos - shard_pos])[:, is_end]
            )
        run_starts = np.hstack(start_batches)
        run_ends = np.hstack(end_batches)
        starts, diagonals = run_starts[:, np.lexsort(run_starts)]
        lengths = run_ends[0, np.lexsort(run_ends)] - starts
        order = np.argsort(starts)
        return starts[order], (starts + diagonals)[order], lengths[order]

    def _occurrences(self, shard: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the shard offset, item block offset and width of every matching window, in batches."""
        suffixes = suffix_array(shard)
        low, high = matching_ranges(
            shard, suffixes, self.symbols, self.starts, self.widths
        )
        counts = high - low
        matched = np.flatnonzero(counts)
        batch_ids = np.cumsum(counts[matched]) // OCCURRENCE_BATCH_SIZE
        for batch in np.split(matched, np.flatnonzero(np.diff(batch_ids)) + 1):
            window_idx = np.repeat(batch, counts[batch])
            yield suffixes[concat_ranges(low[batch], counts[batch])], self.starts[
                window_idx
            ], self.widths[window_idx]


class _StoredBenchmark:
    """A benchmark in the shared directory, one block per file. Only file names are sent to tasks."""

    def __init__(self, files: list[str], window: int, block_bytes: int):
        self._files = files
        self._window = window
        self._block_bytes = block_bytes
        self._only_block = None

    def search(self, texts: list[bytes]) -> pa.StructArray:
        """Search one shard and return a ``SEARCH_RESULT_SCHEMA`` struct for each text."""
        words = split_words(texts, NON_ALPHANUMERIC)
        match_table = pa.concat_tables(
            block.matches(words) for block in self._blocks()
        ).sort_by("text")
        fields = {
            name: match_table[name].combine_chunks()
            for name in match_table.column_names
        }
        offsets = fields.pop("text").to_numpy().searchsorted(np.arange(len(texts) + 1))
        matches = build_struct_list_array(offsets, **fields)
        return pa.StructArray.from_arrays(
            [words.counts, matches], ["n_words", "matches"]
        )

    def _blocks(self) -> Iterator[_ItemBlock]:
        """Yield each block, merging small files. If there is only one, cache it for later shards."""
        if self._only_block:
            yield self._only_block
            return
        batches = batch_by_weight(self._items(), self._block_bytes, _item_bytes)
        block = _ItemBlock(next(batches, []), self._window)
        is_only_block = True
        yield block
        for batch in batches:
            block = _ItemBlock(batch, self._window)
            is_only_block = False
            yield block
        if is_only_block:
            self._only_block = block

    def _items(self) -> Iterator[BenchmarkItem]:
        for file in self._files:
            for item_ids, texts in records(load(file).to_batches()):
                yield from zip(item_ids, texts)


def _store_benchmark(benchmark: DataFrame, block_bytes: int) -> list[str]:
    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_weight(records(batches), block_bytes, _item_bytes):
            item_ids, texts = zip(*block)
            yield pa.record_batch(
                {
                    "item_ids": pa.array([item_ids], pa.list_(pa.string())),
                    "texts": pa.array([texts], pa.list_(pa.binary())),
                }
            )

    limit_arrow_batches()
    items = benchmark.select(
        F.col("item_id").cast("string"), coalesce_text("text").cast("binary")
    )
    return store_for_tasks(
        items.mapInArrow(pack_blocks, STORED_BLOCK_SCHEMA), "benchmark_blocks"
    )


def _item_bytes(item: BenchmarkItem) -> int:
    """Return an item's contribution to the block size. Even an empty item counts as one byte."""
    return len(item[0] or "") + len(item[1]) + 1


def _add_sentinels(
    word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids with 0 sentinels around each text, and the adjusted start offsets."""
    return np.insert(word_ids, offsets, 0), offsets + np.arange(1, len(offsets) + 1)


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its ``n_words`` and ``matches``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    stored_benchmark = _StoredBenchmark(
        _store_benchmark(benchmark, block_bytes), window, block_bytes
    )
    search_udf = make_text_udf(
        stored_benchmark.search, SEARCH_RESULT_SCHEMA, SHARD_BYTES
    )
    results = documents.select(
        F.struct("*").alias("row"), search_udf("text").alias("found")
    )
    matches = sorted_distinct(F.col("found.matches"))
    return results.select("row", "found.n_words", matches.alias("matches"))
