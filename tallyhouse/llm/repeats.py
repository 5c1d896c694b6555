"""Exact substring deduplication using longest previous factor (LPF) arrays.

Corpus suffixes are sharded by the anchor of their first window, so suffixes that share a full
window are colocated. Segments with a unique anchor cannot repeat and are never fetched, identical
segments are sorted only once, and an anchor too skewed for one shard is split using longer
anchors. Within each shard's suffix array, a suffix's LPF indicates whether its window occurred
earlier. Anchors are only used for partitioning: repeats are verified against the raw bytes, or the
128-bit digest of an entire text or segment.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.llm.anchors import SEGMENTS_SCHEMA, Anchoring
from tallyhouse.llm.expressions import let, named_struct
from tallyhouse.llm.storage import Store, steps, store
from tallyhouse.llm.suffixes import longest_previous_factors, sorted_suffixes
from tallyhouse.llm.tables import (
    distinct_texts,
    coalesce_text,
    text_key,
    with_first_text,
)
from tallyhouse.llm.texts import (
    batch_by_weight,
    offsets,
    concat_ranges,
    records,
    build_struct_list_array,
    make_text_udf,
)

MIN_REPEAT_BYTES = 400

# Fifty three-letter words. Fifty-word boilerplate is often shorter than the default threshold.
SHORT_REPEAT_BYTES = 200

# A shard sorts the first window of each suffix. These set the target total window bytes per shard,
# and the maximum window bytes and distinct segments per anchor.
SHARD_BYTES = 1 << 20
ANCHOR_BYTES = 24 << 20
ANCHOR_SEGMENTS = 512

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    keep_first: bool = True,
    flag_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs elsewhere in the input.

    Texts are compared as UTF-8 bytes. Repeats may overlap or occur within a single document, but
    never cross document boundaries.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start`` and ``end`` byte offsets), the ``kept`` bytes, and those bytes decoded as ``text``,
    with U+FFFD replacing partially removed characters.
    Null texts are treated as empty, and nothing is removed from texts shorter than ``min_bytes``.
    Long texts are not truncated, empty input returns no rows, and extra columns are ignored.

    Args:
        keep_first: Keep the first occurrence, ordered by ``doc_id`` (nulls last, ties broken by
            text hash) and then by position. Rows with the same ID and text get the same result,
            since neither sorts first. If False, remove all occurrences, including duplicate rows'.
        flag_bytes: Optional lower threshold. Adds a ``flagged`` column with the spans it would
            remove, for review. Requires a second search pass.
    """
    thresholds = {"spans": min_bytes, **({"flagged": flag_bytes} if flag_bytes else {})}
    span_dfs = (
        _text_spans(documents, name, thresholds[name], keep_first)
        for name in thresholds
    )
    first_rows = reduce(
        lambda left, right: left.join(right, ["row", "copies"], "full"), span_dfs
    )
    # Only a text's first row matches this join key, so its duplicates do not skew a single task.
    join_key = named_struct(key=text_key("text"), first_id=F.col("doc_id")).alias("row")
    rows = documents.select(
        "doc_id", coalesce_text("text").cast("binary").alias("data"), join_key
    )
    is_duplicate = F.isnull("copies") if keep_first else ~F.col("copies").eqNullSafe(1)

    def resolve_spans(name: str) -> Column:
        full_span = F.array(named_struct(start=F.lit(0), end=F.length("data")))
        is_full_repeat = is_duplicate & (F.length("data") >= thresholds[name])
        return F.coalesce(F.when(is_full_repeat, full_span), name, F.array())

    rows = rows.join(first_rows, "row", "left").withColumns(
        {name: resolve_spans(name) for name in thresholds}
    )
    kept_slices = _slices_outside_spans(F.col("data"), F.col("spans"))
    return rows.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        F.array_join(kept_slices, "").cast("binary").alias("kept"),
        F.array_join(
            F.transform(kept_slices, lambda part: F.make_valid_utf8(part)), ""
        ).alias("text"),
        *(["flagged"] if flag_bytes else []),
    )


def _text_spans(
    documents: DataFrame, name: str, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Find the repeated spans in each distinct text of at least ``min_bytes`` bytes.

    Returns the text's first ``row``, its number of ``copies``, and its spans in column ``name``.
    """
    anchoring = Anchoring.coarsest(min_bytes)
    documents = documents.where(F.octet_length("text") >= min_bytes)
    with steps(documents.sparkSession, "repeats") as save:
        texts = save(
            distinct_texts(documents, segments=_segments(F.col("text"), anchoring))
        )
        segments = _shared_segments(texts, documents, save)
        spans = _repeated_spans(segments, anchoring, keep_first, save).toDF("key", name)
        join_key = F.struct("key", "first_id").alias("row")
        return store(
            texts.join(spans, "key", "left").select(join_key, "copies", name),
            "repeated_spans",
        )


def _segments(data: Column, anchoring: Anchoring) -> Column:
    return make_text_udf(anchoring.segments, SEGMENTS_SCHEMA)(data.cast("string"))


def _explode_segments(
    parents: DataFrame, name: str, data: Column, place: Column
) -> DataFrame:
    """Explode the ``segments`` of ``data`` into rows with their ``bytes`` and ``content`` hash.

    Each row also has the parent's key from column ``name`` (``owner``), the offset within the
    parent (``start``), and the position in the corpus (``place``).
    """

    def with_bytes(text_bytes: Column, segment: Column) -> Column:
        return segment.withField(
            "bytes", text_bytes.substr(segment.start + 1, segment.size)
        )

    segments = let(
        data.cast("binary"),
        lambda text_bytes: F.transform("segments", partial(with_bytes, text_bytes)),
    )
    exploded = parents.select(
        F.col(name).alias("owner"), place.alias("place"), F.inline(segments)
    )
    segment_position = F.col("place").withField(
        "start", F.col("place.start") + F.col("start")
    )
    content_hash = text_key(F.col("bytes").cast("string"))
    return exploded.withColumns({"content": content_hash, "place": segment_position})


def _shared_segments(texts: DataFrame, documents: DataFrame, save: Store) -> DataFrame:
    """Return the segments whose anchor occurs more than once across the distinct texts."""
    segments = texts.select("key", "first_id", F.inline("segments"))
    anchor_counts = segments.groupBy("anchor").agg(
        (F.count("*") + F.count_if("periodic")).alias("uses")
    )
    shared = segments.join(
        save(anchor_counts.where(F.col("uses") > 1).drop("uses")), "anchor"
    )
    segment_list = F.collect_list(F.struct("start", "size", "anchor", "periodic"))
    candidates = save(
        shared.groupBy("key", "first_id").agg(
            F.sort_array(segment_list).alias("segments")
        )
    )
    position = F.expr("struct(first_id IS NULL AS no_id, first_id, key, 0 AS start)")
    return save(
        _explode_segments(
            with_first_text(candidates, documents), "key", F.col("text"), position
        )
    )


def _repeated_spans(
    segments: DataFrame, anchoring: Anchoring, keep_first: bool, save: Store
) -> DataFrame:
    """Find the ``spans`` that repeat across all segments, grouped by ``owner``.

    Identical segments are searched once. The result is joined back to the duplicates without
    shuffling their bytes.
    """
    repeats = _distinct_repeats(segments, anchoring, keep_first, save)
    repeats = save(repeats.where(F.col("copied") | (F.size("runs") > 0)))
    is_duplicate = F.col("place") != F.col("first") if keep_first else F.col("copied")
    full_span = F.array(named_struct(start=F.lit(0), end=F.col("size")))
    runs = F.when(is_duplicate, full_span).otherwise(F.col("runs"))
    matches = segments.join(repeats, "content").withColumn("run", F.explode(runs))
    span = F.expr("named_struct('start', start + run.start, 'end', start + run.end)")
    return matches.groupBy("owner").agg(_merged(F.collect_set(span)).alias("spans"))


def _distinct_repeats(
    segments: DataFrame, anchoring: Anchoring, keep_first: bool, save: Store
) -> DataFrame:
    """Return the ``first`` position, ``copied`` flag and ``runs`` for each distinct ``content``.

    Runs are byte ranges that also occur in other segments or elsewhere in the same one. If an
    anchor is too skewed for one shard, its distinct segments are processed recursively as
    standalone texts with longer anchors.
    """
    search = partial(
        _search_segments, min_bytes=anchoring.window, keep_first=keep_first
    )
    if (
        anchoring.choices == 1
        or (skewed_anchors := save(_find_skewed_anchors(segments, anchoring))).isEmpty()
    ):
        return search(_deduplicate_segments(segments))
    finer_anchoring = anchoring.finer()
    data = F.col("data")
    skewed_segments = save(
        _deduplicate_segments(segments.join(skewed_anchors, "anchor", "left_semi"))
    )
    parents = skewed_segments.withColumn("segments", _segments(data, finer_anchoring))
    subsegments = save(_explode_segments(parents, "content", data, F.col("first")))
    runs = _repeated_spans(subsegments, finer_anchoring, keep_first, save).toDF(
        "content", "runs"
    )
    skewed_repeats = skewed_segments.select("content", "first", "copied").join(
        runs, "content", "left"
    )
    return search(
        _deduplicate_segments(segments.join(skewed_anchors, "anchor", "left_anti"))
    ).unionByName(skewed_repeats)


def _find_skewed_anchors(segments: DataFrame, anchoring: Anchoring) -> DataFrame:
    distinct = segments.select("anchor", "content", "size").distinct()
    total_window_bytes = F.sum(F.col("size") - anchoring.window + 1) * anchoring.window
    is_skewed = (total_window_bytes > ANCHOR_BYTES) | (F.count("*") > ANCHOR_SEGMENTS)
    return distinct.groupBy("anchor").agg(is_skewed.alias("crowded")).where("crowded")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("anchor", "content").agg(
        F.min("place").alias("first"),
        (F.min("place") != F.max("place")).alias("copied"),
        F.bool_or("periodic").alias("periodic"),
        F.first("bytes").alias("data"),
    )


class _Segment(NamedTuple):
    anchor: int
    content: bytes
    first: dict
    copied: bool
    periodic: bool
    data: bytes


def _search_segments(
    distinct: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    sorted_segments = distinct.repartition("anchor").sortWithinPartitions(
        "anchor", "first"
    )
    null_runs = F.lit(None).cast(SPANS_SCHEMA).alias("runs")
    schema = distinct.select("content", "first", "copied", null_runs).schema
    search = partial(
        _search_shards,
        min_bytes=min_bytes,
        keep_first=keep_first,
        schema=to_arrow_schema(schema),
    )
    return sorted_segments.select(*_Segment._fields).mapInArrow(search, schema)


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    min_bytes: int,
    keep_first: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Batch complete anchor groups into shards and search each shard for repeats.

    Segments must be sorted by anchor and then by corpus position.
    """

    def count_suffixes(group: list[_Segment]) -> list[int]:
        can_repeat = len(group) > 1 or group[0].periodic
        return [
            len(segment.data) - min_bytes + 1 if can_repeat else 0 for segment in group
        ]

    by_anchor = groupby(
        map(_Segment._make, records(batches)), lambda segment: segment.anchor
    )
    groups = (list(group) for _, group in by_anchor)
    for shard in batch_by_weight(
        groups, SHARD_BYTES, lambda g: (1 + sum(count_suffixes(g))) * min_bytes
    ):
        _, content, first, copied, _, data = zip(*chain.from_iterable(shard))
        suffix_counts = np.array(
            [count for group in shard for count in count_suffixes(group)]
        )
        runs = _repeated_runs(data, suffix_counts, min_bytes, keep_first)
        yield pa.record_batch([content, first, copied, runs], schema=schema)


def _repeated_runs(
    segments: tuple[bytes, ...],
    suffix_counts: np.ndarray,
    min_bytes: int,
    keep_first: bool,
) -> pa.ListArray:
    """Return the byte ranges covered by repeated windows in each segment.

    Only the first ``suffix_counts[i]`` windows of segment ``i`` are considered.
    """
    segment_offsets = offsets([len(segment) for segment in segments])
    suffix_starts = concat_ranges(segment_offsets[:-1], suffix_counts)
    data = np.frombuffer(b"".join(segments), np.uint8)
    order, lcp = sorted_suffixes(data, suffix_starts, min_bytes)
    suffix_array = suffix_starts[order]
    lpf = longest_previous_factors(suffix_array, lcp, min_bytes)
    if not keep_first:
        lpf = np.maximum(lpf, longest_previous_factors(-suffix_array, lcp, min_bytes))
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[suffix_array[lpf > 0]] = True
    continues_run = is_repeat & np.r_[False, is_repeat[:-1]]
    continues_run[segment_offsets] = False
    run_starts = np.flatnonzero(is_repeat & ~continues_run)
    last_window_starts = np.flatnonzero(is_repeat[:-1] & ~continues_run[1:])
    base_offsets = segment_offsets[
        segment_offsets.searchsorted(run_starts, "right") - 1
    ]
    runs = {
        "start": run_starts - base_offsets,
        "end": last_window_starts - base_offsets + min_bytes,
    }
    runs_int32 = {name: values.astype(np.int32) for name, values in runs.items()}
    return build_struct_list_array(
        run_starts.searchsorted(segment_offsets), **runs_int32
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans. No span may be strictly contained in another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: F.nvl(
                F.get(sorted_spans, i - 1).end < span.start, true_lit
            ),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda span, i: F.nvl(
                span.end < F.get(sorted_spans, i + 1).start, true_lit
            ),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last.end),
        )

    true_lit = F.lit(True)
    return let(F.sort_array(spans), merge_sorted)


def _slices_outside_spans(data: Column, spans: Column) -> Column:
    """Return the slices of ``data`` outside ``spans``, as strings that preserve the raw bytes."""

    def extract_slices(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.getField("end"), 0)
        ends = F.array_append(spans.getField("start"), F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    return let(data, extract_slices)
