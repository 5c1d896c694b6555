"""Working on texts inside a task, a block of bounded size at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.tables import coalesce_text

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Batches for Python lie outside the heap, several times over, and texts fill them to the limit.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_LIMIT = "4m"


def limit_arrow_batches() -> None:
    """Give a small limit to a session that has set none for its Arrow batches.

    Spark reads it only when a result is computed, so it has to outlast the operator's call.
    """
    settings = SparkSession.active().conf
    if settings.get(ARROW_BATCH_SETTING, None) is None:
        settings.set(ARROW_BATCH_SETTING, ARROW_BATCH_LIMIT)


def make_text_udf(
    compute: Callable[[list[bytes]], pa.Array | list],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Make a column function of ``compute``, which maps UTF-8 texts to one result each.

    It is given about ``block_bytes`` at a time, which bounds a task's memory by that figure or by
    its longest text. Null texts arrive as empty ones.
    """
    limit_arrow_batches()
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def per_block(texts: pa.Array) -> pa.Array:
        results = map(
            compute, batch_by_weight((text.as_py() for text in texts), block_bytes)
        )
        arrays = [pa.array(result, arrow_type) for result in results]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    per_block.__name__ = getattr(compute, "func", compute).__name__
    function = F.arrow_udf(per_block, spark_type)
    return lambda text: function(coalesce_text(text).cast("binary"))


def batch_by_weight(
    items: Iterable, limit: int, weight: Callable = len
) -> Iterator[list]:
    """Consecutive items in lists that weigh at most ``limit``, or hold a single heavier item."""
    block, total = [], 0
    for item in items:
        size = weight(item)
        if block and total + size > limit:
            yield block
            block, total = [], 0
        block.append(item)
        total += size
    if block:
        yield block


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


@dataclass(frozen=True)
class Words:
    """The words of several texts. Those of text i are ``values[bounds[i]:bounds[i + 1]]``.

    ``starts`` are their places in the texts when these are joined by one separator each.
    """

    values: pa.LargeBinaryArray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, keep_case: bool = False
) -> Words:
    """The longest runs of bytes other than ``separators``, by default with A to Z in lower case."""
    cases = None if keep_case else bytes(range(256)).lower()
    joined = separators[:1].join([b"", *texts, b""])
    in_word = np.frombuffer(
        joined.translate(bytes(b not in separators for b in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    values = to_binary_array(joined.translate(cases, separators), offsets(lengths))
    bounds = starts.searchsorted(offsets([len(text) + 1 for text in texts]))
    return Words(values, starts, lengths, bounds)


def to_binary_array(data: bytes, cuts: np.ndarray) -> pa.LargeBinaryArray:
    """The parts of ``data`` between consecutive ``cuts``, without a copy."""
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)


def from_binary_array(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """The ``data`` and ``cuts`` from which ``binary_array`` would make these values."""
    _, cuts, data = values.buffers()
    cuts = np.frombuffer(cuts, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[cuts[0] : cuts[-1]].to_pybytes(), cuts - cuts[0]


def build_struct_list_array(bounds: np.ndarray, **fields) -> pa.ListArray:
    """Lists of structs from one array per field. List i has rows ``bounds[i]:bounds[i + 1]``."""
    rows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each part starts when they are laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)`` for each pair, end to end."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that adding more to them depends on order."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
