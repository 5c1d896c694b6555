"""Text fingerprints for recovering the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is added to one cell in each of three rows; a cell holds a count, the
XOR of its digests and the XOR of their checksums. Subtracting two tables cancels all shared
digests, regardless of text length. A cell left with a single digest is pure: its digest can be
recovered, and removing that digest from its other cells may make them pure too. If this peeling
stalls, the table was too small for the difference, and decoding is retried with a wider one.

A paragraph is a non-blank line with surrounding whitespace trimmed. After ``PARAGRAPH_CHARS``
characters it also ends at the next sentence boundary, so a text without line breaks can still match
partially. Paragraph order and duplicates are ignored, and null text is treated as empty. Everything
here is a column expression using built-in functions, so there is no shuffle, and ties, duplicate
rows, empty DataFrames and other columns have no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, named_struct
from tallyhouse.llm.tables import coalesce_text

TABLE_ROWS = 3
DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
MAX_RETRIES = 14
PEELING_PASSES = 24

PARAGRAPH_CHARS = 200
PARAGRAPH_PATTERN = rf"\S[^\r\n]{{{PARAGRAPH_CHARS},}}?[.!?](?=\s)|\S(?:[^\r\n]*\S)?"
CELL_FIELDS = ("cell", "count", "digests", "checks")
COMPARISON_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, width: bigint>"


def split_paragraphs(text: Column | str) -> Column:
    """Split a text into paragraphs, preserving their order."""
    return F.regexp_extract_all(coalesce_text(text), F.lit(PARAGRAPH_PATTERN), 0)


def filter_paragraphs_by_digest(text: Column | str, digests: Column) -> Column:
    """Return the paragraphs whose digest is in ``digests``, e.g. from a comparison result."""
    return let(
        digests,
        lambda targets: F.filter(
            split_paragraphs(text), lambda p: F.array_contains(targets, F.xxhash64(p))
        ),
    )


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize a text's IBLT as a string: the width, then the fields of each non-empty cell.

    The size is bounded by ``width``. Differences of up to about ``2 * width`` paragraphs can be decoded.
    """

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(" ", *(cell[field].cast("string") for field in CELL_FIELDS))

    cells = _sum_cells(_build_cells(_paragraph_digests(text), 1, F.lit(width)))
    return F.concat_ws(" ", F.lit(str(width)), F.transform(cells, serialize_cell))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the difference between two texts using only their fingerprints.

    Returns a struct of the ``removed`` and ``added`` paragraph digests, the ``likeness`` (Jaccard
    similarity of the paragraph sets, 1 if both are empty) and the ``width`` used. Returns null if
    the difference exceeds the tables' capacity or their widths do not match.
    """

    def parse_width(serialized: Column) -> Column:
        return F.substring_index(serialized, " ", 1).cast("long")

    tables = named_struct(old=_read(old, 1), new=_read(new, -1), width=parse_width(old))
    comparison = let(
        tables,
        lambda pair: _decode_difference(F.concat(pair.old, pair.new), pair.width),
    )
    return F.when(parse_width(old) == parse_width(new), comparison)


def compare_versions(
    old: Column,
    new: Column,
    old_fingerprint: Column | None = None,
    new_fingerprint: Column | None = None,
) -> Column:
    """Compare two texts as in ``compare_fingerprints``, retrying with wider tables until one decodes.

    If precomputed fingerprints are passed, the texts are read only when those are too small.
    """

    def retry_with_wider_tables(digests: Column) -> Column:
        def try_decode(width: Column) -> Column:
            entries = F.concat(
                _build_cells(digests.old, 1, width),
                _build_cells(digests.new, -1, width),
            )
            can_fit = (
                F.abs(F.size(digests.old) - F.size(digests.new)) <= TABLE_ROWS * width
            )
            return F.when(
                can_fit, let(entries, lambda cells: _decode_difference(cells, width))
            )

        widths = F.lit(
            [
                DEFAULT_WIDTH * WIDTH_GROWTH_FACTOR**retry
                for retry in range(1, MAX_RETRIES + 1)
            ]
        )
        null_result = F.lit(None).cast(COMPARISON_SCHEMA)
        return F.aggregate(
            widths, null_result, lambda acc, width: F.coalesce(acc, try_decode(width))
        )

    first_attempt = compare_fingerprints(
        fingerprint(old) if old_fingerprint is None else old_fingerprint,
        fingerprint(new) if new_fingerprint is None else new_fingerprint,
    )
    return F.coalesce(
        first_attempt,
        let(
            named_struct(old=_paragraph_digests(old), new=_paragraph_digests(new)),
            retry_with_wider_tables,
        ),
    )


def _paragraph_digests(text: Column | str) -> Column:
    return F.array_distinct(
        F.transform(split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _build_cells(digests: Column, count: int, width: Column) -> Column:
    """Build the cell entries that add each digest ``count`` times to every row of an IBLT."""

    def build_cell(digest: Column, row: int) -> Column:
        return named_struct(
            cell=row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width),
            count=F.lit(count).cast("long"),
            digests=digest,
            checks=_checksum(digest),
        )

    def build_digest_cells(digest: Column) -> Column:
        return F.array(*(build_cell(digest, row) for row in range(TABLE_ROWS)))

    return F.flatten(F.transform(digests, build_digest_cells))


def _read(serialized: Column, sign: int) -> Column:
    """Deserialize a fingerprint into cells, multiplying their counts by ``sign``."""

    def parse_cells(values: Column) -> Column:
        def parse_cell(_: Column, index: Column) -> Column:
            offset = index * len(CELL_FIELDS) + 1
            fields = {
                name: F.get(values, offset + i) for i, name in enumerate(CELL_FIELDS)
            }
            return named_struct(**fields | {"count": fields["count"] * sign})

        n_cells = (F.size(values) / len(CELL_FIELDS)).cast("int")
        return F.transform(F.slice(values, 1, n_cells), parse_cell)

    return let(F.split(serialized, " ").cast("array<bigint>"), parse_cells)


def _sum_cells(entries: Column) -> Column:
    """Merge unordered entries into an IBLT by cell index, dropping cells that cancel out.

    Sorting keeps this near linear, and the sparse representation means a wide table costs no more
    than a narrow one.
    """

    def merge_entry(acc: Column, entry: Column) -> Column:
        return named_struct(
            cell=acc.cell,
            count=acc["count"] + entry["count"],
            digests=acc.digests.bitwiseXOR(entry.digests),
            checks=acc.checks.bitwiseXOR(entry.checks),
        )

    def sum_groups(sorted_entries: Column) -> Column:
        def sum_group(starts: Column, start: Column, group_index: Column) -> Column:
            n_remaining = (
                F.coalesce(F.get(starts, group_index + 1), F.size(sorted_entries))
                - start
                - 1
            )
            return F.aggregate(
                F.slice(sorted_entries, start + 2, n_remaining),
                F.get(sorted_entries, start),
                merge_entry,
            )

        def mark_group_start(entry: Column, position: Column) -> Column:
            return F.when(
                ~entry.cell.eqNullSafe(F.get(sorted_entries, position - 1).cell),
                position,
            )

        return let(
            F.array_compact(F.transform(sorted_entries, mark_group_start)),
            lambda starts: F.transform(
                starts, lambda start, i: sum_group(starts, start, i)
            ),
        )

    def is_non_empty(cell: Column) -> Column:
        return (cell.digests != 0) | (cell["count"] != 0) | (cell.checks != 0)

    return F.filter(let(F.sort_array(entries), sum_groups), is_non_empty)


def _decode_difference(entries: Column, width: Column) -> Column:
    """Decode the entries of an old IBLT and a negated new one. Return null if peeling is incomplete."""

    def find_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (cell.checks == _checksum(cell.digests))

        return F.array_distinct(F.filter(cells, is_pure).getField("digests"))

    def peel(state: Column, _: Column) -> Column:
        def remove_decoded(decoded: Column) -> Column:
            inverse_entries = _build_cells(decoded.removed, -1, width), _build_cells(
                decoded.added, 1, width
            )
            made_progress = F.size(decoded.removed) + F.size(decoded.added) > 0
            return named_struct(
                cells=F.when(
                    made_progress, _sum_cells(F.concat(state.cells, *inverse_entries))
                ),
                removed=F.concat(state.removed, decoded.removed),
                added=F.concat(state.added, decoded.added),
            )

        decoded = named_struct(
            removed=find_pure_digests(state.cells, 1),
            added=find_pure_digests(state.cells, -1),
        )
        return F.when(F.size(state.cells) > 0, let(decoded, remove_decoded)).otherwise(
            state
        )

    def finalize(state: Column) -> Column:
        n_total = (
            F.aggregate(
                entries["count"], F.lit(0.0), lambda acc, count: acc + F.abs(count)
            )
            / TABLE_ROWS
        )
        n_changed = F.size(state.removed) + F.size(state.added)
        result = named_struct(
            removed=F.sort_array(state.removed),
            added=F.sort_array(state.added),
            likeness=let(
                n_total,
                lambda n: F.nvl(
                    F.try_divide(n - n_changed, n + n_changed), default_similarity
                ),
            ),
            width=width.cast("long"),
        )
        return F.when(F.size(state.cells) == 0, result)

    empty_digests = F.array().cast("array<bigint>")
    default_similarity = F.lit(1.0)
    initial_state = named_struct(
        cells=_sum_cells(entries), removed=empty_digests, added=empty_digests
    )
    return F.aggregate(
        F.lit(list(range(PEELING_PASSES))), initial_state, peel, finalize
    )
