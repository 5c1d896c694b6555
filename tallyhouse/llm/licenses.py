"""License notice detection using conditional compression.

The text around each legal term is split into blocks sized to the templates. Each block is
compressed once without a dictionary and once with each template as a raw Zstandard dictionary.
Templates are ranked by bytes saved, normalized by the savings on their own text. Shortlisted
templates are then aligned with the text word by word to confirm the license and list differences.

For one-line notices, the savings barely exceed random variation in compressed size. As a fallback,
these templates are also aligned wherever their required phrases occur. No shuffle is needed.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.texts import make_text_udf

LEGAL_TERMS = (
    r"(?i)licen[sc]|copyright|rights|permission|redistribut|warrant|public\s+domain"
)
COMPRESSION_LEVEL = 12
MIN_COVERAGE = 0.8

# To be shortlisted, a template needs this reduction and this fraction of the block's best one.
MIN_REDUCTION = 0.25
MIN_FRACTION_OF_BEST = 0.33
ONE_LINE_WORDS = 16

# Maximum number of unmatched words allowed per matching word in a notice.
GAP_PER_WORD = 2

WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
NOTICES_SCHEMA = """array<struct<license: string, start: bigint, end: bigint, reduction: double,
    coverage: double, differences: array<struct<expected: string, found: string>>>>"""


def find_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id`` and its non-overlapping license ``notices`` in text order.

    Each notice has a ``license``, ``start`` and ``end`` offsets in code points, the size
    ``reduction`` that shortlisted its template (null if only the fallback found it), the template's
    word ``coverage``, and the ``differences`` between the ``expected`` and ``found`` text.

    Matching ignores case, punctuation and line breaks. Overlapping matches are ranked by matching
    words minus differing words, with ties broken by reduction. However, a longer template that
    extends a license's opening takes precedence over the opening alone. Null and empty texts have
    no notices, and duplicate rows are preserved.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    notices_udf = make_text_udf(LicenseScanner(templates).scan, NOTICES_SCHEMA)
    return documents.select("doc_id", notices_udf("text").alias("notices"))


class _CompiledTemplate:
    """A template preprocessed for compression scoring and word alignment."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = _normalize_words(WORD_PATTERN.findall(template.text))
        self.distinct = set(self.words)
        self.essential = [
            _encode_words(_normalize_words(WORD_PATTERN.findall(text)))
            for text in template.essential
        ]
        encoded = _encode_words(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            encoded, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary).compress
        self.own_saving = max(
            _compressed_size(encoded) - len(self.compress(encoded)), 1
        )
        self.anchors = self._anchors()
        self.cell_words = 1 << (len(self.words) - 1).bit_length()

    def _anchors(self) -> list[tuple[int, list[str]]]:
        """Return (position, phrase) anchors, at least one of which is unchanged in any match.

        Without required phrases, use more single-word anchors than a match is allowed to omit.
        """
        phrases = [phrase.decode().split() for phrase in self.essential]
        positions = range(len(self.words))
        anchors = [
            (pos, phrase)
            for phrase in filter(None, phrases)
            for pos in positions
            if self.words[pos : pos + len(phrase)] == phrase
        ]
        longest_first = sorted(positions, key=lambda pos: -len(self.words[pos]))
        max_missing = math.ceil((1 - MIN_COVERAGE) * len(self.words))
        return anchors or [
            (pos, [self.words[pos]]) for pos in longest_first[: max_missing + 1]
        ]


class _Candidate(NamedTuple):
    """A template's anchor match in a text region, with its size reduction at that location."""

    wording: _CompiledTemplate
    anchor: Match
    reduction: float | None

    def block(self, used_mask: bytearray) -> range:
        """Return the range of unused words this match could span; empty if the anchor is used."""
        template_pos, text_pos, size = self.anchor
        if any(used_mask[text_pos : text_pos + size]):
            return range(0)
        words_after = len(self.wording.words) - template_pos - size
        start = max(text_pos - (1 + GAP_PER_WORD) * template_pos, 0)
        end = min(text_pos + size + (1 + GAP_PER_WORD) * words_after, len(used_mask))
        left = used_mask.rfind(1, start, text_pos)
        right = used_mask.find(1, text_pos, end)
        return range(max(start, left + 1), end if right < 0 else right)


class _Reading(NamedTuple):
    """An alignment of a template with the words ``first:end`` of a text region."""

    agreement: int
    matched: int
    wanted: int
    first: int
    end: int
    license: str
    reduction: float | None
    coverage: float
    differences: list[tuple[str, str]]

    def continues(self, prefix: "_Reading") -> bool:
        """Return whether this extends ``prefix`` with enough coverage of the additional words."""
        same_notice = (self.license, self.first) == (prefix.license, prefix.first)
        extra_words = self.wanted - prefix.wanted
        return (
            same_notice
            and extra_words > 0
            and self.matched - prefix.matched >= MIN_COVERAGE * extra_words
        )


class LicenseScanner:
    """Finds notices matching a set of templates, each of which must contain a legal term."""

    def __init__(self, templates: Sequence[Template]):
        if not templates or not all(
            re.search(LEGAL_TERMS, template.text) for template in templates
        ):
            raise ValueError(
                f"there must be templates, and each must match {LEGAL_TERMS}"
            )
        self._templates = templates

    def scan(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the notices in each text, conforming to ``NOTICES_SCHEMA``."""
        has_terms = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), self._screen
        )
        return [
            list(self.notices(text.decode(errors="replace"))) if is_candidate else []
            for text, is_candidate in zip(texts, has_terms.to_pylist())
        ]

    def notices(self, text: str) -> Iterator[tuple]:
        """Yield the license notices in a single text."""
        for terms in self._nearby_terms(text):
            start = max(terms[0].start() - self._reach, 0)
            end = terms[-1].end() + self._reach
            tokens = list(WORD_PATTERN.finditer(text, start, end))
            words, ends = _normalize_words(token[0] for token in tokens), [
                t.end() for t in tokens
            ]
            shortlist = self._winners(
                words, [bisect_right(ends, term.start()) for term in terms]
            )
            for alignment in _match_region(words, self._candidates(words, shortlist)):
                span = tokens[alignment.first].start(), tokens[alignment.end - 1].end()
                yield alignment.license, *span, *alignment[-3:]

    @cached_property
    def _wordings(self) -> list[_CompiledTemplate]:
        return [_CompiledTemplate(template) for template in self._templates]

    @cached_property
    def _vocabulary(self) -> set[str]:
        return {word for template in self._wordings for word in template.words}

    @cached_property
    def _reach(self) -> int:
        """Search radius in characters around a legal term, allowing for edits and indentation."""
        split_templates = (
            re.split(LEGAL_TERMS, template.text) for template in self._templates
        )
        return 2 * max(len(part) for parts in split_templates for part in parts)

    @cached_property
    def _screen(self) -> str:
        """Prefilter regex matching legal terms and license names that contain no legal term."""
        one_liners = (
            t
            for t in self._templates
            if len(WORD_PATTERN.findall(t.text)) <= ONE_LINE_WORDS
        )
        phrases = {phrase for template in one_liners for phrase in template.essential}
        names = (
            WORD_PATTERN.findall(p)
            for p in sorted(phrases)
            if not re.search(LEGAL_TERMS, p)
        )
        patterns = (r"\W*".join(map(re.escape, name)) for name in names if name)
        return "|".join([LEGAL_TERMS, *patterns])

    def _nearby_terms(self, text: str) -> list[list[re.Match]]:
        """Group prefilter matches by proximity so that no notice can span two groups."""
        groups = []
        for term in re.finditer(self._screen, text):
            if not groups or term.start() - groups[-1][-1].end() > 2 * self._reach:
                groups.append([])
            groups[-1].append(term)
        return groups

    def _winners(
        self, words: list[str], term_positions: list[int]
    ) -> dict[tuple[_CompiledTemplate, int], float]:
        """Return the size reductions of shortlisted templates, keyed by (template, cell).

        For each template, the words are split into cells at least as long as the template. A block
        is a cell containing a legal term plus its two neighbors. Out-of-vocabulary words are
        dropped because they only add noise to the compressed sizes.
        """
        shortlist = {}
        for cell_size in {template.cell_words for template in self._wordings}:
            templates = [
                template
                for template in self._wordings
                if template.cell_words == cell_size
            ]
            for cell in {pos // cell_size for pos in term_positions}:
                window = words[max(cell - 1, 0) * cell_size : (cell + 2) * cell_size]
                block = _encode_words(
                    [word for word in window if word in self._vocabulary]
                )
                reductions = _reductions(block, templates)
                threshold = max(MIN_REDUCTION, MIN_FRACTION_OF_BEST * max(reductions))
                shortlist |= {
                    (t, cell): r
                    for t, r in zip(templates, reductions)
                    if r >= threshold
                }
        return shortlist

    def _candidates(
        self, words: list[str], shortlist: dict[tuple[_CompiledTemplate, int], float]
    ) -> list[_Candidate]:
        """Return anchor matches for shortlisted and one-line templates, sorted by position."""

        def best_nearby_reduction(
            template: _CompiledTemplate, text_pos: int
        ) -> float | None:
            cell = text_pos // template.cell_words
            radius = 1 + GAP_PER_WORD
            keys = {
                (template, neighbor)
                for neighbor in range(cell - radius, cell + radius + 1)
            }
            return max(
                (shortlist[key] for key in keys if key in shortlist), default=None
            )

        encoded = _encode_words(words)
        word_positions = defaultdict(list)
        for text_pos, word in enumerate(words):
            word_positions[word].append(text_pos)
        candidates = (
            _Candidate(
                template,
                Match(template_pos, text_pos, len(phrase)),
                best_nearby_reduction(template, text_pos),
            )
            for template in self._wordings
            if all(required_phrase in encoded for required_phrase in template.essential)
            for template_pos, phrase in template.anchors
            for text_pos in word_positions[phrase[0]]
            if words[text_pos : text_pos + len(phrase)] == phrase
        )
        eligible = (
            c
            for c in candidates
            if c.reduction or len(c.wording.words) <= ONE_LINE_WORDS
        )
        return sorted(eligible, key=lambda candidate: candidate.anchor.b)


def _reductions(block: bytes, templates: list[_CompiledTemplate]) -> list[float]:
    """Return each template's byte savings on a block, normalized by the savings on its own text.

    A template scores zero unless the block contains more than half of its distinct words.
    """
    baseline_size = _compressed_size(block)
    block_words = set(block.decode().split())
    return [
        (
            (baseline_size - len(template.compress(block))) / template.own_saving
            if 2 * len(template.distinct & block_words) > len(template.distinct)
            else 0
        )
        for template in templates
    ]


def _match_region(words: list[str], candidates: list[_Candidate]) -> list[_Reading]:
    """Greedily accept the best matches, realigning overlapping blocks on their unused words."""
    used_mask = bytearray(len(words))
    positions = [candidate.anchor.b for candidate in candidates]
    radius = (1 + GAP_PER_WORD) * max(
        (len(c.wording.words) for c in candidates), default=0
    )
    blocks = {}
    alignments = {}
    queue = []
    accepted = []

    def find_nearby(start: int, end: int) -> range:
        return range(
            bisect_left(positions, start - radius), bisect_left(positions, end + radius)
        )

    def align_candidates(indexes: range) -> None:
        for index in indexes:
            if (block := candidates[index].block(used_mask)) == blocks.get(index):
                continue
            alignment = _match_block(candidates[index], words, block) if block else None
            blocks[index], alignments[index] = block, alignment
            if alignment:
                heappush(
                    queue,
                    (
                        -alignment.agreement,
                        -(alignment.reduction or 0),
                        index,
                        alignment,
                    ),
                )

    align_candidates(find_nearby(0, len(words)))
    while queue:
        *_, index, best = heappop(queue)
        if alignments[index] is not best:
            continue
        neighbors = filter(
            None, (alignments[i] for i in find_nearby(best.first, best.end))
        )
        if any(neighbor.continues(best) for neighbor in neighbors):
            # Retry once a nearby match is accepted, since it may use the continuation's words.
            del blocks[index]
            continue
        accepted.append(best)
        used_mask[best.first : best.end] = b"\1" * (best.end - best.first)
        align_candidates(find_nearby(best.first - radius, best.end + radius))
    return sorted(accepted, key=lambda alignment: alignment.first)


def _match_block(
    candidate: _Candidate, words: list[str], block: range
) -> _Reading | None:
    """Return the candidate's alignment within the block, or None if verification fails."""
    (template, anchor, reduction), offset = candidate, block.start
    alignment = _verify_match(
        template, words[offset : block.stop], anchor._replace(b=anchor.b - offset)
    )
    return alignment and alignment._replace(
        first=offset + alignment.first, end=offset + alignment.end, reduction=reduction
    )


def _verify_match(
    template: _CompiledTemplate, words: list[str], anchor: Match
) -> _Reading | None:
    """Return an unranked alignment if it meets ``MIN_COVERAGE`` and has all required phrases."""
    if not all(phrase in _encode_words(words) for phrase in template.essential):
        return None
    runs = _align_words(template.words, words, anchor)
    matched = sum(run.size for run in runs)
    start = runs[0].b
    end = runs[-1].b + runs[-1].size
    coverage = matched / len(template.words)
    notice = _encode_words(words[start:end])
    if coverage < MIN_COVERAGE or not all(
        phrase in notice for phrase in template.essential
    ):
        return None
    gaps = [
        (
            template.words[left.a + left.size : right.a],
            words[left.b + left.size : right.b],
        )
        for left, right in pairwise(
            [Match(0, start, 0), *runs, Match(len(template.words), end, 0)]
        )
    ]
    differences = [
        (" ".join(expected), " ".join(found))
        for expected, found in gaps
        if expected or found
    ]
    score = matched - sum(max(len(expected), len(found)) for expected, found in gaps)
    counts = score, matched, len(template.words)
    return _Reading(*counts, start, end, template.license, 0.0, coverage, differences)


def _align_words(expected: list[str], found: list[str], anchor: Match) -> list[Match]:
    """Return runs of matching words, extending from the anchor in both directions."""
    a, b, size = anchor
    before = _significant_matches(expected[:a][::-1], found[:b][::-1])
    after = _significant_matches(expected[a + size :], found[b + size :])
    return [
        *(
            Match(a - run.a - run.size, b - run.b - run.size, run.size)
            for run in reversed(before)
        ),
        anchor,
        *(Match(a + size + run.a, b + size + run.b, run.size) for run in after),
    ]


def _significant_matches(expected: list[str], found: list[str]) -> list[Match]:
    """Return the common prefix and any later matching runs unlikely to be coincidental.

    A run is kept if the preceding gap is at most ``GAP_PER_WORD`` times its length. Words that
    match on either side of a gap are assigned to the later run, because an inserted sentence often
    starts with the same words as the next one.
    """
    min_len = min(len(expected), len(found))
    prefix_len = next((i for i in range(min_len) if expected[i] != found[i]), min_len)
    runs = [Match(0, 0, prefix_len)]
    if prefix_len < min_len:
        matcher = SequenceMatcher(
            None, expected[prefix_len:], found[prefix_len:], False
        )
        for a, b, size in matcher.get_matching_blocks()[:-1]:
            a = prefix_len + a
            b = prefix_len + b
            prev = runs[-1]
            if b - prev.b - prev.size > GAP_PER_WORD * size:
                continue
            while a > prev.a and b > prev.b and expected[a - 1] == found[b - 1]:
                a, b, size = a - 1, b - 1, size + 1
            runs[-1] = prev._replace(size=min(prev.size, a - prev.a, b - prev.b))
            runs.append(Match(a, b, size))
    return [run for run in runs if run.size]


def _normalize_words(words) -> list[str]:
    return [
        word.lower().replace("licenc", "licens").replace("https", "http")
        for word in words
    ]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _compressed_size(data: bytes) -> int:
    return len(zstandard.compress(data, COMPRESSION_LEVEL))
