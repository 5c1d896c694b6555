"""Shingling, MinHash LSH bands, and odd sketches for estimating high Jaccard similarities.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
shared by two texts cancel in the XOR of their sketches, so its population count reflects only the
symmetric difference, and the estimate is most precise for highly similar texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.texts import mix_hashes, offsets, concat_ranges, split_words

NUM_PERMUTATIONS = 512
NUM_BANDS = 40
SKETCH_BITS = 1024
SHINGLE_BATCH_SIZE = 128

# Maximum probability that a pair exactly at the threshold shares no band. Its similarity estimate
# is allowed to be this many standard deviations too low, which gives a comparable miss rate.
BAND_MISS_PROBABILITY = 1e-6
ESTIMATE_DEVIATIONS = 5

SKETCH_SCHEMA = "n_shingles bigint, bands array<bigint>, parity binary"

_SEEDS = np.array(
    [xxh3_64_intdigest(b"", seed) | 1 for seed in range(NUM_PERMUTATIONS)], np.uint64
)
_PERMUTATIONS = _SEEDS.astype(np.uint32)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle. A text with no words yields none and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent from 50 to 100"
            )

    @cached_property
    def band_rows(self) -> int:
        """Maximum rows per band that keep the miss rate within ``BAND_MISS_PROBABILITY``."""
        row_counts = range(1, NUM_PERMUTATIONS // NUM_BANDS + 1)
        threshold = self.percent / 100
        return max(
            rows
            for rows in row_counts
            if (1 - threshold**rows) ** NUM_BANDS <= BAND_MISS_PROBABILITY
        )

    @cached_property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to qualify for exact comparison."""
        threshold = self.percent / 100
        flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        decay = math.exp(-4 * flips / SKETCH_BITS)
        flips_variance = SKETCH_BITS / 4 * (1 / decay - 1) - flips
        variance = (
            threshold * (1 - threshold) / NUM_PERMUTATIONS
            + flips_variance / (2 * NUM_PERMUTATIONS) ** 2
        )
        return threshold - ESTIMATE_DEVIATIONS * math.sqrt(variance)

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        vocab_hashes = map(
            xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]
        return [
            self._shingles(word_hashes[start:end])
            for start, end in pairwise(words.bounds)
        ]

    def sketches(self, texts: list[bytes]) -> list[tuple]:
        """Return a sketch of each text, conforming to ``SKETCH_SCHEMA``."""
        return [self._sketch(shingles) for shingles in self.shingle_sets(texts)]

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = mix_hashes(shingles[:-1]) + word_hashes[offset:]
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def _sketch(self, shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, [], b""
        samples = mix_hashes(_minhash_signature(shingles) * _SEEDS)
        bands = samples[: NUM_BANDS * self.band_rows].reshape(NUM_BANDS, -1).sum(axis=1)
        flips = np.bincount(
            (samples % SKETCH_BITS).view(np.int64), minlength=SKETCH_BITS
        )
        return len(shingles), bands.view(np.int64), np.packbits(flips & 1).tobytes()


class ShingleIndex:
    """An index of complete shingle sets for exact one-to-many Jaccard comparisons."""

    def __init__(self, texts: Sequence[bytes], similarity: Similarity):
        shingle_sets = similarity.shingle_sets(texts)
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # A shingle unique to one text counts toward its set size but never toward an intersection.
        is_shared = doc_freqs[shingle_ids] > 1
        self._percent = similarity.percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._numbers = shingle_ids[is_shared]
        self._bounds = offsets(is_shared)[offsets(self._sizes)]
        self._counts = np.diff(self._bounds)
        self._marked = np.zeros(len(doc_freqs), bool)

    def near_duplicates(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the query meets the threshold."""
        max_intersections = np.minimum(
            self._counts[query_index], self._counts[candidates]
        )
        candidates = candidates[
            self._suffices(max_intersections, query_index, candidates)
        ]
        query_shingles = self._numbers[
            self._bounds[query_index] : self._bounds[query_index + 1]
        ]
        self._marked[query_shingles] = True
        counts = self._counts[candidates]
        in_query = self._marked[
            self._numbers[concat_ranges(self._bounds[candidates], counts)]
        ]
        self._marked[query_shingles] = False
        intersections = np.add.reduceat(in_query, offsets(counts)[:-1], dtype=np.int64)
        return candidates[self._suffices(intersections, query_index, candidates)]

    def _suffices(
        self, intersections: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * intersections >= self._percent * (
            self._sizes[query_index] + self._sizes[candidates] - intersections
        )


def as_bitmaps(sketches: Sequence[bytes]) -> np.ndarray:
    """Deserialize odd sketches into a matrix with one bitmap per row."""
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def estimate_similarities(
    bitmap: np.ndarray, candidate_bitmaps: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one text to each candidate from their odd sketches."""
    hamming_distances = np.bitwise_count(bitmap ^ candidate_bitmaps).sum(axis=1)
    parity_bias = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def _minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation of the odd 32-bit integers."""
    values = shingles.astype(np.uint32)[:, None] | 1
    signature = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        permuted = values[start : start + SHINGLE_BATCH_SIZE] * _PERMUTATIONS
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature
