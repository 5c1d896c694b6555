"""Byte-pair encoding (BPE) by dynamic programming over the last token of each word prefix.

Two tokens are *compatible* if encoding their concatenated symbols yields the same two tokens. A
token sequence is a valid encoding if and only if all adjacent pairs are compatible (Berglund and
van der Merwe, 2023). Of the tokens that end a prefix, exactly one is therefore compatible with the
last token of the preceding text. Encoding is linear in word length and never applies a merge.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, lru_cache
from math import inf

import numpy as np
import pyarrow as pa

CACHED_PAIRS = 1 << 18

# Vectorizing across words, one symbol position at a time, needs this many words to pay off.
MIN_VECTORIZED_BATCH_SIZE = 64

# Rank of a base symbol, which precedes every merge.
UNMERGED = -1


class SuffixAutomaton:
    """Finds the tokens that end at each input symbol (Aho and Corasick, 1975).

    Each state represents the longest input suffix that is a token prefix. The initial state is 0.

    Attributes:
        longest: the longest token ending at each state.
        shorter: for each token, the longest token that is a proper suffix of it.
        lengths: the length of each token in symbols.
    """

    def __init__(self, token_strings: Mapping[int, str]):
        token_ids = {"": 0} | {text: token for token, text in token_strings.items()}
        self._spellings = token_strings
        self._prefixes = sorted(
            {text[:end] for text in token_ids for end in range(len(text) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        vocabulary = [
            token_strings.get(token, "") for token in range(max(token_strings) + 1)
        ]
        self.longest = np.array(
            [_lookup_longest_suffix(prefix, token_ids) for prefix in self._prefixes]
        )
        self.shorter = np.array(
            [_lookup_longest_suffix(text[1:], token_ids) for text in vocabulary]
        )
        self.lengths = np.array([len(text) for text in vocabulary])

    def step(self, state: int, symbol: int) -> int:
        """Return the next state after consuming ``symbol``."""
        return _lookup_longest_suffix(
            self._prefixes[state] + self._spellings[symbol], self._states
        )


class MergeTable:
    """The BPE merge rules of a vocabulary, expressed as token IDs.

    Args:
        alphabet: token IDs of the base symbols.
        merges: (left, right, merged) token IDs for each rule, highest priority first.
    """

    def __init__(self, alphabet: Iterable[int], merges: Iterable[tuple[int, int, int]]):
        token_strings = {symbol: chr(index) for index, symbol in enumerate(alphabet)}
        self._origins = {symbol: (UNMERGED, symbol, symbol) for symbol in token_strings}
        self._ranks = {}
        for rank, (left, right, token) in enumerate(merges):
            if (
                left not in self._origins
                or right not in self._origins
                or token in self._origins
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            # A token is unreachable if its symbols encode to something else.
            if (
                left in token_strings
                and right in token_strings
                and self.compatible(left, right)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]
            self._origins[token], self._ranks[left, right] = (rank, left, right), rank
        self._automaton = SuffixAutomaton(token_strings)

    def encode(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Encode the words delimited by ``bounds``, backtracking from the end of each word."""
        last_ids = self.last_tokens(symbols, bounds)
        is_token_end = np.zeros(len(symbols), bool)
        starts, ends = bounds[:-1], bounds[1:]
        while len(active := np.flatnonzero(starts < ends)):
            starts, ends = starts[active], ends[active]
            is_token_end[ends - 1] = True
            ends = ends - self._automaton.lengths[last_ids[ends - 1]]
        token_ends = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            token_ends.searchsorted(bounds), last_ids[token_ends].astype(np.int32)
        )

    def last_tokens(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the last token ID of the word prefix ending at each symbol."""
        last_ids = np.empty(len(symbols), np.int64)
        sizes = np.diff(bounds)
        use_scalar = (
            sizes
            > np.sort(np.r_[sizes, [0] * MIN_VECTORIZED_BATCH_SIZE])[
                -MIN_VECTORIZED_BATCH_SIZE
            ]
        )
        for word_index in np.flatnonzero(use_scalar):
            word_slice = slice(bounds[word_index], bounds[word_index + 1])
            last_ids[word_slice] = self._fill_one(symbols[word_slice].tolist())
        self._fill_together(
            last_ids, symbols, bounds[:-1][~use_scalar], sizes[~use_scalar]
        )
        return last_ids

    def compatible(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the token boundary when the pair is re-encoded.

        Merges are undone in reverse order. At each step, the pair at the boundary must not take
        priority over the merge just undone. Rank ties go to the leftmost merge.
        """
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank != UNMERGED:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _fill_one(self, symbols: list[int]) -> list[int]:
        (step, compatible), automaton = self._remembered, self._automaton
        state = 0
        last_ids = []
        length = automaton.lengths.item
        for symbol in symbols:
            token = automaton.longest.item(state := step(state, symbol))
            while length(token) <= len(last_ids) and not compatible(
                last_ids[-length(token)], token
            ):
                token = automaton.shorter.item(token)
            last_ids.append(token)
        return last_ids

    def _fill_together(
        self,
        last_ids: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Fill ``last_ids`` like ``_fill_one``, vectorized across words at each symbol position."""
        (step, compatible), automaton = self._remembered, self._automaton
        states = np.zeros(len(starts), np.int64)
        for offset in range(sizes.max(initial=0)):
            starts, states, sizes = (
                values[sizes > offset] for values in (starts, states, sizes)
            )
            positions = starts + offset
            states = _map_distinct_pairs(step, states, symbols[positions])
            tokens = automaton.longest[states]
            while len(positions):
                last_ids[positions] = tokens
                has_previous = automaton.lengths[tokens] <= offset
                positions = positions[has_previous]
                tokens = tokens[has_previous]
                previous_tokens = last_ids[positions - automaton.lengths[tokens]]
                is_incompatible = (
                    _map_distinct_pairs(compatible, previous_tokens, tokens) == 0
                )
                positions = positions[is_incompatible]
                tokens = automaton.shorter[tokens[is_incompatible]]

    @cached_property
    def _remembered(self) -> tuple[Callable, Callable]:
        return tuple(
            map(lru_cache(CACHED_PAIRS), (self._automaton.step, self.compatible))
        )


def _lookup_longest_suffix(text: str, lookup: Mapping[str, int]) -> int:
    while text not in lookup:
        text = text[1:]
    return lookup[text]


def _map_distinct_pairs(
    function: Callable, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply ``function`` to each (left, right) pair, evaluating each distinct pair only once."""
    pairs = pa.array(left << 32 | right).dictionary_encode()
    distinct = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
    values = np.fromiter(
        map(function, *(column.tolist() for column in distinct)), np.int64
    )
    return values[pairs.indices.to_numpy()]
