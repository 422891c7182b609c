"""Byte-pair encoding (BPE) by dynamic programming over the last token of each prefix.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
re-encoding the pair yields the same two tokens. Each prefix therefore has exactly one valid last
token. An Aho-Corasick automaton lists the candidate tokens ending at each position, and each is
checked against the last token of the preceding prefix. Backtracking then recovers the token ids.

Texts are sequences of *symbols*, the ids of the base (unmerged) tokens. Encoding is vectorised
across thousands of short segments, advancing one position per NumPy step.
"""

import math
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np

from wayfold.llm.batches import offsets

_CACHE_BITS = 21
_MAX_VECTORISED_LENGTH = 256

Spelling = tuple[int, ...]


class PrefixTable:
    """A BPE encoder built from each token's symbol sequence. Higher-scoring merges apply first."""

    def __init__(self, spellings: dict[int, Spelling], scores: list[float]):
        self.lengths = np.array(
            [len(spellings.get(token, ())) for token in range(len(scores))]
        )
        vocab = {spelling: token for token, spelling in spellings.items()}
        merges = {
            (vocab[spelling[:split]], vocab[spelling[split:]]): token
            for spelling, token in vocab.items()
            for split in range(1, len(spelling))
            if spelling[:split] in vocab and spelling[split:] in vocab
        }
        self._merge_score = _PairMap(
            {pair: scores[token] for pair, token in merges.items()}, -math.inf
        )
        bigrams = _PairMap(
            {pair: 1 for spelling in vocab for pair in pairwise(spelling)}, 0
        )

        traces = [
            _trace_merges(spellings.get(t, (t,)), merges, scores)
            for t in range(len(scores))
        ]
        steps = [step for trace in traces for step in trace]
        self._first_step = offsets([len(trace) for trace in traces])
        self._leftmost, self._rightmost, self._next_score = map(
            np.array, zip(*steps, strict=True)
        )
        self._build_automaton(
            {spelling: t for spelling, t in vocab.items() if traces[t][-1][0] == t}
        )

        self.joinable = _PairCache(bigrams.get)
        self._advance = _PairCache(self._follow)
        self._compatible = _PairCache(self._replay)

    def encode(
        self, symbols: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each segment between `boundaries` independently; return token ids and offsets."""
        sizes = np.diff(boundaries)
        last_tokens = np.zeros(len(symbols), np.int32)
        is_token_end = np.zeros(len(symbols), bool)
        is_short = sizes <= _MAX_VECTORISED_LENGTH
        starts = boundaries[:-1][is_short]
        ends = boundaries[1:][is_short]
        self._fill(symbols, starts, ends, last_tokens)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.lengths[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]

        for start, end in zip(
            boundaries[:-1][~is_short], boundaries[1:][~is_short], strict=True
        ):
            last_tokens[start:end] = self._fill_alone(symbols[start:end].tolist())
            while end > start:
                is_token_end[end - 1] = True
                end -= self.lengths[last_tokens[end - 1]]
        return last_tokens[is_token_end], offsets(is_token_end)[boundaries]

    def _fill(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
    ):
        state = np.zeros(len(positions), int)
        prefix_len = 0
        while len(positions):
            state = self._advance(state, symbols[positions])
            prefix_len = prefix_len + 1
            pending, token = positions, self._longest[state]
            while len(pending):
                # Skip the check for the shortest candidate, since one candidate must be compatible.
                length = self.lengths[token]
                suffix_token = self._shorter[token]
                last_tokens[pending] = token
                check_idx = np.flatnonzero((length < prefix_len) & (suffix_token >= 0))
                prev_token = last_tokens[pending[check_idx] - length[check_idx]]
                failed_idx = check_idx[
                    self._compatible(prev_token, token[check_idx]) == 0
                ]
                pending = pending[failed_idx]
                token = suffix_token[failed_idx]
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            state = state[active]

    def _fill_alone(self, symbols: list[int]) -> list[int]:
        """Build the last-token table for one long segment, where vectorising would gain little."""
        last_tokens, state = [], 0
        for prefix_len, symbol in enumerate(symbols, 1):
            state = self._advance.one(state, symbol)
            token = int(self._longest[state])
            while (length := self.lengths[token]) < prefix_len:
                if self._compatible.one(last_tokens[-length], token):
                    break
                token = int(self._shorter[token])
            last_tokens.append(token)
        return last_tokens

    def _build_automaton(self, vocab: dict[Spelling, int]) -> None:
        prefixes = {
            spelling[:end] for spelling in vocab for end in range(len(spelling) + 1)
        }
        states = {prefix: state for state, prefix in enumerate(sorted(prefixes))}

        def find_longest_suffix(
            spelling: Spelling, lookup: dict[Spelling, int], min_start: int
        ) -> int:
            suffixes = (
                spelling[start:] for start in range(min_start, len(spelling) + 1)
            )
            return next((lookup[suffix] for suffix in suffixes if suffix in lookup), -1)

        children = {
            (states[prefix[:-1]], prefix[-1]): state
            for prefix, state in states.items()
            if prefix
        }
        self._child = _PairMap(children, 0)
        self._fallback = np.array(
            [find_longest_suffix(prefix, states, 1) for prefix in states]
        )
        self._longest = np.array(
            [find_longest_suffix(prefix, vocab, 0) for prefix in states]
        )
        self._shorter = np.full(len(self.lengths), -1)
        self._shorter[list(vocab.values())] = [
            find_longest_suffix(spelling, vocab, 1) for spelling in vocab
        ]

    def _follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        next_state = self._child.get(state, symbol)
        failed_idx = np.flatnonzero((next_state == 0) & (state > 0))
        if len(failed_idx):
            next_state[failed_idx] = self._follow(
                self._fallback[state[failed_idx]], symbol[failed_idx]
            )
        return next_state

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each token pair's merges and check that no cross-boundary merge applies first."""
        compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pair_idx):
            cross_score = self._merge_score.get(
                self._rightmost[left], self._leftmost[right]
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # Ties in score go to the leftmost merge.
            incompatible = (cross_score > left_score) & (cross_score >= right_score)
            compatible[pair_idx[incompatible]] = False
            active = ~incompatible & (np.maximum(left_score, right_score) > -math.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
        return compatible


def _trace_merges(
    spelling: Spelling, merges: dict[tuple[int, int], int], scores: list[float]
) -> list[tuple[int, int, float]]:
    """Run BPE on `spelling`, recording (first token, last token, next merge score) at each step."""
    tokens, steps = list(spelling), []
    while candidates := [
        (-scores[merges[pair]], i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        neg_score, i = min(candidates)
        steps.append((tokens[0], tokens[-1], -neg_score))
        tokens[i : i + 2] = [merges[tokens[i], tokens[i + 1]]]
    return [*steps, (tokens[0], tokens[-1], -math.inf)]


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _PairMap:
    """A read-only map keyed by pairs of small integers, with vectorised lookups."""

    def __init__(self, entries: dict[tuple[int, int], float], default: float):
        pairs = sorted(entries)
        self.keys = np.array(
            [*(left << 32 | right for left, right in pairs), 2**63 - 1]
        )
        self.values = np.array([*(entries[pair] for pair in pairs), default])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pairs(left, right)
        positions = np.searchsorted(self.keys, keys)
        return self.values[np.where(self.keys[positions] == keys, positions, -1)]


class _PairCache:
    """A fixed-size cache for a function of two integer arrays. Cached entries are not pickled."""

    keys = values = single = None

    def __init__(self, function: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        self.function = function

    def __getstate__(self) -> dict:
        return {"function": self.function}

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.keys is None:
            self.keys, self.values = np.full(1 << _CACHE_BITS, -1), np.zeros(
                1 << _CACHE_BITS, "i4"
            )
        keys = _pack_pairs(left, right)
        slots = keys * 0x61C8864680B583EB >> (64 - _CACHE_BITS)
        values = self.values[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = self.function(new_keys >> 32, new_keys & 0xFFFFFFFF)[
                inverse
            ]
            self.keys[slots[misses]], self.values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values

    def one(self, left: int, right: int) -> int:
        if self.single is None:
            self.single = lru_cache(1 << 16)(
                lambda *pair: int(self(*np.array(pair)[:, None])[0])
            )
        return self.single(left, right)
