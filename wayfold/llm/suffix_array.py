"""Find equal byte windows using a suffix array built by Lyndon grouping.

Construction follows Baier ("Linear-time suffix sorting: a new approach for suffix array
construction", CPM 2016). Symbols are phrases of a few dozen bytes, produced by content-defined
chunking. Each cut point depends only on the preceding bytes, so equal passages map to equal symbol
sequences. Suffixes that start inside a phrase are ordered using those that start at a cut point.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wayfold.llm.batches import run_start_mask

_BLOCK_SIZE = 1 << 15


def build_suffix_array(symbols: list[int]) -> list[int]:
    """Return the start positions of all suffixes of `symbols`, in lexicographic suffix order."""
    group, prev_smaller = _build_lyndon_groups(symbols)
    # A group's id is its first slot. Its suffixes share a Lyndon prefix, so they are ordered by
    # the suffixes that follow that prefix, which are smaller and therefore already placed.
    # The prefixes that end just before a suffix lie on one chain of previous-smaller pointers.
    suffix_array = [len(symbols)] * (len(symbols) + 1)
    next_slot = list(range(len(symbols) + 1))
    for suffix_start in suffix_array:
        position = suffix_start - 1
        while slot := group[position]:
            suffix_array[next_slot[slot]] = position
            next_slot[slot] += 1
            group[position] = 0
            position = prev_smaller[position]
    return suffix_array[1:]


def _build_lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Group suffixes by their longest Lyndon prefix and compute previous-smaller pointers.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    By the time a group is processed its prefix is complete. It extends the prefixes of the suffixes
    that the group's members point to, which therefore move to the top of their own groups.
    Slot 0 is reserved for the empty suffix, which is also the sentinel at position -1.
    """
    n = len(symbols)
    group = [0] * (n + 1)
    prev_smaller = [-1] * (n + 1)
    group_size = [0] * (n + 1)
    members: list[list[int] | None] = [None] * (n + 1)

    def create_group(slot: int, positions: list[int]) -> None:
        members[slot], group_size[slot] = positions, len(positions)
        for position in positions:
            group[position] = slot

    positions_by_symbol = defaultdict(list)
    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    slot = 1
    for symbol in sorted(positions_by_symbol):
        create_group(slot, positions_by_symbol[symbol])
        slot += group_size[slot]

    for slot in range(n, 0, -1):
        if members[slot] is None:
            continue
        extension_counts: dict[int, int] = {}
        for position in members[slot]:
            if group[position] == slot:
                prev_pos = position - 1
                while group[prev_pos] >= slot:
                    prev_pos = prev_smaller[prev_pos]
                prev_smaller[position] = prev_pos
                extension_counts[prev_pos] = extension_counts.get(prev_pos, 0) + 1
        extension_counts.pop(-1, None)

        subgroups = defaultdict(list)
        for prev_pos, count in extension_counts.items():
            subgroups[-count, group[prev_pos]].append(prev_pos)
        for (_, old_slot), positions in sorted(subgroups.items()):
            group_size[old_slot] -= len(positions)
            create_group(old_slot + group_size[old_slot], positions)
    return group, prev_smaller


def build_lcp_array(symbols: list[int], suffix_array: list[int]) -> list[int]:
    """Return each suffix's common prefix length with its predecessor (Kasai et al., 2001)."""
    lcp = [0] * len(suffix_array)
    length = 0
    text = [*symbols, None]
    for position, rank in enumerate(np.argsort(suffix_array).tolist()):
        if rank:
            prev_pos = suffix_array[rank - 1]
            while text[position + length] == text[prev_pos + length]:
                length += 1
            lcp[rank] = length
        length -= length > 0
    return lcp


def gram_length(window: int) -> int:
    """Return the n-gram length in bytes used to select minimizers for this window size."""
    return min(8, max(1, window // 4))


def find_minimizers(
    data: bytes, gram_size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the leftmost minimum-hash n-gram in each sliding window of `width` positions.

    Returns each minimizer's position and the start of the first window that selected it.
    """
    num_windows = len(data) - gram_size - width + 2
    grams = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    minimizers = [np.zeros(0, int)]
    window_starts = [np.zeros(0, int)]
    for block_start in range(0, num_windows, _BLOCK_SIZE):
        block = grams[
            block_start : min(block_start + _BLOCK_SIZE, num_windows) + width - 1
        ] << (64 - 8 * gram_size)
        keys = block * 0x9E3779B97F4A7C15 & 0xFFFFFFFF00000000
        keys |= np.arange(len(block), dtype=np.uint64)
        covered_width = 1
        while step := min(covered_width, width - covered_width):
            keys = np.minimum(keys[:-step], keys[step:])
            covered_width += step
        run_starts = np.flatnonzero(run_start_mask(keys))
        minimizers.append((keys[run_starts] & 0xFFFFFFFF).astype(int) + block_start)
        window_starts.append(run_starts + block_start)
    minimizers = np.concatenate(minimizers)
    window_starts = np.concatenate(window_starts)
    is_run_start = run_start_mask(minimizers)
    return minimizers[is_run_start], window_starts[is_run_start]


def find_equal_windows(
    data: bytes, segment_offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find equal windows of `window` bytes within the segments delimited by `segment_offsets`.

    Yields (left, right) arrays of start positions. Each set of equal windows forms one chain of
    pairs, so all but one of its members appear on the right. Segments must be non-empty.
    """
    max_gap = max(1, window // 6)
    gram_size = gram_length(window)
    # Cut points are at most `max_gap` apart, and each depends on the previous `context_size` bytes.
    context_size = 2 * (max_gap - 1) + gram_size
    cut_points = np.union1d(
        find_minimizers(data, gram_size, max_gap)[0] + max_gap - 1 + gram_size,
        segment_offsets,
    )
    padded_bytes = np.frombuffer(data + bytes(context_size + max_gap), np.uint8)
    positions, lcp = _build_sparse_suffix_array(
        data, padded_bytes, cut_points, segment_offsets, max_gap
    )

    # Represent each window by its first cut point at an offset of at least `context_size`. Equal
    # windows share that offset, the bytes before it, and all later cut points.
    offset_in_segment = (
        positions
        - segment_offsets[np.searchsorted(segment_offsets, positions, side="right") - 1]
    )
    prev_cut_distance = (
        positions - cut_points[np.searchsorted(cut_points, positions) - 1]
    )
    max_lookback = np.minimum(offset_in_segment, context_size + prev_cut_distance - 1)
    has_long_lcp = lcp > window - context_size - max_gap
    ranks = np.flatnonzero(
        (has_long_lcp | np.roll(has_long_lcp, -1)) & (max_lookback >= context_size)
    )
    prefixes = sliding_window_view(padded_bytes, context_size)[
        positions[ranks] - context_size
    ]
    prefix_ids = np.unique(
        prefixes.view(f"V{context_size}").ravel(), return_inverse=True
    )[1]

    for lookback in range(context_size, context_size + max_gap):
        prefix_order = np.argsort(prefix_ids, kind="stable")
        ranks = ranks[prefix_order]
        prefix_ids = np.cumsum(run_start_mask(prefix_ids[prefix_order]))
        lcp_intervals = np.cumsum(lcp < window - lookback)[ranks]
        match_idx = np.flatnonzero(~run_start_mask(prefix_ids, lcp_intervals))
        yield positions[ranks[match_idx - 1]] - lookback, positions[
            ranks[match_idx]
        ] - lookback
        can_extend = max_lookback[ranks] > lookback
        ranks = ranks[can_extend]
        prefix_ids = (
            prefix_ids[can_extend] * 256 + padded_bytes[positions[ranks] - lookback - 1]
        )


def _build_sparse_suffix_array(
    data: bytes,
    padded_bytes: np.ndarray,
    cut_points: np.ndarray,
    segment_offsets: np.ndarray,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cut points in suffix order and the corresponding LCP array in bytes."""
    # End each segment with an empty phrase, mapped to a unique sentinel that no match can cross.
    phrase_offsets = np.sort(np.concatenate([cut_points, segment_offsets[1:]]))
    phrases = [data[start:end] for start, end in pairwise(phrase_offsets.tolist())]
    alphabet = {phrase: rank for rank, phrase in enumerate(sorted(set(phrases)))}
    symbols = [alphabet[phrase] or -1 - i for i, phrase in enumerate(phrases)]

    suffix_array = build_suffix_array(symbols)
    phrase_lcp = np.array(build_lcp_array(symbols, suffix_array))
    suffix_array = np.array(suffix_array)
    mismatch = suffix_array + phrase_lcp
    prev_mismatch = np.roll(suffix_array, 1) + phrase_lcp
    lookahead = sliding_window_view(padded_bytes, max_gap)
    phrase_lengths = np.diff(phrase_offsets)
    prefix_mask = np.logical_and.accumulate(
        lookahead[phrase_offsets[mismatch]] == lookahead[phrase_offsets[prev_mismatch]],
        axis=1,
    )
    partial_lcp = np.minimum(
        prefix_mask.sum(axis=1),
        np.minimum(phrase_lengths[mismatch], phrase_lengths[prev_mismatch]),
    )
    return (
        phrase_offsets[suffix_array],
        phrase_offsets[mismatch] - phrase_offsets[suffix_array] + partial_lcp,
    )
