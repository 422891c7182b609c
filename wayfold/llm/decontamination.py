"""Detect benchmark contamination in training documents using approximate string matching.

An item matches if a span of a document is within its *edit budget* of word insertions, deletions
and substitutions. If the item is split into budget + 1 disjoint n-grams, any such span contains at
least one of them unchanged (the pigeonhole principle). The corpus is therefore scanned only for
exact n-gram hits, and the words around each hit are verified with Myers' bit-parallel edit
distance (JACM, 1999).
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat,
    inline,
    lit,
    pmod,
    xxhash64,
)

from wayfold.llm.batches import decode_utf8, map_texts, chunk_texts, encode_utf8
from wayfold.llm.documents import attach_findings, unique_column_name, key_columns
from wayfold.llm.words import TokenizedTexts, ngram_hashes
from wayfold.operators.unions import union_all
from wayfold.workspace import materialize

_MATCHES_TYPE = "array<struct<edits: int, item_id: bigint, end: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"edits": "int32", "item_id": "int64", "end": "int32"})
)
_PREFILTER_BITS = 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 3,
    block_bytes: int = 32 << 20,
    column: str = "matches",
) -> DataFrame:
    """Add a `column` listing the `benchmark` items (`item_id`, `text`) found in each text.

    An item's edit budget is `error_rate` times its word count, rounded down; case, punctuation and
    whitespace are ignored. Each match holds the minimum `edits`, the `item_id`, and the `end`
    offset, in code points, of the first span with that distance. Matches are sorted by those fields.

    All rows are returned, and long texts are not truncated. Null or empty texts and items with
    fewer than `min_words` words never match. Benchmark items are deduplicated.

    The benchmark is sent to tasks in blocks of at most `block_bytes` plus one item. With a single
    block the documents are not shuffled; each additional block requires another scan.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1.")

    def match_block(block: DataFrame) -> Column:
        index = _NgramIndex(block.toArrow(), error_rate, max(1, min_words))
        return map_texts(index.search, _MATCHES_TYPE, "text")

    *blocks, last_block = _split_benchmark(benchmark, block_bytes)
    findings = [
        materialize(docs.select(*key_columns(), inline(match_block(b)))) for b in blocks
    ]
    matches = match_block(last_block)
    if findings:
        docs = attach_findings(docs.drop(column), union_all(findings), column)
        matches = concat(matches, coalesce(column, array().cast(_MATCHES_TYPE)))
    return docs.withColumn(column, array_sort(array_distinct(matches)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop documents matched by `find_contamination`, leaving the other rows unchanged."""
    matches_col = unique_column_name(docs, "matches")
    annotated = find_contamination(docs, benchmark, error_rate, column=matches_col)
    return annotated.filter(F.size(matches_col) == 0).drop(matches_col)


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    Each column of the edit distance matrix is stored as two bit vectors, `vp` and `vn`, marking the
    rows with a vertical delta of +1 and -1. `hp` and `hn` mark the horizontal deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vp, vn, edits = full_mask, 0, len(pattern)
    best = (edits, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        edits += bool(hp & last_row_mask) - bool(hn & last_row_mask)
        vp = (hn << 1 | ~(diagonal | hp << 1)) & full_mask
        vn = hp << 1 & diagonal & full_mask
        if edits < best[0]:
            best = (edits, end)
    return best


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, doubling the block count until every block fits the size limit."""
    items = benchmark.select(
        col("item_id").cast("bigint"), encode_utf8("text").alias("body")
    ).distinct()
    num_blocks, size = 1, F.length("body") + 16
    while True:
        block_id = pmod(xxhash64("item_id", "body"), lit(num_blocks))
        too_large = F.sum(size) - F.max(size) > block_bytes
        if (
            items.groupBy(block_id)
            .agg(too_large.alias("too_large"))
            .filter("too_large")
            .isEmpty()
        ):
            return [items.filter(block_id == i) for i in range(num_blocks)]
        num_blocks *= 2


class _NgramIndex:
    """Index of the n-grams in a block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        self.ids = items["item_id"].to_pylist()
        self.items: list[np.ndarray] = []
        for chunk in chunk_texts(items["body"]):
            words = TokenizedTexts(decode_utf8(items["body"][chunk]))
            self.items += np.split(words.hashes, words.edges[1:-1])
        self.budgets = [int(error_rate * len(item)) for item in self.items]

        ngrams = [
            (item_idx, start, end)
            for item_idx, (item, budget) in enumerate(
                zip(self.items, self.budgets, strict=True)
            )
            if len(item) >= min_words
            for start, end in pairwise(
                len(item) * i // (budget + 1) for i in range(budget + 2)
            )
        ]
        hashes = [
            ngram_hashes(self.items[item_idx][a:b], b - a)[0]
            for item_idx, a, b in ngrams
        ]
        self.hashes = np.array(hashes, np.uint64)
        self.pieces = np.array(ngrams, np.int32).reshape(-1, 3)[np.argsort(self.hashes)]
        self.hashes.sort()
        self.lengths = sorted({end - start for _, start, end in ngrams})
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.hashes >> (64 - _PREFILTER_BITS)] = True

    def search(self, texts: list[str]) -> pa.Array:
        words = TokenizedTexts(texts)
        alignments = defaultdict(set)
        for position, item_idx, offset in self._hits(words):
            alignments[words.owner[position], item_idx].add(position - offset)

        matches: list[list[tuple]] = [[] for _ in texts]
        for (text_idx, item_idx), starts in alignments.items():
            edits, end = self._verify(words, text_idx, item_idx, sorted(starts))
            if edits <= self.budgets[item_idx]:
                end_offset = words.ends[end - 1] - words.origins[text_idx]
                matches[text_idx].append((edits, self.ids[item_idx], end_offset))
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _hits(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield the word position, item index and offset within the item for each n-gram hit."""
        for length in self.lengths:
            hashes = ngram_hashes(words.hashes, length)
            candidates = np.flatnonzero(self.sieve[hashes >> (64 - _PREFILTER_BITS)])
            lo, hi = (
                self.hashes.searchsorted(hashes[candidates], side)
                for side in ("left", "right")
            )
            for position, first, end in np.column_stack([candidates, lo, hi])[
                lo < hi
            ].tolist():
                for item_idx, offset, _ in self.pieces[first:end].tolist():
                    yield position, item_idx, offset

    def _verify(
        self, words: TokenizedTexts, text_idx: int, item_idx: int, starts: list[int]
    ) -> tuple[int, int]:
        """Find the best match near the candidate `starts`, merging overlaps to avoid rescanning."""
        pattern = self.items[item_idx].tolist()
        budget = self.budgets[item_idx]
        text_start, text_end = words.edges[text_idx : text_idx + 2].tolist()
        spans: list[list[int]] = []
        for start in starts:
            begin = max(text_start, start - budget)
            end = min(text_end, start + len(pattern) + budget)
            if spans and begin <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([begin, end])
        results = []
        for begin, end in spans:
            edits, match_end = find_best_match(
                pattern, words.hashes[begin:end].tolist()
            )
            results.append((edits, begin + match_end))
        return min(results)
