"""Incremental table updates that rewrite only the affected key ranges.

An updated table is range-partitioned by a bigint key. Each range is a part named after its lower
bound, as in ``v000002-1f0c/from=4096``, and ends where the next range starts. An update reads and
overwrites only the ranges containing its keys, and splits oversized ones. Appended parts remain
unpartitioned until the next update merges them into the ranges.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, from_json, get, lit, when

from wayfold.sources.files import visible_files
from wayfold.sources.versions import Change, ParquetTable

ROWS_PER_RANGE = 4_000_000

_SAMPLES_PER_RANGE = 20
_MIN_KEY = -(2**63)


class AffectedRanges:
    """The key ranges affected by `changes_df`, with their existing data exposed as `rows`.

    `key` must resolve against both the table and `changes_df`, and must never be null. If a change
    can affect rows with other keys, `key_bounds` gives the minimum and maximum affected key.
    """

    def __init__(
        self,
        table: ParquetTable,
        changes_df: DataFrame,
        key: Column,
        key_bounds: tuple[Column, Column] | None = None,
    ):
        self._table, self._key = table, key
        start_by_part = {
            part: part.partition("/from=")[2] for part in table.latest().parts
        }
        unpartitioned_parts = [
            part for part, start in start_by_part.items() if not start
        ]
        part_by_start = {
            int(start): part for part, start in start_by_part.items() if start
        }
        if part_by_start:
            # Empty ranges have no part, so extend the first remaining range to cover lower keys.
            part_by_start[_MIN_KEY] = part_by_start.pop(min(part_by_start))
        self._starts = affected_starts = sorted(part_by_start)
        self._keys = changes_df.select(key.alias("key"))
        if len(part_by_start) > 1:
            bounds_df = changes_df.select(*(key_bounds or (key, key)))
            bounds_df = bounds_df.union(
                table.read(unpartitioned_parts).select(key, key)
            ).toDF("low", "high")
            affected_starts = _find_overlapping_ranges(bounds_df, self._starts)
        self._parts = unpartitioned_parts + [
            part_by_start[start] for start in affected_starts
        ]
        self.rows = table.read(self._parts)

    def replacing(self, rows: DataFrame, **progress) -> Change:
        """Build a change that overwrites these ranges with `rows`, whose keys must lie in them."""
        change = self._table.replacing(rows, self._parts, **progress)
        return _RangeChange(**vars(change), range_start=self._new_range_start)

    def _new_range_start(self) -> Column:
        """Build the partition column, sampling keys to split ranges of at least 2x target size."""
        keys_df = self._keys.union(self.rows.select(self._key))
        step = min(_SAMPLES_PER_RANGE, ROWS_PER_RANGE)
        sampled_keys = sorted(
            keys_df.sample(step / ROWS_PER_RANGE, seed=0).toArrow()[0].to_pylist()
        )
        starts = {_MIN_KEY, *self._starts}
        for _, range_keys in groupby(
            sampled_keys, lambda key: bisect_right(self._starts, key)
        ):
            range_keys = list(range_keys)
            starts.update(range_keys[step : len(range_keys) - step + 1 : step])
        return _find_range_start(self._key, sorted(starts))


@dataclass(frozen=True)
class _RangeChange(Change):
    range_start: Callable[[], Column]

    def write(self) -> None:
        df = self.rows.select(*self.table.schema.names).withColumn(
            "from", self.range_start()
        )
        df.hint("rebalance", "from").write.parquet(
            self.table.path_of(self.part), partitionBy="from"
        )

    def written_parts(self) -> list[str]:
        files = visible_files(self.table.path_of(self.part))
        return sorted({f"{self.part}/{name.partition('/')[0]}" for name in files})


def _find_overlapping_ranges(bounds_df: DataFrame, starts: list[int]) -> list[int]:
    """Return the `starts` of ranges that overlap any [`low`, `high`] interval in `bounds_df`."""
    range_starts_df = bounds_df.select(
        *[
            _find_range_start(col(bound), starts).alias(bound)
            for bound in ("low", "high")
        ]
    )
    affected_starts: set[int] = set()
    for low, high in range_starts_df.distinct().collect():
        affected_starts.update(
            starts[bisect_left(starts, low) : bisect_right(starts, high)]
        )
    return sorted(affected_starts)


def _find_range_start(key: Column, starts: list[int]) -> Column:
    """Binary search the sorted `starts` for the largest value less than or equal to `key`."""
    # Use a single JSON literal; `lit` on a list would make one JVM call per element.
    starts_array = from_json(lit(json.dumps(starts)), "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(starts_array, index + step) <= key, index + step).otherwise(
            index
        )

    return get(starts_array, aggregate(steps, lit(0), advance))
