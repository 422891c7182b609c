"""Helpers for running NumPy code over a partition in small, size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

CHUNK_BYTES = 1 << 19

# Added to each row's text size, so a chunk of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func`, which maps a list of complete texts to one value each, as an Arrow UDF.

    Nulls are passed as empty strings and invalid UTF-8 bytes as replacement characters.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_texts(batch, chunk_bytes):
                yield func(decode_utf8(batch[chunk]))

    return arrow_udf(apply, return_type)(encode_utf8(text))


def decode_utf8(encoded: pa.Array) -> list[str]:
    return [value.decode(errors="replace") for value in encoded.to_pylist()]


def chunk_texts(encoded: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about `chunk_bytes` each, without splitting any text."""
    return chunk_by_size(
        pc.binary_length(encoded).to_numpy() + _ROW_OVERHEAD_BYTES, chunk_bytes
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return row slices whose total size, excluding each slice's last row, is below `limit`."""
    starts = np.flatnonzero(run_start_mask(offsets(sizes)[:-1] // limit)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the bigint `key`.

    With many small groups, this is much cheaper than one call per group. The caller must bound
    the group size. The partition count is fixed because adaptive query execution would
    underestimate the work from the small data size and coalesce the partitions.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_group(batches, key, chunk_bytes))

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .mapInArrow(apply, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)
        )
        chunks = chunk_by_size(
            np.diff(bounds) * (batch.nbytes // len(batch)), chunk_bytes
        )
        *complete, last = (
            batch[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks
        )
        yield from complete
        pending = [last]
    yield from pending


def offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(list_offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(list_offsets) - 1), np.diff(list_offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_list_array(
    list_offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)
