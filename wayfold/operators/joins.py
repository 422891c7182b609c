"""Equi-joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wayfold.operators.unions import stack
from wayfold.workspace import materialize

ROWS_PER_SHARD = 5000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    compact: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the hot keys of `left`.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join adjacent to an aggregation on the
    same key does not qualify, so each hot key runs in a single task. Adding the key's hash to the
    join key forces dedicated shuffles for the join. A small side is still broadcast.

    Use `compact` for two large inputs that consist mostly of ids. A hash does not compress and
    could double their shuffle size, so only a boolean derived from it is added. Spark greatly
    underestimates the in-memory size of such inputs, so they always use a sort-merge join rather
    than a broadcast or hash join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    routing_key = F.hash(*keys)
    if compact:
        routing_key = routing_key == 0
        right = right.hint("merge")
    sides = _with_common_types(left, right, keys)
    left, right = (side.withColumn("_route", routing_key) for side in sides)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def sharded_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run a salted inner join for keys that may match many rows on both sides.

    AQE detects skew from input bytes, so it misses keys with small input but large output. This
    join salts the distinct rows of each hot key into shards on both sides, and every pair of
    shards becomes a separate join key. Rows with other keys are not replicated.
    """
    keys = list(on)
    left, right = _with_common_types(left, right, keys)
    hot_keys = _shard_counts(left, right, on, rows_per_shard)
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys)
        left = _assign_and_replicate_shards(
            left, hot_keys, on, own="_left", other="_right"
        )
        right = _assign_and_replicate_shards(
            right, hot_keys, on, own="_right", other="_left"
        )
        keys += ["_left", "_right"]
    # An explicit partition count prevents AQE from coalescing the partitions again.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(num_partitions, *keys) for side in (left, right))
    return left.join(right, keys).drop("_left", "_right")


def _with_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type, since equal values of different types hash differently."""
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            common_type = left.select(key).union(right.select(key)).schema[key].dataType
            left, right = (
                side.withColumn(key, col(key).cast(common_type))
                for side in (left, right)
            )
    return left, right


def _shard_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Return per-side shard counts for the hashed keys that need multiple shards on either side."""
    key_hash = xxhash64(*on).alias("_key")
    sides = {"_left": left.select(key_hash), "_right": right.select(key_hash)}
    shard_counts = [
        ceil(count_if(col("side") == side) / rows_per_shard).alias(side)
        for side in sides
    ]
    return (
        stack("side", sides)
        .groupBy("_key")
        .agg(*shard_counts)
        .filter(greatest(*sides) > 1)
    )


def _assign_and_replicate_shards(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row to one shard of its `own` side and replicate it to every `other` shard."""
    own_shard = pmod(xxhash64(*df.columns), col(own))
    other_shards = when(col(other) > 0, sequence(lit(0), col(other) - 1))
    return (
        df.withColumn("_key", xxhash64(*on))
        .join(hot_keys, "_key", "left")
        .fillna(1, [own, other])
        .withColumn(own, own_shard)
        .withColumn(other, explode(other_shards))
        .drop("_key")
    )
