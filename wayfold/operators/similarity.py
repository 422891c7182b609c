"""An exact trigram similarity join that avoids comparing all pairs.

Uses prefix filtering with adaptive prefixes (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). With each text's trigrams (the `pieces` column) sorted by ascending
frequency, two similar texts must share trigrams within a short prefix. Only those trigrams serve
as join signatures. Hot signatures are replaced by longer ones, and any that remain hot are
handled by a sharded join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from wayfold.operators.joins import sharded_join, skew_join
from wayfold.operators.unions import union_all
from wayfold.workspace import materialize

# A signature shared by more texts than this is extended by one trigram, up to the maximum length.
MAX_TEXTS_PER_SIGNATURE = 1000
_MAX_SIGNATURE_LENGTH = 4

# Keeps floating-point error from making a bound too tight.
_EPSILON = 1e-9


def find_similar_pairs(
    texts: DataFrame,
    threshold: float,
    max_texts_per_signature: int = MAX_TEXTS_PER_SIGNATURE,
) -> DataFrame:
    """Find all pairs of distinct `text` values with trigram Jaccard similarity >= `threshold`.

    Returns `text_a` < `text_b` and their `similarity`. Trigrams are not padded, so a text of fewer
    than three code points never matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with_ids = (
        texts.select("text").distinct().withColumn("id", monotonically_increasing_id())
    )
    texts = materialize(_with_trigrams(materialize(with_ids)))

    pairs = _find_candidate_pairs(
        _build_signatures(texts, threshold, max_texts_per_signature), threshold
    )
    for side in "ab":
        pairs = skew_join(
            pairs, _add_column_suffix(texts.drop("bitmap"), side), f"id_{side}"
        )
    overlap = F.size(array_intersect("pieces_a", "pieces_b"))
    return pairs.select(
        least("text_a", "text_b").alias("text_a"),
        greatest("text_a", "text_b").alias("text_b"),
        (overlap / (F.size("pieces_a") + F.size("pieces_b") - overlap)).alias(
            "similarity"
        ),
    ).filter(col("similarity") >= threshold)


def _with_trigrams(texts: DataFrame) -> DataFrame:
    """Add the distinct trigrams as `pieces`, rarest first, and a 64-bit `bitmap` of their hashes.

    Each trigram is encoded by packing its three 21-bit code points into one integer.
    """
    trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))."), 1))
    trigram_code = sum(
        F.ascii(substring("trigram", i + 1, 1)).cast("bigint") * 2 ** (21 * i)
        for i in range(3)
    )
    exploded = texts.select("id", explode(trigrams).alias("trigram"))
    encoded = exploded.select("id", trigram_code.alias("piece"))
    # Spark underestimates exploded rows. Materialize the counts so it knows their actual size
    # and broadcasts that side instead.
    with_counts = skew_join(
        encoded, materialize(encoded.groupBy("piece").count()), "piece"
    )

    rarest_first = sort_array(collect_list(struct("count", "piece")))["piece"]
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("piece"), lit(64))
    )
    trigram_sets = with_counts.groupBy("id").agg(
        rarest_first.alias("pieces"), bit_or(bit).alias("bitmap")
    )
    return texts.join(trigram_sets.hint("merge"), "id")


def _build_signatures(texts: DataFrame, threshold: float, max_texts: int) -> DataFrame:
    """Return one row per text and `signature`, a hash of the first trigrams a match might share.

    `used` is the number of trigrams consumed out of the text's `size`. Skipped trigrams are assumed
    not to be shared, which leaves `potential` as an upper bound on the overlap. It must be at least
    `needs`, the minimum overlap for any match.
    """
    size = F.size("pieces")
    initial_state = {
        "signature": lit(0),
        "used": lit(0),
        "size": size,
        "potential": size,
    }
    pending = texts.withColumns(
        initial_state | {"needs": ceil(size * threshold - _EPSILON).cast("int")}
    )
    completed, length = [], 1
    while True:
        signatures = _extend_signatures(pending).drop("text", "pieces")
        hot_signatures = (
            signatures.groupBy("signature").count().filter(col("count") > max_texts)
        )
        if length == _MAX_SIGNATURE_LENGTH or hot_signatures.isEmpty():
            return union_all([*completed, signatures])
        signatures = materialize(
            skew_join(signatures, hot_signatures, "signature", "left")
        )
        is_hot = col("count").isNotNull()
        # Two very short texts can be similar without sharing another trigram.
        completed.append(signatures.filter(~is_hot | (col("needs") <= length)))
        length += 1
        extendable = signatures.filter(is_hot & (col("used") < col("size"))).drop(
            "count"
        )
        pending = skew_join(extendable, texts.select("id", "pieces"), "id").withColumn(
            "needs", greatest("needs", lit(length))
        )


def _extend_signatures(signatures: DataFrame) -> DataFrame:
    """Generate every valid extension of each signature by one later trigram."""
    skip = col("skip")
    used = col("used")
    potential = col("potential")
    skips = sequence(lit(0), potential - col("needs"))
    updates = {
        "signature": xxhash64("signature", col("pieces")[used + skip]),
        "used": used + skip + 1,
        "potential": potential - skip,
    }
    return (
        signatures.withColumn("skip", explode(skips)).withColumns(updates).drop("skip")
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return distinct pairs `id_a` < `id_b` that share a signature and could meet `threshold`."""
    projected = signatures.select("signature", "id", "size", "bitmap", "potential")
    left, right = (
        _add_column_suffix(projected, side).withColumnRenamed(
            f"signature_{side}", "signature"
        )
        for side in "ab"
    )
    total_size = col("size_a") + col("size_b")
    # Each bit that differs between the bitmaps implies a trigram that only one of the texts has.
    hamming_distance = bit_count(col("bitmap_a").bitwiseXOR(col("bitmap_b")))
    max_overlap = least(
        "potential_a", "potential_b", (total_size - hamming_distance) / 2
    )
    can_match = max_overlap >= total_size * (threshold / (1 + threshold)) - _EPSILON
    pairs = sharded_join(left, right, ["signature"]).filter(
        can_match & (col("id_a") < col("id_b"))
    )
    return pairs.select("id_a", "id_b").distinct()


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[f"{column}_{suffix}" for column in df.columns])
