"""Entity resolution of bank and ATM names into brands."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_replace,
    some,
    struct,
    when,
)

from wayfold.functions.tag_keys import DEFAULT_TAG_TYPE
from wayfold.functions.text import lower_ascii, contains_keyword, trim_ascii, words
from wayfold.operators.joins import skew_join
from wayfold.operators.ranking import most_common_value
from wayfold.operators.tags import AMENITY, BUSINESS_KEYS, SHOP
from wayfold.operators.typos import resolve_typo_chains, is_rare, find_typo_corrections
from wayfold.operators.unions import union_all
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize

BANK_AMENITIES = ("bank", "atm")

# Words that describe an outlet or a legal form rather than the brand.
_FILLER_WORDS = ("atm", "branch", "inc", "limited", "ltd", "plc", "pvt", "the")

# Substrings common to many bank names, matched against normalised spellings (without spaces).
_GENERIC_PARTS = "bankof|bank|cooperative"

# Names that contain "bank" but are not financial institutions.
_OTHER_BANKS = r"(?i)(blood|eye|food|milk|river|seed)\s*bank"

# Names with fewer non-generic letters are too often one edit away from a different brand.
_MIN_OWN_LETTERS = 5

_MAX_VARIANT_SHARE = 0.1


def resolve_bank_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name variants to bank brands and rank the brands by distinct node count.

    Name, operator and brand tags that differ in case, punctuation, filler words or by a rare typo
    are merged under the most frequent spelling. A rare name prefixed with a brand, such as a branch
    name, is an alias of that brand. So is a name that mostly co-occurs with a more frequent one,
    such as an abbreviation. Returns `rank`, `brand`, `nodes`, how many of these are
    `branches` and `atms`, and the number of `spellings`.

    A brand is kept if at least half of its nodes with an amenity or shop tag are banks or ATMs,
    and either its name contains "bank" or it appears on at least two branches or ATMs.
    """
    mentions = materialize(_find_bank_mentions(MapData(spark, data_dir)["node_tags"]))
    corrected = materialize(
        _apply_spelling_corrections(mentions, _find_brand_typos(mentions))
    )
    resolved = _apply_spelling_corrections(corrected, _find_brand_aliases(corrected))

    canonical_names = (
        resolved.groupBy("spelling", "value")
        .count()
        .groupBy("spelling")
        .agg(
            most_common_value("value", col("count")).alias("brand"),
            count("*").alias("spellings"),
        )
    )
    outlet_counts = (
        resolved.select("spelling", "id", "is_branch", "is_atm")
        .distinct()
        .groupBy("spelling")
        .agg(
            count("*").alias("nodes"),
            count_if("is_branch").alias("branches"),
            count_if("is_atm").alias("atms"),
            count_if(col("is_branch") | col("is_atm")).alias("confirmed"),
            count("is_branch").alias("known"),
        )
    )
    confirmed = col("confirmed")
    is_bank = (2 * confirmed >= col("known")) & (
        col("spelling").contains("bank") | (confirmed >= 2)
    )
    brands = materialize(
        outlet_counts.filter(is_bank).join(canonical_names, "spelling")
    )
    ranked = skew_join(brands, _rank_by_size(brands), "nodes")
    return ranked.select(
        "rank", "brand", "nodes", "branches", "atms", "spellings"
    ).orderBy("rank", "brand")


def _find_bank_mentions(tags: DataFrame) -> DataFrame:
    """Find distinct business names containing "bank" or on a bank or ATM, with amenity flags."""
    is_branch, is_atm = (
        some(AMENITY.matches() & (lower_ascii("value") == amenity))
        for amenity in BANK_AMENITIES
    )
    amenity_flags = (
        tags.filter(AMENITY.matches() | SHOP.matches())
        .groupBy("id")
        .agg(is_branch.alias("is_branch"), is_atm.alias("is_atm"))
    )
    names = tags.filter(
        col("key").isin(*BUSINESS_KEYS) & (col("type") == DEFAULT_TAG_TYPE)
    )
    has_bank_keyword = contains_keyword("value", "bank") & ~col("value").rlike(
        _OTHER_BANKS
    )
    fillers_after_bank = rf"(?<=bank).?({'|'.join(_FILLER_WORDS)})+\z"
    return (
        skew_join(
            names.select("id", trim_ascii("value").alias("value")),
            amenity_flags,
            "id",
            "left",
        )
        .filter(has_bank_keyword | col("is_branch") | col("is_atm"))
        .distinct()
        .withColumn("words", _brand_words(col("value")))
        .withColumn(
            "spelling", regexp_replace(array_join("words", ""), fillers_after_bank, "")
        )
        .filter(~col("spelling").isin("", "bank"))
    )


def _brand_words(name: Column) -> Column:
    """Split a name into lowercase words and remove filler words.

    Misspelt filler words are removed too, except for the first word, which is probably the brand.
    """

    def is_filler(word: Column, index: Column) -> Column:
        distances = [levenshtein(word, lit(filler)) for filler in _FILLER_WORDS]
        return least(*distances) <= when(index == 0, 0).otherwise(1)

    return F.filter(words(name), lambda word, index: ~is_filler(word, index))


def _count_spelling_uses(mentions: DataFrame) -> DataFrame:
    return materialize(
        mentions.groupBy("spelling").agg(count_distinct("id").alias("uses"))
    )


def _strip_generic_parts(spelling_col: str) -> Column:
    return regexp_replace(spelling_col, _GENERIC_PARTS, "")


def _find_brand_typos(mentions: DataFrame) -> DataFrame:
    """Find typo corrections. For short names, only typos in the generic parts are corrected."""
    corrections = find_typo_corrections(
        _count_spelling_uses(mentions), _MIN_OWN_LETTERS, _MAX_VARIANT_SHARE
    )
    core_name = _strip_generic_parts("original")
    is_generic_typo = contains("spelling", core_name) & ~col("spelling").contains(
        "bank"
    )
    is_generic_typo &= col("original").contains("bank")
    return corrections.filter((length(core_name) >= _MIN_OWN_LETTERS) | is_generic_typo)


def _find_brand_aliases(mentions: DataFrame) -> DataFrame:
    """Map each `spelling` that starts with or co-occurs with a brand to that brand (`original`)."""
    spelling_counts = _count_spelling_uses(mentions)
    counted_mentions = skew_join(mentions, spelling_counts, "spelling")
    candidates = union_all(
        [
            _find_prefix_aliases(counted_mentions, spelling_counts),
            _find_cooccurring_aliases(counted_mentions),
        ]
    )
    # If several brands match, pick the longest, as it is the most specific.
    longest = F.max(struct(length("original"), "original"))["original"].alias(
        "original"
    )
    return resolve_typo_chains(materialize(candidates.groupBy("spelling").agg(longest)))


def _find_prefix_aliases(counted_mentions: DataFrame, uses: DataFrame) -> DataFrame:
    brands = uses.toDF("original", "brand_uses").filter(
        _strip_generic_parts("original") != ""
    )
    prefix = array_join(F.slice("words", 1, col("pos") + 1), "").alias("original")
    prefixes = (
        counted_mentions.select("spelling", "uses", "words")
        .distinct()
        .select("*", posexplode("words"))
        .select("spelling", "uses", prefix)
    )
    is_rare_variant = is_rare(col("uses"), col("brand_uses"), _MAX_VARIANT_SHARE)
    return skew_join(prefixes, brands, "original").filter(is_rare_variant)


def _find_cooccurring_aliases(counted_mentions: DataFrame) -> DataFrame:
    """Find aliases by co-occurrence with each node's most frequent name, avoiding all-pairs joins."""
    sort_key = struct("uses", length("spelling"), "spelling")
    top_spellings = counted_mentions.groupBy("id").agg(
        F.max(sort_key)["spelling"].alias("original")
    )
    return (
        skew_join(counted_mentions, top_spellings, "id")
        .filter(col("spelling") != col("original"))
        .groupBy("spelling", "uses", "original")
        .agg(count_distinct("id").alias("together"))
        .filter(2 * col("together") > col("uses"))
    )


def _apply_spelling_corrections(
    mentions: DataFrame, corrections: DataFrame
) -> DataFrame:
    joined = skew_join(mentions, corrections, "spelling", "left")
    return joined.withColumn("spelling", coalesce("original", "spelling")).drop(
        "original"
    )


def _rank_by_size(brands: DataFrame) -> DataFrame:
    """Return the `rank` for each `nodes` count; tied brands share a rank.

    The unpartitioned window runs over distinct counts, and n tags yield at most sqrt(2n) of those.
    """
    tie_count = count("*")
    rank = F.sum(tie_count).over(Window.orderBy(desc("nodes"))) - tie_count + 1
    return brands.groupBy("nodes").agg(rank.alias("rank"))
