"""Street name cleaning rules for cities with numbered "Main" and "Cross" roads.

For example, ``17th Main, Hill Layout`` -> ``17th Main Road``. There are two rule sets:

* `CLASSIC_RULES` match substrings and are not idempotent (``Broadway`` becomes ``BRoad``).
  Existing tables and reports depend on their output, so their quirks are preserved.
* `standardise_whole_words` is the corrected version, which matches on word boundaries.

Each classic rule can be applied independently to any string column. Chain them with
`wayfold.operators.cleaning.normalize_street_names`; nesting the calls would make the expression
tree grow exponentially.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

# English ordinal suffixes, as in "4th mn".
_ORDINAL = "(?:th|st|nd|rd)"


def may_change(text: Column) -> Column:
    """Check whether a classic rule might change the text (cheap prefilter, no false negatives)."""
    return text.rlike("(?i:road| rd| mn|crs)|Main|Cross")


def normalise_road_case(text: Column) -> Column:
    """Replace "road" with "Cross" or "Main" if the text contains it, otherwise with "Road"."""
    replacement = when(text.rlike("(?i)cross"), "Cross").when(
        text.rlike("(?i)main"), "Main"
    )
    return regexp_replace(text, lit("(?i)road"), replacement.otherwise("Road"))


def expand_rd(text: Column) -> Column:
    r"""Expand " rd" to " Road". If " rd." is present, only the literal " rd\." is replaced."""
    pattern = when(text.rlike(r"(?i) rd\."), r"(?i) rd\\\.").otherwise("(?i) rd")
    return regexp_replace(text, pattern, lit(" Road"))


def expand_mn(text: Column) -> Column:
    """Expand "mn." or "mn" to "Main" if one follows an ordinal and "Main" is absent."""
    return _expand_abbreviation(text, "mn", "Main", evidence=f"{_ORDINAL} mn")


def add_main_suffix(text: Column) -> Column:
    """Replace "Main" with "Main Road" unless the text already contains "Main Road"."""
    return _add_road_suffix(text, "Main")


def expand_crs(text: Column) -> Column:
    """Expand "crs" to "Cross" as in `expand_mn`; "cros" anywhere also triggers the rule."""
    return _expand_abbreviation(text, "crs", "Cross", evidence=f"{_ORDINAL} crs|cros")


def add_cross_suffix(text: Column) -> Column:
    """Replace "Cross" with "Cross Road" unless the text already contains "Cross Road"."""
    return _add_road_suffix(text, "Cross")


def truncate_after_road(text: Column) -> Column:
    """Drop everything after the first "Road", which is usually the name of an area."""
    return regexp_replace(text, "(?s)Road.*", "Road")


CLASSIC_RULES = (
    normalise_road_case,
    expand_rd,
    expand_mn,
    add_main_suffix,
    expand_crs,
    add_cross_suffix,
    truncate_after_road,
)

# Ordered (pattern, replacement) pairs. Use lookarounds because \b is not ASCII-only in Java.
_WHOLE_WORD_RULES = (
    (r"(?<!\w)road(?!\w)", "Road"),
    (r"(?<!\w)main(?!\w)", "Main"),
    (r"(?<!\w)cross?(?!\w)", "Cross"),
    (r"(?<= )rd(?!\w)\.?", "Road"),
    (rf"(?<={_ORDINAL} )mn(?!\w)\.?", "Main"),
    (rf"(?<={_ORDINAL} )crs(?!\w)\.?", "Cross"),
    (r"(?<!\w)(Main|Cross)(?!\w)", "$1 Road"),
    (r"(?<!\w)(Road)(?!\w).*", "$1"),
)


def standardise_whole_words(text: Column) -> Column:
    """Standardise a street name word by word: ``6th cros, Hill Layout`` -> ``6th Cross Road``."""
    for pattern, replacement in _WHOLE_WORD_RULES:
        text = regexp_replace(text, f"(?is){pattern}", replacement)
    return text


def _expand_abbreviation(
    text: Column, abbreviation: str, expansion: str, evidence: str
) -> Column:
    dotted_pattern = rf"{abbreviation}\."
    return (
        when(text.contains(expansion), text)
        .when(
            text.rlike(f"(?i){_ORDINAL} {dotted_pattern}"),
            regexp_replace(text, f"(?i){dotted_pattern}", expansion),
        )
        .when(
            text.rlike(f"(?i){evidence}"),
            regexp_replace(text, f"(?i){abbreviation}", expansion),
        )
        .otherwise(text)
    )


def _add_road_suffix(text: Column, word: str) -> Column:
    suffixed = f"{word} Road"
    return when(text.contains(suffixed), text).otherwise(
        replace(text, lit(word), lit(suffixed))
    )
