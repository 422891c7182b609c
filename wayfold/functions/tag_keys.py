"""Column expressions for tag keys such as ``addr:street``, which are stored as a type and a key."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, lit, substr, substring_index, when

from wayfold.functions.text import trim_ascii

# Tag type for keys without a namespace.
DEFAULT_TAG_TYPE = "regular"

# Default local language code (Kannada).
LOCAL_LANGUAGE = "kn"

# Characters that cause problems when a key is used in URLs, file names or queries.
PROBLEM_CHARACTERS = "=+/&<>;'\"?%#$@,. \t\r\n"


def split_tag_key(raw_key: Column, language: str = LOCAL_LANGUAGE) -> dict[str, Column]:
    """Split a raw key at the first colon into trimmed `type` and `key` columns.

    Keys without a colon and local-language keys such as ``name:kn`` are not split.
    """
    has_namespace = raw_key.rlike(rf"\A[^:]*+:(?!{re.escape(language)})")
    prefix = substring_index(raw_key, ":", 1)
    suffix = substr(raw_key, instr(raw_key, ":") + 1)
    return {
        "type": when(has_namespace, trim_ascii(prefix)).when(
            raw_key.isNotNull(), DEFAULT_TAG_TYPE
        ),
        "key": trim_ascii(when(has_namespace, suffix).otherwise(raw_key)),
    }


def format_tag_key(tag_type: Column, key: Column) -> Column:
    """Rebuild the full tag key used by map tools. Inverse of `split_tag_key`."""
    return when(tag_type == DEFAULT_TAG_TYPE, key).otherwise(
        concat(tag_type, lit(":"), key)
    )


def classify_tag_key(raw_key: Column) -> Column:
    """Classify a key as 'problem', 'lower_colon', 'lower' or 'other', checked in that order."""
    return (
        when(raw_key.rlike(f"[{re.escape(PROBLEM_CHARACTERS)}]"), "problem")
        .when(raw_key.rlike(r"\A[a-z_]+:[a-z_]"), "lower_colon")
        .when(raw_key.rlike(r"\A[a-z_]+\z"), "lower")
        .otherwise("other")
    )
