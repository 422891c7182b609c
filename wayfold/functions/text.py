"""String expressions that modify only ASCII characters, preserving names in other scripts."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    translate,
)

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_ascii(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace, preserving non-breaking spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def without_quotes(text: Column | str) -> Column:
    """Remove ASCII double and single quotes, preserving curly quotes."""
    return replace(replace(text, lit('"')), lit("'"))


def words(text: Column | str) -> Column:
    """Split text into Unicode alphanumeric tokens, lowercasing ASCII letters."""
    return regexp_extract_all(lower_ascii(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether the text contains `keyword` as a substring, ignoring ASCII case."""
    return rlike(text, lit("(?i)" + re.escape(keyword)))
