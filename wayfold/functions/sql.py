"""DuckDB counterparts of the column expressions.

Each package's ``sql`` module builds on these to state in plain SQL what its queries return. The
tests compare the two; no job runs this SQL.
"""

import string

IS_LOCATED = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
EATERIES = "('restaurant', 'cafe', 'fast_food')"

EDITS = """(
    SELECT 'node' AS kind, * FROM node UNION ALL BY NAME SELECT 'way' AS kind, * FROM way
)"""
TAGS = (
    "(SELECT 'node' AS kind, * FROM node_tags UNION ALL SELECT 'way', * FROM way_tags)"
)
POSITIONS = f"(SELECT id, lat, lon FROM node WHERE {IS_LOCATED})"
MOST_USED_NODES = (
    "(SELECT node_id FROM way_nodes GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)"
)


def trim(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def strip_quotes(text: str) -> str:
    return f"replace(replace({text}, chr(34), ''), chr(39), '')"


def contains_keyword(text: str, keyword: str) -> str:
    return f"contains({lower(text)}, '{keyword}')"


def cast_integer(text: str) -> str:
    return _checked_cast(trim(text), "[+-]?[0-9]+", "BIGINT")


def cast_decimal(text: str) -> str:
    syntax = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return _checked_cast(trim(text), syntax, "DOUBLE")


def cast_edit_time(text: str) -> str:
    """A timestamp, if formatting it again gives the very same text."""
    layout = "'%Y-%m-%dT%H:%M:%SZ'"
    time = f"try_strptime({text}, {layout})"
    return f"(CASE WHEN strftime({time}, {layout}) = {text} AND year({time}) > 0 THEN {time} END)"


def great_circle_m(a: str, b: str) -> str:
    """The great-circle distance between the rows with the aliases `a` and `b`."""
    return f"""(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
            * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)
    ))))"""


def min_tag_value(table: str, key: str, column: str, tag_type: str = "regular") -> str:
    """A subquery with each id's smallest value under a key."""
    return f"""(
        SELECT id, min(value) AS "{column}" FROM {table}
        WHERE type = '{tag_type}' AND key = '{key}' GROUP BY id
    )"""


def _checked_cast(text: str, syntax: str, sql_type: str) -> str:
    return f"if(regexp_full_match({text}, '{syntax}'), TRY_CAST({text} AS {sql_type}), NULL)"
