"""DuckDB reference queries used to test the exact reports."""

from wayfold.functions.sql import (
    EATERIES,
    EDITS,
    IS_LOCATED,
    MOST_USED_NODES,
    TAGS,
    cast_edit_time,
    lower,
    contains_keyword,
    trim,
)
from wayfold.schemas import TABLES

_TOP_TEN = "GROUP BY 1 ORDER BY num DESC, 1 LIMIT 10"
_NAMES_A_BANK = (
    f"key IN ('name', 'operator', 'brand') AND {contains_keyword('value', 'bank')}"
)
_ELEMENT_COUNTS = """
    count(*) FILTER (kind = 'node') AS nodes, count(*) FILTER (kind = 'way') AS ways"""

LANGUAGE_TAG_COUNTS = f"""
SELECT 'node_tags' AS table_name, count(*) AS num FROM node_tags WHERE {contains_keyword("key", ":kn")}
UNION ALL SELECT 'way_tags', count(*) FROM way_tags WHERE {contains_keyword("key", ":kn")}
"""

TOP_AMENITIES = f"""
SELECT value, count(*) AS num FROM node_tags WHERE {contains_keyword("key", "amenity")} {_TOP_TEN}
"""

TOP_BANKS = (
    f"SELECT value, count(*) AS num FROM node_tags WHERE {_NAMES_A_BANK} {_TOP_TEN}"
)

TOP_CUISINES = f"""
SELECT value, count(*) AS num FROM node_tags
WHERE key = 'cuisine' AND id IN (SELECT id FROM node_tags WHERE value IN {EATERIES}) {_TOP_TEN}
"""

ROAD_TAG_COUNT = (
    f"SELECT count(*) AS num FROM way_tags WHERE {contains_keyword('value', 'road')}"
)

BUSIEST_NODES = f"SELECT id FROM node WHERE id IN {MOST_USED_NODES}"

BUSIEST_NODE_TAGS = f"SELECT * FROM node_tags WHERE id IN ({BUSIEST_NODES})"

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS num FROM {name}" for name in TABLES
)

UNIQUE_USERS = f"SELECT count(DISTINCT uid) AS num FROM {EDITS}"

TOP_CONTRIBUTORS = f'SELECT "user", count(*) AS num FROM {EDITS} {_TOP_TEN}'

REPORT_SUITE = f"""
SELECT report, item, id, key, type, num FROM (
    SELECT 'language_tag_counts' AS report, table_name AS item, num FROM ({LANGUAGE_TAG_COUNTS})
    UNION ALL SELECT 'top_amenities', * FROM ({TOP_AMENITIES})
    UNION ALL SELECT 'top_banks', * FROM ({TOP_BANKS})
    UNION ALL SELECT 'top_cuisines', * FROM ({TOP_CUISINES})
    UNION ALL SELECT 'road_tag_count', NULL, num FROM ({ROAD_TAG_COUNT})
    UNION ALL SELECT 'table_row_counts', * FROM ({TABLE_ROW_COUNTS})
    UNION ALL SELECT 'unique_users', NULL, num FROM ({UNIQUE_USERS})
    UNION ALL SELECT 'top_contributors', * FROM ({TOP_CONTRIBUTORS})
    UNION ALL BY NAME SELECT 'busiest_nodes' AS report, id FROM ({BUSIEST_NODES})
    UNION ALL BY NAME
    SELECT 'busiest_node_tags' AS report, value AS item, id, key, type FROM ({BUSIEST_NODE_TAGS})
)
"""

SEARCH_ELEMENTS = f"""
SELECT * FROM {TAGS} SEMI JOIN (SELECT * FROM {TAGS} WHERE {_NAMES_A_BANK}) USING (kind, id)
"""

TAG_KEY_PROFILE = f"""
SELECT kind, type, key, count(*) AS num, count(DISTINCT id) AS elements,
    count(DISTINCT value) AS distinct_values, count(*) FILTER (value = '') AS empty_values,
    max(length(value))::INT AS max_length
FROM {TAGS} GROUP BY ALL
"""

TOP_VALUES_PER_KEY = f"""
SELECT kind, type, key, value, count(*) AS num,
    (row_number() OVER (PARTITION BY kind, type, key ORDER BY count(*) DESC, value))::INT AS rank
FROM {TAGS} GROUP BY kind, type, key, value QUALIFY rank <= 10
"""

CUISINES_BY_AMENITY = f"""
WITH pieces AS (
    SELECT id, unnest(string_split(value, ';')) AS piece FROM node_tags
    WHERE type = 'regular' AND key = 'cuisine'
), served AS (
    SELECT DISTINCT id, value AS amenity, {lower(trim("piece"))} AS cuisine
    FROM node_tags JOIN pieces USING (id)
    WHERE type = 'regular' AND key = 'amenity' AND value IN {EATERIES} AND cuisine <> ''
)
SELECT amenity, cuisine, count(*) AS places,
    count(*) / (SELECT count(DISTINCT id) FROM served WHERE amenity = s.amenity) AS share
FROM served s GROUP BY amenity, cuisine
"""

LOCAL_NAME_COVERAGE = f"""
WITH tags AS (SELECT * FROM {TAGS} WHERE type = 'regular'),
element_keys AS (SELECT kind, id, list(key) AS keys FROM tags GROUP BY ALL)
SELECT kind, value AS category, count(DISTINCT id) AS elements,
    count(DISTINCT id) FILTER (list_contains(keys, 'name')) AS named,
    count(DISTINCT id) FILTER (list_has_all(keys, ['name', 'name:kn'])) AS bilingual,
    bilingual / nullif(named, 0) AS share
FROM tags JOIN element_keys USING (kind, id)
WHERE key = if(kind = 'node', 'amenity', 'highway') GROUP BY kind, value
"""

CONTRIBUTOR_PROFILES = f"""
WITH names AS (
    SELECT uid, "user" AS usual_name FROM {EDITS} GROUP BY uid, "user"
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, "user") = 1
), tag_counts AS (SELECT kind, id, count(*) AS num FROM {TAGS} GROUP BY ALL)
SELECT uid, usual_name AS "user", {_ELEMENT_COUNTS},
    coalesce(sum(num), 0)::BIGINT AS tags, count(DISTINCT changeset) AS changesets,
    min(timestamp) FILTER ({cast_edit_time("timestamp")} IS NOT NULL) AS first_edit,
    max(timestamp) FILTER ({cast_edit_time("timestamp")} IS NOT NULL) AS last_edit,
    count(*) / (SELECT count(*) FROM {EDITS}) AS share
FROM {EDITS} JOIN names USING (uid) LEFT JOIN tag_counts USING (kind, id) GROUP BY uid, usual_name
"""

USER_NAME_CONFLICTS = f"""
SELECT uid, "user", count(*) AS num, count(*) OVER (PARTITION BY uid) AS names_of_uid,
    count(*) OVER (PARTITION BY "user") AS uids_of_name
FROM {EDITS} GROUP BY uid, "user" QUALIFY names_of_uid > 1 OR uids_of_name > 1
"""

MONTHLY_EDIT_ACTIVITY = f"""
WITH timed AS (
    SELECT kind, uid, left(timestamp, 7) AS month,
        min(left(timestamp, 7)) OVER (PARTITION BY uid) AS first_month
    FROM {EDITS} WHERE {cast_edit_time("timestamp")} IS NOT NULL
)
SELECT month, {_ELEMENT_COUNTS}, count(DISTINCT uid) AS users,
    count(DISTINCT uid) FILTER (month = first_month) AS new_users,
    (sum(count(*)) OVER (ORDER BY month))::BIGINT AS running_total
FROM timed GROUP BY month
"""

CHANGESET_SUMMARY = f"""
SELECT changeset, {_ELEMENT_COUNTS}, count(DISTINCT uid) AS users,
    date_diff('second', min({cast_edit_time("timestamp")}), max({cast_edit_time("timestamp")})) AS seconds,
    min(lat) FILTER ({IS_LOCATED}) AS min_lat, max(lat) FILTER ({IS_LOCATED}) AS max_lat,
    min(lon) FILTER ({IS_LOCATED}) AS min_lon, max(lon) FILTER ({IS_LOCATED}) AS max_lon
FROM {EDITS} GROUP BY changeset
"""
