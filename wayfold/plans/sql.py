"""DuckDB reference queries used to test the jobs that read stored tables."""

from wayfold.deliveries.sql import IS_VALID, SHAPE_TAGS
from wayfold.functions.sql import (
    EDITS,
    POSITIONS,
    TAGS,
    cast_edit_time,
    cast_integer,
    great_circle_m,
    min_tag_value,
    strip_quotes,
)
from wayfold.schemas import CHILD_TABLES, TABLES

_NOT_IN_XML = r"'[^\t\n\r\x{20}-\x{FFFD}\x{10000}-\x{10FFFF}]'"

# The latest valid incoming record for each node and way, by version and then `seq`.
NEWEST_CANDIDATES = f"""(
    SELECT * FROM (
        SELECT seq, kind, {cast_integer("id")} AS id, {cast_integer("version")} AS new_version
        FROM raw_elements WHERE {IS_VALID}
    ) WHERE new_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY new_version DESC, seq DESC) = 1
)"""

# The tags of valid incoming records, as a load would store them.
LOADED_TAGS = f"""(
    SELECT seq, kind, id, {strip_quotes("key")} AS key, {strip_quotes("value")} AS value,
        {strip_quotes("type")} AS type
    FROM ({SHAPE_TAGS})
)"""

EXPORT_TABLES_CSV = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM {name}" for name in TABLES
)

EXPORT_EXTRACT_XML = f"""
WITH raw_tags AS (
    SELECT kind, id, regexp_replace(value, {_NOT_IN_XML}, '', 'g') AS v,
        regexp_replace(if(type = 'regular', key, type || ':' || key), {_NOT_IN_XML}, '', 'g') AS k
    FROM (SELECT DISTINCT * FROM {TAGS})
), tag_lists AS (
    SELECT kind, id, list(struct_pack(k, v) ORDER BY k, v) AS tags FROM raw_tags GROUP BY kind, id
), node_lists AS (
    SELECT 'way' AS kind, id, list(node_id ORDER BY position, node_id) AS nds
    FROM (SELECT DISTINCT * FROM way_nodes) GROUP BY id
)
SELECT kind, id, lat, lon, regexp_replace("user", {_NOT_IN_XML}, '', 'g') AS "user", uid,
    regexp_replace(version, {_NOT_IN_XML}, '', 'g') AS version, changeset,
    regexp_replace(timestamp, {_NOT_IN_XML}, '', 'g') AS timestamp,
    coalesce(tags, []) AS tags, coalesce(nds, []) AS nds
FROM {EDITS} LEFT JOIN tag_lists USING (kind, id) LEFT JOIN node_lists USING (kind, id)
"""

DIFF_AGAINST_TABLES = f"""
WITH chosen AS {NEWEST_CANDIDATES},
new_tags AS (SELECT * EXCLUDE (seq) FROM {LOADED_TAGS} SEMI JOIN chosen USING (seq)),
added AS (SELECT kind, id, count(*) AS num FROM (FROM new_tags EXCEPT FROM {TAGS}) GROUP BY ALL),
removed AS (SELECT kind, id, count(*) AS num FROM (FROM {TAGS} EXCEPT FROM new_tags) GROUP BY ALL)
SELECT kind, id, new_version, {cast_integer("version")} AS stored_version,
    CASE WHEN version IS NULL THEN 'new'
        WHEN stored_version IS NULL OR new_version > stored_version THEN 'newer'
        WHEN new_version = stored_version THEN 'same' ELSE 'older' END AS status,
    coalesce(added.num, 0) AS tags_added, coalesce(removed.num, 0) AS tags_removed
FROM chosen LEFT JOIN {EDITS} USING (kind, id)
LEFT JOIN added USING (kind, id) LEFT JOIN removed USING (kind, id)
"""

REPAIR_DOUBLED_ROWS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, id, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
    FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL) GROUP BY id
    """ for name in CHILD_TABLES)

SPLIT_INTO_TILES = f"""
WITH own AS (SELECT id, [floor(lat * 64)::INT, floor(lon * 64)::INT] AS tile FROM {POSITIONS}),
ways AS (
    SELECT DISTINCT w.id, tile FROM way w JOIN way_nodes USING (id) JOIN own ON own.id = node_id
), extra AS (
    SELECT node_id AS id, tile FROM ways JOIN way_nodes USING (id)
    WHERE node_id IN (SELECT id FROM own) EXCEPT FROM own
), contents AS (
    SELECT tile, 'own' AS what FROM own UNION ALL SELECT tile, 'extra' FROM extra
    UNION ALL SELECT tile, 'way' FROM ways
    UNION ALL SELECT tile, 'node_tag' FROM (FROM own UNION FROM extra) JOIN node_tags USING (id)
    UNION ALL SELECT tile, 'way_tag' FROM ways JOIN way_tags USING (id)
    UNION ALL SELECT tile, 'way_node' FROM ways JOIN way_nodes USING (id)
)
SELECT tile[1] AS tile_y, tile[2] AS tile_x, count(*) FILTER (what = 'own') AS own_nodes,
    count(*) FILTER (what = 'extra') AS extra_nodes, count(*) FILTER (what = 'way') AS ways,
    count(*) FILTER (what = 'node_tag') AS node_tags,
    count(*) FILTER (what = 'way_tag') AS way_tags, count(*) FILTER (what = 'way_node') AS way_nodes
FROM contents GROUP BY tile
"""

BUILD_ELEMENT_HISTORY = f"""
WITH copies AS (
    SELECT kind, {cast_integer("id")} AS id, {cast_integer("version")} AS version, seq, "user",
        coalesce(deleted, false) AS deleted, timestamp
    FROM (
        SELECT kind, id, version, seq, "user", deleted, timestamp FROM raw_changes
        UNION ALL SELECT kind, id::VARCHAR, version, NULL, "user", NULL, timestamp FROM {EDITS}
    ) WHERE kind IN ('node', 'way') AND {cast_edit_time("timestamp")} IS NOT NULL
), versions AS (
    SELECT * FROM copies WHERE id IS NOT NULL AND version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id, version ORDER BY seq DESC NULLS FIRST) = 1
), starts AS (
    SELECT * EXCLUDE (timestamp),
        min(timestamp) OVER (PARTITION BY kind, id ORDER BY version DESC) AS valid_from
    FROM versions
)
SELECT *, lead(valid_from) OVER (PARTITION BY kind, id ORDER BY version) AS valid_to FROM starts
"""

BUILD_ROUTING_GRAPH = f"""
WITH paths AS (
    SELECT e.*, road_class, lat, lon, count(*) OVER (PARTITION BY node_id) AS uses,
        row_number() OVER along AS place,
        lag(lat) OVER along IS NULL OR lead(lat) OVER along IS NULL AS at_end
    FROM (SELECT DISTINCT * FROM way_nodes) e
    JOIN {min_tag_value("way_tags", "highway", "road_class")} USING (id)
    LEFT JOIN {POSITIONS} p ON p.id = node_id
    WINDOW along AS (PARTITION BY e.id ORDER BY position, node_id)
), cuts AS (
    SELECT id, road_class, node_id AS from_node, lead(node_id) OVER along AS to_node,
        place AS first, lead(place) OVER along AS last
    FROM paths WHERE lat IS NOT NULL AND (uses > 1 OR at_end)
    WINDOW along AS (PARTITION BY id ORDER BY place)
), edges AS (
    SELECT c.id, first, from_node, to_node, c.road_class, sum({great_circle_m("a", "b")}) AS length_m
    FROM cuts c JOIN paths a ON a.id = c.id AND a.place >= first AND a.place < last
    JOIN paths b ON b.id = a.id AND b.place = a.place + 1
    GROUP BY ALL HAVING count(b.lat) = count(*)
)
SELECT id AS way_id, (row_number() OVER (PARTITION BY id ORDER BY first) - 1)::INT AS edge,
    from_node, to_node, length_m, road_class, oneway
FROM edges LEFT JOIN {min_tag_value("way_tags", "oneway", "oneway")} USING (id)
"""
