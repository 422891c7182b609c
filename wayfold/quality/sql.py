"""Brute-force DuckDB reference queries used to test the exact quality checks."""

from wayfold.functions.sql import IS_LOCATED, POSITIONS, TAGS, lower, trim

CHECK_FOREIGN_KEYS = """
SELECT *, count(*) AS num FROM (
    SELECT 'node_tags' AS child_table, 'id' AS child_column, id AS missing_id
    FROM node_tags ANTI JOIN node USING (id)
    UNION ALL SELECT 'way_tags', 'id', id FROM way_tags ANTI JOIN way USING (id)
    UNION ALL SELECT 'way_nodes', 'id', id FROM way_nodes ANTI JOIN way USING (id)
    UNION ALL SELECT 'way_nodes', 'node_id', node_id FROM way_nodes
    WHERE node_id NOT IN (SELECT id FROM node)
) GROUP BY ALL
"""

WAY_INTEGRITY = """
SELECT DISTINCT * FROM (
    SELECT id, 'too_short' AS problem FROM way LEFT JOIN way_nodes USING (id)
    GROUP BY id HAVING count(DISTINCT node_id) < 2
    UNION ALL SELECT id, 'position_gap' FROM way_nodes
    QUALIFY position <> dense_rank() OVER (PARTITION BY id ORDER BY position) - 1
    UNION ALL SELECT id, 'position_clash' FROM way_nodes
    GROUP BY id, position HAVING count(DISTINCT node_id) > 1
    UNION ALL SELECT id, 'repeated_node' FROM way_nodes a JOIN way_nodes b USING (id, node_id)
    WHERE a.position::BIGINT + 1 = b.position
    UNION ALL SELECT id, 'missing_node' FROM way_nodes WHERE node_id NOT IN (SELECT id FROM node)
) SEMI JOIN way USING (id)
"""

UNUSED_NODES = f"""
SELECT id, lat, lon, uid, (
    SELECT min(id) FROM {POSITIONS} p WHERE p.lat = n.lat AND p.lon = n.lon AND p.id <> n.id
) AS twin_id
FROM node n WHERE id NOT IN (SELECT id FROM node_tags) AND id NOT IN (SELECT node_id FROM way_nodes)
"""

MISPLACED_NODES = f"""
WITH cells AS (
    SELECT floor(lat) AS y, floor(lon) AS x, count(*) AS num FROM {POSITIONS} GROUP BY ALL
)
SELECT id, lat, lon, changeset, CASE
    WHEN NOT ({IS_LOCATED}) THEN 'out_of_range' WHEN lat = 0 AND lon = 0 THEN 'zero'
    WHEN (SELECT num FROM cells WHERE y = floor(lon) AND x = floor(lat))
        >= 100 * (SELECT num FROM cells WHERE y = floor(lat) AND x = floor(lon)) THEN 'swapped'
    END AS problem
FROM node WHERE problem IS NOT NULL
"""

SIMILAR_STREET_NAMES = f"""
WITH names AS (
    SELECT DISTINCT {lower(trim("value"))} AS name FROM {TAGS}
    WHERE type = 'addr' AND key = 'street'
), pieces AS (
    SELECT DISTINCT name, substr(name, place, 3) AS piece
    FROM (SELECT name, unnest(range(1, length(name) - 1)) AS place FROM names)
), sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS size FROM pieces)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (piece) WHERE a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.7
"""
