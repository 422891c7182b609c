"""Brute-force DuckDB reference SQL for testing the spatial and network queries."""

from wayfold.functions.sql import (
    EATERIES,
    MOST_USED_NODES,
    POSITIONS,
    lower,
    great_circle_m,
    min_tag_value,
    trim,
)

_AMENITIES = min_tag_value("node_tags", "amenity", "amenity")
_NODE_NAMES = min_tag_value("node_tags", "name", "name")
_ROADS = min_tag_value("way_tags", "highway", "road_class")
_WAY_NAMES = min_tag_value("way_tags", "name", "name")
_ALL_WAY_NAMES = (
    "(SELECT id, value AS name FROM way_tags WHERE type = 'regular' AND key = 'name')"
)

# `paths` numbers each way's nodes; `steps` pairs consecutive nodes that have valid coordinates.
_PATHS = f"""
paths AS (
    SELECT e.*, lat, lon, row_number() OVER (PARTITION BY e.id ORDER BY position, node_id) AS place
    FROM (SELECT DISTINCT * FROM way_nodes) e LEFT JOIN {POSITIONS} p ON p.id = e.node_id
), steps AS (
    SELECT a.id, a.node_id AS here, b.node_id AS there, {great_circle_m("a", "b")} AS metres
    FROM paths a JOIN paths b ON a.id = b.id AND a.place + 1 = b.place
    WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL
), lengths AS (SELECT id, sum(metres) AS metres FROM steps GROUP BY id)"""

# Propagate the minimum id in `vertices(id)` as a label along `edges(a, b)` until convergence.
_LABELS = """
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT e.b, min(l.label) FROM labels l JOIN edges e ON e.a = l.id
    JOIN recurring.labels known ON known.id = e.b WHERE l.label < known.label GROUP BY e.b
)"""

PLACE_DIRECTORY = f"""
SELECT id, lat, lon, amenity, name, local_name, cuisine, "operator", street
FROM node JOIN {_AMENITIES} USING (id) LEFT JOIN {_NODE_NAMES} USING (id)
LEFT JOIN {min_tag_value("node_tags", "name:kn", "local_name")} USING (id)
LEFT JOIN {min_tag_value("node_tags", "cuisine", "cuisine")} USING (id)
LEFT JOIN {min_tag_value("node_tags", "operator", "operator")} USING (id)
LEFT JOIN {min_tag_value("node_tags", "street", "street", "addr")} USING (id)
"""

AMENITY_DENSITY_GRID = f"""
WITH places AS (
    SELECT floor(lat * 256)::INT AS cell_y, floor(lon * 256)::INT AS cell_x, amenity
    FROM {POSITIONS} JOIN {_AMENITIES} USING (id)
)
SELECT cell_y, cell_x, count(*) AS places, count(*) FILTER (amenity IN {EATERIES}) AS eateries,
    count(*) FILTER (amenity = 'bank') AS banks,
    first(amenity ORDER BY alike DESC, amenity) AS top_amenity
FROM (SELECT *, count(*) OVER (PARTITION BY cell_y, cell_x, amenity) AS alike FROM places)
GROUP BY cell_y, cell_x
"""

DUPLICATE_PLACES = f"""
WITH places AS (
    SELECT id, lat, lon, amenity, {lower(trim("name"))} AS folded
    FROM {POSITIONS} JOIN {_AMENITIES} USING (id) JOIN {_NODE_NAMES} USING (id) WHERE folded <> ''
)
SELECT a.id AS id_a, b.id AS id_b, amenity, {great_circle_m("a", "b")} AS distance_m
FROM places a JOIN places b USING (amenity, folded) WHERE a.id < b.id AND distance_m <= 50
"""

EATERY_HOTSPOTS = f"""
WITH RECURSIVE eateries AS (
    SELECT * FROM {POSITIONS} WHERE id IN (
        SELECT id FROM node_tags WHERE type = 'regular' AND key = 'amenity' AND value IN {EATERIES}
    )
), neighbours AS (
    SELECT p.id AS a, q.id AS b FROM eateries p JOIN eateries q
    ON q.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001 AND p.id <> q.id AND {great_circle_m("p", "q")} <= 100
), vertices AS (SELECT a AS id FROM neighbours GROUP BY a HAVING count(*) >= 4),
edges AS (SELECT * FROM neighbours WHERE b IN (SELECT id FROM vertices)),
{_LABELS},
borders AS (SELECT a AS id, min(label) AS next_to FROM edges JOIN labels ON id = b GROUP BY a)
SELECT id,
    CASE WHEN label IS NOT NULL THEN 'core' WHEN next_to IS NOT NULL THEN 'border' ELSE 'noise' END
        AS role,
    coalesce(label, next_to) AS hotspot
FROM eateries LEFT JOIN labels USING (id) LEFT JOIN borders USING (id)
"""

BUSIEST_NODE_LANDMARKS = f"""
SELECT a.id, b.id AS landmark_id, name, {great_circle_m("a", "b")} AS distance_m,
    (row_number() OVER (PARTITION BY a.id ORDER BY distance_m, b.id))::INT AS rank
FROM (SELECT * FROM {POSITIONS} WHERE id IN {MOST_USED_NODES}) a
JOIN (SELECT * FROM {POSITIONS} JOIN {_NODE_NAMES} USING (id)) b ON a.id <> b.id
QUALIFY rank <= 5
"""

ADDRESS_STREET_CHECK = f"""
WITH addresses AS (
    SELECT DISTINCT id, value AS street, lat, lon FROM node_tags JOIN {POSITIONS} USING (id)
    WHERE type = 'addr' AND key = 'street'
), road_nodes AS (
    SELECT w.id AS way_id, name, lat, lon
    FROM way_nodes w JOIN {_ROADS} USING (id) JOIN {_ALL_WAY_NAMES} USING (id)
    JOIN {POSITIONS} p ON p.id = node_id
), fits AS (
    SELECT id, street, way_id, {great_circle_m("a", "r")} AS distance_m
    FROM addresses a JOIN road_nodes r ON {lower("street")} = {lower("name")}
    WHERE distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY id, street ORDER BY distance_m, way_id) = 1
)
SELECT id, street, way_id, distance_m FROM addresses LEFT JOIN fits USING (id, street)
"""

NODES_IN_AREAS = f"""
WITH {_PATHS},
areas AS (
    SELECT id, min(lat) - 1e-9 AS south, max(lat) + 1e-9 AS north,
        min(lon) - 1e-9 AS west, max(lon) + 1e-9 AS east
    FROM paths SEMI JOIN way USING (id) ANTI JOIN {_ROADS} USING (id) GROUP BY id
    HAVING count(*) >= 4 AND count(lat) = count(*)
        AND arg_min(node_id, place) = arg_max(node_id, place)
), sides AS (
    SELECT areas.id, n.id AS node_id, (a.lat > n.lat) <> (b.lat > n.lat) AS straddles,
        n.lon - a.lon AS x, n.lat - a.lat AS y, b.lon - a.lon AS dx, b.lat - a.lat AS dy,
        least(1, greatest(0, (x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS t
    FROM areas
    JOIN (SELECT * FROM {POSITIONS} SEMI JOIN node_tags USING (id)) n
        ON n.lat BETWEEN south AND north AND n.lon BETWEEN west AND east
    JOIN paths a ON a.id = areas.id JOIN paths b ON b.id = a.id AND b.place = a.place + 1
)
SELECT id AS way_id, node_id, name AS area_name FROM sides LEFT JOIN {_WAY_NAMES} USING (id)
GROUP BY ALL HAVING count(*) FILTER (straddles AND x < dx * y / dy) % 2 = 1
    OR min(sqrt(pow(x - t * dx, 2) + pow(y - t * dy, 2))) <= 1e-12
"""

WAY_GEOMETRIES = f"""
WITH {_PATHS}
SELECT id, coalesce(list(lat ORDER BY place) FILTER (lat IS NOT NULL), []) AS lats,
    coalesce(list(lon ORDER BY place) FILTER (lat IS NOT NULL), []) AS lons,
    count(place) - count(lat) AS missing,
    count(place) >= 4 AND arg_min(node_id, place) = arg_max(node_id, place) AS closed,
    coalesce(any_value(metres), 0) AS length_m
FROM way LEFT JOIN paths USING (id) LEFT JOIN lengths USING (id) GROUP BY id
"""

ROAD_LENGTH_BY_CLASS = f"""
WITH {_PATHS}
SELECT road_class, count(*) AS roads, coalesce(sum(metres), 0) / 1000 AS length_km,
    coalesce(sum(metres) FILTER (name IS NOT NULL), 0) / 1000 AS named_km
FROM {_ROADS} LEFT JOIN {_WAY_NAMES} USING (id) LEFT JOIN lengths USING (id) GROUP BY road_class
"""

ROAD_JUNCTIONS = f"""
SELECT n.id, lat, lon, count(DISTINCT w.id) AS roads,
    coalesce(list(DISTINCT name ORDER BY name) FILTER (name IS NOT NULL), []) AS names
FROM way_nodes w JOIN {_ROADS} USING (id) LEFT JOIN {_ALL_WAY_NAMES} USING (id)
JOIN node n ON n.id = node_id GROUP BY n.id, lat, lon HAVING roads >= 2
"""

ROAD_NETWORK_COMPONENTS = f"""
WITH RECURSIVE vertices AS {_ROADS},
stops AS (SELECT DISTINCT id, node_id FROM way_nodes JOIN vertices USING (id)),
edges AS (SELECT DISTINCT p.id AS a, q.id AS b FROM stops p JOIN stops q USING (node_id)),
{_LABELS}
SELECT id, label AS component, count(*) OVER (PARTITION BY label) AS roads FROM labels
"""

MERGE_STREET_SEGMENTS = f"""
WITH RECURSIVE vertices AS (
    SELECT id, {lower(trim("name"))} AS folded FROM {_ROADS} JOIN {_WAY_NAMES} USING (id)
    WHERE folded <> ''
), stops AS (SELECT DISTINCT id, folded, node_id FROM vertices LEFT JOIN way_nodes USING (id)),
edges AS (SELECT DISTINCT p.id AS a, q.id AS b FROM stops p JOIN stops q USING (folded, node_id)),
{_LABELS}
SELECT label AS street_id, folded AS name, count(DISTINCT id) AS pieces,
    count(DISTINCT node_id) AS nodes
FROM stops JOIN labels USING (id) GROUP BY ALL
"""

WALK_RANGE_OF_BUSIEST_NODES = f"""
WITH RECURSIVE {_PATHS},
links AS (
    SELECT unnest([here, there]) AS a, unnest([there, here]) AS b, metres
    FROM steps JOIN {_ROADS} USING (id)
), walks(source_id, node_id, distance_m) USING KEY (source_id, node_id) AS (
    SELECT id, id, 0::DOUBLE FROM {POSITIONS} WHERE id IN {MOST_USED_NODES}
    UNION ALL
    SELECT w.source_id, b, min(w.distance_m + metres) FROM walks w JOIN links ON a = w.node_id
    LEFT JOIN recurring.walks known ON known.source_id = w.source_id AND known.node_id = b
    WHERE w.distance_m + metres <= 1000 AND w.distance_m + metres < coalesce(known.distance_m, 1001)
    GROUP BY w.source_id, b
)
SELECT * FROM walks
"""
