"""DuckDB reference SQL for the raw element queries, used to compute expected results in tests."""

from wayfold.functions.sql import (
    cast_decimal,
    cast_integer,
    lower,
    contains_keyword,
    trim,
    strip_quotes,
)

_RAW_TAGS = """(
    SELECT seq, (place - 1)::INT AS pos, kind, id, tags, tag.k AS k, tag.v AS v
    FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM raw_elements)
)"""

# CTEs that split each raw tag's key and track its value before (`s0`) and after each street rule.
_STEPS = rf"""
t0 AS MATERIALIZED (
    SELECT *, {trim("v")} AS s0, strpos(k, ':') AS colon,
        colon > 0 AND substr(k, colon + 1, 2) <> 'kn' AS splits,
        CASE WHEN splits THEN {trim("left(k, colon - 1)")} WHEN NOT splits THEN 'regular' END
            AS type,
        {trim("if(splits, substr(k, colon + 1), k)")} AS key
    FROM {_RAW_TAGS}
), t1 AS MATERIALIZED (
    SELECT *, CASE
        WHEN {contains_keyword("s0", "cross")} THEN regexp_replace(s0, 'road', 'Cross', 'gi')
        WHEN {contains_keyword("s0", "main")} THEN regexp_replace(s0, 'road', 'Main', 'gi')
        ELSE regexp_replace(s0, 'road', 'Road', 'gi') END AS s1
    FROM t0
), t2 AS MATERIALIZED (
    SELECT *, CASE
        WHEN {contains_keyword("s1", " rd.")} THEN regexp_replace(s1, ' rd\\\.', ' Road', 'gi')
        ELSE regexp_replace(s1, ' rd', ' Road', 'gi') END AS s2
    FROM t1
), t4 AS MATERIALIZED (
    SELECT *, CASE
        WHEN contains(s2, 'Main') THEN s2
        WHEN regexp_matches({lower("s2")}, '(th|st|nd|rd) mn\.')
            THEN regexp_replace(s2, 'mn\.', 'Main', 'gi')
        WHEN regexp_matches({lower("s2")}, '(th|st|nd|rd) mn')
            THEN regexp_replace(s2, 'mn', 'Main', 'gi')
        ELSE s2 END AS s3,
        if(contains(s3, 'Main Road'), s3, replace(s3, 'Main', 'Main Road')) AS s4
    FROM t2
), t6 AS MATERIALIZED (
    SELECT *, CASE
        WHEN contains(s4, 'Cross') THEN s4
        WHEN regexp_matches({lower("s4")}, '(th|st|nd|rd) crs\.')
            THEN regexp_replace(s4, '[cC][rR][sS]\.', 'Cross', 'g')
        WHEN regexp_matches({lower("s4")}, '(th|st|nd|rd) crs|cros')
            THEN regexp_replace(s4, '[cC][rR][sS]', 'Cross', 'g')
        ELSE s4 END AS s5,
        if(contains(s5, 'Cross Road'), s5, replace(s5, 'Cross', 'Cross Road')) AS s6
    FROM t4
), steps AS (
    SELECT *, if(contains(s6, 'Road'), left(s6, strpos(s6, 'Road') + 3), s6) AS s7 FROM t6
)"""

VALIDATE_ELEMENTS = f"""
WITH fields AS (
    SELECT seq, kind, -1 AS pos,
        unnest(['id', 'lat', 'lon', 'user', 'uid', 'version', 'changeset', 'timestamp']) AS field,
        unnest([id, lat, lon, "user", uid, version, changeset, timestamp]) AS text
    FROM raw_elements
    UNION ALL SELECT seq, kind, pos, unnest(['k', 'v']), unnest([k, v]) FROM {_RAW_TAGS}
    UNION ALL
    SELECT seq, kind, generate_subscripts(nds, 1) - 1, 'ref', unnest(nds) FROM raw_elements
)
SELECT seq, kind, field, pos::INT AS pos, if(text IS NULL, 'required', 'coerce') AS rule
FROM fields
WHERE (kind = 'node' AND field <> 'ref' OR kind = 'way' AND field NOT IN ('lat', 'lon'))
    AND CASE WHEN field IN ('id', 'uid', 'changeset', 'ref') THEN {cast_integer("text")} IS NULL
        WHEN field IN ('lat', 'lon') THEN {cast_decimal("text")} IS NULL ELSE text IS NULL END
"""

IS_VALID = (
    f"kind IN ('node', 'way') AND seq NOT IN (SELECT seq FROM ({VALIDATE_ELEMENTS}))"
)

_EDITOR = f"""{trim('"user"')} AS "user", {cast_integer("uid")} AS uid, {trim("version")} AS version,
    {cast_integer("changeset")} AS changeset"""

SHAPE_NODES = f"""
SELECT seq, {cast_integer("id")} AS id, {cast_decimal("lat")} AS lat, {cast_decimal("lon")} AS lon, {_EDITOR},
    {trim("timestamp")} AS timestamp
FROM raw_elements WHERE kind = 'node' AND {IS_VALID}
"""

SHAPE_WAYS = f"""
SELECT seq, {cast_integer("id")} AS id, {_EDITOR}, timestamp
FROM raw_elements WHERE kind = 'way' AND {IS_VALID}
"""

SHAPE_TAGS = f"""
WITH {_STEPS}
SELECT seq, pos, kind, {cast_integer("id")} AS id, key, s7 AS value, type FROM steps WHERE {IS_VALID}
"""

SHAPE_WAY_NODES = f"""
SELECT seq, {cast_integer("id")} AS id, {cast_integer("ref")} AS node_id, (place - 1)::INT AS position
FROM (SELECT *, unnest(nds) AS ref, generate_subscripts(nds, 1) AS place FROM raw_elements)
WHERE kind = 'way' AND {IS_VALID}
"""

SPLIT_TAG_KEYS = f"WITH {_STEPS} SELECT seq, pos, type, key FROM steps"

CLEAN_STREET_NAMES = f"WITH {_STEPS} SELECT seq, pos, s7 AS value FROM steps"

CLEAN_STREET_NAMES_CORRECTED = rf"""
SELECT seq, pos, k, if(k = 'addr:street', cut, trimmed) AS value FROM (
    SELECT *, {trim("v")} AS trimmed,
        regexp_replace(trimmed, '\broad\b', 'Road', 'gi') AS road,
        regexp_replace(road, '\bmain\b', 'Main', 'gi') AS main,
        regexp_replace(main, '\b(?i:cro)[sS]{{1,2}}\b', 'Cross', 'g') AS crossed,
        regexp_replace(crossed, ' rd\b\.?', ' Road', 'gi') AS rd,
        regexp_replace(rd, '(th|st|nd|rd) mn\b\.?', '\1 Main', 'gi') AS mn,
        regexp_replace(mn, '(th|st|nd|rd) crs\b\.?', '\1 Cross', 'gi') AS crs,
        regexp_replace(crs, '\b(Main|Cross)\b', '\1 Road', 'g') AS suffixed,
        regexp_replace(suffixed, '\bRoad\b.*', 'Road', 's') AS cut
    FROM {_RAW_TAGS}
)
"""

REPLACE_UNDERSCORES = f"""
SELECT seq, pos, k, if(k = 'created_by', v, replace(v, '_', ' ')) AS value FROM {_RAW_TAGS}
"""

CHECK_PRIMARY_KEYS = f"""
SELECT kind, number AS id, count(*) AS num, count(DISTINCT {trim("version")}) AS versions,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, {cast_integer("id")} AS number FROM raw_elements)
WHERE kind IN ('node', 'way') AND number IS NOT NULL GROUP BY kind, number HAVING count(*) > 1
"""

TAG_KEY_CLASSES = rf"""
SELECT k, CASE
    WHEN regexp_matches(k, '[=+/&<>;''"?%#$@,. \t\r\n]') THEN 'problem'
    WHEN regexp_matches(k, '^[a-z_]+:[a-z_]') THEN 'lower_colon'
    WHEN regexp_full_match(k, '[a-z_]+') THEN 'lower' ELSE 'other' END AS key_class,
    count(*) AS num
FROM {_RAW_TAGS} WHERE k IS NOT NULL GROUP BY k
"""

STREET_RULE_HITS = f"""
WITH {_STEPS}
SELECT *, count(*) AS num FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS step, unnest([s0, s1, s2, s3, s4, s5, s6]) AS old_value,
        unnest([s1, s2, s3, s4, s5, s6, s7]) AS new_value
    FROM steps
) WHERE old_value <> new_value GROUP BY ALL
"""

CLEANING_SIDE_EFFECTS = f"""
WITH {_STEPS}
SELECT k, s0 AS old_value, s7 AS new_value, count(*) AS num FROM steps
WHERE kind IN ('node', 'way') AND s0 <> s7 AND k <> 'addr:street'
    AND NOT (k = 'name' AND kind = 'way' AND seq IN (SELECT seq FROM steps WHERE k = 'highway'))
GROUP BY ALL
"""

STREET_ENDING_AUDIT = f"""
WITH {_STEPS}
SELECT string_split(text, ' ')[-1] AS ending, count(*) FILTER (is_raw) AS raw_num,
    count(*) FILTER (NOT is_raw) AS cleaned_num
FROM (
    SELECT unnest([s0, s7]) AS text, unnest([true, false]) AS is_raw FROM steps
    WHERE k = 'addr:street' AND s0 <> ''
) GROUP BY ending
"""

STREET_RULE_DIFFERENCES = f"""
WITH {_STEPS}
SELECT s0 AS raw, s7 AS classic, value AS whole_words, count(*) AS num
FROM steps JOIN ({CLEAN_STREET_NAMES_CORRECTED}) USING (seq, pos, k)
WHERE k = 'addr:street' AND s7 <> value GROUP BY ALL
"""

QUOTE_MERGE_AUDIT = f"""
SELECT field, {strip_quotes("spelling")} AS stripped, count(DISTINCT spelling) AS spellings,
    count(*) AS num, count(*) FILTER (regexp_matches(spelling, '["'']')) AS changed
FROM (
    SELECT 'user' AS field, {trim('"user"')} AS spelling FROM raw_elements
    UNION ALL SELECT 'value', {trim("v")} FROM {_RAW_TAGS}
) GROUP BY field, stripped HAVING changed > 0
"""

FLATTEN_RELATIONS = f"""
WITH RECURSIVE newest AS (
    SELECT {cast_integer("id")} AS number, members FROM raw_elements
    WHERE kind = 'relation' AND number IS NOT NULL AND {cast_integer("version")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY {cast_integer("version")} DESC, seq DESC) = 1
), links AS (
    SELECT DISTINCT number AS parent, entry.type AS type, {cast_integer("entry.ref")} AS child
    FROM (SELECT number, unnest(members) AS entry FROM newest) WHERE child IS NOT NULL
), reached(root, type, child, depth) USING KEY (root, type, child) AS (
    SELECT parent, type, child, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.root, l.type, l.child, r.depth + 1
    FROM reached r JOIN links l ON r.type = 'relation' AND l.parent = r.child
    ANTI JOIN recurring.reached seen
        ON seen.root = r.root AND seen.type = l.type AND seen.child = l.child
)
SELECT root AS relation_id, type AS member_type, child AS member_id, depth
FROM reached WHERE type IN ('node', 'way')
"""
