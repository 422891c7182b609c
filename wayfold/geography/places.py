"""Spatial queries on amenities and addresses.

Distances are great-circle metres. Nodes with invalid coordinates are excluded, except in
`place_directory`. If an element has multiple values for a tag key, the minimum is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    levenshtein,
    lit,
    struct,
    substr,
    when,
)

from wayfold.functions import geo
from wayfold.functions.tag_keys import LOCAL_LANGUAGE
from wayfold.functions.text import lower_ascii, trim_ascii
from wayfold.operators.density import density_clusters
from wayfold.operators.joins import skew_join
from wayfold.operators.proximity import (
    find_groups_within_radius,
    find_k_nearest,
    nearest_within,
    find_pairs_within_radius,
)
from wayfold.operators.ranking import most_common_value, count_rows
from wayfold.operators.tags import (
    AMENITY,
    CUISINE,
    EATERIES,
    HIGHWAY,
    NAME,
    OPERATOR,
    STREET,
    get_ids_with_tag,
    local_name_tag,
    pivot_tags,
    get_tag_values,
)
from wayfold.operators.unions import stack, union_all
from wayfold.operators.ways import (
    most_used_nodes,
    get_valid_positions,
    with_coordinates,
)
from wayfold.sources.map_data import MapData
from wayfold.workspace import materialize

# A road's nodes are replicated once per road name, up to this limit.
_MAX_COPIES_OF_A_ROAD = 16

_SHARED_LINE_PREFIX = "name "


def place_directory(
    spark: SparkSession, data_dir: str, language: str = LOCAL_LANGUAGE
) -> DataFrame:
    """Return one row per amenity node with its coordinates, names, cuisine, operator and street."""
    data = MapData(spark, data_dir)
    details = pivot_tags(
        data["node_tags"],
        amenity=AMENITY,
        name=NAME,
        local_name=local_name_tag(language),
        cuisine=CUISINE,
        operator=OPERATOR,
        street=STREET,
    )
    return (
        data["node"]
        .select("id", "lat", "lon")
        .join(details.dropna(subset="amenity"), "id")
    )


def amenity_density_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 256
) -> DataFrame:
    """Count places, eateries and banks per grid cell and find each cell's most common amenity."""
    data = MapData(spark, data_dir)
    places = get_valid_positions(data["node"]).join(
        pivot_tags(data["node_tags"], amenity=AMENITY), "id"
    )
    cell_y = geo.degree_cell("lat", cells_per_degree).alias("cell_y")
    cell_x = geo.degree_cell("lon", cells_per_degree).alias("cell_x")
    amenity, num = col("amenity"), col("num")
    return (
        count_rows(places, cell_y, cell_x, "amenity")
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum(num).alias("places"),
            F.sum(when(amenity.isin(*EATERIES), num).otherwise(0)).alias("eateries"),
            F.sum(when(amenity == "bank", num).otherwise(0)).alias("banks"),
            most_common_value("amenity", num).alias("top_amenity"),
        )
    )


def duplicate_places(
    spark: SparkSession, data_dir: str, radius_m: float = 50.0
) -> DataFrame:
    """Find likely duplicates: pairs of places with the same amenity and name within `radius_m`."""
    data = MapData(spark, data_dir)
    named_amenities = (
        pivot_tags(data["node_tags"], amenity=AMENITY, name=NAME)
        .withColumn("name", lower_ascii(trim_ascii("name")))
        .filter(col("amenity").isNotNull() & (col("name") != ""))
    )
    places = materialize(get_valid_positions(data["node"]).join(named_amenities, "id"))
    return find_pairs_within_radius(places, radius_m, ["amenity", "name"]).select(
        col("id").alias("id_a"), col("other_id").alias("id_b"), "amenity", "distance_m"
    )


def eatery_hotspots(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0, min_neighbours: int = 4
) -> DataFrame:
    """Cluster eateries by density and return each one's `role` and `hotspot` (null for noise)."""
    data = MapData(spark, data_dir)
    eatery_tags = data["node_tags"].filter(col("value").isin(*EATERIES))
    eateries = get_valid_positions(data["node"]).join(
        get_ids_with_tag(eatery_tags, AMENITY), "id"
    )
    clusters = density_clusters(eateries, radius_m, min_neighbours)
    return clusters.withColumnRenamed("cluster", "hotspot")


def busiest_node_landmarks(
    spark: SparkSession, data_dir: str, nodes: int = 10, landmarks: int = 5
) -> DataFrame:
    """Find the named places nearest to each of the most used nodes, as context for their usage."""
    data = MapData(spark, data_dir)
    positions = get_valid_positions(data["node"])
    names = pivot_tags(data["node_tags"], name=NAME)
    top_nodes = most_used_nodes(data["way_nodes"], positions, nodes)
    return find_k_nearest(top_nodes, positions, names, landmarks).select(
        "id",
        col("other_id").alias("landmark_id"),
        col("other_name").alias("name"),
        "distance_m",
        "rank",
    )


def address_street_check(
    spark: SparkSession, data_dir: str, radius_m: float = 200.0
) -> DataFrame:
    """Match each address to the nearest road with its street name, ignoring ASCII case.

    `way_id` and `distance_m` are null if no such road has a node within `radius_m`, which suggests
    a misspelt or misplaced street.
    """
    data = MapData(spark, data_dir)
    road_names = _get_road_names(data["way_tags"])
    addresses, line_nodes = _locate_addresses_and_line_nodes(data, road_names)
    return _match_addresses_to_roads(addresses, road_names, line_nodes, radius_m)


def street_name_fixes(
    spark: SparkSession, data_dir: str, radius_m: float = 200.0
) -> DataFrame:
    """Suggest the most similar nearby road name for each address with no matching road nearby.

    `edits` is the Levenshtein distance, ignoring ASCII case. Ties are broken by distance to the
    road, then `way_id`, then name, all ascending. If there is no named road within `radius_m`,
    `suggestion` and its related columns are null.
    """
    data = MapData(spark, data_dir)
    road_names = _get_road_names(data["way_tags"])
    addresses, line_nodes = _locate_addresses_and_line_nodes(data, road_names)
    matched = _match_addresses_to_roads(
        addresses, road_names, line_nodes, radius_m
    ).dropna(subset="way_id")
    addresses = materialize(addresses.join(matched, ["id", "street"], "left_anti"))

    queries = find_groups_within_radius(
        addresses,
        line_nodes,
        radius_m,
        "line",
        _street_edit_distance(_name_from_line_key()),
    )
    nearest = nearest_within(queries, line_nodes, radius_m, ["line"])
    fix = struct(
        _street_edit_distance(lower_ascii("name")).alias("edits"),
        "distance_m",
        col("other_id").alias("way_id"),
        col("name").alias("suggestion"),
    )
    candidates = skew_join(
        nearest, road_names.withColumnRenamed("id", "other_id"), ["other_id", "line"]
    )
    fixes = union_all([addresses, candidates.withColumn("fix", fix)])
    best = (
        fixes.groupBy("id", "street")
        .agg(F.min("fix").alias("fix"))
        .select("*", "fix.*")
    )
    return best.select("id", "street", "suggestion", "way_id", "edits", "distance_m")


def _match_addresses_to_roads(
    addresses: DataFrame, road_names: DataFrame, line_nodes: DataFrame, radius_m: float
) -> DataFrame:
    per_road_keys = road_names.filter(col("line") != _shared_line_key())
    per_road_keys = per_road_keys.select(
        lower_ascii("name").alias("name"), "line"
    ).distinct()
    normalized = addresses.withColumn("name", lower_ascii("street"))
    queries = normalized.withColumn("line", _shared_line_key()).unionByName(
        skew_join(normalized, per_road_keys, "name")
    )
    nearest = nearest_within(queries.drop("name"), line_nodes, radius_m, ["line"])
    matches = nearest.withColumn(
        "fit", struct("distance_m", col("other_id").alias("way_id"))
    )
    best = (
        union_all([addresses, matches])
        .groupBy("id", "street")
        .agg(F.min("fit").alias("fit"))
    )
    return best.select("id", "street", "fit.way_id", "fit.distance_m")


def _locate_addresses_and_line_nodes(
    data: MapData, road_names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Look up address and road coordinates in one join, so nodes are shuffled only once."""
    lookups = {
        "street": get_tag_values(data["node_tags"], STREET, "street").withColumn(
            "node_id", col("id")
        ),
        "line": skew_join(
            data["way_nodes"], road_names.select("id", "line").distinct(), "id"
        ),
    }
    positions = with_coordinates(stack("kind", lookups), data["node"], "inner")
    positions = materialize(positions.drop("node_id", "position"), split_by=["kind"])
    addresses, line_nodes = (
        positions.filter(col("kind") == kind).select("id", kind, "lat", "lon")
        for kind in lookups
    )
    return addresses, line_nodes


def _get_road_names(way_tags: DataFrame) -> DataFrame:
    """Return each road's names with the `line` join key used to search its nodes.

    Roads with the same name, ignoring ASCII case, share a key. A road with too many names gets its
    own key instead, to avoid replicating its nodes once per name.
    """
    names = get_tag_values(way_tags, NAME, "name")
    roads = count_rows(names, "id").join(get_ids_with_tag(way_tags, HIGHWAY), "id")
    per_road_key = when(
        col("num") > _MAX_COPIES_OF_A_ROAD, format_string("way %d", "id")
    )
    line_key = per_road_key.otherwise(_shared_line_key()).alias("line")
    return materialize(skew_join(names, roads, "id").select("id", "name", line_key))


def _shared_line_key() -> Column:
    return concat(lit(_SHARED_LINE_PREFIX), lower_ascii("name"))


def _name_from_line_key() -> Column:
    """Extract the road name from a shared `line` key, or return null for a per-road key."""
    line_key = col("line")
    name = substr(line_key, lit(len(_SHARED_LINE_PREFIX) + 1))
    return when(line_key.startswith(_SHARED_LINE_PREFIX), name)


def _street_edit_distance(lower_name: Column) -> Column:
    return levenshtein(lower_ascii("street"), lower_name)
