"""Split the map into tiles, each an extract with complete ways."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, floor

from wayfold.functions import geo
from wayfold.operators.joins import skew_join
from wayfold.operators.unions import stack
from wayfold.schemas import INT, TABLES, extend_schema
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import VersionedFolder
from wayfold.workspace import materialize, run_concurrently, new_scratch_path

TILES_PER_DEGREE = 64

_TILE = ["tile_y", "tile_x"]
_REGION = ["region_y", "region_x"]

# Partitioning by tile would create millions of small files, so partition by square regions of tiles.
_REGION_SIDE = 64


class TiledTables(VersionedFolder):
    """The five map tables with `tile_y` and `tile_x` columns; a row may appear in several tiles.

    Files are partitioned by region and sorted by tile, so reading one tile skips nearly all data.
    """

    def write(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite all five tables atomically."""
        part = self.new_part()
        write_tasks = [
            partial(self._write, df, f"{part}/{name}") for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)
        self.publish([part])

    def read(self, name: str, tile: tuple[int, int] | None = None) -> DataFrame:
        """Read a table, optionally filtered to a single tile (`tile_y`, `tile_x`)."""
        schema = extend_schema(TABLES[name], **dict.fromkeys([*_TILE, *_REGION], INT))
        df = self.spark.read.schema(schema).parquet(f"{self.current_path()}/{name}")
        for tile_col, region_col, index in zip(
            _TILE, _REGION, tile or (), strict=False
        ):
            df = df.filter(
                (col(tile_col) == index) & (col(region_col) == index // _REGION_SIDE)
            )
        return df.drop(*_REGION)

    def _write(self, rows: DataFrame, relative_path: str) -> None:
        for tile_col, region_col in zip(_TILE, _REGION, strict=True):
            rows = rows.withColumn(
                region_col, floor(col(tile_col) / _REGION_SIDE).cast(INT)
            )
        # Unlike a repartition, a rebalance lets adaptive query execution split a skewed region.
        clustered = rows.hint("rebalance", *_REGION).sortWithinPartitions(
            *_REGION, *_TILE
        )
        clustered.write.partitionBy(*_REGION).parquet(self.path_of(relative_path))


def split_into_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tiles_per_degree: int = TILES_PER_DEGREE,
) -> DataFrame:
    """Write regional extracts as `TiledTables` and return the row counts per tile."""
    output = TiledTables(spark, output_dir or new_scratch_path(spark, "tiles"))
    output.write(assign_tiles(MapData(spark, data_dir).tables(), tiles_per_degree))

    table = col("table_name")
    is_in_tile = array(*_TILE) == array(*_tile_columns(tiles_per_degree).values())
    written = stack("table_name", {name: output.read(name) for name in TABLES})
    return written.groupBy(*_TILE).agg(
        count_if((table == "node") & is_in_tile).alias("own_nodes"),
        count_if((table == "node") & ~is_in_tile).alias("extra_nodes"),
        count_if(table == "way").alias("ways"),
        *[
            count_if(table == name).alias(name)
            for name in ("node_tags", "way_tags", "way_nodes")
        ],
    )


def assign_tiles(
    tables: dict[str, DataFrame], tiles_per_degree: int
) -> dict[str, DataFrame]:
    """Return each table with its rows replicated to every tile they belong to.

    A tile contains the nodes within its bounds, every way that references one of them, the other
    nodes of those ways, and all their child rows. Nodes with invalid coordinates count as missing.
    """
    nodes = tables["node"].filter(geo.is_located())
    in_tile_nodes = nodes.withColumns(_tile_columns(tiles_per_degree))
    node_tiles = in_tile_nodes.select(col("id").alias("node_id"), *_TILE)
    node_refs = materialize(
        skew_join(tables["way_nodes"].select("id", "node_id"), node_tiles, "node_id")
    )
    way_tiles = materialize(
        node_refs.drop("node_id").distinct().join(tables["way"], "id", "left_semi")
    )

    extra_node_tiles = (
        skew_join(
            node_refs.select("id", "node_id", array(*_TILE).alias("home")),
            way_tiles,
            "id",
        )
        .filter(col("home") != array(*_TILE))
        .select(col("node_id").alias("id"), *_TILE)
        .distinct()
    )
    tiled_nodes = in_tile_nodes.unionByName(
        materialize(skew_join(extra_node_tiles, nodes, "id"))
    )
    return {
        "node": tiled_nodes,
        "node_tags": skew_join(
            tables["node_tags"], tiled_nodes.select("id", *_TILE), "id"
        ),
        "way": skew_join(tables["way"], way_tiles, "id"),
        "way_nodes": skew_join(tables["way_nodes"], way_tiles, "id"),
        "way_tags": skew_join(tables["way_tags"], way_tiles, "id"),
    }


def _tile_columns(tiles_per_degree: int) -> dict[str, Column]:
    return {
        "tile_y": geo.degree_cell("lat", tiles_per_degree),
        "tile_x": geo.degree_cell("lon", tiles_per_degree),
    }
