"""Read access to the map tables used by queries."""

from pyspark.sql import DataFrame, SparkSession

from wayfold import storage
from wayfold.operators.unions import stack
from wayfold.schemas import CHANGE, DELIVERY, PARENT_TABLES, TABLES
from wayfold.sources.versions import ParquetTable

_SCHEMAS = TABLES | {"raw_elements": DELIVERY, "raw_changes": CHANGE}


class MapData:
    """Table reader for a warehouse or a directory of plain ``<table>.parquet`` datasets."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return one of the five map tables, `raw_elements` or `raw_changes` by name."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def tables(self) -> dict[str, DataFrame]:
        """Return the five map tables, keyed by name."""
        return {name: self[name] for name in TABLES}

    def create_views(self) -> None:
        """Register each map table as a temporary view of the same name for `spark.sql`."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def edits(self) -> DataFrame:
        """Union nodes and ways with a `kind` discriminator column. Ways have null coordinates."""
        return stack("kind", {kind: self[kind] for kind in PARENT_TABLES})

    def tags(self) -> DataFrame:
        """Union node and way tags with a `kind` discriminator column."""
        return stack("kind", {kind: self[f"{kind}_tags"] for kind in PARENT_TABLES})

    def _open(self, name: str) -> DataFrame:
        parquet_path = f"{self.data_dir}/{name}.parquet"
        if storage.exists(self.spark, parquet_path):
            return self.spark.read.schema(_SCHEMAS[name]).parquet(parquet_path)
        table = ParquetTable(self.spark, f"{self.data_dir}/{name}", _SCHEMAS[name])
        if table.latest().number == 0:
            raise FileNotFoundError(f"{self.data_dir} has no table {name}.")
        return table.read()
