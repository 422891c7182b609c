"""Small test corpora. All text is synthetic, generated from syllables."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORDS = [
    "".join(syllables)
    for syllables in product("ba de fi go ku lä mo ñe ri su".split(), repeat=3)
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"Score ids removed matches key body start end doc_key text_key fingerprint group".split(),
    *"label features tokens kept count block part message log status source a.b".split(),
)


def random_sentence(chance: random.Random, num_words: int = 9) -> str:
    return " ".join(chance.choices(WORDS, k=num_words)).capitalize() + "."


def prose(chance: random.Random, sentences: int = 8) -> str:
    return " ".join(
        random_sentence(chance, chance.randint(7, 14)) for _ in range(sentences)
    )


def make_edge_case_rows(chance: random.Random) -> list[tuple]:
    """Build rows with nulls, empty and very long texts, a duplicate id and a duplicate row."""
    duplicate_row = (9005, prose(chance))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t"),
        (9003, prose(chance, 9000)),
        (9004, prose(chance)),
        (9004, prose(chance)),
        duplicate_row,
        duplicate_row,
        (9006, "漢字 😀 İß\x00 " * 3),
        (None, prose(chance)),
        (None, None),
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str, add_conflicts: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame, optionally adding columns with conflicting names."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))
    df = spark.createDataFrame(table, schema).repartition(3)
    extra_columns = [
        name for name in CONFLICTING_COLUMNS if add_conflicts and name not in df.columns
    ]
    return df.select("*", *[lit("extra").alias(name) for name in extra_columns])


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
