"""Load CSV exports into a warehouse.

Each table records its loaded files in the same commit that makes their rows visible. A load can
therefore be interrupted at any point and rerun: every file is loaded exactly once. Files are
identified by path, so deliver a corrected file under a new path, or use `reload_table`.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from wayfold import storage
from wayfold.functions.parsing import parse
from wayfold.functions.text import without_quotes
from wayfold.operators.cleaning import strip_quotes
from wayfold.operators.joins import skew_join
from wayfold.operators.keys import (
    DuplicateKeyError,
    find_duplicate_keys,
    flag_duplicates,
)
from wayfold.operators.unions import stack, union_all
from wayfold.plans.rejects import build_rejects, build_unreadable_file_rejects
from wayfold.schemas import COLUMN_TYPES, PARENT_TABLES, TABLES, TEXT
from wayfold.sources.csv_exports import CsvExport, read_csv_records, target_table
from wayfold.sources.files import InputFile, list_files
from wayfold.sources.ranges import build_file_listing
from wayfold.sources.versions import Change, ParquetTable, commit
from wayfold.sources.warehouse import Warehouse
from wayfold.workspace import materialize, materialize_and_count

logger = logging.getLogger(__name__)

# Input is committed in batches of about this size, which limits the work lost to an interruption.
BATCH_BYTES = 1024**4

_KEY = ["table_name", "id"]

# Sorts before the `seq` of every record, so existing rows take precedence over incoming ones.
_STORED_SEQ = -1


def load_csv(
    spark: SparkSession,
    input_dir: str,
    warehouse: Warehouse,
    strict: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the CSV files under `input_dir` that are not yet loaded, and return a load summary.

    Each file is loaded into the table it is named after, with columns matched by header. Quotes
    are stripped from every field. The following are rejected with a reason: files with an unknown
    name or header, records with a wrong field count or an unparseable number, and nodes and ways
    whose id already exists in the table or earlier in the input. With `strict`, a duplicate id
    raises `DuplicateKeyError` before anything is written.

    Returns one row per `table_name`, with `records` = `bad_records` + `key_conflicts` +
    `rows_added`, and `rows_after` = `rows_before` + `rows_added`.
    """
    files = list_files(spark, input_dir)
    rows_before = stack("table_name", warehouse.read())
    records = []
    for batch in [files] if strict else _batch_files(files, batch_bytes):
        records += _load_batch(spark, batch, warehouse, strict)
    return _build_load_summary(
        rows_before, records, stack("table_name", warehouse.read())
    )


def reload_table(
    spark: SparkSession, input_dir: str, warehouse: Warehouse, table_name: str
) -> None:
    """Drop, recreate and reload one table from its CSV files. Other tables are not reloaded."""
    files = [
        file
        for file in list_files(spark, input_dir)
        if target_table(file.name) == table_name
    ]
    warehouse.tables[table_name].drop()
    warehouse.tables[table_name].create()
    for batch in _batch_files(files, BATCH_BYTES):
        _load_batch(spark, batch, warehouse, strict=False)


def load_export(export: CsvExport, warehouse: Warehouse) -> None:
    """Overwrite the warehouse with the rows that `load_csv` would load from one of our exports.

    The records are known to be valid, so Spark's built-in CSV reader is sufficient. Only nodes and
    ways with duplicate keys are materialized, to find each first occurrence by file and row order.
    """
    tables = export.read()
    path = col("_metadata.file_path")
    file_number = (
        regexp_extract(path, r"/part-(\d+)[^/]*$", 1).cast("int").alias("file_number")
    )
    seq = struct(file_number, path, monotonically_increasing_id()).alias("seq")
    parents_by_kind = {
        kind: tables[kind].select("*", path.alias("path"), seq)
        for kind in PARENT_TABLES
    }
    parents = stack("kind", parents_by_kind)
    key_cols = ["kind", "id"]
    duplicate_keys = materialize(
        parents.groupBy(*key_cols).count().filter(col("count") > 1)
    )
    duplicates = materialize(skew_join(parents, duplicate_keys, key_cols, "left_semi"))
    duplicates = flag_duplicates(
        duplicates, find_duplicate_keys(duplicates, key_cols), key_cols
    )

    deduplicated = union_all(
        [
            skew_join(parents, duplicate_keys, key_cols, "left_anti"),
            duplicates.filter("NOT repeat"),
        ]
    )
    tables |= {kind: deduplicated.filter(col("kind") == kind) for kind in PARENT_TABLES}
    unquoted = {name: strip_quotes(df) for name, df in tables.items()}
    warehouse.replace(
        unquoted, build_rejects(duplicates.filter("repeat"), "repeated_key")
    )


def _batch_files(files: list[InputFile], batch_bytes: int) -> Iterator[list[InputFile]]:
    batch, size = [], 0
    for file in files:
        batch.append(file)
        size += file.size
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    yield batch


def _load_batch(
    spark: SparkSession, files: list[InputFile], warehouse: Warehouse, strict: bool
) -> list[DataFrame]:
    """Commit `files` to the targets that have not loaded them yet; return the processed records."""
    loaded_files = _find_loaded_files(
        spark, files, {"rejects": warehouse.rejects} | warehouse.tables
    )
    pending_for_rejects = [
        file for file in files if ("rejects", file.file_id) not in loaded_files
    ]
    pending_by_table = {name: [] for name in warehouse.tables}
    for file in files:
        if (name := target_table(file.name)) and (
            name,
            file.file_id,
        ) not in loaded_files:
            pending_by_table[name].append(file)
    files_to_load = [
        file for table_files in pending_by_table.values() for file in table_files
    ]
    pending = sorted({*pending_for_rejects, *files_to_load})
    logger.info(
        "Reading %d files; %d were loaded before",
        len(pending),
        len(files) - len(pending),
    )
    if not pending:
        return []
    scan = read_csv_records(spark, pending, annotate=_cast_records)

    def filter_by_files(df: DataFrame, included: list[InputFile]) -> DataFrame:
        excluded = sorted(set(pending) - set(included))
        return (
            df.join(build_file_listing(spark, excluded), "file_id", "left_anti")
            if excluded
            else df
        )

    records = filter_by_files(scan.rows, files_to_load)
    is_valid_parent = col("table_name").isin(*PARENT_TABLES) & isnull("reason")
    parents = _with_key_conflicts(records.filter(is_valid_parent), warehouse, strict)
    other_records = records.filter(~is_valid_parent)

    rejected_records = scan.locate(
        filter_by_files(parents.unionByName(other_records), pending_for_rejects).dropna(
            subset="reason"
        )
    )
    rejects = build_rejects(
        rejected_records.withColumnRenamed("table_name", "kind"),
        col("reason"),
        col("text"),
    ).unionByName(
        build_unreadable_file_rejects(
            filter_by_files(scan.files, pending_for_rejects), "skipped_file"
        )
    )

    # Commit rejects first: once a table has the rows, a retry would see all their ids as conflicts.
    changes = _build_append_changes(warehouse.rejects, rejects, pending_for_rejects)
    for name, table in warehouse.tables.items():
        valid_records = (parents if name in PARENT_TABLES else other_records).filter(
            isnull("reason")
        )
        changes += _build_append_changes(
            table,
            valid_records.filter(col("table_name") == name),
            pending_by_table[name],
        )
    commit(*changes)
    return [parents, other_records]


def _cast_records(records: DataFrame) -> DataFrame:
    """Strip quotes and cast numeric columns. Bad records get a `reason` and keep their `text`."""
    numeric_types = {
        name: dtype for name, dtype in COLUMN_TYPES.items() if dtype != TEXT
    }
    parsed_cols = {
        f"{name}_number": parse(col(name), dtype)
        for name, dtype in numeric_types.items()
    }
    parse_failures = [
        isnotnull(name) & isnull(f"{name}_number") for name in numeric_types
    ]
    reason = when(isnotnull("misfit"), "wrong_field_count")
    reason = reason.when(reduce(or_, parse_failures), "bad_number")
    text = when(isnotnull("reason"), concat_ws(",", "misfit", *COLUMN_TYPES))
    return (
        records.withColumns({name: without_quotes(name) for name in COLUMN_TYPES})
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
        .withColumn("text", text)
        .withColumns({name: col(f"{name}_number") for name in numeric_types})
        .drop("misfit", *parsed_cols)
    )


def _with_key_conflicts(
    parents: DataFrame, warehouse: Warehouse, strict: bool
) -> DataFrame:
    """Set `reason` to 'repeated_key' for valid nodes and ways whose id is already in use."""
    keys = parents.select(*_KEY, "seq")
    parent_tables = {kind: warehouse.tables[kind] for kind in PARENT_TABLES}
    if stored_dfs := {
        kind: table.read()
        for kind, table in parent_tables.items()
        if table.latest().parts
    }:
        stored_keys = stack("table_name", stored_dfs).select(
            *_KEY, lit(_STORED_SEQ).alias("seq")
        )
        matching_keys = stored_keys.join(
            keys.select(*_KEY).distinct(), _KEY, "left_semi"
        )
        keys = keys.unionByName(matching_keys)

    duplicate_keys, count = materialize_and_count(find_duplicate_keys(keys, _KEY))
    if not count:
        return parents
    if strict:
        example = duplicate_keys.orderBy(*_KEY).first()
        raise DuplicateKeyError(
            f"{count} ids are not unique, such as {example.table_name} {example.id}."
        )
    flagged = flag_duplicates(parents, duplicate_keys, _KEY)
    return flagged.withColumn("reason", when(col("repeat"), "repeated_key")).drop(
        "repeat"
    )


def _find_loaded_files(
    spark: SparkSession, files: list[InputFile], tables: dict[str, ParquetTable]
) -> set[tuple[str, int]]:
    """Return (table name, `file_id`) pairs for the `files` already loaded into each table."""
    manifests = {
        name: spark.read.schema("path string").parquet(
            *map(table.path_of, manifest_paths)
        )
        for name, table in tables.items()
        if (manifest_paths := table.latest().progress.get("loads"))
    }
    if not manifests:
        return set()
    loaded_files = stack("table_name", manifests).join(
        build_file_listing(spark, files), "path"
    )
    return set(map(tuple, loaded_files.select("table_name", "file_id").collect()))


def _build_append_changes(
    table: ParquetTable, df: DataFrame, files: list[InputFile]
) -> list[Change]:
    """Write a manifest of the file paths and build the change that appends `df`.

    The manifest only takes effect once a committed table version references it.
    """
    if not files:
        return []
    manifest_path = f"_loads/{table.new_part()}.parquet"
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table({"path": [file.path for file in files]}), buffer)
    storage.write_file(table.path_of(manifest_path), buffer.getvalue().to_pybytes())
    return [
        table.appending(
            df, loads=[*table.latest().progress.get("loads", []), manifest_path]
        )
    ]


def _build_load_summary(
    rows_before: DataFrame, records: list[DataFrame], rows_after: DataFrame
) -> DataFrame:
    """Count stored rows and processed records per table, including empty tables."""
    outcome = coalesce("reason", lit("added"))
    table_names = rows_before.sparkSession.range(1).select(
        explode(lit(list(TABLES))).alias("table_name")
    )
    entries = [
        rows_before.select("table_name", lit("before").alias("entry")),
        *[df.select("table_name", outcome.alias("entry")) for df in records],
        rows_after.select("table_name", lit("after").alias("entry")),
    ]
    metrics = {
        "rows_before": ["before"],
        "records": ["wrong_field_count", "bad_number", "repeated_key", "added"],
        "bad_records": ["wrong_field_count", "bad_number"],
        "key_conflicts": ["repeated_key"],
        "rows_added": ["added"],
        "rows_after": ["after"],
    }
    counts = [
        count_if(col("entry").isin(labels)).alias(name)
        for name, labels in metrics.items()
    ]
    return union_all([table_names, *entries]).groupBy("table_name").agg(*counts)
