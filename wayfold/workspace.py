"""Materialize intermediate results so that they survive executor loss.

Results are Parquet tables under the shared directory set by ``spark.checkpoint.dir``. Compared
with ``DataFrame.checkpoint``, a table is smaller, supports column pruning, and gives the optimizer
accurate size statistics, so Spark broadcasts it only if it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from wayfold import storage

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, tracked by the active scratch scope if any."""
    path = storage.qualify_path(
        spark, f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    if (scratch_paths := _scoped_paths.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch directories created inside the block and delete them on exit.

    DataFrames built in the block may read from those directories, so do not use them afterwards.
    """
    scratch_paths: list[str] = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in scratch_paths:
            file_system, fs_path = storage.resolve_filesystem(path)
            with suppress(FileNotFoundError):
                file_system.delete_dir(fs_path)


def materialize(rows: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate their lineage.

    The output is partitioned by `split_by`, enabling partition pruning on those columns.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path, partitionBy=list(split_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None, split_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` (all by default) in one pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(
        rows.observe(observation, count_expr.alias("rows")), split_by
    )
    return materialized_df, observation.get["rows"]


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> None:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Waits for all of them, then raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    for future in futures:
        future.result()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wayfold-"))
    return sc.getCheckpointDir()
